"""Generic column operations used by the jobs, each a DataFrame -> DataFrame
function that composes with ``df.transform``."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def cast_column(df: DataFrame, name: str, dtype: str | DataType) -> DataFrame:
    """Cast a column in place; values that do not convert become null.
    Integer targets go through a decimal, so "12.7" becomes 12."""
    target = dtype if isinstance(dtype, str) else dtype.simpleString()
    col = F.col(name)
    if target in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
        col = col.try_cast("decimal(38,9)")
    return df.withColumn(name, col.try_cast(target))


def map_column(df: DataFrame, name: str, fn: Callable[[Column], Column]) -> DataFrame:
    """Replace a column by a caller's function of it (built-in expressions, or
    a caller's own pandas UDF)."""
    return df.withColumn(name, fn(F.col(name)))


def project_alias(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select columns under new names: ``{source: alias}``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, keeping the others."""
    return df.withColumnsRenamed(dict(mapping))


def derive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace computed columns in one projection."""
    return df.withColumns(dict(columns))


def filter_by_type(df: DataFrame, value: str, column: str = "transaction_type") -> DataFrame:
    """Rows whose column equals the value exactly (case-sensitive; nulls fail)."""
    return df.where(F.col(column) == value)


def sort_by_key(df: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows in ascending key order (a range-partitioned global sort)."""
    return df.orderBy(F.col(key).asc_nulls_first())
