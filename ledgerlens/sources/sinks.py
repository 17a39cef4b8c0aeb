"""Writing tables: Parquet targets, partitioned targets and merges by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def parquet_sink(df: DataFrame, path: str, mode: str = "overwrite",
                 partition_by: Sequence[str] | None = None) -> str:
    """Write Parquet, replacing the target by default; returns the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, path: str, mode: str = "overwrite",
                   partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write a table and return it read back, which also cuts the lineage."""
    parquet_sink(df, path, mode=mode, partition_by=partition_by)
    return spark.read.parquet(path)


def merge_by_key(existing: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``updates``, plus the rows of ``existing`` whose key is not in
    ``updates``: an upsert expressed as an anti join and a union."""
    keys = list(key)
    kept = existing.join(updates.select(*keys).distinct(), keys, "left_anti")
    return updates.unionByName(kept.select(*updates.columns))


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Replace every struct column by one column per leaf, named by its path."""
    from ledgerlens.operators.nested import flatten_schema_columns

    return df.select(*flatten_schema_columns(df.schema, sep=sep))
