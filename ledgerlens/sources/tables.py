"""Reading the exports and exposing tables to SQL."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("users", "transactions", "analytics", "csv_drops")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its stored schema."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One export table stored as ``<data_dir>/<name>.parquet``."""
    return parquet_scan(spark, table_path(data_dir, name))


def csv_scan(spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = False,
             table_name: str | None = None) -> DataFrame:
    """Read headered CSV as text columns. Quotes are escaped by doubling, so
    JSON documents survive inside a cell; an empty cell is null."""
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"')
    reader = reader.option("multiLine", multi_line)
    if schema:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if table_name:
        temp_view(df, table_name)
    return df


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a table to SQL under a name, replacing an earlier one."""
    df.createOrReplaceTempView(name)
    return df
