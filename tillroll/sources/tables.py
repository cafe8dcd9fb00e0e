"""Parquet tables laid out as one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; a missing table raises Spark's PATH_NOT_FOUND error."""
    return spark.read.parquet(table_path(folder, name))
