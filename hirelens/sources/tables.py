"""Reading the delivered tables.

A source folder holds one parquet dataset per table (``<dir>/<name>.parquet``,
a file or a folder of part files).  All readers are lazy: filters and column
selections of the jobs reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def read_posting_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw snapshot: one all-text row per delivered posting."""
    return read_table(spark, source_dir, "posting_raw")


def read_posting_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh deliveries: posting columns plus feed_offset, batch_id, received_at."""
    return read_table(spark, source_dir, "posting_refresh")


def read_csv_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed CSV files: file_name, received_at and the whole text as payload."""
    return read_table(spark, source_dir, "csv_drop")
