"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from hirelens.session import checkpoint_root

#: Whether Spark drops what a query has shuffled when the query ends, not only after garbage collection.
DROP_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark, name: str) -> str:
    """Path of a folder, not yet made, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read back: computed once, and safe from lost executors.

    What was shuffled for it leaves the disks at once, as nothing reads it again.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(DROP_SHUFFLED)
    spark.conf.set(DROP_SHUFFLED, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLED, before)
    return spark.read.schema(df.schema).parquet(path)
