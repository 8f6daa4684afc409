"""Streaming readers and the shared run helper."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hirelens.session import output_root
from hirelens.sources.tables import table_path
from hirelens.sources.versioned import exists, qualified


def stream_root(spark: SparkSession, job: str, source_dir: str) -> str:
    """Folder holding a streaming job's checkpoint and result tables for one source."""
    tag = hashlib.sha1(qualified(spark, source_dir).encode()).hexdigest()[:12]
    return f"{output_root(spark)}/streams/{job}/{tag}"


def read_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The delivered table ``name`` as a stream of its parquet files.

    New files dropped into the table's folder are picked up as they arrive, all
    that are waiting by one trigger: each trigger rewrites most of its result
    table, so a backlog taken file by file would cost the square of its size.  A
    table stored as one parquet file is read through its parent folder with a
    file-name filter.
    """
    path = table_path(source_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if exists(spark, path) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived, then stop (progress kept in ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
