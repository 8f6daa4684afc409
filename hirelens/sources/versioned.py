"""Versioned parquet tables: replaced without deleting anything.

Each write produces a complete new version folder ``<root>/v=<n>-<id>``; a
version counts once its ``_SUCCESS`` marker exists, and readers take the
completed version with the highest ``n``.  A micro-batch replayed after a
failure writes another folder for the same ``n`` with the same content, so
replays are harmless, and a half-written folder is never read.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)-[0-9a-f]+$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, the same from every working directory."""
    fs, jpath = _fs(spark, path)
    return fs.makeQualified(jpath).toString()


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in the folder ``path``; none if it is missing."""
    fs, jpath = _fs(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath)) if fs.exists(jpath) else []


def versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Path of a completed version under ``root`` for each number; replays of one number are equal."""
    found: dict[int, str] = {}
    for name in children(spark, root):
        m = _VERSION.match(name)
        if m and int(m.group(1)) not in found and exists(spark, f"{root}/{name}/_SUCCESS"):
            found[int(m.group(1))] = f"{root}/{name}"
    return found


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Path of the newest completed version under ``root`` (with a number below ``before``), if any."""
    found = {n: path for n, path in versions(spark, root).items() if before is None or n < before}
    return found[max(found)] if found else None


def write_version(df: DataFrame, root: str, n: int) -> str:
    path = f"{root}/v={n:012d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path
