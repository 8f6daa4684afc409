"""Derived tables written once per source snapshot and reused.

The clean postings table (and the cleaned refresh feed) feed dozens of jobs.
Instead of re-running the deduplicating shuffle in each, it is written once as
parquet under the output root and read back by every later job: the write
cuts the lineage, survives lost executors, and lets later scans prune columns
(an analysis reading two columns never touches the long description text).

The table is keyed by a fingerprint of the source files (path, size and
modification time of every file) and by ``FORMAT``, the version of the
cleaning rules; a changed source or changed rules get a new table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hirelens.session import output_root
from hirelens.sources.versioned import latest_version, write_version

# Version of the cleaning rules; bump when they change.
FORMAT = 3


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash of the file listing under ``path`` (a file or a folder)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        st = it.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    h = hashlib.sha1()
    for e in sorted(entries):
        h.update(e.encode())
    return h.hexdigest()[:16]


def materialized_path(spark: SparkSession, kind: str, source_path: str,
                      build: Callable[[], DataFrame]) -> str:
    """Folder of the derived table ``kind`` of ``source_path``, written first if absent."""
    root = f"{output_root(spark)}/derived/{kind}/f{FORMAT}-{fingerprint(spark, source_path)}"
    existing = latest_version(spark, root)
    if existing is not None:
        return existing
    write_version(build(), root, 0)
    return latest_version(spark, root)


def materialized(spark: SparkSession, kind: str, source_path: str,
                 build: Callable[[], DataFrame]) -> DataFrame:
    """The derived table ``kind`` of ``source_path``, written first if absent."""
    return spark.read.parquet(materialized_path(spark, kind, source_path, build))
