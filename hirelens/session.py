"""Session helpers: building a session and locating shared output folders."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.hirelens.outputDir"


def build_session(app_name: str = "hirelens", master: str | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    On a cluster the master and resources come from ``spark-submit``; the
    settings here are the ones the jobs rely on: adaptive execution (partition
    coalescing and skew-join splitting), time stamps without a zone, and no
    web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def output_root(spark: SparkSession) -> str:
    """Shared folder for the jobs' side outputs (tables, exports, reports).

    ``spark.hirelens.outputDir`` wins; otherwise a ``hirelens`` folder under the
    cluster's ``spark.checkpoint.dir``.  Only a local-mode session without a
    checkpoint folder gets a fresh temporary one, since a machine-local folder
    is useless to executors on other hosts.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/hirelens"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, set only for local sessions."""
    ck = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not ck:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        ck = tempfile.mkdtemp(prefix="hirelens-ck-")
        spark.conf.set("spark.checkpoint.dir", ck)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(ck)
    return ck.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``.

    Every run writes below its own folder, so no run ever has to delete what
    an earlier run wrote.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    path = f"{output_root(spark)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
