"""Side outputs: publishing twice, the CSV round trip, summary text, streaming restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F
from hirelens.sources.tables import read_posting_refresh
from hirelens.sources.versioned import versions
from hirelens.streaming.feeds import stream_root
from hirelens.streaming.refresh import stream_daily_intake, stream_dedupe_deliveries, stream_refresh_latest
from tests.conftest import data_dir


def test_streams_resume_without_double_counting(spark):
    # A private copy of the feed split into two files: the stream sees the first,
    # stops, then resumes and must count only the second.
    src = tempfile.mkdtemp(prefix="run-stream-")
    feed = spark.read.parquet(os.path.join(data_dir("sf0.01"), "posting_refresh.parquet"))
    folder = os.path.join(src, "posting_refresh.parquet")
    os.makedirs(folder)

    def drop_file(rows, name):
        staging = tempfile.mkdtemp(prefix="run-stage-")
        rows.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "t"))
        part = [f for f in os.listdir(os.path.join(staging, "t")) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(staging, "t", part), os.path.join(folder, name))

    drop_file(feed.filter(F.col("batch_id") <= 15), "a.parquet")
    first = stream_refresh_latest(spark, src).agg(F.sum("versions_received")).first()[0]
    first_days = stream_daily_intake(spark, src).agg(F.sum("rows")).first()[0]
    drop_file(feed.filter(F.col("batch_id") > 15), "b.parquet")
    total = stream_refresh_latest(spark, src).agg(F.sum("versions_received")).first()[0]
    again = stream_refresh_latest(spark, src).agg(F.sum("versions_received")).first()[0]
    days = stream_daily_intake(spark, src).agg(F.sum("rows")).first()[0]
    assert first < total == again
    assert first_days < days == feed.count()
    assert total <= feed.count()


def _updates_for_five_files(spark, job, table):
    """Updates of a stream's result table for a feed that waits in five files."""
    folder = tempfile.mkdtemp(prefix="run-backlog-")
    read_posting_refresh(spark, data_dir("sf0.001")).repartition(5).write.parquet(f"{folder}/posting_refresh.parquet")
    job(spark, folder)
    return len(versions(spark, f"{stream_root(spark, job.__name__, folder)}/{table}/manifest"))


def test_waiting_files_of_deliveries_are_taken_in_by_one_update(spark):
    assert _updates_for_five_files(spark, stream_dedupe_deliveries, "counts") == 1


def test_waiting_files_are_counted_for_the_daily_intake_by_one_update(spark):
    assert _updates_for_five_files(spark, stream_daily_intake, "table") == 1


def test_waiting_files_reach_the_newest_versions_by_one_update(spark):
    assert _updates_for_five_files(spark, stream_refresh_latest, "table") == 1
