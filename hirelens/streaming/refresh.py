"""Streaming jobs over the refresh feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.plans.refresh import FEED_COLUMNS, version_preference
from hirelens.plans.cleaning import clean_rows
from hirelens.schema import POSTING_COLUMNS
from hirelens.sources.keyed import KeyedTable, replaced
from hirelens.sources.versioned import versions, write_version
from hirelens.streaming.feeds import read_stream, run_available, stream_root

LATEST_COLUMNS = ["posting_key", "posting_updated", "feed_offset", "batch_id", "agency_clean",
                  "salary_midpoint", "versions_received"]


def _buckets(spark: SparkSession) -> int:
    """Key buckets of a new result table, of which a trigger rewrites those it touches: as many as a shuffle has parts."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Streaming aggregate: the newest version per key and the number of versions seen.

    The state store holds one row per key; ``min_by`` over the version
    preference is order-independent, so a late, older version never replaces a
    newer one.
    """
    versions = (rows.filter(F.col("posting_key").isNotNull())
                .withColumn("source_feed_offset", F.col("feed_offset"))
                .withColumn("_from_refresh", F.lit(1)))
    payload = F.struct("posting_updated", "feed_offset", "batch_id", "agency_clean", "salary_midpoint")
    return versions.groupBy("posting_key").agg(
        F.min_by(payload, version_preference()).alias("_v"),
        F.count(F.lit(1)).alias("versions_received"),
    ).select("posting_key", "_v.*", "versions_received")


def stream_refresh_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest version of each posting from the refresh feed, kept up to date by a stream.

    Every trigger replaces the keys that it changed in the result table.
    """
    root = stream_root(spark, "stream_refresh_latest", source_dir)
    table = KeyedTable(spark, f"{root}/table", ["posting_key"])
    feed = clean_rows(read_stream(spark, source_dir, "posting_refresh"), keep=FEED_COLUMNS)

    def write(batch: DataFrame, epoch: int) -> None:
        table.update(batch.select(*LATEST_COLUMNS), replaced(table.keys), epoch, _buckets(spark))

    writer = latest_per_key(feed).writeStream.outputMode("update").foreachBatch(write)
    run_available(writer, f"{root}/checkpoint")
    return _result(table, ", ".join([
        "posting_key string", "posting_updated timestamp_ntz", "feed_offset bigint", "batch_id bigint",
        "agency_clean string", "salary_midpoint double", "versions_received bigint"]))


def _result(table: KeyedTable, ddl: str) -> DataFrame:
    df = table.read()
    return df if df is not None else table.spark.createDataFrame([], ddl)


def stream_daily_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh deliveries per arrival day and agency, counted by a stream.

    The streaming state is one counter per (day, agency, key), spread over the
    shuffle by all three columns, so a dominant agency or day is not one task.
    Rows per day and agency and distinct keys are sums over that table; no
    watermark drops late rows, each counts toward its own arrival day.
    """
    root = stream_root(spark, "stream_daily_intake", source_dir)
    feed = clean_rows(read_stream(spark, source_dir, "posting_refresh"), keep=FEED_COLUMNS)
    keys = ["received_day", "agency_clean", "posting_key"]
    table = KeyedTable(spark, f"{root}/table", keys)
    counts = (feed.withColumn("received_day", F.to_date("received_at"))
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")))

    def write(batch: DataFrame, epoch: int) -> None:
        table.update(batch, replaced(keys), epoch, _buckets(spark))

    run_available(counts.writeStream.outputMode("update").foreachBatch(write), f"{root}/checkpoint")
    rows = _result(table, "received_day date, agency_clean string, posting_key string, rows bigint")
    return rows.groupBy("received_day", "agency_clean").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count("posting_key").cast("long").alias("distinct_keys"),
    )


DEDUPED_COLUMNS = ["first_feed_offset"] + POSTING_COLUMNS + ["first_batch_id", "deliveries"]


def _deliveries(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.unionByName(new).groupBy("version").agg(
        F.min("first_feed_offset").alias("first_feed_offset"), F.min_by("first_batch_id", "first_feed_offset").alias("first_batch_id"),
        F.sum("deliveries").alias("deliveries"))


def dedupe_batch(batch: DataFrame, root: str, epoch: int) -> None:
    """Append the versions of a micro-batch that no earlier one had, and count the deliveries of all.

    Which versions are new follows from the counts before this micro-batch, so
    one that is repeated after a failure appends the same versions again, and
    readers take one copy of each micro-batch.
    """
    spark = batch.sparkSession
    counts = KeyedTable(spark, f"{root}/counts", ["version"])
    # Nulls are left out of the JSON text, so they differ from empty text and equal each other.
    found = (batch.withColumn("version", F.sha2(F.to_json(F.struct(*POSTING_COLUMNS)), 256)).groupBy("version").agg(
        F.min("feed_offset").alias("first_feed_offset"), F.min_by("batch_id", "feed_offset").alias("first_batch_id"),
        F.count(F.lit(1)).alias("deliveries"), *(F.first(c).alias(c) for c in POSTING_COLUMNS)))
    seen = counts.read(before=epoch)
    new = found if seen is None else found.join(seen.select("version"), "version", "left_anti")
    write_version(new.select("version", *POSTING_COLUMNS), f"{root}/versions", epoch)
    counts.update(found.select("version", "first_feed_offset", "first_batch_id", "deliveries"), _deliveries, epoch, _buckets(spark))


def deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """All versions that ``dedupe_batch`` has kept under ``root``, each with its first delivery and their number."""
    counts = KeyedTable(spark, f"{root}/counts", ["version"]).read()
    if counts is None:
        return spark.createDataFrame([], ", ".join(["first_feed_offset bigint", *(f"{c} string" for c in POSTING_COLUMNS), "first_batch_id bigint", "deliveries bigint"]))
    return spark.read.parquet(*versions(spark, f"{root}/versions").values()).join(counts, "version").select(*DEDUPED_COLUMNS)


def stream_dedupe_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct delivered version of the feed once, with first offset, batch and deliveries.

    A version is the 24 posting columns as delivered (nulls equal).  Its row is
    appended once; the number of its deliveries lives in a small table beside.
    """
    root = stream_root(spark, "stream_dedupe_deliveries", source_dir)
    feed = read_stream(spark, source_dir, "posting_refresh")
    run_available(feed.writeStream.foreachBatch(lambda batch, epoch: dedupe_batch(batch, root, epoch)), f"{root}/checkpoint")
    return deduplicated(spark, root)
