"""Jobs that expose the individual cleaning steps and their counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions import parse_number, parse_timestamp
from hirelens.operators.aggregates import count_distinct_with_null
from hirelens.plans.cleaning import (
    COPIES, clean_snapshot, clean_with_copies, deduplicate, load_clean, quality_report_frame, standardise,
)
from hirelens.schema import DATE_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS
from hirelens.session import new_run_dir
from hirelens.sources.sinks import write_json
from hirelens.sources.tables import read_posting_raw


def standardise_text_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """job_id and the 11 text fields after white-space clean-up and marker removal."""
    std = standardise(read_posting_raw(spark, source_dir))
    return std.select("job_id", *TEXT_COLUMNS)


def parse_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """job_id and the vacancy count and salary range as numbers (null if unparseable)."""
    raw = read_posting_raw(spark, source_dir)
    return raw.select("job_id", *[parse_number(c).alias(c) for c in NUMERIC_COLUMNS])


def parse_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """job_id and the four dates as TIMESTAMP_NTZ (null if unparseable)."""
    raw = read_posting_raw(spark, source_dir)
    return raw.select("job_id", *[parse_timestamp(c).alias(c) for c in DATE_COLUMNS])


def annualise_salary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per clean posting: yearly salary range, its validity and midpoint."""
    return load_clean(spark, source_dir).select(
        "posting_key", "salary_frequency", "annual_salary_min", "annual_salary_max",
        "salary_valid", "salary_midpoint")


def salary_band_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per clean posting: midpoint and its right-closed pay band."""
    return load_clean(spark, source_dir).select("posting_key", "salary_midpoint", "salary_band")


def days_open(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per clean posting: posting date, end date and whole days open (floored)."""
    return load_clean(spark, source_dir).select(
        "posting_key", "posting_date",
        F.coalesce("post_until", "process_date").alias("end_date"), "days_open")


def posting_key_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per clean posting: job id, cleaned posting type and the candidate key."""
    return load_clean(spark, source_dir).select("job_id", "posting_type", "posting_key")


def exact_duplicate_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows, distinct standardised rows and the exact copies removed."""
    groups = clean_snapshot(spark, source_dir)
    return groups.agg(
        F.coalesce(F.sum(COPIES), F.lit(0)).cast("long").alias("source_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).withColumn("duplicates_removed", F.col("source_rows") - F.col("distinct_rows"))


def surplus_key_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows beyond the first per candidate key (null key counts as one key)."""
    clean = load_clean(spark, source_dir)
    return clean.agg(
        F.count(F.lit(1)).cast("long").alias("cleaned_rows"),
        count_distinct_with_null("posting_key").cast("long").alias("distinct_keys"),
    ).withColumn("surplus_keys", F.col("cleaned_rows") - F.col("distinct_keys"))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one-row cleaning report of the raw snapshot, written as a JSON document and read back."""
    report = quality_report_frame(read_posting_raw(spark, source_dir), clean_snapshot(spark, source_dir))
    path = f"{new_run_dir(spark, 'quality_report')}/quality_report"
    write_json(report, path)
    return spark.read.schema(report.schema).json(path)


def coercion_loss_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per numeric and date column: delivered values, parsed values and values lost."""
    raw = read_posting_raw(spark, source_dir)
    cols = NUMERIC_COLUMNS + DATE_COLUMNS
    parsers = {**{c: parse_number for c in NUMERIC_COLUMNS}, **{c: parse_timestamp for c in DATE_COLUMNS}}
    aggs = []
    for c in cols:
        aggs.append(F.count(c).alias(f"r_{c}"))
        aggs.append(F.count(parsers[c](c)).alias(f"p_{c}"))
    wide = raw.agg(*aggs)
    stacked = ", ".join(f"'{c}', r_{c}, p_{c}" for c in cols)
    long = wide.selectExpr(f"stack({len(cols)}, {stacked}) as (column_name, raw_non_null, parsed_non_null)")
    return long.select(
        "column_name",
        F.col("raw_non_null").cast("long"),
        F.col("parsed_non_null").cast("long"),
        (F.col("raw_non_null") - F.col("parsed_non_null")).cast("long").alias("lost"),
    )


def clean_postings_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean postings table computed lazily, without writing it."""
    return load_clean(spark, source_dir)


__all__ = [
    "standardise_text_fields", "parse_numbers", "parse_timestamps", "annualise_salary",
    "salary_band_assignment", "days_open", "posting_key_build", "exact_duplicate_removal",
    "surplus_key_count", "quality_report", "coercion_loss_counts", "clean_postings_view",
    "clean_with_copies",
]
