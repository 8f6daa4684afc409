"""From the raw snapshot to the clean postings table and its quality report.

Cleaning is one projection (text clean-up, parsing), one aggregation that keeps
one row per distinct row and counts its copies, and one projection of derived
columns.  The only shuffle is the deduplication; for the stored snapshot it
moves short digests and the rows that may have copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions import (
    annual_factor, clean_text, floor_days_between, month_bucket, parse_number,
    parse_timestamp, salary_band,
)
from hirelens.operators.aggregates import count_distinct_with_null, count_where, one_row_join
from hirelens.schema import (
    CLEAN_COLUMNS, DATE_COLUMNS, FIELDS_CLEANED, NUMERIC_COLUMNS, POSTING_COLUMNS,
    REQUIRED_COLUMNS, TEXT_COLUMNS, require_columns,
)
from hirelens.session import new_run_dir
from hirelens.sources.tables import read_posting_raw

# Marks rows whose source file had no posting_type column at all.
ABSENT_POSTING_TYPE = "_posting_type_absent"
COPIES = "_copies"


def _with_all_columns(raw: DataFrame) -> DataFrame:
    """Add absent posting columns as null text so every step sees all 24."""
    missing = [c for c in POSTING_COLUMNS if c not in raw.columns]
    if "posting_type" in missing and ABSENT_POSTING_TYPE not in raw.columns:
        raw = raw.withColumn(ABSENT_POSTING_TYPE, F.lit(True))
    for c in missing:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    return raw


def standardise(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean the 11 text fields and parse the 3 numbers and 4 dates.

    Other posting columns pass through unchanged; ``keep`` columns (for
    example ``file_name`` or ``feed_offset``) are carried in front.
    """
    require_columns(raw.columns, REQUIRED_COLUMNS, "posting table")
    raw = _with_all_columns(raw)
    exprs: list[Column] = [F.col(c) for c in keep]
    if ABSENT_POSTING_TYPE in raw.columns and ABSENT_POSTING_TYPE not in keep:
        exprs.append(F.col(ABSENT_POSTING_TYPE))
    for c in POSTING_COLUMNS:
        if c in TEXT_COLUMNS:
            exprs.append(clean_text(c).alias(c))
        elif c in NUMERIC_COLUMNS:
            exprs.append(parse_number(c).alias(c))
        elif c in DATE_COLUMNS:
            exprs.append(parse_timestamp(c).alias(c))
        else:
            exprs.append(F.col(c))
    return raw.select(*exprs)


def deduplicate(std: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct row (nulls equal), with its number of copies.

    ``by`` columns are part of the identity, so copies are only merged within
    the same value of ``by`` (for example within one landed file).  Partial
    aggregation merges copies map-side, so a row repeated millions of times
    costs one shuffled row per task.
    """
    keys = list(by) + POSTING_COLUMNS
    if ABSENT_POSTING_TYPE in std.columns:
        keys.append(ABSENT_POSTING_TYPE)
    return std.groupBy(*keys).agg(F.count(F.lit(1)).alias(COPIES))


def add_derived(df: DataFrame) -> DataFrame:
    """Append the 12 derived columns to standardised rows."""
    factor = annual_factor("salary_frequency")
    amin = F.col("salary_range_from") * factor
    amax = F.col("salary_range_to") * factor
    valid = (amin.isNotNull() & amax.isNotNull() & (amin <= amax) & (amin >= 0))
    if ABSENT_POSTING_TYPE in df.columns:
        type_part = F.when(F.col(ABSENT_POSTING_TYPE), F.lit("Unknown")).otherwise(F.col("posting_type"))
    else:
        type_part = F.col("posting_type")
    out = (
        df.withColumn("agency_clean", F.upper("agency"))
        .withColumn("job_category_clean", F.regexp_replace("job_category", r"\s*&\s*", " & "))
        .withColumn("annual_salary_min", amin)
        .withColumn("annual_salary_max", amax)
        .withColumn("salary_valid", valid)
        .withColumn("salary_midpoint",
                    F.when(F.col("salary_valid"),
                           (F.col("annual_salary_min") + F.col("annual_salary_max")) / 2))
        .withColumn("salary_band", salary_band("salary_midpoint"))
        .withColumn("posting_month", month_bucket("posting_date"))
        .withColumn("posting_year", F.year("posting_date"))
        .withColumn("days_open",
                    floor_days_between("posting_date", F.coalesce("post_until", "process_date")))
        .withColumn("experience_level", F.coalesce(F.col("career_level"), F.lit("Not specified")))
        .withColumn("posting_key", F.concat(F.col("job_id"), F.lit("|"), type_part))
    )
    return out


def clean_with_copies(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Clean rows plus ``by`` columns and the copy count of each clean row."""
    return add_derived(deduplicate(standardise(raw, keep=by), by=by))


def clean_by_digest(raw: DataFrame, folder: str) -> DataFrame:
    """The rows of ``clean_with_copies``, for a large snapshot: only rows that may have copies are shuffled.

    The standardised rows are written to ``folder`` once, with a short digest.
    A row whose digest occurs once has no copy and stays in its task; the few
    others are compared on all columns.
    """
    spark, digest = raw.sparkSession, "_row_digest"
    rows = standardise(raw)
    rows.withColumn(digest, F.xxhash64(*rows.columns)).write.parquet(f"{folder}/standardised")
    rows = spark.read.parquet(f"{folder}/standardised")
    rows.groupBy(digest).count().filter("count > 1").select(digest).write.parquet(f"{folder}/repeated")
    repeated = spark.read.schema(f"{digest} long").parquet(f"{folder}/repeated")
    copied = deduplicate(rows.join(repeated, digest, "left_semi").drop(digest))
    single = rows.join(repeated, digest, "left_anti").drop(digest).withColumn(COPIES, F.lit(1).cast("long"))
    return add_derived(copied.unionByName(single))


def clean_frame(raw: DataFrame) -> DataFrame:
    """The clean postings table (36 columns) of a raw snapshot, lazily."""
    return clean_with_copies(raw).select(*CLEAN_COLUMNS)


def clean_rows(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rows cleaned like the snapshot but not deduplicated (feeds, batches)."""
    return add_derived(standardise(raw, keep=keep)).select(*keep, *CLEAN_COLUMNS)


def clean_snapshot_path(spark: SparkSession, source_dir: str) -> str:
    """Folder of the clean postings (with copy counts) of a source folder, written once.

    See ``hirelens.sources.materialize``: the deduplication runs once per
    snapshot; every job afterwards scans the written table.
    """
    from hirelens.sources.materialize import materialized_path
    from hirelens.sources.tables import table_path

    return materialized_path(spark, "clean_postings", table_path(source_dir, "posting_raw"),
                             lambda: clean_by_digest(read_posting_raw(spark, source_dir), new_run_dir(spark, "clean_snapshot")))


def clean_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean postings of a source folder with copy counts (materialised once)."""
    return spark.read.parquet(clean_snapshot_path(spark, source_dir))


def load_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean postings table (36 columns) of a source folder."""
    return clean_snapshot(spark, source_dir).select(*CLEAN_COLUMNS)


# ---------------------------------------------------------------- quality report

def invalid_date_counts(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` group: source rows and, per date column, values lost in parsing."""
    raw = _with_all_columns(raw)
    aggs = [F.count(F.lit(1)).alias("source_rows")]
    for c in DATE_COLUMNS:
        aggs.append(count_where(F.col(c).isNotNull() & parse_timestamp(c).isNull()).alias(f"_bad_{c}"))
    grouped = raw.groupBy(*by).agg(*aggs)
    return grouped.select(
        *by, "source_rows",
        F.create_map(*[x for c in DATE_COLUMNS for x in (F.lit(c), F.col(f"_bad_{c}"))]).alias("invalid_dates"),
    )


def clean_side_counts(clean_copies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` group: the report counters computed on deduplicated rows."""
    amin, amax = F.col("annual_salary_min"), F.col("annual_salary_max")
    return clean_copies.groupBy(*by).agg(
        F.count(F.lit(1)).alias("cleaned_rows"),
        F.sum(F.col(COPIES) - 1).alias("exact_duplicates_removed"),
        (F.count(F.lit(1)) - count_distinct_with_null("posting_key")).alias("duplicate_posting_keys"),
        count_where(F.col("business_title").isNull()).alias("missing_job_titles"),
        count_where(F.col("agency_clean").isNull()).alias("missing_agencies"),
        count_where(F.col("salary_range_from").isNull() | F.col("salary_range_to").isNull())
        .alias("missing_salary_components"),
        count_where((amin > amax) | (amin < 0)).alias("invalid_salary_ranges"),
        count_where(F.col("salary_midpoint") > 300000).alias("salary_midpoint_over_300k"),
    )


QUALITY_COLUMNS = [
    "source_rows", "cleaned_rows", "exact_duplicates_removed", "duplicate_posting_keys",
    "missing_job_titles", "missing_agencies", "missing_salary_components",
    "invalid_salary_ranges", "salary_midpoint_over_300k", "invalid_dates",
    "row_reconciliation_passed", "fields_cleaned_or_standardized",
]


def quality_report_frame(raw: DataFrame, clean_copies: DataFrame | None = None) -> DataFrame:
    """One row of cleaning counts for a raw snapshot.

    Source rows and date losses are counted on the raw rows; the other counters
    on the deduplicated rows (``clean_copies``, computed from ``raw`` when not
    given); reconciliation compares the independent counts.
    """
    source = invalid_date_counts(raw)
    clean = clean_side_counts(clean_copies if clean_copies is not None else clean_with_copies(raw))
    both = one_row_join(source, clean)
    return both.select(
        F.col("source_rows").cast("long"),
        F.col("cleaned_rows").cast("long"),
        F.coalesce(F.col("exact_duplicates_removed"), F.lit(0)).cast("long").alias("exact_duplicates_removed"),
        *[F.col(c).cast("long") for c in QUALITY_COLUMNS[3:9]],
        "invalid_dates",
        (F.col("source_rows") == F.col("cleaned_rows") + F.coalesce(F.col("exact_duplicates_removed"), F.lit(0)))
        .alias("row_reconciliation_passed"),
        F.lit(FIELDS_CLEANED).cast("long").alias("fields_cleaned_or_standardized"),
    )
