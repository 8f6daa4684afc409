"""Row-returning quality checks and raw-table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions import clean_text, is_missing_marker
from hirelens.operators.aggregates import count_where
from hirelens.operators.frames import share_pct
from hirelens.plans.cleaning import load_clean
from hirelens.sources.tables import read_posting_raw


def _blank(col: str):
    return F.col(col).isNull() | (F.trim(F.col(col)) == "")


def dq_missing_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of clean postings missing an id, a title, an agency or a midpoint (blank = missing)."""
    return load_clean(spark, source_dir).agg(
        count_where(F.col("job_id").isNull()).alias("missing_job_ids"),
        count_where(_blank("business_title")).alias("missing_titles"),
        count_where(_blank("agency_clean")).alias("missing_agencies"),
        count_where(F.col("salary_midpoint").isNull()).alias("missing_salary_midpoints"),
    )


def dq_bad_salary_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean postings with a reversed or negative yearly range, with the source numbers."""
    amin, amax = F.col("annual_salary_min"), F.col("annual_salary_max")
    return (load_clean(spark, source_dir).filter((amin > amax) | (amin < 0))
            .select("posting_key", "salary_range_from", "salary_range_to", "salary_frequency"))


def dq_bad_date_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean postings without a posting date or ending before they were posted."""
    pd_, pu = F.col("posting_date"), F.col("post_until")
    return (load_clean(spark, source_dir).filter(pd_.isNull() | (pu.isNotNull() & (pu < pd_)))
            .select("posting_key", "posting_date", "post_until"))


def dq_salary_outliers(spark: SparkSession, source_dir: str, threshold: float = 300000) -> DataFrame:
    """Clean postings whose midpoint exceeds ``threshold``, highest first, for review."""
    return (load_clean(spark, source_dir).filter(F.col("salary_midpoint") > threshold)
            .select("posting_key", "business_title", "salary_midpoint")
            .orderBy(F.desc("salary_midpoint"), F.asc_nulls_first("posting_key")))


def dq_category_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean category values that still start or end with a space, with their rows."""
    c = F.col("job_category_clean")
    return (load_clean(spark, source_dir).filter(c != F.trim(c))
            .groupBy("job_category_clean").agg(F.count(F.lit(1)).alias("postings"))
            .orderBy(F.desc("postings"), "job_category_clean"))


def raw_null_profile(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` raw columns with most missing values (null, empty or a marker), with share."""
    raw = read_posting_raw(spark, source_dir)
    cols = raw.columns
    wide = raw.agg(F.count(F.lit(1)).alias("_rows"),
                   *[count_where(is_missing_marker(c)).alias(f"m{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', m{i}" for i, c in enumerate(cols))
    long = wide.selectExpr("_rows", f"stack({len(cols)}, {pairs}) as (column_name, missing)")
    return (long.select("column_name", F.col("missing").cast("long"),
                        share_pct(F.col("missing"), F.col("_rows")).alias("pct"))
            .orderBy(F.desc("missing"), "column_name").limit(k))


def raw_shape_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, column count and column names of the raw snapshot as delivered."""
    raw = read_posting_raw(spark, source_dir)
    return raw.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(raw.columns)).cast("int").alias("columns"),
        F.array(*[F.lit(c) for c in raw.columns]).alias("column_names"))


def agency_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw spellings per cleaned agency name, with the most common spelling.

    Two aggregations: (clean, raw) counts, then per clean name the number of
    spellings and the spelling with most rows (ties to the smallest text),
    chosen with ``min_by`` on a (-rows, text) ordering, which merges partially.
    """
    raw = read_posting_raw(spark, source_dir)
    mapped = raw.select(F.col("agency").alias("raw"), F.upper(clean_text("agency")).alias("agency_clean"))
    pairs = (mapped.filter(F.col("agency_clean").isNotNull())
             .groupBy("agency_clean", "raw").agg(F.count(F.lit(1)).alias("n")))
    return pairs.groupBy("agency_clean").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("variants"),
        F.min_by("raw", F.struct(-F.col("n"), F.col("raw"))).alias("most_common_raw"),
    )


def top_category_by_agency_with_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per agency, every category with the largest number of rows, joined by ', '."""
    from hirelens.operators.frames import modes_with_ties
    clean = load_clean(spark, source_dir).filter(
        F.col("agency_clean").isNotNull() & F.col("job_category_clean").isNotNull())
    counts = clean.groupBy("agency_clean", "job_category_clean").agg(F.count(F.lit(1)).alias("postings"))
    return (modes_with_ties(counts, ["agency_clean"], "job_category_clean", "postings", "top_categories")
            .select("agency_clean", "top_categories", "postings").orderBy("agency_clean"))
