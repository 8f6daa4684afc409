"""Analyses over the clean postings: volumes, pay, trends, rankings and mixes.

Every job reads the raw snapshot, cleans it lazily and aggregates; counts are
partial-aggregated map-side, so a dominant agency or category costs one row
per task in the shuffle.  Windows only run over already aggregated rows (one
row per month, agency or category).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions import BAND_LABELS, floor_days_between, salary_band_order
from hirelens.operators.aggregates import count_where, with_median
from hirelens.operators.frames import (
    dense_rank_desc, group_counts, top_k, value_counts, with_period_change, with_share_of_total,
)
from hirelens.plans.cleaning import load_clean


def top_agencies(clean: DataFrame, k: int = 10) -> DataFrame:
    agg = clean.groupBy("agency_clean").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum(F.coalesce(F.col("number_of_positions"), F.lit(0.0))).alias("vacancies"),
    )
    return top_k(agg, k, [F.desc("postings"), F.asc_nulls_first("agency_clean")])


def top_agencies_by_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten agencies with most postings, with advertised vacancies (null agency is a group)."""
    return top_agencies(load_clean(spark, source_dir))


def top_categories_by_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten job categories with most postings (null category is a group)."""
    agg = group_counts(load_clean(spark, source_dir), ["job_category_clean"])
    return top_k(agg, 10, [F.desc("postings"), F.asc_nulls_first("job_category_clean")])


def salary_centre(clean: DataFrame, digits: int | None = 2) -> DataFrame:
    base = with_median(clean.agg(F.avg("salary_midpoint").alias("average_salary")), clean, [],
                       "salary_midpoint", "median_salary")
    m, a = F.col("median_salary"), F.col("average_salary")
    if digits is not None:
        m, a = F.round(m, digits), F.round(a, digits)
    return base.select(m.alias("median_salary"), a.alias("average_salary"))


def salary_median_and_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median and mean of all salary midpoints, rounded to cents."""
    return salary_centre(load_clean(spark, source_dir))


def monthly_posting_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings per month, the previous present month's count and the change in percent."""
    agg = group_counts(load_clean(spark, source_dir), ["posting_month"], drop_null=True)
    return with_period_change(agg, "posting_month", "postings").orderBy("posting_month")


def top_paying_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten categories with the highest average pay among those with ten or more salaried postings."""
    clean = load_clean(spark, source_dir).filter(F.col("salary_midpoint").isNotNull())
    agg = (clean.groupBy("job_category_clean")
           .agg(F.count(F.lit(1)).alias("postings"),
                F.round(F.avg("salary_midpoint"), 2).alias("average_salary"))
           .filter(F.col("postings") >= 10))
    return top_k(agg, 10, [F.desc("average_salary"), F.asc_nulls_first("job_category_clean")])


def salary_band_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings per salary band and each band's share of banded postings, lowest band first."""
    agg = group_counts(load_clean(spark, source_dir), ["salary_band"], drop_null=True)
    return (with_share_of_total(agg, "postings")
            .orderBy(salary_band_order("salary_band")))


def agency_salary_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average, minimum and maximum pay per agency with ten or more salaried postings."""
    clean = load_clean(spark, source_dir)
    agg = (clean.groupBy("agency_clean")
           .agg(F.count("salary_midpoint").alias("salaried_postings"),
                F.round(F.avg("salary_midpoint"), 2).alias("average_salary"),
                F.round(F.min("salary_midpoint"), 2).alias("minimum"),
                F.round(F.max("salary_midpoint"), 2).alias("maximum"))
           .filter(F.col("salaried_postings") >= 10))
    return agg.orderBy(F.desc("average_salary"), F.asc_nulls_first("agency_clean"))


def duplicate_posting_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate keys on more than one clean posting (null key is one group), most first."""
    agg = group_counts(load_clean(spark, source_dir), ["posting_key"], name="occurrences")
    return (agg.filter(F.col("occurrences") > 1)
            .orderBy(F.desc("occurrences"), F.asc_nulls_first("posting_key")))


def core_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and null counts of agency, title, category and salary midpoint."""
    clean = load_clean(spark, source_dir)
    return clean.agg(
        F.count(F.lit(1)).alias("rows_total"),
        count_where(F.col("agency_clean").isNull()).alias("agency_nulls"),
        count_where(F.col("business_title").isNull()).alias("title_nulls"),
        count_where(F.col("job_category_clean").isNull()).alias("category_nulls"),
        count_where(F.col("salary_midpoint").isNull()).alias("salary_nulls"),
    )


def invalid_salary_range_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean postings whose yearly range is reversed or negative."""
    amin, amax = F.col("annual_salary_min"), F.col("annual_salary_max")
    return load_clean(spark, source_dir).agg(
        count_where((amin > amax) | (amin < 0)).cast("long").alias("invalid_ranges"))


def category_rank_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings per month and category with the category's dense rank in its month."""
    agg = group_counts(load_clean(spark, source_dir), ["posting_month", "job_category_clean"])
    w = Window.partitionBy("posting_month").orderBy(F.desc("postings"))
    return (agg.withColumn("category_rank", F.dense_rank().over(w).cast("int"))
            .orderBy(F.asc_nulls_first("posting_month"), "category_rank",
                     F.asc_nulls_first("job_category_clean")))


def agency_volume_and_pay_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agencies ranked by posting volume and by average pay (no pay ranks last)."""
    agg = load_clean(spark, source_dir).groupBy("agency_clean").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg("salary_midpoint").alias("average_salary"))
    ranked = dense_rank_desc(dense_rank_desc(agg, "postings", "volume_rank"), "average_salary", "salary_rank")
    return (ranked.select("agency_clean", "postings", "average_salary", "volume_rank", "salary_rank")
            .orderBy("volume_rank", F.asc_nulls_first("agency_clean")))


def posting_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings per posting type (null is a group) and their share of all postings."""
    agg = group_counts(load_clean(spark, source_dir), ["posting_type"])
    return with_share_of_total(agg, "postings").orderBy(F.desc("postings"), F.asc_nulls_first("posting_type"))


def employment_type(indicator: str = "full_time_part_time_indicator"):
    c = F.col(indicator)
    return (F.when(c == "F", F.lit("Full-time")).when(c == "P", F.lit("Part-time"))
            .otherwise(F.lit("Unknown")))


def employment_type_by_experience(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings by full-time/part-time status and experience level, most first."""
    clean = load_clean(spark, source_dir).withColumn("employment_type", employment_type())
    agg = group_counts(clean, ["employment_type", "experience_level"])
    return agg.orderBy(F.desc("postings"), "employment_type", "experience_level")


def experience_level_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency table of experience levels."""
    return value_counts(load_clean(spark, source_dir), "experience_level")


def posting_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency table of posting types as cleaned (case kept), nulls left out."""
    return value_counts(load_clean(spark, source_dir), "posting_type")


def agency_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings and vacancies per agency and month, with the agency's month-over-month change."""
    clean = (load_clean(spark, source_dir)
             .filter(F.col("agency_clean").isNotNull() & F.col("posting_month").isNotNull()))
    agg = clean.groupBy("agency_clean", "posting_month").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum(F.coalesce(F.col("number_of_positions"), F.lit(0.0))).alias("vacancies"))
    return (with_period_change(agg, "posting_month", "postings", by=["agency_clean"])
            .orderBy("agency_clean", "posting_month"))


def agency_postings_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings, vacancies and exact median pay per agency and posting year, with the yearly change.

    For year-over-year reviews of each agency's hiring: ``prior_year`` is the
    agency's postings in its previous year with postings, ``yoy_pct`` the change
    in percent.  Rows without an agency or a posting date are left out.
    """
    clean = (load_clean(spark, source_dir)
             .filter(F.col("agency_clean").isNotNull() & F.col("posting_year").isNotNull()))
    keys = ["agency_clean", "posting_year"]
    agg = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum(F.coalesce(F.col("number_of_positions"), F.lit(0.0))).alias("vacancies"))
    agg = with_median(agg, clean, keys, "salary_midpoint", "median_salary")
    out = with_period_change(agg, "posting_year", "postings", by=["agency_clean"],
                             prior="prior_year", change="yoy_pct")
    return (out.select(*keys, "postings", "vacancies", F.round("median_salary", 2).alias("median_salary"),
                       "prior_year", "yoy_pct")
            .orderBy(*keys))


STALE_AFTER_DAYS = 365


def stale_open_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings still open on the snapshot date although posted more than a year before it.

    Open means no end date, or an end date after the snapshot (process) date.
    Such listings are usually ones nobody closed; ``age_days`` is the whole days
    from posting to snapshot, oldest first.  A plain filter, so it runs map-side
    before the final sort.
    """
    age = floor_days_between("posting_date", "process_date")
    still_open = F.col("post_until").isNull() | (F.col("post_until") > F.col("process_date"))
    return (load_clean(spark, source_dir)
            .select("posting_key", "job_id", "agency_clean", "business_title", "posting_date", "post_until",
                    "process_date", age.alias("age_days"))
            .filter(still_open & (F.col("age_days") > STALE_AFTER_DAYS))
            .orderBy(F.desc("age_days"), F.asc_nulls_first("posting_key")))


def days_open_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category: postings, postings with a span, median days open and reversed spans."""
    clean = load_clean(spark, source_dir)
    agg = clean.groupBy("job_category_clean").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count("days_open").alias("with_days"),
        count_where(F.col("days_open") < 0).alias("negative_spans"),
    )
    out = with_median(agg, clean, ["job_category_clean"], "days_open", "median_days_open")
    return out.select("job_category_clean", "postings", "with_days", "median_days_open", "negative_spans")


_BAND_NAMES = ["under_50k", "band_50k_75k", "band_75k_100k", "band_100k_150k", "over_150k"]


def salary_band_by_agency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-table of postings per agency and salary band, one column per band.

    Conditional counts in one aggregate (a fixed five-band pivot), so no second
    pass is needed to find the pivot values.
    """
    band = F.col("salary_band")
    aggs = [F.count(F.lit(1)).alias("postings")]
    aggs += [count_where(band == label).alias(name) for label, name in zip(BAND_LABELS, _BAND_NAMES)]
    aggs.append(count_where(band.isNull()).alias("no_band"))
    return load_clean(spark, source_dir).groupBy("agency_clean").agg(*aggs)


def postings_vs_positions_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category: rows, distinct keys, advertised positions and rows lacking a count."""
    from hirelens.operators.aggregates import count_distinct_with_null
    return load_clean(spark, source_dir).groupBy("job_category_clean").agg(
        F.count(F.lit(1)).alias("postings"),
        count_distinct_with_null("posting_key").alias("distinct_postings"),
        F.coalesce(F.sum("number_of_positions"), F.lit(0.0)).alias("advertised_positions"),
        count_where(F.col("number_of_positions").isNull()).alias("positions_missing"),
    )


def unknown_salary_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pay frequencies that cannot be annualised, with rows and rows that lose a stated salary."""
    freq = F.lower(F.col("salary_frequency"))
    clean = load_clean(spark, source_dir).filter(
        F.col("salary_frequency").isNull() | ~freq.isin("annual", "daily", "hourly"))
    return clean.groupBy("salary_frequency").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(F.col("salary_range_from").isNotNull() & F.col("salary_range_to").isNotNull())
        .alias("with_salary_values"),
    ).orderBy(F.desc("rows"), F.asc_nulls_first("salary_frequency"))


def approx_salary_quantiles_by_category(spark: SparkSession, source_dir: str,
                                        accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of the midpoint per category (rank error about 1/accuracy).

    ``percentile_approx`` keeps a bounded sketch per group and returns actual
    values of the group, so huge categories cost a fixed amount of memory.
    """
    clean = load_clean(spark, source_dir).filter(F.col("salary_midpoint").isNotNull())
    q = F.percentile_approx("salary_midpoint", [0.25, 0.5, 0.75], accuracy)
    return (clean.groupBy("job_category_clean")
            .agg(F.count(F.lit(1)).alias("salaried"), q.alias("_q"))
            .select("job_category_clean", "salaried",
                    F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


def approx_distinct_titles_by_agency(spark: SparkSession, source_dir: str,
                                     rsd: float = 0.01) -> DataFrame:
    """Estimated distinct lower-cased working titles per agency (HyperLogLog++)."""
    clean = load_clean(spark, source_dir).filter(
        F.col("agency_clean").isNotNull() & F.col("business_title").isNotNull())
    return clean.groupBy("agency_clean").agg(
        F.count(F.lit(1)).alias("postings"),
        F.greatest(F.approx_count_distinct(F.lower("business_title"), rsd), F.lit(1)).cast("long")
        .alias("distinct_titles"))


def approx_top_agencies(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Agencies holding at least ``min_share`` of all postings, with their counts and shares.

    Counting per agency is a partial aggregation: each task sends one row per
    agency it saw, so the shuffle is bounded by tasks x agencies however skewed
    the agencies are.  The counts are therefore exact, which satisfies any
    heavy-hitter error bound; the share filter then runs on the small result.
    """
    counts = group_counts(load_clean(spark, source_dir), ["agency_clean"])
    total = counts.agg(F.sum("postings")).scalar()
    return (counts.withColumn("_n", total)
            .filter(F.col("postings") >= F.lit(min_share) * F.col("_n"))
            .select("agency_clean", "postings",
                    (F.lit(100.0) * F.col("postings") / F.col("_n")).alias("share_pct"))
            .orderBy(F.desc("postings"), F.asc_nulls_first("agency_clean")))
