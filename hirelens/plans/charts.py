"""Chart-ready series and exploration tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators.aggregates import count_distinct_with_null, median_by, with_median
from hirelens.operators.frames import group_counts, histogram, top_k
from hirelens.plans.cleaning import load_clean


def _top_counts(clean: DataFrame, key: str, k: int) -> DataFrame:
    counts = group_counts(clean, [key], drop_null=True)
    # Top k by count (ties by key), then shown smallest first as a bar chart does.
    return top_k(counts, k, [F.desc("postings"), F.asc(key)]).orderBy("postings", F.desc(key))


def chart_top_agencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifteen agencies with most postings, in display order (smallest bar first)."""
    return _top_counts(load_clean(spark, source_dir), "agency_clean", 15)


def chart_top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifteen categories with most postings, in display order (smallest bar first)."""
    return _top_counts(load_clean(spark, source_dir), "job_category_clean", 15)


def chart_postings_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings per month present, in calendar order."""
    return group_counts(load_clean(spark, source_dir), ["posting_month"], drop_null=True).orderBy("posting_month")


def _top_medians(clean: DataFrame, key: str, k: int) -> DataFrame:
    med = median_by(clean.filter(F.col(key).isNotNull()), [key], "salary_midpoint", "median_salary")
    return top_k(med, k, [F.desc("median_salary"), F.asc(key)]).orderBy("median_salary", F.desc(key))


def chart_category_median_salary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifteen categories with the highest median midpoint, smallest bar first."""
    return _top_medians(load_clean(spark, source_dir), "job_category_clean", 15)


def chart_agency_median_salary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifteen agencies with the highest median midpoint, smallest bar first."""
    return _top_medians(load_clean(spark, source_dir), "agency_clean", 15)


def salary_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thirty equal-width bins of midpoints between 0 and 300,000, empty bins included."""
    return histogram(load_clean(spark, source_dir), "salary_midpoint", 30, 0, 300000)


def eda_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings, advertised positions, agencies, categories, mean and median pay (unrounded)."""
    clean = load_clean(spark, source_dir)
    base = clean.agg(
        F.count(F.lit(1)).alias("postings"),
        F.coalesce(F.sum("number_of_positions"), F.lit(0.0)).alias("advertised_positions"),
        F.count_distinct("agency_clean").alias("agencies"),
        F.count_distinct("job_category_clean").alias("categories"),
        F.avg("salary_midpoint").alias("average_salary"),
    )
    return with_median(base, clean, [], "salary_midpoint", "median_salary")


def category_pay(clean: DataFrame, min_postings: int = 10, top_n: int = 10,
                 with_mean: bool = True) -> DataFrame:
    """Categories with at least ``min_postings`` salaried rows, top ``top_n`` by median."""
    rows = clean.filter(F.col("job_category_clean").isNotNull())
    aggs = [F.count("salary_midpoint").alias("salaried")]
    if with_mean:
        aggs.append(F.avg("salary_midpoint").alias("average_salary"))
    agg = rows.groupBy("job_category_clean").agg(*aggs).filter(F.col("salaried") >= min_postings)
    agg = with_median(agg, rows, ["job_category_clean"], "salary_midpoint", "median_salary")
    cols = ["job_category_clean", "salaried", "median_salary"] + (["average_salary"] if with_mean else [])
    return top_k(agg.select(*cols), top_n, [F.desc("median_salary"), F.asc("job_category_clean")])


def category_pay_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten categories with the highest median pay among those with ten or more salaried rows."""
    return category_pay(load_clean(spark, source_dir))


__all__ = [
    "chart_top_agencies", "chart_top_categories", "chart_postings_by_month",
    "chart_category_median_salary", "chart_agency_median_salary", "salary_histogram",
    "eda_kpis", "category_pay_table", "category_pay", "count_distinct_with_null",
]
