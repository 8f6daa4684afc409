"""Comparisons that need more than one grouping: single categories, like-for-like pay, skills.

Postings list several categories at once, agencies hire for different titles,
and common words say little about a category.  Each job here takes that out
before it counts or compares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.operators.aggregates import median_by, one_row_join, with_median
from hirelens.plans.cleaning import load_clean

#: Agencies and categories with fewer rows are too small to compare.
LEAST_ROWS = 10
WORDS_PER_CATEGORY = 10


def single_categories(categories: str = "job_category_clean") -> Column:
    """The different categories of a list joined with commas and ampersands."""
    parts = F.transform(F.split(categories, "[,&]"), lambda part: F.trim(part))
    return F.array_distinct(F.filter(parts, lambda part: part != ""))


def category_demand(clean: DataFrame) -> DataFrame:
    """Postings, vacancies and median pay of every single category."""
    rows = (clean.select(single_categories().alias("listed"), "number_of_positions", "salary_midpoint")
            .select(F.explode("listed").alias("category"), F.size("listed").alias("n"), "number_of_positions", "salary_midpoint"))
    counts = rows.groupBy("category").agg(
        F.count("*").alias("postings"), F.count_if(F.col("n") == 1).alias("postings_alone"),
        F.sum(F.coalesce("number_of_positions", F.lit(0.0))).alias("vacancies"))
    return with_median(counts, rows, ["category"], "salary_midpoint", "median_salary")


def demand_by_single_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand and pay per single category; a posting counts once for each category that it lists."""
    return category_demand(load_clean(spark, source_dir))


def like_for_like_pay(clean: DataFrame, least: int = LEAST_ROWS) -> DataFrame:
    """Per agency, the median of its salaries as multiples of what their titles usually pay."""
    rows = clean.select("agency_clean", "civil_service_title", "salary_midpoint").dropna()
    usual = median_by(rows, ["civil_service_title"], "salary_midpoint", "usual").filter("usual <> 0")
    ratios = rows.join(usual, "civil_service_title").withColumn("ratio", F.col("salary_midpoint") / F.col("usual"))
    counts = (ratios.groupBy("agency_clean").agg(F.count("*").alias("salaried_postings"), F.count_distinct("civil_service_title").alias("titles"))
              .filter(F.col("salaried_postings") >= least))
    return counts.join(median_by(ratios, ["agency_clean"], "ratio", "median_pay_ratio"), "agency_clean")


def agency_pay_for_same_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """How agencies pay for the same civil-service titles: 1 is usual, 1.1 ten percent more."""
    return like_for_like_pay(load_clean(spark, source_dir))


def telling_words(clean: DataFrame, least: int = LEAST_ROWS, most: int = WORDS_PER_CATEGORY) -> DataFrame:
    """The words of preferred skills whose share in a category exceeds that in all postings most.

    With c of the category's C rows and w of all N rows holding a word, the
    difference c / C - w / N orders a category's words as c * N - w * C does,
    which is exact.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("preferred_skills", F.lit(r"[\p{L}\p{M}]+"), F.lit(0)), lambda w: F.lower(w)))
    rows = clean.select("job_category_clean", words.alias("words")).filter(F.col("job_category_clean").isNotNull() & (F.size("words") > 0))
    sizes = rows.groupBy("job_category_clean").agg(F.count("*").alias("in_category"))
    counts = rows.select("job_category_clean", F.explode("words").alias("word")).groupBy("job_category_clean", "word").agg(F.count("*").alias("postings_with_word"))
    overall = counts.groupBy("word").agg(F.sum("postings_with_word").alias("with_word"))
    joined = one_row_join(counts.join(sizes.filter(F.col("in_category") >= least), "job_category_clean").join(overall, "word"),
                          sizes.agg(F.sum("in_category").alias("in_all")))
    whole = lambda c: F.col(c).cast("decimal(19, 0)")
    lead = whole("postings_with_word") * whole("in_all") - whole("with_word") * whole("in_category")
    place = F.row_number().over(Window.partitionBy("job_category_clean").orderBy(F.desc("lead"), "word"))
    return joined.withColumn("lead", lead).filter("lead > 0").withColumn("word_rank", place).filter(F.col("word_rank") <= most).select(
        "job_category_clean", F.col("word_rank").cast("long").alias("word_rank"), "word", "postings_with_word",
        (F.col("postings_with_word") / F.col("in_category")).alias("category_share"), (F.col("with_word") / F.col("in_all")).alias("overall_share"))


def skill_words_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten words that set each category's preferred skills apart from those of all postings."""
    return telling_words(load_clean(spark, source_dir))
