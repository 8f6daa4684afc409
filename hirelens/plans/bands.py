"""Predicting salary bands for postings that state no valid salary.

A multinomial logistic regression (Spark MLlib, trained with distributed
gradient aggregation) over categorical fields and the words of the working
title.  The model has one coefficient for each value and word that occurs in
the training rows, so its size follows the number of different values, not of
postings.  Salary values are never inputs.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions import BAND_LABELS, salary_band_order
from hirelens.plans.cleaning import load_clean
from hirelens.session import new_run_dir

CATEGORICAL_INPUTS = ["civil_service_title", "title_classification", "level", "job_category_clean",
                      "agency_clean", "experience_level", "full_time_part_time_indicator",
                      "salary_frequency"]
HOLDOUT_SHARE = 0.2
#: Beyond this many different title words the rarest are left out, so that the model fits the driver.
MAX_TITLE_WORDS = 1 << 18


def _features(df: DataFrame) -> DataFrame:
    filled = df.select(
        "posting_key", "salary_band",
        *[F.coalesce(F.col(c), F.lit("<null>")).alias(c) for c in CATEGORICAL_INPUTS],
        F.coalesce(F.lower("business_title"), F.lit("<null>")).alias("title"))
    return filled


def band_pipeline() -> Pipeline:
    indexed = [f"{c}_index" for c in CATEGORICAL_INPUTS]
    encoded = [f"{c}_values" for c in CATEGORICAL_INPUTS]
    index = StringIndexer(inputCols=CATEGORICAL_INPUTS, outputCols=indexed, handleInvalid="keep")
    encode = OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=False)
    tokens = RegexTokenizer(inputCol="title", outputCol="title_words", pattern=r"[^\p{L}\p{N}]+")
    words = CountVectorizer(inputCol="title_words", outputCol="word_features", vocabSize=MAX_TITLE_WORDS)
    assemble = VectorAssembler(inputCols=[*encoded, "word_features"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                               maxIter=100, regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=[index, encode, tokens, words, assemble, model])


def train_and_predict(clean: DataFrame, seed: int = 7) -> tuple[DataFrame, dict]:
    """Fit on four fifths of labelled rows, score the held-out fifth, predict unlabelled rows."""
    data = _features(clean)
    labelled = (data.filter(F.col("salary_band").isNotNull())
                .withColumn("label", (salary_band_order("salary_band") - 1).cast("double")))
    train, held_out = labelled.randomSplit([1 - HOLDOUT_SHARE, HOLDOUT_SHARE], seed=seed)
    train = train.checkpoint()
    model = band_pipeline().fit(train)
    scored = model.transform(held_out)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("label")).alias("hits"),
    ).first()
    majority = held_out.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    n = stats["n"] or 0
    report = {
        "held_out_rows": n,
        "held_out_accuracy": (stats["hits"] / n) if n else None,
        "most_common_band_share": (majority / n) if n else None,
    }
    labels = F.array(*[F.lit(b) for b in BAND_LABELS])
    unlabelled = data.filter(F.col("salary_band").isNull())
    predictions = model.transform(unlabelled).select(
        "posting_key", F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted_band"))
    return predictions, report


def salary_band_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted band per clean posting without one; accuracy report written beside them."""
    from hirelens.session import checkpoint_root

    checkpoint_root(spark)
    predictions, report = train_and_predict(load_clean(spark, source_dir))
    out = new_run_dir(spark, "salary_band_classifier")
    predictions.write.mode("errorifexists").parquet(f"{out}/predictions")
    spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1).write.text(f"{out}/report")
    return spark.read.parquet(f"{out}/predictions")
