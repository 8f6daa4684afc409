"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  ``run`` writes what
a stage returns and reads it back, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import decontamination, lines, packing, simhash, toxicity
from hirelens.llm.queries import table, word_tokenizer
from hirelens.llm.storage import stored, unused


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the model trained on the labelled ones does not find toxic."""
    model = toxicity.train(docs, table(spark, source_dir, "labels"))
    score = unused(docs, "toxicity")
    return toxicity.scored(docs, model, score).filter(F.col(score) < toxicity.THRESHOLD).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier one."""
    count = unused(docs, "removed_lines")
    return lines.without_repeated_lines(docs, count_column=count).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).drop(count)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, table(spark, source_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences."""
    return packing.packed(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a source folder."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
