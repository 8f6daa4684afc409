"""The operators of this package applied to the tables of a source folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import decontamination, lines, minhash, packing, perplexity, phrases, sequence_model, simhash, substrings, token_files, toxicity


def word_tokenizer() -> str:
    """Path of the tokenizer whose ids the token jobs write, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate class."""
    classes = simhash.near_duplicate_classes(table(spark, source_dir, "documents"))
    return classes.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's toxicity, from labels outside the held-out third."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    labels = table(spark, source_dir, "labels").filter(part != 1)
    scores = toxicity.scored(docs, toxicity.train(docs, labels))
    return scores.select("doc_id", F.coalesce(part == 1, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word statistics and perplexities of each document, and whether it is kept."""
    return perplexity.judged(table(spark, source_dir, "documents")).select(
        "doc_id", *perplexity.STATISTICS, "base_failed", "kept", "lang", "perplexity", "lower", "upper", "word_perplexity", "word_upper")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.packed(table(spark, source_dir, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_in_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as read back from the binary token files."""
    files = token_files.write(table(spark, source_dir, "documents"), word_tokenizer())
    return token_files.read(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document, its text without the lines that repeat an earlier one."""
    return lines.without_repeated_lines(table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with its place and similarity."""
    return decontamination.leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's log10 probability, learned from nine tenths of the documents."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    return sequence_model.scored(table(spark, source_dir, "documents"), part == 0)


def documents_without_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of each document without the 400-byte strings that occur elsewhere."""
    docs = table(spark, source_dir, "documents")
    changed = substrings.repeated_strings(docs).withColumn("sha", F.sha2("kept", 256)).drop("kept")
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", F.xxhash64("text").alias("key"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole_sha"))
    return whole.join(changed, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("sha", "whole_sha").alias("kept_sha256"))


def documents_with_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's near-duplicate class by shared shingles; the first of each class is kept."""
    classes = minhash.near_duplicate_classes(table(spark, source_dir, "documents"))
    return classes.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def phrases_by_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return phrases.collocations(table(spark, source_dir, "documents"))
