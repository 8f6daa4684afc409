"""Columns of the user that are named like the operators' own."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from hirelens.llm import lines, perplexity, simhash, substrings, toxicity

NAMES = ["_text", "_TEXT_", "_doc", "_h", "_of", "_kept", "_new", "_key", "key", "id", "at", "fp", "component", "block", "toxicity", "removed_lines", "kept"]


@pytest.fixture
def marked(spark, odd_docs):
    return odd_docs.select("*", *(F.concat(F.lit(f"{name} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))).alias(name) for name in NAMES))


def unchanged(rows, but: str = "") -> bool:
    return all(r[name] == f"{name} of {'none' if r.doc_id is None else r.doc_id}" for r in rows for name in NAMES if name != but)


def test_operators_replace_only_the_column_they_return(spark, marked):
    labels = spark.createDataFrame([(4, 0), (7, 1)], "doc_id long, toxic int")
    results = {
        "removed_lines": lines.without_repeated_lines(marked),
        "kept": substrings.without_repeated_strings(marked),
        "toxicity": toxicity.scored(marked, toxicity.train(marked, labels)),
        "": simhash.one_of_each_class(marked),
    }
    for own, result in results.items():
        rows = result.collect()
        assert sorted(result.columns) == sorted(marked.columns) and rows and unchanged(rows, own)
    assert perplexity.judged(marked).count() == marked.count()


def test_stages_keep_all_columns(spark, marked, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(4, 0), (7, 1)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, "some benchmark item of six words")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for docs in (marked, marked.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, docs, folder)
            rows = result.collect()
            assert result.columns == marked.columns and unchanged(rows) and bool(rows) == (docs is marked)
        assert (corpus_pipeline.pack(spark, docs, folder).count() > 0) == (docs is marked)
