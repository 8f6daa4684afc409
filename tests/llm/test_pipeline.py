"""All stages in a row, on odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_the_last_one_packs(spark, odd_docs, tmp_path):
    folder = str(tmp_path)
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(4, 0, 0), (7, 1, 1), (None, 1, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == odd_docs.columns
    assert corpus_pipeline.run(spark, folder).agg({"length": "sum"}).first()[0] > 3000
