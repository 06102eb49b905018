"""The corpus pipeline on a small made-up corpus: each stage's decision shows in the result."""

import hashlib
import random

import corpus_pipeline


def test_empty_tables(spark, tmp_path):
    for name, schema in {"documents": "doc_id long, text string", "labels": "doc_id long, toxic int", "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
