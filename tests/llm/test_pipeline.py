"""The corpus pipeline over the smallest tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F


def test_stages_keep_columns_and_repeated_rows_go(spark, data_root):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    data_dir = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).withColumn("key", F.lit("extra"))
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
    assert 0.5 * before < docs.count() < before
    assert docs.where("text is not null").groupBy("text").count().where("count > 1").count() == 0
    assert corpus_pipeline.tokens(spark, docs, data_dir).count() == docs.count()
