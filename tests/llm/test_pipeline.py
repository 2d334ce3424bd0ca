import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_stages_in_turn(spark, folder):
    root = os.environ.get("TEST_DATA_DIR")
    if not root or not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TEST_DATA_DIR or TOKENIZER_DIR is not set")
    base = os.path.join(root, folder)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        fewer = stage(spark, kept, base).persist()
        assert fewer.columns == docs.columns and fewer.dtypes == docs.dtypes
        assert 0 < fewer.count() < kept.count() and fewer.select("doc_id").subtract(kept.select("doc_id")).count() == 0
        kept = fewer
    out = corpus_pipeline.run(spark, base)
    assert out.select("doc_id").subtract(kept.select("doc_id")).count() == 0
    assert out.where("n_tokens > 1").count() > 0.8 * out.count() > 0
