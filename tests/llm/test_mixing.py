import numpy as np
from pyspark.sql import functions as F

from examlens.llm import mixing


def rows():
    out = [(i, " ".join(["w"] * (i % 40 + 1)), s) for i, s in enumerate(["a"] * 900 + ["b"] * 600 + ["c"] * 120 + [None] * 60)]
    return [*out, (5000, None, "a"), (5001, "", "b"), (5002, "\t\x0b x\u00a0y \n", "c"), (5003, "w " * 30_000, "a")]


def test_targets():
    sizes = np.array([100.0, 100.0, 100.0])
    assert mixing.target_sizes(sizes, np.array([5.0, 2.0, 1.0]), 1.5, 2.0).round(6).tolist() == [200, 166.666667, 83.333333]
    assert mixing.target_sizes(np.array([10.0, 0.0]), np.array([5.0, 2.0]), 1.5, 2.0).tolist() == [15.0, 0.0]


def test_quotas_add_up():
    quotas = np.array([1000, 37, 0, 5])
    shards = mixing.split_quotas(quotas, 13, np.random.default_rng(2))
    assert shards.shape == (13, 4) and (shards.sum(axis=0) == quotas).all()
    assert abs(shards.sum(axis=1) - quotas.sum() / 13).max() <= 4


def test_sources_come_near_their_targets(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, source string")
    mix = mixing.draw_mix(docs)
    got = mix.join(docs, "doc_id").select("doc_id", "source", "size", "source_size", "target", F.size("draws").alias("n")).collect()
    assert len(got) == len(rows())
    assert {r.doc_id: r.size for r in got if r.doc_id >= 5000} == {5000: 0, 5001: 0, 5002: 1, 5003: 30_000}
    assert max(r.n for r in got) <= 2
    for source in ("a", "b", "c", None):
        mine = [r for r in got if r.source == source]
        assert sum(r.size for r in mine) == mine[0].source_size
        assert abs(sum(r.size * r.n for r in mine) - mine[0].target) <= 1
    assert sorted(mixing.draw_mix(docs).collect()) == sorted(mix.collect())


def test_few_large_documents_come_near_the_target_too():
    for seed in range(20):
        rng = np.random.default_rng(seed)
        words = np.zeros(mixing.BLOCKS, np.int64)
        words[rng.integers(0, mixing.BLOCKS, 12)] = rng.integers(1, 600, 12)
        target = 1.4 * words.sum()
        drawn = mixing.draw_blocks(words, target, rng)
        assert np.bincount(drawn).max() <= 2 and abs(words[drawn].sum() - target) <= 0.01 * target


def test_shards_hold_what_the_tree_gave_them(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, source string")
    mix = mixing.draw_mix(docs, shards=5).join(docs, "doc_id")
    held = mix.select("source", F.inline("draws")).groupBy("shard").pivot("source", ["a", "b", "c"]).count().orderBy("shard").collect()
    assert len(held) == 5
    for source in "abc":  # quotas are drawn in proportion, so no shard lacks a source
        counts = np.array([r[source] for r in held])
        assert counts.min() > 0.6 * counts.mean() and counts.max() < 1.5 * counts.mean()


def test_documents_of_the_mix(spark):
    docs = spark.createDataFrame(rows()[:200], "doc_id long, text string, source string").withColumn("shard", F.lit("own"))
    draws = {r.doc_id: len(r.draws) for r in mixing.draw_mix(docs).collect()}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {k: n for k, n in draws.items() if n}
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_documents_without_an_id_are_mixed_too(spark):
    docs = spark.createDataFrame(
        [(None if i % 2 else i, f"text number {i}", "a") for i in range(400)], "doc_id long, text string, source string")
    texts = [r.text for r in mixing.mix_documents(docs, share=0.5).where("doc_id IS NULL").collect()]
    assert 50 < len(texts) < 150 and len(set(texts)) == len(texts)
    assert mixing.mix_documents(docs, share=2.0).count() == 800


def test_shards_grow_in_number_and_are_cut(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BYTES", 500)
    docs = spark.createDataFrame(rows(), "doc_id long, text string, source string")
    assert len({d.shard for r in mixing.draw_mix(docs).collect() for d in r.draws}) > 64
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        assert mixing.mix_documents(docs, shards=1).select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset(coalesce)
