"""The corpus queries over a folder of small tables, against plain versions.

All texts, labels and vectors are made up for the test."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from examlens.llm import queries
from test_line_dedup import brute as without_common_lines
from test_simhash import slow_simhash
from test_suffix_dedup import brute as without_passages

MILD = "river stone garden evening water letter window market bread summer walking quiet paper light".split()


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents():
    """Ids, texts and sources, with copies, shared lines and passages, and odd rows."""
    rnd = random.Random(12)
    passage = " ".join(rnd.choices(MILD, k=40))
    rows = []
    for i in range(150):
        lines = [" ".join(rnd.choices([*MILD, "ÄRGER", "Ñu,", "x"], k=rnd.randint(1, 30))) for _ in range(rnd.randint(1, 5))]
        lines += [f" All Rights {i % 3}\t"] * (i % 4 == 0) + [passage] * (i % 11 == 0) + ["nitwit blockhead"] * (i % 5 == 0)
        rows.append((i * 3, "\n".join(lines), f"s{i % 4}"))
    rows += [(1000 + i, rows[i][1], "s1") for i in range(12)]
    return [*rows, (2000, None, None), (2001, "", "s2"), (2002, " \n\n", None), (2003, "A", "s0")]


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")

    write("documents", documents, "doc_id long, text string, source string")
    write("labels", [(i, int("nitwit" in (t or ""))) for i, t, _ in documents], "doc_id long, toxic int")
    write("benchmark", [(7, documents[1][1]), (8, "never seen before " * 9), (None, None)], "item_id long, text string")
    return path


def test_toxicity(spark, documents, folder, tmp_path):
    got = {r.doc_id: r for r in queries.toxicity_scores(spark, folder).collect()}
    assert got.keys() == {i for i, _, _ in documents}
    for i, r in got.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and r.predicted == (r.score >= 0.3)
    held = [(r.predicted, int("nitwit" in (t or ""))) for i, t, _ in documents for r in [got[i]] if r.held_out]
    assert np.mean([p == t for p, t in held]) > 0.9 and sum(t for _, t in held) > 3
    # Labels that are held out change nothing.
    other = str(tmp_path)
    for name in ("documents", "labels"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        if name == "labels":
            table = table.withColumn("toxic", F.when(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, 1 - F.col("toxic")).otherwise(F.col("toxic")))
        table.write.parquet(f"{other}/{name}.parquet")
    again = {r.doc_id: r.score for r in queries.toxicity_scores(spark, other).collect()}
    assert all(abs(again[i] - r.score) < 1e-6 for i, r in got.items())


def test_nearest_vectors(spark, tmp_path):
    values = np.random.default_rng(3).normal(0, 0.3, (320, 8)).astype(np.float32)
    rows = [(i, v) for i, v in enumerate(values.tolist())] + [(400, None), (500, [float("nan")] * 8)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = np.floor(1024 * values.astype(float)).astype(int)
    expected = set()
    for q in range(0, 320, 100):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(320) if i != q)[:10]
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in queries.nearest_vectors(spark, str(tmp_path)).collect()} == expected


def test_source_mix(spark, documents, folder):
    got = {r.doc_id: r for r in queries.source_mix(spark, folder).collect()}
    assert len(got) == len(documents)
    for source in {s for _, _, s in documents}:
        mine = [(got[i], len((t or "").encode().split())) for i, t, s in documents if s == source]
        assert all(r.size == n and r.taken == n * len(r.shards) <= 2 * n or n == 0 for r, n in mine)
        assert {r.source_size for r, _ in mine} == {sum(n for _, n in mine)}
        assert abs(sum(r.taken for r, _ in mine) - mine[0][0].target) <= max(2, 0.01 * mine[0][0].target)


def test_benchmark_leaks(spark, documents, folder):
    found = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).where("coverage = 1").collect()}
    assert found == {(i, 7) for i, t, _ in documents if t == documents[1][1]}


def test_repeated_lines(spark, documents, folder):
    expected = {(i, n, gone, sha(text)) for i, text, n, gone in without_common_lines([d[:2] for d in documents], 10, 1)}
    assert {tuple(r) for r in queries.documents_without_repeated_lines(spark, folder).collect()} == expected


def test_repeated_passages(spark, documents, folder):
    expected = {(i, size, size - len(kept), n, sha(kept)) for i, size, n, kept in without_passages([d[:2] for d in documents], 50)}
    assert {tuple(r) for r in queries.documents_without_repeated_passages(spark, folder).collect()} == expected


def test_near_duplicates(spark, documents, folder):
    prints = {i: slow_simhash(t or "") for i, t, _ in documents}
    least = {i: i for i in prints}
    for _ in prints:
        new = {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == least:
            break
        least = new
    assert {tuple(r) for r in queries.near_duplicate_documents(spark, folder).collect()} == {
        (i, f"{p:016x}", least[i]) for i, p in prints.items()}


def test_token_digests(spark, documents, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer, start, expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)), 0, set()
    for i, text, _ in sorted(documents, key=lambda d: d[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.add((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert {tuple(r) for r in queries.token_digests(spark, folder).collect()} == expected


def test_page_verdicts(spark, tmp_path):
    urls = {
        "https://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "http://example.com/de/a#b": ("example.com", "/de/a", "example.com/de/", "block"),
        "x://badexample.com/de/a": ("badexample.com", "/de/a", None, "allow"),
        "http://sub.org/fr/": ("sub.org", "/fr/", "org/fr/", "allow"),
        "http://net?x": ("net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted(tuple(r) for r in queries.page_verdicts(spark, str(tmp_path)).collect())
    assert got == [(i, *expected) for i, expected in enumerate(urls.values())]
