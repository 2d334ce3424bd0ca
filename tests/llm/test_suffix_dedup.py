import os.path
import random

import numpy as np
import pytest

from examlens.llm import suffix_dedup
from examlens.llm.suffix_array import common_prefixes, sort_suffixes
from examlens.llm.suffix_dedup import drop_repeated_passages


def test_suffix_order_and_common_prefixes():
    rnd = random.Random(1)
    for _ in range(150):
        depth, letters = rnd.choice([3, 5, 9, 17]), rnd.choice([b"ab", b"abc\0", b"a"])
        strings = [bytes(rnd.choices(letters, k=rnd.randint(depth, depth + 25))) for _ in range(rnd.randint(1, 12))]
        text, stops = np.frombuffer(b"".join(strings), np.uint8), np.cumsum([len(s) for s in strings])
        wanted = np.zeros(len(text), bool)
        for start, stop in zip([0, *stops], stops):
            wanted[start : stop - depth + 1] = True
        order = sort_suffixes(text, stops, wanted, depth)
        keys = [text.tobytes()[i : i + depth] for i in order]
        assert sorted(order.tolist()) == np.flatnonzero(wanted).tolist()
        assert keys == sorted(keys)
        common = common_prefixes(text, order, depth)
        assert common[1:].tolist() == [len(os.path.commonprefix(p)) for p in zip(keys, keys[1:])]


def brute(rows, length):
    first, out = {}, []

    def rank(doc):
        return suffix_dedup.NO_ID if doc is None else doc

    texts = [(doc, (text or "").encode()) for doc, text in rows]
    for doc, text in texts:
        for i in range(len(text) - length + 1):
            s = text[i : i + length]
            first[s] = min(first.get(s, rank(doc)), rank(doc))
    for doc, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if first[text[i : i + length]] < rank(doc):
                gone[i : i + length] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out.append((doc, len(text), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize(("length", "gram"), [(50, 20), (12, 5), (8, 8)])
def test_same_as_brute_force(spark, monkeypatch, length, gram):
    monkeypatch.setattr(suffix_dedup.repeated_spans, "__defaults__", (length, gram, 0))
    rnd = random.Random(length)
    passages = ["".join(rnd.choices("abcdé ", k=rnd.randint(length - 3, 3 * length))) for _ in range(12)]
    rows = []
    for i in range(90):
        parts = [rnd.choice(passages) if rnd.random() < 0.4 else "".join(rnd.choices("efghiü\n", k=rnd.randint(0, 80))) for _ in range(6)]
        rows.append((i * 7 % 90, "".join(parts)))
    rows += [(100, rows[4][1]), (101, None), (102, ""), (103, "a" * 5000), (104, "a" * 3000), (105, passages[0] * 40), (None, rows[5][1])]
    if length == 12:  # several rows without an id, and ids with two texts
        rows += [(None, rows[7][1]), (None, rows[5][1] + passages[1]), (None, None), (8, rows[9][1]), (8, passages[2] * 2), (101, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    got = drop_repeated_passages(docs, length).collect()
    assert sorted(((r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in got), key=str) == brute(rows, length)


def test_no_documents(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
