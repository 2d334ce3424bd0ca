import random

import pytest

from examlens.llm import line_dedup
from examlens.llm.line_dedup import drop_repeated_lines

BLANKS = " \t\r\x0b\x0c"


def brute(rows, least, chars):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    lines = [(doc, (text or "").split("\n")) for doc, text in rows]
    keys = [[x.strip(BLANKS).translate(lower) for x in own] for _, own in lines]
    counts = {}
    for own in keys:
        for k in set(own):
            counts[k] = counts.get(k, 0) + 1
    out = []
    for (doc, own), mine in zip(lines, keys):
        stay = [x for x, k in zip(own, mine) if len(k) < chars or counts[k] < least]
        out.append((doc, "\n".join(stay), len(own), len(own) - len(stay)))
    return sorted(out)


@pytest.mark.parametrize(("least", "chars"), [(3, 1), (10, 4), (1, 1), (300, 1)])
def test_same_as_brute_force(spark, monkeypatch, least, chars):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 20)
    monkeypatch.setattr(line_dedup, "PART_QUESTIONS", 40)
    rnd = random.Random(least)
    pool = ["", " ", "É", "é", "Ärger ", "\u00a0x", "Footer", " footer\r", "all rights", "ALL RIGHTS\t", *map(str, range(60))]
    rows = [(i, "\n".join(rnd.choice(pool) for _ in range(rnd.randint(1, 12)))) for i in range(120)]
    rows += [(1000 + i, f"everywhere\n{i % 290}") for i in range(320 * (least == 300))]
    rows += [(500, None), (501, ""), (502, "\n\n"), (503, "footer\n" * 20_000)]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, n_lines string")
    got = drop_repeated_lines(docs, least, chars)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.collect())) == brute(rows, least, chars)


def test_no_documents(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
