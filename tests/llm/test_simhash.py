import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from examlens.llm.simhash import (
    close_fingerprints,
    close_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
    shared_bytes,
    simhash_of,
)


def slow_simhash(text, n=3):
    words = text.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).encode().split()
    parts = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in ["", " \t", "One", "one two", "ÄRGER und Ärger und Ärger", "a b c a b c a b c", "x " * 5000]:
        assert simhash_of(text.encode(), 3) == slow_simhash(text)


def test_every_close_pair_is_found(spark):
    rnd = random.Random(2)
    base = [rnd.getrandbits(64) for _ in range(40)]
    values = {b ^ sum(1 << x for x in rnd.sample(range(64), k)) for b in base for k in (0, 1, 2, 3)} | {0, (1 << 64) - 1}
    values |= {base[0] ^ (1 << i) ^ (1 << j) for i in range(12) for j in range(i)}
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for distance in (1, 2):
        expected = {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
        assert {frozenset(r) for r in close_fingerprints(table, distance).collect()} == expected


def test_shared_bytes_are_tallied_before_bits():
    first = 0x1122334455667788
    prints = np.array([first, first ^ 0x0101, first ^ 0x010101, first ^ 0x0300, first ^ 0x0700], np.uint64)
    lists = np.zeros(5, np.int64)
    src, dst = close_pairs(lists, prints, 2)
    assert {(int(a), int(b)) for a, b in zip(src, dst)} == {
        (int(a), int(b)) for i, a in enumerate(prints) for b in prints[i + 1 :] if int(a ^ b).bit_count() <= 2}
    assert shared_bytes(prints[:1], prints[2:3]).tolist() == [5]  # too few for two bits, whatever the bits


def test_groups_and_odd_rows(spark):
    rnd = random.Random(9)
    long = [str(rnd.random()) for _ in range(900)]
    near = [*long[:400], "changed", *long[401:]]
    rows = [(7, " ".join(long)), (3, " ".join(near)), (9, " ".join(long).upper()), (5, "something else entirely"),
            (8, None), (6, ""), (None, "alone"), (None, " ".join(long))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    got = {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()}
    close = (simhash_of(rows[0][1].encode(), 3) ^ simhash_of(rows[1][1].encode(), 3)).bit_count() <= 2
    least = 3 if close else 7
    assert got == {(7, least), (3, 3), (9, least), (5, 5), (8, 6), (6, 6), (None, None), (None, least)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, least, 5, 6, None}
    assert near_duplicate_groups(docs.where(F.lit(False))).count() == 0
