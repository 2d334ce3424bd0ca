"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints of eight bytes that differ in at most d bits have at least
8 - d bytes in common, place by place. An inverted index lists fingerprints by
the bytes that they have in given places. Lists of single bytes would be few
and grow with the corpus, so the places are taken together: the bytes are dealt
to d + 2 stretches, of which a close pair shares two at least, and there is a
list for the bytes of every two stretches. For the pairs in a list the shared
bytes are tallied over all places; those that reach the minimum are compared
bit by bit.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.llm.arrow import byte_rows
from examlens.operators.components import connected_components
from examlens.sources.scratch import materialize

HASH_SEED = 42
BYTES = 8


def simhash_of(text: bytes, shingle_words: int) -> int:
    """The fingerprint of one text: a bit is 1 if set in over half of the
    hashes of its shingles, repeats included. A text with fewer words than a
    shingle is one shingle; a text without words has fingerprint zero."""
    words = text.lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, BYTES)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprints of whole texts as longs (the 64 bits, signed)."""

    @F.arrow_udf("long")
    def fingerprints(column: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash_of(x, shingle_words) for x in byte_rows(column)], np.uint64).view(np.int64))

    return fingerprints(text)


def shared_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In how many places two fingerprints each have the same byte."""
    return ((left ^ right).view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)


def close_pairs(lists: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints of one list that share enough bytes and differ in
    at most `max_distance` bits. Entries of a list are adjacent."""
    left, right = [], []
    there = np.arange(len(prints))
    for gap in range(1, len(prints)):
        there = there[: np.searchsorted(there, len(prints) - gap)]
        there = there[lists[there] == lists[there + gap]]
        if not len(there):
            break
        near = there[shared_bytes(prints[there], prints[there + gap]) >= BYTES - max_distance]
        near = near[np.bitwise_count(prints[near] ^ prints[near + gap]) <= max_distance]
        left.append(prints[near])
        right.append(prints[near + gap])
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def close_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Every pair (`src`, `dst`) of different values of `fingerprint` (long)
    that differ in at most `max_distance` bits; a pair may come repeatedly."""
    if not 0 <= max_distance <= BYTES - 2:
        raise ValueError(f"max_distance must lie between 0 and {BYTES - 2}")
    stretches = np.array_split(np.arange(BYTES), max_distance + 2)
    masks = [
        int.from_bytes(bytes(255 * (i in one or i in other) for i in range(BYTES)), "little", signed=True)
        for one, other in combinations(stretches, 2)
    ]
    postings = prints.select("fingerprint").distinct().select(
        "fingerprint", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("places", "mask")
    )
    lists = (
        postings.groupBy("places", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def links(batches):
        for batch in batches:
            members = batch.column("members")
            values = members.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            owner = np.repeat(np.arange(len(members)), members.value_lengths().to_numpy(zero_copy_only=False))
            src, dst = close_pairs(owner, values, max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (src, dst)], ["src", "dst"])

    return lists.mapInArrow(links, "src long, dst long")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per input row: the id, `fingerprint` (long) and
    `component_id`, the least id that chains of links between fingerprints
    reach. Equal texts share a fingerprint and never form pairs. NULL texts
    count as empty; documents without words are linked like any others. Rows
    with a NULL id take part, and have a NULL group if no other id is in it.
    """
    prints = materialize(
        documents.select(id_column, simhash(F.col(text_column), shingle_words).alias("fingerprint")), "fingerprints"
    )
    vertices = prints.select(F.col("fingerprint").alias("v"))
    groups = connected_components(vertices, close_fingerprints(prints, max_distance)).withColumnRenamed("v", "fingerprint")
    joined = prints.join(groups, "fingerprint")
    least = joined.groupBy("label").agg(F.min(id_column).alias("component_id"))
    return joined.join(least, "label").select(id_column, "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group.

    Options are those of `near_duplicate_groups`. All columns stay. Rows that
    repeat one id are one document; rows with a NULL id stay.
    """
    id_column = options.get("id_column", "doc_id")
    groups = near_duplicate_groups(documents, **options)
    copies = groups.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    return documents.join(copies, id_column, "left_anti").select(*documents.columns)
