"""Mixing the sources of a corpus to target weights.

Each source is cut into blocks by a hash of the document id. How many words a
source gives decides how many of its blocks are drawn, whole passes over the
source first. A splitting tree then divides the drawn blocks among the output
shards: at every node the blocks of the left half are a multivariate
hypergeometric draw from those of the node, so the shards' quotas add up to
the exact totals and every shard looks like a random sample of the mix. Shards
take disjoint runs of each source's permuted blocks and order their documents
by a hash of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.llm.arrow import byte_rows
from examlens.sources.scratch import materialize

#: Blocks per source. The plan has so many rows per source, whatever the size of the corpus.
BLOCKS = 1024
#: Text bytes that a shard holds, about, unless the number of shards is given,
#: and blocks that it holds at least.
SHARD_BYTES, SHARD_BLOCKS = 16 << 20, 8
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """How many runs of bytes other than ASCII white space a text has; 0 for NULL."""

    @F.arrow_udf("long")
    def counts(column: pa.Array) -> pa.Array:
        return pa.array([len(x.split()) for x in byte_rows(column)], pa.int64())

    return counts(text)


def target_sizes(sizes: np.ndarray, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """Split `share` times the total size by weight. No target exceeds `most`
    times its source's size; what is left over is shared again by weight."""
    targets, limit, free = np.zeros(len(sizes)), most * sizes, sizes > 0
    left = share * sizes.sum()
    while free.any():
        offer = left * weights / weights[free].sum()
        over = free & (offer > limit)
        if not over.any():
            targets[free] = offer[free]
            break
        targets[over] = limit[over]
        left -= limit[over].sum()
        free &= ~over
    return targets


def draw_blocks(words: np.ndarray, target: float, rng: np.random.Generator) -> np.ndarray:
    """Blocks to draw, given the words of each, until `target` words are met.

    Whole passes over the source come first. The last pass takes a block only
    if its words still fit. Then blocks are added, dropped or exchanged, one at
    a time, as long as that brings the sum nearer to the target; none is drawn
    more often than there are passes. Each pass has an order of its own.
    """
    held = np.flatnonzero(words)
    if not len(held):
        return held
    passes, rest = divmod(target, words.sum())
    times = np.where(words > 0, int(passes), 0)
    for block in rng.permutation(held).tolist():
        if words[block] <= rest:
            times[block] += 1
            rest -= words[block]
    size = np.append(words, 0)
    while rest:
        more, fewer = (np.append(np.flatnonzero(x), -1) for x in ((words > 0) & (times <= passes), times > 0))  # -1: none
        change = size[more][:, None] - size[fewer]
        best = np.unravel_index(np.abs(rest - change).argmin(), change.shape)
        if abs(rest - change[best]) >= abs(rest):
            break
        rest -= change[best]
        added, dropped = more[best[0]], fewer[best[1]]
        times[added] += added >= 0
        times[dropped] -= dropped >= 0
    return np.concatenate([held[:0], *(rng.permutation(np.flatnonzero(times > n)) for n in range(times.max()))])


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Divide the sources' block quotas among shards: one row per shard."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    total = int(quotas.sum())
    taken = rng.multivariate_hypergeometric(quotas, total * left // shards, method="marginals") if total else quotas
    return np.concatenate([split_quotas(taken, left, rng), split_quotas(quotas - taken, shards - left, rng)])


def _stray(id_column: str, text_column: str) -> Column:
    """What tells documents without an id apart; NULL, which hashes skip, for all others."""
    return F.when(F.col(id_column).isNull(), F.xxhash64(text_column))


def _block(seed: int, id_column: str, stray: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_column), stray), F.lit(BLOCKS)).cast("int")


def _draws(seed: int, id_column: str, stray: Column) -> Column:
    return F.transform("mix_shards", lambda s, i: F.struct(
        s.alias("shard"), F.xxhash64(F.lit(seed), i, F.col(id_column), stray).alias("place")))


def plan_mix(
    sized: DataFrame, weights: Sequence[float], share: float, most: float, shards: int | None, seed: int,
) -> DataFrame:
    """The shards that each block of a source goes to, given the `source`, `block`, `size` and `bytes` of all documents."""
    totals = sized.groupBy("source", "block").agg(F.sum("size").alias("n"), F.sum("bytes").alias("bytes")).collect()
    names = sorted({r["source"] for r in totals}, key=lambda s: (s is None, s or ""))
    place = {s: i for i, s in enumerate(names)}
    words, text_bytes = np.zeros((2, len(names), BLOCKS), np.int64)
    for r in totals:
        words[place[r["source"]], r["block"]] = r["n"]
        text_bytes[place[r["source"]], r["block"]] = r["bytes"]
    sizes = words.sum(axis=1)
    targets = target_sizes(sizes, np.resize(np.array(weights, float), len(names)), share, most)

    rng = np.random.default_rng(seed)
    drawn = [draw_blocks(w, t, rng) for w, t in zip(words, targets)]
    if shards is None:
        shards = 1 + sum(int(b[d].sum()) for b, d in zip(text_bytes, drawn)) // SHARD_BYTES
        shards = min(shards, 1 + sum(map(len, drawn)) // SHARD_BLOCKS)  # none stays empty
    quotas = split_quotas(np.array([len(d) for d in drawn], np.int64), shards, rng)
    plan = []
    for i, (name, order) in enumerate(zip(names, drawn)):
        shard_of: dict[int, list[int]] = {b: [] for b in range(BLOCKS)}
        for b, s in zip(order.tolist(), np.repeat(np.arange(shards), quotas[:, i]).tolist()):
            shard_of[b].append(s)
        plan += [(name, b, int(sizes[i]), float(targets[i]), s) for b, s in shard_of.items()]
    return sized.sparkSession.createDataFrame(
        plan, "mix_source string, mix_block int, source_size long, target double, mix_shards array<int>")


def _size_documents(documents: DataFrame, seed: int, id_column: str, text_column: str, source_column: str) -> DataFrame:
    stray = _stray(id_column, text_column)
    return materialize(
        documents.select(id_column, F.col(source_column).cast("string").alias("source"), stray.alias("stray"),
                         _block(seed, id_column, stray).alias("block"), word_count(F.col(text_column)).alias("size"),
                         F.coalesce(F.octet_length(text_column), F.lit(0)).alias("bytes")),
        "document_sizes")


def draw_mix(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0,
    shards: int | None = None, seed: int = 17, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """Decide how often a mix of `share` times the corpus's words takes each document.

    Sources in code point order, NULL last, weigh `weights`, repeated as
    needed; no source gives more than `most` times its size. Returns a row per
    document: its id, `size` (words), `source_size`, `target` (its source's)
    and `draws`, an array of the shard and the place in the shard's local order
    (`shard`, `place`) of each time it is taken. Documents without words weigh
    nothing and come with their blocks. Rows that repeat an id are drawn alike.
    Reruns give the same mix.

    The plan on the driver has a number per source and block: sources are the
    few names that a mix is written for, not hosts or authors.
    """
    sized = _size_documents(documents, seed, id_column, text_column, source_column)
    plan = plan_mix(sized, weights, share, most, shards, seed)
    # BLOCKS rows per source.
    return sized.join(
        F.broadcast(plan), F.col("source").eqNullSafe(F.col("mix_source")) & (F.col("block") == F.col("mix_block"))
    ).select(id_column, "size", "source_size", "target", _draws(seed, id_column, F.col("stray")).alias("draws"))


def mix_documents(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0,
    shards: int | None = None, seed: int = 17, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """The documents of the mix, each as often as it is taken, brought into
    their shards and shuffled there. Options are those of `draw_mix`.

    The columns are those of `documents`. Rows with a NULL id are drawn by
    their text.
    """
    sized = _size_documents(documents, seed, id_column, text_column, source_column)
    plan = plan_mix(sized, weights, share, most, shards, seed).drop("source_size", "target")
    stray = _stray(id_column, text_column)
    mixed = documents.join(
        F.broadcast(plan),
        F.col(source_column).cast("string").eqNullSafe(F.col("mix_source"))
        & (_block(seed, id_column, stray) == F.col("mix_block")),
    ).select(*documents.columns, F.inline(_draws(seed, id_column, stray)).alias("mix_shard", "mix_place"))
    # A large shard is cut into several tasks.
    return mixed.repartitionByRange("mix_shard", "mix_place").sortWithinPartitions("mix_shard", "mix_place").select(*documents.columns)
