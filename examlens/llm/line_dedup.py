"""Lines that many documents repeat, dropped everywhere.

The documents that hold a line are counted by the line's 128-bit hash. The
distinct hashes are then indexed in shards: a minimal perfect hash gives each
a slot of its own in two compact arrays, one of 32-bit fingerprints and one of
counts. Documents never meet each other's lines: they send the hashes of their
own to the shards, which look them up in the arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.llm.arrow import byte_rows
from examlens.sources.scratch import materialize

#: Distinct lines of one shard, about.
SHARD_LINES = 1 << 19
#: Questions of documents that a task answers, about. A shard with a line found
#: everywhere gets as many tasks as that takes.
PART_QUESTIONS = 1 << 20
_GOLDEN, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def line_keys(text: bytes) -> list[bytes]:
    """Lines with ASCII white space stripped and A-Z lower-cased."""
    return [line.strip() for line in text.lower().split(b"\n")]


class CountIndex:
    """Minimal perfect hash over distinct 128-bit keys, with a fingerprint and
    a count for each.

    Level by level, the keys left are hashed to about as many places; those
    alone in theirs set its bit, and the others go on to the next level. The
    number of bits set before a key's own is its slot.
    """

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray, counts: np.ndarray):
        self.levels, self.fingerprints, self.counts = levels, fingerprints, counts

    @staticmethod
    def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (high + np.uint64((level + 1) * int(_GOLDEN) % (1 << 64))) ^ (low * _MIX)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _GOLDEN
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> CountIndex:
        """Keys must differ."""
        levels, left = [], np.arange(len(high))
        while len(left):
            size = 64 * (len(left) // 48 + 1)
            place = cls._place(high[left], low[left], len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little"))
            left = left[~alone[place]]
        index = cls(levels, np.zeros(len(high), np.uint32), np.zeros(len(high), np.uint32))
        slots = index.slots(high, low)
        index.fingerprints[slots] = (low >> np.uint64(32)).astype(np.uint32)
        index.counts[slots] = np.minimum(counts, np.iinfo(np.uint32).max)
        return index

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for some keys that are not indexed."""
        slots, left, before = np.full(len(high), -1), np.arange(len(high)), 0
        for level, packed in enumerate(self.levels):
            bits = np.unpackbits(packed, bitorder="little")
            place = self._place(high[left], low[left], level, len(bits))
            rank = np.cumsum(bits)
            here = bits[place] == 1
            slots[left[here]] = before + rank[place[here]] - 1
            left, before = left[~here], before + int(rank[-1])
        return slots

    def count(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Counts of the keys; 0 for those whose fingerprint is not the slot's."""
        slots = self.slots(high, low)
        known = (slots >= 0) & (self.fingerprints[slots] == (low >> np.uint64(32)).astype(np.uint32))
        return np.where(known, self.counts[slots], 0)

    def to_row(self) -> tuple[list[bytes], bytes, bytes]:
        return [x.tobytes() for x in self.levels], self.fingerprints.tobytes(), self.counts.tobytes()

    @classmethod
    def from_row(cls, levels: list[bytes], fingerprints: bytes, counts: bytes) -> CountIndex:
        return cls([np.frombuffer(x, np.uint8) for x in levels], np.frombuffer(fingerprints, np.uint32), np.frombuffer(counts, np.uint32))


def _signed(digest: int) -> int:
    return digest - (1 << 64) if digest >> 63 else digest


def _line_hashes(documents: DataFrame, id_column: str, text_column: str, min_chars: int) -> DataFrame:
    """Distinct line hashes (`high`, `low`) of every document."""

    def hashes(batches):
        for batch in batches:
            ids, high, low = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), byte_rows(batch.column(1))):
                for digest in {line_hash(k) for k in line_keys(text) if long_enough(k, min_chars)}:
                    ids.append(doc)
                    high.append(_signed(digest >> 64))
                    low.append(_signed(digest & (1 << 64) - 1))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, high, low)], ["id", "high", "low"])

    return documents.select(F.col(id_column).cast("long"), text_column).mapInArrow(hashes, "id long, high long, low long")


def line_hash(key: bytes) -> int:
    return xxhash.xxh3_128_intdigest(key)


def long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (min_chars <= 1 or len(key.decode()) >= min_chars)


def _shard(shards: int) -> Column:
    return F.pmod(F.col("high"), F.lit(shards))


def repeated_lines(
    documents: DataFrame, min_documents: int = 10, min_chars: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document, the hashes (`lines`, as 16 bytes each) of its lines that
    at least `min_documents` documents hold. Documents without such lines have
    no row."""
    counted = materialize(
        _line_hashes(documents, id_column, text_column, min_chars).groupBy("high", "low").agg(F.count(F.lit(1)).alias("n")),
        "line_counts")
    spark = documents.sparkSession
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), counted.count() // SHARD_LINES + 1)

    def build(table: pa.Table) -> pa.Table:
        high, low, n = (table[c].to_numpy() for c in ("high", "low", "n"))
        row = CountIndex.build(high.view(np.uint64), low.view(np.uint64), n).to_row()
        # Every document asks once for each of its lines.
        return pa.table([[table["shard"][0].as_py()], [-(-int(n.sum()) // PART_QUESTIONS)], *([x] for x in row)], schema=pa.schema(
            [("shard", pa.int64()), ("parts", pa.int32()), ("levels", pa.list_(pa.binary())), ("fingerprints", pa.binary()), ("counts", pa.binary())]))

    index = materialize(
        counted.withColumn("shard", _shard(shards)).groupBy("shard")
        .applyInArrow(build, "shard long, parts int, levels array<binary>, fingerprints binary, counts binary"),
        "line_index")

    # Each part of a shard reads the shard's arrays first, then its questions.
    # The numbers of parts are one row for half a million different lines.
    asked = _line_hashes(documents, id_column, text_column, min_chars).withColumn("shard", _shard(shards)).join(
        F.broadcast(index.select("shard", "parts")), "shard"
    ).select(
        "shard", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"),
        "id", "high", "low", *[F.lit(None).cast(t).alias(c) for c, t in index.dtypes[2:]])
    arrays = index.select(
        "shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        *[F.lit(None).cast("long").alias(c) for c in ("id", "high", "low")], *index.columns[2:])

    def probe(batches):
        held = None
        for batch in batches:
            first = np.flatnonzero(batch.column("counts").is_valid().to_numpy(zero_copy_only=False)).tolist()
            for start, stop in zip([0, *first], [*first, len(batch)]):
                rows = batch.slice(start, stop - start)
                if len(rows) and rows.column("counts")[0].is_valid:
                    held = CountIndex.from_row(*(rows.column(c)[0].as_py() for c in ("levels", "fingerprints", "counts")))
                    rows = rows.slice(1)
                if not len(rows):
                    continue
                keys = [rows.column(c).to_numpy().view(np.uint64) for c in ("high", "low")]
                often = pa.array(held.count(*keys) >= min_documents)
                yield pa.RecordBatch.from_arrays([rows.column(c).filter(often) for c in ("id", "high", "low")], ["id", "high", "low"])

    hits = (
        arrays.unionByName(asked).repartition("shard", "part")
        .sortWithinPartitions("shard", "part", F.col("counts").isNull())
        .mapInArrow(probe, "id long, high long, low long")
    )
    packed = F.unhex(F.concat(F.lpad(F.hex("high"), 16, "0"), F.lpad(F.hex("low"), 16, "0")))
    return hits.groupBy(F.col("id").alias(id_column)).agg(F.collect_set(packed).alias("lines"))


def drop_repeated_lines(
    documents: DataFrame, min_documents: int = 10, min_chars: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Drop every line whose key at least `min_documents` documents hold.

    A line's key leaves out white space at its ends and the case of A-Z; keys
    of fewer than `min_chars` characters are always kept. Returns `documents`
    with what stays of the text, and `n_lines` (before) and `n_dropped`;
    columns of these names are replaced. A NULL text becomes an empty one, and
    counts as one empty line. Rows with a NULL id keep all their lines.
    """
    repeated = repeated_lines(documents, min_documents, min_chars, id_column, text_column)
    own = documents.drop("n_lines", "n_dropped")

    @F.arrow_udf("struct<text: string, n_lines: long, n_dropped: long>")
    def kept(texts: pa.Array, lines: pa.Array) -> pa.Array:
        out = []
        for text, drop in zip(byte_rows(texts), lines.to_pylist()):
            parts, drop = text.split(b"\n"), set(drop or ())
            stay = [p for p, k in zip(parts, line_keys(text)) if line_hash(k).to_bytes(16, "big") not in drop] if drop else parts
            out.append((b"\n".join(stay).decode(), len(parts), len(parts) - len(stay)))
        columns = zip(*out) if out else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))],
                                          ["text", "n_lines", "n_dropped"])

    joined = own.join(repeated.withColumnRenamed("lines", "_repeated_lines"), id_column, "left")
    done = joined.withColumn("_kept", kept(F.col(text_column), F.col("_repeated_lines")))
    return done.select(*[F.col("_kept.text").alias(c) if c == text_column else c for c in own.columns], "_kept.n_lines", "_kept.n_dropped")
