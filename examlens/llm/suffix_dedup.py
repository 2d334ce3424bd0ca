"""Passages that an earlier document already has, removed from later ones.

A match is a string of `length` bytes. Of the hashed k-grams in it the least
is its anchor, which depends on nothing but the string, so equal strings meet
wherever their anchors are sent. Neighbouring strings mostly share an anchor
and travel as one run of text. The job has three steps:

1. Anchors are dealt to shards, which tell the runs whose anchor occurs in
   other documents too.
2. The texts of these runs are dealt to shards by anchor, a suffix array of
   each shard is sorted, and equal neighbours in it show which strings a
   smaller document id has.
3. Documents drop the bytes that the strings found cover.

Within a batch, what occurs in several documents is settled on the spot and
sent on once, so a passage that half the corpus shares does not fill a shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.llm.arrow import byte_rows, byte_view, pieces
from examlens.llm.suffix_array import common_prefixes, sort_suffixes
from examlens.operators.dimensions import number_rows
from examlens.sources.scratch import materialize

LENGTH, GRAM = 50, 20
#: Text that stands behind one shard, about.
SHARD_BYTES = 8 << 20
#: Text that a task works on at once, about; its hashes take many times as much.
PIECE_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
NO_ID = (1 << 63) - 1


def gram_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all strings of `size` bytes, put together from halves."""
    with np.errstate(over="ignore"):
        done, hashed, block, block_size, power = 0, None, text.astype(np.uint64) + np.uint64(1), 1, _BASE
        while True:
            if size & block_size:
                if hashed is None:
                    hashed = block
                else:
                    n = len(text) - done - block_size + 1
                    hashed = hashed[:n] * power + block[done : done + n]
                done += block_size
            if done == size:
                mixed = (hashed ^ (hashed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
                return mixed ^ (mixed >> np.uint64(29))
            block = block[:-block_size] * power + block[block_size:]
            power, block_size = power * power, 2 * block_size


def anchored_runs(text: np.ndarray, at: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of strings of `length` bytes with one anchor: the row, the first
    string's place, the number of strings and the anchor's hash."""
    none = np.zeros(0, np.int64)
    if len(text) < length:
        return none, none, none, none.view(np.uint64)
    hashes = gram_hashes(text, gram)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    window, reach = length - gram + 1, 1
    while 2 * reach <= window:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if window > reach:
        least = np.minimum(least[: reach - window], least[window - reach :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(anchor)]
    inside = np.flatnonzero(np.arange(len(anchor)) + length <= at[row + 1])
    anchor, row = anchor[inside], row[inside]
    if not len(inside):
        return none, none, none, none.view(np.uint64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]))
    return row[new], inside[new] - at[row[new]], np.diff(np.append(new, len(inside))), hashes[anchor[new]]


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Stretches of an array as binary values."""
    offsets = pa.py_buffer((cuts * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def _dealt(shard: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per shard with the entries that go there."""
    order = np.argsort(shard, kind="stable")
    shard = shard[order]
    cuts = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1], [True]])) if len(shard) else np.zeros(1, np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(shard[cuts[:-1]].astype(np.int64)), *(_packed(v[order], cuts) for v in columns.values())],
        ["shard", *columns])


def _entries(rows: list[tuple], column: int, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(r[column] for r in rows), kind)


def _settled_and_asked(table: pa.Table, *columns: str) -> tuple[list[tuple], list[tuple]]:
    """A shard's rows of settled entries (the last column is NULL), and those to be compared."""
    rows = list(zip(*(table[c].to_pylist() for c in columns)))
    return [r for r in rows if r[-1] is None], [r for r in rows if r[-1] is not None]


def _settled(group: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The least document of each entry's group (numbers from 0)."""
    least = np.full(int(group.max(initial=-1)) + 1, NO_ID)
    np.minimum.at(least, group, doc)
    return least[group]


# A run in one number: shard (25 bits), place (32), strings (6).
def _run(shard, place, count):
    return (shard.astype(np.int64) << 38) | (place.astype(np.int64) << 6) | count.astype(np.int64)


def _repeated_runs(documents: DataFrame, shards: int, length: int, gram: int, low_bits: int) -> DataFrame:
    """Step 1: runs (`id`, `run`) whose anchor occurs in several documents."""

    def ask(batches):
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                row, place, count, anchor = anchored_runs(*byte_view(piece.column("text")), length, gram)
                doc = piece.column("id").to_numpy()[row]
                shard = (anchor % np.uint64(shards)).astype(np.int64)
                order = np.argsort(anchor, kind="stable")
                group = np.empty(len(anchor), np.int64)
                group[order] = np.cumsum(np.concatenate([[0], anchor[order][1:] != anchor[order][:-1]])) if len(order) else 0
                rank = doc >> low_bits
                shared = np.bincount(group, rank != _settled(group, rank))[group] > 0 if len(group) else np.zeros(0, bool)
                # What several documents of the piece have needs no answer: it is
                # passed through, and one entry (without a run) tells the others.
                one = np.zeros(len(group), bool)
                one[np.unique(group, return_index=True)[1]] = True
                run = _run(shard, place, count)
                kept = ~shared | one
                yield _dealt(shard[kept], {"anchor": anchor[kept], "doc": doc[kept], "run": np.where(shared, -1, run)[kept]})
                yield _passed(doc[shared], run[shared], shards)

    def answer(table: pa.Table) -> pa.Table:
        done, asked = _settled_and_asked(table, "doc", "run", "anchor")
        doc, run, anchor = (_entries(asked, i, kind) for i, kind in enumerate(("<i8", "<i8", "<u8")))
        order = np.argsort(anchor, kind="stable")
        anchor, doc, run = anchor[order], doc[order], run[order]
        group = np.cumsum(np.concatenate([[0], anchor[1:] != anchor[:-1]])) if len(anchor) else np.zeros(0, np.int64)
        told = (doc >> low_bits != _settled(group, doc >> low_bits)) | (run < 0)
        found = (np.bincount(group, told)[group] > 0) & (run >= 0) if len(group) else told
        return pa.table({"id": np.concatenate([_entries(done, 0, "<i8"), doc[found]]),
                         "run": np.concatenate([_entries(done, 1, "<i8"), run[found]])})

    asked = documents.mapInArrow(ask, "shard long, anchor binary, doc binary, run binary")
    return asked.groupBy("shard").applyInArrow(answer, "id long, run long")


def _passed(doc: np.ndarray, run: np.ndarray, shards: int) -> pa.RecordBatch:
    """Settled entries, spread over the shards by document."""
    batch = _dealt(doc % shards, {"doc": doc, "run": run})
    return pa.RecordBatch.from_arrays(
        [batch.column("shard"), pa.nulls(len(batch), pa.binary()), batch.column("doc"), batch.column("run")],
        ["shard", "anchor", "doc", "run"])


def earlier_strings(texts: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every string of `length` bytes in each text (the strings end to
    end), whether a text of a smaller document has it; and the texts' cuts."""
    text = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    stops = np.cumsum(sizes)
    counts = sizes - length + 1
    cuts = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(cuts[-1]) - cuts[owner] + (stops - sizes)[owner]
    wanted = np.zeros(len(text), bool)
    wanted[place] = True
    number = np.empty(len(text), np.int64)
    number[place] = np.arange(len(place))
    order = sort_suffixes(text, stops, wanted, length)
    group = np.cumsum(common_prefixes(text, order, length) < length) - 1
    entry = number[order]
    doc = docs[owner[entry]]
    earlier = np.empty(len(place), bool)
    earlier[entry] = doc > _settled(group, doc)
    return earlier, cuts


def _repeated_strings(documents: DataFrame, runs: DataFrame, length: int, low_bits: int) -> DataFrame:
    """Step 2: strings (`id`, `place`, and a bit for each string from there)
    that a smaller document has."""

    def read(batches):
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                ids = piece.column("id").to_pylist()
                numbers, runs, docs, texts, least = {}, [], [], [], []
                groups = []
                for doc, text, own in zip(ids, byte_rows(piece.column("text")), piece.column("runs")):
                    for run in own.values.to_numpy().tolist():
                        place = (run >> 6) & 0xFFFFFFFF
                        part = text[place : place + (run & 63) + length - 1]
                        group = numbers.setdefault(part, len(texts))
                        if group == len(texts):
                            texts.append(part)
                            least.append(doc >> low_bits)
                        elif doc >> low_bits < least[group]:
                            least[group] = doc >> low_bits
                        groups.append(group)
                        runs.append(run)
                        docs.append(doc)
                group, run, doc = (np.array(x, np.int64) for x in (groups, runs, docs))
                later = doc >> low_bits > np.array(least, np.int64)[group] if len(group) else np.zeros(0, bool)
                # A later document of the piece has all of these strings from an earlier one.
                yield _found(doc[later], run[later])
                first = np.flatnonzero(~later)
                shard = run[first] >> 38
                first = first[np.argsort(shard, kind="stable")]
                shard = run[first] >> 38
                cuts = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1], [True]])) if len(first) else np.zeros(1, int)
                rows = _dealt(shard, {"doc": doc[first], "run": run[first]})
                joined = [b"".join(texts[g] for g in group[first[a:b]].tolist()) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(joined, pa.binary())], ["shard", "doc", "run", "text"])

    def _found(doc, run):
        rows = _dealt(run >> 38, {"doc": doc, "run": run})
        return pa.RecordBatch.from_arrays([*rows.columns, pa.nulls(len(rows), pa.binary())], ["shard", "doc", "run", "text"])

    def compare(table: pa.Table) -> pa.Table:
        done, asked = _settled_and_asked(table, "doc", "run", "text")
        doc, run = _entries(asked, 0, "<i8"), _entries(asked, 1, "<i8")
        text, at = b"".join(r[2] for r in asked), 0
        numbers: dict[bytes, int] = {}
        group = np.empty(len(doc), np.int64)
        for i, size in enumerate(((run & 63) + length - 1).tolist()):
            group[i] = numbers.setdefault(text[at : at + size], len(numbers))
            at += size
        out = [_bits(_entries(done, 0, "<i8"), _entries(done, 1, "<i8"), None)]
        if len(doc):
            least = _settled(group, doc >> low_bits)
            docs = np.empty(len(numbers), np.int64)
            docs[group] = least
            earlier, cuts = earlier_strings(list(numbers), docs, length)
            bit = np.uint64(1) << (np.arange(len(earlier)) - np.repeat(cuts[:-1], np.diff(cuts))).astype(np.uint64)
            mask = np.add.reduceat(np.where(earlier, bit, np.uint64(0)), cuts[:-1]).view(np.int64)
            out.append(_bits(doc, run, np.where(doc >> low_bits > least, _all(run), mask[group])))
        return pa.concat_tables(out)

    def _all(run):
        return (np.int64(1) << (run & 63)) - 1

    def _bits(doc, run, mask):
        mask = _all(run) if mask is None else mask
        some = mask != 0
        return pa.table({"id": doc[some], "place": ((run >> 6) & 0xFFFFFFFF)[some], "strings": mask[some]})

    own = runs.groupBy("id").agg(F.collect_list("run").alias("runs"))
    dealt = documents.join(own, "id").mapInArrow(read, "shard long, doc binary, run binary, text binary")
    return dealt.groupBy("shard").applyInArrow(compare, "id long, place long, strings long")


def covered(size: int, places: np.ndarray, strings: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the stretches that the strings cover."""
    row, bit = np.nonzero((strings[:, None] >> np.arange(63)) & 1)
    edges = np.zeros(size + 1, np.int64)
    starts = np.unique(places[row] + bit)
    edges[starts] += 1
    np.add.at(edges, starts + length, -1)
    inside = np.concatenate([[0], (np.cumsum(edges) > 0).astype(np.int8), [0]])
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def with_keys(documents: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, int]:
    """Documents with a number of their own (`_key`), and how many low bits of
    it only tell apart what has the same id.

    The ids themselves will do if they are filled and differ. Otherwise the
    different rows are numbered in order of their ids, NULL last.
    """
    own = F.col(id_column).cast("long")
    most, missing = documents.groupBy(own.alias("id")).count().agg(
        F.max("count"), F.count_if(F.col("id").isNull())).first()
    if not missing and (most or 0) < 2:
        return documents.withColumn("_key", own), 0
    copies = documents.select(own.alias("_id"), F.xxhash64(text_column).alias("_copy")).distinct()
    numbered = materialize(number_rows(copies, [F.asc_nulls_last("_id"), F.asc("_copy")], "_number", "long"), "numbered_documents")
    first = numbered.groupBy(F.col("_id").alias("_first_id")).agg(F.min("_number").alias("_first"))
    low_bits = int(most).bit_length()
    keys = numbered.join(first, F.col("_id").eqNullSafe(F.col("_first_id"))).select(
        "_id", "_copy", (F.shiftleft("_first", low_bits) + F.col("_number") - F.col("_first")).alias("_key"))
    keyed = documents.join(keys, own.eqNullSafe(F.col("_id")) & (F.xxhash64(text_column) == F.col("_copy")))
    return keyed.drop("_id", "_copy"), low_bits


def repeated_spans(documents: DataFrame, length: int = LENGTH, gram: int = GRAM, low_bits: int = 0) -> DataFrame:
    """Strings of `length` bytes that also start in a document of smaller id.

    Takes the `id` (a number for each text, the low bits of which do not order
    it) and `text` of documents. Returns `id`, `place` and `strings`: bit i
    stands for the string that starts i bytes after `place`. A document's
    strings lie in several rows.
    """
    if not 1 <= length - gram + 1 <= 62:
        raise ValueError("length must exceed gram by 0 to 61 bytes")
    size = documents.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    shards = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // SHARD_BYTES + 1)
    runs = materialize(_repeated_runs(documents, shards, length, gram, low_bits), "repeated_runs")
    return materialize(_repeated_strings(documents, runs, length, low_bits), "repeated_strings")


def drop_repeated_passages(
    documents: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts
    in a document of smaller id, judged on the texts as given.

    Returns the other columns of `documents` and `n_bytes` (before), `spans`
    (begin and end of each removed stretch) and `kept` (the bytes that stay, as
    binary, since a cut may go through a character). NULL texts count as empty.
    A NULL id counts as the greatest. Rows of equal id, or of none, are never
    compared with each other.
    """
    keyed, low_bits = with_keys(documents, id_column, text_column)
    found = repeated_spans(keyed.select(F.col("_key").alias("id"), F.col(text_column).alias("text")), length, low_bits=low_bits)
    per_document = found.groupBy("id").agg(F.collect_list(F.struct("place", "strings")).alias("_found"))

    @F.arrow_udf("struct<n_bytes: long, spans: array<struct<begin: long, end: long>>, kept: binary>")
    def cut(texts: pa.Array, strings: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(byte_rows(texts), strings):
            spans, kept = [], text
            if own.is_valid:
                rows = own.values
                begins, ends = covered(len(text), rows.field("place").to_numpy(), rows.field("strings").to_numpy(), length)
                spans = [{"begin": b, "end": e} for b, e in zip(begins.tolist(), ends.tolist())]
                kept = b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(text)]))
            out.append({"n_bytes": len(text), "spans": spans, "kept": kept})
        span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("spans", pa.list_(span)), ("kept", pa.binary())]))

    own = [c for c in documents.columns if c not in (text_column, "n_bytes", "spans", "kept")]
    joined = keyed.join(per_document, keyed["_key"] == per_document["id"], "left")
    done = joined.select(*[keyed[c] for c in own], cut(keyed[text_column], F.col("_found")).alias("_cut"))
    return done.select(*own, "_cut.n_bytes", "_cut.spans", "_cut.kept")
