"""Runs of words that an earlier document already has, removed from later ones.

What earlier documents hold is indexed in suffix automata, each over a shard of
reference text. A document streams through the automata of the shards it may
share words with: after each word the automaton's state tells how many of the
last words some reference has in this order, and which document is the first.
Spans over which that number stays at `length` or more go.

Neither every text nor every shard has to meet every other:

1. Each window of `length` words has an anchor, the gram in it of least hash.
   Only stretches of text whose anchors occur in several documents go on.
2. The least document that holds a window is found by the window's hash, which
   gives the pairs of a document and an earlier one to compare it with. Earlier
   documents are dealt to shards, and later ones are sent where theirs are.
3. Each shard's references go to as many tasks as its readers need, so a
   passage that a third of all documents hold keeps no single task busy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.llm.arrow import byte_rows, byte_view, pieces
from examlens.llm.suffix_dedup import anchored_runs, gram_hashes
from examlens.sources.scratch import materialize

LENGTH, GRAM = 50, 12
#: Reference words behind one automaton, and words that one task streams through it, about.
SHARD_WORDS, READER_WORDS = 60_000, 400_000
#: Text that is hashed at once, about; its hashes take many times as much.
PIECE_BYTES = 1 << 20
NO_ID = (1 << 63) - 1
_FACTOR, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of all rows, the offsets of the rows among them, and
    the byte of its row at which each word begins."""
    text, at = byte_view(column)
    inside = (text != 32) & ((text < 9) | (text > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edge = at[:-1][at[:-1] < len(text)]
    begins[edge] = inside[edge]
    first = np.flatnonzero(begins)
    cuts = np.searchsorted(first, at)
    if not len(first):
        return np.zeros(0, np.uint64), cuts, first
    place = np.arange(first[0], len(text)) - np.repeat(first, np.diff(np.append(first, len(text))))
    with np.errstate(over="ignore"):
        power = np.concatenate([[np.uint64(1)], np.full(place.max(), _FACTOR, np.uint64)]).cumprod(dtype=np.uint64)
        value = np.where(inside[first[0] :], (text[first[0] :].astype(np.uint64) + np.uint64(1)) * power[place], np.uint64(0))
        words = np.add.reduceat(value, first - first[0])
        words = (words ^ (words >> np.uint64(32))) * _MIX
    return words ^ (words >> np.uint64(29)), cuts, first - np.repeat(at[:-1], np.diff(cuts))


class SuffixAutomaton:
    """All runs of words in some documents, with the least document of each."""

    def __init__(self):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.size, self.least = [-1], [0], [NO_ID]

    def _state(self, follow: dict[bytes, int], link: int, size: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.size.append(size)
        self.least.append(NO_ID)
        return len(self.next) - 1

    def _target(self, state: int, word: bytes) -> int:
        """Where `word` leads from `state`; the longest run there ends the
        state's own. If the state reached has longer ones, they are split off."""
        there = self.next[state][word]
        if self.size[there] == self.size[state] + 1:
            return there
        split = self._state(self.next[there].copy(), self.link[there], self.size[state] + 1)
        self.link[there] = split
        while state >= 0 and self.next[state].get(word) == there:
            self.next[state][word] = split
            state = self.link[state]
        return split

    def add(self, words: list[bytes], document: int) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._target(last, word)
            else:
                state, last = last, self._state({}, 0, self.size[last] + 1)
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = last
                    state = self.link[state]
                if state >= 0:
                    self.link[last] = self._target(state, word)
            self.least[last] = min(self.least[last], document)

    def close(self) -> None:
        """Hand each state's document on to the states of its shorter endings."""
        for state in np.argsort(-np.array(self.size), kind="stable").tolist()[:-1]:
            link = self.link[state]
            self.least[link] = min(self.least[link], self.least[state])

    def spans(self, words: list[bytes], document: int, length: int) -> Iterator[tuple[int, int]]:
        """Maximal spans covered by runs of `length` words that a document
        smaller than `document` has."""
        follow, link, size, least = self.next, self.link, self.size, self.least
        state, matched, begin, end = 0, 0, 0, 0
        for at, word in enumerate(words, 1):
            while state and word not in follow[state]:
                state = link[state]
                matched = size[state]
            if word not in follow[state]:
                continue
            state, matched = follow[state][word], matched + 1
            if matched >= length:
                while size[link[state]] >= length:
                    state = link[state]
                matched = min(matched, size[state])
                if least[state] < document:
                    if at - length > end:
                        if end:
                            yield begin, end
                        begin = at - length
                    elif not end:
                        begin = at - length
                    end = at
        if end:
            yield begin, end


def _shared_stretches(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Stretches of text whose anchors several documents have: `at` (number of
    the first word), `words`, and the `runs` of windows with one anchor."""

    def anchors(batches):
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                words, cuts, _ = hashed_words(piece.column("text"))
                row, at, count, anchor = anchored_runs(words, cuts, length, gram)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id").take(pa.array(row)), piece.column("copy").take(pa.array(row)),
                     pa.array(at, pa.int32()), pa.array(count, pa.int32()), pa.array(anchor.view(np.int64))],
                    ["id", "copy", "at", "count", "anchor"])

    def stretches(batches):
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                out = []
                for doc, copy, text, own in zip(
                    piece.column("id").to_pylist(), piece.column("copy").to_pylist(),
                    byte_rows(piece.column("text")), piece.column("runs")
                ):
                    at, count, anchor = (own.values.field(f).to_numpy() for f in ("at", "count", "anchor"))
                    at, first = np.unique(at, return_index=True)
                    count, anchor = count[first], anchor[first]
                    new = np.flatnonzero(np.concatenate([[True], at[1:] > at[:-1] + count[:-1]]))
                    words = text.split()
                    for a, b in zip(new, np.append(new[1:], len(at))):
                        runs = [{"at": x, "count": n, "anchor": h} for x, n, h in zip(
                            (at[a:b] - at[a]).tolist(), count[a:b].tolist(), anchor[a:b].tolist())]
                        stop = int(at[b - 1] + count[b - 1]) + length - 1
                        out.append((doc, copy, int(at[a]), stop - int(at[a]), b" ".join(words[at[a] : stop]), runs))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), stretch)], ["id", "copy", "at", "n", "words", "runs"])

    run = pa.struct([("at", pa.int32()), ("count", pa.int32()), ("anchor", pa.int64())])
    stretch = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.list_(run)]
    runs = materialize(texts.mapInArrow(anchors, "id long, copy long, at int, count int, anchor long"), "anchored_words")
    # Written first: only a join of two plain inputs is split where an anchor is very common.
    shared = materialize(
        runs.groupBy("anchor").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("anchor"),
        "shared_anchors")
    own = runs.join(shared, "anchor", "left_semi").groupBy("id", "copy").agg(
        F.collect_list(F.struct("at", "count", "anchor")).alias("runs"))
    return materialize(texts.join(own, ["id", "copy"]).mapInArrow(
        stretches, "id long, copy long, at int, n int, words binary, runs array<struct<at: int, count: int, anchor: long>>"
    ), "shared_stretches")


def _earlier_holders(stretches: DataFrame, length: int) -> DataFrame:
    """Pairs of a document (`id`, `copy`) and the least one (`holder`) that has
    one of its windows, if that is another."""

    def windows(batches):
        for batch in batches:
            for piece in pieces(batch, "words", PIECE_BYTES):
                words, cuts, _ = hashed_words(piece.column("words"))
                hashes = gram_hashes(words, length).view(np.int64) if len(words) >= length else np.zeros(0, np.int64)
                runs = piece.column("runs")
                own = runs.flatten()
                at, count = (own.field(f).to_numpy() for f in ("at", "count"))
                row = np.repeat(np.arange(len(piece)), runs.value_lengths().to_numpy())
                run = np.repeat(np.arange(len(at)), count)
                inside = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
                rows = pa.array(row[run])
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id").take(rows), piece.column("copy").take(rows), own.field("anchor").take(pa.array(run)),
                     pa.array(hashes[(cuts[row] + at)[run] + inside])], ["id", "copy", "anchor", "window"])

    found = stretches.mapInArrow(windows, "id long, copy long, anchor long, window long")
    first = found.groupBy("anchor", "window").agg(F.min("id").alias("holder"), F.max("id").alias("last")).where("holder < last")
    # Written first, for the same reason as the anchors.
    return found.join(materialize(first.drop("last"), "first_holders"), ["anchor", "window"]).where("holder < id").select("id", "copy", "holder").distinct()


def repeated_spans(
    documents: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text", gram: int = GRAM
) -> DataFrame:
    """Spans of words covered by runs of `length` words that a document of
    smaller id has too.

    Returns `id`, `copy` (a hash of the text, which tells rows of one id apart)
    and `begin` and `end`, numbers of words. Spans of one document may touch or
    overlap. One document's shared text must fit the memory of a task.
    """
    if not 0 < gram <= length:
        raise ValueError("gram must lie between 1 and length")
    stretches = _shared_stretches(keyed(documents, id_column, text_column).select("id", "copy", F.col(text_column).alias("text")), length, gram)
    holders = materialize(_earlier_holders(stretches, length), "earlier_holders")
    earlier = stretches.join(holders.select(F.col("holder").alias("id")).distinct(), "id", "left_semi")
    shards = (earlier.agg(F.sum("n")).first()[0] or 0) // SHARD_WORDS + 1

    def shard(holder: str):
        return F.pmod(F.xxhash64(holder), F.lit(shards)).alias("shard")

    readers = stretches.join(holders.select("id", "copy", shard("holder")).distinct(), ["id", "copy"])
    parts = materialize(
        readers.groupBy("shard").agg(F.ceil(F.sum("n") / READER_WORDS).cast("int").alias("parts")), "reader_parts")
    columns = ["shard", "part", "id", "copy", "at", "words"]
    sent = earlier.withColumn("shard", shard("id")).join(parts, "shard").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(columns)
    asked = readers.join(parts, "shard").withColumn(
        "part", F.pmod(F.xxhash64("id", "copy", "at"), "parts").cast("int")).select(*(F.col(c).alias(c) for c in columns))

    def compare(references: pa.Table, readers: pa.Table) -> pa.Table:
        automaton, out = SuffixAutomaton(), []
        for words, document in zip(references["words"].to_pylist(), references["id"].to_pylist()):
            automaton.add(words.split(), document)
        automaton.close()
        for document, copy, at, words in zip(*(readers[c].to_pylist() for c in columns[2:])):
            out += [(document, copy, at + a, at + b) for a, b in automaton.spans(words.split(), document, length)]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 4)], ["id", "copy", "begin", "end"])

    groups = sent.groupBy("shard", "part").cogroup(asked.groupBy("shard", "part"))
    return materialize(groups.applyInArrow(compare, "id long, copy long, begin long, end long"), "repeated_word_spans")


def keyed(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Documents with `id` (the greatest number for NULL) and `copy`."""
    return documents.withColumns({"id": F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)), "copy": F.xxhash64(text_column)})


def drop_repeated_words(
    documents: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove every word covered by a run of `length` words that also starts in
    a document of smaller id, judged on the texts as given.

    Words are what ASCII white space parts. Returns the other columns of
    `documents` with `n_words` (before), `spans` (begin and end of each removed
    run, in words) and `kept` (the words that stay, joined by blanks), which
    replace columns of these names. NULL texts count as empty. A NULL id counts
    as the greatest, and rows of equal id are never compared with each other.
    """
    found = repeated_spans(documents, length, id_column, text_column)
    per_document = found.groupBy("id", "copy").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("_found"))

    @F.arrow_udf("struct<n_words: long, spans: array<struct<begin: long, end: long>>, kept: string>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(byte_rows(texts), spans.to_pylist()):
            words, merged = text.split(), []
            for span in own or []:
                if merged and span["begin"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(span)
            kept = [w for a, b in zip([0, *(s["end"] for s in merged)], [*(s["begin"] for s in merged), len(words)]) for w in words[a:b]]
            out.append({"n_words": len(words), "spans": merged, "kept": b" ".join(kept).decode()})
        span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("kept", pa.string())]))

    own = [c for c in documents.columns if c not in (text_column, "n_words", "spans", "kept")]
    kept = documents.select(F.struct(*own).alias("_own"), F.col(text_column).alias("_text"), F.col(id_column).alias("_id"))
    done = keyed(kept, "_id", "_text").join(per_document, ["id", "copy"], "left").select(
        "_own.*", cut("_text", "_found").alias("_cut"))
    return done.select(*own, "_cut.n_words", "_cut.spans", "_cut.kept")
