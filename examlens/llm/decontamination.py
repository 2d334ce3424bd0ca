"""Documents that hold passages of a benchmark, found by greedy string tiling.

Runs of words that a document shares with a benchmark item seed the search.
Where seeds could cover enough of an item, tiles are laid: the longest common
runs of words not yet covered are found by Karp-Rabin hashes and marked, then
shorter ones, down to the seed length. A tile may lie anywhere in either text,
so a passage counts as well when its parts were put in another order.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED_WORDS = 5
MIN_COVERAGE = 0.8
#: Benchmark words that tasks hold at once. A larger benchmark is searched in several passes.
BENCHMARK_WORDS = 2_000_000
#: Scripts written without spaces: Thai to Myanmar, Khmer, kana and Han.
UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
ASCII_WORD = re.compile(r"\w+")
WORD = re.compile(rf"[^\W{UNSPACED}]+|(?=\w)[{UNSPACED}]")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """Runs of letters and digits in lower case; single characters in scripts without spaces."""
    text = (text or "").lower()
    return (ASCII_WORD if text.isascii() else WORD).findall(text)


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of `length` numbers."""
    out = np.zeros(max(0, len(values) - length + 1), np.uint64)
    for i in range(length if len(out) else 0):
        out = out * _BASE + values[i : i + len(out)].astype(np.uint64)
    return out


def _runs(free: np.ndarray, length: int) -> np.ndarray:
    """Starts of all windows of `length` unmarked places."""
    marked = np.concatenate([[0], np.cumsum(~free)])
    return np.flatnonzero(marked[length:] == marked[:-length]) if len(free) >= length else np.zeros(0, int)


def tile(item: np.ndarray, text: np.ndarray, shortest: int) -> int:
    """Words of `item` covered by greedy string tiling with `text`.

    Both are arrays of word numbers; negative numbers match nothing.
    """
    free_item, free_text = item >= 0, text >= 0
    length = len(item)
    while length >= shortest:
        # All common runs of just this length; longer ones have been marked.
        starts = _runs(free_text, length)
        at = defaultdict(list)
        if len(starts):
            hashes = window_hashes(text, length)[starts]
            wanted = np.isin(hashes, window_hashes(item, length))
            for h, s in zip(hashes[wanted].tolist(), starts[wanted].tolist()):
                at[h].append(s)
        if at:
            item_hashes = window_hashes(item, length)
            for p in _runs(free_item, length).tolist():
                if not free_item[p : p + length].all():
                    continue
                for t in at.get(int(item_hashes[p]), ()):
                    if free_text[t : t + length].all() and (item[p : p + length] == text[t : t + length]).all():
                        free_item[p : p + length] = free_text[t : t + length] = False
                        break
        length -= 1
    return int((~free_item & (item >= 0)).sum())


class Seeds:
    """The runs of `length` words in some of the items, sorted by hash."""

    def __init__(self, items: list[tuple[int, np.ndarray]], owners: list[int], length: int):
        self.length = length
        hashes = [window_hashes(items[i][1], length) for i in owners]
        seeds = np.concatenate(hashes)
        owner = np.repeat(owners, [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner, self.place = seeds[order], owner[order], place[order]


class Benchmark:
    """Items with an index of their seeds. An item shorter than a seed is a seed as a whole."""

    def __init__(self, items: Iterable[tuple[int, str]], seed_words: int):
        self.numbers: dict[str, int] = {}
        self.items = [(i, np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words_of(text)], np.int64))
                      for i, text in items]
        owners = defaultdict(list)
        for i, (_, words) in enumerate(self.items):
            if len(words):
                owners[min(seed_words, len(words))].append(i)
        self.indexes = [Seeds(self.items, mine, length) for length, mine in owners.items()]

    def found_in(self, text: str | None, min_coverage: float) -> Iterator[tuple[int, int, int]]:
        """Item id, covered words and all words of each item that `text` holds."""
        numbers = np.array([self.numbers.get(w, -1) for w in words_of(text)], np.int64)
        for index in self.indexes:
            yield from self._found_by(index, numbers, min_coverage)

    def _found_by(self, index: Seeds, numbers: np.ndarray, min_coverage: float) -> Iterator[tuple[int, int, int]]:
        n = index.length
        starts = _runs(numbers >= 0, n)
        hashes = window_hashes(numbers, n)[starts]
        first, last = (np.searchsorted(index.seeds, hashes, side) for side in ("left", "right"))
        starts, first, count = starts[last > first], first[last > first], (last - first)[last > first]
        # One entry for each seed of an item met at a place of the text.
        entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        at, owner, place = np.repeat(starts, count), index.owner[entry], index.place[entry]
        for i in np.unique(owner).tolist():
            item_id, item = self.items[i]
            mine = owner == i
            reach = np.zeros(len(item), bool)
            reach[np.unique(place[mine])[:, None] + np.arange(n)] = True
            if reach.sum() < min_coverage * len(item):
                continue
            near = np.unique(at[mine][:, None] + np.arange(n))
            # Only seeded words of the text can be tiled; gaps keep their ends apart.
            gap = np.flatnonzero(np.diff(near) > 1) + 1
            covered = tile(item, np.insert(numbers[near], gap, -1), n)
            if covered >= min_coverage * len(item):
                yield item_id, covered, len(item)


def benchmark_blocks(benchmark: DataFrame, id_column: str, text_column: str, most_words: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of at most `most_words` words, or of one longer item."""
    block, held = [], 0
    for row in benchmark.select(id_column, text_column).orderBy(id_column).toLocalIterator():
        n = len(words_of(row[1]))
        if block and held + n > most_words:
            yield block
            block, held = [], 0
        block.append((row[0], row[1]))
        held += n
    if block:
        yield block


def benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, seed_words: int = SEED_WORDS, min_coverage: float = MIN_COVERAGE,
    id_column: str = "doc_id", text_column: str = "text", item_id: str = "item_id", item_text: str = "text",
    most_words: int = BENCHMARK_WORDS,
) -> DataFrame:
    """Every document and benchmark item of which it holds at least
    `min_coverage`: both ids, `covered_words` and `item_words`.

    Words are runs of letters and digits, in lower case; in scripts without
    spaces each character is one. An item shorter than a seed is held where all
    its words stand in a row. NULL texts and items without words match nothing.
    Each pass over the documents carries one bounded block of the benchmark.
    """
    schema = f"{id_column} long, {item_id} long, covered_words int, item_words int"
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = documents.sparkSession.createDataFrame([], schema)
    for block in benchmark_blocks(benchmark, item_id, item_text, most_words):

        def search(batches, block=block):
            items = Benchmark(block, seed_words)
            for batch in batches:
                rows = [(doc, *hit) for doc, text in zip(batch.column("id").to_pylist(), batch.column("text"))
                        for hit in items.found_in(text.as_py(), min_coverage)]
                columns = zip(*rows) if rows else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                    [id_column, item_id, "covered_words", "item_words"])

        found = found.unionByName(source.mapInArrow(search, schema))
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """Documents that hold no benchmark item. Options are those of
    `benchmark_passages`. Rows with a NULL id stay."""
    held = benchmark_passages(documents, benchmark, id_column=id_column, **options).select(id_column).distinct()
    return documents.join(held, id_column, "left_anti").select(*documents.columns)
