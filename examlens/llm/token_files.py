"""Token ids of documents in compact, ordered files.

A token folder is a Parquet table whose rows are segments: runs of documents
in id order with their token ids and lengths coded by `examlens.llm.pfor`.
Spark's writer commits the segments, so lost executors leave no partial files
and any store that Spark writes to will do.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from examlens.llm import pfor
from examlens.llm.arrow import pieces

#: Different words whose ids a Python worker remembers before it starts anew
#: (some 300 bytes each, which it keeps between tasks).
CACHED_WORDS = 500_000
#: Text bytes that one segment holds, about.
SEGMENT_BYTES = 8 << 20
#: Words that the tokenizer is given in one call; its results take some 500 bytes a word.
WORDS_AT_ONCE = 30_000
#: Marks whose ids stay the same after any letter or digit.
PUNCTUATION = ".,;:!?"
#: Text that must reach the tokenizer in its own case: lower-casing could make a
#: special token, and some marks join a small letter but not its capital.
KEEPS_CASE = r"<\||[\x{300}-\x{36f}]"

SEGMENT_SCHEMA = (
    "part int, segment int, part_start long, n_tokens long, doc_ids array<bigint>, lengths binary, tokens binary"
)


class WordEncoder:
    """Encodes whole texts, looking up words that it has seen before.

    For tokenizers that never join characters across white space, ignore the
    white space itself and part letters and digits from the punctuation after
    them: a text's ids are then those of its words in turn.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.folds_case = self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("A") == "a"
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := json.loads(tokenizer_json)["model"].get("end_of_word_suffix"):
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        """Word number n has the ids from `at[n]` up to `at[n + 1]`."""
        self.known = {"": 0}
        self.ids, self.at = np.zeros(0, "<u4"), np.zeros(2, np.int64)

    def _keep(self, words: Sequence[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.at = np.concatenate([self.at, self.at[-1] + ends])
        self.ids = np.concatenate([self.ids, ids])

    def _encode_apart(self, words: Sequence[str]) -> None:
        for some in batched(words, WORDS_AT_ONCE):
            coded = [c.ids for c in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            ends = np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)))
            self._keep(some, np.fromiter(chain.from_iterable(coded), "<u4"), ends)

    def _encode_letters(self, words: Sequence[str]) -> None:
        """Words of letters alone, many in one text, cut after each id that ends a word."""
        for some in batched(words, WORDS_AT_ONCE):
            coded = self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)
            ids = np.array(coded[0].ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some):
                self._keep(some, ids, ends)
            else:  # some letters turn into a letter and a mark, which end a word each
                self._encode_apart(some)

    def _learn(self, words: list[str]) -> None:
        """Encode different words that are not known yet."""
        self._encode_letters([w for w in words if w.isalpha()])
        ended, stems, others = [], [], []
        for word in words:
            if not word.isalpha():
                stem = word.rstrip(PUNCTUATION)
                if len(stem) < len(word) and stem[-1:].isascii() and stem[-1:].isalnum():
                    ended.append(word)
                    stems.append(stem)
                else:
                    others.append(word)
        parts = set(stems).union(w[len(s):] for w, s in zip(ended, stems)) - self.known.keys() - set(others)
        self._encode_letters([w for w in parts if w.isalpha()])
        self._encode_apart(others + [w for w in parts if not w.isalpha()])
        pairs = np.array([(self.known[s], self.known[w[len(s):]]) for w, s in zip(ended, stems)], np.int64)
        ids, ends = self._look_up(pairs.reshape(-1))
        self._keep(ended, ids, ends[1::2])

    def _look_up(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of numbered words, end to end, and where each word ends."""
        lengths = np.diff(self.at)[numbers]
        ends = np.cumsum(lengths)
        cells = np.repeat(self.at[numbers] - ends + lengths, lengths)
        cells += np.arange(len(cells))
        return self.ids[cells], ends

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and where each text ends. NULL counts as empty."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        texts = pc.fill_null(texts, "")
        if self.folds_case:
            texts = pc.if_else(pc.match_substring_regex(texts, KEEPS_CASE), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        different = words.dictionary.to_pylist()
        self._learn([w for w in different if w not in self.known])
        numbers = np.fromiter(map(self.known.__getitem__, different), np.int64, len(different))
        ids, ends = self._look_up(numbers[words.indices.to_numpy()])
        offsets = split.offsets.to_numpy()
        return ids, np.concatenate([[0], ends])[offsets[1:] - offsets[0]]


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder that all tasks of one Python worker share."""
    return WordEncoder(tokenizer_json)


def write_tokens(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int,
    id_column: str = "doc_id", text_column: str = "text",
) -> None:
    """Encode whole texts, end each document with `end_id` and write all ids
    to `path` in ascending id order.

    A NULL or empty text is a document of the end id alone. Rows with a NULL
    id come first; rows with equal ids stay apart, in no stated order.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def segments(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = worker_encoder(tokenizer_json)
        part, number, start = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for piece in pieces(batch, "text", SEGMENT_BYTES):
                ids, ends = encoder.encode(piece.column("text"))
                ids = np.insert(ids, ends, end_id)
                lengths = (np.diff(ends, prepend=0) + 1).astype(np.uint32)
                n = len(ids)
                row = [part, number, start, n, piece.column("id").to_pylist(), pfor.encode(lengths),
                       pfor.encode(ids)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.int32(), pa.int64(), pa.int64(),
                                                            pa.list_(pa.int64()), pa.binary(), pa.binary()))],
                    ["part", "segment", "part_start", "n_tokens", "doc_ids", "lengths", "tokens"])
                number, start = number + 1, start + n

    (
        documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(segments, SEGMENT_SCHEMA)
        .write.option("compression", "zstd").parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token folder: `doc_id`, `start` (how many ids stand
    before it in the folder), `n_tokens` and `ids` (little-endian uint32)."""
    table = spark.read.parquet(path)
    # One row per written partition, so no more than the write had tasks.
    sizes = table.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    before = np.concatenate([[0], np.cumsum([r["n"] for r in sizes], dtype=np.int64)]).tolist()
    starts = {r["part"]: b for r, b in zip(sizes, before)}

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                lengths = pfor.decode(row["lengths"]).astype(np.int64)
                at = np.concatenate([[0], np.cumsum(lengths)])
                ids = pa.Array.from_buffers(
                    pa.large_binary(), len(lengths),
                    [None, pa.py_buffer((4 * at).tobytes()), pa.py_buffer(pfor.decode(row["tokens"]).astype("<u4"))])
                start = pa.array(at[:-1] + row["part_start"] + starts[row["part"]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), start, pa.array(lengths), ids.cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return table.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
