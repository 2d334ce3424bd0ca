"""Toxic texts by a linear classifier over character n-grams.

Which n-grams a text holds (not how often) is weighed twice: by the naive
Bayes log-count ratio of the n-gram, taken from its document counts in toxic
and clean training texts, and by a logistic regression fitted on the features
so scaled. N-grams are hashed; only those whose counts tell the classes apart
best enter the regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.llm.arrow import byte_view, pieces

ORDERS = (4, 6, 8)
HASH_BITS = 22
#: Labelled texts that the classifier is fitted on, at most.
MAX_TRAINING_ROWS = 6_000
#: N-grams that enter the regression, at most: those that tell the classes apart best.
FEATURES = 3_000
#: Text that is cut into n-grams at once, about; they take many times as much.
PIECE_BYTES = 1 << 19
SMOOTHING = 1.0
RIDGE = 0.1
STEPS = 300


def ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the hashed character n-grams of lower-cased texts and
    the rows they come from. A blank is put at both ends of every text."""
    empty, blank = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    lowered = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    texts = pc.binary_join_element_wise(empty, lowered, empty, blank)
    chars = np.frombuffer(byte_view(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))
    row = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    left = ends[row] - np.arange(len(chars))  # characters from here to the end of the text
    hashed = chars.copy()
    for n in range(2, max(ORDERS) + 1):
        hashed = hashed[:-1] * np.uint64(0x9E3779B97F4A7C15) + chars[n - 1 :]
        if n in ORDERS:
            inside = left[: len(hashed)] >= n
            mixed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            yield (mixed[inside] >> np.uint64(64 - HASH_BITS)).astype(np.int64), row[: len(hashed)][inside]


@dataclass
class Model:
    """Weights of the selected features, their log-count ratios included."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def held(self, texts: pa.Array, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and features of all features that the texts hold, each once.
        `slots` is `self.slots()`."""
        found = []
        for features, row in ngrams(texts):
            slot = slots[features]
            hit = slot >= 0
            found.append(row[hit] * len(self.features) + slot[hit])
        return np.divmod(np.unique(np.concatenate(found)), max(1, len(self.features)))

    def score(self, texts: pa.Array, slots: np.ndarray) -> np.ndarray:
        """Probabilities of label 1."""
        row, slot = self.held(texts, slots)
        total = np.bincount(row, self.weights[slot], len(texts)) / _norms(row, len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))

    def slots(self) -> np.ndarray:
        """Place of each hashed n-gram among the features, or -1."""
        slots = np.full(1 << HASH_BITS, -1, np.int32)
        slots[self.features] = np.arange(len(self.features))
        return slots


def _norms(row: np.ndarray, rows: int) -> np.ndarray:
    """Square roots of the numbers of selected features, 1 for none: long
    texts hold more n-grams by chance alone."""
    return np.sqrt(np.maximum(1, np.bincount(row, minlength=rows)))


def fit(texts: list[pa.Array], toxic: np.ndarray, features: int = FEATURES) -> Model:
    """Fit the classifier in memory. Without examples of both classes there is
    nothing to tell apart, and every score is 0."""
    if len(np.unique(toxic)) < 2:
        return Model(np.zeros(0, np.int64), np.zeros(0), -500.0)
    counts, at = np.zeros((2, 1 << HASH_BITS), np.int32), 0
    for part in texts:
        for hashed, row in ngrams(part):
            keys = np.unique(row << HASH_BITS | hashed)
            label, hashed = toxic[at + (keys >> HASH_BITS)], keys & ((1 << HASH_BITS) - 1)
            for side in (0, 1):
                np.add.at(counts[side], hashed[label == side], 1)
        at += len(part)
    seen = np.flatnonzero(counts.any(0))
    counts = counts[:, seen]
    room = SMOOTHING * (1 << HASH_BITS)  # n-grams not seen count as smoothed, too
    totals = counts.sum(1) + room
    n = np.bincount(toxic, minlength=2)
    share = counts.sum(0) / n.sum()
    spread = np.sqrt(np.maximum(share * (1 - share), 1 / n.sum()) * (1 / n[0] + 1 / n[1]))
    telling = np.abs(counts[1] / n[1] - counts[0] / n[0]) / spread
    best = np.sort(np.argsort(-telling, kind="stable")[:features])
    clean, bad = counts[:, best] + SMOOTHING
    chosen, ratio = seen[best], np.log(bad / totals[1]) - np.log(clean / totals[0])
    del counts, share, spread, telling
    model = Model(chosen, ratio, 0.0)
    slots, at = model.slots(), 0
    scaled = np.zeros((len(toxic), len(chosen)), np.float32)
    for part in texts:
        row, slot = model.held(part, slots)
        scaled[at + row, slot] = model.weights[slot] / _norms(row, len(part))[row]
        at += len(part)
    weights, bias = _logistic_regression(scaled, toxic)
    return Model(chosen, weights * model.weights, bias)


def _logistic_regression(rows: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, float]:
    """Ridge-penalised logistic regression by Adam, all rows per step."""
    n, point = len(label), np.zeros(rows.shape[1] + 1)
    point[-1] = np.log((label.sum() + 1) / (n - label.sum() + 1))
    mean, square = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, STEPS + 1):
        total = rows @ point[:-1].astype(np.float32) + point[-1]
        error = (1 / (1 + np.exp(-np.clip(total, -500, 500))) - label) / n
        slope = np.append(error.astype(np.float32) @ rows + RIDGE * point[:-1] / n, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        point -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return point[:-1], float(point[-1])


def train(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, features: int = FEATURES,
    id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
) -> Model:
    """Fit on at most `max_rows` labelled documents, chosen by a hash of their
    id, with weights for at most `features` n-grams.

    Rows of `labels` with a NULL id or a label other than 0 and 1 are left
    out. The sample's ids are few enough to reach every task, so only its own
    texts are moved, to the one task that fits the model.
    """
    sample = (
        labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
        .select(id_column, F.col(label_column).cast("int").alias("label"))
        .orderBy(F.xxhash64(id_column), id_column, "label").limit(max_rows)
    )
    texts = documents.select(id_column, F.col(text_column).alias("text")).join(F.broadcast(sample), id_column)

    def fitted(batches):
        batches = list(batches)
        parts = [p for b in batches for p in pieces(b, "text", PIECE_BYTES)]
        toxic = np.concatenate([np.zeros(0, np.int64), *(b.column("label").to_numpy() for b in batches)]).astype(np.int64)
        model = fit([p.column("text") for p in parts], toxic, features)
        yield pa.RecordBatch.from_arrays(
            [pa.array([x.astype(t).tobytes()]) for x, t in ((model.features, "<i8"), (model.weights, "<f8"))]
            + [pa.array([model.bias])], ["features", "weights", "bias"])

    row = texts.select("text", "label").repartition(1).mapInArrow(fitted, "features binary, weights binary, bias double").collect()
    if not row:
        return fit([], np.zeros(0, np.int64))
    return Model(np.frombuffer(row[0]["features"], "<i8"), np.frombuffer(row[0]["weights"], "<f8"), row[0]["bias"])


def toxicity(text: Column, model: Model) -> Column:
    """How likely a whole text is toxic, from 0 to 1. NULL counts as empty."""

    @F.arrow_udf("double")
    def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slots = model.slots()
        for column in columns:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            parts = [model.score(p.column(0), slots) for p in pieces(batch, "text", PIECE_BYTES)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return scores(text)
