"""Jaro distance between names, as an Arrow-batched pandas UDF.

The distance follows Jaro (1989): scan `a` left to right and match each
character to the first not yet matched equal character of `b` within
`w = max(floor(max(|a|, |b|) / 2) - 1, 0)` positions; `m` is the number of
matches and `t` half the number of positions where the two matched sequences
differ. The distance is `1 - (m/|a| + m/|b| + (m - t)/m) / 3`, 1 when
`m = 0` and 0 for two empty strings. Characters are code points. There is no
Winkler prefix bonus.

Spark has no built-in Jaro function. A higher-order-function expression is
possible but is interpreted per element and measured ~100x slower than this
vectorised UDF, so the per-pair loop is a small Python helper applied to Arrow
batches of candidate pairs. Which pairs are scored is decided by Spark joins
(see `examlens.operators.matching`).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal places kept when distances are compared, so that ties and the
# threshold do not depend on floating-point noise.
DISTANCE_DIGITS = 12


def jaro(a: str, b: str, floor_transpositions: bool = False) -> float:
    """Unrounded Jaro distance of two Python strings.

    `floor_transpositions` counts t as the whole number of transposed pairs
    (half the mismatches, rounded down), as some database engines do; the
    default keeps half transpositions.
    """
    la, lb = len(a), len(b)
    if la == 0 and lb == 0:
        return 0.0
    if la == 0 or lb == 0:
        return 1.0
    w = max(max(la, lb) // 2 - 1, 0)
    taken = bytearray(lb)
    a_hits = []
    b_hits = []
    find = b.find
    for i, ch in enumerate(a):
        lo = i - w if i > w else 0
        hi = i + w + 1
        j = find(ch, lo, hi)
        while j != -1 and taken[j]:
            j = find(ch, j + 1, hi)
        if j != -1:
            taken[j] = 1
            a_hits.append(ch)
            b_hits.append(j)
    m = len(a_hits)
    if m == 0:
        return 1.0
    b_hits.sort()
    mismatches = sum(1 for k in range(m) if a_hits[k] != b[b_hits[k]])
    t = mismatches // 2 if floor_transpositions else mismatches / 2.0
    return 1.0 - (m / la + m / lb + (m - t) / m) / 3.0


def _scores(a: pd.Series, b: pd.Series, floor_t: bool) -> pd.Series:
    out = [
        round(jaro(x, y, floor_t), DISTANCE_DIGITS) if isinstance(x, str) and isinstance(y, str) else None
        for x, y in zip(a, b)
    ]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def _jaro_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return _scores(a, b, False)


@F.pandas_udf(T.DoubleType())
def _jaro_floor_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return _scores(a, b, True)


# Marked non-deterministic only so that the optimizer keeps the UDF where it
# is written: otherwise a filter on the distance is pushed below the candidate
# pruning and de-duplication, and every raw candidate is scored in Python.
_PINNED = {"half": _jaro_udf.asNondeterministic(), "floor": _jaro_floor_udf.asNondeterministic()}


def jaro_distance(a: Column | str, b: Column | str, transpositions: str = "half") -> Column:
    """Jaro distance from `a` to `b`, rounded to 12 places; NULL if either is NULL.

    `transpositions="half"` (default) counts half transpositions;
    `"floor"` rounds the transposition count down.
    """
    if transpositions not in _PINNED:
        raise ValueError("transpositions must be 'half' or 'floor'")
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return _PINNED[transpositions](a, b)


def with_jaro_distance(df: DataFrame, a: str, b: str, out: str = "distance", transpositions: str = "half") -> DataFrame:
    """Add the rounded Jaro distance from column `a` to column `b`."""
    return df.withColumn(out, jaro_distance(a, b, transpositions))
