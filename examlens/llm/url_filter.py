"""Allow and block rules for URLs, all tried at once by a bit-parallel automaton.

Rules are globs over the canonical form `.host/path`: `*` stands for any run
of bytes without `/`, `**` for any run at all. Every glob takes one bit per
literal byte, plus one for its start, in a row of 64-bit words. Reading a byte
shifts all bits by one place (a match grows), keeps those whose next literal
is that byte, and keeps those that stand on a wildcard. The words of many URLs
are advanced together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.llm.arrow import byte_view

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """`site` is a host and the start of a path, as in `example.net/en/`."""

    site: str
    verdict: str

    @property
    def glob(self) -> str:
        """Fits the host and its subdomains when the path starts as given."""
        return f"*.{self.site}**"


class GlobSet:
    """Globs packed into multiword masks."""

    def __init__(self, globs: Sequence[str]):
        tokens = [self._tokens(g) for g in globs]
        bits = sum(len(literals) + 1 for literals, _ in tokens)
        self.words = max(1, -(-bits // 64))
        shape = (256, self.words)
        self.step, self.stay = np.zeros(shape, np.uint64), np.zeros(shape, np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        self.final: list[tuple[int, np.uint64]] = []
        not_slash = np.arange(256) != ord("/")
        bit = 0
        for literals, stars in tokens:
            self._set(self.start, bit)
            for i in range(len(literals) + 1):
                if stars[i]:
                    self._set(self.stay, bit + i, slice(None) if stars[i] == 2 else not_slash)
                if i < len(literals):
                    self._set(self.step, bit + i + 1, literals[i])
            bit += len(literals) + 1
            self.final.append(((bit - 1) >> 6, np.uint64(1 << ((bit - 1) & 63))))

    @staticmethod
    def _tokens(glob: str) -> tuple[bytes, list[int]]:
        """The literal bytes, and the wildcard that follows the first 0, 1, ... of them."""
        literals, stars = bytearray(), [0]
        for c in glob.encode():
            if c == ord("*"):
                stars[-1] = min(2, stars[-1] + 1)
            else:
                literals.append(c)
                stars.append(0)
        return bytes(literals), stars

    @staticmethod
    def _set(masks: np.ndarray, bit: int, rows=None) -> None:
        mask = np.uint64(1 << (bit & 63))
        if rows is None:
            masks[bit >> 6] |= mask
        else:
            masks[rows, bit >> 6] |= mask

    def matches(self, text: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For each string (its bytes lie between two offsets) and glob,
        whether the whole string fits."""
        order = np.argsort(at[:-1] - at[1:], kind="stable")  # longest first
        begin, length = at[:-1][order], np.diff(at)[order]
        state = np.repeat(self.start[:, None], len(order), axis=1)
        for i in range(int(length[0]) if len(length) else 0):
            n = int(np.searchsorted(-length, -i, "left"))  # strings longer than i
            c = text[begin[:n] + i]
            now = state[:, :n]
            moved = now << np.uint64(1)
            moved[1:] |= now[:-1] >> np.uint64(63)
            state[:, :n] = (moved & self.step[c].T) | (now & self.stay[c].T)
        fits = np.empty((len(order), len(self.final)), bool)
        for k, (word, bit) in enumerate(self.final):
            fits[order, k] = (state[word] & bit) != 0
        return fits


def url_host(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, with A-Z
    lower-cased. Empty without `://` or for NULL."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; empty like `url_host`."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], otherwise: str = "allow", url_column: str = "url"
) -> DataFrame:
    """Judge every URL by its longest fitting rule.

    Adds `host`, `path`, `rule` (the fitting rule's site, else NULL) and
    `verdict` (the rule's, else `otherwise`); columns of these names are
    replaced. Of equally long rules the first given wins. Every row stays, and
    a NULL, empty or malformed URL fits no rule. Only the URLs leave the JVM.
    """
    ranked = sorted(rules, key=lambda r: -len(r.site))
    globs = GlobSet([r.glob for r in ranked])

    @F.arrow_udf("int")
    def fitting(url: pa.Array) -> pa.Array:
        fits = globs.matches(*byte_view(url))
        found = fits.any(axis=1) if ranked else np.zeros(len(url), bool)
        return pa.array(fits.argmax(axis=1) if ranked else np.zeros(len(url)), pa.int32(), mask=~found)

    judged = pages.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    judged = judged.withColumn("rule", fitting(F.concat(F.lit("."), "host", "path")))

    def looked_up(values: list[str]) -> Column:
        return F.get(F.array(*[F.lit(v) for v in values]), F.col("rule")) if values else F.lit(None).cast("string")

    return judged.withColumns({
        "verdict": F.coalesce(looked_up([r.verdict for r in ranked]), F.lit(otherwise)),
        "rule": looked_up([r.site for r in ranked]),
    })
