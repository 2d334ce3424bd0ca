"""String column expressions used as join keys, labels and titles.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around department names and program names.
EDGE_WHITESPACE = " \t\r\n"

# Characters removed around institution names before splitting into words
# (the same set Java's \s matches).
WORD_WHITESPACE = " \t\n\u000b\f\r"

# Words dropped from institution names when building short legend labels.
STOP_WORDS = [
    "CORPORACION",
    "DE",
    "EL",
    "ESCUELA",
    "FUNDACION",
    "INSTITUCION",
    "INSTITUTO",
    "LA",
    "UNIVERSIDAD",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove surrounding spaces, tabs, carriage returns and line feeds."""
    return F.btrim(_col(c), F.lit(EDGE_WHITESPACE))


def name_key(c: Column | str) -> Column:
    """Comparison key of a name: trimmed and upper-cased, accents kept."""
    return F.upper(strip_edges(c))


def spelling_key(c: Column | str) -> Column:
    """Trimmed, inner whitespace runs collapsed to one space, upper-cased."""
    trimmed = F.btrim(_col(c), F.lit(WORD_WHITESPACE))
    return F.upper(F.regexp_replace(trimmed, r"\s+", " "))


def short_label(c: Column | str, stop_words: list[str] | None = None) -> Column:
    """First three non-stop words of a name, joined by single spaces.

    Stop words are compared in upper case and dropped wherever they occur;
    when only stop words remain the original words are used. Repeated words
    stay, accented spellings are not stop words.
    """
    stops = [w.upper() for w in (stop_words if stop_words is not None else STOP_WORDS)]
    words = F.split(F.btrim(_col(c), F.lit(WORD_WHITESPACE)), r"\s+")
    kept = F.filter(words, lambda w: ~F.upper(w).isin(stops))
    chosen = F.when(F.size(kept) > 0, kept).otherwise(words)
    return F.array_join(F.slice(chosen, 1, 3), " ")


def characters(c: Column | str) -> Column:
    """The string as an array of its characters (code points)."""
    return F.regexp_extract_all(_col(c), F.lit("(?s)."), 0)


def title_case(c: Column | str) -> Column:
    """Lower-case, then upper-case every letter at the start or after a non-letter.

    `ESPAÑOL-INGLÉS (VIRTUAL)` becomes `Español-Inglés (Virtual)`. Used on
    small, already aggregated results only.
    """
    chars = characters(F.lower(_col(c)))
    titled = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.get(chars, i - 1).rlike(r"^\p{L}$"), F.upper(ch)
        ).otherwise(ch),
    )
    return F.when(_col(c).isNull(), F.lit(None)).otherwise(F.array_join(titled, ""))
