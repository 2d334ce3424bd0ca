"""Search and highlight predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_pattern(text: Column | str, search: Column | str) -> Column:
    """Case-insensitive `LIKE '%search%'` where `%` and `_` are wildcards.

    Every other character, a backslash included, stands for itself: the
    backslash is doubled because it is the escape character of LIKE.
    A NULL search behaves as the empty search. A NULL text never matches.
    """
    s = F.coalesce(_col(search), F.lit(""))
    escaped = F.replace(s, F.lit("\\"), F.lit("\\\\"))
    pattern = F.concat(F.lit("%"), escaped, F.lit("%"))
    return F.coalesce(F.like(F.upper(_col(text)), F.upper(pattern)), F.lit(False))


def regex_flag(text: Column | str, regex: Column | str | None) -> Column:
    """True where `text` contains a match of `regex`, ignoring case (Unicode-aware).

    The expression is unanchored and uses Java regular-expression syntax.
    NULL text or a NULL/absent regex gives False; an empty regex matches all.
    """
    if regex is None:
        return F.lit(False)
    pattern = F.concat(F.lit("(?iu)"), _col(regex) if not isinstance(regex, str) else F.lit(regex))
    return F.coalesce(F.rlike(_col(text), pattern), F.lit(False))


def is_valid_regex(regex: Column | str) -> Column:
    """True when the JVM can compile `regex` (with the flags regex_flag adds)."""
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), F.concat(F.lit("(?iu)"), _col(regex))
    )
    return compiled.isNotNull()
