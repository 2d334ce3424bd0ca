"""Many pattern searches over many names at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.functions.patterns import contains_pattern
from examlens.session import checkpoint_root

#: Characters of the longest pieces of names that are indexed.
GRAM = 3


def _grams(text: Column, size: int) -> Column:
    """The different pieces of `size` characters in a text."""
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(text, at, F.lit(size))))


def _longest_grams(search: Column) -> Column:
    """Pieces that every match holds: those between the wildcards of a search,
    in the greatest size up to `GRAM` that it has."""
    parts = F.split(F.upper(search), "[%_]")

    def pieces(size: int) -> Column:
        found = F.flatten(F.transform(parts, lambda part: _grams(part, size)))
        return F.when(F.size(found) > 0, found)

    return F.coalesce(*[pieces(size) for size in range(GRAM, 0, -1)])


def search_names(searches: DataFrame, names: DataFrame, search: str, name: str) -> DataFrame:
    """Every distinct pair of a search and a name that it matches, as
    `contains_pattern` defines it.

    Names are indexed by their pieces of one to three characters. Each search
    looks up one piece that its matches must have, the one that fewest names
    have, and is tested against these names alone. Searches without a literal
    character match every name, so only they meet all.
    """
    checkpoint_root(names.sparkSession)
    asked = searches.select(search).distinct().withColumn("_pieces", _longest_grams(F.coalesce(F.col(search), F.lit("")))).checkpoint()
    known = names.select(name).where(F.col(name).isNotNull()).distinct().checkpoint()
    text = F.upper(name)
    index = known.select(name, F.explode(F.concat(*[_grams(text, n) for n in range(1, GRAM + 1)])).alias("_piece"))
    pieces = asked.where(F.col("_pieces").isNotNull()).select(search, F.explode("_pieces").alias("_piece"))
    # A piece that no name has leaves its search without a match.
    frequent = index.groupBy("_piece").agg(F.count(F.lit(1)).alias("_names"))
    rarest = pieces.join(frequent, "_piece", "left").groupBy(search).agg(
        F.min_by("_piece", F.struct(F.coalesce("_names", F.lit(0)), "_piece")).alias("_piece"))
    found = rarest.join(index, "_piece").where(contains_pattern(F.col(name), F.col(search))).select(search, name)
    everything = asked.where(F.col("_pieces").isNull()).select(search).crossJoin(known)
    return found.unionByName(everything.where(contains_pattern(F.col(name), F.col(search))))
