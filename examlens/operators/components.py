"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.sources.scratch import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the least vertex around it."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("w")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("w"))
    )
    least = both.groupBy("u").agg(F.min("w").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("w") > F.col("u")).join(least, "u").select(F.col("w").alias("hi"), F.col("m").alias("lo"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the least of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    smaller = edges.join(least, "hi").where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return least.select("hi", F.col("m").alias("lo")).unionByName(smaller)


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")).alias("h")
    ).collect()[0]
    return row["n"], row["h"]


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the least vertex of its connected component.

    `vertices` has column `v`; `edges` has `src` and `dst`, in any direction,
    repeats and loops allowed; edges with a NULL end are ignored. Returns
    `v`, `label`, one row per distinct vertex.

    Alternates large-star and small-star steps until the edges stop changing:
    by then every vertex points at the least vertex of its component. The
    number of rounds grows with the logarithm of the graph's size, whatever
    its shape, and a round never has more edges than the one before. Minima
    are taken with partial aggregation, and a hub only makes one side of a
    join large, which adaptive execution can split. Each round is written to
    the shared folder, so plans stay short and lost executors cost one round.
    """
    current = materialize(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct(),
        "component_edges",
    )
    seen = _fingerprint(current)
    while seen[0]:
        current = materialize(_small_star(_large_star(current).distinct()).distinct(), "component_edges")
        now = _fingerprint(current)
        if now == seen:
            break
        seen = now
    return (
        vertices.select("v").distinct()
        .join(current.select(F.col("hi").alias("v"), F.col("lo").alias("root")), "v", "left")
        .select("v", F.coalesce("root", "v").alias("label"))
    )
