"""Fuzzy matching of program names by Jaro distance.

Names are compared once for each distinct spelling, in blocks of alike names
(see `examlens.functions.name_index`). Only blocks that may hold a similar pair
meet, each pair of blocks in one row, and only pairs of names within the
distance leave it. The work is dealt to tasks by the number of blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions.name_index import block_summary, blocks_that_meet, name_blocks, similar_pairs
from examlens.functions.text import name_key, short_label, title_case
from examlens.operators.components import connected_components
from examlens.operators.programs import (
    PROGRAM_MIN_EXCLUSIVE,
    TOP_PROGRAMS,
    institution_program_groups,
    program_means,
)
from examlens.session import checkpoint_root
from examlens.schema import check_metric
from examlens.sources.scratch import materialize

MAX_DISTANCE = 0.25
# Blocks whose summaries are compared at once, and block pairs that a task works on, about.
PAGE_BLOCKS = 4096
TASK_PAIRS = 64


def _name_blocks(names: DataFrame) -> DataFrame:
    """The distinct non-empty names in blocks: `block`, `names` and `summary`."""

    def build(batches):
        for batch in batches:
            column = batch.column("name")
            members = [column.take(pa.array(b)).to_pylist() for b in name_blocks(column.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(members, pa.list_(pa.string())), pa.array([block_summary(m) for m in members], pa.list_(pa.int64()))],
                ["names", "summary"])

    distinct = names.select("name").where(F.col("name") != "").distinct()
    blocks = distinct.repartitionByRange(F.length("name"), "name").mapInArrow(build, "names array<string>, summary array<long>")
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()), "name_blocks")


def _meeting_blocks(left: DataFrame, right: DataFrame, pages: tuple[int, int], max_distance: float) -> DataFrame:
    """Numbers of the blocks of two tables that may hold a similar pair."""

    def paged(blocks: DataFrame, side: str, count: int) -> DataFrame:
        return blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(count)).alias(f"{side}_page")).agg(
            F.collect_list(F.struct("block", "summary")).alias(side))

    def meet(batches):
        for batch in batches:
            for one, other in zip(batch.column("left"), batch.column("right")):
                blocks, summaries = zip(*(
                    (s.values.field("block"), np.stack(s.values.field("summary").to_numpy(zero_copy_only=False))) for s in (one, other)))
                found = blocks_that_meet(*summaries, max_distance)
                yield pa.RecordBatch.from_arrays([b.take(pa.array(f)) for b, f in zip(blocks, found)], ["left_block", "right_block"])

    asked = paged(left, "left", pages[0]).withColumn("right_page", F.explode(F.sequence(F.lit(0), F.lit(pages[1] - 1))))
    return asked.join(paged(right, "right", pages[1]), "right_page").select("left", "right").mapInArrow(
        meet, "left_block long, right_block long")


def similar_name_pairs(
    names_a: DataFrame,
    names_b: DataFrame,
    max_distance: float = MAX_DISTANCE,
    include_equal: bool = True,
    transpositions: str = "half",
) -> DataFrame:
    """Every (a, b) with a from `names_a.name`, b from `names_b.name` and
    rounded Jaro distance from a to b at most `max_distance`.

    Both inputs are single-column DataFrames of names; duplicates and NULLs are
    ignored. Two empty names are at distance 0. With `include_equal=False` pairs
    of equal names are left out. `transpositions="half"` counts half
    transpositions, `"floor"` whole ones only.
    """
    if max_distance >= 2 / 3:
        raise ValueError("max_distance must be below 2/3: names without a common character would be similar")
    if transpositions not in ("half", "floor"):
        raise ValueError("transpositions must be 'half' or 'floor'")
    left = _name_blocks(names_a)
    right = left if names_b is names_a else _name_blocks(names_b)
    sizes = [left.count(), right.count() if right is not left else 0]
    sizes[1] = sizes[1] if right is not left else sizes[0]
    tasks = sizes[0] * sizes[1] // TASK_PAIRS + 1

    def compare(batches):
        for batch in batches:
            for one, other in zip(batch.column("left"), batch.column("right")):
                a, b, distance = similar_pairs(one.as_py(), other.as_py(), max_distance, transpositions == "floor")
                yield pa.RecordBatch.from_arrays(
                    [one.values.take(pa.array(a)), other.values.take(pa.array(b)), pa.array(distance)], ["a", "b", "distance"])

    met = _meeting_blocks(left, right, tuple(n // PAGE_BLOCKS + 1 for n in sizes), max_distance)
    pairs = (
        met.join(left.select(F.col("block").alias("left_block"), F.col("names").alias("left")), "left_block")
        .join(right.select(F.col("block").alias("right_block"), F.col("names").alias("right")), "right_block")
        .repartition(tasks, "left_block", "right_block")
        .select("left", "right")
        .mapInArrow(compare, "a string, b string, distance double")
    )
    if not include_equal:
        return pairs.where("a != b")
    empty = names_a.where("name = ''").select("name").distinct().join(names_b.where("name = ''").select("name").distinct(), "name")
    return pairs.unionByName(empty.select(F.col("name").alias("a"), F.col("name").alias("b"), F.lit(0.0).alias("distance")))


def fuzzy_best_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    left_id: list[str],
    by: list[str] | None = None,
    max_distance: float = MAX_DISTANCE,
    transpositions: str = "half",
) -> DataFrame:
    """Pair each left row with its nearest right row by Jaro distance.

    Names compare trimmed and upper-cased (accents kept). Rows are matched
    within equal `by` values. Each left row (identified by `left_id`, unique
    within `by`) takes the right row of least distance, ties to the least
    compared name, then the least raw name; pairs above `max_distance` and
    rows with NULL names are dropped; right rows may be reused. Returns the
    left and right columns plus `distance`.
    """
    by = by or []
    lk = left.where(F.col(left_on).isNotNull()).withColumn("_lkey", name_key(left_on))
    rk = right.where(F.col(right_on).isNotNull()).withColumn("_rkey", name_key(right_on))
    pairs = similar_name_pairs(
        lk.select(F.col("_lkey").alias("name")), rk.select(F.col("_rkey").alias("name")), max_distance,
        transpositions=transpositions,
    ).withColumnRenamed("a", "_lkey").withColumnRenamed("b", "_rkey")
    joined = lk.join(pairs, "_lkey").join(rk, by + ["_rkey"])
    w = Window.partitionBy(*(by + left_id)).orderBy("distance", "_rkey", right_on)
    return joined.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "_lkey", "_rkey")


def _top_matches(best: DataFrame, k: int, group: list[str]) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(F.desc_nulls_last("mean_a"), F.asc_nulls_last("program"))
    return best.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k)


def compare_programs(
    facts: DataFrame,
    metric: str,
    institution: str,
    peer: str,
    more_than: int = PROGRAM_MIN_EXCLUSIVE,
    max_distance: float = MAX_DISTANCE,
    k: int = TOP_PROGRAMS,
    transpositions: str = "half",
) -> DataFrame:
    """Line up an institution's programs with the peer's nearest-named ones
    and compare their rounded means; the `k` best by the institution's mean."""
    check_metric(metric)
    left = institution_program_groups(facts, metric, institution, more_than).select(
        "program", F.col("mean").alias("mean_a")
    )
    right = institution_program_groups(facts, metric, peer, more_than).select(
        F.col("program").alias("matched_program"), F.col("mean").alias("mean_b")
    )
    best = fuzzy_best_join(
        left, right, "program", "matched_program", ["program"], max_distance=max_distance, transpositions=transpositions
    )
    return _top_matches(best, k, []).select(
        "position", "program", "matched_program", "distance", "mean_a", "mean_b"
    )


def comparison_long(pairs: DataFrame, label_a: str, label_b: str, group: list[str] | None = None) -> DataFrame:
    """Two rows per compared program: side `a` with the institution's mean and
    label, side `b` with the peer's; `pair_mean` averages both."""
    group = group or []
    a_label = F.col(label_a) if label_a in pairs.columns else F.lit(label_a)
    b_label = F.col(label_b) if label_b in pairs.columns else F.lit(label_b)
    sides = F.array(
        F.struct(F.lit("a").alias("side"), a_label.alias("label"), F.col("mean_a").alias("mean")),
        F.struct(F.lit("b").alias("side"), b_label.alias("label"), F.col("mean_b").alias("mean")),
    )
    pair_mean = (F.col("mean_a") + F.col("mean_b")) / 2.0
    return pairs.select(
        *group, "program", title_case("program").alias("title"), pair_mean.alias("pair_mean"), F.inline(sides)
    ).select(*group, "program", "title", "side", "label", "mean", "pair_mean")


def comparison_long_single(
    facts: DataFrame, metric: str, institution: str, peer: str, **kwargs
) -> DataFrame:
    """`compare_programs` in long form, labelled with both short labels."""
    pairs = compare_programs(facts, metric, institution, peer, **kwargs)
    labelled = pairs.withColumn("_la", short_label(F.lit(institution))).withColumn("_lb", short_label(F.lit(peer)))
    return comparison_long(labelled, "_la", "_lb")


def compare_programs_for_selections(
    facts: DataFrame,
    selections: DataFrame,
    more_than: int = PROGRAM_MIN_EXCLUSIVE,
    max_distance: float = MAX_DISTANCE,
    k: int = TOP_PROGRAMS,
    means: DataFrame | None = None,
) -> DataFrame:
    """`compare_programs` for a batch of selections (selection_id, metric,
    institution, peer) in one job. `means` may pass an already computed
    `program_means` table (with the same `more_than`).

    Which programs qualify (more than `more_than` rows) does not depend on the
    metric, so matching runs once per distinct (institution, peer) pair and
    each distinct name pair is scored once; the metric only picks the means.
    """
    checkpoint_root(facts.sparkSession)
    # Both inputs are small aggregates read by several branches below; cut
    # their lineage once instead of re-running the fact scan per branch.
    means = (means if means is not None else program_means(facts, more_than)).checkpoint()
    selections = selections.checkpoint()
    programs = means.select("institution", "program").distinct()
    pairs = selections.select("institution", "peer").distinct()
    left = pairs.join(programs, "institution")
    right = pairs.join(
        programs.select(F.col("institution").alias("peer"), F.col("program").alias("matched_program")), "peer"
    )
    best = fuzzy_best_join(
        left, right, "program", "matched_program", ["program"], by=["institution", "peer"], max_distance=max_distance
    )
    ma = means.select("institution", "metric", "program", F.col("mean").alias("mean_a"))
    mb = means.select(
        F.col("institution").alias("peer"), "metric", F.col("program").alias("matched_program"),
        F.col("mean").alias("mean_b"),
    )
    per_sel = (
        selections.join(best, ["institution", "peer"])
        .join(ma, ["institution", "metric", "program"])
        .join(mb, ["peer", "metric", "matched_program"])
    )
    return _top_matches(per_sel, k, ["selection_id"]).select(
        "selection_id", "institution", "peer", "position", "program", "matched_program", "distance", "mean_a", "mean_b"
    )


def compare_programs_all_pairs(
    facts: DataFrame,
    institutions: DataFrame,
    metric: str,
    more_than: int = PROGRAM_MIN_EXCLUSIVE,
    max_distance: float = MAX_DISTANCE,
    k: int = TOP_PROGRAMS,
) -> DataFrame:
    """`compare_programs` for every ordered pair of distinct institutions in
    `institutions` (column `institution`).

    Institution pairs are never enumerated: programs meet through the
    similar-name pairs of their names, so only institutions that actually
    share a close program name produce work and rows.
    """
    check_metric(metric)
    means = program_means(facts, more_than, [metric])
    progs = (
        means.join(institutions.select("institution").distinct(), "institution", "left_semi")
        .where(F.col("program").isNotNull())
        .select("institution", "program", "mean", F.col("n"), name_key("program").alias("key"))
    )
    names = progs.select(F.col("key").alias("name"))
    pairs = similar_name_pairs(names, names, max_distance)
    left = progs.select("institution", "program", F.col("mean").alias("mean_a"), F.col("key").alias("a"))
    right = progs.select(
        F.col("institution").alias("peer"), F.col("program").alias("matched_program"),
        F.col("mean").alias("mean_b"), F.col("key").alias("b"),
    )
    joined = left.join(pairs, "a").join(right, "b").where(F.col("institution") != F.col("peer"))
    w = Window.partitionBy("institution", "peer", "program").orderBy("distance", "b", "matched_program")
    best = joined.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return _top_matches(best, k, ["institution", "peer"]).select(
        "institution", "peer", "position", "program", "matched_program", "distance", "mean_a", "mean_b"
    )


def program_keys(facts: DataFrame) -> DataFrame:
    """Distinct normalised program names (non-empty), as column `name`."""
    return (
        facts.where(F.col("program").isNotNull())
        .select(name_key("program").alias("name"))
        .where(F.col("name") != "")
        .distinct()
    )


def program_name_similarity_pairs(facts: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """All pairs of distinct program names name_a < name_b within the threshold."""
    keys = program_keys(facts)
    pairs = similar_name_pairs(keys, keys, max_distance, include_equal=False)
    return pairs.where(F.col("a") < F.col("b")).select(
        F.col("a").alias("name_a"), F.col("b").alias("name_b"), "distance"
    )


def fuzzy_program_join(facts: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Each program name's nearest other name nationwide (ties to the least
    name), when within the threshold."""
    keys = program_keys(facts)
    pairs = similar_name_pairs(keys, keys, max_distance, include_equal=False)
    best = pairs.groupBy("a").agg(F.min(F.struct("distance", "b")).alias("best"))
    return best.select(
        F.col("a").alias("program_key"), F.col("best.b").alias("nearest"), F.col("best.distance").alias("distance")
    )


def program_spelling_clusters(facts: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Clusters of program names linked, transitively, by small distance."""
    keys = program_keys(facts)
    links = program_name_similarity_pairs(facts, max_distance)
    labels = connected_components(
        keys.select(F.col("name").alias("v")),
        links.select(F.col("name_a").alias("src"), F.col("name_b").alias("dst")),
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("program_key"), F.col("label").alias("cluster"), "cluster_size"
    )


__all__ = [
    "MAX_DISTANCE",
    "compare_programs",
    "comparison_long",
    "comparison_long_single",
    "compare_programs_all_pairs",
    "compare_programs_for_selections",
    "fuzzy_best_join",
    "fuzzy_program_join",
    "program_keys",
    "program_name_similarity_pairs",
    "program_spelling_clusters",
    "similar_name_pairs",
]
