"""Reason selection and the level-by-level drill-down.

A child of a surprising split is a reason when its contribution explains the
overall move:

- direct: contribution above the direct bar, and the child's own influence
  (in percentage points, truncated) points the same way as the segment's
  overall change;
- reserve: contribution above the reserve bar, same direction.  While fewer
  than ``reserve_size`` direct reasons exist in a split, its best
  ``reserve_size`` reserve children (by contribution, then key, descending)
  are added as well.

Mix reasons are reported as ``ratio_dim`` and rate reasons as ``rate_dim``;
a child may be both.  Selection only depends on the data of the split, so it
is computed for every split in one pass; only children above a bar take part,
so a parent with very many children is never gathered in one task.  The
drill-down then keeps a child only if every key above it was selected (for
either reason), in one join for all levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.metrics import direction, round9
from cohortlens.operators.evaluate import GROUP
from cohortlens.sources.tables import SEGMENT
from cohortlens.spec import AttributionSpec

MIX = "ratio_dim"
RATE = "rate_dim"

WINDOW_KEY = (*SEGMENT, "n_hist")
REASON_KEY = (*SEGMENT, "n_hist", "path_id", "key", "reason_type")


def _candidates(value: str, pp: str, direct_bar: float, reserve_bar: float, prefix: str) -> dict:
    same_way = direction(F.col(pp)) == F.col("overall_direction")
    direct = F.col("gated") & (F.col(value) > F.lit(direct_bar)) & same_way
    reserve = F.col("gated") & ~direct & (F.col(value) > F.lit(reserve_bar)) & same_way
    return {f"{prefix}_direct": direct, f"{prefix}_reserve": reserve}


def _pick(ev: DataFrame, value: str, direct_bar: float, spec: AttributionSpec, prefix: str) -> DataFrame:
    grp = Window.partitionBy(*GROUP)
    n_direct = F.sum(F.col(f"{prefix}_direct").cast("int")).over(grp)
    ranked = Window.partitionBy(*GROUP, f"{prefix}_reserve").orderBy(F.col(value).desc(), F.col("key").desc())
    rank = F.row_number().over(ranked)
    take_reserve = (
        F.col(f"{prefix}_reserve")
        & (n_direct < F.lit(spec.reserve_size))
        & (rank <= F.lit(spec.reserve_size))
    )
    if spec.strict_pareto:
        direct_sum = F.sum(F.when(F.col(f"{prefix}_direct"), F.col(value)).otherwise(F.lit(0.0))).over(grp)
        before = F.coalesce(
            F.sum(F.col(value)).over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
        )
        take_reserve = take_reserve & (round9(direct_sum + before) < F.lit(direct_bar))
    return ev.withColumn(f"{prefix}_selected", F.col(f"{prefix}_direct") | take_reserve)


def select_reasons(evaluated: DataFrame, head: DataFrame, spec: AttributionSpec) -> DataFrame:
    """The children of every split above a bar, marked where selected as mix and rate reasons.

    ``head`` is the headline (overall direction per segment and window).
    """
    overall = head.select(*SEGMENT, "n_hist", F.col("direction").alias("overall_direction"))
    ev = evaluated.join(overall, [*SEGMENT, "n_hist"]).withColumn(
        "gated", round9(F.col("js_u_sum") + F.col("js_t_sum")) > F.lit(spec.js_gate)
    )
    flags = _candidates("mix", "mix_pp", spec.mix_direct, spec.mix_reserve, "mix") | _candidates(
        "rate", "rate_pp", spec.rate_direct, spec.rate_reserve, "rate"
    )
    ev = ev.withColumns(flags).where(" OR ".join(flags))
    ev = _pick(ev, "mix", spec.mix_direct, spec, "mix")
    return _pick(ev, "rate", spec.rate_direct, spec, "rate")


def reason_rows(selected: DataFrame) -> DataFrame:
    """One row per (child, reason type) selected; ``metrics`` is its contribution."""
    def reason(kind: str, value: str):
        found = F.struct(F.lit(kind).alias("reason_type"), F.col(value).alias("metrics"))
        return F.when(F.col(f"{value}_selected"), found)

    kinds = F.array_compact(F.array(reason(MIX, "mix"), reason(RATE, "rate")))
    return selected.withColumn("_reason", F.explode(kinds)).select(*selected.columns, "_reason.*")


def paths_above(links: DataFrame) -> DataFrame:
    """Every shorter path that a searched path starts with: ``path_id``, ``above_id``, ``above_lvl``."""
    first = links.where(F.col("is_first"))
    above = first.select("lesson_type", "dims", F.col("path_id").alias("above_id"))
    starts = first.where(F.col("lvl") > 1).select(
        "lesson_type", "path_id", "dims", F.explode(F.sequence(F.lit(1), F.col("lvl") - 1)).alias("above_lvl")
    )
    starts = starts.withColumn("dims", F.slice(F.col("dims"), F.lit(1), F.col("above_lvl")))
    return starts.join(above, ["lesson_type", "dims"]).select("path_id", "above_id", "above_lvl")


def searched_paths(links: DataFrame, spec: AttributionSpec) -> DataFrame:
    """The first id of each path, down to the depth of its lesson type; a type without one is
    searched down to its longest path."""
    longest = links.groupBy("lesson_type").agg(F.max("lvl").alias("lvl")).collect()
    depths = {r["lesson_type"]: r["lvl"] for r in longest} | dict(spec.depth or {})
    depth = F.create_map(*[x for k, v in depths.items() for x in (F.lit(k), F.lit(v))])
    return links.where(F.col("is_first") & (F.col("lvl") <= F.element_at(depth, F.col("lesson_type"))))


def chosen(selected: DataFrame) -> DataFrame:
    """The children selected for either reason."""
    return selected.where(F.col("mix_selected") | F.col("rate_selected"))


def chosen_below(selected: DataFrame, first: int, last: int) -> DataFrame:
    """The chosen children of level ``last`` whose parents were chosen too, from level ``first`` on."""
    found = chosen(selected)
    reached = found.where(F.col("lvl") == first)
    for level in range(first + 1, last + 1):
        parents = reached.select(*WINDOW_KEY, F.col("path_id").alias("parent_path_id"), F.col("key").alias("parent_key"))
        reached = found.where(F.col("lvl") == level).join(parents, [*WINDOW_KEY, "parent_path_id", "parent_key"], "left_semi")
    return reached


def drilldown(selected: DataFrame, links: DataFrame, spec: AttributionSpec) -> DataFrame:
    """Reasons reachable from the first level through selected parents.

    ``selected`` is the output of ``select_reasons``, of every split or at least
    of those below selected children.  Only ``searched_paths`` are entered.  A
    child is reached when all of the keys above it were selected.
    """
    found = chosen(selected).join(searched_paths(links, spec).select("path_id"), "path_id", "left_semi")
    above = found.select(*WINDOW_KEY, F.col("path_id").alias("above_id"), F.col("key").alias("above_key"))
    selected_above = (
        found.select(*WINDOW_KEY, "path_id", "key")
        .join(paths_above(links), "path_id")
        .withColumn("above_key", F.slice(F.col("key"), F.lit(1), F.col("above_lvl")))
        .join(above, [*WINDOW_KEY, "above_id", "above_key"])
        .groupBy(*WINDOW_KEY, "path_id", "key")
        .agg(F.count(F.lit(1)).alias("_above"))
    )
    reached = found.join(selected_above, [*WINDOW_KEY, "path_id", "key"], "left").where(
        F.coalesce(F.col("_above"), F.lit(0)) == F.col("lvl") - 1
    )
    return reason_rows(reached.drop("_above"))
