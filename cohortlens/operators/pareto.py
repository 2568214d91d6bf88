"""A short list of reasons that together explain most of a rate change.

Reasons overlap: an enrolment of one channel is also one of its sub-channels
and of its site.  Here every enrolment counts once.  Its weight is what it
adds to the difference between the newest cohort's rate and the history rate,
so the weights of all rows add up to the whole change.  Cells are picked one by
one, always the cell that explains most of what is left.

Rows are first compressed to one line for each set of candidate cells that
they lie in.  Each round of picking adds up those lines in a distributed
aggregation for all segments and windows at once; only the picked cells, one
for each of them, come to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.metrics import round9
from cohortlens.operators.catalogue import ROOT_PATH_ID
from cohortlens.operators.cube import keyed_cells
from cohortlens.sources.tables import COHORT, SEGMENT
from cohortlens.stages import StageWriter

GROUP = (*SEGMENT, "n_hist")
PICKED = ("school_subject string, lesson_type string, n_hist int, rank int, cell int, added double, covered double")


def covered_sets(fine: DataFrame, paths: DataFrame, steps: DataFrame, candidates: DataFrame, current: DataFrame) -> DataFrame:
    """``school_subject, lesson_type, n_hist, cells, share``: rows by the set of candidate cells they lie in.

    ``fine`` has finest-grain cells with a unique ``row_id``; ``candidates`` has
    ``path_id, key`` and the number ``cell`` for each segment and window; the
    root rows of ``current`` give the two rates.  ``share`` is the part of the
    rate change that the rows make up.  Rows in no candidate cell are left out, and
    so are windows in which the two rates are equal.
    """
    by_key = candidates.groupBy(*SEGMENT, "path_id", "key").agg(F.collect_list(F.struct("n_hist", "cell")).alias("found"))
    within = (
        keyed_cells(fine, paths).join(by_key, [*SEGMENT, "path_id", "key"])
        .groupBy(*SEGMENT, COHORT, "row_id").agg(F.first("n").alias("n"), F.first("t").alias("t"), F.flatten(F.collect_list("found")).alias("found"))
    )
    heads = current.where(F.col("path_id") == ROOT_PATH_ID).select(
        *GROUP, F.col(COHORT).alias("current_dayno"), F.col("n").alias("now"), F.col("hn").alias("before"),
        (F.col("t") / F.col("n")).alias("a_rate"), (F.col("ht") / F.col("hn")).alias("f_rate")).where("a_rate <> f_rate")
    placed = within.join(heads, list(SEGMENT)).join(steps.select(*SEGMENT, COHORT, "first_n"), [*SEGMENT, COHORT], "left")
    excess = F.col("t") - F.col("f_rate") * F.col("n")
    is_now = F.col(COHORT) == F.col("current_dayno")
    weight = F.when(is_now, excess / F.col("now")).otherwise(F.lit(0.0)) - F.when(
        F.col("first_n") <= F.col("n_hist"), excess / F.col("before")).otherwise(F.lit(0.0))
    cells = F.transform(F.filter("found", lambda x: x["n_hist"] == F.col("n_hist")), lambda x: x["cell"])
    return (
        placed.where(is_now | (F.col("first_n") <= F.col("n_hist")))
        .select(*GROUP, F.sort_array(cells).alias("cells"), (weight / (F.col("a_rate") - F.col("f_rate"))).alias("share"))
        .where(F.size("cells") > 0).groupBy(*GROUP, "cells").agg(F.sum("share").alias("share"))
    )


def pick_cells(sets: DataFrame, enough: float = 0.8) -> list[tuple]:
    """Cells in the order in which they are picked, as rows of ``PICKED``.

    A segment and window is finished when its cells cover ``enough`` of the
    change or no cell adds anything.  Equal shares go to the smaller ``cell``.
    """
    spark = sets.sparkSession
    picked: list[tuple] = []
    covered: dict[tuple, float] = {}
    taken: dict[tuple, list[int]] = {tuple(r): [] for r in sets.select(*GROUP).distinct().collect()}
    while taken:
        so_far = spark.createDataFrame(
            [(*g, cells) for g, cells in taken.items()], "school_subject string, lesson_type string, n_hist int, taken array<int>")
        same = [F.col(f"s.{c}").eqNullSafe(F.col(f"d.{c}")) for c in GROUP]
        gains = (
            sets.alias("s").join(so_far.alias("d"), same).where(~F.arrays_overlap("s.cells", "d.taken"))
            .select(*[f"s.{c}" for c in GROUP], F.explode("s.cells").alias("cell"), "s.share")
            .groupBy(*GROUP, "cell").agg(F.sum("share").alias("gain"))
        )
        best = gains.groupBy(*GROUP).agg(F.min(F.struct((-round9(F.col("gain"))).alias("minus"), "cell", "gain")).alias("b"))
        left = {}
        for r in best.where("b.minus < 0").collect():
            group, (_, cell, gain) = tuple(r)[:3], r["b"]
            covered[group] = covered.get(group, 0.0) + gain
            cells = [*taken[group], cell]
            picked.append((*group, len(cells), cell, gain, covered[group]))
            if covered[group] < enough:
                left[group] = cells
        taken = left
    return picked


def pareto_report(fine: DataFrame, paths: DataFrame, steps: DataFrame, current: DataFrame, reasons: DataFrame,
                  stages: StageWriter, enough: float = 0.8) -> DataFrame:
    """The fewest reasons, found greedily, that cover ``enough`` of each segment's and window's rate change.

    ``reasons`` has ``school_subject, lesson_type, n_hist, path_id, key`` (repeats count once).
    """
    numbered = Window.partitionBy(*GROUP).orderBy("path_id", "key")
    candidates = stages.cut(
        reasons.select(*GROUP, "path_id", "key").distinct().withColumn("cell", F.row_number().over(numbered)), "candidates")
    rows = stages.cut(fine.withColumn("row_id", F.monotonically_increasing_id()), "fine")
    sets = stages.cut(covered_sets(rows, paths, steps, candidates, current), "sets")
    picked = fine.sparkSession.createDataFrame(pick_cells(sets, enough), PICKED)
    return picked.join(candidates, [*GROUP, "cell"]).select(*GROUP, "rank", "path_id", "key", "added", "covered")
