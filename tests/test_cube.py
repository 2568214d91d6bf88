"""Counting the keys of every path: whole on odd rows, and few keys at a time in each task."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlens import stages
from cohortlens.operators import cube
from cohortlens.plans.attribution import AttributionRun

ROWS = "school_subject string, lesson_type string, start_dayno string, site string, channel string, is_transfer int"
PATHS = [(1, "exp", 1, ["site"]), (2, "exp", 2, ["site", "channel"]), (3, "exp", 2, ["site", "channel"]), (4, "train", 1, ["channel"])]
ENROLMENTS = [
    ("art", "exp", "20260105", "north", "ads", 1), ("art", "exp", "20260105", "north", "ads", 1), ("art", "exp", "20260105", "north", "ADS ", 0),
    ("art", "exp", "20260105", None, "ads", 1), ("art", "exp", "20260112", "north", None, 0), ("art", "exp", "20260112", "", "", 1),
    ("art", "train", "20260105", None, None, 1), ("math", "train", "20260105", "south", "ads", 0), (None, "train", None, "south", "ads", 1),
    ("art", "vip", "20260105", "north", "ads", 1),
]


def _paths(spark):
    return spark.createDataFrame(PATHS, "path_id long, lesson_type string, lvl long, dims array<string>")


def _expected(rows, root: bool) -> dict:
    found = Counter()
    for *cohort, site, channel, success in rows:
        values = {"site": site, "channel": channel}
        keys = [(i, tuple(values[d] for d in dims)) for i, kind, _, dims in PATHS if kind == cohort[1]]
        for path, key in [*keys, *[(0, ())] * root]:
            if None not in key:
                found[*cohort, path, key, "n"] += 1
                found[*cohort, path, key, "t"] += success
    return found


def _counted(cells) -> dict:
    at = lambda r: (r["school_subject"], r["lesson_type"], r["start_dayno"], r["path_id"], tuple(r["key"]))
    return Counter({(*at(r), c): r[c] for r in cells.collect() for c in ("n", "t")})


@pytest.mark.parametrize("rows", [ENROLMENTS, []], ids=["odd rows", "no rows"])
def test_cells_and_totals_of_odd_rows(spark, monkeypatch, rows):
    monkeypatch.setattr(stages, "ROWS_IN_TASK", 2)
    prepared = spark.createDataFrame(rows, ROWS)
    assert _counted(cube.cube_with_totals(prepared, _paths(spark))) == _expected(rows, root=True)
    assert _counted(cube.path_cube(prepared, _paths(spark))) == _expected(rows, root=False)


def test_similar_cells_are_counted_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(stages, "ROWS_IN_TASK", 100)
    number = F.col("id")
    fine = spark.range(2000).select(
        F.lit("art").alias("school_subject"), F.lit("exp").alias("lesson_type"), (number % 4).cast("string").alias("start_dayno"),
        (number % 20).cast("string").alias("site"), number.cast("string").alias("channel"), F.lit(1).alias("n"), F.lit(0).alias("t"))
    gathered = cube.gathered_cells(fine, _paths(spark))
    assert gathered.rdd.getNumPartitions() > 50  # each of the 2000 cells gets three keys
    held = gathered.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("cells"), F.countDistinct("start_dayno", "site").alias("sites"))
    assert held.agg(F.max("cells")).first()[0] < 100
    assert held.agg(F.sum("sites")).first()[0] < 120


@pytest.mark.parametrize("made", [cube.cube_with_totals, cube.path_cube])
def test_the_cube_gathers_its_cells(spark, made):
    cells = made(spark.createDataFrame(ENROLMENTS, ROWS), _paths(spark))
    assert "rangepartitioning(school_subject" in cells._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rows", [ENROLMENTS, []], ids=["odd rows", "no rows"])
def test_newest_keys_of_odd_rows_beside_their_history(spark, monkeypatch, rows):
    monkeypatch.setattr(stages, "ROWS_IN_TASK", 2)
    run = AttributionRun(spark, None, None, _paths(spark), "")
    run.prepared = spark.createDataFrame(rows, ROWS)
    plans = []
    monkeypatch.setattr(run.stages, "cut", lambda df, name, cut=run.stages.cut: plans.append(df) or cut(df, name))
    found = {(r["path_id"], *r["key"]): (r["users"][:2], r["successes"][:2]) for r in run.newest.collect()}
    assert found == ({
        (0,): ([2, 4], [1, 3]), (1, "north"): ([1, 3], [0, 2]), (1, ""): ([1, None], [1, None]),
        (2, "", ""): ([1, None], [1, None]), (3, "", ""): ([1, None], [1, None])} if rows else {})
    # One key's cohorts are summed in the same task, so the cells are not dealt by cohort.
    assert "rangepartitioning(school_subject#" in (plan := plans[-1]._jdf.queryExecution().executedPlan().toString())
    assert "start_dayno" not in plan.split("rangepartitioning(")[1].split("\n")[0]
