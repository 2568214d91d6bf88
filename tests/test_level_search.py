"""The search by levels finds what a search of every split finds, in fewer cells and fewer runs."""

from __future__ import annotations

import threading
from types import SimpleNamespace

from pyspark.sql import Row
from pyspark.sql import functions as F

from cohortlens import queries
from cohortlens.operators import cube, search
from cohortlens.plans import backfill
from cohortlens.plans.attribution import AttributionRun
from cohortlens.sources import tables


def _run(spark, folder):
    rows = tables.enrolments(spark, folder)
    day = tables.latest_snapshot(rows)
    return AttributionRun(spark, tables.scan_partition(rows, day), tables.labels(spark, folder), tables.catalogue(spark, folder), day)


def test_only_cells_below_selected_ones_are_counted(spark, small_dir):
    run = _run(spark, small_dir)
    columns = ["school_subject", "lesson_type", "n_hist", "path_id", "key", "reason_type", "metrics"]
    rows = lambda found: sorted(map(str, found.select(*columns).collect()))
    assert rows(run.reasons) == rows(search.drilldown(run.selected, run.links, run.spec)) != []
    deep = spark.read.parquet(*[f"{run.stages.root}/cells_{level}" for level in (2, 3)]).count()
    assert deep < run.newest.where(F.col("lvl").isin(2, 3)).count()


def test_snapshots_of_a_backfill_share_runs(spark, small_dir, tmp_path, monkeypatch):
    runs = []
    one_run = backfill.run_of_snapshots
    counted = lambda spark, rows, *others: runs.append(rows.select("ftime").distinct().count()) or one_run(spark, rows, *others)
    monkeypatch.setattr(backfill, "run_of_snapshots", counted)
    days = tables.enrolments(spark, small_dir).where("ftime >= '20260809'")
    found = backfill.attribution_backfill(
        spark, days, tables.labels(spark, small_dir), tables.catalogue(spark, small_dir), str(tmp_path / "reports"))
    assert runs == [3]
    newest = queries.export_strings(spark, small_dir)
    same = found.where("ftime = '20260823'").select(*newest.columns)
    assert sorted(map(str, same.collect())) == sorted(map(str, newest.collect())) != []


def test_runs_of_a_backfill_go_on_at_the_same_time(spark, tmp_path, monkeypatch):
    both = threading.Barrier(2, timeout=60)

    def run(_, rows, *others):
        both.wait()
        return SimpleNamespace(report=rows)

    monkeypatch.setattr(backfill, "run_of_snapshots", run)
    monkeypatch.setattr(backfill, "by_snapshot", lambda found: found)
    monkeypatch.setattr(backfill, "export_strings", lambda found, keep: found)
    days = [(f"2026080{i}", i) for i in range(2 * backfill.SNAPSHOTS_AT_ONCE)]
    source = spark.createDataFrame(days, "ftime string, reasons long")
    found = backfill.attribution_backfill(spark, source, None, None, str(tmp_path / "backfill")).collect()
    assert sorted((r["ftime"], r["reasons"]) for r in found) == days


def test_the_search_takes_few_steps_however_deep_the_paths_are(spark, small_dir):
    run = _run(spark, small_dir)
    written, cut = [], run.stages.cut
    run.stages.cut = lambda df, name: written.append(name) or cut(df, name)
    assert run.reasons.agg(F.max("lvl")).first()[0] > 3
    assert [name for name in written if name.startswith("cells_")] == ["cells_2", "cells_3", "cells_6"]


def test_rows_merge_by_the_dims_that_the_next_paths_use(spark):
    # Made-up rows: two that differ only in a dim that no path uses.
    rows = spark.createDataFrame([("a", "x", 0, 1, 1), ("a", "y", 0, 1, 0), (None, "y", 0, 1, 1)], "site string, team string, path_id long, n int, t int")
    found = cube.merged(rows, ["site", "team"], [Row(dims=["site"])]).select("site", "n", "t").collect()
    assert sorted(map(tuple, found), key=str) == [("a", 2, 1), (None, 1, 1)]
