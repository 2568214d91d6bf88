"""Tasks that group rows stay small, and keys of one side of history alone are told apart."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens import queries, stages
from cohortlens.operators.history import new_and_vanished_values
from cohortlens.sources.tables import SOURCE_COLUMNS


def test_more_rows_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(stages, "ROWS_IN_TASK", 10)
    rows = stages.spread(spark.range(200).select((F.col("id") % 50).alias("k")), "k")
    assert rows.rdd.getNumPartitions() == 21
    places = rows.select("k", F.spark_partition_id().alias("task")).distinct()
    assert places.count() == 50


def test_rows_of_a_snapshot_are_dealt_to_all_cores(spark, tmp_path):
    # Made-up enrolments: ten snapshots of eight files, each with one row.
    columns = [F.floor(F.col("id") / 8).cast("string").alias("ftime"), *[F.lit("x").alias(c) for c in SOURCE_COLUMNS[1:]]]
    spark.range(0, 80, 1, 80).select(*columns).write.parquet(str(tmp_path / "camp_enrolments.parquet"))
    for name, schema in {"dim_labels": "domain string, code string, label string", "attribution_paths": "path_id long"}.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    for snapshot in (None, "4"):
        tasks = queries._run(spark, str(tmp_path), snapshot).rows.select("ftime", F.spark_partition_id().alias("task")).collect()
        assert sorted(r["task"] for r in tasks) == list(range(8))
        assert {r["ftime"] for r in tasks} == {snapshot or "9"}


def test_new_and_vanished_keys_by_window(spark):
    cells = spark.createDataFrame(
        [("art", "exp", 2, 1, ["new"], [3, None, None]), ("art", "exp", 2, 1, ["older"], [4, None, 5]), ("art", "exp", 2, 1, ["gone"], [None, 6, 7])],
        "school_subject string, lesson_type string, windows int, path_id long, key array<string>, users array<long>")
    found = {(r["key"][0], r["n_hist"], r["status"], r["n"]) for r in new_and_vanished_values(cells).collect()}
    assert found == {("new", 1, "new", 3), ("new", 2, "new", 3), ("older", 1, "new", 4), ("gone", 1, "vanished", 6), ("gone", 2, "vanished", 13)}
