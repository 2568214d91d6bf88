"""Hand-worked cases of text parsing, truncation, partition writing and event deduplication."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.metrics import completed_lessons, readable_detail, trunc4
from cohortlens.operators.prepare import clean_sentinels
from cohortlens.plans import backfill
from cohortlens.sources import partitions
from cohortlens.streaming import orders_stream


def test_truncation_keeps_values_too_large_for_a_long(spark):
    df = spark.createDataFrame([(1.23456,), (-1.23456,), (1e20,), (-3e18,), (None,)], "x double")
    assert [r[0] for r in df.select(trunc4(F.col("x"))).collect()] == [1.2345, -1.2345, 1e20, -3e18, None]


def test_learning_detail_is_a_json_object_with_integers(spark):
    # Made-up details; the last ones are malformed on purpose.
    done = ['{"attended":5,"lessons":5}', ' { "lessons" : 5 , "attended" : 6 } ',
            '{"attended":5,"lessons":5,"more":{"note":"a } brace"}}']
    bad = ['{"attended":"5","lessons":"5"}', '{"attended":5.5,"lessons":5}', '{"attended":null,"lessons":5}', "{'attended':5,'lessons':5}",
           '{"attended":5,"lessons":5} x', '{"attended":5,"lessons":5},{}', '{"attended":5,"lessons":5}],[{}',
           '{"attended":5,"lessons":5},"x":{}', '[{"attended":5,"lessons":5}]', '{"more":{"attended":5,"lessons":5}}', "5", "N/A", "", None]
    texts = [*done, '{"attended":2,"lessons":5}', '{"attended":0,"lessons":0}', *bad]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, d string")
    got = df.select("i", readable_detail(F.col("d")), completed_lessons(F.col("d"))).sort("i").collect()
    assert [tuple(r)[1:] for r in got] == [(True, True)] * 3 + [(True, False)] * 2 + [(False, False)] * len(bad)


def test_missing_values_may_get_the_replacement_too(spark):
    rows = spark.createDataFrame([("\\N", "a", None, "b")], "teacher_priority string, father_depart_id string, depart_id string, sku string")
    assert tuple(clean_sentinels(rows).first()) == ("-1", "a", None, "b")
    assert tuple(clean_sentinels(rows, null_as="-1").first()) == ("-1", "a", "-1", "b")


def test_empty_rerun_clears_its_partition_and_counts_as_finished(spark, tmp_path):
    path = str(tmp_path / "report")
    rows = spark.createDataFrame([("a", "20260705")], "v string, ftime string")
    partitions.write_partition(rows, path, "ftime", "20260705")
    partitions.write_partition(rows.withColumn("ftime", F.lit("20260712")), path, "ftime", "20260712")
    partitions.write_partition(rows.limit(0), path, "ftime", "20260705")
    back = partitions.read_partitions(spark, path, "ftime")
    assert [tuple(r) for r in back.collect()] == [("a", "20260712")]
    assert dict(back.dtypes)["ftime"] == "string"
    assert partitions.written(spark, path, "ftime").keys() == {"20260705", "20260712"}


def test_a_stopped_write_leaves_the_old_day_readable(spark, tmp_path):
    path = str(tmp_path / "report")
    rows = spark.createDataFrame([("old", "20260705")], "v string, ftime string")
    partitions.write_partition(rows, path, "ftime", "20260705")
    fails = F.pandas_udf(lambda v: 1 / 0, "string")
    with pytest.raises(Exception, match="ZeroDivision"):
        partitions.write_partition(rows.withColumn("v", fails("v")), path, "ftime", "20260705")
    assert partitions.read_partitions(spark, path, "ftime").first()["v"] == "old"
    partitions.write_partition(rows.withColumn("v", F.lit("new")), path, "ftime", "20260705")
    assert [r["v"] for r in partitions.read_partitions(spark, path, "ftime").collect()] == ["new"]


def test_reasons_are_told_apart_by_code_not_by_label(spark):
    schema = "school_subject string, lesson_type string, his_camps int, reason_type string, path_id long, key array<string>, value_1 string, metrics string, ftime string"
    row = lambda code, day: ("art", "exp", 1, "rate_dim", 1, [code], "Same label", "0.5", day)
    reports = spark.createDataFrame([row("a", "20260705"), row("b", "20260705"), row("a", "20260712")], schema)
    days = spark.createDataFrame([("20260705",), ("20260712",)], "ftime string")
    found = backfill.snapshot_attribution_delta(reports, days).collect()
    assert [(r["key"], r["status"], r["value_1"], r["metrics_before"]) for r in found] == [(["b"], "disappeared", "Same label", "0.5")]


def test_backlog_and_redelivered_events_count_once(spark, tmp_path):
    # Made-up payment events: the second file is weeks older than the first and repeats one of its events.
    schema = ("order_id long, event_type string, member_id string, camp_id string, event_ts timestamp, "
              "ingest_ts timestamp, amount double, pay_channel string")
    event = lambda i, day: (i, "paid", "m", "c", dt.datetime(2026, 7, day), dt.datetime(2026, 7, day), 10.0, "app")
    source, sink, state = (str(tmp_path / x) for x in ("in", "out", "state"))
    run = lambda: orders_stream.run_order_dedup(spark, source, spark.read.parquet(source).schema, sink, state)
    spark.createDataFrame([event(1, 28), event(2, 29)], schema).write.parquet(source)
    assert run().count() == 2
    spark.createDataFrame([event(3, 1), event(4, 2), event(1, 28)], schema).write.mode("append").parquet(source)
    assert sorted(r["order_id"] for r in run().collect()) == [1, 2, 3, 4]


def test_the_first_arrival_counts_in_whatever_order_copies_come(spark, tmp_path):
    # Made-up payment events: copies within one batch, and an earlier copy in a later one.
    schema = ("order_id long, event_type string, member_id string, camp_id string, event_ts timestamp, "
              "ingest_ts timestamp, amount double, pay_channel string")
    event = lambda i, came: (i, "paid", "m", "c", dt.datetime(2026, 7, 1), dt.datetime(2026, 7, came), 10.0, "app")
    source, sink, state = (str(tmp_path / x) for x in ("in", "out", "state"))
    run = lambda: {r["order_id"]: r["first_ingest_ts"].day for r in orders_stream.run_order_dedup(
        spark, source, spark.read.parquet(source).schema, sink, state).collect()}
    spark.createDataFrame([event(1, 9), event(1, 2), event(2, 8)], schema).coalesce(1).write.parquet(source)
    assert run() == {1: 2, 2: 8}
    spark.createDataFrame([event(1, 5), event(2, 3)], schema).write.mode("append").parquet(source)
    assert run() == {1: 2, 2: 3}
    assert run() == {1: 2, 2: 3}


def test_triggered_attribution_explains_moved_segments_only(spark, small_dir):
    from cohortlens import queries

    segment = ["school_subject", "lesson_type"]
    moved = {tuple(r) for r in queries.change_trigger(spark, small_dir).select(*segment).collect()}
    found = queries.triggered_attribution(spark, small_dir).select(*segment, "n_hist", "path_id", "key", "reason_type").collect()
    everything = queries.drilldown(spark, small_dir).select(*segment, "n_hist", "path_id", "key", "reason_type").collect()
    assert found and {(r[0], r[1]) for r in found} <= moved
    key = lambda rows: {(r[0], r[1], r[2], r[3], tuple(r[4]), r[5]) for r in rows}
    assert key(found) <= key(everything)
    assert queries.attribution_from_start(spark, small_dir).count() > 0
