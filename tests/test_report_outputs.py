"""Teacher attribution, reason runs, expected-rate sentences and the CSV report."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest

from compare import duck
from cohortlens import queries
from cohortlens.operators.evaluate import JS_GATE_SQL, RATE_TRIPLET_SQL
from cohortlens.operators.report import EXPORT_COLUMNS, reason_runs
from cohortlens.sources import tables

SEGMENT = ["school_subject", "lesson_type"]
REASON = [*SEGMENT, "n_hist", "path_id", "key", "reason_type"]


def _keys(rows, columns=REASON):
    return {tuple(tuple(r[c]) if isinstance(r[c], list) else r[c] for c in columns) for r in rows}


@pytest.fixture(scope="module")
def all_reasons(spark, small_dir):
    """Reasons of the newest snapshot with no segment left out."""
    return queries.triggered_attribution(spark, small_dir, threshold=0.0, window=1).collect()


def test_csv_keeps_every_text(spark, tmp_path):
    # Made-up texts that commonly break CSV files.
    texts = ["a", "", None, " x ", "\ta\t", "a,b", 'q"q', '"', '""', '"a', "\\", "a\\", '\\"', "\\N", "l\nm", "l\r\nm", "\r", "#c", "null", "名 前"]
    df = spark.createDataFrame([(str(i), t, t) for i, t in enumerate(texts)], "i string, a string, b string")
    tables.write_csv(df, str(tmp_path / "csv"))
    back = {r["i"]: (r["a"], r["b"]) for r in tables.read_csv(spark, str(tmp_path / "csv"), df.schema).collect()}
    assert back == {str(i): (t, t) for i, t in enumerate(texts)}


def test_reason_runs_end_where_a_report_lacks_the_reason(spark):
    days = spark.createDataFrame([(d,) for d in ("1", "2", "5", "6", "7")], "ftime string")
    rows = [("math", "exp", 1, 1, [k], "rate_dim", d) for k, ds in {"a": "125", "b": "157", "c": "67"}.items() for d in ds]
    reasons = spark.createDataFrame(
        rows, "school_subject string, lesson_type string, n_hist int, path_id long, key array<string>, reason_type string, ftime string")
    got = {(r["key"][0], r["first_ftime"], r["last_ftime"], r["reports"], r["is_current"]) for r in reason_runs(reasons, days).collect()}
    assert got == {("a", "1", "5", 3, False), ("b", "1", "1", 1, False), ("b", "5", "5", 1, False), ("b", "7", "7", 1, True), ("c", "6", "7", 2, True)}


def test_current_runs_are_the_newest_report(spark, small_dir, all_reasons):
    runs = queries.reason_stability(spark, small_dir)
    assert dict(runs.dtypes)["school_subject"] == "string"
    found = runs.collect()
    assert _keys([r for r in found if r["is_current"]]) == _keys(all_reasons)
    assert len(_keys(found, [*REASON, "first_ftime"])) == len(found)
    assert max(r["reports"] for r in found) > 1


def test_csv_report_has_every_reason(spark, small_dir, all_reasons):
    report = queries.report_csv(spark, small_dir)
    assert tuple(report.columns) == EXPORT_COLUMNS and {t for _, t in report.dtypes} == {"string"}
    rows = report.collect()
    count = lambda rows, n: pd.Series([(r["school_subject"], r["lesson_type"], str(r[n]), r["reason_type"]) for r in rows]).value_counts().to_dict()
    assert count(rows, "his_camps") == count(all_reasons, "n_hist")
    assert sorted(float(r["metrics"]) for r in rows) == sorted(r["contribution"] for r in all_reasons)


def test_expected_rate_sentences_state_the_rate(spark, small_dir):
    split = [*SEGMENT, "n_hist", "path_id", "parent_key"]
    key = lambda values: tuple(tuple(v) if isinstance(v, list) else v for v in values)
    told = {key(r[:5]): r["sentence"] for r in queries.expected_rate_text(spark, small_dir).collect()}
    con = duck(small_dir)
    want = con.sql(f"SELECT {', '.join(split)}, expected FROM ({RATE_TRIPLET_SQL}) SEMI JOIN ({JS_GATE_SQL}) USING ({', '.join(split)})").fetchall()
    assert told.keys() == {key(r[:5]) for r in want}
    for *cell, expected in want:
        percent = float(re.search(r"([\d.]+)%\.$", told[key(cell)]).group(1))
        assert -1e-6 <= expected * 100 - percent < 0.01 + 1e-6


def test_teacher_cells_count_the_newest_cohort(spark, small_dir):
    found = queries.teacher_attribution(spark, small_dir).toPandas()
    read = lambda name: pd.read_parquet(os.path.join(small_dir, f"{name}.parquet"))
    rows, roster = read("camp_enrolments"), read("teacher_roster").set_index("teacher_id")["teacher_name"]
    rows = rows[(rows["ftime"] == rows["ftime"].max()) & rows["lesson_type"].isin(["exp", "train"])]
    newest = rows[rows["start_dayno"] == rows.groupby(SEGMENT)["start_dayno"].transform("max")]
    placed = newest[newest["teacher_location"].notna()]
    one = found[found["n_hist"] == 1]
    assert one[one["teacher_id"].isna()]["n"].sum() == len(placed)
    teachers = one[one["teacher_id"].notna()]
    want = placed.groupby([*SEGMENT, "teacher_id"]).size().to_dict()
    assert teachers.groupby([*SEGMENT, "teacher_id"])["n"].sum().to_dict() == want
    assert [roster.get(t) for t in teachers["teacher_id"]] == teachers["teacher_name"].tolist()
    assert found["is_mix_reason"].any() or found["is_rate_reason"].any()
