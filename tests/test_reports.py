"""Checks of the queries whose result is not stated by one SQL statement:
each is compared with a brute-force recomputation in pandas, an exact round
trip through storage, or the error bound its estimator promises."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from cohortlens import queries

GROUP = ["school_subject", "lesson_type", "his_camps"]


@pytest.fixture(scope="module")
def report(spark, small_dir) -> pd.DataFrame:
    return queries.attribution_report(spark, small_dir).toPandas()


@pytest.fixture(scope="module")
def snapshot_rows(small_dir) -> pd.DataFrame:
    import os

    rows = pd.read_parquet(os.path.join(small_dir, "camp_enrolments.parquet"))
    return rows[rows["ftime"] == rows["ftime"].max()]


def test_report_is_not_empty_and_levels_bounded(report):
    assert len(report) > 0
    assert report["search_level"].min() >= 1
    depth = report.groupby("lesson_type")["search_level"].max().to_dict()
    assert depth.get("exp", 0) <= 5 and depth.get("train", 0) <= 6
    assert set(report["reason_type"]) <= {"ratio_dim", "rate_dim"}


def test_top_reasons_is_brute_force_top_five(spark, small_dir, report):
    top = queries.top_reasons(spark, small_dir).toPandas()
    assert top.groupby(GROUP).size().max() <= 5
    for key, grp in report.groupby(GROUP):
        want = np.sort(grp["metrics"].abs().to_numpy())[::-1][:5]
        got = top
        for c, v in zip(GROUP, key):
            got = got[got[c] == v]
        assert np.allclose(np.sort(got["metrics"].abs().to_numpy())[::-1], want)


def test_summary_counts_reasons(spark, small_dir, report):
    summary = queries.attribution_summary(spark, small_dir).toPandas()
    keys = GROUP + ["search_level", "reason_type"]
    want = report.groupby(keys).agg(reasons=("metrics", "size"), max_metrics=("metrics", "max")).reset_index()
    merged = want.merge(summary, on=keys, how="outer", suffixes=("_want", "_got"), indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["reasons_want"] == merged["reasons_got"]).all()
    assert np.allclose(merged["max_metrics_want"], merged["max_metrics_got"])


def test_explode_levels_spreads_path_and_key(spark, small_dir):
    wide = queries.explode_levels(spark, small_dir).toPandas()
    assert len(wide) > 0
    for _, row in wide.iterrows():
        key = list(row["key"])
        for i in range(1, 7):
            if i <= len(key):
                # values carry display labels, so only presence is checked here
                assert row[f"value_{i}"] not in (None, "-1") or key[i - 1] == "-1"
                assert row[f"dim_{i}"] not in (None, "-1")
            else:
                assert row[f"value_{i}"] == "-1" and row[f"dim_{i}"] == "-1"


def test_export_strings_all_text_and_complete(spark, small_dir, report):
    out = queries.export_strings(spark, small_dir)
    assert len(out.columns) == 31
    assert all(f.dataType.simpleString() == "string" for f in out.schema.fields)
    pdf = out.toPandas()
    assert len(pdf) == len(report)
    for i in range(1, 7):
        assert pdf[f"dim_{i}"].notna().all() and pdf[f"value_{i}"].notna().all()


def test_write_read_back_round_trip(spark, small_dir, tmp_path):
    target = str(tmp_path / "out")
    exported = queries.export_strings(spark, small_dir).drop("ftime").toPandas()
    first = queries.write_read_back(spark, small_dir, output=target).toPandas()
    again = queries.write_read_back(spark, small_dir, output=target).toPandas()
    cols = list(exported.columns)
    for got in (first, again):
        assert len(got) == len(exported)
        a = exported.sort_values(cols).reset_index(drop=True)
        b = got[cols].sort_values(cols).reset_index(drop=True)
        pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_reason_text_one_sentence_per_reason(spark, small_dir, report):
    text = queries.reason_text(spark, small_dir).toPandas()
    assert len(text) == len(report)
    assert text["sentence"].notna().all() and (text["sentence"].str.len() > 0).all()


def test_strict_pareto_first_level_is_subset(spark, small_dir, report):
    strict = queries.strict_pareto_reasons(spark, small_dir).toPandas()
    keys = GROUP + ["path_id", "reason_type"]

    def first_level(df):
        lvl1 = df[df["search_level"] == 1]
        return {tuple(r[c] for c in keys) + (tuple(r["key"]),) for _, r in lvl1.iterrows()}

    assert first_level(strict) <= first_level(report)


def test_drilldown_children_sit_under_selected_parents(spark, small_dir):
    rows = queries.drilldown(spark, small_dir).toPandas()
    seg = ["school_subject", "lesson_type", "n_hist"]
    selected = {tuple(r[c] for c in seg) + (r["lvl"], tuple(r["key"])) for _, r in rows.iterrows()}
    for _, r in rows[rows["lvl"] > 1].iterrows():
        assert tuple(r[c] for c in seg) + (r["lvl"] - 1, tuple(r["parent_key"])) in selected


def test_ratio_attribution_matches_formula(spark, small_dir, snapshot_rows):
    ra = queries.ratio_attribution(spark, small_dir).toPandas()
    assert len(ra) > 0
    # the segment's history totals, summed straight from the rows of its history cohorts
    seg = ["school_subject", "lesson_type"]
    per_cohort = snapshot_rows.assign(t=snapshot_rows["is_transfer"].fillna(0)).groupby(
        seg + ["start_dayno"]).agg(n=("t", "size"), t=("t", "sum")).reset_index()
    per_cohort["start_dayno"] = per_cohort["start_dayno"].astype(str)
    windows = queries.history_windows(spark, small_dir).toPandas()
    windows["start_dayno"] = windows["start_dayno"].astype(str)
    totals = windows.merge(per_cohort, on=seg + ["start_dayno"]).groupby(seg + ["n_hist"])[["t", "n"]].sum()
    for _, r in ra.sample(min(len(ra), 200), random_state=1).iterrows():
        t = totals.loc[(r["school_subject"], r["lesson_type"], r["n_hist"])]
        n = r["n_hist"]
        big_f1, big_f2 = t["t"] / n, t["n"] / n
        f1, f2 = r["hist_conversions"], r["hist_users"]
        den = big_f2 + r["users"] - f2
        if big_f2 == 0 or den == 0:
            continue
        want = (big_f1 + r["conversions"] - f1) / den - big_f1 / big_f2
        assert math.isclose(r["contribution"], want, rel_tol=1e-6, abs_tol=1e-9)


def test_approx_distinct_members_error_bound(spark, small_dir, snapshot_rows):
    got = queries.approx_distinct_members(spark, small_dir).toPandas()
    keys = ["school_subject", "lesson_type", "start_dayno"]
    exact = snapshot_rows.groupby(keys)["member_id"].nunique().rename("exact").reset_index()
    exact["start_dayno"] = exact["start_dayno"].astype(str)
    got["start_dayno"] = got["start_dayno"].astype(str)
    merged = exact.merge(got, on=keys, how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    small = merged[merged["exact"] < 100]
    assert (small["members"] == small["exact"]).all()
    big = merged[merged["exact"] >= 100]
    if len(big):
        err = (big["members"] - big["exact"]).abs() / big["exact"]
        assert (err <= 0.05).mean() >= 0.95


def test_approx_money_quantiles_rank_bound(spark, small_dir, snapshot_rows):
    got = queries.approx_money_quantiles(spark, small_dir).toPandas()
    conv = snapshot_rows[(snapshot_rows["is_transfer"] == 1) & snapshot_rows["transfer_money"].notna()]
    assert len(got) == conv.groupby(["school_subject", "lesson_type"]).ngroups
    for _, r in got.iterrows():
        vals = np.sort(conv[(conv["school_subject"] == r["school_subject"])
                            & (conv["lesson_type"] == r["lesson_type"])]["transfer_money"].astype(float).to_numpy())
        n = len(vals)
        assert r["converted"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo = vals[max(0, math.floor((q - 0.01) * n) - 1)]
            hi = vals[min(n - 1, math.ceil((q + 0.01) * n))]
            assert lo <= r[col] <= hi


def test_weighted_attribution_runs_on_money(spark, small_dir):
    out = queries.weighted_attribution(spark, small_dir).toPandas()
    assert len(out) > 0
    assert set(out["reason_type"]) <= {"ratio_dim", "rate_dim"}
    assert out["metrics"].notna().all()


def test_backfill_resumes_without_redoing(spark, odd_dir, tmp_path):
    target = str(tmp_path / "backfill")
    first = queries.attribution_backfill(spark, odd_dir, output=target).toPandas()
    again = queries.attribution_backfill(spark, odd_dir, output=target).toPandas()
    assert len(first) == len(again)
    snapshots = pd.read_parquet(f"{odd_dir}/camp_enrolments.parquet", columns=["ftime"])["ftime"]
    assert set(first["ftime"].astype(str)) <= set(snapshots.astype(str))
    delta = queries.snapshot_attribution_delta(spark, odd_dir, output=target).toPandas()
    assert set(delta["status"]) <= {"appeared", "disappeared"}
