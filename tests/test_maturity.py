"""Tests of chance for segments and cells, against brute force over members; a hand-worked table of equal ages."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from cohortlens import queries
from cohortlens.operators.maturity import equal_age_conversion
from cohortlens.sources import tables

MEMBER = ["school_subject", "lesson_type", "start_dayno", "member_id", "camp_id"]


def test_rates_at_equal_age_and_to_expect(spark):
    # Made-up members of two cohorts: the older is 14 days old, the younger 7.
    old, young = "20260801", "20260808"
    rows = spark.createDataFrame(
        [("art", "exp", old, f"m{i}", "c1") for i in range(10)] + [("art", "exp", young, f"n{i}", "c2") for i in range(4)] * 2,
        "school_subject string, lesson_type string, start_dayno string, member_id string, camp_id string")
    pay = lambda member, camp, day: (member, camp, "paid", dt.datetime(2026, 8, day))
    events = spark.createDataFrame(
        [pay("m0", "c1", 1), pay("m1", "c1", 8), pay("m2", "c1", 13), pay("m2", "c1", 14), pay("m3", "c1", 16), pay("n0", "c2", 9), pay("m4", "c2", 9)],
        "member_id string, camp_id string, event_type string, event_ts timestamp")
    got = {r["start_dayno"]: r for r in equal_age_conversion(rows, events, "20260815", horizon=14).collect()}
    assert [got[d]["age"] for d in (old, young)] == [14, 7] and [got[d]["members"] for d in (old, young)] == [10, 4]
    assert [got[old]["rate"], got[old]["final_rate"]] == pytest.approx([0.3, 0.3]) and got[old]["peer_rate"] is None
    assert got[young]["rate"] == 0.25 and got[young]["peer_rate"] == 0.2
    # of the 8 older members left after day 7, one converted on day 12; m4 paid for a camp it isn't in
    assert got[young]["final_rate"] == pytest.approx(1 - 0.75 * 7 / 8)


def _cells(rows, dims):
    """Members and conversions for each value combination, each member once."""
    known = rows.dropna(subset=dims) if dims else rows
    once = known.drop_duplicates([*MEMBER, *dims])
    by = ["school_subject", "lesson_type", *dims]
    return {tuple(k): (g.now.sum(), (g.now & g.won).sum(), (~g.now).sum(), (~g.now & g.won).sum()) for k, g in once.groupby(by)}


def test_significant_changes(spark, odd_dir):
    run = queries._run(spark, odd_dir, keep=("camp_id",))
    rows, until = run.prepared.toPandas(), pd.Timestamp(run.snapshot)
    events = tables.read_table(spark, odd_dir, "transfer_orders").where("event_type = 'paid'").toPandas()
    paid = events.groupby(["member_id", "camp_id"]).event_ts.min().dt.normalize().rename("paid")
    rows = rows.join(paid, on=["member_id", "camp_id"])
    start = pd.to_datetime(rows.start_dayno)
    rows = rows[start <= until]
    kept = []
    for _, own in rows.groupby(["school_subject", "lesson_type"]):
        days = sorted(own.start_dayno.unique())[-5:]
        if len(days) == 5:
            age = min((until - pd.Timestamp(days[-1])).days, 70)
            own = own[own.start_dayno.isin(days)]
            lag = (own.paid - pd.to_datetime(own.start_dayno)).dt.days.clip(lower=0)
            kept.append(own.assign(now=own.start_dayno == days[-1], won=(lag <= age) & (own.paid <= until)))
    rows = pd.concat(kept)
    expected = {(s, k, 0, ()): v for (s, k), v in _cells(rows, []).items()}
    first = {}
    for p in sorted(tables.catalogue(spark, odd_dir).collect(), key=lambda p: p["path_id"]):
        if first.setdefault((p["lesson_type"], tuple(p["dims"])), p["path_id"]) == p["path_id"]:
            own = rows[rows.lesson_type == p["lesson_type"]]
            expected |= {(s, k, p["path_id"], tuple(key)): v for (s, k, *key), v in _cells(own, list(p["dims"])).items()}
    expected = {k: v for k, v in expected.items() if v[0] and v[2]}
    found = {(r["school_subject"], r["lesson_type"], r["path_id"], tuple(r["key"])): r for r in queries.significant_changes(spark, odd_dir).collect()}
    assert {k: (r["n"], r["t"], r["hn"], r["ht"]) for k, r in found.items()} == expected

    def p_value(n, t, hn, ht):
        table = [(t, n, t + ht), (n - t, n, n + hn - t - ht), (ht, hn, t + ht), (hn - ht, hn, n + hn - t - ht)]
        g = 2 * sum(o * math.log(o * (n + hn) / (a * b)) for o, a, b in table if o)
        return max(math.erfc(math.sqrt(max(g, 0) / 2)), 1e-9)

    for whole in (True, False):
        family = sorted((p_value(*map(int, v)), k) for k, v in expected.items() if (k[2] == 0) == whole)
        q = 1.0
        for rank, (p, k) in reversed(list(enumerate(family, 1))):
            q = min(q, p * len(family) / rank)
            assert found[k]["p_value"] == pytest.approx(p, abs=1e-9)
            # equal p-values share the smallest of their ratios
            assert found[k]["q_value"] == pytest.approx(q, rel=1e-6) or p == pytest.approx(family[rank][0], rel=1e-9)
            assert found[k]["is_significant"] == (found[k]["q_value"] <= 0.05)
