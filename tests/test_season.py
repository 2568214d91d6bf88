"""Season stages, reasons of sales alerts and teacher effects, against brute force over single orders and enrolments."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pandas as pd
import pytest

from cohortlens import queries
from cohortlens.operators.season import enrolment_values, stage_lengths
from cohortlens.operators.teacher_effects import teacher_effects
from cohortlens.sources import tables


def _cheapest(daily, most, shortest):
    """Tries every cut in exact whole numbers: squared differences times a common multiple of all lengths."""
    n, scale = len(daily), int(np.lcm.reduce(np.arange(1, len(daily) + 1)))
    k = max(1, min(most, n // shortest))

    def cost(part):
        return scale * sum(x * x for x in part) - scale // len(part) * sum(part) ** 2

    options = []
    for cuts in itertools.combinations(range(1, n), k - 1):
        bounds = [0, *cuts, n]
        lengths = [b - a for a, b in itertools.pairwise(bounds)]
        if k == 1 or min(lengths) >= shortest:
            options.append((sum(cost(daily[a:b]) for a, b in itertools.pairwise(bounds)), lengths))
    return min(options)[1]


def test_stages_are_the_best_cut():
    draw = random.Random(3)
    series = [[0] * 9, [5] * 4, [1], [1, 1, 9, 9, 1, 1, 9, 9, 1, 1]]
    series += [[draw.choice([0, 0, 1, 2, 7, 1000]) for _ in range(draw.randint(2, 13))] for _ in range(150)]
    for daily in series:
        for most, shortest in ((3, 2), (4, 3), (2, 1), (5, 7)):
            assert stage_lengths(np.array(daily, float), most, shortest) == _cheapest(daily, most, shortest), daily


def test_stages_cover_the_season(spark, odd_dir):
    camps = {r["camp_id"]: r["school_subject"] for r in tables.read_table(spark, odd_dir, "camp_schedule").collect()}
    paid = tables.read_table(spark, odd_dir, "transfer_orders").where("event_type = 'paid'").toPandas().drop_duplicates("order_id")
    paid["day"], paid["subject"] = paid.event_ts.dt.normalize(), paid.camp_id.map(camps)
    dates = pd.date_range(paid.day.min(), paid.day.max())
    got = queries.gmv_stages(spark, odd_dir).toPandas().sort_values(["school_subject", "stage"])
    assert set(got.school_subject) == set(paid.subject.dropna())
    for subject, own in got.groupby("school_subject"):
        daily = paid[paid.subject == subject].groupby("day").amount.sum().reindex(dates, fill_value=0.0)
        start, before = 0, None
        for r, n in zip(own.itertuples(), stage_lengths(daily.to_numpy(), 5, 7), strict=True):
            part = daily.iloc[start:start + n]
            assert [r.first_day, r.last_day] == [d.strftime("%Y%m%d") for d in (part.index[0], part.index[-1])]
            assert [r.gmv, r.daily_gmv] == pytest.approx([part.sum(), part.mean()])
            assert pd.isna(r.change_rate) if before is None else r.change_rate == pytest.approx(part.mean() / (before + 1e-6) - 1)
            start, before = start + n, part.mean()


def test_values_of_the_first_purchase(spark):
    rows = [("m", "c", "2", "a", "a"), ("m", "c", "1", "z", None), ("m", "c", "1", "y", None), ("n", "c", "3", None, "b")]
    df = spark.createDataFrame(rows, "member_id string, camp_id string, buy_order_id string, x string, y string")
    assert {tuple(r) for r in enrolment_values(df, ["x", "y"]).collect()} == {("m", "c", "y", None), ("n", "c", None, "b")}


def test_alert_reasons(spark, odd_dir):
    run = queries._run(spark, odd_dir, keep=("camp_id", "buy_order_id"))
    rows = run.prepared.toPandas()
    schedule = tables.read_table(spark, odd_dir, "camp_schedule").toPandas().set_index("camp_id")
    values = {}
    for who, own in rows.groupby(["member_id", "camp_id"]):
        own = own[own.buy_order_id == own.buy_order_id.min()]
        values[who] = {d: min(own[d].dropna(), default=None) for d in run.dims}
    paid = tables.read_table(spark, odd_dir, "transfer_orders").where("event_type = 'paid'").toPandas().drop_duplicates("order_id")
    paid["day"] = paid.event_ts.dt.normalize()
    paid = paid[paid.camp_id.isin(schedule.index)].join(schedule[["school_subject", "lesson_type"]], on="camp_id")
    known = paid[[(m, c) in values for m, c in zip(paid.member_id, paid.camp_id, strict=True)]]
    paths = {}
    for p in sorted(tables.catalogue(spark, odd_dir).collect(), key=lambda p: p["path_id"]):
        if p["lvl"] <= {"exp": 5, "train": 6}[p["lesson_type"]] and "chan_name" not in p["dims"] and p["dims"][-1] != "sku":
            paths.setdefault((p["lesson_type"], tuple(p["dims"])), p["path_id"])

    alerts = [r for r in queries.gmv_alerts(spark, odd_dir).collect() if r["school_subject"] and r["alert"] != "flat"]
    got = {}
    for r in queries.gmv_alert_reasons(spark, odd_dir).collect():
        got.setdefault((r["school_subject"], r["day"]), {})[r["path_id"], tuple(r["key"])] = (r["gmv"], r["base_gmv"], r["share"])
    assert set(got) <= {(a["school_subject"], a["day"]) for a in alerts} and got
    for a in random.Random(1).sample(alerts, 25):
        ago = (pd.Timestamp(a["day"]) - known.day).dt.days
        near = known[(known.school_subject == a["school_subject"]) & (ago >= 0) & (ago < 14)]
        cells = {}
        for o, past in zip(near.itertuples(), ago[near.index] >= 7, strict=True):
            own = values[o.member_id, o.camp_id]
            for (kind, dims), _ in paths.items():
                key = tuple(own[d] for d in dims)
                if kind == o.lesson_type and None not in key:
                    cells.setdefault((kind, dims, key), [0.0, 0.0])[int(past)] += o.amount
        share = {c: (now - before) / (a["gmv"] - a["base_gmv"]) for c, (now, before) in cells.items()}
        enough = {c for c, s in share.items() if round(s, 9) >= 0.2}
        expected = {
            (paths[kind, dims], key): (*cells[kind, dims, key], share[kind, dims, key]) for kind, dims, key in enough
            if all((kind, dims[:n], key[:n]) in enough for n in range(1, len(dims)))}
        found = got.get((a["school_subject"], a["day"]), {})
        assert set(found) == set(expected)
        assert all(found[c] == pytest.approx(v) for c, v in expected.items())


def test_teacher_effects(spark, odd_dir):
    src = tables.enrolments(spark, odd_dir)
    rows = src.where(src.ftime == tables.latest_snapshot(src)).toPandas()
    y = rows.is_transfer.fillna(0).to_numpy(float)
    cohort = rows.school_subject + "/" + rows.lesson_type + "/" + rows.start_dayno
    parts = [pd.get_dummies(c.astype(object).where(c.notna(), "none given"), dtype=float)
             for c in (cohort, rows.channel_level_1, rows.channel_level_2, rows.teacher_id)]
    x = np.column_stack([np.ones(len(rows)), *parts])
    penalty = np.r_[0.0, np.ones(x.shape[1] - 1)]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-12), x.T @ (y - p) - penalty * w)
    effect = dict(zip(parts[-1].columns, w[-parts[-1].shape[1]:], strict=True))
    got = {r["teacher_id"]: r for r in queries.teacher_effects(spark, odd_dir).collect()}
    assert set(got) == set(rows.teacher_id.dropna())
    for teacher, r in got.items():
        own = (rows.teacher_id == teacher).to_numpy()
        expected = (1 / (1 + np.exp(-(x[own] @ w - effect[teacher])))).sum()
        assert (r["users"], r["transfers"]) == (own.sum(), y[own].sum())
        assert [r["expected"], r["odds_ratio"]] == pytest.approx([expected, np.exp(effect[teacher])], rel=2e-3)
    assert teacher_effects(src.where("is_transfer = 0")).count() == 0 and teacher_effects(src.limit(0)).count() == 0
