"""The short list of reasons and the chance variation of reasons against brute force over single enrolments."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cohortlens import queries
from cohortlens.sources import tables


@pytest.fixture(scope="module")
def enrolments(spark, small_dir):
    """Cleaned rows, paths, parents of paths, headline and reasons of every segment, as pandas frames."""
    run = queries._run(spark, small_dir, keep=("buy_order_id",))
    rows = run.prepared.toPandas()
    paths = {r["path_id"]: list(r["dims"]) for r in tables.catalogue(spark, small_dir).collect()}
    reasons = queries._all_explained(run).select("school_subject", "lesson_type", "n_hist", "path_id", "key").distinct().toPandas()
    return rows, paths, run.headline.toPandas(), reasons


def _segment(rows, r):
    own = rows[(rows.school_subject == r.school_subject) & (rows.lesson_type == r.lesson_type)]
    cohorts = sorted(own.start_dayno.unique())
    return own, cohorts[-1], cohorts[-1 - r.n_hist:-1]


def _inside(rows, dims, key):
    found = np.ones(len(rows), bool)
    for d, v in zip(dims, key, strict=True):
        found &= (rows[d] == v).to_numpy()
    return found


def test_pareto_report_picks_the_best_cell_each_time(spark, small_dir, enrolments):
    rows, paths, head, reasons = enrolments
    expected = {}
    for h in head[(head.direction != "flat") & (head.a_rate != head.f_rate)].itertuples():
        own, newest, history = _segment(rows, h)
        now, before = (own.start_dayno == newest).to_numpy(), own.start_dayno.isin(history).to_numpy()
        weight = (own.is_transfer - h.f_rate).to_numpy() * (now / now.sum() - before / before.sum()) / (h.a_rate - h.f_rate)
        mine = reasons[(reasons.school_subject == h.school_subject) & (reasons.lesson_type == h.lesson_type) & (reasons.n_hist == h.n_hist)]
        cells = {(c.path_id, tuple(c.key)): _inside(own, paths[c.path_id], c.key) for c in mine.itertuples()}
        assert weight.sum() == pytest.approx(1)
        free, covered, rank = np.ones(len(own), bool), 0.0, 0
        while cells and covered < 0.8:
            share, path_id, key = min((-round((weight * (free & m)).sum(), 9), *c) for c, m in cells.items())
            if share >= 0:
                break
            free &= ~cells[path_id, key]
            covered, rank = covered - share, rank + 1
            expected[h.school_subject, h.lesson_type, h.n_hist, rank] = (path_id, key, -share, covered)
    found = {tuple(r)[:4]: (r["path_id"], tuple(r["key"]), r["added"], r["covered"]) for r in queries.pareto_report(spark, small_dir).collect()}
    assert found.keys() == expected.keys() and len(found) > 5
    for k, (path_id, key, *shares) in expected.items():
        assert found[k][:2] == (path_id, key) and found[k][2:] == pytest.approx(shares, abs=1e-6)


def _influence(own, copies, newest, history, dims, key, kind):
    """The rules of the report, over enrolments that count ``copies`` times."""
    cell, parent = _inside(own, dims, key), _inside(own, dims[:-1], key[:-1])
    won, day = own.is_transfer.to_numpy(), own.start_dayno.to_numpy()
    total = lambda where, what=1: (copies * what * where).sum()
    n, pn = total(cell & (day == newest)), total(parent & (day == newest))
    old = np.isin(day, history)
    held = np.isin(day, [d for d in history if total(cell & (day == d)) > 0])
    hn, hpn, phn = total(cell & old), total(parent & held), total(parent & old)
    f = total(cell & old, won) / hn if hn >= 30 else 0 if len(dims) == 1 or not phn else total(parent & old, won) / phn
    p, a, q = (n / pn, total(cell & (day == newest), won) / n, 0) if n else (0, 0, 0)
    q = hn / hpn if hpn else 0
    return 100 * (f * (p - q) if kind == "ratio_dim" else (a - f) * p)


def test_intervals_match_a_bootstrap_of_whole_orders(spark, small_dir, enrolments):
    rows, paths, *_ = enrolments
    found = queries.reason_intervals(spark, small_dir).toPandas()
    again = queries.reason_intervals(spark, small_dir).toPandas()
    order = ["school_subject", "lesson_type", "n_hist", "path_id", "reason_type", "influence", "low", "high"]
    pd.testing.assert_frame_equal(found[order].sort_values(order, ignore_index=True), again[order].sort_values(order, ignore_index=True))
    draw, off = np.random.default_rng(1), []
    for r in found.sample(25, random_state=3).itertuples():
        own, newest, history = _segment(rows, r)
        args = (newest, history, paths[r.path_id], list(r.key), r.reason_type)
        assert _influence(own, np.ones(len(own)), *args) == pytest.approx(r.influence, abs=1e-6)
        orders = own.buy_order_id.factorize()[0]
        redrawn = np.array([_influence(own, draw.poisson(1, orders.max() + 1)[orders], *args) for _ in range(600)])
        for end, rank in ((r.low, 0.05), (r.high, 0.95)):
            # steps of the distribution may hold several ranks
            off.append(max(0, (redrawn < end - 1e-9).mean() - rank, rank - (redrawn <= end + 1e-9).mean()))
        assert r.is_clear == (r.low > 0 and r.high > 0 or r.low < 0 and r.high < 0)
    # both sides are simulated: 600 draws alone are off by up to 1.8 points in 95% of cases
    assert np.quantile(off, 0.9) < 0.025 and max(off) < 0.05
