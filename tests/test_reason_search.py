"""Hand-worked cases of history support, reason selection, drill-down, labels, sentences and the enrolment state."""

from __future__ import annotations

import pytest

from cohortlens.operators.catalogue import validate_catalogue
from cohortlens.operators.evaluate import support_fallback
from cohortlens.operators.history import headline_text
from cohortlens.operators.report import label_reasons
from cohortlens.operators.search import drilldown, reason_rows, select_reasons
from cohortlens.plans.backfill import enrolment_latest_state
from cohortlens.spec import AttributionSpec

SEG = ("math", "exp", 1)


def _children(spark, rows):
    """Children as (path_id, lvl, key, mix, mix_pp, surprise); their rates explain nothing."""
    schema = ("school_subject string, lesson_type string, n_hist int, path_id long, lvl int, parent_key array<string>, "
              "key array<string>, mix double, mix_pp double, rate double, rate_pp double, js_u_sum double, js_t_sum double")
    return spark.createDataFrame(
        [(*SEG, p, lvl, key[:-1], key, mix, pp, 0.0, 0.0, js, 0.0) for p, lvl, key, mix, pp, js in rows], schema)


def _selected(spark, rows):
    up = spark.createDataFrame([(*SEG, "up")], "school_subject string, lesson_type string, n_hist int, direction string")
    return select_reasons(_children(spark, rows), up, AttributionSpec())


def test_reserve_fills_up_only_below_three_direct_reasons(spark):
    two_direct = [(1, 1, [k], m, 1.0, 1.0) for k, m in
                  [("a", 3.0), ("b", 2.7), ("c", 2.0), ("d", 1.5), ("e", 1.5), ("f", 1.5), ("g", 1.3)]]
    three_direct = [(2, 1, [k], m, 1.0, 1.0) for k, m in [("a", 3.0), ("b", 2.7), ("c", 2.69), ("d", 2.0)]]
    against = [(3, 1, ["a"], 3.0, -1.0, 1.0), (3, 1, ["b"], 3.0, 0.0, 1.0)]
    unsurprising = [(4, 1, ["a"], 3.0, 1.0, 0.4295)]
    found = reason_rows(_selected(spark, two_direct + three_direct + against + unsurprising)).collect()
    # of three equal reserves the two greatest keys enter
    assert sorted((r["path_id"], r["key"][0]) for r in found) == [
        (1, "a"), (1, "b"), (1, "c"), (1, "e"), (1, "f"), (2, "a"), (2, "b"), (2, "c")]
    assert {r["reason_type"] for r in found} == {"ratio_dim"}


def test_drilldown_needs_every_key_above(spark):
    links = spark.createDataFrame(
        [(1, "exp", 1, ["x"], True), (2, "exp", 2, ["x", "y"], True), (3, "exp", 3, ["x", "y", "z"], True),
         (4, "exp", 2, ["x", "y"], False)],
        "path_id long, lesson_type string, lvl int, dims array<string>, is_first boolean")
    keys = [(1, "a"), (2, "ab"), (3, "abc"), (4, "ab"), (3, "axc"), (2, "qb"), (3, "qbc")]
    chosen = _selected(spark, [(p, len(k), list(k), 3.0, 1.0, 1.0) for p, k in keys])
    found = drilldown(chosen, links, AttributionSpec()).collect()
    assert sorted((r["path_id"], "".join(r["key"])) for r in found) == [(1, "a"), (2, "ab"), (3, "abc")]


def test_cells_with_less_than_thirty_history_users_borrow_a_rate(spark):
    # the deeper cells' parent has 25 of 100, the whole window 50 of 100
    current = spark.createDataFrame(
        [(*SEG, 2, 2, ["a", str(n)], ["a"], 1, n, n, 100, 25) for n in (29, 30, 31)] + [(*SEG, 1, 1, ["a"], [], 0, 29, 29, 100, 50)],
        "school_subject string, lesson_type string, n_hist int, path_id long, lvl int, key array<string>, "
        "pkey array<string>, parent_path_id long, hn long, ht long, phn long, pht long")
    rates = lambda root: {r["key"][-1]: r["f_rate"] for r in support_fallback(current, 30, root).collect()}
    assert rates("zero") == {"29": 0.25, "30": 1.0, "31": 1.0, "a": 0.0}
    assert rates("overall")["a"] == 0.5


def test_labels_fall_back_to_codes(spark):
    reasons = spark.createDataFrame(
        [(*SEG, 2, ["1", "2"], "rate_dim")],
        "school_subject string, lesson_type string, n_hist int, path_id long, key array<string>, reason_type string")
    links = spark.createDataFrame([(2, ["city", "site"])], "path_id long, dims array<string>")
    labels = spark.createDataFrame([("dim_name", "city", "City"), ("city", "1", "North"), ("site", "1", "South")],
                                   "domain string, code string, label string")
    row = label_reasons(reasons, links, labels).first()
    assert (row["dim_name"], row["value_name"]) == ("City-site", "North-2")


def test_headline_sentence(spark):
    head = spark.createDataFrame(
        [(*SEG, "20260706", 0.25, 0.2, 0.25, "up")],
        "school_subject string, lesson_type string, n_hist int, current_dayno string, a_rate double, f_rate double, "
        "change_rate double, direction string")
    assert headline_text(head).first()["sentence"] == (
        "Cohort 20260706 converted at 25.00% against 1 previous cohorts at 20.00%: up, relative change 25.00%.")


def test_unknown_mode_and_broken_catalogue_are_rejected(spark):
    with pytest.raises(ValueError, match="history mode"):
        AttributionSpec(history_mode="middle")
    orphan = spark.createDataFrame([(1, "exp", 2, ["x", "y"])], "path_id long, lesson_type string, lvl int, dims array<string>")
    with pytest.raises(ValueError, match="prefix"):
        validate_catalogue(orphan)


def test_latest_state_merges_new_snapshots_alone(spark, tmp_path):
    schema = ("ftime string, buy_order_id string, member_id string, camp_id string, school_subject string, "
              "lesson_type string, start_dayno string, is_transfer int, transfer_money double")
    row = lambda day, order, won: (day, order, "m", "c", "math", "exp", "20260701", won, 10.0 * won)
    first = spark.createDataFrame([row("20260705", "a", 0), row("20260705", "b", 0), row("20260705", "b", 0)], schema)
    # a changed copy of a merged snapshot shows that it isn't read again
    later = spark.createDataFrame([row("20260705", "b", 1), row("20260712", "a", 1), row("20260712", "c", 0)], schema)
    root = str(tmp_path / "state")
    state = lambda rows: sorted(
        (r["buy_order_id"], r["first_ftime"], r["last_ftime"], r["is_transfer"])
        for r in enrolment_latest_state(spark, rows, root).collect())
    assert state(first) == [("a", "20260705", "20260705", 0), ("b", "20260705", "20260705", 0)]
    merged = [("a", "20260705", "20260712", 1), ("b", "20260705", "20260705", 0), ("c", "20260712", "20260712", 0)]
    assert state(later) == merged
    assert state(later) == merged
    assert len(list((tmp_path / "state" / "states").iterdir())) == 2
