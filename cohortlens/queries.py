"""Named queries over a folder of tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``camp_enrolments``, ``attribution_paths``, ``dim_labels``,
``transfer_orders``, ``camp_schedule``, ``teacher_roster``), reads what it
needs and returns a DataFrame.  Parameters default to the newest snapshot
and the job's standard thresholds.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import (
    cohorts, cube, evaluate, history, intervals, maturity, missing, orders, pareto, prepare, report, sales, search, season, snapshots,
)
from cohortlens.operators import teacher_effects as teachers
from cohortlens.operators.catalogue import ROOT_PATH_ID, path_catalogue_check as _catalogue_check
from cohortlens.operators.catalogue import catalogue_dims, path_links, validate_catalogue
from cohortlens.plans import backfill
from cohortlens.plans.attribution import AttributionRun, by_snapshot, run_of_snapshots
from cohortlens.sources import tables
from cohortlens.sources.tables import COHORT, SEGMENT
from cohortlens.spec import AttributionSpec
from cohortlens.stages import shared_dir
from cohortlens.streaming import orders_stream

# Lesson types the weekly attribution covers when no catalogue is read.
ATTRIBUTED_KINDS = ("exp", "train")


# -- helpers --------------------------------------------------------------


def _snapshot(spark: SparkSession, base_dir: str, snapshot: str | None):
    src = tables.enrolments(spark, base_dir)
    day = tables.resolve_snapshot(src, snapshot)
    return tables.scan_partition(src, day), day


def _run(spark: SparkSession, base_dir: str, snapshot: str | None = None,
         spec: AttributionSpec | None = None, success: str = "is_transfer",
         prune_cohorts: bool = True, keep: tuple[str, ...] = ()) -> AttributionRun:
    src = tables.enrolments(spark, base_dir)
    day = tables.resolve_snapshot(src, snapshot)
    rows = tables.scan_partition(tables.from_own_files(src, day), day)
    return AttributionRun(
        spark, rows, tables.labels(spark, base_dir), tables.catalogue(spark, base_dir), day,
        spec, success, prune_cohorts=prune_cohorts, keep=keep,
    )


def _kind_rows(rows: DataFrame, kinds=ATTRIBUTED_KINDS) -> DataFrame:
    return rows.where(F.col("lesson_type").isin(*kinds))


def _segment_history(rows: DataFrame, spec: AttributionSpec | None = None, kinds=ATTRIBUTED_KINDS) -> DataFrame:
    """The newest cohort's totals beside their history, straight from the rows, for
    queries that need only cohort totals."""
    spec = spec or AttributionSpec()
    rows = _kind_rows(rows, kinds)
    steps = history.history_steps(cube.cohort_numbering(rows), spec.max_windows, spec.history_mode, spec.history_start)
    totals = rows.groupBy(*SEGMENT, COHORT).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(F.col("is_transfer"), F.lit(0))).alias("t")
    ).select(*SEGMENT, COHORT, F.lit(ROOT_PATH_ID).cast("long").alias("path_id"), F.lit(0).alias("lvl"), cube.empty_key().alias("key"), "n", "t")
    no_links = rows.sparkSession.createDataFrame([], "path_id long, parent_path_id long")
    return history.newest_with_history(history.newest_cells(history.placed(totals, steps), spec.max_windows), no_links, spec.max_windows)


def _work_dir(spark: SparkSession, name: str) -> str:
    return os.path.join(shared_dir(spark), name, uuid.uuid4().hex)


# -- source and cleaning --------------------------------------------------


def scan_partition(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return _snapshot(spark, base_dir, snapshot)[0]


def prepare_enrolments(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    rows, _ = _snapshot(spark, base_dir, snapshot)
    return prepare.prepare_enrolments(rows, tables.labels(spark, base_dir))


def recode_location(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    rows, _ = _snapshot(spark, base_dir, snapshot)
    return prepare.recode_location(rows, tables.labels(spark, base_dir)).select(
        "buy_order_id", "teacher_id", "teacher_location"
    )


def clean_sentinels(spark: SparkSession, base_dir: str, snapshot: str | None = None, null_as: str | None = None) -> DataFrame:
    rows, _ = _snapshot(spark, base_dir, snapshot)
    return prepare.clean_sentinels(rows, null_as=null_as).select("buy_order_id", *prepare.SENTINEL_COLUMNS)


def override_channel(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    rows, _ = _snapshot(spark, base_dir, snapshot)
    return prepare.override_channel(rows).select("buy_order_id", "channel_level_1", "channel_level_3")


def lesson_weeks(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    rows, _ = _snapshot(spark, base_dir, snapshot)
    return prepare.lesson_weeks(rows).select("buy_order_id", "lesson_type", "lesson_level", "lesson_weeks")


def stringify_money(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    rows, _ = _snapshot(spark, base_dir, snapshot)
    return prepare.stringify_money(rows).select("buy_order_id", "buy_camp_money")


# -- cohorts, cube and catalogue ------------------------------------------


def cohort_order(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    rows, _ = _snapshot(spark, base_dir, snapshot)
    return cube.cohort_order(rows)


def cohort_totals(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    rows, _ = _snapshot(spark, base_dir, snapshot)
    return cohorts.cohort_totals(rows)


def path_catalogue_check(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = tables.catalogue(spark, base_dir)
    validate_catalogue(paths)
    return _catalogue_check(paths)


def path_cube(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    run = _run(spark, base_dir, snapshot)
    validate_catalogue(run.paths)
    return cube.path_cube(run.prepared, run.paths, dims=run.dims, stages=run.stages)


def cube_null_keys(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    run = _run(spark, base_dir, snapshot)
    return cube.cube_null_keys(run.prepared, run.paths)


def cell_shares(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    run = _run(spark, base_dir, snapshot, prune_cohorts=False)
    return run.shares.where(F.col("path_id") != ROOT_PATH_ID).select(
        *SEGMENT, COHORT, "path_id", "key", "n", "t", "parent_n", "parent_t", "n_share", "t_share"
    )


def parent_child_pairs(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    run = _run(spark, base_dir, snapshot)
    return cube.parent_child_pairs(cube.path_cube(run.prepared, run.paths, dims=run.dims, stages=run.stages))


# -- history --------------------------------------------------------------


def history_windows(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    rows, _ = _snapshot(spark, base_dir, snapshot)
    numbering = cube.cohort_numbering(_kind_rows(rows))
    return history.window_membership(numbering)


def history_start_mode(spark: SparkSession, base_dir: str, snapshot: str | None = None,
                       start_day: str = "20260302", mode: str = "start") -> DataFrame:
    history.check_history_mode(mode)
    rows, _ = _snapshot(spark, base_dir, snapshot)
    numbering = cube.cohort_numbering(_kind_rows(rows))
    return history.window_membership(numbering, mode=mode, start_day=start_day).select(
        *SEGMENT, "n_hist", COHORT
    )


def history_rollup(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    run = _run(spark, base_dir, snapshot)
    return run.hist.select(*SEGMENT, "n_hist", "path_id", "key", "hn", "ht", "hpn", "hpt")


def current_vs_history(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    run = _run(spark, base_dir, snapshot)
    return run.current.where(F.col("path_id") != ROOT_PATH_ID).select(
        *SEGMENT, "n_hist", "path_id", "key", "n", "t", "n_share", "t_share", "hn", "ht", "hpn", "hpt"
    )


def headline(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    rows, _ = _snapshot(spark, base_dir, snapshot)
    return history.headline(_segment_history(rows))


def headline_text(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return history.headline_text(headline(spark, base_dir, snapshot))


def change_trigger(spark: SparkSession, base_dir: str, snapshot: str | None = None,
                   threshold: float = 0.1, window: int = 4) -> DataFrame:
    return history.change_trigger(headline(spark, base_dir, snapshot), threshold, window)


def new_and_vanished_values(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    run = _run(spark, base_dir, snapshot)
    return history.new_and_vanished_values(run.side_by_side, run.spec.max_windows)


# -- evaluation -----------------------------------------------------------


def support_fallback(spark: SparkSession, base_dir: str, snapshot: str | None = None,
                     root_fallback: str = "zero") -> DataFrame:
    run = _run(spark, base_dir, snapshot)
    return run.fallback(root_fallback).select(
        *SEGMENT, "n_hist", "path_id", "key", "hn", "f_rate", "used_parent"
    )


def root_fallback_overall(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return support_fallback(spark, base_dir, snapshot, root_fallback="overall")


def rate_triplet(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return evaluate.rate_triplet(_run(spark, base_dir, snapshot).evaluated)


def js_term(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return _run(spark, base_dir, snapshot).evaluated.select(
        *SEGMENT, "n_hist", "path_id", "key", "js_u", "js_t"
    )


def js_surprise(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return evaluate.js_surprise(_run(spark, base_dir, snapshot).evaluated)


def js_gate(spark: SparkSession, base_dir: str, snapshot: str | None = None, gate: float = 0.4295) -> DataFrame:
    return evaluate.js_gate(js_surprise(spark, base_dir, snapshot), gate)


def contributions(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return _run(spark, base_dir, snapshot).evaluated.select(
        *SEGMENT, "n_hist", "path_id", "key", "mix", "rate", "cur_share", "hist_share",
        "mix_pp", "mix_pct", "cur_rate", "hist_rate", "rate_pp", "rate_pct",
    )


def ratio_attribution(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return evaluate.ratio_attribution(_run(spark, base_dir, snapshot).current)


# -- reason search and report ---------------------------------------------


def select_reasons(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    """Every selected child of every split, whether or not the drill-down
    reaches it (see ``drilldown`` for the reachable ones)."""
    sel = _run(spark, base_dir, snapshot).selected
    return search.reason_rows(sel).select(
        *SEGMENT, "n_hist", "path_id", "lvl", "parent_key", "key", "reason_type", "metrics",
        "mix_direct", "rate_direct",
    )


def drilldown(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return _run(spark, base_dir, snapshot).reasons.select(
        *SEGMENT, COHORT, "n_hist", "lvl", "path_id", "parent_key", "key", "reason_type", "metrics",
    )


def _telling_paths(links: DataFrame) -> DataFrame:
    """Paths that end in the product code or use the free-text campaign name
    explain nothing that a reader can act on, so they are not searched."""
    dims = F.col("dims")
    return links.where(~F.array_contains(dims, "chan_name") & (F.element_at(dims, -1) != "sku"))


def _explained_cells(run: AttributionRun, segments: DataFrame) -> DataFrame:
    """Selected reasons of the given segments, with all that is known of their cells."""
    return run.search(_telling_paths(run.links), segments)


def _explained(run: AttributionRun, segments: DataFrame) -> DataFrame:
    return _explained_cells(run, segments).select(
        *SEGMENT, F.col("n_hist").cast("int").alias("n_hist"), "path_id", "key", "reason_type", F.col("metrics").alias("contribution"),
        "cur_share", "hist_share", "cur_rate", "hist_rate")


def triggered_attribution(spark: SparkSession, base_dir: str, snapshot: str | None = None,
                          threshold: float = 0.1, window: int = 4) -> DataFrame:
    """Reasons for the segments alone whose rate moved enough to need explaining (see ``change_trigger``)."""
    run = _run(spark, base_dir, snapshot)
    return _explained(run, history.change_trigger(run.headline, threshold, window).select(*SEGMENT))


def _all_explained(run: AttributionRun) -> DataFrame:
    """Reasons of every segment whose newest cohort has one before it."""
    return run.stages.cut(_explained_cells(run, history.change_trigger(run.headline, 0.0, 1).select(*SEGMENT)), "explained")


def pareto_report(spark: SparkSession, base_dir: str, snapshot: str | None = None, enough: float = 0.8) -> DataFrame:
    """A short list of reasons that together explain ``enough`` of the rate change, each enrolment counted once."""
    run = _run(spark, base_dir, snapshot)
    moved = run.headline.where("direction <> 'flat'").select(*SEGMENT, "n_hist")
    reasons = _all_explained(run).join(moved, [*SEGMENT, "n_hist"], "left_semi")
    return pareto.pareto_report(run.fine, run.paths, run.steps, run.current, reasons, run.stages, enough)


def reason_intervals(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    """Every reason with the range within which its influence may vary by chance."""
    run = _run(spark, base_dir, snapshot, keep=("buy_order_id",))
    return intervals.reason_intervals(
        _all_explained(run), run.newest, run.links, run.needed_rows, run.paths, run.steps, run.spec.min_support)


def attribution_from_start(spark: SparkSession, base_dir: str, snapshot: str | None = None,
                           start: str = "20260302") -> DataFrame:
    """Reasons against the cohorts counted from ``start``, for every segment that has that cohort."""
    run = _run(spark, base_dir, snapshot, AttributionSpec(history_mode="start", history_start=start))
    return _explained(run, run.numbering.where(F.col(COHORT) == start).select(*SEGMENT).distinct())


def teacher_attribution(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    """The newest cohort's rate change by teacher site and by teacher within the site.

    Every site and teacher of the newest cohort has a row for each window,
    whether or not it is a reason.  Site rows have no teacher; a teacher's name
    is the roster's.
    """
    paths = [["teacher_location"], ["teacher_location", "teacher_id"]]
    catalogue = spark.createDataFrame(
        [(i, kind, len(dims), dims) for i, (kind, dims) in enumerate(((k, p) for k in ATTRIBUTED_KINDS for p in paths), 1)],
        "path_id long, lesson_type string, lvl long, dims array<string>")
    rows, day = _snapshot(spark, base_dir, snapshot)
    run = AttributionRun(spark, rows, tables.labels(spark, base_dir), catalogue, day)
    cell = [*SEGMENT, "n_hist", "path_id", "key"]
    reasons = run.reasons.groupBy(*cell).agg(
        F.max(F.col("reason_type") == search.MIX).alias("is_mix"), F.max(F.col("reason_type") == search.RATE).alias("is_rate"))
    names = tables.read_table(spark, base_dir, "teacher_roster").select("teacher_id", "teacher_name")
    return (
        run.evaluated.join(reasons, cell, "left")
        .withColumn("teacher_id", F.get("key", F.lit(1))).join(names, "teacher_id", "left")
        .select(
            *SEGMENT, "n_hist", F.col("key")[0].alias("teacher_location"), "teacher_id", "teacher_name", "n",
            "mix", "rate", "cur_share", "hist_share", "mix_pp", "cur_rate", "hist_rate", "rate_pp",
            F.coalesce("is_mix", F.lit(False)).alias("is_mix_reason"), F.coalesce("is_rate", F.lit(False)).alias("is_rate_reason"))
    )


def reason_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """In how many consecutive weekly reports each reason has appeared; all reports are made in one run."""
    rows = tables.enrolments(spark, base_dir)
    run = run_of_snapshots(spark, rows, tables.labels(spark, base_dir), tables.catalogue(spark, base_dir))
    reasons = by_snapshot(_explained(run, run.numbering.select(*SEGMENT).distinct()))
    return report.reason_runs(reasons, rows.select(tables.SNAPSHOT).distinct())


def expected_rate_text(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    run = _run(spark, base_dir, snapshot)
    return report.expected_rate_text(run.evaluated, run.links, run.labels)


def label_reasons(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    run = _run(spark, base_dir, snapshot)
    return report.label_reasons(run.reasons, run.links, run.labels).select(
        *SEGMENT, "n_hist", "lvl", "path_id", "key", "reason_type", "metrics",
        "dims", "dim_labels", "value_labels", "dim_name", "value_name",
    )


def explode_levels(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    rep = _run(spark, base_dir, snapshot).report
    return rep.select(
        *SEGMENT, "his_camps", "search_level", "reason_type", "path_id", "key",
        *[f"dim_{i}" for i in range(1, 7)], *[f"value_{i}" for i in range(1, 7)],
    )


def attribution_report(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return _run(spark, base_dir, snapshot).report


def export_strings(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return report.export_strings(_run(spark, base_dir, snapshot).report)


def reason_text(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return report.reason_text(_run(spark, base_dir, snapshot).report)


def top_reasons(spark: SparkSession, base_dir: str, snapshot: str | None = None, k: int = 5) -> DataFrame:
    return report.top_reasons(_run(spark, base_dir, snapshot).report, k)


def attribution_summary(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return report.attribution_summary(_run(spark, base_dir, snapshot).report)


def strict_pareto_reasons(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return _run(spark, base_dir, snapshot, AttributionSpec(strict_pareto=True)).report


def weighted_attribution(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    """Attribution of full-course revenue per enrolled user, in units of money.

    The report shows rates and their changes in percent; here they are amounts per user.
    """
    amounts = ("up_a_rate", "up_e_rate", "up_f_rate", "a_rate", "f_rate", "rate_change", "percentage_change")
    report = _run(spark, base_dir, snapshot, success="transfer_money").report
    return report.withColumns({c: F.col(c) / 100 for c in amounts})


def write_read_back(spark: SparkSession, base_dir: str, snapshot: str | None = None,
                    output: str | None = None) -> DataFrame:
    run = _run(spark, base_dir, snapshot)
    return backfill.write_read_back(spark, run, output or _work_dir(spark, "attribution_output"))


def report_csv(spark: SparkSession, base_dir: str, snapshot: str | None = None, output: str | None = None) -> DataFrame:
    """The report of all segments as CSV files for readers without Spark, read back from the files."""
    run = _run(spark, base_dir, snapshot)
    reasons = run.stages.cut(_explained_cells(run, run.numbering.select(*SEGMENT).distinct()), "explained")
    labelled = report.explode_levels(report.label_reasons(reasons, run.links, run.labels))
    text = report.export_strings(report.report_columns(labelled, run.snapshot))
    path = output or _work_dir(spark, "attribution_csv")
    tables.write_csv(text, path)
    return tables.read_csv(spark, path, text.schema)


def attribution_backfill(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    return backfill.attribution_backfill(
        spark, tables.enrolments(spark, base_dir), tables.labels(spark, base_dir),
        tables.catalogue(spark, base_dir), output or _work_dir(spark, "attribution_output"),
    )


def snapshot_attribution_delta(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    days = tables.enrolments(spark, base_dir).select(tables.SNAPSHOT).distinct()
    return backfill.snapshot_attribution_delta(attribution_backfill(spark, base_dir, output), days)


# -- other cohort analytics -----------------------------------------------


def cohort_revenue(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return cohorts.cohort_revenue(_snapshot(spark, base_dir, snapshot)[0])


def completion_counts(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return cohorts.completion_counts(_snapshot(spark, base_dir, snapshot)[0])


def lesson_dropoff(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return cohorts.lesson_dropoff(_snapshot(spark, base_dir, snapshot)[0], _schedule(spark, base_dir))


def gmv_change_drivers(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    rows = _kind_rows(_snapshot(spark, base_dir, snapshot)[0])
    return sales.gmv_change_drivers(rows, history.window_membership(cube.cohort_numbering(rows)))


def missing_value_shift(spark: SparkSession, base_dir: str, snapshot: str | None = None, window: int = 4) -> DataFrame:
    """How much of the newest cohort's rate change sits in rows that lack a dimension's value."""
    rows = _kind_rows(prepare.override_channel(_snapshot(spark, base_dir, snapshot)[0]))
    dims = tables.catalogue(spark, base_dir).select("lesson_type", F.explode("dims").alias("d")).distinct()
    dims_of = {r[0]: sorted(r[1]) for r in dims.groupBy("lesson_type").agg(F.collect_list("d")).collect()}
    return missing.missing_value_shift(rows, dims_of, history.history_steps(cube.cohort_numbering(rows)), window)


def equal_age_conversion(spark: SparkSession, base_dir: str, snapshot: str | None = None,
                         horizon: int = 70, window: int = 4) -> DataFrame:
    """Conversion of every cohort at an age that older ones are compared at too, and the rate to expect in the end."""
    rows, day = _snapshot(spark, base_dir, snapshot)
    return maturity.equal_age_conversion(rows, _events(spark, base_dir), day, horizon, window)


def significant_changes(spark: SparkSession, base_dir: str, snapshot: str | None = None,
                        horizon: int = 70, window: int = 4, level: float = 0.05) -> DataFrame:
    """Segments and slices whose newest cohort converts better or worse than chance explains."""
    run = _run(spark, base_dir, snapshot, keep=("camp_id",))
    cells = maturity.cell_tables(run.prepared, _events(spark, base_dir), run.paths, run.dims, run.snapshot, horizon, window)
    return maturity.significant_changes(run.stages.cut(cells, "tested"), run.links, level)


def cohort_rate_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.cohort_rate_series(tables.enrolments(spark, base_dir))


def weeks_level_totals(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return cohorts.weeks_level_totals(_snapshot(spark, base_dir, snapshot)[0])


def channel_mix_shift(spark: SparkSession, base_dir: str, snapshot: str | None = None,
                      window: int = 4) -> DataFrame:
    rows, _ = _snapshot(spark, base_dir, snapshot)
    numbering = cube.cohort_numbering(_kind_rows(rows))
    return cohorts.channel_mix_shift(rows, history.window_membership(numbering), window)


def depart_rollup(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return cohorts.depart_rollup(_snapshot(spark, base_dir, snapshot)[0])


def camp_funnel(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return cohorts.camp_funnel(_snapshot(spark, base_dir, snapshot)[0])


def teacher_conversion(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return cohorts.teacher_conversion(
        _snapshot(spark, base_dir, snapshot)[0], tables.read_table(spark, base_dir, "teacher_roster")
    )


def teacher_effects(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return teachers.teacher_effects(_snapshot(spark, base_dir, snapshot)[0])


def roster_drift(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return cohorts.roster_drift(
        _snapshot(spark, base_dir, snapshot)[0], tables.read_table(spark, base_dir, "teacher_roster")
    )


def label_coverage(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return cohorts.label_coverage(_snapshot(spark, base_dir, snapshot)[0], tables.labels(spark, base_dir))


def member_repeat_enrolment(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return cohorts.member_repeat_enrolment(_snapshot(spark, base_dir, snapshot)[0])


def approx_distinct_members(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return cohorts.approx_distinct_members(_snapshot(spark, base_dir, snapshot)[0])


def approx_money_quantiles(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    return cohorts.approx_money_quantiles(_snapshot(spark, base_dir, snapshot)[0])


# -- across snapshots -----------------------------------------------------


def duplicate_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.duplicate_rows_report(tables.enrolments(spark, base_dir))


def late_enrolments(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.late_enrolments(tables.enrolments(spark, base_dir))


def snapshot_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.snapshot_changes(tables.enrolments(spark, base_dir))


def enrolment_latest_state(spark: SparkSession, base_dir: str, state_root: str | None = None) -> DataFrame:
    return backfill.enrolment_latest_state(spark, tables.enrolments(spark, base_dir), state_root)


# -- payments -------------------------------------------------------------


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, "transfer_orders")


def _schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, "camp_schedule")


def order_net_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.order_net_amounts(_events(spark, base_dir))


def cohort_net_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.cohort_net_sales(_events(spark, base_dir), _schedule(spark, base_dir))


def gmv_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.gmv_forecast(_events(spark, base_dir), _schedule(spark, base_dir))


def gmv_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.gmv_alerts(_events(spark, base_dir), _schedule(spark, base_dir))


def gmv_stages(spark: SparkSession, base_dir: str, stages: int = 5, shortest: int = 7) -> DataFrame:
    return season.gmv_stages(_events(spark, base_dir), _schedule(spark, base_dir), stages, shortest)


def gmv_alert_reasons(spark: SparkSession, base_dir: str, days: int = 7, threshold: float = 0.2, least_share: float = 0.2) -> DataFrame:
    """Channels, sites, departments and camp prices behind each significant rise or drop of a subject's weekly GMV."""
    paths = tables.catalogue(spark, base_dir)
    validate_catalogue(paths)
    links = _telling_paths(path_links(paths)).where("is_first")
    for kind, deepest in AttributionSpec().depth.items():
        links = links.where((F.col("lesson_type") != kind) | (F.col("lvl") <= deepest))
    rows, _ = _snapshot(spark, base_dir, None)
    prepared = prepare.prepare_enrolments(rows, tables.labels(spark, base_dir), keep=("camp_id", "buy_order_id", *catalogue_dims(links)))
    return season.gmv_alert_reasons(_events(spark, base_dir), _schedule(spark, base_dir), prepared, links, days, threshold, least_share)


def conversion_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.conversion_lag(_events(spark, base_dir), _schedule(spark, base_dir))


def order_reconciliation(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    rows, day = _snapshot(spark, base_dir, snapshot)
    return orders.order_reconciliation(rows, _events(spark, base_dir), day)


def order_stream_dedup(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    sink, ckpt = orders_stream.stream_paths(work or _work_dir(spark, "streams"), "order_dedup")
    schema = _events(spark, base_dir).schema
    return orders_stream.run_order_dedup(
        spark, tables.table_path(base_dir, "transfer_orders"), schema, sink, ckpt
    )


def order_stream_net_sales(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    sink, ckpt = orders_stream.stream_paths(work or _work_dir(spark, "streams"), "net_sales")
    schema = _events(spark, base_dir).schema
    return orders_stream.run_net_sales(
        spark, tables.table_path(base_dir, "transfer_orders"), schema,
        _schedule(spark, base_dir), sink, ckpt,
    )
