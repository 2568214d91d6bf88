"""The weekly attribution job as a staged DataFrame plan.

One run covers one snapshot: every segment (subject, lesson type) with a path
catalogue and every history window at once, with segments and windows as
grouping keys instead of driver loops.  The plan is cut (written to the
shared folder and read back) after the cube of the newest cohort's keys, their
history, the evaluation and the reason selection, which keeps each optimizer
pass small and makes the written stages the recovery point if executors are
lost.

Only cohorts that some window or the newest cohort needs are cubed, and only
keys that the newest cohort has go on from there.  The report walks down the
paths in a few steps and counts only cells below selected ones, so most of the
cube is never built for it.  The full cube with parent shares, its history and
the evaluation of every split are made for the queries that ask for them.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import cube, evaluate, history, report, search
from cohortlens.operators.catalogue import ROOT_PATH_ID, catalogue_dims, path_links, validate_catalogue
from cohortlens.operators.prepare import prepare_enrolments
from cohortlens.sources.tables import COHORT, SEGMENT, SNAPSHOT
from cohortlens.spec import AttributionSpec
from cohortlens.stages import StageWriter

# Levels after which the search goes on only below selected cells.  The first two levels have few cells
# and little is left below the third, so a step for each level would cost more than it saves.
NARROWED_AFTER = (2, 3)


class AttributionRun:
    """Stages of the attribution of one snapshot.

    ``rows`` are the scanned rows of the snapshot (29 source columns),
    ``labels`` the display labels and ``paths`` the path catalogue.
    ``success`` names the column summed as successes: the conversion flag, or
    a money column for revenue per enrolled user.  ``keep`` names source columns
    that the prepared rows carry besides.
    """

    def __init__(self, spark: SparkSession, rows: DataFrame, labels: DataFrame, paths: DataFrame,
                 snapshot: str, spec: AttributionSpec | None = None, success: str = "is_transfer",
                 stages: StageWriter | None = None, prune_cohorts: bool = True, keep: tuple[str, ...] = ()):
        self.spark = spark
        self.rows = rows
        self.labels = labels
        self.paths = paths
        self.snapshot = snapshot
        self.spec = spec or AttributionSpec()
        self.success = success
        self.stages = stages or StageWriter(spark)
        self.prune_cohorts = prune_cohorts
        self.keep = keep

    # -- inputs -------------------------------------------------------------

    @cached_property
    def links(self) -> DataFrame:
        validate_catalogue(self.paths)
        return self.stages.cut(path_links(self.paths), "links")

    @cached_property
    def dims(self) -> list[str]:
        return catalogue_dims(self.paths)

    @cached_property
    def prepared(self) -> DataFrame:
        out = prepare_enrolments(self.rows, self.labels, keep=(*self.dims, self.success, *self.keep))
        if self.success != "is_transfer":
            out = out.withColumn(self.success, F.coalesce(F.col(self.success).cast("double"), F.lit(0.0)))
        kinds = self.links.select("lesson_type").distinct()
        return out.join(kinds, "lesson_type", "left_semi")

    @cached_property
    def numbering(self) -> DataFrame:
        return self.stages.cut(cube.cohort_numbering(self.prepared), "cohorts")

    @cached_property
    def steps(self) -> DataFrame:
        return history.history_steps(
            self.numbering, self.spec.max_windows, self.spec.history_mode, self.spec.history_start
        )

    @cached_property
    def membership(self) -> DataFrame:
        return history.window_membership(
            self.numbering, self.spec.max_windows, self.spec.history_mode, self.spec.history_start
        )

    # -- cube and history ---------------------------------------------------

    @cached_property
    def needed_rows(self) -> DataFrame:
        """Prepared rows of the newest cohorts and of those that some window holds."""
        days = self.steps.select(*SEGMENT, COHORT).unionByName(self.steps.select(*SEGMENT, F.col("current_dayno").alias(COHORT)))
        return self.prepared.join(days.distinct(), [*SEGMENT, COHORT], "left_semi")

    @cached_property
    def shares(self) -> DataFrame:
        """Cube cells with parent shares for the cohorts the run needs."""
        rows = self.needed_rows if self.prune_cohorts else self.prepared
        # the cube feeds both sides of the parent join, so it is written once
        cells = self.stages.cut(cube.cube_with_totals(rows, self.paths, self.success, self.dims, self.stages), "cells")
        self.stages.drop("fine")
        return cube.cell_shares(cells, self.links)

    @cached_property
    def hist(self) -> DataFrame:
        return history.history_rollup(self.shares, self.membership)

    @cached_property
    def fine(self) -> DataFrame:
        return cube.finest_cells(self.needed_rows, self.dims, self.success)

    @cached_property
    def side_by_side(self) -> DataFrame:
        """Every key of the needed cohorts with its counts in each of them."""
        return history.side_by_side(history.placed(cube.keyed_cells(self.fine, self.paths), self.steps), self.spec.max_windows)

    @cached_property
    def newest(self) -> DataFrame:
        """The newest cohort's keys with their counts in each cohort."""
        # a key's cohorts are summed side by side, so cells are gathered across cohorts
        fine = cube.gathered_cells(self.stages.cut(self.fine, "fine"), self.paths, within=SEGMENT)
        keyed = history.placed(cube.keyed_cells(fine, self.paths, with_root=True), self.steps)
        newest = self.stages.cut(history.newest_cells(keyed, self.spec.max_windows), "newest")
        self.stages.drop("fine")
        return newest

    @cached_property
    def current(self) -> DataFrame:
        """Newest-cohort cells beside their history, one row for each window."""
        return self.stages.cut(history.newest_with_history(self.newest, self.links, self.spec.max_windows), "current")

    @cached_property
    def members(self) -> DataFrame:
        """The rows of the needed cohorts as members of their cohort's root cell."""
        counts = {"path_id": F.lit(ROOT_PATH_ID).cast("long"), "n": F.lit(1), "t": F.col(self.success)}
        rows = self.prepared.select(*SEGMENT, COHORT, *self.dims, *[c.alias(name) for name, c in counts.items()])
        return history.placed(rows, self.steps)

    @cached_property
    def first_members(self) -> DataFrame:
        """``members`` merged by the few dims that the first step of the search uses."""
        first = self.links.where(F.col("lvl") <= NARROWED_AFTER[0]).collect()
        return self.stages.cut(cube.merged(self.members, self.dims, first), "members")

    @cached_property
    def roots(self) -> DataFrame:
        """The newest cohort's root cells with their counts in each cohort."""
        whole = self.first_members.withColumns({"lvl": F.lit(0), "key": cube.empty_key()})
        return self.stages.cut(history.newest_cells(whole, self.spec.max_windows), "roots")

    @cached_property
    def headline(self) -> DataFrame:
        head = history.headline(history.newest_with_history(self.roots, self.links, self.spec.max_windows))
        return self.stages.cut(head, "headline")

    # -- evaluation and search ---------------------------------------------

    def fallback(self, root_fallback: str | None = None, current: DataFrame | None = None) -> DataFrame:
        return evaluate.support_fallback(
            self.current if current is None else current, self.spec.min_support, root_fallback or self.spec.root_fallback)

    @cached_property
    def evaluated(self) -> DataFrame:
        return self.stages.cut(evaluate.evaluate_splits(self.fallback()), "evaluated")

    @cached_property
    def selected(self) -> DataFrame:
        return self.stages.cut(search.select_reasons(self.evaluated, self.headline, self.spec), "selected")

    def search(self, links: DataFrame, segments: DataFrame | None = None) -> DataFrame:
        """Reasons on the paths of ``links``, of the given segments or of all.

        Each step splits only the cells selected by the step above, level by
        level down to its last one, until a step selects nothing there.
        """
        paths = search.searched_paths(links, self.spec).collect()  # configuration
        deepest = max((p["lvl"] for p in paths), default=0)
        within = lambda rows: rows if segments is None else rows.join(segments, list(SEGMENT), "left_semi")
        members = within(self.members)
        above, found, entered = self.roots, [], 0
        for level in [*[n for n in NARROWED_AFTER if n < deepest], deepest]:
            step = [p for p in paths if entered < p["lvl"] <= level]
            groups = cube.merged(members, self.dims, step) if entered else within(self.first_members)
            below = cube.cells_below(groups, step)
            cells = self.stages.cut(history.newest_cells(below, self.spec.max_windows), f"cells_{level}")
            current = history.newest_with_history(cells, links, self.spec.max_windows, above)
            evaluated = evaluate.evaluate_splits(self.fallback(current=current))
            found.append(self.stages.cut(search.select_reasons(evaluated, self.headline, self.spec), f"selected_{level}"))
            if level == deepest:
                break
            chosen = search.chosen_below(found[-1], entered + 1, level).select(*SEGMENT, "path_id", "key").distinct()
            inside = cube.cells_below(members, step, level).join(chosen, [*SEGMENT, "path_id", "key"], "left_semi").drop("lvl", "key")
            members, above, entered = self.stages.cut(inside, f"members_{level}"), cells, level
            if members.isEmpty():
                break
        return search.drilldown(reduce(DataFrame.unionByName, found), links, self.spec)

    @cached_property
    def reasons(self) -> DataFrame:
        return self.stages.cut(self.search(self.links), "reasons")

    @cached_property
    def report(self) -> DataFrame:
        labelled = report.label_reasons(self.reasons, self.links, self.labels)
        return report.report_columns(report.explode_levels(labelled), self.snapshot)


def run_of_snapshots(spark: SparkSession, rows: DataFrame, labels: DataFrame, paths: DataFrame,
                     spec: AttributionSpec | None = None, stages: StageWriter | None = None) -> AttributionRun:
    """One run for all snapshots of ``rows``: a segment of one snapshot is a segment of its own.

    ``by_snapshot`` tells the results apart.
    """
    subject = F.struct(SNAPSHOT, "school_subject")
    return AttributionRun(spark, rows.withColumn("school_subject", subject), labels, paths, "", spec, stages=stages)


def by_snapshot(found: DataFrame) -> DataFrame:
    """Results of ``run_of_snapshots`` with their snapshot and subject."""
    return found.withColumns({SNAPSHOT: F.col(f"school_subject.{SNAPSHOT}"), "school_subject": F.col("school_subject.school_subject")})
