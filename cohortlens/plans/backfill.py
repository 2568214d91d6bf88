"""Writing attribution results, backfilling all snapshots, and the latest
enrolment state.

Results are written as one partition per snapshot (``ftime``, see
``sources.partitions``), so rerunning a snapshot replaces only its partition,
and a stopped run leaves the old one readable.  The complete partitions are a
reliable record of finished snapshots: the backfill skips them on a rerun.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators.report import export_strings
from cohortlens.operators.snapshots import latest_states, snapshot_states
from cohortlens.plans.attribution import AttributionRun, by_snapshot, run_of_snapshots
from cohortlens.sources.partitions import read_partitions, versions, write_partition, written
from cohortlens.sources.tables import SNAPSHOT
from cohortlens.spec import AttributionSpec
from cohortlens.stages import StageWriter, shared_dir

# Snapshots that one run of the backfill covers.
SNAPSHOTS_AT_ONCE = 4
# Runs of the backfill that share the cluster: one plans its next step while the other computes.
RUNS_AT_ONCE = 2


def write_read_back(spark: SparkSession, run: AttributionRun, path: str) -> DataFrame:
    """Write a run's export as its snapshot's partition and read it back."""
    write_partition(export_strings(run.report), path, SNAPSHOT, run.snapshot)
    return read_partitions(spark, path, SNAPSHOT, [run.snapshot])


def attribution_backfill(spark: SparkSession, source: DataFrame, labels: DataFrame, paths: DataFrame,
                         path: str, spec: AttributionSpec | None = None) -> DataFrame:
    """Run the weekly attribution for every snapshot not yet written.

    Up to ``SNAPSHOTS_AT_ONCE`` snapshots, oldest first, share one staged run,
    which writes a partition for each of them.  ``RUNS_AT_ONCE`` runs go on at
    the same time; a stop costs at most their snapshots.  Beside the exported text, each reason keeps its
    ``path_id`` and ``key``, which tell reasons with equal labels apart.
    """
    days = sorted(r[0] for r in source.select(SNAPSHOT).distinct().collect())
    done = written(spark, path, SNAPSHOT)
    left = [day for day in days if day not in done]

    def export(together: list[str]) -> tuple[StageWriter, DataFrame]:
        stages = StageWriter(spark)
        run = run_of_snapshots(spark, source.where(F.col(SNAPSHOT).isin(together)), labels, paths, spec, stages)
        return stages, stages.cut(export_strings(by_snapshot(run.report), keep=("path_id", "key")), "text")

    groups = [left[i:i + SNAPSHOTS_AT_ONCE] for i in range(0, len(left), SNAPSHOTS_AT_ONCE)]
    for i in range(0, len(groups), RUNS_AT_ONCE):
        at_once = groups[i:i + RUNS_AT_ONCE]
        with ThreadPoolExecutor(RUNS_AT_ONCE) as pool:
            exports = [pool.submit(inheritable_thread_target(spark)(export), together) for together in at_once]
        for together, export_of_run in zip(at_once, exports, strict=True):
            stages, text = export_of_run.result()
            for day in together:
                write_partition(text.where(F.col(SNAPSHOT) == day), path, SNAPSHOT, day)
            stages.drop()
    return read_partitions(spark, path, SNAPSHOT)


REASON_IDENTITY = ("school_subject", "lesson_type", "his_camps", "reason_type", "path_id", "key")


def snapshot_attribution_delta(reports: DataFrame, days: DataFrame) -> DataFrame:
    """Reasons that appeared in, or disappeared from, each snapshot's report
    compared with the previous snapshot's report.

    ``reports`` holds the reports of several snapshots.  A reason is identified
    by segment, window size, type, path and key; its level, dimensions and
    values are shown as in the report that has it.  ``days`` lists the
    snapshots, so that one without any reason still counts as the previous one.
    """
    order = Window.orderBy(SNAPSHOT)
    pairs = days.withColumn("prev_ftime", F.lag(SNAPSHOT).over(order)).where(F.col("prev_ftime").isNotNull())
    shown = [c for c in reports.columns if c == "search_level" or c.startswith(("dim_", "value_"))]
    labels = F.struct(*shown)
    now = reports.select(*REASON_IDENTITY, SNAPSHOT, F.col("metrics").alias("metrics_now"), labels.alias("shown_now"))
    before = reports.select(
        *REASON_IDENTITY, F.col(SNAPSHOT).alias("prev_ftime"), F.col("metrics").alias("metrics_before"), labels.alias("shown_before"))
    both = now.join(pairs, SNAPSHOT).join(before.join(pairs, "prev_ftime"), [*REASON_IDENTITY, SNAPSHOT, "prev_ftime"], "full")
    status = (
        F.when(F.col("shown_before").isNull(), F.lit("appeared"))
        .when(F.col("shown_now").isNull(), F.lit("disappeared"))
    )
    return (
        both.withColumn("status", status).where(F.col("status").isNotNull())
        .withColumn("shown", F.coalesce("shown_now", "shown_before"))
        .select(SNAPSHOT, "prev_ftime", "status", *REASON_IDENTITY, "shown.*", "metrics_now", "metrics_before")
    )


def enrolment_latest_state(spark: SparkSession, source: DataFrame, state_root: str | None = None) -> DataFrame:
    """Upsert the snapshots not merged yet into a state table keyed by enrolment, and return it.

    Each call with new snapshots writes one new version below ``state_root``:
    first the state, then the list of snapshots merged into it.  A version
    counts once its list is complete, so a call that was stopped is repeated
    from the version before it.  Without new snapshots nothing is written.
    """
    root = state_root or os.path.join(shared_dir(spark), "latest_state", uuid.uuid4().hex)
    states, merged_days = os.path.join(root, "states"), os.path.join(root, "merged")
    last = max(versions(spark, merged_days), default=None)
    at = lambda table, version: os.path.join(table, f"version={version}")
    days = source.select(SNAPSHOT).distinct()
    done = set() if last is None else {r[0] for r in spark.read.parquet(at(merged_days, last)).collect()}
    new = sorted({r[0] for r in days.collect()} - done)
    updates = snapshot_states(source.where(F.col(SNAPSHOT).isin(new)))
    if last is not None:
        before = spark.read.schema(updates.schema).parquet(at(states, last))
        if not new:
            return before
        updates = before.unionByName(updates)
    version = f"{int(last or 0) + 1:06d}"
    latest_states(updates).write.mode("overwrite").parquet(at(states, version))
    days.where(F.col(SNAPSHOT).isin([*done, *new])).write.mode("overwrite").parquet(at(merged_days, version))
    return spark.read.schema(updates.schema).parquet(at(states, version))
