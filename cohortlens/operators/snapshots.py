"""Operators across weekly snapshots of the enrolment table.

An enrolment is a ``buy_order_id``; a snapshot lists every enrolment whose
camp has started by its date, with the conversion state as of that date.
The snapshot calendar (distinct ``ftime`` values) is tiny and bounded by
time, so window functions over it run without partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.sources.tables import COHORT, SOURCE_COLUMNS
from cohortlens.stages import spread


def _converted() -> F.Column:
    return F.max(F.when(F.col("is_transfer") == 1, F.lit(1)).otherwise(F.lit(0)))


def snapshot_calendar(all_rows: DataFrame) -> DataFrame:
    """Distinct snapshot days with their order and the previous snapshot."""
    days = all_rows.select("ftime").distinct()
    w = Window.orderBy("ftime")
    return days.withColumn("snap_ord", F.row_number().over(w)).withColumn(
        "prev_ftime", F.lag("ftime").over(w)
    )


def duplicate_rows_report(all_rows: DataFrame) -> DataFrame:
    """Per snapshot: rows, distinct enrolments, repeated rows and exact repeats.

    Rows of one enrolment are compared by a 64-bit hash of all columns, so only
    that hash is shuffled.  The hash skips nulls; the flags tell where they are.
    """
    digest = F.xxhash64(*SOURCE_COLUMNS, *[F.isnull(c) for c in SOURCE_COLUMNS])
    return (
        spread(all_rows.select("ftime", "buy_order_id", digest.alias("digest")), "ftime", "buy_order_id")
        .groupBy("ftime", "buy_order_id", "digest").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("ftime", "buy_order_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("variants"))
        .groupBy("ftime").agg(
            F.sum("n").alias("rows"),
            F.count("buy_order_id").alias("enrolments"),
            F.sum(F.col("n") - F.col("variants")).alias("exact_repeats"),
        )
        .select("ftime", "rows", "enrolments", (F.col("rows") - F.col("enrolments")).alias("repeated_rows"), "exact_repeats")
    )


def late_enrolments(all_rows: DataFrame) -> DataFrame:
    """Enrolments first seen after the first snapshot taken once their camp
    had started, with the number of snapshots they were missing from."""
    cal = snapshot_calendar(all_rows).select("ftime", "snap_ord")
    enrol = all_rows.groupBy("buy_order_id").agg(
        F.min("ftime").alias("first_seen"), F.min("camp_id").alias("camp_id"), F.min(COHORT).alias(COHORT)
    )
    # First snapshot on or after each start day: order start days before
    # snapshot days of the same date and take the next snapshot at or after.
    starts = enrol.select(F.col(COHORT).alias("day")).distinct().withColumn("is_snap", F.lit(0))
    snaps = cal.select(F.col("ftime").alias("day")).withColumn("is_snap", F.lit(1))
    after = Window.orderBy("day", "is_snap").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    expected = (
        starts.unionByName(snaps)
        .withColumn("expected_first", F.min(F.when(F.col("is_snap") == 1, F.col("day"))).over(after))
        .where(F.col("is_snap") == 0)
        .select(F.col("day").alias(COHORT), "expected_first")
    )
    out = enrol.join(expected, COHORT).where(
        F.col("first_seen") > F.col("expected_first")
    )
    out = out.join(
        cal.select(F.col("ftime").alias("first_seen"), F.col("snap_ord").alias("_o1")), "first_seen"
    ).join(cal.select(F.col("ftime").alias("expected_first"), F.col("snap_ord").alias("_o0")), "expected_first")
    return out.select(
        "buy_order_id", "camp_id", COHORT, "expected_first", "first_seen",
        (F.col("_o1") - F.col("_o0")).cast("int").alias("snapshots_late"),
    )


def converted_enrolments(all_rows: DataFrame) -> DataFrame:
    """Enrolments with any converted row in a snapshot, with their member and camp."""
    return all_rows.where(F.col("is_transfer") == 1).groupBy("ftime", "buy_order_id").agg(
        F.min("member_id").alias("member_id"), F.min("camp_id").alias("camp_id")
    )


def snapshot_changes(all_rows: DataFrame) -> DataFrame:
    """Enrolments converted in a snapshot and not in the snapshot before it."""
    state = converted_enrolments(all_rows)
    prev = snapshot_calendar(all_rows).where(F.col("prev_ftime").isNotNull()).select("ftime", "prev_ftime")
    now = state.join(prev, "ftime")
    before = state.select(F.col("ftime").alias("prev_ftime"), "buy_order_id")
    return now.join(before, ["prev_ftime", "buy_order_id"], "left_anti").select(
        "ftime", "prev_ftime", "buy_order_id", "member_id", "camp_id"
    )


STATE_COLUMNS = (
    "buy_order_id", "member_id", "camp_id", "school_subject", "lesson_type", COHORT,
    "first_ftime", "last_ftime", "is_transfer", "transfer_money",
)


def snapshot_states(rows: DataFrame) -> DataFrame:
    """One row per snapshot and enrolment, repeated rows collapsed."""
    return rows.groupBy("ftime", "buy_order_id").agg(
        F.min("member_id").alias("member_id"),
        F.min("camp_id").alias("camp_id"),
        F.min("school_subject").alias("school_subject"),
        F.min("lesson_type").alias("lesson_type"),
        F.min(COHORT).alias(COHORT),
        _converted().cast("int").alias("is_transfer"),
        F.max("transfer_money").alias("transfer_money"),
    ).withColumns({"first_ftime": F.col("ftime"), "last_ftime": F.col("ftime")}).select(*STATE_COLUMNS)


def latest_states(states: DataFrame) -> DataFrame:
    """One row per enrolment: the earliest first_ftime and the values of the
    latest snapshot.  Snapshots may come in any order and repeatedly."""
    latest = F.struct(*[F.col(c) for c in ("last_ftime", "is_transfer", "transfer_money",
                                           "member_id", "camp_id", "school_subject",
                                           "lesson_type", COHORT)])
    merged = states.groupBy("buy_order_id").agg(
        F.min("first_ftime").alias("first_ftime"), F.max(latest).alias("_l")
    )
    return merged.select(
        "buy_order_id",
        F.col("_l.member_id").alias("member_id"),
        F.col("_l.camp_id").alias("camp_id"),
        F.col("_l.school_subject").alias("school_subject"),
        F.col("_l.lesson_type").alias("lesson_type"),
        F.col(f"_l.{COHORT}").alias(COHORT),
        "first_ftime",
        F.col("_l.last_ftime").alias("last_ftime"),
        F.col("_l.is_transfer").alias("is_transfer"),
        F.col("_l.transfer_money").alias("transfer_money"),
    )


# Reference SQL (DuckDB) across all snapshots.
DUPLICATE_ROWS_REPORT_SQL = """
WITH d AS (SELECT ftime, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM camp_enrolments) GROUP BY ftime)
SELECT e.ftime, count(*) AS rows, count(DISTINCT e.buy_order_id) AS enrolments,
       count(*) - count(DISTINCT e.buy_order_id) AS repeated_rows,
       count(*) - any_value(d.distinct_rows) AS exact_repeats
FROM camp_enrolments e JOIN d USING (ftime) GROUP BY e.ftime
"""

LATE_ENROLMENTS_SQL = """
WITH snaps AS (SELECT DISTINCT ftime FROM camp_enrolments),
enr AS (SELECT buy_order_id, min(ftime) AS first_seen, min(camp_id) AS camp_id, min(start_dayno) AS start_dayno
        FROM camp_enrolments GROUP BY buy_order_id),
x AS (SELECT enr.*, (SELECT min(ftime) FROM snaps WHERE snaps.ftime >= enr.start_dayno) AS expected_first FROM enr)
SELECT buy_order_id, camp_id, start_dayno, expected_first, first_seen,
       CAST((SELECT count(*) FROM snaps WHERE snaps.ftime >= x.expected_first AND snaps.ftime < x.first_seen)
            AS INTEGER) AS snapshots_late
FROM x WHERE first_seen > expected_first
"""

SNAPSHOT_CHANGES_SQL = """
WITH s AS (SELECT ftime, buy_order_id, max(CASE WHEN is_transfer = 1 THEN 1 ELSE 0 END) AS conv,
                  min(member_id) AS member_id, min(camp_id) AS camp_id
           FROM camp_enrolments GROUP BY ftime, buy_order_id),
cal AS (SELECT ftime, lag(ftime) OVER (ORDER BY ftime) AS prev_ftime FROM (SELECT DISTINCT ftime FROM camp_enrolments))
SELECT s.ftime, cal.prev_ftime, s.buy_order_id, s.member_id, s.camp_id
FROM s JOIN cal USING (ftime)
WHERE cal.prev_ftime IS NOT NULL AND s.conv = 1
  AND NOT EXISTS (SELECT 1 FROM s p WHERE p.ftime = cal.prev_ftime AND p.buy_order_id = s.buy_order_id AND p.conv = 1)
"""

ENROLMENT_LATEST_STATE_SQL = """
WITH per AS (
  SELECT buy_order_id, ftime, min(member_id) AS member_id, min(camp_id) AS camp_id,
         min(school_subject) AS school_subject, min(lesson_type) AS lesson_type, min(start_dayno) AS start_dayno,
         max(CASE WHEN is_transfer = 1 THEN 1 ELSE 0 END) AS is_transfer, max(transfer_money) AS transfer_money
  FROM camp_enrolments GROUP BY buy_order_id, ftime),
ranked AS (SELECT *, min(ftime) OVER (PARTITION BY buy_order_id) AS first_ftime,
                  row_number() OVER (PARTITION BY buy_order_id ORDER BY ftime DESC) AS rn FROM per)
SELECT buy_order_id, member_id, camp_id, school_subject, lesson_type, start_dayno, first_ftime,
       ftime AS last_ftime, CAST(is_transfer AS INTEGER) AS is_transfer, transfer_money
FROM ranked WHERE rn = 1
"""
