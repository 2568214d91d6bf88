"""Cohort, teacher, camp and label analytics over one snapshot.

Every operator takes scanned snapshot rows (the 29 source columns) and is a
grouped aggregation; joins with small lookup tables carry no hints, the planner
broadcasts them by their real size.  A null conversion flag counts as 0 throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.metrics import attended_lessons, completed_lessons, readable_detail, safe_div
from cohortlens.operators.prepare import SENTINEL, SENTINEL_REPLACEMENT, lesson_weeks
from cohortlens.sources.tables import COHORT, SEGMENT

COHORT_KEY = (*SEGMENT, COHORT)

# Above this estimate a distinct-member count is reported as the HLL estimate;
# at or below it the exact count is computed (such groups are small).
EXACT_DISTINCT_BELOW = 200


def _transfers() -> F.Column:
    return F.sum(F.coalesce(F.col("is_transfer"), F.lit(0))).cast("long")


def _flag(c: str) -> F.Column:
    return F.sum(F.when(F.col(c) == 1, F.lit(1)).otherwise(F.lit(0))).cast("long")


def _rate() -> F.Column:
    return (F.col("transfers") / F.col("users")).cast("double")


def cohort_totals(rows: DataFrame) -> DataFrame:
    """Users (rows, repeats counted), conversions and rate per cohort."""
    return (
        rows.groupBy(*COHORT_KEY)
        .agg(F.count(F.lit(1)).alias("users"), _transfers().alias("transfers"))
        .withColumn("rate", _rate())
    )


def cohort_revenue(rows: DataFrame) -> DataFrame:
    """Full-price revenue per cohort as stored, total and per enrolled row."""
    return (
        rows.groupBy(*COHORT_KEY)
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.coalesce(F.sum("transfer_money"), F.lit(0.0)).alias("revenue"),
        )
        .withColumn("revenue_per_user", (F.col("revenue") / F.col("users")).cast("double"))
    )


def completion_counts(rows: DataFrame) -> DataFrame:
    """Sign-ups, conversions, completed camps and unreadable learning details."""
    detail = F.col("learning_detail")
    return rows.groupBy(*COHORT_KEY).agg(
        F.count(F.lit(1)).alias("users"),
        _transfers().alias("transfers"),
        F.sum(completed_lessons(detail).cast("int")).cast("long").alias("completed"),
        F.sum((~readable_detail(detail)).cast("int")).cast("long").alias("unreadable"),
    )


def lesson_dropoff(rows: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per cohort and lesson: members whose camp has that lesson, those who
    reached it, and how many of these converted.

    The number of lessons is the camp's own; rows with an unreadable learning
    detail or an unknown camp are left out.  A lesson nobody reached has its
    row, with a null rate.
    """
    seen = (
        rows.select(*COHORT_KEY, "camp_id", "is_transfer", attended_lessons(F.col("learning_detail")).alias("attended"))
        .where(F.col("attended").isNotNull())
        .groupBy(*COHORT_KEY, "camp_id", "attended")
        .agg(F.count(F.lit(1)).alias("n"), _flag("is_transfer").alias("t"))
    )
    lessons = F.explode(F.sequence(F.lit(1), F.col("lessons"))).alias("lesson")
    reached = F.col("attended") >= F.col("lesson")
    return (
        seen.join(schedule.select("camp_id", "lessons").where("lessons >= 1"), "camp_id")
        .select(*COHORT_KEY, "attended", "n", "t", lessons)
        .groupBy(*COHORT_KEY, "lesson")
        .agg(
            F.sum("n").alias("enrolled"),
            F.sum(F.when(reached, F.col("n")).otherwise(0)).alias("reached"),
            F.sum(F.when(reached, F.col("t")).otherwise(0)).alias("transfers"),
        )
        .withColumn("rate", safe_div(F.col("transfers"), F.col("reached")).cast("double"))
    )


def cohort_rate_series(all_rows: DataFrame) -> DataFrame:
    """Conversion rate of every cohort in every snapshot, with its age in
    whole weeks (rounded down) at the snapshot."""
    days = F.datediff(F.to_date(F.col("ftime"), "yyyyMMdd"), F.to_date(F.col(COHORT), "yyyyMMdd"))
    return (
        all_rows.groupBy("ftime", *COHORT_KEY)
        .agg(F.count(F.lit(1)).alias("users"), _transfers().alias("transfers"))
        .withColumn("rate", _rate())
        .withColumn("weeks_since_start", F.floor(days / 7).cast("int"))
        .select("ftime", *COHORT_KEY, "weeks_since_start", "users", "transfers", "rate")
    )


def weeks_level_totals(rows: DataFrame) -> DataFrame:
    """Users and conversions by derived course length and normalised level."""
    return lesson_weeks(rows).groupBy(*COHORT_KEY, "lesson_level", "lesson_weeks").agg(
        F.count(F.lit(1)).alias("users"), _transfers().alias("transfers")
    )


def channel_mix_shift(rows: DataFrame, membership: DataFrame, window: int = 4) -> DataFrame:
    """First-level channel shares and rates: newest cohort against the
    ``window`` cohorts before it.

    ``membership`` is the window table of ``window_membership``; segments
    without a window of that size give no rows.
    """
    hist = membership.where(F.col("n_hist") == F.lit(window))
    periods = hist.select(*SEGMENT, COHORT, F.lit("hist").alias("period")).unionByName(
        hist.select(*SEGMENT, F.col("current_dayno").alias(COHORT), F.lit("cur").alias("period")).distinct()
    )
    tagged = rows.join(periods, list(COHORT_KEY))
    conv = F.coalesce(F.col("is_transfer"), F.lit(0))
    is_cur = F.col("period") == "cur"
    per_value = tagged.groupBy(*SEGMENT, "channel_level_1").agg(
        F.sum(is_cur.cast("int")).alias("cur_rows"),
        F.sum(F.when(is_cur, conv).otherwise(0)).alias("cur_conv"),
        F.sum((~is_cur).cast("int")).alias("hist_rows"),
        F.sum(F.when(~is_cur, conv).otherwise(0)).alias("hist_conv"),
    )
    totals = per_value.groupBy(*SEGMENT).agg(
        F.sum("cur_rows").alias("cur_total"), F.sum("hist_rows").alias("hist_total")
    )
    out = per_value.where(F.col("channel_level_1").isNotNull()).join(totals, list(SEGMENT))
    return out.select(
        *SEGMENT,
        "channel_level_1",
        safe_div(F.col("cur_rows"), F.col("cur_total")).cast("double").alias("cur_share"),
        safe_div(F.col("hist_rows"), F.col("hist_total")).cast("double").alias("hist_share"),
        safe_div(F.col("cur_conv"), F.col("cur_rows")).cast("double").alias("cur_rate"),
        safe_div(F.col("hist_conv"), F.col("hist_rows")).cast("double").alias("hist_rate"),
    )


def depart_rollup(rows: DataFrame) -> DataFrame:
    """Newest-cohort conversion per department and per department group."""
    newest = rows.groupBy(*SEGMENT).agg(F.max(COHORT).alias(COHORT))
    cur = rows.join(newest, list(COHORT_KEY), "left_semi")
    for c in ("father_depart_id", "depart_id"):
        cur = cur.withColumn(
            c, F.when(F.col(c) == F.lit(SENTINEL), F.lit(SENTINEL_REPLACEMENT)).otherwise(F.col(c))
        )
    cur = cur.withColumn("_conv", F.coalesce(F.col("is_transfer"), F.lit(0)))
    grouped = cur.groupingSets(
        [[*SEGMENT, "father_depart_id", "depart_id"], [*SEGMENT, "father_depart_id"]],
        *SEGMENT, "father_depart_id", "depart_id",
    ).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("_conv").cast("long").alias("transfers"),
        F.grouping("depart_id").alias("_g"),
    )
    return grouped.select(
        *SEGMENT,
        "father_depart_id",
        "depart_id",
        (F.col("_g") == 1).alias("is_group_total"),
        "users",
        "transfers",
        _rate().alias("rate"),
    )


def camp_funnel(rows: DataFrame) -> DataFrame:
    """Per camp: enrolments, friend adds, group joins, completions, conversions."""
    return rows.groupBy("camp_id").agg(
        F.count(F.lit(1)).alias("users"),
        _flag("add_friend").alias("friends"),
        _flag("add_group").alias("groups"),
        F.sum(completed_lessons(F.col("learning_detail")).cast("int")).cast("long").alias("completed"),
        _flag("is_transfer").alias("transfers"),
    )


def teacher_conversion(rows: DataFrame, roster: DataFrame) -> DataFrame:
    """Users, conversions and rate per teacher and cohort, with the roster name."""
    per = rows.where(F.col("teacher_id").isNotNull()).groupBy("teacher_id", *COHORT_KEY).agg(
        F.count(F.lit(1)).alias("users"), _transfers().alias("transfers")
    )
    names = roster.select("teacher_id", "teacher_name")
    return per.join(names, "teacher_id", "left").select(
        "teacher_id", *COHORT_KEY, "teacher_name", "users", "transfers", _rate().alias("rate")
    )


ROSTER_FIELDS = ("person_id", "teacher_name", "teacher_location", "teacher_priority",
                 "father_depart_id", "depart_id")


def roster_drift(rows: DataFrame, roster: DataFrame) -> DataFrame:
    """Per teacher: rows, rows whose teacher is missing from the roster, and
    rows whose copied teacher fields differ from the roster (nulls equal).

    Rows are first collapsed to distinct field combinations, so a teacher with
    many enrolments costs one row per variant in the join.
    """
    variants = rows.where(F.col("teacher_id").isNotNull()).groupBy("teacher_id", *ROSTER_FIELDS).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    ref = roster.select("teacher_id", *[F.col(c).alias(f"_r_{c}") for c in ROSTER_FIELDS]).withColumn(
        "_found", F.lit(True)
    )
    joined = variants.join(ref, "teacher_id", "left")
    differs = None
    for c in ROSTER_FIELDS:
        d = ~F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        differs = d if differs is None else differs | d
    found = F.col("_found").isNotNull()
    return joined.groupBy("teacher_id").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum(F.when(~found, F.col("_rows")).otherwise(0)).cast("long").alias("missing"),
        F.sum(F.when(found & differs, F.col("_rows")).otherwise(0)).cast("long").alias("mismatched"),
    )


LABELLED_DOMAINS = ("channel_level_1", "channel_level_2", "teacher_location")


def label_coverage(rows: DataFrame, labels: DataFrame, domains=LABELLED_DOMAINS) -> DataFrame:
    """Codes used in the snapshot per labelled domain, with row counts and
    whether an exactly equal label code exists."""
    pairs = rows.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("domain"), F.col(d).alias("code")) for d in domains])
        ).alias("p")
    ).select("p.domain", "p.code")
    counts = pairs.where(F.col("code").isNotNull()).groupBy("domain", "code").agg(
        F.count(F.lit(1)).alias("rows")
    )
    known = labels.select("domain", "code").distinct().withColumn("has_label", F.lit(True))
    return counts.join(known, ["domain", "code"], "left").select(
        "domain", "code", "rows", F.coalesce(F.col("has_label"), F.lit(False)).alias("has_label")
    )


def member_repeat_enrolment(rows: DataFrame) -> DataFrame:
    """Members in at least two camps, with converted camps and subjects."""
    per_camp = rows.groupBy("member_id", "camp_id", "school_subject").agg(
        F.max(F.when(F.col("is_transfer") == 1, F.lit(1)).otherwise(F.lit(0))).alias("_conv")
    )
    per_member = per_camp.groupBy("member_id").agg(
        F.countDistinct("camp_id").alias("camps"),
        F.countDistinct(F.when(F.col("_conv") == 1, F.col("camp_id"))).alias("converted_camps"),
        F.countDistinct("school_subject").alias("subjects"),
    )
    return per_member.where(F.col("camps") >= 2)


def approx_distinct_members(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct members per cohort: a HyperLogLog estimate, replaced by the
    exact count for groups whose estimate is small."""
    est = rows.groupBy(*COHORT_KEY).agg(F.approx_count_distinct("member_id", rsd).alias("estimate"))
    small = est.where(F.col("estimate") <= F.lit(EXACT_DISTINCT_BELOW)).select(*COHORT_KEY)
    exact = (
        rows.join(small, list(COHORT_KEY), "left_semi")
        .groupBy(*COHORT_KEY, "member_id")
        .agg(F.lit(1).alias("_one"))
        .groupBy(*COHORT_KEY)
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return est.join(exact, list(COHORT_KEY), "left").select(
        *COHORT_KEY, F.coalesce(F.col("exact"), F.col("estimate")).cast("long").alias("members")
    )


def approx_money_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the full-course amount among
    converted rows per segment (rank error about 1/accuracy of the set)."""
    conv = rows.where((F.col("is_transfer") == 1) & F.col("transfer_money").isNotNull())
    return conv.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("converted"),
        F.percentile_approx("transfer_money", 0.5, accuracy).alias("p50"),
        F.percentile_approx("transfer_money", 0.9, accuracy).alias("p90"),
    )


# Reference SQL (DuckDB) over the newest snapshot.
_NEWEST = "(SELECT * FROM camp_enrolments WHERE ftime = (SELECT max(ftime) FROM camp_enrolments))"
_DETAIL = "(CASE WHEN json_valid(learning_detail) THEN learning_detail END)"
_COMPLETED = f"""(coalesce(TRY_CAST(json_extract_string({_DETAIL}, '$.lessons') AS BIGINT) > 0
  AND TRY_CAST(json_extract_string({_DETAIL}, '$.attended') AS BIGINT)
      >= TRY_CAST(json_extract_string({_DETAIL}, '$.lessons') AS BIGINT), false))"""
_READABLE = f"""(coalesce(json_type({_DETAIL}) = 'OBJECT'
  AND json_type({_DETAIL}, '$.attended') IN ('UBIGINT', 'BIGINT')
  AND json_type({_DETAIL}, '$.lessons') IN ('UBIGINT', 'BIGINT'), false))"""

COHORT_TOTALS_SQL = f"""
SELECT school_subject, lesson_type, start_dayno, count(*) AS users,
       sum(coalesce(is_transfer, 0)) AS transfers,
       CAST(sum(coalesce(is_transfer, 0)) AS DOUBLE) / count(*) AS rate
FROM {_NEWEST} GROUP BY ALL
"""

COHORT_REVENUE_SQL = f"""
SELECT school_subject, lesson_type, start_dayno, count(*) AS users,
       coalesce(sum(transfer_money), 0.0) AS revenue,
       coalesce(sum(transfer_money), 0.0) / count(*) AS revenue_per_user
FROM {_NEWEST} GROUP BY ALL
"""

COMPLETION_COUNTS_SQL = f"""
SELECT school_subject, lesson_type, start_dayno, count(*) AS users,
       sum(coalesce(is_transfer, 0)) AS transfers,
       sum(CASE WHEN {_READABLE} AND {_COMPLETED} THEN 1 ELSE 0 END) AS completed,
       sum(CASE WHEN {_READABLE} THEN 0 ELSE 1 END) AS unreadable
FROM {_NEWEST} GROUP BY ALL
"""

LESSON_DROPOFF_SQL = f"""
WITH r AS (
  SELECT e.school_subject, e.lesson_type, e.start_dayno, s.lessons, coalesce(e.is_transfer = 1, false) AS won,
         CAST(json_extract(learning_detail, '$.attended') AS BIGINT) AS attended
  FROM (SELECT * FROM {_NEWEST} WHERE {_READABLE}) e JOIN camp_schedule s USING (camp_id))
SELECT school_subject, lesson_type, start_dayno, lesson, count(*) AS enrolled,
       count(*) FILTER (attended >= lesson) AS reached, count(*) FILTER (attended >= lesson AND won) AS transfers,
       CAST(transfers AS DOUBLE) / nullif(reached, 0) AS rate
FROM r, LATERAL (SELECT unnest(range(1, CAST(lessons AS BIGINT) + 1)) AS lesson) GROUP BY ALL
"""

COHORT_RATE_SERIES_SQL = """
SELECT ftime, school_subject, lesson_type, start_dayno,
       CAST(floor(date_diff('day', strptime(start_dayno, '%Y%m%d'), strptime(ftime, '%Y%m%d')) / 7) AS INTEGER)
         AS weeks_since_start,
       count(*) AS users, sum(coalesce(is_transfer, 0)) AS transfers,
       CAST(sum(coalesce(is_transfer, 0)) AS DOUBLE) / count(*) AS rate
FROM camp_enrolments GROUP BY ALL
"""

WEEKS_LEVEL_TOTALS_SQL = f"""
SELECT school_subject, lesson_type, start_dayno,
       CASE lesson_level WHEN 's110' THEN 's1' WHEN 's210' THEN 's2' ELSE lesson_level END AS lesson_level,
       CASE WHEN lesson_level IN ('s110', 's210') THEN 2 WHEN lesson_type = 'train' THEN 1 ELSE 3 END AS lesson_weeks,
       count(*) AS users, sum(coalesce(is_transfer, 0)) AS transfers
FROM {_NEWEST} GROUP BY ALL
"""

DEPART_ROLLUP_SQL = rf"""
WITH cur AS (
  SELECT school_subject, lesson_type,
         CASE WHEN father_depart_id = '\N' THEN '-1' ELSE father_depart_id END AS father_depart_id,
         CASE WHEN depart_id = '\N' THEN '-1' ELSE depart_id END AS depart_id,
         coalesce(is_transfer, 0) AS conv
  FROM {_NEWEST} e
  WHERE start_dayno = (SELECT max(start_dayno) FROM {_NEWEST} x
                        WHERE x.school_subject = e.school_subject AND x.lesson_type = e.lesson_type))
SELECT school_subject, lesson_type, father_depart_id, depart_id, false AS is_group_total,
       count(*) AS users, sum(conv) AS transfers, CAST(sum(conv) AS DOUBLE) / count(*) AS rate
FROM cur GROUP BY school_subject, lesson_type, father_depart_id, depart_id
UNION ALL
SELECT school_subject, lesson_type, father_depart_id, NULL, true,
       count(*), sum(conv), CAST(sum(conv) AS DOUBLE) / count(*)
FROM cur GROUP BY school_subject, lesson_type, father_depart_id
"""

CAMP_FUNNEL_SQL = f"""
SELECT camp_id, count(*) AS users,
       sum(CASE WHEN add_friend = 1 THEN 1 ELSE 0 END) AS friends,
       sum(CASE WHEN add_group = 1 THEN 1 ELSE 0 END) AS groups,
       sum(CASE WHEN {_READABLE} AND {_COMPLETED} THEN 1 ELSE 0 END) AS completed,
       sum(CASE WHEN is_transfer = 1 THEN 1 ELSE 0 END) AS transfers
FROM {_NEWEST} GROUP BY ALL
"""

TEACHER_CONVERSION_SQL = f"""
SELECT e.teacher_id, e.school_subject, e.lesson_type, e.start_dayno, any_value(r.teacher_name) AS teacher_name,
       count(*) AS users, sum(coalesce(e.is_transfer, 0)) AS transfers,
       CAST(sum(coalesce(e.is_transfer, 0)) AS DOUBLE) / count(*) AS rate
FROM {_NEWEST} e LEFT JOIN teacher_roster r ON r.teacher_id = e.teacher_id
WHERE e.teacher_id IS NOT NULL GROUP BY e.teacher_id, e.school_subject, e.lesson_type, e.start_dayno
"""

ROSTER_DRIFT_SQL = f"""
SELECT e.teacher_id, count(*) AS rows,
       sum(CASE WHEN r.teacher_id IS NULL THEN 1 ELSE 0 END) AS missing,
       sum(CASE WHEN r.teacher_id IS NOT NULL AND (
             e.person_id IS DISTINCT FROM r.person_id OR e.teacher_name IS DISTINCT FROM r.teacher_name
             OR e.teacher_location IS DISTINCT FROM r.teacher_location
             OR e.teacher_priority IS DISTINCT FROM r.teacher_priority
             OR e.father_depart_id IS DISTINCT FROM r.father_depart_id
             OR e.depart_id IS DISTINCT FROM r.depart_id) THEN 1 ELSE 0 END) AS mismatched
FROM {_NEWEST} e LEFT JOIN teacher_roster r ON r.teacher_id = e.teacher_id
WHERE e.teacher_id IS NOT NULL GROUP BY e.teacher_id
"""

LABEL_COVERAGE_SQL = f"""
WITH used AS (
  SELECT 'channel_level_1' AS domain, channel_level_1 AS code FROM {_NEWEST}
  UNION ALL SELECT 'channel_level_2', channel_level_2 FROM {_NEWEST}
  UNION ALL SELECT 'teacher_location', teacher_location FROM {_NEWEST})
SELECT u.domain, u.code, count(*) AS rows,
       EXISTS (SELECT 1 FROM dim_labels l WHERE l.domain = u.domain AND l.code = u.code) AS has_label
FROM used u WHERE u.code IS NOT NULL GROUP BY u.domain, u.code
"""

MEMBER_REPEAT_ENROLMENT_SQL = f"""
SELECT member_id, count(DISTINCT camp_id) AS camps,
       count(DISTINCT CASE WHEN is_transfer = 1 THEN camp_id END) AS converted_camps,
       count(DISTINCT school_subject) AS subjects
FROM {_NEWEST} GROUP BY member_id HAVING count(DISTINCT camp_id) >= 2
"""

CHANNEL_MIX_SHIFT_SQL = """
WITH rows AS (SELECT * FROM camp_enrolments WHERE ftime = (SELECT max(ftime) FROM camp_enrolments)),
c AS (
  SELECT school_subject, lesson_type, start_dayno,
         dense_rank() OVER (PARTITION BY school_subject, lesson_type ORDER BY start_dayno) AS ord,
         count(*) OVER (PARTITION BY school_subject, lesson_type) AS k
  FROM (SELECT DISTINCT school_subject, lesson_type, start_dayno FROM rows WHERE lesson_type IN ('exp', 'train'))),
p AS (
  SELECT school_subject, lesson_type, start_dayno, CASE WHEN ord = k THEN 'cur' ELSE 'hist' END AS period
  FROM c WHERE k >= 5 AND ord >= k - 4),
t AS (SELECT r.*, p.period FROM rows r JOIN p USING (school_subject, lesson_type, start_dayno)),
tot AS (SELECT school_subject, lesson_type,
               sum(CASE WHEN period = 'cur' THEN 1 ELSE 0 END) AS cur_total,
               sum(CASE WHEN period = 'hist' THEN 1 ELSE 0 END) AS hist_total
        FROM t GROUP BY ALL),
v AS (SELECT school_subject, lesson_type, channel_level_1,
             sum(CASE WHEN period = 'cur' THEN 1 ELSE 0 END) AS cr,
             sum(CASE WHEN period = 'cur' THEN coalesce(is_transfer, 0) ELSE 0 END) AS cc,
             sum(CASE WHEN period = 'hist' THEN 1 ELSE 0 END) AS hr,
             sum(CASE WHEN period = 'hist' THEN coalesce(is_transfer, 0) ELSE 0 END) AS hc
      FROM t WHERE channel_level_1 IS NOT NULL GROUP BY ALL)
SELECT v.school_subject, v.lesson_type, v.channel_level_1,
       CAST(cr AS DOUBLE) / cur_total AS cur_share, CAST(hr AS DOUBLE) / hist_total AS hist_share,
       CASE WHEN cr > 0 THEN CAST(cc AS DOUBLE) / cr END AS cur_rate,
       CASE WHEN hr > 0 THEN CAST(hc AS DOUBLE) / hr END AS hist_rate
FROM v JOIN tot USING (school_subject, lesson_type)
"""
