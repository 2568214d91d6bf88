"""Cleaning of one enrolment snapshot into attribution-ready rows.

Each step is a column expression over the scanned rows; the only join is the
site-label lookup, which the planner broadcasts by its real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.metrics import money_text

# Text the source uses for a missing value, and what replaces it.
SENTINEL = "\\N"
SENTINEL_REPLACEMENT = "-1"
SENTINEL_COLUMNS = ("teacher_priority", "father_depart_id", "depart_id", "sku")

# channel_level_1 value marking paid-ads traffic, whose ad account becomes level 3.
PAID_ADS = "adv"

# Lesson levels of two-week camps and their normalised codes.
TWO_WEEK_LEVELS = {"s110": "s1", "s210": "s2"}

PREPARED_COLUMNS = (
    "ftime", "member_id", "school_subject", "lesson_type", "start_dayno",
    "lesson_level", "buy_camp_money", "is_transfer", "teacher_location",
    "channel_level_1", "channel_level_2", "channel_level_3", "channel_level_4",
    "teacher_priority", "father_depart_id", "depart_id", "sku", "user_cnt",
    "lesson_weeks",
)


def recode_location(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace teacher site codes by their display label; unknown codes and
    nulls stay as they are.  Matching is exact (case and blanks matter)."""
    sites = (labels.where(F.col("domain") == "teacher_location")
        .select(F.col("code").alias("_site_code"), F.col("label").alias("_site_label"))
        .dropDuplicates(["_site_code"]))
    joined = rows.join(sites, rows["teacher_location"] == sites["_site_code"], "left")
    return joined.withColumn(
        "teacher_location", F.coalesce(F.col("_site_label"), F.col("teacher_location"))
    ).drop("_site_code", "_site_label")


def clean_sentinels(rows: DataFrame, columns=SENTINEL_COLUMNS, null_as: str | None = None) -> DataFrame:
    """The sentinel text backslash-N becomes '-1'.  Real nulls stay null, or become ``null_as`` where it is given."""
    cleaned = {c: F.when(F.col(c) == F.lit(SENTINEL), F.lit(SENTINEL_REPLACEMENT)).otherwise(F.col(c)) for c in columns}
    return rows.withColumns({c: v if null_as is None else F.coalesce(v, F.lit(null_as)) for c, v in cleaned.items()})


def override_channel(rows: DataFrame) -> DataFrame:
    """Paid-ads rows (channel_level_1 exactly 'adv') take their ad account,
    whatever it holds, as channel_level_3."""
    return rows.withColumn(
        "channel_level_3",
        F.when(F.col("channel_level_1") == F.lit(PAID_ADS), F.col("adv_channel_level_4"))
        .otherwise(F.col("channel_level_3")),
    )


def lesson_weeks(rows: DataFrame) -> DataFrame:
    """Course length in weeks (2 for two-week levels, else 1 for 'train',
    else 3) and the normalised lesson level.  The length is derived from the
    level before it is normalised."""
    level = F.col("lesson_level")
    weeks = (
        F.when(level.isin(*TWO_WEEK_LEVELS), F.lit(2))
        .when(F.col("lesson_type") == F.lit("train"), F.lit(1))
        .otherwise(F.lit(3))
    )
    norm = level
    for src, dst in TWO_WEEK_LEVELS.items():
        norm = F.when(level == F.lit(src), F.lit(dst)).otherwise(norm)
    return rows.withColumn("lesson_weeks", weeks).withColumn("lesson_level", norm)


def stringify_money(rows: DataFrame, column: str = "buy_camp_money") -> DataFrame:
    """Camp price as a text dimension value ('9.90'; null becomes 'None')."""
    return rows.withColumn(column, money_text(F.col(column)))


def prepare_enrolments(rows: DataFrame, labels: DataFrame, keep=()) -> DataFrame:
    """All cleaning steps in source order, plus the unit counter.

    A null conversion flag counts as 0 so that sums never turn null.  ``keep``
    names extra source columns to carry along (for example a money column used
    as a success weight).
    """
    out = recode_location(rows, labels)
    out = clean_sentinels(out)
    out = override_channel(out)
    out = lesson_weeks(out)
    out = stringify_money(out)
    out = out.withColumn("user_cnt", F.lit(1)).withColumn(
        "is_transfer", F.coalesce(F.col("is_transfer"), F.lit(0)).cast("int")
    )
    return out.select(*PREPARED_COLUMNS, *[c for c in keep if c not in PREPARED_COLUMNS])


# Reference SQL (DuckDB, tables as views under their names).  The newest
# snapshot is the default parameter.
NEWEST_SNAPSHOT_SQL = "(SELECT max(ftime) FROM camp_enrolments)"

SNAPSHOT_ROWS_SQL = f"""
SELECT * FROM camp_enrolments WHERE ftime = {NEWEST_SNAPSHOT_SQL}
"""

# Cleaned rows of the newest snapshot, as a CTE body.
PREPARED_ROWS_SQL = rf"""
SELECT e.ftime, e.member_id, e.school_subject, e.lesson_type, e.start_dayno,
       CASE e.lesson_level WHEN 's110' THEN 's1' WHEN 's210' THEN 's2' ELSE e.lesson_level END AS lesson_level,
       coalesce(CAST(e.buy_camp_money AS VARCHAR), 'None') AS buy_camp_money,
       CAST(coalesce(e.is_transfer, 0) AS INTEGER) AS is_transfer,
       coalesce(l.label, e.teacher_location) AS teacher_location,
       e.channel_level_1, e.channel_level_2,
       CASE WHEN e.channel_level_1 = 'adv' THEN e.adv_channel_level_4 ELSE e.channel_level_3 END AS channel_level_3,
       e.channel_level_4,
       CASE WHEN e.teacher_priority = '\N' THEN '-1' ELSE e.teacher_priority END AS teacher_priority,
       CASE WHEN e.father_depart_id = '\N' THEN '-1' ELSE e.father_depart_id END AS father_depart_id,
       CASE WHEN e.depart_id = '\N' THEN '-1' ELSE e.depart_id END AS depart_id,
       CASE WHEN e.sku = '\N' THEN '-1' ELSE e.sku END AS sku,
       1 AS user_cnt,
       CASE WHEN e.lesson_level IN ('s110', 's210') THEN 2 WHEN e.lesson_type = 'train' THEN 1 ELSE 3 END AS lesson_weeks
FROM ({SNAPSHOT_ROWS_SQL}) e
LEFT JOIN (SELECT DISTINCT code, label FROM dim_labels WHERE domain = 'teacher_location') l
       ON l.code = e.teacher_location
"""

PREPARE_ENROLMENTS_SQL = PREPARED_ROWS_SQL

RECODE_LOCATION_SQL = f"""
SELECT e.buy_order_id, e.teacher_id, coalesce(l.label, e.teacher_location) AS teacher_location
FROM ({SNAPSHOT_ROWS_SQL}) e
LEFT JOIN (SELECT DISTINCT code, label FROM dim_labels WHERE domain = 'teacher_location') l
       ON l.code = e.teacher_location
"""

CLEAN_SENTINELS_SQL = rf"""
SELECT buy_order_id,
       CASE WHEN teacher_priority = '\N' THEN '-1' ELSE teacher_priority END AS teacher_priority,
       CASE WHEN father_depart_id = '\N' THEN '-1' ELSE father_depart_id END AS father_depart_id,
       CASE WHEN depart_id = '\N' THEN '-1' ELSE depart_id END AS depart_id,
       CASE WHEN sku = '\N' THEN '-1' ELSE sku END AS sku
FROM ({SNAPSHOT_ROWS_SQL})
"""

OVERRIDE_CHANNEL_SQL = f"""
SELECT buy_order_id, channel_level_1,
       CASE WHEN channel_level_1 = 'adv' THEN adv_channel_level_4 ELSE channel_level_3 END AS channel_level_3
FROM ({SNAPSHOT_ROWS_SQL})
"""

LESSON_WEEKS_SQL = f"""
SELECT buy_order_id, lesson_type,
       CASE lesson_level WHEN 's110' THEN 's1' WHEN 's210' THEN 's2' ELSE lesson_level END AS lesson_level,
       CASE WHEN lesson_level IN ('s110', 's210') THEN 2 WHEN lesson_type = 'train' THEN 1 ELSE 3 END AS lesson_weeks
FROM ({SNAPSHOT_ROWS_SQL})
"""

STRINGIFY_MONEY_SQL = f"""
SELECT buy_order_id, coalesce(CAST(buy_camp_money AS VARCHAR), 'None') AS buy_camp_money
FROM ({SNAPSHOT_ROWS_SQL})
"""

SCAN_PARTITION_SQL = f"""
SELECT ftime, member_id, school_subject, lesson_type, start_dayno, lesson_level, camp_id, chan_name,
       sku, buy_camp_money, transfer_money, is_transfer, learning_detail, add_friend, add_group,
       teacher_id, person_id, teacher_name, teacher_location, buy_order_id, adtag, channel_level_1,
       channel_level_2, channel_level_3, channel_level_4, adv_channel_level_4, teacher_priority,
       father_depart_id, depart_id
FROM ({SNAPSHOT_ROWS_SQL})
"""
