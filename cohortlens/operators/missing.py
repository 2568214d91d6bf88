"""How much of a rate change sits in rows with missing dimension values.

The path cube leaves out rows whose values are null, and a sentinel is a value
like any other there, so a change in such rows has no reason that helps a
reader.  All dimensions are summed side by side in one pass over the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.metrics import safe_div
from cohortlens.operators.history import HEADLINE_SQL, HISTORY_WINDOWS_SQL
from cohortlens.operators.prepare import SENTINEL, SNAPSHOT_ROWS_SQL
from cohortlens.sources.tables import COHORT, SEGMENT


def missing_value_shift(rows: DataFrame, dims_of: dict[str, list[str]], steps: DataFrame, window: int = 4) -> DataFrame:
    """Share and rate of rows with a missing value, newest cohort and history, for each segment and dimension.

    ``rows`` have the values as stored; ``dims_of`` names the dimensions of each
    lesson type.  A value is missing if it is null or the sentinel.  ``effect``
    is the missing rows' part of the difference between the two rates; the rows
    that have the value make up the rest.
    """
    newest = steps.where(F.col("last_n") >= window).select(*SEGMENT, F.col("current_dayno").alias(COHORT), F.lit(True).alias("now")).distinct()
    before = steps.where((F.col("last_n") >= window) & (F.col("first_n") <= window)).select(*SEGMENT, COHORT, F.lit(False).alias("now"))
    dims = sorted({d for own in dims_of.values() for d in own})
    won = F.coalesce(F.col("is_transfer"), F.lit(0))
    missing = {d: F.col(d).isNull() | (F.col(d).cast("string") == SENTINEL) for d in dims}
    sums = [F.count("*").alias("n"), F.sum(won).alias("t")]
    for d, gone in missing.items():
        sums += [F.count(F.when(gone, 1)).alias(f"n_{d}"), F.coalesce(F.sum(F.when(gone, won)), F.lit(0)).alias(f"t_{d}")]
    sides = rows.join(newest.unionByName(before), [*SEGMENT, COHORT]).groupBy(*SEGMENT, "now").agg(*sums)
    by_type = F.lit(None).cast("array<struct<dimension:string,missing:bigint,won:bigint>>")
    for kind, own in dims_of.items():
        found = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"n_{d}").alias("missing"), F.col(f"t_{d}").alias("won")) for d in own])
        by_type = F.when(F.col("lesson_type") == kind, found).otherwise(by_type)
    each = sides.select(*SEGMENT, "now", "n", "t", F.inline(by_type))
    side = lambda now, prefix: each.where(F.col("now") == now).select(
        *SEGMENT, "dimension", (F.col("missing") / F.col("n")).alias(f"{prefix}_share"),
        safe_div(F.col("won"), F.col("missing")).alias(f"{prefix}_rate"), (F.col("t") / F.col("n")).alias(f"{prefix}_all"))
    effect = lambda prefix: F.coalesce(F.col(f"{prefix}_share") * (F.col(f"{prefix}_rate") - F.col("hist_all")), F.lit(0.0))
    return side(True, "cur").join(side(False, "hist"), [*SEGMENT, "dimension"]).select(
        *SEGMENT, "dimension", "cur_share", "hist_share", "cur_rate", "hist_rate", (effect("cur") - effect("hist")).alias("effect"))


# Reference SQL (DuckDB) with the standard parameters.
MISSING_VALUE_SHIFT_SQL = rf"""
WITH w AS (SELECT * FROM ({HISTORY_WINDOWS_SQL}) WHERE n_hist = 4),
c AS (
  SELECT DISTINCT school_subject, lesson_type, current_dayno AS start_dayno, 'cur' AS side FROM w
  UNION ALL SELECT school_subject, lesson_type, start_dayno, 'hist' FROM w),
r AS (
  SELECT c.side, e.* REPLACE (CASE WHEN e.channel_level_1 = 'adv' THEN e.adv_channel_level_4 ELSE e.channel_level_3 END AS channel_level_3,
                              coalesce(e.is_transfer, 0) AS is_transfer)
  FROM ({SNAPSHOT_ROWS_SQL}) e JOIN c USING (school_subject, lesson_type, start_dayno)),
d AS (SELECT DISTINCT lesson_type, unnest(dims) AS dimension FROM attribution_paths),
v AS (
  SELECT r.school_subject, r.lesson_type, r.side, r.is_transfer, d.dimension,
         CASE d.dimension WHEN 'buy_camp_money' THEN CAST(buy_camp_money AS VARCHAR) WHEN 'channel_level_1' THEN channel_level_1
           WHEN 'channel_level_2' THEN channel_level_2 WHEN 'channel_level_3' THEN channel_level_3 WHEN 'channel_level_4' THEN channel_level_4
           WHEN 'teacher_priority' THEN teacher_priority WHEN 'teacher_location' THEN teacher_location
           WHEN 'father_depart_id' THEN father_depart_id WHEN 'depart_id' THEN depart_id END AS value
  FROM r JOIN d USING (lesson_type)),
s AS (
  SELECT school_subject, lesson_type, dimension, side, count(*) FILTER (value IS NULL OR value = '\N') / count(*) AS share,
         avg(is_transfer) FILTER (value IS NULL OR value = '\N') AS rate
  FROM v GROUP BY ALL)
SELECT a.school_subject, a.lesson_type, a.dimension, a.share AS cur_share, b.share AS hist_share, a.rate AS cur_rate, b.rate AS hist_rate,
       coalesce(a.share * (a.rate - h.f_rate), 0) - coalesce(b.share * (b.rate - h.f_rate), 0) AS effect
FROM s a JOIN s b USING (school_subject, lesson_type, dimension)
JOIN ({HEADLINE_SQL}) h ON h.school_subject = a.school_subject AND h.lesson_type = a.lesson_type AND h.n_hist = 4
WHERE a.side = 'cur' AND b.side = 'hist'
"""
