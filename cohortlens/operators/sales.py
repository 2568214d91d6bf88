"""Gross sales value (GMV) of the full-price courses: drivers, forecast and daily watch.

Payments are first summed per camp and day, so the joins with the camp
schedule and the windows see a few rows for each camp, however many orders
it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.metrics import change_rate, safe_div
from cohortlens.operators.history import HISTORY_WINDOWS_SQL
from cohortlens.operators.orders import PAID
from cohortlens.sources.tables import COHORT, SEGMENT

COHORT_KEY = (*SEGMENT, COHORT)


def paid_days(events: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last calendar date of a paid event."""
    days = events.where(F.col("event_type") == PAID).agg(F.min("event_ts"), F.max("event_ts")).first()
    return tuple(d and d.date() for d in days)


def paid_orders(events: DataFrame) -> DataFrame:
    """``order_id, member_id, camp_id, day, amount`` of paid events, each order once."""
    return events.where(F.col("event_type") == PAID).groupBy("order_id").agg(
        F.min("member_id").alias("member_id"), F.min("camp_id").alias("camp_id"),
        F.to_date(F.min("event_ts")).alias("day"), F.min("amount").alias("amount"),
    )


def camp_day_sales(events: DataFrame) -> DataFrame:
    """``camp_id, day, gmv`` from paid events, each order once."""
    return paid_orders(events).groupBy("camp_id", "day").agg(F.sum("amount").alias("gmv"))


def daily_sales(events: DataFrame, schedule: DataFrame, first: Column, last: Column) -> DataFrame:
    """``school_subject, day, sold`` for every date from ``first`` to ``last``, 0 where nothing was sold.

    Payments without a known camp form a group with a null subject.
    """
    sales = (
        camp_day_sales(events).join(schedule.select("camp_id", "school_subject"), "camp_id", "left")
        .groupBy("school_subject", "day").agg(F.sum("gmv").alias("gmv"))
    )
    calendar = sales.select("school_subject").distinct().select(
        "school_subject", F.explode(F.sequence(first, last)).alias("day"), F.lit(0.0).alias("gmv")
    )
    return sales.unionByName(calendar).groupBy("school_subject", "day").agg(F.sum("gmv").alias("sold"))


def gmv_change_drivers(rows: DataFrame, membership: DataFrame) -> DataFrame:
    """The newest cohort's GMV against an average history cohort, split into
    the effects of enrolments, conversion rate and order value.

    The three effects add up to ``gmv - hist_gmv``.  A side without
    conversions takes the order value of the other one (0 if neither has any).
    """
    converted = F.col("is_transfer") == 1
    per_cohort = rows.groupBy(*COHORT_KEY).agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(converted, F.lit(1))).alias("orders"),
        F.coalesce(F.sum(F.when(converted, F.col("transfer_money"))), F.lit(0.0)).alias("gmv"),
    )
    hist = per_cohort.join(membership, list(COHORT_KEY)).groupBy(*SEGMENT, "n_hist", F.col("current_dayno").alias(COHORT)).agg(
        F.count(F.lit(1)).alias("cohorts"), F.sum("users").alias("h_users"),
        F.sum("orders").alias("h_orders"), F.sum("gmv").alias("h_gmv"),
    )
    own = safe_div(F.col("gmv"), F.col("orders"))
    past = safe_div(F.col("h_gmv"), F.col("h_orders"))
    both = per_cohort.join(hist, list(COHORT_KEY)).withColumns({
        "u0": F.col("h_users") / F.col("cohorts"),
        "r0": F.col("h_orders") / F.col("h_users"),
        "r1": F.col("orders") / F.col("users"),
        "v0": F.coalesce(past, own, F.lit(0.0)),
        "v1": F.coalesce(own, past, F.lit(0.0)),
    })
    return both.select(
        *SEGMENT, "n_hist", "gmv", (F.col("h_gmv") / F.col("cohorts")).alias("hist_gmv"),
        ((F.col("users") - F.col("u0")) * F.col("r0") * F.col("v0")).alias("users_effect"),
        (F.col("users") * (F.col("r1") - F.col("r0")) * F.col("v0")).alias("rate_effect"),
        (F.col("users") * F.col("r1") * (F.col("v1") - F.col("v0"))).alias("value_effect"),
    )


def gmv_forecast(events: DataFrame, schedule: DataFrame, horizon: int = 10, as_of: dt.date | None = None) -> DataFrame:
    """GMV of each cohort after ``horizon`` weeks, projected from the growth of older ones.

    ``as_of`` is the last day whose payments are known (default: the date of
    the last paid event).  Only complete weeks since the cohort's start count;
    payments before the start belong to week 1.  Growth from week j to j + 1 is
    taken over the segment's cohorts that have both weeks complete, and is 1
    where there is nothing to learn from.
    """
    known = F.lit(as_of or paid_days(events)[1]).cast("date")
    start = F.to_date(F.col(COHORT), "yyyyMMdd")
    camps = schedule.select("camp_id", *COHORT_KEY)
    cohorts = (
        camps.select(*COHORT_KEY).distinct()
        .withColumn("weeks", F.least(F.floor((F.datediff(known, start) + 1) / 7), F.lit(horizon)).cast("int"))
        .where("weeks >= 1")
    )
    sold = (
        camp_day_sales(events).where(F.col("day") <= known).join(camps, "camp_id")
        .withColumn("week", F.greatest(F.floor(F.datediff("day", start) / 7) + 1, F.lit(1)).cast("int"))
        .groupBy(*COHORT_KEY, "week").agg(F.sum("gmv").alias("gmv"))
    )
    by_week = Window.partitionBy(*COHORT_KEY).orderBy("week")
    grown = (
        cohorts.withColumn("week", F.explode(F.sequence(F.lit(1), "weeks")))
        .join(sold, [*COHORT_KEY, "week"], "left")
        .withColumn("total", F.sum(F.coalesce("gmv", F.lit(0.0))).over(by_week))
        .withColumn("next_total", F.lead("total").over(by_week))
    )
    growth = (
        grown.where(F.col("next_total").isNotNull()).groupBy(*SEGMENT, "week")
        .agg(F.coalesce(safe_div(F.sum("next_total"), F.sum("total")), F.lit(1.0)).alias("growth"))
        .groupBy(*SEGMENT).agg(F.map_from_entries(F.collect_list(F.struct("week", "growth"))).alias("growth"))
    )
    factor = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)), F.lit(1.0),
        lambda product, week: F.when(
            (week >= F.col("weeks")) & (week < horizon), product * F.coalesce(F.element_at("growth", week), F.lit(1.0))
        ).otherwise(product),
    )
    return grown.where("week = weeks").join(growth, list(SEGMENT), "left").select(
        *COHORT_KEY, "weeks", F.col("total").alias("gmv_so_far"), (F.col("total") * factor).alias("gmv_forecast")
    )


def gmv_alerts(events: DataFrame, schedule: DataFrame, days: int = 7, threshold: float = 0.2) -> DataFrame:
    """GMV of the ``days`` dates up to each date against the same number before them, per subject.

    Payments without a known camp form a group with a null subject.  Dates
    without sales count as 0 and have their row too.
    """
    first, last = (F.lit(d).cast("date") for d in paid_days(events))
    daily = daily_sales(events, schedule, first, last)
    # One row for each date, so rows are days.
    dates = Window.partitionBy("school_subject").orderBy("day")
    change = change_rate(F.col("gmv"), F.col("base_gmv"))
    return (
        daily.withColumn("gmv", F.sum("sold").over(dates.rowsBetween(1 - days, 0)))
        .withColumn("base_gmv", F.sum("sold").over(dates.rowsBetween(1 - 2 * days, -days)))
        .where(F.datediff("day", first) >= 2 * days - 1)
        .withColumn("change_rate", change)
        .select(
            "school_subject", F.date_format("day", "yyyyMMdd").alias("day"), "gmv", "base_gmv", "change_rate",
            F.when(F.col("change_rate") >= threshold, "up").when(F.col("change_rate") <= -threshold, "down")
            .otherwise("flat").alias("alert"),
        )
    )


# Reference SQL (DuckDB) with the standard parameters.
GMV_CHANGE_DRIVERS_SQL = f"""
WITH c AS (
  SELECT school_subject, lesson_type, start_dayno, count(*) AS u, count(*) FILTER (is_transfer = 1) AS c,
         coalesce(sum(transfer_money) FILTER (is_transfer = 1), 0) AS g
  FROM camp_enrolments WHERE ftime = (SELECT max(ftime) FROM camp_enrolments) GROUP BY ALL),
h AS (
  SELECT w.school_subject, w.lesson_type, w.n_hist, w.current_dayno, count(*) AS k, sum(u) AS u, sum(c) AS c, sum(g) AS g
  FROM ({HISTORY_WINDOWS_SQL}) w JOIN c USING (school_subject, lesson_type, start_dayno) GROUP BY ALL),
s AS (
  SELECT h.school_subject, h.lesson_type, h.n_hist, c.g AS gmv, h.g / h.k AS hist_gmv, c.u AS u1, h.u / h.k AS u0,
         c.c / c.u AS r1, h.c / h.u AS r0,
         CASE WHEN c.c > 0 THEN c.g / c.c WHEN h.c > 0 THEN h.g / h.c ELSE 0 END AS v1,
         CASE WHEN h.c > 0 THEN h.g / h.c WHEN c.c > 0 THEN c.g / c.c ELSE 0 END AS v0
  FROM h JOIN c ON c.school_subject = h.school_subject AND c.lesson_type = h.lesson_type AND c.start_dayno = h.current_dayno)
SELECT school_subject, lesson_type, n_hist, gmv, hist_gmv, (u1 - u0) * r0 * v0 AS users_effect,
       u1 * (r1 - r0) * v0 AS rate_effect, u1 * r1 * (v1 - v0) AS value_effect
FROM s
"""

_PAID_SQL = """
SELECT order_id, min(camp_id) AS camp_id, CAST(min(event_ts) AS DATE) AS day, min(amount) AS amount
FROM transfer_orders WHERE event_type = 'paid' GROUP BY order_id"""

GMV_FORECAST_SQL = f"""
WITH p AS ({_PAID_SQL}),
cohort AS (
  SELECT DISTINCT school_subject, lesson_type, start_dayno, strptime(start_dayno, '%Y%m%d')::DATE AS start,
         least(floor(((SELECT max(day) FROM p) - strptime(start_dayno, '%Y%m%d')::DATE + 1) / 7), 10)::INT AS weeks
  FROM camp_schedule),
sold AS (
  SELECT s.school_subject, s.lesson_type, s.start_dayno, p.amount,
         greatest(floor((p.day - strptime(s.start_dayno, '%Y%m%d')::DATE) / 7) + 1, 1) AS week
  FROM p JOIN camp_schedule s USING (camp_id)),
total AS (
  SELECT c.school_subject, c.lesson_type, c.start_dayno, c.weeks, j,
         coalesce((SELECT sum(amount) FROM sold s WHERE s.school_subject = c.school_subject
                    AND s.lesson_type = c.lesson_type AND s.start_dayno = c.start_dayno AND s.week <= j), 0) AS c_j
  FROM cohort c, range(1, 11) r(j) WHERE c.weeks >= 1),
growth AS (
  SELECT a.school_subject, a.lesson_type, a.j, CASE WHEN sum(a.c_j) = 0 THEN 1 ELSE sum(b.c_j) / sum(a.c_j) END AS g
  FROM total a JOIN total b ON b.school_subject = a.school_subject AND b.lesson_type = a.lesson_type
   AND b.start_dayno = a.start_dayno AND b.j = a.j + 1
  WHERE a.weeks >= a.j + 1 GROUP BY ALL)
SELECT t.school_subject, t.lesson_type, t.start_dayno, t.weeks, t.c_j AS gmv_so_far,
       t.c_j * coalesce((SELECT product(g) FROM growth w WHERE w.school_subject = t.school_subject
                          AND w.lesson_type = t.lesson_type AND w.j >= t.weeks), 1) AS gmv_forecast
FROM total t WHERE t.j = t.weeks
"""

GMV_ALERTS_SQL = f"""
WITH p AS (
  SELECT coalesce(s.school_subject, '') AS subject, p.day, p.amount FROM ({_PAID_SQL}) p LEFT JOIN camp_schedule s USING (camp_id)),
d AS (
  SELECT subject, CAST(day AS DATE) AS day
  FROM (SELECT DISTINCT subject FROM p), (SELECT unnest(generate_series(min(day) + 13, max(day), INTERVAL 1 DAY)) AS day FROM p)),
w AS (
  SELECT d.subject, d.day, coalesce(sum(amount) FILTER (p.day > d.day - 7), 0) AS gmv,
         coalesce(sum(amount) FILTER (p.day <= d.day - 7), 0) AS base_gmv
  FROM d LEFT JOIN p ON p.subject = d.subject AND p.day BETWEEN d.day - 13 AND d.day GROUP BY ALL),
r AS (SELECT *, gmv / (base_gmv + 0.000001) - 1 AS change_rate FROM w)
SELECT nullif(subject, '') AS school_subject, strftime(day, '%Y%m%d') AS day, gmv, base_gmv, change_rate,
       CASE WHEN change_rate >= 0.2 THEN 'up' WHEN change_rate <= -0.2 THEN 'down' ELSE 'flat' END AS alert
FROM r
"""
