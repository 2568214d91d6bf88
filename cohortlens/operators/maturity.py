"""Cohorts of different age made comparable.

A young cohort has had less time to convert than the ones it is compared
with.  Payments give the day on which each member converted, so rates can be
taken at equal age, and what older cohorts did later gives the rate that a
young one may still reach.

Members are counted per cohort and day first; everything after that works on
at most ``horizon`` + 1 numbers for each cohort.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.metrics import safe_div
from cohortlens.operators.catalogue import ROOT_PATH_ID
from cohortlens.operators.cube import keyed_cells
from cohortlens.operators.orders import PAID
from cohortlens.sources.tables import COHORT, SEGMENT

COHORT_KEY = (*SEGMENT, COHORT)
MEMBER = (*COHORT_KEY, "member_id", "camp_id")
#: Smaller probabilities are reported as this one.
LEAST_P = 1e-9


def _age(until: str, horizon: int) -> Column:
    return F.least(F.datediff(F.to_date(F.lit(until), "yyyyMMdd"), F.to_date(F.col(COHORT), "yyyyMMdd")), F.lit(horizon))


def with_conversion_day(members: DataFrame, events: DataFrame, until: str) -> DataFrame:
    """``members`` with ``day``, the days from the cohort's start to the first payment for its camp, 0 at least.

    Payments after ``until`` don't count; members without one have a null ``day``.
    """
    paid = (
        events.where((F.col("event_type") == PAID) & F.col("camp_id").isNotNull())
        .groupBy("member_id", "camp_id").agg(F.to_date(F.min("event_ts")).alias("paid"))
        .where(F.col("paid") <= F.to_date(F.lit(until), "yyyyMMdd"))
    )
    day = F.when(F.col("paid").isNotNull(), F.greatest(F.datediff("paid", F.to_date(F.col(COHORT), "yyyyMMdd")), F.lit(0)))
    return members.join(paid, ["member_id", "camp_id"], "left").withColumn("day", day).drop("paid")


def cohort_ages(rows: DataFrame, until: str, horizon: int) -> DataFrame:
    """Started cohorts with their ``age`` in days, ``horizon`` at most."""
    started = rows.select(*COHORT_KEY).distinct().withColumn("age", _age(until, horizon))
    return started.where("age >= 0")


def equal_age_conversion(rows: DataFrame, events: DataFrame, until: str, horizon: int = 70, window: int = 4) -> DataFrame:
    """Each cohort's conversion rate at its age, that of the ``window`` cohorts before it at the same age, and
    the rate to expect after ``horizon`` days.

    The risk of converting on a day is taken from all cohorts of the segment
    that are old enough, among members who have not converted before.
    """
    members = with_conversion_day(rows.select(*MEMBER).distinct(), events, until)
    daily = members.groupBy(*COHORT_KEY, "day").agg(F.count("*").alias("n"))
    by_day = F.map_from_entries(F.collect_list(F.when(F.col("day").isNotNull(), F.struct("day", "n"))))
    cohorts = (
        daily.groupBy(*COHORT_KEY).agg(F.sum("n").alias("members"), by_day.alias("converted"))
        .join(cohort_ages(rows, until, horizon), list(COHORT_KEY))
    )
    until_day = lambda converted, day: F.aggregate(
        F.map_entries(converted), F.lit(0).cast("long"), lambda total, x: total + F.when(x["key"] <= day, x["value"]).otherwise(F.lit(0)))
    peers = F.collect_list(F.struct("members", "converted")).over(
        Window.partitionBy(*SEGMENT).orderBy(COHORT).rowsBetween(-window, -1))
    total = lambda of: F.aggregate("peers", F.lit(0).cast("long"), lambda sum_, x: sum_ + of(x))
    compared = cohorts.withColumn("peers", peers).select(
        *COHORT_KEY, "age", "members", (until_day(F.col("converted"), F.col("age")) / F.col("members")).alias("rate"),
        safe_div(total(lambda x: until_day(x["converted"], F.col("age"))), total(lambda x: x["members"])).alias("peer_rate"))

    days = cohorts.withColumn("day", F.explode(F.sequence(F.lit(0), "age")))
    new = F.coalesce(F.element_at("converted", F.col("day")), F.lit(0))
    risks = (
        days.groupBy(*SEGMENT, "day")
        .agg(F.sum(new).alias("new"), F.sum(F.col("members") - until_day(F.col("converted"), F.col("day") - 1)).alias("open"))
        .groupBy(*SEGMENT).agg(F.map_from_entries(F.collect_list(F.struct("day", safe_div(F.col("new"), F.col("open")).alias("risk")))).alias("risk"))
    )
    later = F.filter(F.sequence(F.lit(0), F.lit(horizon)), lambda d: d > F.col("age"))
    stays = F.aggregate(later, F.lit(1.0), lambda left, d: left * (1 - F.coalesce(F.element_at("risk", d), F.lit(0.0))))
    return compared.join(risks, list(SEGMENT)).select(
        *COHORT_KEY, "age", "members", "rate", "peer_rate", (1 - (1 - F.col("rate")) * stays).alias("final_rate"))


def _tested_members(prepared: DataFrame, events: DataFrame, until: str, horizon: int, window: int) -> DataFrame:
    """Rows of the newest cohort and the ``window`` before it, with ``now`` and whether the member had converted by
    the newest cohort's age.  Segments with fewer cohorts are left out."""
    newest_first = Window.partitionBy(*SEGMENT).orderBy(F.col(COHORT).desc())
    cohorts = (
        cohort_ages(prepared, until, horizon).withColumn("place", F.row_number().over(newest_first))
        .withColumn("by", F.first("age").over(newest_first)).where(F.col("place") <= window + 1)
        .withColumn("held", F.count("*").over(Window.partitionBy(*SEGMENT))).where(F.col("held") == window + 1)
        .select(*COHORT_KEY, (F.col("place") == 1).alias("now"), "by")
    )
    dated = with_conversion_day(prepared.join(cohorts, list(COHORT_KEY)), events, until)
    return dated.withColumn("t", F.coalesce(F.col("day") <= F.col("by"), F.lit(False)).cast("int"))


def cell_tables(prepared: DataFrame, events: DataFrame, paths: DataFrame, dims: list[str], until: str,
                horizon: int = 70, window: int = 4) -> DataFrame:
    """Members and conversions of each cell, newest cohort (``n, t``) and before (``hn, ht``), root included.

    A member counts once in a cell, also with several rows.  Nearly all members
    have the same values in all their rows; they are summed like any cube, and
    only the others' cells are made distinct.
    """
    rows = _tested_members(prepared, events, until, horizon, window)
    values = F.struct(*dims)
    members = rows.groupBy(*MEMBER, "now").agg(F.max("t").alias("t"), F.min(values).alias("low"), F.max(values).alias("high"))
    alike = F.col("low").eqNullSafe(F.col("high"))
    counts = {"n": F.when(F.col("now"), 1), "t": F.when(F.col("now"), F.col("t")),
              "hn": F.when(~F.col("now"), 1), "ht": F.when(~F.col("now"), F.col("t"))}
    summed = lambda df, cols: df.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(k) for k, c in cols.items()])
    fine = summed(members.where(alike).select(*COHORT_KEY, "now", "t", "low.*").groupBy(*COHORT_KEY, *dims), counts)
    several = rows.join(members.where(~alike).select(*MEMBER), list(MEMBER), "left_semi").select(*MEMBER, "now", "t", *dims)
    cell = (*SEGMENT, "path_id", "lvl", "key")
    single = keyed_cells(several, paths, with_root=True).distinct()
    both = keyed_cells(fine, paths, with_root=True).select(*cell, *counts).unionByName(
        single.select(*cell, *[F.coalesce(c, F.lit(0)).cast("long").alias(k) for k, c in counts.items()]))
    return summed(both.groupBy(*cell), {k: F.col(k) for k in counts})


def ratio_statistic() -> Column:
    """Likelihood-ratio statistic of converted or not against newest or before, from ``n, t, hn, ht``."""
    n, t, hn, ht = (F.col(c).cast("double") for c in ("n", "t", "hn", "ht"))
    part = lambda seen, row, column: F.when(seen > 0, seen * F.log(seen * (n + hn) / (row * column))).otherwise(F.lit(0.0))
    parts = [part(t, n, t + ht), part(n - t, n, n + hn - t - ht), part(ht, hn, t + ht), part(hn - ht, hn, n + hn - t - ht)]
    return F.greatest(2 * (parts[0] + parts[1] + parts[2] + parts[3]), F.lit(0.0))


def upper_tail(statistic: pd.Series) -> pd.Series:
    """Upper tail of the chi-square distribution with one degree of freedom, ``LEAST_P`` at least."""
    return statistic.map(lambda g: max(math.erfc(math.sqrt(g / 2)), LEAST_P))


def adjusted(tests: DataFrame, family: str) -> DataFrame:
    """``family, p_value, q_value``: Benjamini-Hochberg over each family of ``tests``.

    Tests are counted by p-value and by the p-value's place on a logarithmic
    scale of 10,000 steps, so ranks come from running sums inside a step and over
    the steps, never from one sort of all tests in one task.
    """
    step = F.floor(-F.log10("p_value") * 1000)
    by_p = tests.groupBy(family, "p_value").agg(F.count("*").alias("n")).withColumn("step", step)
    inside = Window.partitionBy(family, "step").orderBy("p_value")
    steps = by_p.groupBy(family, "step").agg(F.sum("n").alias("n"))
    smaller = Window.partitionBy(family).orderBy(F.col("step").desc()).rowsBetween(Window.unboundedPreceding, -1)
    starts = steps.select(family, "step", F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("start"),
                          F.sum("n").over(Window.partitionBy(family)).alias("tests"))
    ranked = by_p.join(starts, [family, "step"]).withColumn(
        "q", F.col("p_value") * F.col("tests") / (F.col("start") + F.sum("n").over(inside)))
    larger = Window.partitionBy(family).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    after = ranked.groupBy(family, "step").agg(F.min("q").alias("least")).select(
        family, "step", F.min("least").over(larger).alias("after"))
    onward = inside.rowsBetween(0, Window.unboundedFollowing)
    return ranked.join(after, [family, "step"]).select(
        family, "p_value", F.least(F.min("q").over(onward), "after", F.lit(1.0)).alias("q_value"))


def significant_changes(tables: DataFrame, links: DataFrame, level: float = 0.05) -> DataFrame:
    """Whether each cell's newest members convert at another rate than those before, beyond chance.

    ``tables`` is the output of ``cell_tables``, written once, since it is read
    twice.  False discoveries are controlled among the segments and, apart from
    them, among all cells; paths listed twice are tested once.  Cells without
    members on one side have no row.
    """
    repeated = links.where(~F.col("is_first")).select("path_id")
    tested = (
        tables.where("n > 0 AND hn > 0").join(repeated, "path_id", "left_anti")
        .withColumn("p_value", F.pandas_udf(upper_tail, "double")(ratio_statistic()))
        .withColumn("whole", F.col("path_id") == ROOT_PATH_ID)
    )
    return tested.join(adjusted(tested, "whole"), ["whole", "p_value"]).select(
        *SEGMENT, "path_id", "key", "n", "t", "hn", "ht", "p_value", "q_value", (F.col("q_value") <= level).alias("is_significant"))


# Reference SQL (DuckDB) with the standard parameters.
EQUAL_AGE_CONVERSION_SQL = """
WITH p AS (SELECT max(ftime) AS day, strptime(max(ftime), '%Y%m%d')::DATE AS d FROM camp_enrolments),
m AS (SELECT DISTINCT school_subject, lesson_type, start_dayno, member_id, camp_id FROM camp_enrolments WHERE ftime = (SELECT day FROM p)),
o AS (SELECT member_id, camp_id, CAST(min(event_ts) AS DATE) AS paid FROM transfer_orders WHERE event_type = 'paid' GROUP BY ALL),
c AS (
  SELECT m.*, least((SELECT d FROM p) - strptime(start_dayno, '%Y%m%d')::DATE, 70) AS age,
         CASE WHEN o.paid IS NOT NULL THEN greatest(o.paid - strptime(start_dayno, '%Y%m%d')::DATE, 0) END AS day
  FROM m LEFT JOIN o ON o.member_id = m.member_id AND o.camp_id = m.camp_id AND o.paid <= (SELECT d FROM p)),
k AS (
  SELECT *, row_number() OVER (PARTITION BY school_subject, lesson_type ORDER BY start_dayno) AS ord
  FROM (SELECT school_subject, lesson_type, start_dayno, age, count(*) AS members, count(*) FILTER (day <= age) AS won
        FROM c WHERE age >= 0 GROUP BY ALL)),
peer AS (
  SELECT k.school_subject, k.lesson_type, k.start_dayno, count(*) FILTER (c.day <= k.age) / count(*) AS peer_rate
  FROM k JOIN k b ON b.school_subject = k.school_subject AND b.lesson_type = k.lesson_type AND b.ord BETWEEN k.ord - 4 AND k.ord - 1
  JOIN c ON c.school_subject = b.school_subject AND c.lesson_type = b.lesson_type AND c.start_dayno = b.start_dayno GROUP BY ALL),
risk AS (
  SELECT school_subject, lesson_type, r.d,
         count(*) FILTER (day = r.d) / nullif(count(*) FILTER (day IS NULL OR day >= r.d), 0) AS q
  FROM c JOIN range(0, 71) r(d) ON c.age >= r.d GROUP BY ALL)
SELECT k.school_subject, k.lesson_type, k.start_dayno, k.age, k.members, k.won / k.members AS rate, peer.peer_rate,
       1 - (1 - k.won / k.members) * coalesce((SELECT product(1 - coalesce(q, 0)) FROM risk r WHERE r.school_subject = k.school_subject
         AND r.lesson_type = k.lesson_type AND r.d > k.age), 1) AS final_rate
FROM k LEFT JOIN peer USING (school_subject, lesson_type, start_dayno)
"""
