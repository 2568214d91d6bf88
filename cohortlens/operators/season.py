"""Stages of a sales season, and what is behind a significant rise or drop of sales value."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.metrics import change_rate, round9
from cohortlens.operators.catalogue import catalogue_dims
from cohortlens.operators.cube import keyed_cells
from cohortlens.operators.sales import daily_sales, gmv_alerts, paid_days, paid_orders
from cohortlens.sources.tables import COHORT, SEGMENT
from cohortlens.stages import spread

#: Sums of squares that differ by less than this share of the whole count as equal.
EQUAL_COST = 1e-13


def stage_lengths(daily: np.ndarray, most: int, shortest: int) -> list[int]:
    """Lengths of the stages that leave the smallest squared differences from the stages' means.

    Of equally good cuts the one with the shorter first stage is taken, then the
    shorter second, and so on.  The table of best costs is filled from the last
    date backwards, one row for each number of stages left.
    """
    n = len(daily)
    stages = max(1, min(most, n // shortest))
    level = daily - daily.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (level, level * level))
    equal = squares[-1] * EQUAL_COST
    cost = lambda i, j: squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i)
    best = np.append(cost(np.arange(n), n), np.inf)
    cuts = []
    for left in range(2, stages + 1):
        now, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for i in range(n - left * shortest + 1):
            ends = np.arange(i + shortest, n - (left - 1) * shortest + 1)
            costs = cost(i, ends) + best[ends]
            cut[i] = ends[np.argmax(costs <= costs.min() + equal)]
            now[i] = costs.min()
        best = now
        cuts.append(cut)
    bounds = [0]
    for cut in reversed(cuts):
        bounds.append(int(cut[bounds[-1]]))
    return np.diff([*bounds, n]).tolist()


def gmv_stages(events: DataFrame, schedule: DataFrame, stages: int = 5, shortest: int = 7) -> DataFrame:
    """Consecutive stages of each subject's season, cut where its daily GMV moved to another level.

    Payments are summed to one number for each subject and date before the cuts
    are searched, so a subject's series is as long as the calendar, however many
    orders there are.  A season too short for ``stages`` stages of ``shortest``
    dates has fewer, one at least.
    """
    first, last = (F.lit(d).cast("date") for d in paid_days(events))
    series = (
        daily_sales(events, schedule, first, last).where(F.col("school_subject").isNotNull())
        .groupBy("school_subject").agg(F.array_sort(F.collect_list(F.struct("day", "sold"))).alias("days"))
    )

    @F.pandas_udf("array<int>")
    def lengths(sold: pd.Series) -> pd.Series:
        return sold.map(lambda x: stage_lengths(np.asarray(x, float), stages, shortest))

    cut = series.withColumn("lengths", lengths(F.col("days.sold"))).select(
        "school_subject", "days", "lengths", F.posexplode("lengths").alias("at", "length"))
    before = F.aggregate(F.slice("lengths", F.lit(1), F.col("at")), F.lit(0), lambda total, x: total + x)
    own = cut.select("school_subject", (F.col("at") + 1).alias("stage"), F.slice("days", before + 1, F.col("length")).alias("own"))
    dated = own.select(
        "school_subject", "stage", F.date_format(F.col("own")[0]["day"], "yyyyMMdd").alias("first_day"),
        F.date_format(F.element_at("own", -1)["day"], "yyyyMMdd").alias("last_day"),
        F.aggregate("own", F.lit(0.0), lambda total, x: total + x["sold"]).alias("gmv"), F.size("own").alias("dates"))
    daily = dated.withColumn("daily_gmv", F.col("gmv") / F.col("dates"))
    previous = F.lag("daily_gmv").over(Window.partitionBy("school_subject").orderBy("stage"))
    return daily.withColumn("change_rate", change_rate(F.col("daily_gmv"), previous)).drop("dates")


def enrolment_values(prepared: DataFrame, dims: list[str]) -> DataFrame:
    """One row for each member and camp with the values of ``dims``.

    Of several purchases the one with the smallest ``buy_order_id`` counts; where
    its repeated rows differ, the smallest text that isn't null.
    """
    order = F.col("buy_order_id")
    known = {d: F.min(F.when(F.col(d).isNotNull(), F.struct(order.alias("order"), F.col(d).cast("string").alias("value")))).alias(d) for d in dims}
    found = prepared.groupBy("member_id", "camp_id").agg(F.min(order).alias("order"), *known.values())
    return found.select(
        "member_id", "camp_id", *[F.when(F.col(d)["order"].eqNullSafe(F.col("order")), F.col(d)["value"]).alias(d) for d in dims])


def gmv_alert_reasons(events: DataFrame, schedule: DataFrame, prepared: DataFrame, paths: DataFrame, days: int = 7,
                      threshold: float = 0.2, least_share: float = 0.2) -> DataFrame:
    """Slices that hold at least ``least_share`` of a subject's significant rise or drop of weekly GMV.

    ``prepared`` are cleaned enrolments with ``member_id, camp_id, buy_order_id``;
    they give each payment its dimension values.  ``paths`` are the dimension paths
    to search, without repeated ones.  A slice is reported only if all wider slices
    on its path hold ``least_share`` too.

    Payments are summed per slice and date first; only these sums are then laid
    beside the alerts whose two periods hold the date.  The slices of a path share
    out an alert's payments, so at most (1 + threshold) / (threshold * least_share)
    of them can hold that share: 30 with the standard parameters.
    """
    if threshold <= 0 or least_share <= 0:
        raise ValueError("threshold and least_share must be above 0")
    dims = catalogue_dims(paths)
    alerts = gmv_alerts(events, schedule, days, threshold).where(
        "school_subject IS NOT NULL AND alert <> 'flat' AND gmv <> base_gmv"
    ).select("school_subject", F.to_date("day", "yyyyMMdd").alias("alert_day"), (F.col("gmv") - F.col("base_gmv")).alias("moved"))
    paid = paid_orders(events)
    # Only enrolments that were paid for need their values.
    enrolled = spread(prepared.select("member_id", "camp_id", "buy_order_id", *dims), "member_id", "camp_id")
    buyers = enrolled.join(paid.select("member_id", "camp_id"), ["member_id", "camp_id"], "left_semi")
    sold = (
        paid.join(schedule.select("camp_id", *SEGMENT, COHORT), "camp_id")
        .join(enrolment_values(buyers, dims), ["member_id", "camp_id"])
        .groupBy(*SEGMENT, COHORT, "day", *dims).agg(F.sum("amount").alias("amount"))
    )
    slice_ = ("school_subject", "lesson_type", "path_id", "key")
    by_day = keyed_cells(sold, paths).groupBy(*slice_, "day").agg(F.sum("amount").alias("amount"))
    near = by_day.withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(2 * days - 1)))).withColumn("alert_day", F.date_add("day", F.col("ago")))
    period = lambda inside: F.coalesce(F.sum(F.when(inside, F.col("amount"))), F.lit(0.0))
    shares = (
        near.join(alerts, ["school_subject", "alert_day"]).groupBy(*slice_, "alert_day")
        .agg(period(F.col("ago") < days).alias("gmv"), period(F.col("ago") >= days).alias("base_gmv"), F.first("moved").alias("moved"))
        .withColumn("share", (F.col("gmv") - F.col("base_gmv")) / F.col("moved"))
        .where(round9(F.col("share")) >= least_share)
        .join(paths.select("path_id", "dims"), "path_id")
    )
    held = F.collect_list(F.struct("dims", "key")).over(Window.partitionBy("school_subject", "lesson_type", "alert_day"))
    wider = lambda n: F.struct(F.slice("dims", F.lit(1), n).alias("dims"), F.slice("key", F.lit(1), n).alias("key"))
    reached = F.forall(F.sequence(F.lit(1), F.size("key")), lambda n: F.array_contains(F.col("held"), wider(n)))
    return shares.withColumn("held", held).where(reached).select(
        "school_subject", F.date_format("alert_day", "yyyyMMdd").alias("day"), "lesson_type", "path_id", "key", "gmv", "base_gmv", "share")
