"""Payment events of the full-price courses.

The event log may deliver an event more than once (exact repeats) and late.
An event is identified by (order_id, event_type); an order has at most one
``paid`` and one ``refunded`` event, both credited to the same camp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.tables import COHORT, SEGMENT

EVENT_KEY = ("order_id", "event_type")
PAID = "paid"
REFUNDED = "refunded"


def distinct_events(events: DataFrame) -> DataFrame:
    """Each (order_id, event_type) once, with its first arrival time.

    Repeats are equal in every field, so taking the minimum of each field
    is exact and independent of arrival order.
    """
    return events.groupBy(*EVENT_KEY).agg(
        F.min("member_id").alias("member_id"),
        F.min("camp_id").alias("camp_id"),
        F.min("event_ts").alias("event_ts"),
        F.min("amount").alias("amount"),
        F.min("pay_channel").alias("pay_channel"),
        F.min("ingest_ts").alias("first_ingest_ts"),
    )


def order_net_amounts(events: DataFrame) -> DataFrame:
    """Per order: paid, refunded (positive), net, refund flag and paid time."""
    ev = distinct_events(events)
    is_paid = F.col("event_type") == F.lit(PAID)
    is_ref = F.col("event_type") == F.lit(REFUNDED)
    out = ev.groupBy("order_id").agg(
        F.min("member_id").alias("member_id"),
        F.min("camp_id").alias("camp_id"),
        F.coalesce(F.sum(F.when(is_paid, F.col("amount"))), F.lit(0.0)).alias("paid"),
        F.coalesce(-F.sum(F.when(is_ref, F.col("amount"))), F.lit(0.0)).alias("refunded"),
        F.max(is_ref).alias("is_refunded"),
        F.min(F.when(is_paid, F.col("event_ts"))).alias("paid_ts"),
    )
    return out.select(
        "order_id", "member_id", "camp_id", "paid", "refunded",
        (F.col("paid") - F.col("refunded")).alias("net"), "is_refunded", "paid_ts",
    )


def cohort_net_sales_from_orders(orders: DataFrame, schedule: DataFrame) -> DataFrame:
    """Gross, refunded and net sales per camp cohort from per-order amounts."""
    camps = schedule.select("camp_id", *SEGMENT, COHORT)
    joined = orders.where(F.col("camp_id").isNotNull()).join(camps, "camp_id")
    out = joined.groupBy(*SEGMENT, COHORT).agg(
        F.sum(F.col("paid_ts").isNotNull().cast("long")).alias("orders"),
        F.sum("paid").alias("gross"),
        F.sum("refunded").alias("refunds"),
        F.sum(F.col("is_refunded").cast("long")).alias("refunded_orders"),
    )
    return out.select(
        *SEGMENT, COHORT, "orders", "gross", "refunds",
        (F.col("gross") - F.col("refunds")).alias("net"), "refunded_orders",
    )


def cohort_net_sales(events: DataFrame, schedule: DataFrame) -> DataFrame:
    return cohort_net_sales_from_orders(order_net_amounts(events), schedule)


def conversion_lag(events: DataFrame, schedule: DataFrame) -> DataFrame:
    """Days from camp start to full-course payment, per cohort."""
    paid = (
        events.where(F.col("event_type") == F.lit(PAID))
        .groupBy("order_id")
        .agg(F.min("camp_id").alias("camp_id"), F.min("event_ts").alias("event_ts"))
    )
    camps = schedule.select("camp_id", *SEGMENT, COHORT)
    lag = F.datediff(F.to_date(F.col("event_ts")), F.to_date(F.col(COHORT), "yyyyMMdd"))
    return (
        paid.join(camps, "camp_id")
        .withColumn("lag_days", lag)
        .groupBy(*SEGMENT, COHORT)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("lag_days").cast("int").alias("min_lag"),
            F.max("lag_days").cast("int").alias("max_lag"),
            F.avg("lag_days").alias("avg_lag"),
        )
    )


def order_reconciliation(rows: DataFrame, events: DataFrame, snapshot: str) -> DataFrame:
    """Converted (member, camp) pairs of a snapshot against paid orders made
    before the end of the snapshot day: both, flag_only or order_only."""
    flagged = (
        rows.where(F.col("is_transfer") == 1)
        .select("member_id", "camp_id")
        .distinct()
        .withColumn("_flag", F.lit(True))
    )
    # Before the day after the snapshot at 00:00 means on or before its date.
    last_day = F.to_date(F.lit(snapshot), "yyyyMMdd")
    ordered = (
        events.where(
            (F.col("event_type") == F.lit(PAID))
            & F.col("camp_id").isNotNull()
            & (F.to_date(F.col("event_ts")) <= last_day)
        )
        .groupBy("member_id", "camp_id")
        .agg(F.countDistinct("order_id").alias("orders"))
    )
    both = flagged.join(ordered, ["member_id", "camp_id"], "full")
    status = (
        F.when(F.col("_flag").isNotNull() & F.col("orders").isNotNull(), F.lit("both"))
        .when(F.col("_flag").isNotNull(), F.lit("flag_only"))
        .otherwise(F.lit("order_only"))
    )
    return both.select(
        "member_id", "camp_id", status.alias("status"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
    )


# Reference SQL (DuckDB) over the payment log.
ORDER_NET_AMOUNTS_SQL = """
WITH ev AS (SELECT DISTINCT order_id, event_type, member_id, camp_id, event_ts, amount FROM transfer_orders)
SELECT order_id, min(member_id) AS member_id, min(camp_id) AS camp_id,
       coalesce(sum(CASE WHEN event_type = 'paid' THEN amount END), 0.0) AS paid,
       coalesce(-sum(CASE WHEN event_type = 'refunded' THEN amount END), 0.0) AS refunded,
       coalesce(sum(CASE WHEN event_type = 'paid' THEN amount END), 0.0)
         - coalesce(-sum(CASE WHEN event_type = 'refunded' THEN amount END), 0.0) AS net,
       bool_or(event_type = 'refunded') AS is_refunded,
       min(CASE WHEN event_type = 'paid' THEN event_ts END) AS paid_ts
FROM ev GROUP BY order_id
"""

COHORT_NET_SALES_SQL = f"""
WITH o AS ({ORDER_NET_AMOUNTS_SQL})
SELECT s.school_subject, s.lesson_type, s.start_dayno,
       sum(CASE WHEN o.paid_ts IS NOT NULL THEN 1 ELSE 0 END) AS orders,
       sum(o.paid) AS gross, sum(o.refunded) AS refunds, sum(o.paid) - sum(o.refunded) AS net,
       sum(CASE WHEN o.is_refunded THEN 1 ELSE 0 END) AS refunded_orders
FROM o JOIN camp_schedule s ON s.camp_id = o.camp_id GROUP BY ALL
"""

CONVERSION_LAG_SQL = """
WITH p AS (SELECT order_id, min(camp_id) AS camp_id, min(event_ts) AS event_ts
           FROM transfer_orders WHERE event_type = 'paid' GROUP BY order_id),
l AS (SELECT s.school_subject, s.lesson_type, s.start_dayno,
             date_diff('day', strptime(s.start_dayno, '%Y%m%d')::DATE, CAST(p.event_ts AS DATE)) AS lag_days
      FROM p JOIN camp_schedule s ON s.camp_id = p.camp_id)
SELECT school_subject, lesson_type, start_dayno, count(*) AS orders, CAST(min(lag_days) AS INTEGER) AS min_lag,
       CAST(max(lag_days) AS INTEGER) AS max_lag, avg(lag_days) AS avg_lag
FROM l GROUP BY ALL
"""

ORDER_RECONCILIATION_SQL = """
WITH p AS (SELECT max(ftime) AS day FROM camp_enrolments),
f AS (SELECT DISTINCT member_id, camp_id FROM camp_enrolments
      WHERE ftime = (SELECT day FROM p) AND is_transfer = 1),
o AS (SELECT member_id, camp_id, count(DISTINCT order_id) AS orders FROM transfer_orders
      WHERE event_type = 'paid' AND camp_id IS NOT NULL
        AND CAST(event_ts AS DATE) <= strptime((SELECT day FROM p), '%Y%m%d')::DATE
      GROUP BY ALL)
SELECT coalesce(f.member_id, o.member_id) AS member_id, coalesce(f.camp_id, o.camp_id) AS camp_id,
       CASE WHEN f.member_id IS NOT NULL AND o.member_id IS NOT NULL THEN 'both'
            WHEN f.member_id IS NOT NULL THEN 'flag_only' ELSE 'order_only' END AS status,
       coalesce(o.orders, 0) AS orders
FROM f FULL JOIN o ON f.member_id = o.member_id AND f.camp_id = o.camp_id
"""

ORDER_STREAM_DEDUP_SQL = """
SELECT order_id, event_type, min(member_id) AS member_id, min(camp_id) AS camp_id, min(event_ts) AS event_ts,
       min(amount) AS amount, min(pay_channel) AS pay_channel, min(ingest_ts) AS first_ingest_ts
FROM transfer_orders GROUP BY order_id, event_type
"""

ORDER_STREAM_NET_SALES_SQL = COHORT_NET_SALES_SQL
