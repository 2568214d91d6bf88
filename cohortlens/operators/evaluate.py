"""Evaluation of every parent split of the newest cohort against history.

For each window and each (path, parent key) the children of the newest
cohort give three rates of the parent:

- actual   = sum over children of share_now * rate_now
- expected = sum of share_now * rate_history
- forecast = sum of share_history * rate_history

The gap expected - forecast is due to the mix (shares moved), actual -
expected to the rates.  Each child's part of either gap is its contribution.
A Jensen-Shannon style surprise of the split decides whether the split is
searched at all.

Per-parent sums are aggregated before the shuffle and joined back to the
children, so a parent with very many children is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.metrics import (
    EPS,
    js_term,
    pct2,
    round9,
    safe_div,
    trunc4,
)
from cohortlens.operators.catalogue import ROOT_PATH_ID
from cohortlens.operators.history import HISTORY_CTES_SQL
from cohortlens.sources.tables import SEGMENT

GROUP = (*SEGMENT, "n_hist", "path_id", "parent_key")


def support_fallback(current: DataFrame, min_support: int = 30, root_fallback: str = "zero") -> DataFrame:
    """History rate ``f_rate`` per newest-cohort cell (root cells left out).

    A cell with at least ``min_support`` history users uses its own history
    rate.  Otherwise a first-level cell gets 0 (``root_fallback='zero'``) or
    the window's overall rate (``'overall'``), and a deeper cell borrows its
    parent's history rate (0 when the parent has no history).  The fallback
    climbs one level only.  ``used_parent`` is true for every cell with too
    little history, also for a first-level cell that gets 0.
    """
    if root_fallback not in ("zero", "overall"):
        raise ValueError(f"unknown root_fallback {root_fallback!r}")
    own = safe_div(F.col("ht"), F.col("hn")).cast("double")
    parent_rate = F.coalesce(safe_div(F.col("pht"), F.col("phn")).cast("double"), F.lit(0.0))
    low = F.col("hn") < F.lit(min_support)
    root_rate = F.lit(0.0) if root_fallback == "zero" else parent_rate
    f_rate = F.when(~low, own).when(F.col("lvl") == 1, root_rate).otherwise(parent_rate)
    cells = current.where(F.col("path_id") != ROOT_PATH_ID).withColumnRenamed("pkey", "parent_key")
    return cells.withColumn("f_rate", f_rate).withColumn("used_parent", low).drop("phn", "pht")


def child_terms(fallback: DataFrame) -> DataFrame:
    """Per-child quantities used by the rates, the surprise and the contributions."""
    has_hpn = F.col("hpn") > 0
    hpn = F.when(has_hpn, F.col("hpn")).otherwise(F.lit(1))
    hpt = F.when(F.col("hpt") > 0, F.col("hpt")).otherwise(F.lit(1))
    return fallback.withColumns({
        "c0": F.col("n_share"),
        "t0": (F.col("t") / F.col("n")).cast("double"),
        "c1": (F.col("hn") / hpn).cast("double"),
        "js_u": js_term(F.col("n_share"), F.col("hn") / (hpn + F.lit(EPS))),
        "js_t": js_term(F.col("t_share"), F.col("ht") / (hpt + F.lit(EPS))),
    })


def evaluate_splits(fallback: DataFrame) -> DataFrame:
    """Children of every parent split with the split's rates and surprise.

    Adds actual / expected / forecast (rounded to 9 decimals), js_u / js_t /
    js_all, and the child's contributions with their explanation columns.
    """
    terms = child_terms(fallback)
    forecast_raw = F.sum(F.col("c1") * F.col("f_rate"))
    last_f = F.max_by(F.col("f_rate"), F.col("key"))
    splits = terms.groupBy(*GROUP).agg(
        round9(F.sum(F.col("c0") * F.col("t0"))).alias("actual"),
        round9(F.sum(F.col("c0") * F.col("f_rate"))).alias("expected"),
        round9(F.when(forecast_raw == 0, last_f).otherwise(forecast_raw)).alias("forecast"),
        F.sum("js_u").alias("js_u_sum"),
        F.sum("js_t").alias("js_t_sum"),
    )
    return contributions(terms.join(splits, list(GROUP)))


def contributions(ev: DataFrame) -> DataFrame:
    """Mix and rate contribution of each child, truncated at 4 decimals, plus
    the percent explanation columns (truncated at 2 decimals)."""
    p, q, f, a = F.col("c0"), F.col("c1"), F.col("f_rate"), F.col("t0")
    mix_raw = safe_div(f * (p - q), F.col("expected") - F.col("forecast") + F.lit(EPS))
    rate_raw = safe_div((a - f) * p, F.col("actual") - F.col("expected") + F.lit(EPS))
    return ev.withColumns({
        "mix": trunc4(mix_raw),
        "rate": trunc4(rate_raw),
        "cur_share": pct2(p),
        "hist_share": pct2(q),
        "mix_pp": pct2(f * (p - q)),
        "mix_pct": pct2(mix_raw),
        "cur_rate": pct2(a),
        "hist_rate": pct2(f),
        "rate_pp": pct2((a - f) * p),
        "rate_pct": pct2(rate_raw),
    })


def rate_triplet(evaluated: DataFrame) -> DataFrame:
    return evaluated.select(*GROUP, "actual", "expected", "forecast").dropDuplicates(list(GROUP))


def js_surprise(evaluated: DataFrame) -> DataFrame:
    return (
        evaluated.select(*GROUP, F.col("js_u_sum").alias("js_u"), F.col("js_t_sum").alias("js_t"))
        .dropDuplicates(list(GROUP))
        .withColumn("js_all", F.col("js_u") + F.col("js_t"))
    )


def js_gate(surprise: DataFrame, gate: float = 0.4295) -> DataFrame:
    """Splits whose surprise, rounded to 9 decimals, exceeds ``gate``."""
    return surprise.where(round9(F.col("js_all")) > F.lit(gate)).select(*GROUP, "js_all")


def ratio_attribution(current: DataFrame) -> DataFrame:
    """Marginal contribution of each newest-cohort slice to the change of the
    segment's conversion rate, from its numerator and denominator changes.

    History is taken per cohort (window sums divided by the window size) so
    that it is on the scale of the single newest cohort.  With the slice's
    conversions and users now (a1, a2) and in an average history cohort (f1,
    f2), and the segment's average history totals F1 (conversions) and F2
    (users), replacing only this slice's history by its present changes the
    rate F1/F2 by (F2*(a1-f1) - F1*(a2-f2)) / (F2*(F2 + a2 - f2)).
    """
    per_cohort = F.col("n_hist").cast("double")
    totals = current.where(F.col("path_id") == ROOT_PATH_ID).select(
        *SEGMENT,
        "n_hist",
        (F.col("ht") / per_cohort).alias("_F1"),
        (F.col("hn") / per_cohort).alias("_F2"),
    )
    cells = current.where(F.col("path_id") != ROOT_PATH_ID).join(
        totals, [*SEGMENT, "n_hist"]
    )
    a1, a2 = F.col("t").cast("double"), F.col("n").cast("double")
    f1, f2 = F.col("ht") / per_cohort, F.col("hn") / per_cohort
    big_f1, big_f2 = F.col("_F1"), F.col("_F2")
    contribution = safe_div(big_f2 * (a1 - f1) - big_f1 * (a2 - f2), big_f2 * (big_f2 + a2 - f2))
    return cells.select(
        *SEGMENT,
        "n_hist",
        "path_id",
        "key",
        F.col("t").alias("conversions"),
        F.col("n").alias("users"),
        f1.alias("hist_conversions"),
        f2.alias("hist_users"),
        contribution.alias("contribution"),
    )


# Reference SQL (DuckDB).  Fallback rates, per-child terms, split sums and
# contributions, built on the history CTEs.
def _js_sql(p: str, q: str) -> str:
    pp = f"(CASE WHEN ({p}) = 0 THEN 0.000001 ELSE ({p}) END)"
    qq = f"(CASE WHEN ({q}) = 0 THEN 0.000001 ELSE ({q}) END)"
    return f"50 * ({pp} * log10(2 * {pp} / ({pp} + {qq})) + {qq} * log10(2 * {qq} / ({pp} + {qq})))"


def _evaluation_ctes(root_rate: str = "0.0") -> str:
    hpn = "(CASE WHEN c.hpn > 0 THEN c.hpn ELSE 1 END)"
    hpt = "(CASE WHEN c.hpt > 0 THEN c.hpt ELSE 1 END)"
    return f"""{HISTORY_CTES_SQL},
fb AS (
  SELECT c.*, c.pkey AS parent_key,
         CASE WHEN c.hn >= 30 THEN CAST(c.ht AS DOUBLE) / c.hn
              WHEN c.lvl = 1 THEN {root_rate}
              ELSE coalesce(CAST(ph.ht AS DOUBLE) / ph.hn, 0.0) END AS f_rate,
         c.hn < 30 AS used_parent,
         c.n_share AS c0, CAST(c.t AS DOUBLE) / c.n AS t0, c.hn / {hpn} AS c1,
         {_js_sql('c.n_share', f'c.hn / ({hpn} + 0.000001)')} AS js_u,
         {_js_sql('c.t_share', f'c.ht / ({hpt} + 0.000001)')} AS js_t
  FROM cvh c
  LEFT JOIN hist ph ON ph.school_subject = c.school_subject AND ph.lesson_type = c.lesson_type
   AND ph.n_hist = c.n_hist AND ph.path_id = c.parent_path_id AND ph.key = c.pkey
  WHERE c.path_id <> 0),
sums AS (
  SELECT fb.*,
         round(sum(c0 * t0) OVER g, 9) AS actual,
         round(sum(c0 * f_rate) OVER g, 9) AS expected,
         round(CASE WHEN sum(c1 * f_rate) OVER g = 0 THEN max_by(f_rate, key) OVER g
                    ELSE sum(c1 * f_rate) OVER g END, 9) AS forecast,
         sum(js_u) OVER g AS js_u_sum, sum(js_t) OVER g AS js_t_sum
  FROM fb
  WINDOW g AS (PARTITION BY school_subject, lesson_type, n_hist, path_id, parent_key)),
contrib AS (
  SELECT sums.*,
         f_rate * (c0 - c1) / (expected - forecast + 0.000001) AS mix_raw,
         (t0 - f_rate) * c0 / (actual - expected + 0.000001) AS rate_raw
  FROM sums)"""


EVALUATION_CTES_SQL = _evaluation_ctes()

SUPPORT_FALLBACK_SQL = f"""
WITH {EVALUATION_CTES_SQL}
SELECT school_subject, lesson_type, n_hist, path_id, key, hn, f_rate, used_parent FROM fb
"""

ROOT_FALLBACK_OVERALL_SQL = f"""
WITH {_evaluation_ctes("coalesce(CAST(ph.ht AS DOUBLE) / ph.hn, 0.0)")}
SELECT school_subject, lesson_type, n_hist, path_id, key, hn, f_rate, used_parent FROM fb
"""

RATE_TRIPLET_SQL = f"""
WITH {EVALUATION_CTES_SQL}
SELECT DISTINCT school_subject, lesson_type, n_hist, path_id, parent_key, actual, expected, forecast FROM sums
"""

JS_TERM_SQL = f"""
WITH {EVALUATION_CTES_SQL}
SELECT school_subject, lesson_type, n_hist, path_id, key, js_u, js_t FROM fb
"""

JS_SURPRISE_SQL = f"""
WITH {EVALUATION_CTES_SQL}
SELECT school_subject, lesson_type, n_hist, path_id, parent_key, sum(js_u) AS js_u, sum(js_t) AS js_t,
       sum(js_u) + sum(js_t) AS js_all
FROM fb GROUP BY ALL
"""

JS_GATE_SQL = f"""
SELECT school_subject, lesson_type, n_hist, path_id, parent_key, js_all
FROM ({JS_SURPRISE_SQL}) WHERE round(js_all, 9) > 0.4295
"""

CONTRIBUTIONS_SQL = f"""
WITH {EVALUATION_CTES_SQL}
SELECT school_subject, lesson_type, n_hist, path_id, key,
       trunc(mix_raw * 10000) / 10000 AS mix, trunc(rate_raw * 10000) / 10000 AS rate,
       trunc(c0 * 10000) / 100 AS cur_share, trunc(c1 * 10000) / 100 AS hist_share,
       trunc(f_rate * (c0 - c1) * 10000) / 100 AS mix_pp, trunc(mix_raw * 10000) / 100 AS mix_pct,
       trunc(t0 * 10000) / 100 AS cur_rate, trunc(f_rate * 10000) / 100 AS hist_rate,
       trunc((t0 - f_rate) * c0 * 10000) / 100 AS rate_pp, trunc(rate_raw * 10000) / 100 AS rate_pct
FROM contrib
"""
