"""Reason rows into the flat, labelled report.

Labels come from a small (domain, code, label) table: a dimension's name is
looked up under the domain ``dim_name``, a value under its dimension's own
name.  Codes without a label are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.metrics import number_text, pct2, round9
from cohortlens.operators.evaluate import GROUP
from cohortlens.operators.search import REASON_KEY
from cohortlens.sources.tables import SEGMENT, SNAPSHOT

MAX_LEVELS = 6
ABSENT = "-1"
DIM_NAME_DOMAIN = "dim_name"

# Columns of the exported report, in order.
EXPORT_COLUMNS = (
    "ftime", "school_subject", "lesson_type", "start_dayno", "his_camps",
    "search_level", "reason_type", "metrics", "dim_1", "dim_2", "dim_3",
    "dim_4", "dim_5", "dim_6", "value_1", "value_2", "value_3", "value_4",
    "value_5", "value_6", "up_a_rate", "up_e_rate", "up_f_rate",
    "a_percentage", "f_percentage", "percentage_change",
    "percentage_change_ratio", "a_rate", "f_rate", "rate_change",
    "rate_change_ratio",
)


def label_reasons(reasons: DataFrame, links: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds ``dims``, ``dim_labels`` and ``value_labels`` (arrays aligned with
    the key) plus ``dim_name`` and ``value_name`` joined with '-'."""
    with_dims = reasons.join(links.select("path_id", "dims"), "path_id")
    lab = labels.select("domain", "code", "label").dropDuplicates(["domain", "code"])
    parts = with_dims.select(
        *REASON_KEY,
        F.posexplode(F.arrays_zip(F.col("dims").alias("d"), F.col("key").alias("v"))).alias("pos", "dv"),
    ).select(*REASON_KEY, "pos", F.col("dv.d").alias("d"), F.col("dv.v").alias("v"))
    dim_lab = lab.select(F.col("domain").alias("_dd"), F.col("code").alias("_dc"), F.col("label").alias("_dl"))
    val_lab = lab.select(F.col("domain").alias("_vd"), F.col("code").alias("_vc"), F.col("label").alias("_vl"))
    parts = parts.join(
        dim_lab, (F.col("_dd") == F.lit(DIM_NAME_DOMAIN)) & (F.col("_dc") == F.col("d")), "left"
    ).join(val_lab, (F.col("_vd") == F.col("d")) & (F.col("_vc") == F.col("v")), "left")
    named = parts.groupBy(*REASON_KEY).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("pos"),
                    F.coalesce(F.col("_dl"), F.col("d")).alias("dl"),
                    F.coalesce(F.col("_vl"), F.col("v")).alias("vl"),
                )
            )
        ).alias("_parts")
    )
    named = named.select(
        *REASON_KEY,
        F.transform("_parts", lambda x: x["dl"]).alias("dim_labels"),
        F.transform("_parts", lambda x: x["vl"]).alias("value_labels"),
    )
    out = with_dims.join(named, list(REASON_KEY))
    return out.withColumn("dim_name", F.array_join("dim_labels", "-")).withColumn(
        "value_name", F.array_join("value_labels", "-")
    )


def explode_levels(labelled: DataFrame) -> DataFrame:
    """dim_1..dim_6 / value_1..value_6 from the labelled arrays, '-1' beyond
    the path's length."""
    out = labelled
    for i in range(1, MAX_LEVELS + 1):
        out = out.withColumn(
            f"dim_{i}", F.coalesce(F.get(F.col("dim_labels"), i - 1), F.lit(ABSENT))
        ).withColumn(f"value_{i}", F.coalesce(F.get(F.col("value_labels"), i - 1), F.lit(ABSENT)))
    return out


def report_columns(exploded: DataFrame, snapshot: str) -> DataFrame:
    """The report in its published column order, typed (numbers stay numbers)."""
    return exploded.select(
        F.lit(snapshot).alias("ftime"),
        *SEGMENT,
        "start_dayno",
        F.col("n_hist").alias("his_camps"),
        F.col("lvl").alias("search_level"),
        "reason_type",
        "metrics",
        *[f"dim_{i}" for i in range(1, MAX_LEVELS + 1)],
        *[f"value_{i}" for i in range(1, MAX_LEVELS + 1)],
        pct2(F.col("actual")).alias("up_a_rate"),
        pct2(F.col("expected")).alias("up_e_rate"),
        pct2(F.col("forecast")).alias("up_f_rate"),
        F.col("cur_share").alias("a_percentage"),
        F.col("hist_share").alias("f_percentage"),
        F.col("mix_pp").alias("percentage_change"),
        F.col("mix_pct").alias("percentage_change_ratio"),
        F.col("cur_rate").alias("a_rate"),
        F.col("hist_rate").alias("f_rate"),
        F.col("rate_pp").alias("rate_change"),
        F.col("rate_pct").alias("rate_change_ratio"),
        "dim_name",
        "value_name",
        "path_id",
        "key",
    )


def export_strings(report: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 31 published columns, all as text (numbers in short decimal form), and the columns ``keep`` as they are."""
    cols = []
    for c in EXPORT_COLUMNS:
        dtype = dict(report.dtypes)[c]
        if dtype == "double":
            cols.append(number_text(F.col(c)).alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return report.select(*cols, *keep)


def reason_text(report: DataFrame) -> DataFrame:
    """One sentence per reason: the value, its share or rate now and before,
    and its contribution to the change of its parent's rate."""
    is_mix = F.col("reason_type") == F.lit("ratio_dim")
    what = F.when(is_mix, F.lit("share")).otherwise(F.lit("conversion rate"))
    now = F.when(is_mix, F.col("a_percentage")).otherwise(F.col("a_rate"))
    before = F.when(is_mix, F.col("f_percentage")).otherwise(F.col("f_rate"))
    pp = F.when(is_mix, F.col("percentage_change")).otherwise(F.col("rate_change"))
    pct = F.when(is_mix, F.col("percentage_change_ratio")).otherwise(F.col("rate_change_ratio"))
    sentence = F.concat(
        F.col("dim_name"), F.lit(" = "), F.col("value_name"), F.lit(": "), what,
        F.lit(" "), F.format_string("%.2f", before), F.lit("% -> "), F.format_string("%.2f", now),
        F.lit("%, moving the parent rate by "), F.format_string("%.2f", pp),
        F.lit(" pp, "), F.format_string("%.2f", pct), F.lit("% of its change"),
        F.lit(" (against "), F.col("his_camps").cast("string"), F.lit(" cohorts)."),
    )
    return report.select(
        "ftime", *SEGMENT, "start_dayno", "his_camps", "search_level", "reason_type",
        "path_id", "key", "metrics", sentence.alias("sentence"),
    )


def expected_rate_text(evaluated: DataFrame, links: DataFrame, labels: DataFrame, gate: float = 0.4295) -> DataFrame:
    """One sentence per surprising split with the conversion rate expected there."""
    names = labels.where(F.col("domain") == DIM_NAME_DOMAIN).select(F.col("code").alias("dim"), "label")
    paths = (
        links.select("path_id", F.posexplode("dims").alias("pos", "dim")).join(names, "dim", "left")
        .groupBy("path_id").agg(F.array_sort(F.collect_list(F.struct("pos", F.coalesce("label", "dim").alias("name")))).alias("parts"))
        .select("path_id", F.array_join("parts.name", "-").alias("names"))
    )
    splits = evaluated.where(round9(F.col("js_u_sum") + F.col("js_t_sum")) > gate).select(*GROUP, "expected").dropDuplicates(list(GROUP))
    sentence = F.concat(
        F.lit("Split by "), F.col("names"), F.lit(": expected conversion rate "), F.format_string("%.2f", pct2(F.col("expected"))), F.lit("%.")
    )
    return splits.join(paths, "path_id").select(*GROUP, sentence.alias("sentence"))


def reason_runs(reasons: DataFrame, days: DataFrame) -> DataFrame:
    """Unbroken runs of reports that contain a reason, one row for each run.

    ``reasons`` holds the reasons of several reports, told apart by ``ftime``.
    ``days`` lists all reports, so that one without any reason ends the runs.
    """
    order = Window.orderBy(SNAPSHOT)  # a short list
    numbered = days.select(SNAPSHOT).distinct().select(
        SNAPSHOT, F.row_number().over(order).alias("nth"), F.lead(SNAPSHOT).over(order).isNull().alias("is_last")
    )
    # Within a run, the report's number and the reason's own count rise together.
    own = F.row_number().over(Window.partitionBy(*REASON_KEY).orderBy("nth"))
    return (
        reasons.select(*REASON_KEY, SNAPSHOT).join(numbered, SNAPSHOT)
        .withColumn("run", F.col("nth") - own)
        .groupBy(*REASON_KEY, "run")
        .agg(
            F.min(SNAPSHOT).alias("first_ftime"), F.max(SNAPSHOT).alias("last_ftime"),
            F.count(F.lit(1)).cast("int").alias("reports"), F.max("is_last").alias("is_current"),
        )
        .drop("run")
    )


def top_reasons(report: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` strongest reasons per segment and window by |contribution|
    (ties broken by level, path, key and reason type for a stable order)."""
    w = Window.partitionBy(*SEGMENT, "his_camps").orderBy(
        F.abs(F.col("metrics")).desc(), F.col("search_level"), F.col("path_id"),
        F.col("key"), F.col("reason_type"),
    )
    return report.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))


def attribution_summary(report: DataFrame) -> DataFrame:
    """Reasons per segment, window, level and reason type."""
    return report.groupBy(
        "ftime", *SEGMENT, "start_dayno", "his_camps", "search_level", "reason_type"
    ).agg(F.count(F.lit(1)).alias("reasons"), F.max(F.col("metrics")).alias("max_metrics"))
