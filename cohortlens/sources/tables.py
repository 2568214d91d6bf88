"""Readers for the enrolment snapshot table and its lookup tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The 29 columns of the weekly enrolment snapshot, in source order.
SOURCE_COLUMNS = (
    "ftime", "member_id", "school_subject", "lesson_type", "start_dayno",
    "lesson_level", "camp_id", "chan_name", "sku", "buy_camp_money",
    "transfer_money", "is_transfer", "learning_detail", "add_friend", "add_group",
    "teacher_id", "person_id", "teacher_name", "teacher_location", "buy_order_id",
    "adtag", "channel_level_1", "channel_level_2", "channel_level_3",
    "channel_level_4", "adv_channel_level_4", "teacher_priority",
    "father_depart_id", "depart_id",
)

SEGMENT = ("school_subject", "lesson_type")
COHORT = "start_dayno"
SNAPSHOT = "ftime"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir`` (Parquet file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def enrolments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "camp_enrolments")


def latest_snapshot(df: DataFrame) -> str | None:
    """Greatest snapshot day of an enrolment table (one scalar to the driver)."""
    return df.agg(F.max(SNAPSHOT)).first()[0]


def resolve_snapshot(df: DataFrame, snapshot: str | None) -> str | None:
    return snapshot if snapshot is not None else latest_snapshot(df)


def scan_partition(df: DataFrame, snapshot: str) -> DataFrame:
    """Rows of one snapshot with the 29 source columns, values untouched.

    The equality on the partition column is a literal, so a table partitioned
    by ``ftime`` reads only that folder and a single-file table pushes the
    filter into the Parquet reader; the projection prunes every other column.
    """
    return df.where(F.col(SNAPSHOT) == F.lit(snapshot)).select(*SOURCE_COLUMNS)


def from_own_files(df: DataFrame, snapshot: str | None) -> DataFrame:
    """The enrolments read only from the files that hold rows of ``snapshot``, for plans that scan them several times.

    Spark deals out files by the size of all that a scan lists, so beside the
    other snapshots' files those of one snapshot would land in a few tasks.
    """
    file = F.col("_metadata.file_path")
    found = df.where(F.col(SNAPSHOT) == F.lit(snapshot)).select(file.alias("file")).distinct().collect()
    return df.where(file.isin([f["file"] for f in found]))


def labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display labels, one row per (domain, code)."""
    return read_table(spark, base_dir, "dim_labels").dropDuplicates(["domain", "code"])


def catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "attribution_paths")


# Quotes are doubled, as spreadsheets expect; an empty text is written as two quotes and a null as nothing.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# What the reader takes for null internally; never written.
NO_VALUE = "\0null"


def write_csv(df: DataFrame, path: str) -> None:
    """Write text columns as CSV files with a header that ``read_csv`` reads back unchanged."""
    df.write.mode("overwrite").options(**CSV_FORMAT).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_FORMAT, multiLine=True, nullValue=NO_VALUE, emptyValue="").csv(path)
