"""Tables in partitions that are replaced as a whole and stay readable meanwhile.

A partition is written as a new version beside the old one,
``<table>/version=<n>/<column>=<value>``.  A version counts once its job has
left the success marker, which is the last thing that a job writes; readers take
the newest version that counts for each value.  So a write that is stopped
half-way changes nothing, and a reader never sees a missing or half-written
partition.  Old versions are left in place for readers that still use them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION = "version"


def _found(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or []]


def versions(spark: SparkSession, path: str) -> list[str]:
    """Complete versions directly below ``path``, oldest first."""
    return sorted(os.path.dirname(f).rpartition("=")[2] for f in _found(spark, os.path.join(path, f"{VERSION}=*", "_SUCCESS")))


def written(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """The folder that holds the newest complete version of each partition, by value."""
    complete = {os.path.dirname(f) for depth in ("", f"{column}=*") for f in _found(spark, os.path.join(path, f"{VERSION}=*", depth, "_SUCCESS"))}
    folders = _found(spark, os.path.join(path, f"{VERSION}=*", f"{column}=*"))
    return {f.rpartition("=")[2]: f for f in sorted(folders) if f in complete or os.path.dirname(f) in complete}


def _next_version(spark: SparkSession, path: str) -> str:
    """A folder for a new version; stopped writes keep their numbers."""
    started = [int(f.rpartition("=")[2]) for f in _found(spark, os.path.join(path, f"{VERSION}=*"))]
    return os.path.join(path, f"{VERSION}={max(started, default=0) + 1:09d}")


def write_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Make ``df`` the partition ``value`` and leave the others alone.

    An empty ``df`` leaves an empty partition, which replaces older rows and records that the value is finished.
    """
    df.drop(column).write.parquet(os.path.join(_next_version(df.sparkSession, path), f"{column}={value}"))


def write_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace every partition that ``df`` has rows of, all at one moment."""
    df.hint("rebalance", column).write.partitionBy(column).parquet(_next_version(df.sparkSession, path))


def read_partitions(spark: SparkSession, path: str, column: str, values: list[str] | None = None,
                    schema: StructType | None = None) -> DataFrame:
    """All partitions, or those of ``values``; the partition column is text, as it was written.

    With a ``schema`` (without the partition column), a table without these partitions is empty.
    """
    folders = [f for v, f in written(spark, path, column).items() if values is None or v in values]
    if not folders and schema:
        return spark.createDataFrame([], schema).withColumn(column, F.lit(None).cast("string"))
    found = spark.read.option("basePath", path).parquet(*folders)
    return found.withColumn(column, F.col(column).cast("string")).drop(VERSION)
