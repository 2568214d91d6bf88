"""Plan cuts and shared work folders.

Long attribution plans are cut at a few stages by writing them as Parquet
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``) and
reading them back.  That keeps the optimizer's plan small, lets later stages
see real table sizes, and survives executor loss: the written files are the
lineage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stage tables.

    Uses the session's checkpoint directory.  Only when none is configured and
    Spark runs in local mode (tests, a laptop) is a private temporary folder
    made; on a cluster an unset checkpoint directory is an error, because a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlens-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for stage tables")


class StageWriter:
    """Writes named stages of one run below ``<shared dir>/stages/<run id>``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        base = root or shared_dir(spark)
        self.root = os.path.join(base, "stages", uuid.uuid4().hex)

    def cut(self, df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.root, name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete stages of this run that nothing will read again; all of them when none is named."""
        sc = self.spark.sparkContext
        for where in [os.path.join(self.root, n) for n in names] or [self.root]:
            path = sc._jvm.org.apache.hadoop.fs.Path(where)
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


# Rows that one task groups at a time; their hash table or sort buffer stays at a few hundred MB.
ROWS_IN_TASK = 1_000_000


def _tasks(rows: DataFrame, copies: int = 1) -> int:
    return max(rows.count() * copies // ROWS_IN_TASK + 1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal keys in one task, in more tasks the more rows there are.

    Groupings and joins by these keys, or by these and others, need no other
    shuffle, and the memory of a task does not grow with the table.
    """
    return rows.repartition(_tasks(rows), *keys)


def gather(rows: DataFrame, *keys: str, copies: int = 1) -> DataFrame:
    """Rows with near keys in one task, in more tasks the more rows there are.

    ``copies`` is the number of rows that the next step makes of each; tasks are
    cut by these.  The rows are counted first, so they should be a stage's.
    """
    return rows.repartitionByRange(_tasks(rows, copies), *keys)
