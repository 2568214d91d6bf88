"""A local session with the settings the library is tested with."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  app_name: str = "cohortlens") -> SparkSession:
    """SparkSession on ``local[cores]`` with AQE, UTC time and no web UI.

    A checkpoint folder is made under the system temp folder when none is
    given; this is for single-machine use only.  On a cluster, build the
    session with ``spark.checkpoint.dir`` pointing at shared storage instead.
    """
    ckpt = checkpoint_dir or tempfile.mkdtemp(prefix="cohortlens-ckpt-")
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )
