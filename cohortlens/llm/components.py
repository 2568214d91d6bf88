"""Connected components of an edge list, without collecting it.

Alternates two steps until nothing changes: every node passes the smallest id
it sees to its larger neighbours, then every node passes it to its smaller
ones.  Edges turn into stars around each component's smallest id, in a number
of rounds that grows with the logarithm of the component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.stages import StageWriter


def _state(edges: DataFrame) -> tuple[int, int]:
    """Number and order-free checksum of the edges."""
    found = edges.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first()
    return found[0], found[1]


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``edges`` (columns ``a`` and ``b``), smallest ids included.

    Directions and repeats don't matter; edges with a null end are left out.
    Each round is written to the shared folder, so a lost executor costs one round.
    """
    stages = StageWriter(edges.sparkSession)
    now = stages.cut(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "round_0")
    before, k = None, 0
    while (state := _state(now)) != before and state[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct()
        )
        before, k = state, k + 1
        now = stages.cut(small, f"round_{k}")
        stages.drop(f"round_{k - 1}")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
