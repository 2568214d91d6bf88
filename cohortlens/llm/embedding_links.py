"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines.

Each of several tables hashes a vector to the signs of its products with
random directions.  Vectors that share a hash meet in blocks of bounded size,
where their cosines are computed in double precision.  The number of bits
follows the number of vectors and the number of tables follows from the bits,
so that a pair at the threshold is missed with probability ``MISSED``.

Equal vectors are one vector with a count, and a block gives counts of links
and a spanning forest, never its list of pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import smallest_reachable
from cohortlens.sources.tables import read_table
from cohortlens.stages import StageWriter

THRESHOLD = 0.95
#: Probability that no table brings a pair at the threshold together.
MISSED = 1e-5
#: Vectors expected in one bucket, and vectors of one side of a block.
BUCKET, BLOCK = 64, 1024


def plan_tables(n: int, threshold: float = THRESHOLD, missed: float = MISSED) -> tuple[int, int]:
    """Bits of a hash and number of tables for ``n`` vectors."""
    bits = min(40, max(4, round(math.log2(max(n, 1) / BUCKET))))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log1p(-same))


def _directions(dim: int, bits: int, tables: int) -> np.ndarray:
    return np.random.default_rng(dim).standard_normal((dim, bits * tables))


def _hashes(x: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One hash for each row of ``x`` and table."""
    signs = (x @ _directions(x.shape[1], bits, tables) > 0).reshape(len(x), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit rows from a column of little-endian doubles, all of one length."""
    x = np.array([np.frombuffer(v.as_py(), "<f8") for v in column])
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _usable(v: list | None) -> bytes | None:
    """The vector as bytes, or None if it can't have a direction."""
    if not v or None in v:
        return None
    x = np.array(v, "<f8")
    return x.tobytes() if np.isfinite(x).all() and x.any() else None


def _forest(links: np.ndarray) -> np.ndarray:
    """Smallest index that each row and column of a symmetric link matrix reaches."""
    label = np.arange(len(links))
    while True:
        new = np.minimum(label, np.where(links, label[None, :], len(links)).min(axis=1, initial=len(links)))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def linked_vectors(vectors: DataFrame, threshold: float = THRESHOLD, missed: float = MISSED) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding``).

    ``n_links`` counts the other rows with a cosine of ``threshold`` or more,
    ``component_id`` is the smallest id reachable over links.  Null and zero
    vectors, those with null or non-finite components and rows without an id
    link with nothing.  Vectors of different lengths never link.
    """
    stages = StageWriter(vectors.sparkSession)

    def encode(batches):
        for b in batches:
            usable = [None if i is None else _usable(v) for i, v in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(usable, pa.binary())], names=["vec_id", "v"])

    rows = stages.cut(vectors.select("vec_id", "embedding").mapInArrow(encode, "vec_id long, v binary")
                      .withColumn("digest", F.md5("v")), "vectors")
    distinct = rows.where("v IS NOT NULL").groupBy("digest").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("v").alias("v"))
    bits, tables = plan_tables(rows.count(), threshold, missed)

    def hash_rows(batches):
        for b in batches:
            for length in set(widths := [len(v.as_py()) for v in b.column(2)]):
                part = b.filter(pa.array([w == length for w in widths]))
                found = _hashes(_matrix(part.column(2)), bits, tables)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(found), pa.list_(pa.int64())), pa.array([length] * len(part), pa.int32())],
                    names=["id", "n", "v", "hashes", "length"])

    hashed = stages.cut(distinct.select("id", "n", "v").mapInArrow(
        hash_rows, "id long, n long, v binary, hashes array<long>, length int"), "hashed")
    bucket = ["length", "t", "h"]
    met = hashed.select("length", "id", F.posexplode("hashes").alias("t", "h"))
    sizes = met.groupBy(*bucket).agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    # A row of block i joins every pair of blocks (i, j); small buckets have the pair (0, 0) alone.
    mine = F.pmod(F.xxhash64("id", "t"), blocks).cast("int")
    pairs = (
        met.join(sizes, bucket).withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(*bucket, F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "mine", "id")
        .join(hashed.select("id", "n", "v"), "id")
    )

    def compare(group: pa.Table) -> pa.Table:
        ids, n = group.column("id").to_numpy(), group.column("n").to_numpy()
        x = _matrix(group.column("v"))
        links = x @ x.T >= threshold
        np.fill_diagonal(links, False)
        if (i := group.column("i")[0].as_py()) != group.column("j")[0].as_py():
            first = group.column("mine").to_numpy() == i
            links &= first[:, None] != first[None, :]
        a, b = np.nonzero(links)
        if t := group.column("t")[0].as_py():
            # A pair counts in the first table where it meets.
            at = np.unique(a)
            seen = np.zeros((len(ids), t), np.int64)
            seen[at] = _hashes(x[at], bits, tables)[:, :t]
            for k in range(0, len(a), 1 << 16):
                p, q = a[k : k + (1 << 16)], b[k : k + (1 << 16)]
                before = (seen[p] == seen[q]).any(axis=1)
                links[p[before], q[before]] = False
        some = np.flatnonzero(links.any(axis=1))
        near = links[np.ix_(some, some)]
        return pa.table({"id": ids[some], "links": near @ n[some], "root": ids[some][_forest(near)]})

    found = stages.cut(
        pairs.groupBy(*bucket, "i", "j").applyInArrow(compare, "id long, links long, root long"), "found")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = smallest_reachable(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    per_vector = (
        distinct.select("digest", "id", "n").join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("digest", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return rows.join(per_vector, "digest", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"))


def embedding_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of all rows of ``embeddings``."""
    return linked_vectors(read_table(spark, base_dir, "embeddings"))
