"""Sharding along a Hilbert curve over document metadata.

Source, language and the magnitude of the text's size are each quantised to 16
levels that hold about as many rows each; documents are
ordered by their cell's place on a Hilbert curve through the 16 x 16 x 16 grid
and the order is cut into runs of equal row counts.  Neighbours on the curve
are neighbours in every dimension, so a shard spans few sources, languages
and sizes, and a filter on any of them skips most files.

Places in the order come from counts of cells and of hashed parts of cells,
never from one sort in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.columns import free_names
from cohortlens.sources.tables import read_table

BITS = 4
LEVELS = 1 << BITS
#: Parts of a cell by text, and pieces of each by id; a text with a third of all rows is ordered in that many pieces.
PARTS, PIECES = 256, 64


def hilbert_index(point: list[int], bits: int = BITS) -> int:
    """Place of a grid point on the Hilbert curve of ``len(point)`` dimensions (Skilling's transform)."""
    x = list(point)
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(n):
            if x[i] & bit:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip, bit = 0, 1 << (bits - 1)
    while bit > 1:
        if x[n - 1] & bit:
            flip ^= bit - 1
        bit >>= 1
    index = 0
    for b in reversed(range(bits)):
        for v in x:
            index = index << 1 | ((v ^ flip) >> b & 1)
    return index


def _curve(levels: list[Column]) -> Column:
    """Place on the curve of three level columns, read from a constant array over all cells."""
    cells = [hilbert_index([a, b, c]) for a in range(LEVELS) for b in range(LEVELS) for c in range(LEVELS)]
    table = F.expr(f"array({','.join(map(str, cells))})")
    a, b, c = levels
    return F.get(table, ((a * LEVELS + b) * LEVELS + c).cast("int"))


def _level_by_share(counts: DataFrame, name: str) -> DataFrame:
    """Level of each value of ``name``: values in order, each level with about as many rows."""
    per_value = counts.groupBy(name).agg(F.sum("n").alias("n"))
    before = Window.orderBy(F.col(name).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    share = F.coalesce(F.sum("n").over(before), F.lit(0)) / F.sum("n").over(Window.partitionBy())
    return per_value.select(F.col(name).alias("value"), F.floor(share * LEVELS).cast("int").alias("level"))


def hilbert_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and place of each row: ``docs`` columns, then ``shard`` and ``slot`` (from 0 in each shard).

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``size`` and ``text_crc32``;
    a new column whose name is taken gets an underscore at its end.  Row counts
    of shards differ by one at most.  Nulls order last in their dimension.
    Equal texts with the same source and language lie together, so that a
    group of them is in one shard unless a cut falls there or it is larger than
    a shard.  Rows equal in all five columns may swap places.
    """
    known = ["doc_id", "source", "lang", "size", "text_crc32"]
    rows = docs.select(*known, F.struct("*").alias("_row"), F.floor(F.log2(F.greatest("size", F.lit(1)))).alias("magnitude"))
    counts = rows.groupBy("source", "lang", "magnitude").agg(F.count("*").alias("n"))
    levels = counts.alias("p")
    for name in ("source", "lang", "magnitude"):
        found = _level_by_share(counts, name).select("value", F.col("level").alias(f"{name}_level")).alias(name)
        levels = levels.join(found, F.col(f"p.{name}").eqNullSafe(F.col(f"{name}.value")))
    point = [F.col(f"{name}_level") for name in ("source", "lang", "magnitude")]
    levels = levels.select("p.source", "p.lang", "p.magnitude", _curve(point).alias("_cell"))
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"v.{c}")) for c in ("source", "lang", "magnitude")]
    by_text = F.pmod(F.xxhash64("text_crc32"), F.lit(PARTS)) * PIECES
    placed = (
        rows.alias("d").join(levels.alias("v"), same).select("d.*", "v._cell")
        .withColumn("_part", (by_text + F.pmod(F.xxhash64("doc_id"), F.lit(PIECES))).cast("int"))
    )
    parts = placed.groupBy("_cell", "_part").agg(F.count("*").alias("n"))
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cells = parts.groupBy("_cell").agg(F.sum("n").alias("n")).select(
        "_cell", earlier(Window.orderBy("_cell")).alias("cell_start"), F.sum("n").over(Window.partitionBy()).alias("total"))
    starts = parts.select("_cell", "_part", earlier(Window.partitionBy("_cell").orderBy("_part")).alias("part_start")).join(cells, "_cell")
    within = F.row_number().over(Window.partitionBy("_cell", "_part").orderBy("doc_id", "text_crc32", "size")) - 1
    ranked = placed.withColumn("_within", within).join(starts, ["_cell", "_part"]).withColumn(
        "_place", F.col("cell_start") + F.col("part_start") + F.col("_within"))
    shard = F.expr(f"_place * {shards} div total")
    first = F.expr(f"(_shard * total + {shards - 1}) div {shards}")
    shard_name, slot_name = free_names(docs.columns, "shard", "slot")
    return ranked.withColumn("_shard", shard).select(
        "_row.*", F.col("_shard").cast("int").alias(shard_name), (F.col("_place") - first).alias(slot_name))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder for each shard, its rows in curve order, for readers that skip files by column ranges."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard of every row of ``documents``; sizes are UTF-8 bytes of the text plus 1."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return hilbert_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
