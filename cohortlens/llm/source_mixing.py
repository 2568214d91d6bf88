"""Mixing sources to target weights by pivotal dependent rounding.

A source's target is a share of all words by its weight, limited to
``MAX_COPIES`` times the source; what the limit cuts off is shared again by
weight.  Every document of a source then wants the same number of copies,
usually not a whole one.  Pivotal rounding settles the fractions: two
documents trade mass, weighted by their sizes, until one of them is whole, and
the other trades on.  Small chunks of documents are settled side by side; what
is left over of each chunk meets the others' leftovers at the next level of a
tree, and the last document of a source is rounded to the nearest.  So each
document gets one of the two whole numbers next to its wish, and a source's
words miss its target by less than one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.sources.tables import read_table
from cohortlens.stages import StageWriter

MAX_COPIES = 3
#: Documents that one fold settles, on average, and leftovers that meet at each node of the tree.
CHUNK = 32


def word_count(text: Column) -> Column:
    """Runs of characters other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words each source should give: ``source, source_size, rows, target``.

    ``sizes`` has ``source`` and ``size``.  Sources in code point order, null
    last, weigh 1, 2, 3, 1, ...  The targets are ``min(limit, level * weight)``
    with the one level that makes them add up to all words.  In the order in
    which sources reach their limit, the level is what is left divided by the
    weights left, at the first source that this keeps below its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fills = Window.orderBy(F.col("limit") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before, onward = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
        .withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
        .withColumn("limit", F.col("source_size") * MAX_COPIES)
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onward))
        .withColumn("place", F.row_number().over(fills))
        .withColumn("free", F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("place", "level")))
        .withColumn("level", F.min("free").over(everything)["level"])
        .select("source", "source_size", "rows",
                F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def _settle(docs: Column, seed: int) -> Column:
    """Fold over ``docs`` (structs with size, draw_id, part and the document's key), the largest first.

    Large documents are settled by the many smaller ones after them, so that a small one is left over.

    The result has ``taken``, the documents that get one more copy, and
    ``rest``, the one whose mass ``part`` is still open.
    """
    start = F.struct(F.slice(docs, 1, 0).alias("taken"), docs[0].alias("rest"))

    def step(state: Column, new: Column) -> Column:
        old = state["rest"]
        ratio = new["size"] / old["size"]
        # The most that ``new`` can gain from or give to ``old``; size * part stays the same in sum.
        limits = F.struct(
            F.least(1.0 - new["part"], old["part"] / ratio).alias("up"),
            F.least(new["part"], (1.0 - old["part"]) / ratio).alias("down"),
            (F.pmod(F.xxhash64(new["draw_id"], old["draw_id"], F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)).alias("draw"),
            ratio.alias("ratio"),
        )
        # One-element transforms name values that are used several times.
        moved = F.transform(F.array(limits), lambda x: F.struct(
            F.when(x["draw"] * (x["up"] + x["down"]) < x["down"], x["up"]).otherwise(-x["down"]).alias("by"), x["ratio"].alias("ratio")))
        pair = F.transform(moved, lambda m: F.struct(
            new.withField("part", new["part"] + m["by"]).alias("new"),
            old.withField("part", old["part"] - m["by"] * m["ratio"]).alias("old")))
        whole = lambda d: (d["part"] < 1e-9) | (d["part"] > 1 - 1e-9)
        ordered = F.transform(pair, lambda p: F.when(whole(p["new"]), F.struct(p["new"].alias("done"), p["old"].alias("rest")))
                              .otherwise(F.struct(p["old"].alias("done"), p["new"].alias("rest"))))
        return F.transform(ordered, lambda p: F.struct(
            F.when(p["done"]["part"] > 0.5, F.concat(state["taken"], F.array(p["done"]))).otherwise(state["taken"]).alias("taken"),
            p["rest"].alias("rest")))[0]

    return F.aggregate(F.slice(docs, F.lit(2), F.size(docs)), start, step)


def mix_copies(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Copies of each document in the mix: ``doc_id, source, size, rows, source_size, target, copies``.

    ``docs`` has ``doc_id``, ``source`` and ``size``.  Rows that agree in all
    three are one line of the result, counted in ``rows``, and get the same
    copies each.  Documents without words get the whole part of what their
    source's documents get.  Equal input gives equal output.
    """
    key = ["doc_id", "source", "size"]
    stages = StageWriter(docs.sparkSession)
    units = docs.groupBy(*key).agg(F.count("*").alias("rows"))
    targets = source_targets(docs).withColumnRenamed("rows", "source_rows")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    wanted = stages.cut(
        units.alias("u").join(targets.alias("t"), F.col("u.source").eqNullSafe(F.col("t.source")))
        .select("u.*", "t.source_size", "t.source_rows", "t.target", F.floor(rate + 1e-9).cast("int").alias("least"),
                F.greatest(rate - F.floor(rate + 1e-9), F.lit(0.0)).alias("part")),
        "wanted")
    # By hash, a source's documents fall into chunks of about CHUNK, however many it has.
    chunks = F.ceil(F.col("source_rows") / CHUNK)
    draw_id = F.xxhash64(*key)
    open_now = wanted.where((F.col("size") > 0) & (F.col("part") > 1e-9)).select(
        "source", F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), chunks).alias("chunk"),
        F.struct((F.col("size") * F.col("rows")).alias("size"), draw_id.alias("draw_id"), "part",
                 F.struct(*key).alias("key")).alias("doc"))
    width = wanted.agg(F.max(chunks)).first()[0] or 0
    taken, level = [], 0
    while width:
        settled = stages.cut(
            open_now.groupBy("source", "chunk").agg(F.sort_array(F.collect_list("doc"), False).alias("docs"))
            .select("source", "chunk", _settle(F.col("docs"), seed + level).alias("s")), f"level_{level}")
        taken.append(settled.select(F.explode("s.taken").alias("d")).select("d.key.*"))
        open_now = settled.select("source", F.floor(F.col("chunk") / CHUNK).alias("chunk"), F.col("s.rest").alias("doc"))
        level, width = level + 1, 0 if width == 1 else -(-width // CHUNK)
    more = open_now.where(F.col("doc.part") >= 0.5).select("doc.key.*")
    for part in taken:
        more = more.unionByName(part)
    same = [F.col(f"w.{k}").eqNullSafe(F.col(f"m.{k}")) for k in key]
    return (
        wanted.alias("w").join(more.withColumn("extra", F.lit(1)).alias("m"), same, "left")
        .select(*[f"w.{k}" for k in key], "w.rows", "w.source_size", "w.target",
                (F.col("w.least") + F.coalesce("m.extra", F.lit(0))).alias("copies"))
    )


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its copies say, with all its columns, whatever their names."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    copies = mix_copies(sized.select("doc_id", "source", "size"), seed)
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("doc_id", "source", "size")]
    kept = sized.alias("d").join(copies.where("copies > 0").alias("c"), same)
    return kept.select("d.row", F.explode(F.array_repeat(F.lit(0), F.col("c.copies")))).select("row.*")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes from every row of ``documents``."""
    docs = read_table(spark, base_dir, "documents")
    mixed = mix_copies(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies",
        F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int"))).alias("_row"),
    ).drop("_row")
