"""Exact similarity components of documents by the Jaccard index of their word shingles.

Sets that share enough shingles share one among their rarest ones, so an index
of those prefixes finds every candidate.  Two relations between sets keep the
work near-linear where many documents resemble each other:

* Index lists are cut into blocks by set size and by the shingle's position
  in the set.  A block's smallest position bounds the overlap that any of its
  sets can have with a probing set, so whole blocks are skipped.
* Every set is first compared with the foremost set of each block it can
  match.  Once those answers are known, sets already connected need no
  comparison, and for the others the overlap with a common, highly similar set
  bounds their own from both sides; only what the bounds leave open is counted.

Before sets are counted in full, a parity of each set in a few words bounds the
overlap from above and rules out nearly all chance candidates.

Only connections are wanted, so the pairs of a group of copies are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import smallest_reachable
from cohortlens.llm.text_arrays import mix, shingle_sets, slices
from cohortlens.sources.tables import read_table
from cohortlens.stages import StageWriter

#: Counters of the table that tells frequent shingles from rare ones; its size doesn't depend on the data.
COUNTERS = 1 << 20
_CHUNKS = 64
#: Bits of the filter that finds the sets a comparison needs: 8 MB whatever the input.
FILTER_BITS = 1 << 26
#: Positions of one block of an index list.
BAND = 8
#: Longs of a set's parity: bit i tells whether an odd number of its shingles hash to i.
#: Index lists carry it folded to a quarter.
PARITY_LONGS = 16
FOLDED = [f"parity_{i}" for i in range(PARITY_LONGS // 4)]
#: Sets of this size and more also have a parity of ``WIDE_LONGS``: the larger the sets, the more bits chance pairs differ in.
WIDE_FROM, WIDE_LONGS = 1500, 128


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How often the shingles of each counter occur, over all documents.

    The counts only set the order in which shingles serve as prefixes; results
    are the same for any order.  Even where a counter serves many shingles, a
    frequent one rarely has a low count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, _, data, bounds in slices(batch.column(0)):
                found = np.concatenate(list(shingle_sets(data, bounds, words)))
                table += np.bincount((found & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        parts = table.astype("<u4").reshape(_CHUNKS, -1)
        yield pa.RecordBatch.from_pydict({"chunk": pa.array(range(_CHUNKS), pa.int32()), "counts": [p.tobytes() for p in parts]})

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), "<u4").astype(np.int64) for c in group.column("counts"))
        return pa.table({"chunk": group.column("chunk").slice(0, 1), "counts": [np.minimum(total, 0xFFFFFFFF).astype("<u4").tobytes()]})

    schema = "chunk int, counts binary"
    partial = docs.select(F.col("text").cast("binary")).mapInArrow(count, schema).withColumn("share", F.spark_partition_id() % 256)
    rows = partial.groupBy("chunk", "share").applyInArrow(add, schema).groupBy("chunk").applyInArrow(add, schema).collect()
    if not rows:
        return np.zeros(COUNTERS, np.uint32)
    return np.concatenate([np.frombuffer(r["counts"], "<u4") for r in sorted(rows, key=lambda r: r["chunk"])])


def _digest(found: np.ndarray) -> int:
    """The same number for equal sets; different ones agree with a probability of 2**-64."""
    return int(mix(np.array([mix(found).sum() + np.uint64(len(found))], np.uint64)).view(np.int64)[0])


def _parity(found: np.ndarray, longs: int) -> np.ndarray:
    bits = 64 * longs
    odd = np.bincount((found >> np.uint64(32) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _prefixes(counts: np.ndarray, words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in slices(batch.column(1)):
                sizes, nodes, prefixes, parities, wide = [], [], [], [], []
                for found in shingle_sets(data, bounds, words):
                    n = len(found)
                    sizes.append(n)
                    nodes.append(_digest(found) if n else None)
                    parities.append(_parity(found, PARITY_LONGS))
                    wide.append(_parity(found, WIDE_LONGS) if n >= WIDE_FROM else None)
                    # Frequent shingles last; the hash orders those alike.
                    order = (counts[(found & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(32)) | (found >> np.uint64(32))
                    prefixes.append(found[np.argsort(order, kind="stable")[: n - -(-percent * n // 100) + 1 if n else 0]].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())),
                     pa.array(parities, pa.list_(pa.int64())), pa.array(wide, pa.list_(pa.int64()))],
                    names=["doc_id", "n", "node", "prefix", "parity", "wide"])

    return run


def _wanted_sets(wanted: np.ndarray, words: int):
    """Sets whose digest is in the filter ``wanted`` (one bit for each hashed digest)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in slices(batch.column(0)):
                kept = [(d, s) for s in shingle_sets(data, bounds, words)
                        if len(s) and wanted[(b := (d := _digest(s)) & (FILTER_BITS - 1)) >> 3] >> (b & 7) & 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d for d, _ in kept], pa.int64()), pa.array([s.view(np.int64) for _, s in kept], pa.list_(pa.int64()))],
                    names=["node", "shingles"])

    return run


class _Comparison:
    """Column conditions for one threshold, on sides with ``n`` (size) and ``pos`` (place of a shared shingle)."""

    def __init__(self, percent: int):
        self.percent = percent

    def need(self, n: Column, m: Column) -> Column:
        """Smallest overlap at which sets of these sizes link."""
        return F.ceil((n + m) * self.percent / (100 + self.percent))

    def size_class(self, n: Column) -> Column:
        """Linked sets are in the same class or in neighbouring ones."""
        return F.floor(F.log(n) / np.log(100 / self.percent) + 1e-9).cast("int")

    def may_link(self, a: str, b: str) -> Column:
        """Whether the sets can link if the shared shingle is the first that they share."""
        n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
        rest = F.least(n - F.col(f"{a}.pos"), m - F.col(f"{b}.pos"))
        differ = sum((F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in FOLDED), F.lit(0))
        return (rest >= self.need(n, m)) & (F.least(n, m) * 100 >= F.greatest(n, m) * self.percent) & self.allows(n, m, differ)

    def allows(self, n: Column, m: Column, differ: Column) -> Column:
        """Whether sets whose parities differ in so many bits can link: each takes a shingle that only one of them has."""
        return n + m - differ >= self.need(n, m) * 2


def _plausible(pairs: DataFrame, parities: DataFrame, rule: _Comparison) -> DataFrame:
    """``pairs`` that the whole parities allow."""
    differ = lambda p, q: F.aggregate(F.zip_with(p, q, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
    allows = lambda p, q: F.coalesce(rule.allows(F.col("n"), F.col("m"), differ(F.col(p), F.col(q))), F.lit(True))
    return (
        pairs.join(parities.select(F.col("node").alias("a"), F.col("parity").alias("p"), F.col("wide").alias("pw")), "a")
        .join(parities.select(F.col("node").alias("b"), F.col("parity").alias("q"), F.col("wide").alias("qw")), "b")
        .where(allows("p", "q") & allows("pw", "qw"))
        .select("a", "b", "n", "m")
    )


def _overlaps(docs: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """``pairs`` (``a, b, n, m``) with ``shared``, the exact size of the intersection.

    Sets are built again from the texts, for the digests in a filter of fixed size.
    """
    spark = docs.sparkSession
    bit = F.col("node").bitwiseAND(F.lit(FILTER_BITS - 1))
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    parts = nodes.groupBy(F.floor(bit / 32768).cast("int").alias("part")).agg(F.bitmap_construct_agg(bit % 32768).alias("bits")).collect()
    wanted = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in parts:
        wanted[r["part"] * 4096 : (r["part"] + 1) * 4096] = np.frombuffer(r["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(wanted)
    sets = (
        docs.select(F.col("text").cast("binary"))
        .mapInArrow(lambda batches: _wanted_sets(shared.value, words)(batches), "node long, shingles array<long>")
        .groupBy("node").agg(F.first("shingles").alias("shingles"))
    )
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
        .select("a", "b", "n", "m", F.size(F.array_intersect("x", "y")).cast("long").alias("shared"))
    )


def similarity_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id, text``).

    Two texts link if ``100 * intersection >= percent * union`` for their sets
    of ``words``-word shingles (A-Z in lower case; shorter texts are one
    shingle).  ``component_id`` is the smallest ``doc_id`` reachable over
    links.  Texts without words and null texts have an empty set and link with
    nothing.  Rows without an id link, but never name a component that has
    another row with an id.
    """
    spark = docs.sparkSession
    stages, rule = StageWriter(spark), _Comparison(percent)
    counts = spark.sparkContext.broadcast(shingle_counts(docs, words))
    sets = stages.cut(
        docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
            lambda batches: _prefixes(counts.value, words, percent)(batches), "doc_id long, n long, node long, prefix array<long>, parity array<long>, wide array<long>"), "sets")
    # Equal sets are one node.
    unique = sets.where("n > 0").groupBy("node", "n").agg(F.first("prefix").alias("prefix"))
    parities = sets.where("n > 0").groupBy("node").agg(F.first("parity").alias("parity"), F.first("wide").alias("wide"))
    postings = unique.select("node", "n", F.posexplode("prefix").alias("pos", "token"))
    # Most shingles in a few sets are there by chance; if no two of the sets can link, the list goes.
    of_class = F.call_function("shiftleft", F.lit(1).cast("long"), rule.size_class(F.col("n")) % 64)
    classes = F.col("classes")
    beside = classes.bitwiseAND(F.shiftleft(classes, 1).bitwiseOR(F.shiftrightunsigned(classes, 63))) != 0
    repeated = (
        postings.groupBy("token").agg(F.count("*").alias("c"), F.min("n").alias("n"), F.max("n").alias("m"),
                                      F.min(F.col("n") - F.col("pos")).alias("rest"), F.bit_or(of_class).alias("classes"))
        .where(((F.col("c") > 2) & ((F.bit_count(classes) < F.col("c")) | beside)) | ((F.col("c") == 2) & (F.col("rest") >= rule.need(F.col("n"), F.col("m"))) & (F.col("n") * 100 >= F.col("m") * percent)))
        .select("token")
    )
    folded = parities.select("node", *[
        F.col("parity")[i].bitwiseXOR(F.col("parity")[i + 4]).bitwiseXOR(F.col("parity")[i + 8]).bitwiseXOR(F.col("parity")[i + 12]).alias(c)
        for i, c in enumerate(FOLDED)])
    lists = stages.cut(
        postings.join(repeated, "token", "left_semi").withColumn("size_class", rule.size_class(F.col("n"))).join(folded, "node"), "lists")

    # First answers: each set against the foremost of each block of its lists.
    near_classes = F.explode(F.array(*[F.col("size_class") + k for k in (-1, 0, 1)]))
    heads = (
        lists.groupBy("token", "size_class").agg(F.min(F.struct("pos", "n", "node", *FOLDED)).alias("h"))
        .select("token", F.explode(F.array("size_class", F.col("size_class") + 1)).alias("size_class"), "h.*")
    )
    pair = [F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"),
            F.when(F.col("x.node") < F.col("y.node"), F.col("x.n")).otherwise(F.col("y.n")).alias("n"),
            F.when(F.col("x.node") < F.col("y.node"), F.col("y.n")).otherwise(F.col("x.n")).alias("m")]
    on_list = (F.col("x.token") == F.col("y.token")) & (F.col("x.size_class") == F.col("y.size_class"))
    met = lists.alias("x").join(heads.alias("y"), on_list & (F.col("x.node") != F.col("y.node")) & rule.may_link("x", "y"))
    first = stages.cut(_plausible(met.select(*pair).distinct(), parities, rule), "first_pairs")
    linked = F.col("shared") >= rule.need(F.col("n"), F.col("m"))
    answers = stages.cut(_overlaps(docs, first, words), "answers")
    links = answers.where(linked).select("a", "b")
    groups = stages.cut(smallest_reachable(links), "groups")

    # What is left: lists with several components, probed by all but their largest one.
    placed = stages.cut(
        lists.join(groups, "node", "left").select(lists["*"], F.coalesce("component", "node").alias("component"),
                                                  F.floor(F.col("pos") / BAND).alias("band")), "placed")
    mixed = (
        placed.groupBy("token", "component").agg(F.count("*").alias("c"))
        .groupBy("token").agg(F.max(F.struct("c", "component"))["component"].alias("main"), F.count("*").alias("k")).where("k > 1")
    )
    probes = placed.join(mixed, "token").where("component <> main").select(
        "token", near_classes.alias("size_class"), "node", "n", "pos", "component", "main", *FOLDED)
    blocks = placed.join(mixed, "token", "left_semi").groupBy("token", "size_class", "band").agg(
        F.min("pos").alias("pos"), F.min("n").alias("least"), F.max("n").alias("most"))
    # The best that a block offers: its smallest position, its largest set for the overlap and its smallest for the need.
    hope = F.least(F.col("x.n") - F.col("x.pos"), F.col("y.most") - F.col("y.pos")) >= rule.need(F.col("x.n"), F.col("y.least"))
    hits = probes.alias("x").join(blocks.alias("y"), on_list & hope).select("x.*", "y.band")
    once = (F.col("y.component") == F.col("x.main")) | (F.col("x.node") < F.col("y.node"))
    second = _plausible(
        hits.alias("x").join(placed.alias("y"), on_list & (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component"))
                             & once & rule.may_link("x", "y"))
        .select(*pair).distinct()
        .join(answers.select("a", "b"), ["a", "b"], "left_anti"), parities, rule)

    # Their overlaps follow within bounds from those with a common, highly similar set.
    known = answers.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("via"), F.col("m").alias("via_n"), "shared"),
        F.struct(F.col("b").alias("node"), F.col("a").alias("via"), F.col("n").alias("via_n"), "shared"))).alias("k")).select("k.*")
    best = known.groupBy("node").agg(F.max(F.struct("shared", "via", "via_n")).alias("best")).select("node", "best.*")
    via = (
        second.alias("p").join(best.alias("k"), F.col("p.a") == F.col("k.node"), "left")
        .join(known.alias("q"), (F.col("p.b") == F.col("q.node")) & (F.col("k.via") == F.col("q.via")), "left")
    )
    s, t = F.col("k.shared"), F.col("q.shared")
    most = F.least(s, t) + F.least(F.col("p.n") - s, F.col("p.m") - t)
    need = rule.need(F.col("p.n"), F.col("p.m"))
    bounded = stages.cut(
        via.select("p.*", F.coalesce(s + t - F.col("k.via_n") >= need, F.lit(False)).alias("sure"), F.coalesce(most >= need, F.lit(True)).alias("open"))
        .where("open"), "bounded")
    more = bounded.where("sure").select("a", "b").unionByName(
        _overlaps(docs, bounded.where("NOT sure").select("a", "b", "n", "m"), words).where(linked).select("a", "b"))
    joined = smallest_reachable(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    # From digests back to documents.
    named = sets.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("least_id")).join(joined, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    ids = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    per_node = named.join(ids, "component").select("node", "component_id")
    return sets.join(per_node, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near copies: of each component the row whose ``doc_id`` names it stays.

    Rows without an id stay; of rows repeated with one id and text, one stays.
    """
    groups = similarity_components(docs, words, percent)
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of ``documents`` at a Jaccard index of 0.9 on 3-word shingles."""
    return similarity_components(read_table(spark, base_dir, "documents"), words=3, percent=90)
