"""Removal of passages that occur earlier in the corpus, byte for byte.

A byte goes if a string of ``length`` bytes that covers it also starts earlier:
in a document with a smaller id, or earlier in the same one.

Every such string holds at least one *seed*: the ``SEED`` bytes with the
smallest hash of the string.  Equal strings have the same seeds, so only the
surroundings of seeds that occur twice need a look.  Surroundings that are
equal as a whole are settled by counting.  The different ones that share a
seed go to shards, where a suffix array puts equal strings next to each other
and its permuted common prefixes tell how long they agree.  Texts are scanned
three times, but move only once, when their bytes are cut out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.suffix_arrays import permuted_common_prefixes, suffix_array
from cohortlens.llm.text_arrays import PrefixHash, mix, slices
from cohortlens.sources.tables import read_table
from cohortlens.stages import StageWriter

LENGTH = 100
SEED = 32
#: Surroundings in one shard, about; each has ``length`` to ``2 * length - SEED`` bytes.
SHARD_ROWS = 4_000
#: A seed with more different surroundings than this is compared string by string instead.
CROWD = 4_000
#: Bits of the filters that scans use: 8 MB whatever the input.
FILTER_BITS = 1 << 26

_KEY = "doc_id long, text_key long"


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of ``width`` neighbours, for each place that has as many."""
    reach = 1
    while reach * 2 <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    return np.minimum(x[: len(x) - (width - reach)], x[width - reach :]) if width > reach else x


class Seeds:
    """Seeds of a slice of texts: for each its hash, its document and the strings that have it.

    The strings start at ``low`` to ``high - length``; a string of ``length``
    bytes belongs to the first of its smallest seeds alone.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, length: int):
        self.text = PrefixHash(data)
        self.hashes, self.doc, self.low, self.high = np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
        if len(data) < length:
            return
        start = np.arange(len(data) - SEED + 1)
        hashes = self.text.rolling(SEED)
        # The place in the lowest bits breaks ties and tells where the smallest one stands.
        bits = np.uint64(max(1, len(data)).bit_length())
        at = _sliding_least((hashes >> bits << bits) | start.astype(np.uint64), length - SEED + 1) & ((np.uint64(1) << bits) - np.uint64(1))
        inside = np.zeros(len(at) + 1, np.int64)
        size = np.diff(bounds)
        long = np.flatnonzero(size >= length)
        np.add.at(inside, bounds[long], 1)
        np.add.at(inside, bounds[long] + size[long] - length + 1, -1)
        whole = np.flatnonzero(np.cumsum(inside[:-1]))
        if not len(whole):
            return
        at = at[whole].astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (whole[1:] != whole[:-1] + 1)]))
        self.hashes, self.low = mix(hashes[at[new]]), whole[new]
        self.high = whole[np.append(new[1:], len(whole)) - 1] + length
        self.doc = np.searchsorted(bounds, self.low, "right") - 1

    def keep(self, some: np.ndarray) -> None:
        self.hashes, self.doc, self.low, self.high = self.hashes[some], self.doc[some], self.low[some], self.high[some]


def _in_filter(bits: np.ndarray, x: np.ndarray) -> np.ndarray:
    b = (x & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return (bits[b >> 3] >> (b & 7).astype(np.uint8) & 1).astype(bool)


def _filter(rows: DataFrame, column: str) -> np.ndarray:
    """A bit for each value of a long column, by its lowest bits."""
    bit = F.col(column).bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in rows.groupBy(F.floor(bit / 32768).cast("int").alias("part")).agg(F.bitmap_construct_agg(bit % 32768).alias("bits")).collect():
        bits[r["part"] * 4096 : (r["part"] + 1) * 4096] = np.frombuffer(r["bits"], np.uint8)
    return bits


def _scan(docs: DataFrame, firsts: Broadcast, length: int, schema: str, make: Callable) -> DataFrame:
    """Rows that ``make`` builds from the seeds of each slice of texts, exact copies left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = _place(batch.column(0).to_numpy(), batch.column(1).to_numpy(), np.zeros(len(batch), np.int64))
            batch = batch.filter(pa.array(_in_filter(firsts.value, place.view(np.uint64))))
            for first, last, data, bounds in slices(batch.column(2)):
                yield make([batch.column(i).slice(first, last - first) for i in (0, 1)], data, bounds, Seeds(data, bounds, length))

    return docs.mapInArrow(run, schema)


def _place(ids, keys, low):
    """One number for a place of a document, from columns or arrays alike."""
    return keys ^ (ids << 13) ^ low if isinstance(low, np.ndarray) else keys.bitwiseXOR(F.shiftleft(ids, 13)).bitwiseXOR(low)


def _runs(doc: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end of the stretches that strings starting at ``start`` cover; sorted input."""
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + length)
    first = np.flatnonzero(new)
    return doc[first], start[first], start[np.append(first[1:], len(doc)) - 1] + length if len(doc) else start


def _compare_shard(length: int):
    def run(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text_key", "ascending"), ("low", "ascending")])
        ids, keys, low = (shard.column(c).to_numpy() for c in ("doc_id", "text_key", "low"))
        doc = np.cumsum(np.append(True, (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1]))) - 1
        texts = shard.column("around").to_pylist()
        data = np.frombuffer(b"\xff".join(texts), np.uint8)
        size = np.array([len(t) for t in texts])
        begin = np.cumsum(size + 1) - size - 1
        order = suffix_array(data, length)
        agree = permuted_common_prefixes(data, order, length)[order] >= length
        group = np.cumsum(~agree)
        row = np.searchsorted(begin, order, "right") - 1
        offset = order - begin[row]
        whole = offset + length <= size[row]
        group, row, offset = group[whole], row[whole], offset[whole]
        # Surroundings overlap, so a string may occur several times at one place of a document.
        place = (doc[row].astype(np.int64) << 32) + low[row] + offset
        if len(place):
            first = np.flatnonzero(np.diff(group, prepend=-1))
            earliest = np.minimum.reduceat(place, first)
            place = np.unique(place[place > np.repeat(earliest, np.diff(np.append(first, len(place))))])
        d, start, end = _runs(place >> 32, place & 0xFFFFFFFF, length)
        at = np.searchsorted(doc, d)
        return pa.table({"doc_id": ids[at], "text_key": keys[at], "start": start, "end": end})

    return run


def _windows(length: int):
    """Every string of ``length`` bytes of surroundings, by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                data = np.frombuffer(batch.column("around")[i].as_py(), np.uint8)
                start = np.arange(len(data) - length + 1)
                one = [pa.array([batch.column(c)[i].as_py()] * len(start), pa.int64()) for c in ("doc_id", "text_key", "seed")]
                yield pa.RecordBatch.from_arrays(
                    [*one, pa.array(PrefixHash(data).of(start, start + length).view(np.int64)), pa.array(start + batch.column("low")[i].as_py())],
                    names=["doc_id", "text_key", "seed", "string", "start"])

    return run


def repeated_spans(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Byte ranges ``[start, end)`` that strings occurring earlier cover: ``doc_id, text_key, start, end``.

    ``docs`` has ``doc_id`` and ``text_key`` (not null, ordering the documents)
    and ``text`` (binary).  Rows equal in both keys are one document.  Ranges
    of a document may overlap.  Of texts that occur several times only the one
    with the smallest id is sure to be looked at: the others are repeats as a
    whole, and their ranges may be missing.
    """
    stages, spark = StageWriter(docs.sparkSession), docs.sparkSession
    place = _place(F.col("doc_id"), F.col("text_key"), F.lit(0).cast("long"))
    firsts = spark.sparkContext.broadcast(_filter(
        docs.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).select(place.alias("place")), "place"))

    def count(keys, data, bounds, found):
        values, n = np.unique(found.hashes, return_counts=True)
        return pa.RecordBatch.from_pydict({"seed": values.view(np.int64), "n": np.minimum(n, 2).astype(np.int32)})

    repeated = _scan(docs, firsts, length, "seed long, n int", count).groupBy("seed").agg(F.sum("n").alias("n")).where("n > 1")
    wanted = spark.sparkContext.broadcast(_filter(repeated, "seed"))

    def occurrences(keys, data, bounds, found):
        found.keep(_in_filter(wanted.value, found.hashes))
        begin = bounds[found.doc]
        take = pa.array(found.doc)
        return pa.RecordBatch.from_arrays(
            [*[k.take(take) for k in keys], pa.array(found.hashes.view(np.int64)), pa.array(found.text.of(found.low, found.high).view(np.int64)),
             pa.array((found.low - begin).astype(np.int32)), pa.array((found.high - begin).astype(np.int32))],
            names=["doc_id", "text_key", "seed", "around", "low", "high"])

    found = stages.cut(_scan(docs, firsts, length, f"{_KEY}, seed long, around long, low int, high int", occurrences), "occurrences")
    kinds = stages.cut(
        found.groupBy("seed", "around").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_key", "low")).alias("first")), "kinds")
    again = (
        found.join(kinds.where("n > 1").select("seed", "around", "first"), ["seed", "around"])
        .where(F.struct("doc_id", "text_key", "low") > F.col("first"))
        .select("doc_id", "text_key", F.col("low").cast("long").alias("start"), F.col("high").cast("long").alias("end"))
    )

    # Different surroundings of one seed: their first occurrences stand for all.
    several = stages.cut(kinds.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1"), "several")
    open_now = kinds.join(several.select("seed"), "seed", "left_semi").select(
        _place(F.col("first.doc_id"), F.col("first.text_key"), F.col("first.low").cast("long")).alias("place"))
    places = spark.sparkContext.broadcast(_filter(open_now, "place"))
    rows = several.agg(F.sum("n")).first()[0] or 0

    def cut_out(keys, data, bounds, found):
        found.keep(_in_filter(wanted.value, found.hashes))
        ids, texts = (k.to_numpy()[found.doc] for k in keys)
        found.keep(_in_filter(places.value, _place(ids, texts, found.low - bounds[found.doc]).view(np.uint64)))
        take = pa.array(found.doc)
        return pa.RecordBatch.from_arrays(
            [*[k.take(take) for k in keys], pa.array(found.hashes.view(np.int64)), pa.array(found.low - bounds[found.doc]),
             pa.array([data[a:b].tobytes() for a, b in zip(found.low, found.high, strict=True)], pa.binary())],
            names=["doc_id", "text_key", "seed", "low", "around"])

    texts = _scan(docs, firsts, length, f"{_KEY}, seed long, low long, around binary", cut_out)
    texts = stages.cut(texts.join(several, "seed").withColumnRenamed("n", "kinds"), "surroundings")
    span = f"{_KEY}, start long, end long"
    shard = F.pmod(F.xxhash64("seed"), F.lit(max(1, rows // SHARD_ROWS)))
    compared = (
        texts.where(F.col("kinds") <= crowd).select("doc_id", "text_key", "low", "around", shard.alias("shard"))
        .groupBy("shard").applyInArrow(_compare_shard(length), span)
    )
    strings = texts.where(F.col("kinds") > crowd).mapInArrow(_windows(length), f"{_KEY}, seed long, string long, start long")
    first = strings.groupBy("seed", "string").agg(F.min(F.struct("doc_id", "text_key", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    crowded = (
        strings.join(first, ["seed", "string"]).where(F.struct("doc_id", "text_key", "start") > F.col("first"))
        .select("doc_id", "text_key", "start", (F.col("start") + length).alias("end"))
    )
    return again.unionByName(compared).unionByName(crowded)


def merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Maximal runs of overlapping or touching ranges, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _keyed(docs: DataFrame) -> DataFrame:
    """Keys that order documents and tell apart different texts of one id; a missing id comes first."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.withColumns({"_id": F.coalesce("doc_id", F.lit(-(1 << 63))), "_key": F.xxhash64(text), "_bytes": text})


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` with ``_bytes`` and the ranges to remove in ``_spans`` (null: none)."""
    keyed = _keyed(docs)
    spans = repeated_spans(keyed.select(F.col("_id").alias("doc_id"), F.col("_key").alias("text_key"), F.col("_bytes").alias("text")), length)
    # Exact copies of an earlier document go as a whole.
    rows = keyed.select("_id", "_key", F.octet_length("_bytes").cast("long").alias("end")).where(F.col("end") >= length)
    copied = rows.groupBy("_key").agg(F.count("*").alias("n"), F.min("_id").alias("first")).where("n > 1")
    whole = rows.join(copied, "_key").where("_id > first").select(
        F.col("_id").alias("doc_id"), F.col("_key").alias("text_key"), F.lit(0).cast("long").alias("start"), "end")
    # As many ranges as seeds at most, so a list stays in proportion to its text.
    listed = spans.unionByName(whole).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_list(F.struct("start", "end")).alias("_spans"))
    return keyed.join(listed, ["_id", "_key"], "left")


def removal_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What removal does to each text: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``; null texts are empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": []}
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                text, runs = text.as_py(), merge_spans(spans.as_py() or [])
                kept, done = hashlib.sha256(), 0
                for start, end in runs:
                    kept.update(text[done:start])
                    done = end
                kept.update(text[done:])
                out["n_bytes"].append(len(text))
                out["n_removed"].append(sum(b - a for a, b in runs))
                out["n_spans"].append(len(runs))
                out["kept_sha256"].append(kept.hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(v) for v in out.values()]], names=["doc_id", *out])

    return _with_spans(docs.select("doc_id", "text"), length).select("doc_id", "_bytes", "_spans").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``; characters that a cut would split stay whole.

    All other columns come back as they are, whatever their names.
    """

    @F.udf("string", useArrow=True)
    def cut(text: bytes, spans: list | None) -> str:
        kept, done = [], 0
        for start, end in merge_spans(spans):
            while start < len(text) and text[start] & 0xC0 == 0x80:
                start += 1
            while end < len(text) and text[end] & 0xC0 == 0x80:
                end -= 1
            if end > start:
                kept.append(text[done:start])
                done = end
        return b"".join([*kept, text[done:]]).decode("utf-8", "replace")

    changed = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut("_bytes", F.coalesce("_spans", F.array())))
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    found = _with_spans(docs.select("doc_id", "text", others), length)
    return found.select(*[(changed if c == "text" else F.col("others").getField(c)).alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Removal of repeated passages of 100 bytes from every row of ``documents``."""
    return removal_digests(read_table(spark, base_dir, "documents"))
