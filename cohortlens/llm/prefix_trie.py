"""The trie of dialogue prefixes, with counts for every node.

A dialogue is a path of turn digests.  Paths are cut into ranges at splitter
paths taken from a sample, and each range is sorted and walked by one task.
Dialogues that share a prefix are neighbours in this order, so a node lies in
one range unless it is on the path of a splitter.  The trie of the splitter
paths, the skeleton, is broadcast: tasks finish all other nodes by themselves,
with the nodes of one path open at a time, and send partial sums for skeleton
nodes, which are then added up.  A dialogue that occurs in very many copies is
split by id among several ranges.

The skeleton has at most as many nodes as the splitters (one for each task)
have turns.  A dialogue's path, 16 bytes for each turn, has to fit in memory.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.source_mixing import word_count
from cohortlens.stages import StageWriter

#: Bytes of a turn's digest.
WIDTH = 16
#: Sampled dialogues for each range.
SAMPLED = 30
#: Ids of one skeleton node's dialogues that are sent on in one row, and rows of one output batch.
ENDS, ROWS = 50_000, 20_000

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
_FOUND = NODE + ", parent int, node int, shard int, part int, ends binary"
_FIELDS = [f.split()[0] for f in _FOUND.split(", ")]
_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
_ARROW = pa.schema([(f.split()[0], _TYPES[f.split()[1]]) for f in _FOUND.split(", ")])


def dialogue_paths(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """``conv_id, path, words``: turn digests of each dialogue in order, joined, and the words of each turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    said = turns.select("conv_id", F.struct("turn", digest.alias("digest"), word_count(text).alias("words")).alias("said"))
    # An id without turns adds nothing to the list, but has a dialogue.
    everyone = said.unionByName(ids.select("conv_id"), allowMissingColumns=True).where(F.col("conv_id").isNotNull())
    listed = everyone.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return listed.select("conv_id", F.unhex(F.concat_ws("", "said.digest")).alias("path"), F.col("said.words").alias("words"))


class Skeleton:
    """The trie of the splitter paths; node 0 is the root, and children come after their parents."""

    def __init__(self, splitters: list[tuple[bytes, int, list[int]]]):
        self.child: dict[tuple[int, bytes], int] = {}
        self.parent, self.depth, self.words = [-1], [0], [0]
        for path, _, words in splitters:
            node = 0
            for k, n in enumerate(words):
                key = (node, path[k * WIDTH:(k + 1) * WIDTH])
                if key not in self.child:
                    self.child[key] = len(self.parent)
                    self.parent.append(node)
                    self.depth.append(k + 1)
                    self.words.append(n)
                node = self.child[key]


class _Node:
    """An open node: counts so far, and finished children that wait for its smallest dialogue."""

    __slots__ = ("known", "words", "first", "convs", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, known: int, words: int):
        self.known, self.words = known, words
        self.first, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.waiting = None, []


def _common_turns(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * WIDTH] == b[:middle * WIDTH]:
            low = middle
        else:
            high = middle - 1
    return low


def _walk(dialogues: Iterator[tuple[int, int, bytes, list[int]]], skeleton: Skeleton) -> Iterator[tuple]:
    """Rows of ``_FOUND`` for sorted ``(shard, conv_id, path, words)``.

    Finished nodes have no ``node``; where the parent is on the skeleton,
    ``parent`` names it.  Rows with a ``node`` are partial sums for the skeleton,
    or, if ``ends`` is set, a stretch of the ids that end there.
    """
    nothing = hashlib.sha256(b"").hexdigest()
    opened: list[_Node] = []
    shard, part, before = None, 0, b""

    def ends_row(node: _Node) -> tuple:
        nonlocal part
        part += 1
        ids, node.ends = ",".join(map(str, node.ends)).encode(), None
        return (*[None] * 9, node.known, shard, part, ids)

    def close() -> Iterator[tuple]:
        node = opened.pop()
        above = opened[-1] if opened else None
        if node.known >= 0:
            if node.ends:
                yield ends_row(node)
            # The one reading of its text that can't be saved is taken off when the sums are complete.
            node.saved += node.convs * node.words
            yield (node.first, len(opened), None, node.convs, node.children, node.leaves, node.saved, None, None, node.known, shard, 0, None)
        else:
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * node.words
            row = (node.convs, node.children, node.leaves, node.saved, node.ends.hexdigest() if node.ends else nothing)
            if above.known >= 0:
                yield (node.first, len(opened), None, *row, above.known, None, None, None, None)
            else:
                above.waiting.append((node.first, row))
            for first, child in node.waiting:
                yield (first, len(opened) + 1, node.first, *child, None, None, None, None, None)
            above.children += 1
        if above:
            above.first = node.first if above.first is None else min(above.first, node.first)
            above.convs += node.convs
            above.leaves += node.leaves
            above.saved += node.saved

    for place, conv_id, path, words in dialogues:
        keep = 1 + _common_turns(before, path) if place == shard else 0
        while len(opened) > keep:
            yield from close()
        shard, before = place, path
        if not opened:
            opened.append(_Node(0, 0))
        for k in range(len(opened) - 1, len(words)):
            above = opened[-1].known
            known = skeleton.child.get((above, path[k * WIDTH:(k + 1) * WIDTH]), -1) if above >= 0 else -1
            opened.append(_Node(known, words[k]))
        last = opened[-1]
        last.first = conv_id if last.first is None else min(last.first, conv_id)
        last.convs += 1
        if last.known >= 0:
            last.ends = last.ends or []
            last.ends.append(conv_id)
            if len(last.ends) >= ENDS:
                yield ends_row(last)
        elif last.ends:
            last.ends.update(b",%d" % conv_id)
        else:
            last.ends = hashlib.sha256(b"%d" % conv_id)
    while opened:
        yield from close()


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types, strict=True)], schema=schema)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined ids, from stretches in order."""
    schema = pa.schema([("node", pa.int32()), ("ends_sha256", pa.string())])

    def digests() -> Iterator[tuple]:
        node, state = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["node"] == node:
                    state.update(b"," + row["ends"])
                else:
                    if state:
                        yield node, state.hexdigest()
                    node, state = row["node"], hashlib.sha256(row["ends"])
        if state:
            yield node, state.hexdigest()

    return _batches(digests(), schema)


def _skeleton_rows(found: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """The skeleton's own nodes, in order, from the partial sums of all ranges."""
    sums = found.where("node IS NOT NULL AND ends IS NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    ends = (
        found.where("ends IS NOT NULL").select("node", "shard", "part", "ends")
        .repartition("node").sortWithinPartitions("node", "shard", "part").select("node", "ends")
        .mapInArrow(_digest_ends, "node int, ends_sha256 string")
    )
    by_node = {r["node"]: r for r in sums.join(ends, "node", "left").collect()}
    if not by_node:
        return []
    children, leaves, words = ([0] * len(skeleton.parent) for _ in range(3))
    for node in reversed(range(len(skeleton.parent))):
        children[node] += by_node[node]["n_children"]
        leaves[node] += not children[node]
        words[node] += skeleton.words[node]
        if node:
            above = skeleton.parent[node]
            children[above] += 1
            leaves[above] += leaves[node]
            words[above] += words[node]
    nothing = hashlib.sha256(b"").hexdigest()
    return [
        (r["conv_id"], skeleton.depth[node], by_node[skeleton.parent[node]]["conv_id"] if node else None, r["n_convs"], children[node],
         r["n_leaves"] + leaves[node], r["saved_tokens"] - words[node], r["ends_sha256"] or nothing)
        for node, r in sorted(by_node.items())
    ]


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct prefix of the dialogues, from the empty one (depth 0) on.

    ``turns`` has ``conv_id, turn, role, text``; ``ids`` may add dialogues without
    turns.  Turns are ordered by ``turn``, null first, and equal numbers by the
    digest of what was said; null roles and texts are empty; rows without
    ``conv_id`` belong to no dialogue.  No dialogues, no rows.

    A node's ``conv_id`` is the smallest dialogue that starts with it,
    ``parent_conv_id`` that of its parent, ``n_convs`` their number.  ``n_leaves``
    counts childless nodes below it or itself.  ``saved_tokens`` are the words
    that a cache of prefixes saves below it and in its last turn.
    ``ends_sha256`` is the digest of the ids of the dialogues that end there,
    in order and joined by commas.
    """
    spark = turns.sparkSession
    stages = StageWriter(spark)
    paths = stages.cut(dialogue_paths(turns, turns.select("conv_id").limit(0) if ids is None else ids), "paths")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    every = max(1, paths.count() // (SAMPLED * shards))
    sample = sorted(tuple(r) for r in paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(every)) == 0).select("path", "conv_id", "words").collect())
    splitters = [(bytes(p), c, w) for p, c, w in (sample[len(sample) * k // shards] for k in range(1, shards) if len(sample) >= shards)]
    cuts = spark.sparkContext.broadcast([(p, c) for p, c, _ in splitters])
    skeleton = Skeleton(splitters)
    sent = spark.sparkContext.broadcast(skeleton)

    @F.pandas_udf("int")
    def shard_of(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(cuts.value, x) for x in zip(path, conv_id, strict=True)], dtype="int32")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dialogues = (tuple(x) for b in batches for x in zip(*(c.to_pylist() for c in b.columns), strict=True))
        return _batches(_walk(dialogues, sent.value), _ARROW)

    found = stages.cut(
        paths.withColumn("shard", shard_of("path", "conv_id")).repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("shard", "path", "conv_id").select("shard", "conv_id", "path", "words").mapInArrow(walk, _FOUND), "found")
    stages.drop("paths")
    top = _skeleton_rows(found, skeleton)
    columns = [f.split()[0] for f in NODE.split(", ")]
    parents = spark.createDataFrame([(k, row[0]) for k, row in enumerate(top)], "parent int, above long")
    below = found.where("node IS NULL").join(F.broadcast(parents), "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return below.select(*columns).unionByName(spark.createDataFrame(top, NODE))
