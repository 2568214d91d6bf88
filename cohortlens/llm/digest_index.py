"""Exact deduplication against a persistent index of text digests.

The index is a bucketed table with one row for each text ever seen: its
SHA-256 after runs of white space have become one space, the id of the
document that stays for it, and the delivery that brought it.  A delivery is
first reduced to one row for each of its own texts; a sort-merge anti-join with
the index, which is bucketed and sorted by digest and so is not shuffled,
leaves the new ones, and these are appended.  Texts themselves never move.

Adding a delivery again after a stop changes nothing: entries that it had
written are found, missing ones are added, and the answers are the same.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.tables import read_table
from cohortlens.stages import StageWriter, shared_dir

BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of a text with one space for each run of white space; null counts as empty."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(spaced, 256))


def digest_rows(docs: DataFrame, delivery: Column) -> DataFrame:
    """``doc_id, delivery, digest, row`` of every document; ``row`` tells repeated rows apart.

    Write the result before using it more than once, so that ``row`` stays as it is.
    """
    return docs.select("doc_id", delivery.alias("delivery"), text_digest(F.col("text")).alias("digest"),
                       F.monotonically_increasing_id().alias("row"))


def _first_of_each(rows: DataFrame) -> DataFrame:
    """For each digest its number of rows and its first one: the smallest doc_id, rows without one last."""
    order = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "row", "delivery")
    return rows.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("group_size"))


class DigestIndex:
    """The index in the folder ``path``; a new folder makes an empty one.

    ``buckets`` is fixed when the index is made: choose it so that a bucket of
    the index at its full size (about 60 bytes a text) suits one task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark = spark
        self.buckets = buckets
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, delivery STRING) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'""")

    @property
    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def add(self, rows: DataFrame) -> None:
        """Append the texts of ``rows`` (see ``digest_rows``) that the index doesn't have."""
        stages = StageWriter(self.spark)
        new = stages.cut(
            _first_of_each(rows).join(self.entries.hint("merge"), "digest", "left_anti")
            .select("digest", F.col("first.doc_id").alias("keep_id"), "first.delivery"), "new")
        # A bucket is written by one task, as one file, however many tasks there are.
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))
        new.repartitionById(self.buckets, bucket).sortWithinPartitions("digest").write.insertInto(self.table)
        stages.drop()

    def copies(self, rows: DataFrame) -> DataFrame:
        """Every row of ``rows`` beside the document that stays for its text.

        ``doc_id, keep_id, group_size, kept, digest``: ``group_size`` counts the
        rows with this text in ``rows``; exactly one row of a text that came first
        with its delivery is ``kept``, and none of a text known from an earlier one.
        """
        entry = self.entries.select("digest", "keep_id", F.col("delivery").alias("since"))
        own = (F.col("first.delivery") == F.col("since")) & F.col("first.doc_id").eqNullSafe(F.col("keep_id"))
        # Written, so that a text with very many copies can be split among tasks in the next join.
        texts = StageWriter(self.spark).cut(
            _first_of_each(rows).join(entry.hint("merge"), "digest")
            .select("digest", "keep_id", "group_size", F.when(own, F.col("first.row")).alias("kept_row")), "texts")
        return rows.join(texts, "digest").select(
            "doc_id", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("kept_row"), F.lit(False)).alias("kept"), "digest")


def new_documents(docs: DataFrame, index: DigestIndex, delivery: str) -> DataFrame:
    """The rows of ``docs`` whose texts ``index`` didn't have, one for each text, and adds these to it.

    All columns come back as they are, whatever their names.  Null texts count
    as empty; of equal texts the row with the smallest ``doc_id`` stays, and one
    without an id only if no row has one.
    """
    rows = StageWriter(index.spark).cut(digest_rows(docs, F.lit(delivery)), "digests")
    index.add(rows)
    repeats = rows.groupBy("digest", "doc_id").agg(F.count("*").alias("repeats"))
    kept = index.copies(rows).where("kept").select("digest", "doc_id").alias("k")
    same = F.col("k.digest").eqNullSafe(F.col("r.digest")) & F.col("k.doc_id").eqNullSafe(F.col("r.doc_id"))
    kept = kept.join(repeats.alias("r"), same).select("k.digest", "k.doc_id", "repeats")
    packed = docs.select(F.struct("*").alias("row"), text_digest(F.col("text")).alias("digest")).alias("p")
    same = (F.col("p.digest") == F.col("k.digest")) & F.col("p.row.doc_id").eqNullSafe(F.col("k.doc_id"))
    found = packed.join(kept.alias("k"), same).select("p.row", "p.digest", "k.repeats")
    # Only rows that repeat both id and text have to meet.
    once = found.where("repeats > 1").dropDuplicates(["digest"])
    return found.where("repeats = 1").unionByName(once).select("row.*")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which row of ``documents`` stays for each text.

    The table comes as two deliveries, the lower half of the ids first, so the
    second one meets a filled index.
    """
    docs = read_table(spark, base_dir, "documents")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0] or 0
    deliveries = ("1", "2")
    half = F.when(F.col("doc_id") <= middle, deliveries[0]).otherwise(deliveries[1])
    rows = StageWriter(spark).cut(digest_rows(docs, half), "digests")
    index = DigestIndex(spark, os.path.join(shared_dir(spark), "digest_index", uuid.uuid4().hex))
    for delivery in deliveries:
        index.add(rows.where(F.col("delivery") == delivery))
    return index.copies(rows).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
