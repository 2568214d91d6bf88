"""Document fingerprints by consistent weighted sampling.

A text's terms are its adjacent word pairs, weighted by how often they occur.
Each of ``SAMPLES`` samples draws, for every term, two gamma variates and a
uniform one that depend on the term alone, rounds the logarithm of the weight
to that term's own grid, and keeps the term with the smallest value.  Two
texts keep the same term at the same rounded weight with a probability equal
to their generalised Jaccard similarity (sum of smaller weights over sum of
larger ones), so the share of equal samples estimates it.

All arithmetic is in integers: equal texts have equal fingerprints on any machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.text_arrays import PrefixHash, mix, slices, word_bounds
from cohortlens.sources.tables import read_table

SAMPLES = 64
#: Longer runs without white space (in bytes) are cut where four bytes hash to one value in eight, so
#: an edit moves only the cuts beside it.
LONGEST_WORD = 32
#: Text handled by one task when neighbouring documents meet.
TASK_BYTES = 32 << 20


def _gamma_quantiles(n: int = 1 << 16) -> np.ndarray:
    """Quantiles of the gamma distribution with shape 2 and rate 1 at ``(i + 1/2) / n``."""
    x = np.concatenate([np.geomspace(1e-4, 1, 100_000), np.linspace(1, 25, 100_001)[1:]])
    return np.interp((np.arange(n) + 0.5) / n, -np.expm1(-x) - x * np.exp(-x), x)


_GAMMA = _gamma_quantiles()
_GRID = np.rint(_GAMMA * (1 << 16)).astype(np.int64)
_START = np.rint(np.log(_GAMMA) * (1 << 32)).astype(np.int64)
_LOW = np.uint64(0xFFFF)


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each document: hashes, counts, and where each document's begin.

    A document of one word has that word as its term, one without words a common term for nothing.
    """
    start, end = word_bounds(data, bounds)
    long = np.flatnonzero(end - start > LONGEST_WORD)
    if len(long):
        inside = np.zeros(len(data) + 1, np.int8)
        inside[start[long]] = 1
        inside[end[long] - 4] -= 1
        four = sum(data[k : len(data) - 3 + k].astype(np.uint32) << np.uint32(8 * k) for k in range(4))
        more = np.flatnonzero((four * np.uint32(0x9E3779B1) >> np.uint32(29) == 0) & (np.cumsum(inside[: len(four)]) > 0)) + 4
        start = np.sort(np.concatenate([start, more]))
        end = np.sort(np.concatenate([end, more]))
    hashes, at = PrefixHash(data, fold_case=True).of(start, end), np.searchsorted(start, bounds)
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:]) if len(hashes) > 1 else hashes[:0]
    found, counts, sizes = [], [], []
    for a, b in zip(at[:-1], at[1:], strict=True):
        own = pairs[a : b - 1] if b - a > 1 else hashes[a:b] if b > a else np.zeros(1, np.uint64)
        terms, n = np.unique(own, return_counts=True)
        found.append(terms)
        counts.append(n)
        sizes.append(len(terms))
    return np.concatenate(found), np.concatenate(counts), np.concatenate([[0], np.cumsum(sizes)[:-1]])


def fingerprints(texts: pa.Array, samples: int = SAMPLES) -> np.ndarray:
    """One row of ``samples`` unsigned 16-bit values for each text of a binary column."""
    out = np.zeros((len(texts), samples), np.uint16)
    for first, last, data, bounds in slices(texts, 1 << 19):
        terms, counts, begins = _terms(data, bounds)
        often = np.flatnonzero(counts > 1)
        log_weight = np.rint(np.log(counts[often]) * (1 << 32)).astype(np.int64)
        for k in range(samples):
            draw = (terms ^ np.uint64(k * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xD6E8FEB86659FD93)
            draw ^= draw >> np.uint64(32)
            draw *= np.uint64(0xD6E8FEB86659FD93)
            shift = (draw >> np.uint64(48)).astype(np.int64)
            grid = _GRID[(draw >> np.uint64(32)) & _LOW]
            # log a = log c - r * (t + 1 - beta); t is 0 for a weight of 1.
            steps = (1 << 16) - shift
            steps[often] += ((log_weight // grid[often] + shift[often]) >> 16) << 16
            value = _START[(draw >> np.uint64(16)) & _LOW] - grid * steps
            out[first:last, k] = mix(np.minimum.reduceat(value, begins).astype(np.uint64)) & _LOW
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples in each row."""
    return (a == b).mean(axis=1)


def _hex(prints: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in prints.astype(">u2")]


def edited_text(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many first characters of ``following``."""
    k = len(text) // 4
    return text[: len(text) - k] + following[:k]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of documents in order; the last row of each range only follows the one before."""
    kept: list[tuple[int | None, bytes]] = []

    def rows(docs: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
        text = [t.decode("utf-8", "replace") for _, t in docs]
        edited = [edited_text(a, b).encode("utf-8", "replace") for a, b in zip(text[:-1], text[1:], strict=True)]
        own, other = fingerprints(pa.array([t for _, t in docs], pa.binary())), fingerprints(pa.array(edited, pa.binary()))
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array([i for i, _ in docs[:-1]], pa.int64()),
            "n_chars": pa.array([len(t) for t in text[:-1]], pa.int64()),
            "edited_sha256": [hashlib.sha256(t).hexdigest() for t in edited],
            "fingerprint": _hex(own[:-1]), "edited_fingerprint": _hex(other),
            "near_edited": likeness(own[:-1], other), "near_next": likeness(own[:-1], own[1:]),
        })

    over, held = False, 0
    for batch in batches:
        ids, texts, edge = batch.column(0), batch.column(1), batch.column(2)
        for i in range(len(batch)):
            if over:
                continue
            over = edge[i].as_py()
            kept.append((ids[i].as_py(), texts[i].as_py()))
            held += len(kept[-1][1])
            if len(kept) > 512 or len(kept) > 1 and held > 1 << 22:
                yield rows(kept)
                kept = kept[-1:]
                held = len(kept[0][1])
    if len(kept) > 1:
        yield rows(kept)


def neighbour_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited form, and how near both and the next text are.

    Order is by ``doc_id`` (null first; rows with one id by text); after the
    last document comes the first.  Null texts are empty.  Every document moves
    once, to the task that holds its range of ids; the first of each range is
    also sent to the range before it.
    """
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"), key.alias("_key"))
    size = rows.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    if not size[1]:
        ranges = []
    else:
        n = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-(size[0] or 0) // TASK_BYTES))
        # Percentiles are ids of the table, so each range starts with one that exists.
        ranges = sorted({*rows.agg(F.min("_key")).first(), *rows.agg(F.percentile_approx("_key", [i / n for i in range(1, n)] or [0.5], 100 * n)).first()[0]})
    n = max(1, len(ranges))

    @F.pandas_udf("array<int>")
    def places(keys: pd.Series) -> pd.Series:
        found = np.searchsorted(ranges, keys.to_numpy(), "right") - 1
        first = keys.to_numpy() == np.array(ranges)[found]
        return pd.Series([[p, (p - 1) % n + n] if f else [p] for p, f in zip(found.tolist(), first.tolist(), strict=True)])

    dealt = (
        rows.select("*", F.explode(places("_key")).alias("_to"))
        .select("doc_id", "text", (F.col("_to") >= n).alias("edge"), "_key", (F.col("_to") % n).alias("_to"))
        .repartitionById(n, F.col("_to"))
        .sortWithinPartitions("edge", "_key", "text")
    )
    return dealt.select("doc_id", "text", "edge").mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every row of ``documents``."""
    return neighbour_fingerprints(read_table(spark, base_dir, "documents"))
