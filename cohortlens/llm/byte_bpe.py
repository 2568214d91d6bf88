"""Byte-level BPE encoding and decoding with a local rank file.

The rank file is read once on the driver and broadcast (a vocabulary file:
its size does not depend on the data); each Python worker builds one encoder
from it.  Long texts are cut where no match of the split pattern can cross, so
the pieces' ids joined together are the ids of the whole text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.columns import free_names
from cohortlens.sources.tables import read_table

#: How the vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are encoded in pieces of about this many characters.
PIECE_CHARS = 1 << 16
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# A single space between two visible characters: the match before it has
# ended, and the next match starts with it in the whole text and in the piece.
_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
# White space as the split pattern knows it, in runs that are too long for its matching.
_GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
_encoders: dict[str, tiktoken.Encoding] = {}


def encoder(rank_file: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content; built once in each process."""
    key = hashlib.sha256(rank_file).hexdigest()
    if key not in _encoders:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        _encoders[key] = tiktoken.Encoding(key, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encoders[key]


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` cut at safe boundaries, each piece ending at the first one after ``size`` characters."""
    start = 0
    while len(text) - start > size and (found := _BOUNDARY.search(text, start + size)):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def encode(enc: tiktoken.Encoding, text: str, size: int = PIECE_CHARS) -> list[int]:
    """Ids of a whole text.

    Very long white space is one match of the split pattern, without its last
    character if something follows, and is merged directly.
    """
    if len(text) <= size:
        return enc.encode_ordinary(text)
    ids, start = [], 0
    for gap in _GAP.finditer(text):
        end = gap.end() - (gap.end() < len(text))
        ids += [i for piece in pieces(text[start : gap.start()], size) for i in enc.encode_ordinary(piece)]
        ids += enc._encode_single_piece(text[gap.start() : end])
        start = end
    return ids + [i for piece in pieces(text[start:], size) for i in enc.encode_ordinary(piece)]


def encode_texts(docs: DataFrame, rank_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with a further column of token ids (array of int), named ``ids`` with an underscore for each such name taken.

    Null texts count as empty and get an empty array; special tokens are ordinary text.
    """
    with open(rank_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = docs.select("*", F.lit(None).cast("array<int>").alias(*free_names(docs.columns, ids)))
    at = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(ranks.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                made = pa.array([encode(enc, t or "") for t in part.column(at).to_pylist()], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], made], names=part.schema.names)

    return kept.mapInArrow(run, kept.schema)


def decode_ids(rows: DataFrame, rank_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``rows`` with a further column of the raw bytes that the ids stand for, named like those of ``encode_texts``; null ids give no bytes.

    The bytes need not be valid UTF-8: ids cut from a longer sequence may end inside a character.
    """
    with open(rank_path, "rb") as f:
        ranks = rows.sparkSession.sparkContext.broadcast(f.read())
    kept = rows.select("*", F.lit(None).cast("binary").alias(*free_names(rows.columns, decoded)))
    at = kept.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(ranks.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                made = pa.array([enc.decode_bytes(x or []) for x in part.column(at).to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], made], names=part.schema.names)

    return kept.mapInArrow(run, kept.schema)


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per document: token count and digests of its ids and of the bytes decoded from them.  Null texts are empty.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers.
    Encoding and decoding share one pass, so no ids travel through Spark.
    """
    with open(rank_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        enc = encoder(ranks.value)
        for batch in batches:
            count, of_ids, of_bytes = [], [], []
            for text in batch.column(1):
                found = encode(enc, text.as_py() or "")
                count.append(len(found))
                of_ids.append(hashlib.sha256(np.array(found, "<u4").tobytes()).hexdigest())
                of_bytes.append(hashlib.sha256(enc.decode_bytes(found)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(count, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def tokenizer_file(name: str = RANK_FILE) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every text of ``documents``."""
    return token_digests(read_table(spark, base_dir, "documents"), tokenizer_file())
