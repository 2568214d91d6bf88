"""Token counts of a unigram vocabulary without building the tokens.

An Aho-Corasick automaton lists every vocabulary match of a word; a Viterbi
pass over the matches keeps only the best score and its number of pieces at
each position.  Ties go as in common unigram tokenizers: of equally good
segmentations that end at one position, the one whose last piece starts first
stays.  Characters that no piece covers count one token for each UTF-8 byte.

No piece holds a space after another character, so words are counted one by
one and each worker remembers frequent ones.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: An uncovered character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words remembered by one worker before it starts afresh.
REMEMBERED = 400_000

_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def vocabulary(model: bytes) -> list[tuple[str, float]]:
    """Ordinary pieces of a sentencepiece model with their scores."""
    p = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [(p.id_to_piece(i), p.get_score(i)) for i in range(p.get_piece_size())
            if not (p.is_unknown(i) or p.is_control(i) or p.is_byte(i) or p.is_unused(i))]


class WordCounts(dict):
    """Tokens of a word (spaces written as U+2581), computed when first asked for."""

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        if any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces):
            raise ValueError("a piece has a space after another character; words can't be counted apart")
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        best, count = [0.0] + [None] * len(word), [0] * (len(word) + 1)
        done = 0  # positions up to here are final

        def close(to: int) -> None:
            # A position whose last character is no piece by itself may also be reached by that character alone.
            nonlocal done
            while done < to:
                done += 1
                if done not in single:
                    score = best[done - 1] + self.unknown
                    if best[done] is None or score > best[done]:
                        best[done], count[done] = score, count[done - 1] + len(word[done - 1].encode("utf-8", "replace"))

        single: set[int] = set()
        for last, (length, gain) in self.matches.iter(word):  # by end, the longest first
            end = last + 1
            close(end - 1)
            if length == 1:
                single.add(end)
            score = best[end - length] + gain
            if best[end] is None or score > best[end]:
                best[end], count[end] = score, count[end - length] + 1
        close(len(word))
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count[-1]
        return count[-1]

    def of_text(self, text: str) -> int:
        """Tokens of a text: spaces become U+2581 and one more stands before the text; empty texts have none."""
        if not text:
            return 0
        return sum(map(self.__getitem__, _WORD.findall(SPACE + text.replace(" ", SPACE))))


_counters: dict[str, WordCounts] = {}


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, n_tokens`` of every row; null and empty texts have 0 tokens.

    The model file (a vocabulary, whose size does not depend on the data) is
    read on the driver and broadcast.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hashlib.sha256(model.value).hexdigest()
        if key not in _counters:
            _counters[key] = WordCounts(vocabulary(model.value))
        counts = _counters[key]
        for batch in batches:
            n = [counts.of_text(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64())], names=["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unigram token count of every text of ``documents``, with the vocabulary in ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
