"""From raw documents to token ids in five stages.

Toxic documents go, one document of each group of near copies stays, passages
that occur earlier in the corpus are cut out, sources are mixed to their
target weights, and the texts are encoded.  ``STAGES`` lists the stages; each
takes ``(spark, docs, sf_dir)`` and works on all rows that the one before it
kept.  ``run`` writes every stage to the shared folder and reads it back, so a
lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.byte_bpe import encode_texts, tokenizer_file
from cohortlens.llm.jaccard_join import keep_one_of_each
from cohortlens.llm.repeated_passages import remove_repeats
from cohortlens.llm.source_mixing import mix_documents
from cohortlens.llm.toxicity import tag_toxicity, train
from cohortlens.sources.tables import read_table
from cohortlens.stages import StageWriter


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half; the tagger learns from the labels beside them."""
    tagger = train(docs, read_table(spark, sf_dir, "labels"))
    tagged = tag_toxicity(docs, tagger)
    return tagged.where(F.col(tagged.columns[-2]) < 0.5).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a Jaccard index of 0.8 or more on 5-word shingles."""
    return keep_one_of_each(docs, words=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages of 100 bytes or more that occur earlier; ``n_chars`` follows the text."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the ids of their texts in ``token_ids``."""
    return encode_texts(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("source_mixing", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    stages = StageWriter(spark)
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        docs = stages.cut(stage(spark, docs, sf_dir), name)
        if before:
            stages.drop(before)
        before = name
    return docs
