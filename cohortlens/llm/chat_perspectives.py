"""Multi-party dialogues rendered once from each participant's side.

For every speaker of a conversation the dialogue is written with that speaker
as the assistant and everyone else as a named user; system messages stay as
they are.  Character spans mark what a model should learn: the assistant's
words and the end marker after them.

A dialogue is one row for each speaker.  Only one with more than ``PART_TURNS``
turn numbers comes in parts, so that it never has to fit into one row; the
parts' texts joined in order are the whole rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.tables import read_table

PART_TURNS = 1024
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _render(turns: Column, speaker: Column) -> Column:
    """Fold ``turns`` into the text and the spans to learn, as ``speaker`` sees them."""
    start = F.struct(F.lit("").alias("text"), F.array().cast("array<struct<start:int,end:int>>").alias("learn"))

    def step(state: Column, turn: Column) -> Column:
        own = turn["speaker"] == speaker
        head = F.concat(F.lit(OPEN), F.when(turn["speaker"] == "system", F.lit("system")).when(own, F.lit("assistant"))
                        .otherwise(F.concat(F.lit("user name="), turn["speaker"])), F.lit("\n"))
        begin = F.length(state["text"]) + F.length(head)
        span = F.struct(begin.alias("start"), (begin + F.length(turn["text"]) + len(CLOSE)).alias("end"))
        return F.struct(
            F.concat(state["text"], head, turn["text"], F.lit(CLOSE + "\n")).alias("text"),
            F.when(own, F.concat(state["learn"], F.array(span))).otherwise(state["learn"]).alias("learn"),
        )

    return F.aggregate(turns, start, step)


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """One row for each conversation, participant and part: ``conv_id, assistant, part, piece, text, learn``.

    ``turns`` has ``conv_id, turn, role, text``.  Exactly repeated rows with a
    turn number are copies and count once; without a number each is a turn of
    its own, and these come last.  A null text is empty, a null role is the
    speaker ``unknown``, and rows without ``conv_id`` form one conversation
    without an id.  A speaker's name is written in one line and without
    markers; speakers whose names then agree are one.  ``learn`` holds character spans ``[start,
    end)`` of ``text``.  Markers inside a text are broken up by a space.  If
    more than ``PART_TURNS`` different messages share one turn number, they
    follow their part as pieces of their own, spread by hash.  A conversation
    of system messages alone has no participant and gives no rows.
    """
    plain = lambda text: F.replace(text, F.lit("<|"), F.lit("< |"))
    name = F.regexp_replace(plain(F.coalesce("role", F.lit("unknown"))), r"[\x00-\x1f\x7f-\x9f\u2028\u2029]+", " ")
    rows = turns.select(
        "conv_id", "turn", name.alias("speaker"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("<| im_")).alias("text"))
    said = rows.where("turn IS NOT NULL").distinct().unionByName(rows.where("turn IS NULL"))
    crowd = said.groupBy("conv_id", "turn").agg(F.count("*").alias("n")).where(F.col("n") > PART_TURNS)
    same = F.col("s.conv_id").eqNullSafe(F.col("c.conv_id")) & F.col("s.turn").eqNullSafe(F.col("c.turn"))
    piece = F.when(F.col("c.n").isNotNull(), F.struct(
        "s.turn", F.pmod(F.xxhash64("s.speaker", "s.text"), F.ceil(F.col("c.n") / PART_TURNS)).alias("share")))
    parts = (
        said.alias("s").join(crowd.alias("c"), same, "left")
        .select("s.*", F.floor(F.col("s.turn") / PART_TURNS).alias("part"), piece.alias("piece"))
        .groupBy("conv_id", "part", "piece")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("turn").isNull().alias("late"), "turn", "speaker", "text"))).alias("turns"))
    )
    people = said.where("speaker <> 'system'").select("conv_id", "speaker").distinct()
    return (
        parts.alias("p").join(people.alias("w"), F.col("p.conv_id").eqNullSafe(F.col("w.conv_id")))
        .select("p.conv_id", F.col("w.speaker").alias("assistant"), "p.part", "p.piece",
                _render(F.col("p.turns"), F.col("w.speaker")).alias("r"))
        .select("conv_id", "assistant", "part", "piece", "r.text", "r.learn")
    )


def conversation_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dialogue of ``conversations`` from every participant's side."""
    return rotate_perspectives(read_table(spark, base_dir, "conversations"))
