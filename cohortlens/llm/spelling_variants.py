"""Grouping of spelling variants by permuterm rotations.

Every word is marked with a terminator and rotated.  The rotation that starts
just after some letter ends with that letter, so words that differ in this
letter alone agree in the rest of the rotation and lie side by side in sorted
order; a word without that letter has the rest itself as a whole rotation.
One sort of all rotations so brings together replacements, insertions and
deletions.

A group holds at most one word for each letter of the alphabet and the one
without it.  A scan gives each of its words the number of its neighbours there
and the most frequent one, never the pairs, so the work is linear in the
letters of the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.stages import StageWriter

#: Latin letters with their accented forms.
LETTERS = r"[A-Za-zÀ-ÿ]+"
END = "\0"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_SHORT, _LONG, _INNER = 0, 1, 2


def word_counts(docs: DataFrame, letters: str = LETTERS, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: runs of ``letters`` in all texts, A-Z in lower case, with their numbers.  Null texts have none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, UPPER.lower()), F.lit(letters), F.lit(0))
    return (
        docs.select(F.explode(runs).alias("word")).where(F.length("word") >= min_length)
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    )


def _rotations(word: Column) -> Column:
    """Rotations without their last letter, and whole ones, of a word: structs of ``rotation`` and ``kind``.

    Taking out any letter of a run like "ll" gives the same word, so only the
    last one (``_LONG``) meets the shorter word; the others (``_INNER``) meet
    replacements alone.
    """
    letter = lambda i: F.substring(word, i, F.lit(1))
    around = lambda upto, after: F.concat(F.substring(word, after, F.length(word)), F.lit(END), F.substring(word, F.lit(1), upto))
    cut = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.struct(
        around(i - 1, i + 1).alias("rotation"), F.when(letter(i) == letter(i + 1), _INNER).otherwise(_LONG).alias("kind")))
    whole = F.transform(F.sequence(F.lit(0), F.length(word)), lambda i: F.struct(
        around(i, i + 1).alias("rotation"), F.lit(_SHORT).alias("kind")))
    return F.concat(cut, whole)


def near_words(words: DataFrame) -> DataFrame:
    """For each word the number of words one edit away and the most frequent of them.

    ``words`` has distinct, non-empty ``word`` with ``n``.  The result is ``word,
    n, n_near, best``; ``best`` is a struct of ``n`` and ``word``, null without
    near words, and of equally frequent ones the first in code point order.
    """
    rotated = words.select("word", "n", F.explode(_rotations(F.col("word"))).alias("r")).select("word", "n", "r.*")
    group = Window.partitionBy("rotation")
    # The shorter word comes first, then the others by rank.
    ranked = group.orderBy(F.col("kind") != _SHORT, F.col("n").desc(), "word")
    rank = F.struct((-F.col("n")).alias("minus_n"), "word")
    short, is_long = F.when(F.col("kind") == _SHORT, rank), F.col("kind") != _SHORT
    scanned = (
        rotated
        .withColumn("follower", F.lead(rank).over(ranked))
        .withColumn("short", F.min(short).over(group))
        .withColumn("first_long", F.min(F.when(is_long, rank)).over(group))
        .withColumn("first_outer", F.min(F.when(F.col("kind") == _LONG, rank)).over(group))
        .withColumn("longs", F.count(F.when(is_long, 1)).over(group))
        .withColumn("outers", F.count(F.when(F.col("kind") == _LONG, 1)).over(group))
    )
    meets_short = (F.col("kind") == _LONG) & F.col("short").isNotNull()
    other_long = F.when(F.col("first_long.word") == F.col("word"), F.col("follower")).otherwise(F.col("first_long"))
    best = F.when(is_long, F.array_min(F.array_compact(F.array(other_long, F.when(meets_short, F.col("short")))))).otherwise(F.col("first_outer"))
    near = F.when(is_long, F.col("longs") - 1 + meets_short.cast("int")).otherwise(F.col("outers"))
    found = scanned.select("word", "n", near.alias("near"), best.alias("best")).groupBy("word", "n").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best"))
    return found.select("word", "n", "n_near", F.when(F.col("best").isNotNull(), F.struct(
        (-F.col("best.minus_n")).alias("n"), "best.word")).alias("best"))


def follow(links: DataFrame, stages: StageWriter) -> DataFrame:
    """``word, root``: the end of the chain that starts at each ``word`` of ``links`` (``word, form``; no circles).

    Each round doubles the steps taken, so a chain of 40 forms takes six rounds.
    """
    now, k = stages.cut(links.select("word", F.col("form").alias("root")), "roots_0"), 0
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        k += 1
        moved = stages.cut(now.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots_{k}")
        stages.drop(f"roots_{k - 1}")
        now = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return now


def spelling_variants(docs: DataFrame, letters: str = LETTERS, min_length: int = 5, min_count: int = 3, factor: int = 2) -> DataFrame:
    """Words of ``text`` with the form each is a variant of: ``word, form, root, n, n_near, form_n``.

    A word's form is its most frequent near word, if that is at least ``factor``
    (2 or more) times as frequent; ``root`` is where the forms end.  An empty
    table gives no rows.
    """
    stages = StageWriter(docs.sparkSession)
    words = stages.cut(word_counts(docs, letters, min_length, min_count), "words")
    form = F.when(F.col("best.n") >= factor * F.col("n"), F.col("best"))
    forms = stages.cut(near_words(words).withColumn("best", form).select(
        "word", F.col("best.word").alias("form"), "n", "n_near", F.col("best.n").alias("form_n")), "forms")
    stages.drop("words")
    roots = follow(forms.where(F.col("form").isNotNull()), stages)
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
