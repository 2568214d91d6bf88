"""Toxic spans and document scores by a linear-chain conditional random field.

Words are described by themselves and by their first 5 to 8 bytes.  From a
bounded sample of labelled documents come the descriptions that toxic
documents have more often; a word with any of them is a candidate.  The field
runs over a document's candidates, with transitions that depend on how far
apart they stand.  Labels belong to documents, so those of the candidates are
hidden: a clean document has no toxic candidate and a toxic one has at least
one.  Forward-backward marginals say which, and the field is fitted to the
likelihood of just that.  A logistic model of the marginals' sum, their maximum
and the text's length, fitted on documents that chose no description, turns
them into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.columns import free_names
from cohortlens.llm.text_arrays import PrefixHash, slices
from cohortlens.sources.tables import read_table

#: Labelled documents of each class that training reads at most.
TRAINING_DOCUMENTS = 4000
#: Descriptions the model keeps at most; it is broadcast.
FEATURES = 20_000
PREFIXES = (5, 6, 7, 8)
#: Largest distances between neighbouring candidates, in words, of each kind of transition.
NEAR = (1, 8, 64)
#: Candidates of one training sequence; longer ones are cut.
CHAIN = 64
#: Penalties of squared weights in training.  The one of transitions is the higher, so that a toxic word
#: doesn't make its harmless neighbours toxic.
WEIGHT_PENALTY, STEP_PENALTY = 2.0, 5.0

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(0x80, 0x100)]] = True


@dataclass
class Tagger:
    """Weights of the field and of the document score; arrays over ``features`` are in its order."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    steps: np.ndarray  # kind of distance x state before x state after
    score: np.ndarray  # for 1, log(1 + sum), maximum, log(1 + words)


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of runs of letters, descriptions (one row each) and where documents begin."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = _LETTER[data]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    cut = inner[solid[inner] & solid[inner + 1]]
    opens, closes = solid[1:] & ~solid[:-1], solid[:-1] & ~solid[1:]
    opens[cut] = closes[cut] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    prefix = PrefixHash(data, fold_case=True)
    described = [prefix.of(start, end) ^ np.uint64(1)]
    for n in PREFIXES:
        # A shorter word has no prefix of this length; it repeats its own description.
        described.append(np.where(end - start >= n, prefix.of(start, np.minimum(start + n, end)), described[0]))
    return start, end, np.array(described), np.searchsorted(start, bounds)


def _candidates(features: np.ndarray, data: np.ndarray, bounds: np.ndarray):
    """Candidate words: places of their descriptions (-1: none), document, word number, start and end; words of each document."""
    start, end, described, at = _tokens(data, bounds)
    place = np.minimum(np.searchsorted(features, described), len(features) - 1)
    place = np.where(features[place] == described, place, -1)
    place[1:][described[1:] == described[0]] = -1
    some = np.flatnonzero((place >= 0).any(axis=0))
    return place[:, some], np.searchsorted(at, some, "right") - 1, some, start[some], end[some], np.diff(at)


def _marginals(emit: np.ndarray, kind: np.ndarray, first: np.ndarray, steps: np.ndarray):
    """Probability of state 1 for each token, that of each pair of states with the token before it (0 for a
    sequence's first), and the logarithm of what each token adds to the sum over all taggings.

    Sequences lie one after the other and begin at ``first``; all advance side by side.
    """
    size = np.diff(np.append(first, len(emit)))
    order = np.argsort(-size, kind="stable")
    first, size = first[order], size[order]
    potential = np.stack([np.ones(len(emit)), np.exp(np.clip(emit, -30, 30))], axis=1)
    jump = np.exp(steps)
    ahead, behind, total = potential.copy(), np.ones((len(emit), 2)), potential.sum(axis=1)
    ahead[first] /= total[first, None]
    for k in range(1, int(size.max(initial=0))):
        at = first[: np.count_nonzero(size > k)] + k
        now = np.einsum("ni,nij->nj", ahead[at - 1], jump[kind[at]]) * potential[at]
        total[at] = now.sum(axis=1)
        ahead[at] = now / total[at, None]
    pairs = np.zeros((len(emit), 2, 2))
    for k in range(int(size.max(initial=0)) - 1, 0, -1):
        at = first[: np.count_nonzero(size > k)] + k
        after = potential[at] * behind[at]
        now = np.einsum("nij,nj->ni", jump[kind[at]], after)
        joint = ahead[at - 1][:, :, None] * jump[kind[at]] * after[:, None, :]
        pairs[at] = joint / joint.sum(axis=(1, 2), keepdims=True)
        behind[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1), pairs, np.log(total)


def _kinds(doc: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kind of distance to the candidate before, and the first candidate of each document."""
    gap = np.diff(word, prepend=0)
    return np.searchsorted(NEAR, gap), np.flatnonzero(np.diff(doc, prepend=-1))


def _emissions(place: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    return np.where(place >= 0, weights[place], 0.0).sum(axis=0) + bias


def _fit_field(place: np.ndarray, kind: np.ndarray, first: np.ndarray, doc: np.ndarray, toxic: np.ndarray, n: int):
    """Gradient ascent on the penalised likelihood with per-weight step sizes (Adagrad).

    ``toxic`` is the label of each document.  With ``none`` the probability that
    no candidate of a document is toxic, a clean document has the likelihood
    ``none`` and a toxic one ``1 - none``.  Both slopes are the expectations of the
    field, less those of the tagging without toxic tokens, times a factor.
    """
    steps = np.zeros((len(NEAR) + 1, 2, 2))
    weights, bias = np.zeros(n), -1.0
    inner = np.ones(len(doc), bool)
    inner[first] = False
    sums = [np.full(n, 1e-6), 1e-6, np.full(steps.shape, 1e-6)]
    known = place >= 0
    for _ in range(150):
        p, pairs, total = _marginals(_emissions(place, weights, bias), kind, first, steps)
        none = np.exp(np.bincount(doc, inner * steps[kind, 0, 0] - total, len(toxic))).clip(max=1 - 1e-9)
        factor = np.where(toxic == 1, none / (1 - none), -1.0)[doc]
        miss = factor * p
        pairs[inner, 0, 0] -= 1
        moved = np.zeros_like(steps)
        np.add.at(moved, kind, pairs * factor[:, None, None])
        slope = np.bincount(place[known], np.broadcast_to(miss, place.shape)[known], n) - WEIGHT_PENALTY * weights
        slopes = [slope, miss.sum() - 0.1 * bias, moved - STEP_PENALTY * steps]
        sums = [s + g * g for s, g in zip(sums, slopes, strict=True)]
        move = [0.5 * g / np.sqrt(s) for g, s in zip(slopes, sums, strict=True)]
        weights, bias, steps = weights + move[0], bias + move[1], steps + move[2]
    return weights, float(bias), steps


def _summary(p: np.ndarray, doc: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Inputs of the document score."""
    n = len(words)
    most = np.zeros(n)
    np.maximum.at(most, doc, p)
    return np.stack([np.ones(n), np.log1p(np.bincount(doc, p, n)), most, np.log1p(words)], axis=1)


def _fit_score(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton steps with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(len(w)) * 0.1
        w = w + np.linalg.solve(curve, x.T @ (weight * (y - p)) - 0.1 * w)
    return w


def held_out(doc_id: Column) -> Column:
    """One document in five is never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Tagger:
    """Fit a tagger on up to ``most`` labelled documents of each class that are not held out.

    ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id, toxic``; rows with
    null labels are left out.  Without a toxic or a clean document the tagger
    has no features and scores every text by the share of toxic labels.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    shares = dict(usable.groupBy("toxic").count().collect())
    draw = F.xxhash64("doc_id")
    chosen = None
    for label in (0, 1):
        part = usable.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(draw, "doc_id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    # At most 2 * most ids.
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(4)).alias("fold"))
    sample = docs.join(F.broadcast(chosen), "doc_id").select(F.col("text").cast("binary").alias("text"), "toxic", "fold")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(1).to_numpy()
            for first, last, data, bounds in slices(batch.column(0)):
                _, _, described, at = _tokens(data, bounds)
                for toxic in (0, 1):
                    own = [np.unique(described[:, a:b]) for a, b, y in zip(at[:-1], at[1:], label[first:last], strict=True) if y == toxic]
                    found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]), return_counts=True)
                    n = n.astype(np.int64)
                    yield pa.RecordBatch.from_pydict({"feature": found.view(np.int64), "clean": n * (1 - toxic), "toxic": n * toxic})

    counts = sample.where("fold > 0").select("text", "toxic").mapInArrow(describe, "feature long, clean long, toxic long")
    n = sample.where("fold > 0").groupBy("toxic").count().collect()
    n = {r["toxic"]: r["count"] for r in n}
    odds = F.log((F.col("toxic") + 0.5) / (n.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (n.get(0, 0) + 1))
    kept = (
        counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .withColumn("odds", odds).where("toxic >= 4 AND odds >= 1.5")
        .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "feature").limit(FEATURES).select("feature").toPandas()
    )
    features = np.sort(kept["feature"].to_numpy(np.int64).view(np.uint64))
    total = sum(shares.values())
    prior = np.log((shares.get(1, 0) + 0.5) / (total - shares.get(1, 0) + 0.5))
    empty = Tagger(np.zeros(1, np.uint64), np.zeros(1), -30.0, np.zeros((len(NEAR) + 1, 2, 2)), np.array([prior, 0, 0, 0]))
    if not len(features) or len(n) < 2:
        return empty

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in slices(batch.column(0)):
                place, doc, word, _, _, words = _candidates(features, data, bounds)
                at = np.searchsorted(doc, np.arange(last - first + 1))
                cut = [slice(a, b) for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(first, last - first), batch.column(2).slice(first, last - first), pa.array(words.astype(np.int64)),
                     pa.array([word[c] - (word[c][0] if c.stop > c.start else 0) for c in cut], pa.list_(pa.int64())),
                     pa.array([place[:, c].T.ravel() for c in cut], pa.list_(pa.int64()))],
                    names=["toxic", "fold", "words", "word", "place"])

    rows = sample.mapInArrow(find, "toxic int, fold long, words long, word array<long>, place array<long>").toPandas()
    rows = rows.sort_values(["toxic", "fold", "words"], kind="stable").reset_index(drop=True)
    sizes = np.array([len(w) for w in rows["word"]])
    if not sizes.sum():
        return empty
    doc = np.repeat(np.arange(len(rows)), sizes)
    word = np.concatenate(rows["word"].to_numpy()).astype(np.int64)
    place = np.concatenate(rows["place"].to_numpy()).astype(np.int64).reshape(-1, len(PREFIXES) + 1).T
    kind, first = _kinds(doc, word)
    fits = rows["fold"].to_numpy()[doc] > 0
    number = np.arange(len(doc)) - first[np.searchsorted(first, np.arange(len(doc)), "right") - 1]
    chain = np.flatnonzero(number[fits] % CHAIN == 0)
    weights, bias, steps = _fit_field(place[:, fits], kind[fits], chain, doc[fits], rows["toxic"].to_numpy(), len(features))
    p, *_ = _marginals(_emissions(place, weights, bias), kind, first, steps)
    x, y = _summary(p, doc, rows["words"].to_numpy()), rows["toxic"].to_numpy()
    apart = (rows["fold"] == 0).to_numpy() if len(set(y[(rows["fold"] == 0).to_numpy()])) == 2 else np.ones(len(y), bool)
    # Classes are sampled alike; their weights restore the share that each has among the labels.
    weight = np.array([shares[c] / total / max(1, (y[apart] == c).sum()) for c in (0, 1)])[y[apart]] * apart.sum()
    return Tagger(features, weights, bias, steps, _fit_score(x[apart], y[apart], weight))


def tag_toxicity(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` columns, then ``score`` (0 to 1) and ``toxic_spans`` (character offsets ``[start, end)``).

    A new column whose name is taken gets an underscore at its end.

    Null and empty texts get the score of a text without candidates.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)  # at most FEATURES weights
    score_name, spans_name = free_names(docs.columns, "score", "toxic_spans")
    spans = "array<struct<start:int,end:int>>"
    kept = docs.select("*", F.lit(None).cast("double").alias(score_name), F.lit(None).cast(spans).alias(spans_name))
    at_text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for first, last, data, bounds in slices(batch.column(at_text).cast(pa.binary())):
                place, doc, word, start, end, words = _candidates(m.features, data, bounds)
                kind, begins = _kinds(doc, word)
                p, *_ = _marginals(_emissions(place, m.weights, m.bias), kind, begins, m.steps)
                score = 1 / (1 + np.exp(-np.clip(_summary(p, doc, words) @ m.score, -30, 30)))
                char = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                found: list[list[dict]] = [[] for _ in range(last - first)]
                for i in np.flatnonzero(p >= 0.5):
                    base = char[bounds[doc[i]]]
                    found[doc[i]].append({"start": int(char[start[i]] - base), "end": int(char[end[i]] - base)})
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-2], pa.array(score), pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    names=rows.schema.names)

    return kept.mapInArrow(run, kept.schema)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every row of ``documents``, from a tagger trained on its ``labels``."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    tagged = tag_toxicity(docs, train(docs, read_table(spark, base_dir, "labels")))
    return tagged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans")
