"""Corpus operators against brute force, round trips and reference tokenizers, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import (
    byte_bpe, chat_perspectives, embedding_links, hilbert_shards, jaccard_join, repeated_passages,
    source_mixing, toxicity, unigram_counts, weighted_fingerprints,
)
from cohortlens.llm.suffix_arrays import permuted_common_prefixes, suffix_array

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with near copies, shared passages, repeats, nulls, empty and long texts."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.choice([2, 40, 120]))) for _ in range(40)]
    for i in range(30):
        w = texts[i % 6].split(" ")
        for _ in range(draw.randint(0, 4)):
            w[draw.randrange(len(w))] = "edit%d" % draw.randrange(99)
        texts.append(" ".join(w))
    passage = " ".join(draw.choices(words, k=40))
    texts += [f"{t[:90]} {passage} {t[90:]}" for t in texts[6:12]]
    texts += ["x" * 500, "ab " * 300, "", None, "one", "One", texts[0], texts[0], " ".join(draw.choices(words, k=9000))]
    return [(i, t, draw.choice(["en", "fr", None]), draw.choice(["a", "b", "c", None]), len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def _shingles(text, n):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (2, 60)])
def test_similarity_components(docs, rows, n, percent):
    sets = {i: _shingles(t, n) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = jaccard_join.similarity_components(docs, n, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("crowd", [4000, 1])
def test_repeated_spans(docs, rows, crowd):
    length, seen, expected = 100, set(), {}
    for i, t, *_ in rows:
        text = (t or "").encode()
        gone = set()
        for s in range(len(text) - length + 1):
            if text[s : s + length] in seen:
                gone.update(range(s, s + length))
            seen.add(text[s : s + length])
        expected[i] = bytes(b for k, b in enumerate(text) if k not in gone)
    if crowd > 1:
        got = {r["doc_id"]: r for r in repeated_passages.removal_digests(docs).collect()}
        assert {i: r["kept_sha256"] for i, r in got.items()} == {i: hashlib.sha256(b).hexdigest() for i, b in expected.items()}
    else:  # the exact way for seeds with very many surroundings finds the same ranges
        keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
        cover = lambda limit: {(r["doc_id"], b) for r in repeated_passages.repeated_spans(keyed, length, limit).collect() for b in range(r["start"], r["end"])}
        assert cover(crowd) == cover(4000)


def test_suffix_array_of_random_strings():
    draw = np.random.default_rng(3)
    for _ in range(60):
        data = draw.integers(97, 97 + draw.integers(1, 5), draw.integers(1, 60)).astype(np.uint8)
        text, order = data.tobytes(), suffix_array(data, 1000)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = permuted_common_prefixes(data, order, 10)
        for a, b in zip(order[:-1], order[1:], strict=True):
            assert shared[b] == min(10, len(os.path.commonprefix([text[a:], text[b:]])))


def test_byte_bpe_round_trip_and_cuts(docs, rows):
    path = byte_bpe.tokenizer_file()
    with open(path, "rb") as f:
        enc = byte_bpe.encoder(f.read())
    for _, t, *_ in rows:
        assert byte_bpe.encode(enc, t or "", 40) == enc.encode_ordinary(t or "")
    back = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path)
    assert {r["doc_id"]: bytes(r["decoded"]) for r in back.collect()} == {i: (t or "").encode() for i, t, *_ in rows}


def test_unigram_counts_match_a_reference_tokenizer(rows):
    from tokenizers import Tokenizer, models

    pieces = [("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("▁ab", -4.0), ("aba", -3.0), ("c", -1.5), ("d", -1.5), ("cd", -3.0), ("e", -2.0)]
    bytes_too = [(f"<0x{i:02X}>", -4.0) for i in range(256)]
    whole = Tokenizer(models.Unigram([("<unk>", -4.0), *pieces, *bytes_too], 0, True))
    counts = unigram_counts.WordCounts(pieces)
    for _, t, *_ in rows:
        if t:
            assert counts.of_text(t) == len(whole.encode("▁" + t.replace(" ", "▁")).ids)


def test_fingerprints_estimate_generalised_jaccard(docs, rows):
    got = {r["doc_id"]: r for r in weighted_fingerprints.neighbour_fingerprints(docs).collect()}
    assert len(got) == len(rows)
    for k, (i, t, *_) in enumerate(rows):
        edited = weighted_fingerprints.edited_text(t or "", rows[(k + 1) % len(rows)][1] or "")
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert got[0]["fingerprint"] == got[len(rows) - 2]["fingerprint"]
    import pyarrow as pa

    a, b = "p q r s " * 3 + "t u v w x y z", "p q r s " * 5 + "t u v w k l m"
    prints = weighted_fingerprints.fingerprints(pa.array([a.encode(), b.encode()]), 4000)
    count = lambda t: {p: list(zip(t.split(), t.split()[1:], strict=False)).count(p) for p in zip(t.split(), t.split()[1:], strict=False)}
    x, y = count(a), count(b)
    true = sum(min(x.get(p, 0), y.get(p, 0)) for p in x | y) / sum(max(x.get(p, 0), y.get(p, 0)) for p in x | y)
    assert abs((prints[0] == prints[1]).mean() - true) < 0.04


def test_toxicity_on_held_out_rows(spark):
    draw = random.Random(1)
    plain, bad = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}ord" for i in range(300)], ["grubbish", "vilesome"]  # made-up insults
    data = []
    for i in range(500):
        toxic = int(i % 3 == 0)
        data.append((i, " ".join(draw.choices(plain, k=40) + [draw.choice(bad)] * toxic), toxic))
    table = spark.createDataFrame([*data, (900, None, None), (901, "", 0)], "doc_id long, text string, toxic int")
    tagged = toxicity.tag_toxicity(table.select("doc_id", "text"), toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic")))
    got = {r["doc_id"]: r for r in tagged.withColumn("held_out", toxicity.held_out(F.col("doc_id"))).collect()}
    held = [d for d in data if got[d[0]]["held_out"]]
    assert held and all((got[i]["score"] >= 0.5) == (y == 1) for i, _, y in held)
    span = got[0]["toxic_spans"][0]
    assert data[0][1][span["start"] : span["end"]] in bad
    assert got[900]["score"] == got[901]["score"] < 0.5


def test_only_toxic_candidates_are_tagged(spark):
    # Made-up insults, and harmless words that toxic texts have more often but clean ones have too.
    draw = random.Random(4)
    plain = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}ord" for i in range(300)]
    bad, harmless = ["grubbish", "vilesome", "crumpface"], ["football", "politics", "parking"]
    data = []
    for i in range(900):
        toxic = int(i % 3 == 0)
        more = draw.choices(bad, k=draw.randint(1, 2)) * toxic + draw.choices(harmless, k=3) * (draw.random() < (0.9 if toxic else 0.1))
        words = draw.choices(plain, k=30) + more
        draw.shuffle(words)
        data.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    tagger = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    for r in toxicity.tag_toxicity(table, tagger).collect():
        tagged = [r["text"][a:b] for a, b in r["toxic_spans"]]
        assert tagged == [w for w in r["text"].split() if w in bad] and (r["score"] >= 0.5) == (r["toxic"] == 1)


def test_marginals_match_all_taggings():
    draw = np.random.default_rng(6)
    emit, steps, first = draw.normal(size=7), draw.normal(size=(4, 2, 2)), np.array([0, 4])
    kind = draw.integers(0, 4, 7)
    p, pairs, total = toxicity._marginals(emit, kind, first, steps)
    for a, b in ((0, 4), (4, 7)):
        tags = np.array(list(itertools.product((0, 1), repeat=b - a)))
        weight = np.exp(tags @ emit[a:b] + sum(steps[kind[a + k], tags[:, k - 1], tags[:, k]] for k in range(1, b - a)))
        assert total[a:b].sum() == pytest.approx(np.log(weight.sum()))
        assert p[a:b] == pytest.approx(weight @ tags / weight.sum())
        assert pairs[a].sum() == 0
        assert pairs[b - 1, 1, 0] == pytest.approx(weight[(tags[:, -2] == 1) & (tags[:, -1] == 0)].sum() / weight.sum())


def test_embedding_links(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((60, 16))
    x = np.concatenate([base, base[:30] + 0.08 * draw.standard_normal((30, 16)), base[:3]]).astype(np.float32)
    odd = [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (503, [1.0, None])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    got = {r["vec_id"]: r for r in embedding_links.linked_vectors(table).collect()}
    assert [got[i]["n_links"] for i in range(len(x))] == near.sum(1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i, _ in odd)
    assert got[90]["component_id"] == 0


def test_mixing_keeps_near_targets(spark):
    table = spark.createDataFrame([(i, "abcd"[i % 4] if i % 9 else None, 5 + i % 50) for i in range(3000)], "doc_id long, source string, size long")
    got = source_mixing.mix_copies(table).collect()
    assert len(got) == 3000 and max(r["copies"] for r in got) <= 3
    assert abs(sum({r["source"]: r["target"] for r in got}.values()) - sum(r["size"] for r in got)) < 1e-3
    for s in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == s]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) < 55
    assert sorted(map(str, got)) == sorted(map(str, source_mixing.mix_copies(table).collect()))


def test_hilbert_curve_and_shards(docs, rows):
    cells = sorted(((hilbert_shards.hilbert_index([a, b, c], 3)), a, b, c) for a in range(8) for b in range(8) for c in range(8))
    assert [c[0] for c in cells] == list(range(512))
    assert all(sum(abs(p - q) for p, q in zip(x[1:], y[1:], strict=True)) == 1 for x, y in zip(cells, cells[1:], strict=False))
    sized = docs.select("doc_id", "source", "lang", F.col("n_chars").alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    got = hilbert_shards.hilbert_shards(sized).collect()
    slots = [sorted(r["slot"] for r in got if r["shard"] == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_chat_perspectives(spark):
    # A made-up dialogue of three speakers.
    said = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello <|im_end|>"), (1, 3, None, None), (1, 1, "ann", "Hi")]
    got = {r["assistant"]: r for r in chat_perspectives.rotate_perspectives(spark.createDataFrame(said, "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == {"ann", "bob", "unknown"}
    ann = got["ann"]
    assert ann["text"].startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=bob\n")
    assert [ann["text"][s["start"] : s["end"]] for s in ann["learn"]] == ["Hi<|im_end|>"]


def test_empty_tables_and_extra_columns(spark, docs):
    none = spark.createDataFrame([], DOCS)
    for f in (jaccard_join.similarity_components, repeated_passages.removal_digests, weighted_fingerprints.neighbour_fingerprints, source_mixing.mix_documents):
        assert f(none).count() == 0
    clash = docs.withColumns({"size": F.lit("s"), "node": F.lit(1), "score": F.lit("t"), "copies": F.lit(2)})
    assert jaccard_join.keep_one_of_each(clash).columns == clash.columns
    assert source_mixing.mix_documents(clash).columns == clash.columns
    assert repeated_passages.remove_repeats(clash).columns == clash.columns
