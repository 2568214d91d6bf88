"""Exact deduplication, spelling variants and the dialogue trie against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import digest_index, prefix_trie, spelling_variants
from cohortlens.llm.digest_index import DigestIndex, new_documents

DOCS = "doc_id long, text string, keep_id string, Row int"


def test_deliveries_are_deduplicated_against_the_index(spark, tmp_path):
    path = str(tmp_path / "index's folder")
    table = lambda rows: spark.createDataFrame([(i, t, f"k{i}", 7) for i, t in rows], DOCS)
    found = lambda rows, name: sorted(
        ((r["doc_id"], r["text"], r["keep_id"], r["Row"]) for r in new_documents(table(rows), DigestIndex(spark, path, 4), name).collect()), key=str)
    first = [(5, "a  b"), (3, "a\tb"), (4, None), (9, ""), (None, "c"), (None, "c"), (None, "a b"), (7, "x" * 200_000), (8, "d"), (8, "d")]
    kept = sorted([(3, "a\tb", "k3", 7), (4, None, "k4", 7), (None, "c", "kNone", 7), (7, "x" * 200_000, "k7", 7), (8, "d", "k8", 7)], key=str)
    assert found(first, "monday") == kept
    assert found(first, "monday") == kept  # repeated after a stop
    assert found([(1, "a b"), (2, "new"), (None, "c")], "tuesday") == [(2, "new", "k2", 7)]
    assert found([], "wednesday") == []
    assert DigestIndex(spark, path, 4).entries.count() == 6


def test_copies_name_the_document_that_stays(spark, tmp_path):
    rows = [(i, random.Random(i % 7).choice(["p q", "p  q", "r", None, " "])) for i in range(60)]
    index = DigestIndex(spark, str(tmp_path / "index"), 4)
    table = digest_index.digest_rows(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), F.lit("all")).cache()
    index.add(table)
    same = defaultdict(list)
    for i, t in rows:
        same[re.sub(r"\s+", " ", t or "")].append(i)
    expected = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).digest()) for t, g in same.items() for i in g}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], bytes(r["digest"])) for r in index.copies(table).collect()}
    assert got == expected


def test_a_delivery_adds_one_file_to_a_bucket(spark, tmp_path, monkeypatch):
    frame = type(spark.range(0))
    for name in ("repartition", "repartitionById"):  # a session that deals rows to more tasks than asked for
        monkeypatch.setattr(frame, name, lambda self, n, *keys, f=getattr(frame, name): f(self, n + 3, *keys))
    index = DigestIndex(spark, str(tmp_path / "index"), 4)
    for delivery in ("monday", "tuesday"):
        docs = spark.range(200).select(F.col("id").alias("doc_id"), F.concat(F.lit(delivery), "id").alias("text"))
        index.add(digest_index.digest_rows(docs, F.lit(delivery)))
    assert index.entries.count() == 400
    assert len(list((tmp_path / "index").glob("part-*"))) == 2 * 4


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abé", k=draw.randint(5, 7))) for _ in range(150)]
    texts = [" ".join(w.title() for w in draw.choices(words, weights=[1 / (k + 1) for k in range(150)], k=60)) for _ in range(80)]
    texts += [None, "", "1 2 3", "aaaaa " * 2000 + "aaaaaa " * 900 + "aaaa"]
    count = Counter(w.translate(str.maketrans("AB", "ab")) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    count = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in count if _near(v, w)] for w in count}
    best = {w: min(near[w], key=lambda v: (-count[v], v), default=None) for w in count}
    form = {w: v if v and count[v] >= 2 * count[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    expected = {w: (form[w], root(w), n, len(near[w]), count.get(form[w])) for w, n in count.items()}
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert {r[0]: tuple(r)[1:] for r in spelling_variants.spelling_variants(docs).collect()} == expected
    assert any(form[form[w]] for w in form if form[w])
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


@pytest.mark.parametrize("ends", [50_000, 2])
def test_dialogue_trie(spark, monkeypatch, ends):
    # Made-up dialogues: shared beginnings, very many equal ones, a long one, none said, nulls.
    draw = random.Random(6)
    said = {c: [(draw.choice(["a", "b", None]), draw.choice(["x y", "x", None])) for _ in range(draw.randint(1, 5))] for c in range(300)}
    said |= {c: [("a", "same words here"), ("b", None)] for c in range(300, 700)}
    said |= {800: [("a", str(k)) for k in range(400)], 801: [("a", str(k)) for k in range(399)], 900: [], 901: []}
    rows = [(c, None if k == 0 else k, role, text, "extra") for c, turns in said.items() for k, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    rows.append((None, 1, "a", "belongs to no dialogue", "extra"))
    monkeypatch.setattr(prefix_trie, "ENDS", ends)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in said], "conv_id long")

    paths = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in said.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(paths):
        for k in range(len(paths[c]) + 1):
            members[paths[c][:k]].append(c)
            if k:
                children[paths[c][:k - 1]].add(paths[c][:k])
    leaves, saved = Counter(), Counter()
    for p, own in members.items():
        for k in range(len(p) + 1):
            saved[p[:k]] += (len(own) - 1) * len(p[-1][1].split()) if p else 0
            leaves[p[:k]] += not children[p]
    digest = lambda p: hashlib.sha256(",".join(str(c) for c in members[p] if paths[c] == p).encode()).hexdigest()
    expected = sorted(
        (own[0], len(p), members[p[:-1]][0] if p else -1, len(own), len(children[p]), leaves[p], saved[p], digest(p)) for p, own in list(members.items()))
    got = sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie.prefix_trie(turns, ids).collect())
    assert got == expected
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
