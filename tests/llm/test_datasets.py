"""Packing, manifests and spelling variants against plain computations. All rows here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import merkle_manifest, mixture_packing, spelling_variants

TEXTS = [None, "", " ", "Hello, World's end!", "a<|endoftext|>b <|ENDOFTEXT|>", "Élan vital ÷ 2½", "σΣς İ 漢字 🙂", "x" * 3000, "it's\x1c\x85\xa0we'll"]


def _documents(spark, n=400):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(1, 9))) for _ in range(300)]
    rows = [(i, t, "odd") for i, t in enumerate(TEXTS)]
    for i in range(len(rows), n):
        source = rng.choice(["hot", "hot", "hot", "web", None, f"rare{i}"])
        rows.append((i, " ".join(rng.choices(words, k=rng.randrange(600))), source))
    return rows, spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, source string, part string, queue int")


def test_packed_documents_come_back_whole_and_mixed(spark):
    rows, docs = _documents(spark)
    path = mixture_packing.vocabulary_path()
    pieces = mixture_packing.pack(docs.repartition(7), path, size=256, window_sequences=8).collect()
    tokenizer = mixture_packing.word_ids(path).tokenizer
    found, places = defaultdict(dict), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        found[p.doc_id][p.start] = ids
        places[p.sequence_id].append((p.offset, p.length, p.doc_id))
    for doc_id, text, _ in rows:
        whole = [i for start in sorted(found[doc_id]) for i in found[doc_id][start]]
        assert whole == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert sorted(places) == list(range(len(places)))
    for sequence, own in places.items():
        assert [o for o, _, _ in sorted(own)] == [0, *np.cumsum([n for _, n, _ in sorted(own)])[:-1]]
        assert sum(n for _, n, _ in own) == 256 or sequence == len(places) - 1
    sources, total = {r[0]: r[2] for r in rows}, sum(p.length for p in pieces)
    share = sum(p.length for p in pieces if sources[p.doc_id] == "hot") / total
    for window in range(len(places) // 8):
        hot = sum(n for s in range(window * 8, window * 8 + 8) for _, n, d in places[s] if sources[d] == "hot")
        assert abs(hot - share * 8 * 256) <= 2


def test_sequences_are_padded_unless_a_power_of_two(spark):
    rows = [(0, 0, 3, b"\1\0\0\0\2\0\0\0\3\0\0\0"), (1, 2, 2, b"\7\0\0\0" * 2), (1, 0, 2, b"\6\0\0\0" * 2)]
    pieces = spark.createDataFrame(rows, "sequence_id long, offset long, length long, ids binary")
    got = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in mixture_packing.sequences(pieces, 8).collect()}
    assert got == {0: [1, 2, 3, 0, 0, 0, 0, 0], 1: [6, 6, 7, 7]}


def test_no_documents(spark):
    docs = _documents(spark)[1].limit(0)
    assert mixture_packing.pack(docs, mixture_packing.vocabulary_path()).count() == 0
    assert spelling_variants.spelling_variants(docs).count() == 0
    leaves = docs.selectExpr("doc_id", "source AS lang", "text AS leaf")
    assert merkle_manifest.prove(leaves).count() == 0


@pytest.mark.parametrize("block_levels", [1, 3, 10])
def test_proofs_lead_to_the_root_of_a_plain_tree(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", block_levels)
    digest = merkle_manifest.digest

    def root(nodes):
        while len(nodes) > 1:
            nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        return nodes[0]

    sizes = {None: 1, "": 2, "de": 9, "en": 33, "fr": 8}
    rows = [(i % 7, lang, f"text {i % 5}", "extra") for lang, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, tree string")
    leaves = docs.withColumn("leaf", merkle_manifest.record_digest(["doc_id", "lang", "text"]))
    got = merkle_manifest.prove(leaves).withColumn("folded", merkle_manifest.fold("leaf", "proof")).collect()

    def leaf(row):
        fields = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3])
        return hashlib.sha256("".join(fields).encode()).hexdigest()

    trees = {lang: root([d for _, d in sorted((r[0], leaf(r)) for r in rows if r[1] == lang)]) for lang in sizes}
    assert len(got) == len(rows)
    assert {r.lang: r.subroot for r in got} == trees
    assert {r.root for r in got} == {r.folded for r in got} == {root(list(trees.values()))}


def test_near_words_match_a_plain_search(spark):
    rng = random.Random(2)
    base = ["".join(rng.choices("abé", k=rng.randrange(1, 7))) for _ in range(150)] + ["z" * 400, "z" * 401, "aaaa", "aaaaa"]
    texts = [None, "", "1 2 ÉA!", *(" ".join(rng.choices(base, k=60)) for _ in range(60)), " ".join(base[-4:] * 3)]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    counts = Counter()
    for text in texts:
        counts.update(re.findall("[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode()))
    counts = {w: n for w, n in counts.items() if len(w) >= 2 and n >= 2}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    others = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in others.items() if vs}
    form = {w: f for w, f in form.items() if counts[f] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    got = spelling_variants.spelling_variants(docs, min_letters=2, min_count=2).collect()
    want = {(w, form.get(w), root(w), n, len(others[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert len(got) == len(want) and {tuple(r) for r in got} == want
