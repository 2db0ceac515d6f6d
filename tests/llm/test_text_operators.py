"""Operators that judge or encode one text at a time. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from tillroll.llm import compression_bands, contamination, merge_dropout, quality_classifier, token_attribution
from tillroll.llm.boosted_trees import fit_boosted_trees
from tillroll.llm.text_statistics import count_text

ODD_TEXTS = [None, "", " ", "\n\n", "one", "a  b\tc\n\nd é 🙂 ① ▁x", "x" * 50_000, "na " * 20_000, "same line\n" * 60]


def _words(n: int, seed: int = 1) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n))


def _docs(spark, texts):
    """Documents with a repeated row, a row without id and columns whose names clash with results."""
    rows = [(i, t, True, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", None, None)], "doc_id long, text string, kept boolean, n_words string")


def test_repeated_words_match_a_plain_count():
    rng = random.Random(5)
    for _ in range(200):
        words = [bytes([97 + rng.randrange(3)]) for _ in range(rng.randrange(12))]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert count_text(" ".join(map(bytes.decode, words)), words).n_repeat_words == len(covered)


def test_quality_rules(spark):
    texts = [*ODD_TEXTS, _words(300), _words(300) + "\n" + "%%% $$$ " * 900]
    rows = {r.doc_id: r for r in compression_bands.judge_documents(_docs(spark, texts)).collect()}
    assert len(rows) == len(texts) + 1
    assert rows[0].n_words == 0 and rows[0].base_failed and not rows[0].kept
    assert rows[8].n_dup_lines == 59 and not rows[8].kept
    assert rows[len(texts) - 2].kept and not rows[len(texts) - 1].kept
    kept = compression_bands.keep_good(_docs(spark, texts))
    assert kept.columns == ["doc_id", "text", "kept", "n_words"] and kept.count() == 1
    assert compression_bands.judge_documents(_docs(spark, texts).limit(0)).count() == 0


def _plain_hits(words, items):
    hit, found = set(), set()
    for item, text in items:
        w = contamination.search_words(text)
        for window in [w[i : i + 13] for i in range(max(1, len(w) - 12))] if w else []:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(str(item))
    return len(hit), found


@pytest.mark.parametrize("pass_bytes", [1_000_000, 150])
def test_contamination_matches_a_plain_search(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(contamination, "PASS_BYTES", pass_bytes)
    items = [(1, _words(40, 2)), (2, _words(13, 3)), (10, "Short item!"), (3, None), (4, "..."), (5, "x")]
    passage = " ".join(items[0][1].split()[5:25])
    texts = [*ODD_TEXTS[:8], _words(80), f"{_words(30)} {passage.upper()}, {_words(9)}", "a SHORT--item " + items[1][1], passage + " " + passage]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination.contamination(_docs(spark, texts), benchmark).where("doc_id is not null").distinct().collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = contamination.search_words(texts[r.doc_id])
        n_hit, found = _plain_hits(words, items)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(words), n_hit, len(found), digest)
        assert r.contaminated == (n_hit > 0 and 20 * n_hit >= len(words))
    assert contamination.contamination(_docs(spark, texts), benchmark.limit(0)).where("contaminated").count() == 0


def test_section_tokens_add_up(spark):
    path = token_attribution.vocabulary_path()
    rows = token_attribution.count_section_tokens(_docs(spark, ODD_TEXTS), path).collect()
    for r in rows:
        assert sum(r.section_tokens) == r.n_tokens and r.n_sections == len(r.section_tokens)
    assert rows[0].n_sections == rows[1].n_sections == 0 and rows[8].n_sections == 60


def test_tokens_across_a_boundary():
    ends, sections = np.array([3, 7, 10]), np.array([4, 6, 10])  # the second token covers 3-7
    assert token_attribution.tokens_per_section(ends, sections, "first").tolist() == [2, 0, 1]
    assert token_attribution.tokens_per_section(ends, sections, "most").tolist() == [1, 1, 1]


def test_encoding_without_dropout_is_the_models_own_and_all_decode():
    with open(merge_dropout.model_path(), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [t or "" for t in ODD_TEXTS] + [_words(500)]
    plain, varied, again = (merge_dropout.TextEncoder(model, d, 3) for d in (0.0, 0.3, 0.3))
    for text, ids, other, same in zip(texts, plain.encode(texts), varied.encode(texts), again.encode(texts[::-1])[::-1]):
        assert plain.decode(ids) == plain.decode(other) == text
        assert other.tolist() == same.tolist()
        if "▁" not in text:
            assert ids.tolist() == library.encode(text)
    assert len(varied.encode(texts)[-1]) > len(plain.encode(texts)[-1])


def test_encoded_column_decodes(spark):
    path = merge_dropout.model_path()
    docs = _docs(spark, ODD_TEXTS)
    both = docs.select("text", merge_dropout.decode_ids(merge_dropout.encode_text(docs.text, path), path).alias("back"))
    assert all((r.text or "") == r.back for r in both.collect())


def test_boosted_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    trees = fit_boosted_trees(x[:3000], y[:3000])
    assert ((trees.predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert fit_boosted_trees(x[:0], y[:0]).predict(x[:2]).tolist() == [0.5, 0.5]


def test_quality_scores_on_held_out_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_classifier.score_documents(docs, labels).join(labels, "doc_id").where("held_out")
    rows = scored.collect()
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.95


def test_bands_follow_the_table_and_accept_long_prose(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    good = docs.join(labels.where("quality = 1"), "doc_id").where("lang = 'en' AND n_chars > 300")
    prose = "\n".join(r.text for r in good.orderBy("doc_id").collect())
    made = [(10**6, prose[:250_000], "en"), (10**6 + 1, prose[:5000] * 40, "en"), (10**6 + 2, os.urandom(100_000).hex(), "en")]
    table = docs.select("doc_id", "text", "lang").union(spark.createDataFrame(made, "doc_id long, text string, lang string"))
    judged = compression_bands.judge_documents(table)
    assert {r.doc_id: r.kept for r in judged.where("doc_id >= 1000000").collect()} == {10**6: True, 10**6 + 1: False, 10**6 + 2: False}
    rejected = compression_bands.rejected_by_length(judged, labels.where("quality = 1")).where("length >= 6").collect()
    assert sum(r.texts * r.rejected for r in rejected) <= 0.01 * sum(r.texts for r in rejected)


def test_each_occurrence_of_a_word_is_cut_by_its_own_draws():
    with open(merge_dropout.model_path(), "rb") as file:
        encoder = merge_dropout.TextEncoder(file.read(), 0.2, 1)
    words = [" " + w for w in _words(300).split(" ")] + [" of", " " + "long" * 40, " 🙂é"]
    skipped = merge_dropout.skipped_turns(9, len(words), 0.2)
    together, _ = merge_dropout.segment_words(encoder.table, words, skipped)
    alone = [merge_dropout.pack(merge_dropout.segment_word(encoder.table, w, int(s))) for w, s in zip(words, skipped)]
    assert together == alone
    bits = np.unpackbits(merge_dropout.skipped_turns(3, 20_000, 0.2).view(np.uint8))
    assert abs(bits.mean() - 0.2) < 0.002
    # " of" takes two merges at most, and one text already shows all its forms.
    ids = encoder.encode(["of " * 500])[0].tolist()
    assert len({tuple(ids[i : i + 2]) for i in range(len(ids) - 1)}) > 3
