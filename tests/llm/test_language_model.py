"""Language-model scores against a direct count of all n-grams, a gain over single words, and the trie's counts."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import language_model
from ledgerline.llm.language_model import ADDED, AFTER_ONE, AFTER_TWO, score_documents
from ledgerline.llm.ngram_trie import NgramTrie, build_trie


def tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w] + ["\n"]


class DirectCount:
    """The same model from plain counts of words and of what follows them."""

    def __init__(self, texts: list[str | None]):
        self.grams, self.contexts = Counter(), Counter()
        for text in texts:
            words = ["<", "<", *tokens(text)]
            for k in range(2, len(words)):
                for n in range(3):
                    self.grams[tuple(words[k - n : k + 1])] += 1
                    self.contexts[tuple(words[k - n : k])] += 1
        self.total = self.contexts[()]
        self.kinds = sum(len(gram) == 1 for gram in self.grams)

    def chance(self, context: tuple[str, ...], word: str) -> float:
        if not context:
            return (self.grams[(word,)] + ADDED) / (self.total + ADDED * (self.kinds + 1))
        shorter = (None, AFTER_ONE, AFTER_TWO)[len(context)]
        return (self.grams[(*context, word)] + shorter * self.chance(context[1:], word)) / (self.contexts[context] + shorter)

    def score(self, text: str | None) -> float:
        words = ["<", "<", *tokens(text)]
        return sum(math.log10(self.chance(tuple(words[k - 2 : k]), words[k])) for k in range(2, len(words)))


@pytest.mark.parametrize("size", [None, 2000])
def test_scores(spark, monkeypatch, size):
    if size:
        # many chunks and many shards
        monkeypatch.setattr(language_model, "CHUNK_BYTES", size)
        monkeypatch.setattr(language_model, "SHARD_BYTES", size)
    draw = random.Random(7)
    rows = []
    for k in range(300):
        words = ["start"]
        while len(words) < 60:
            words.append(f"w{(int(words[-1][1:] or 0) * 3 + 1) % 40}" if words[-1] != "start" and draw.random() < 0.8 else f"W{draw.randrange(40)}")
        rows.append((k, " ".join([*words, f"rare{k // 2}"])))
    rows += [(300, None), (301, ""), (302, "start"), (303, "unseen")]
    model = DirectCount([text for doc, text in rows if doc % 3])
    found = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 3 != 0).collect()
    texts = dict(rows)
    assert len(found) == len(rows)
    for r in found:
        words = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(model.grams[(w,)] > 0 for w in words), model.total)
        assert r.base_score == pytest.approx(sum(math.log10(model.chance((), w)) for w in words))
        assert r.score == pytest.approx(model.score(texts[r.doc_id]))
    held_out = [r for r in found if r.doc_id % 3 == 0]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)


def test_chances_add_up_to_one():
    model = DirectCount(["a b a c", "b a", None])
    words = [gram[0] for gram in model.grams if len(gram) == 1] + ["unseen"]
    for context in [(), ("a",), ("<", "<"), ("a", "b"), ("c", "c")]:
        assert sum(model.chance(context, w) for w in words) == pytest.approx(1)


@pytest.mark.parametrize("reach", [40, 10_000, 1 << 40, (1 << 63) - 1])
def test_trie_holds_every_count(reach):
    draw = np.random.default_rng(8)
    grams = np.unique([0, reach, *draw.integers(0, reach, 5000)])
    # one crowded prefix
    grams = np.unique(np.concatenate([grams, grams[-1] - np.arange(min(3000, grams[-1]))]))
    held = draw.random(len(grams)) < 0.5
    counts = draw.integers(1, 1 << 40, len(grams))
    trie = NgramTrie(build_trie(grams[held], counts[held]))
    assert trie.counts(grams).tolist() == np.where(held, counts, 0).tolist()


def test_empty_trie():
    none = np.zeros(0, np.int64)
    assert NgramTrie(build_trie(none, none)).counts(np.array([0, 5])).tolist() == [0, 0]


def test_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: r for r in score_documents(odd_docs, F.lit(True)).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert [found[k].n_tokens for k in (1, 2, 3, 4, 7, 8)] == [1, 1, 1, 2, 20, 10]
    assert all(math.isfinite(r.score) and r.score < 0 for r in found.values())
    assert score_documents(no_docs, F.lit(True)).count() == 0
    assert score_documents(odd_docs, F.lit(False)).count() == 8


def test_a_shard_is_answered_in_little_memory():
    # made-up n-grams, one for two bytes of text, as rare words give
    codes = np.sort(np.random.default_rng(0).integers(0, 1 << 62, language_model.SHARD_BYTES // 2))
    parts = [codes[k::4] for k in range(4)]
    asked = {"grams": [language_model._pack(np.diff(p, prepend=0)) for p in parts], "counts": [language_model._pack(np.ones_like(p)) for p in parts]}
    shard = pa.table({"shard": [0] * 4, "chunk": range(4), **asked})
    tracemalloc.start()
    try:
        answers = language_model._answer(shard)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert all((language_model._unpack(a.as_py(), np.int64) == 1).all() for a in answers["counts"])
    assert peak < 500 << 20, peak >> 20


def test_little_is_sent_for_each_ngram():
    # made-up words, of which almost all pairs and triples differ
    draw = np.random.default_rng(1)
    names = draw.integers(0, 1 << 63, 50_000).astype(np.uint64)
    codes = language_model._grams(draw.integers(0, len(names), 400_000), np.array([0, 400_000]), names).codes
    assert len(codes) > 800_000
    assert len(language_model._pack(np.diff(codes, prepend=0))) < 5 * len(codes)


def test_texts_are_not_sent_on_with_the_answers():
    texts = pa.Table.from_pylist([{"shard": -1, "chunk": 0, "words": b"made up"}], language_model.SENT)
    assert language_model._answer(texts).num_rows == 0
