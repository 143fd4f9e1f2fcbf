"""Toxicity scores from bags of subwords.

A word is the bag of its byte n-grams, so an unseen misspelling shares most of
its vectors with the words it comes from.  The vectors of a passage are averaged
and go through a linear softmax; vectors and softmax are trained together.  A
document is as toxic as its worst passage of a few words, so one bad word
weighs the same in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerline.llm.words import ALPHANUMERIC, Words, chunks, mix, split_words

BUCKETS = 1 << 17
WIDTH = 8
SIZES = (3, 4, 5, 6)
PASSAGE = 3
TRAINING_ROWS = 6_000


class Model(NamedTuple):
    """``weights``: what each n-gram adds for the toxic class; ``bias``; ``scale`` turns a logit into a probability.

    ``base`` is the share of toxic texts, the score of a text without words.
    """

    weights: np.ndarray
    bias: float
    scale: tuple[float, float]
    base: float


def subwords(vocabulary: pa.Array, block: int = 10_000) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of all words, word by word, and where each word's begin; every word has one at least."""
    parts = [_subwords(vocabulary[k : k + block]) for k in range(0, len(vocabulary), block)]
    grams, counts = zip(*parts) if parts else ((), ())
    return np.concatenate([np.zeros(0, np.int32), *grams]), np.concatenate([[0], *counts]).cumsum().astype(np.int64)


def _subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, places, data = vocabulary.cast(pa.large_binary()).buffers()
    places = np.frombuffer(places, np.int64, len(vocabulary) + 1, vocabulary.offset * 8)
    data = np.frombuffer(data or b"", np.uint8)[places[0] : places[-1]]
    places = places - places[0]
    # every word between marks for its start and end
    marked = np.insert(data, places[:-1], ord("<"))
    marked = np.insert(marked, places[1:] + np.arange(1, len(vocabulary) + 1), ord(">")).astype(np.uint64)
    lengths = np.diff(places) + 2
    word, last = np.repeat(np.arange(len(vocabulary), dtype=np.int32), lengths), np.cumsum(lengths)
    grams, owners = [], []
    for size in SIZES:
        starts = max(0, len(marked) - size + 1)
        hashed = np.full(starts, size, np.uint64)
        for k in range(size):
            hashed = hashed * np.uint64(0x100000001B3) + marked[k : starts + k]
        inside = np.arange(starts) + size <= last[word[:starts]]
        grams.append((mix(hashed[inside]) % np.uint64(BUCKETS)).astype(np.int32))
        owners.append(word[:starts][inside])
    grams, owners = np.concatenate(grams), np.concatenate(owners)
    return grams[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(vocabulary))


def passages(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut every text into equal passages of about PASSAGE words: where each starts and ends, and each text's first.

    A text without words has one empty passage.
    """
    words = np.diff(ends)
    counts = np.maximum(1, (words + PASSAGE // 2) // PASSAGE)
    first = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(words)), counts)
    number = np.arange(first[-1]) - first[text]
    start = ends[text] + number * words[text] // counts[text]
    stop = ends[text] + (number + 1) * words[text] // counts[text]
    return np.stack([start, stop], axis=1), first


def _logits(weights: np.ndarray, grams: np.ndarray, begins: np.ndarray, codes: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """The mean weight of the n-grams of each passage; 0 for an empty one.  Works in blocks to take little memory."""
    weights, word_sums, means = weights.astype(np.float64), np.zeros(len(begins) - 1), np.zeros(len(spans))
    for k in range(0, len(word_sums), 10_000):
        at = begins[k : k + 10_001]
        word_sums[k : k + 10_000] = np.add.reduceat(weights[grams[at[0] : at[-1]]], at[:-1] - at[0])
    word_counts = np.diff(begins)
    for k in range(0, len(spans), 50_000):
        start, stop = spans[k : k + 50_000].T
        inside = codes[start[0] : stop[-1]]
        sums, counts = (np.concatenate([[0], np.cumsum(of[inside])]) for of in (word_sums, word_counts))
        start, stop = start - start[0], stop - start[0]
        means[k : k + 50_000] = (sums[stop] - sums[start]) / np.maximum(counts[stop] - counts[start], 1)
    return means


def _scale(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression of the labels on the logits, slightly held to 0."""
    x = np.stack([logits, np.ones_like(logits)], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        w -= np.linalg.solve(hessian, x.T @ (p - labels) + 1e-2 * w)
    return max(float(w[0]), 0.0), float(w[1])


def _split_in_parts(texts: pa.Array | pa.ChunkedArray, part: int = 250) -> Words:
    """``split_words`` on a few texts at a time, which takes little memory besides the codes."""
    parts = [split_words(texts[k : k + part], ALPHANUMERIC) for k in range(0, len(texts), part)] or [split_words(texts, ALPHANUMERIC)]
    coded = [pa.DictionaryArray.from_arrays(pa.array(p.codes.astype(np.int32)), p.vocabulary) for p in parts]
    coded = pa.chunked_array(coded).unify_dictionaries()
    codes = np.concatenate([np.asarray(chunk.indices) for chunk in coded.chunks])
    ends = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.ends) for p in parts]))])
    return Words(codes, ends, coded.chunk(0).dictionary)


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 24, rate: float = 0.01, batch: int = 256) -> Model:
    """Fit vectors and softmax on texts with labels 0 and 1; a fifth of the texts only sets the scale.

    The first epochs learn from a random passage of each text, the later ones from
    the one that the model finds worst.
    """
    draw = np.random.default_rng(0)
    labels = np.asarray(labels, np.int64)
    codes, ends, vocabulary = _split_in_parts(texts)
    grams, first_gram = subwords(vocabulary)
    spans, first = passages(ends)
    if not len(labels):
        return Model(np.zeros(BUCKETS, np.float32), 0.0, (0.0, -5.0), 0.0)
    vectors = np.zeros((BUCKETS, WIDTH), np.float32)
    softmax = draw.normal(0, 0.5, (WIDTH, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    state = [(p, np.zeros_like(p), np.zeros(1)) for p in (vectors, softmax, bias)]
    order = draw.permutation(len(labels))
    fit, rest = order[len(order) // 5 :], order[: len(order) // 5]
    step = 0
    for epoch in range(epochs):
        if epoch < epochs // 3:
            chosen = first[:-1] + (draw.random(len(labels)) * np.diff(first)).astype(np.int64)
        else:
            chosen = _worst(_logits(vectors @ (softmax[:, 1] - softmax[:, 0]), grams, first_gram, codes, spans), first)[1]
        fit = draw.permutation(fit)
        for k in range(0, len(fit), batch):
            rows = fit[k : k + batch]
            span = spans[chosen[rows]]
            words = codes[_runs(span[:, 0], span[:, 1] - span[:, 0])]
            gram = grams[_runs(first_gram[words], first_gram[words + 1] - first_gram[words])]
            sizes = np.add.reduceat(np.append(first_gram[words + 1] - first_gram[words], 0), _starts(span)) * (span[:, 1] > span[:, 0])
            text = np.repeat(np.arange(len(rows)), sizes)
            share = 1 / np.maximum(sizes, 1)
            mean = np.stack([np.bincount(text, vectors[gram, d], len(rows)) for d in range(WIDTH)], axis=1) * share[:, None]
            raw = mean @ softmax + bias
            p = np.exp(raw - raw.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), labels[rows]] -= 1
            p /= len(rows)
            back = (p @ softmax.T * share[:, None])[text]
            slopes = (
                np.stack([np.bincount(gram, back[:, d], BUCKETS) for d in range(WIDTH)], axis=1),
                mean.T @ p,
                p.sum(axis=0),
            )
            step += 1
            for (value, mean1, mean2), slope in zip(state, slopes):
                mean1 += 0.1 * (slope - mean1)
                mean2 += 0.01 * (np.mean(slope * slope) - mean2)
                value -= rate * (mean1 / (1 - 0.9**step)) / (np.sqrt(mean2 / (1 - 0.99**step)) + 1e-8)
    weights = (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
    level = float(bias[1] - bias[0])
    logits = _worst(_logits(weights, grams, first_gram, codes, spans), first)[0] + level
    scale = _scale(logits[rest], labels[rest]) if len(rest) else (1.0, 0.0)
    return Model(weights, level, scale, float(labels.mean()))


def _starts(span: np.ndarray) -> np.ndarray:
    counts = span[:, 1] - span[:, 0]
    return np.cumsum(counts) - counts


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each of ``starts`` on, ``counts`` of them, one run after another."""
    return np.arange(int(counts.sum())) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def _worst(logits: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The largest logit among each text's passages, and the passage that has it."""
    top = np.maximum.reduceat(logits, first[:-1]) if len(logits) else logits
    at = np.flatnonzero(logits == np.repeat(top, np.diff(first)))
    return top, at[np.searchsorted(at, first[:-1])]


def score_texts(model: Model, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The probability that each text is toxic, by its worst passage."""
    codes, ends, vocabulary = split_words(texts, ALPHANUMERIC)
    spans, first = passages(ends)
    logits = _worst(_logits(model.weights, *subwords(vocabulary), codes, spans), first)[0] + model.bias
    scores = 1 / (1 + np.exp(-np.clip(model.scale[0] * logits + model.scale[1], -30, 30)))
    return np.where(np.diff(ends) > 0, scores, model.base)


def training_rows(docs: DataFrame, labels: DataFrame, usable: Column, limit: int = TRAINING_ROWS) -> pa.Table:
    """At most ``limit`` documents (text, toxic) with a label of 0 or 1 where ``usable`` holds, the same in every run."""
    labelled = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(usable)
    chosen = labelled.join(rows.select("doc_id"), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return rows.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "toxic", "text").select("text", "toxic").toArrow()


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs`` and ``toxicity``, from 0 to 1, from the text alone.

    Null and empty texts get the share of toxic texts among those learned from.  A
    column named ``toxicity`` is replaced.
    """
    kept = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches, "text", 4 << 20):
            scores = pa.chunked_array([pa.array(score_texts(model, table["text"]))])
            yield from table.append_column("toxicity", scores).combine_chunks().to_batches()

    return kept.mapInArrow(score, StructType([*kept.schema, StructField("toxicity", DoubleType())]))
