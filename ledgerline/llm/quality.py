"""Rules of quality: texts too short or repetitive, and outliers among texts of their kind.

Some faults show in a single text.  Others only show against other texts of the same
language and source: a web page has more symbols than a novel.  Every text is therefore
described by a few shares, and each language and source by a robust mean and covariance
of them, the minimum covariance determinant: that of the three quarters of its texts
that lie closest together, which bad texts cannot pull towards themselves.  A text whose
Mahalanobis distance from its kind is improbably large is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import keep
from ledgerline.llm.words import VERBATIM, chunks, mix, split_words

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
LEAST_WORDS = 10
MOST_REPEATED = 20
CHUNK_BYTES = 4 << 20

#: Share of the texts that an estimate rests on, and the steps in which it closes in on them.
CORE, STEPS = 0.75, 8
#: Sources with fewer texts in a language are judged together.
LEAST_TEXTS = 50
#: A squared distance that one in 10,000 vectors of four normal values exceeds, and the median.
CUT, MEDIAN = 23.51, 3.357
#: Spread that each share is granted, so that a trait which most texts lack does not condemn the first that has it.
#: Repetitions have more, since a line or passage that stands twice is no fault in a text that is otherwise good.
SPREAD = np.array([0.25, 0.25, 0.75, 0.75])


def _per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])


def repeated_words(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many words of each text lie in a window of five words that the text holds twice or more."""
    hashed, text = mix(codes.astype(np.uint64) + np.uint64(1)), np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    starts = np.flatnonzero(np.arange(len(codes)) + WINDOW <= ends[1:][text])
    window = text[starts].astype(np.uint64)
    for k in range(WINDOW):
        window = mix(window * np.uint64(0x9E3779B97F4A7C15) + hashed[starts + k])
    _, place, count = np.unique(window, return_inverse=True, return_counts=True)
    again = starts[count[place] > 1]
    edges = np.zeros(len(codes) + WINDOW + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + WINDOW, -1)
    return _per_text(np.cumsum(edges)[: len(codes)] > 0, ends)


def repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How many lines with a word each text has, and how many of them equal an earlier one."""
    lines = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    text, coded = np.asarray(pc.list_parent_indices(lines)), pc.list_flatten(lines).dictionary_encode()
    filled = np.asarray(pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]"), bool)
    codes = np.asarray(coded.indices).astype(np.int64)
    real = filled[codes] if len(codes) else np.zeros(0, bool)
    text, codes = text[real].astype(np.int64), codes[real]
    distinct = np.unique(text * (len(filled) + 1) + codes) // (len(filled) + 1)
    total = np.bincount(text, minlength=len(texts))
    return total, total - np.bincount(distinct, minlength=len(texts))


def text_counts(texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """COUNTS of every text; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    codes, ends, vocabulary = split_words(texts, VERBATIM)
    chars = np.asarray(pc.utf8_length(vocabulary)).astype(np.int64)
    symbols = np.asarray(pc.count_substring_regex(vocabulary, SYMBOLS)).astype(np.int64)
    lines, repeated = repeated_lines(texts)
    return [np.diff(ends), _per_text(chars[codes], ends), _per_text(symbols[codes], ends), lines, repeated, repeated_words(codes, ends)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in chunks(batches, "text", CHUNK_BYTES):
        counts = [pa.array(c.astype(np.int64)) for c in text_counts(table["text"])]
        others = [table[c].combine_chunks() for c in ("doc_id", "lang", "source")]
        yield pa.RecordBatch.from_arrays([*others, *counts], ["doc_id", "lang", "source", *COUNTS])


def shares() -> list[Column]:
    """What is compared: logarithms of shares, smoothed so that a short text is no outlier by chance."""
    part = lambda count, of, more: F.log1p(100 * F.col(count) / (F.col(of) + more))
    return [
        8 * F.log((F.col("word_chars") + 500) / (F.col("n_words") + 100)),
        part("n_symbols", "word_chars", 500),
        part("n_dup_lines", "n_lines", 20),
        part("n_repeat_words", "n_words", 100),
    ]


NAMES = [f"x{k}" for k in range(4)]
PAIRS = [(i, j) for i in range(4) for j in range(i, 4)]
KIND = ["_lang", "_source"]


def _invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn the covariances c<i><j> of each row into the entries of the inverse matrix."""
    for batch in batches:
        for row in range(len(batch)):
            matrix = np.zeros((4, 4))
            for i, j in PAIRS:
                matrix[i, j] = matrix[j, i] = batch.at[row, f"c{i}{j}"]
            inverse = np.linalg.inv(matrix + np.diag(SPREAD**2))
            for i, j in PAIRS:
                batch.at[row, f"c{i}{j}"] = inverse[i, j] * (1 if i == j else 2)
        yield batch


def _distance(rows: DataFrame, kinds: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the row's kind; null where there is no estimate."""
    away = [F.col(x) - F.col(f"m_{x}") for x in NAMES]
    total = sum(F.col(f"c{i}{j}") * away[i] * away[j] for i, j in PAIRS)
    return rows.join(kinds, KIND, "left").withColumn("distance", total).drop(*[f"m_{x}" for x in NAMES], *[f"c{i}{j}" for i, j in PAIRS])


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Per kind the centre and inverse covariance of the three quarters of its rows that lie closest together.

    From medians and median deviations, each step takes the nearest rows under the
    last estimate and estimates anew from them, which never raises the determinant.
    All rows take part in every step; what moves are sums per kind.
    """
    middle = rows.groupBy(*KIND).agg(F.count("*").alias("n"), *[F.percentile_approx(x, 0.5, 1000).alias(f"m_{x}") for x in NAMES])
    middle = keep(middle.where(F.col("n") >= LEAST_TEXTS).drop("n"), "kinds")
    spread = rows.join(middle, KIND).groupBy(*KIND, *[f"m_{x}" for x in NAMES]).agg(
        *[(1.4826 * F.percentile_approx(F.abs(F.col(x) - F.col(f"m_{x}")), 0.5, 1000)).alias(f"s_{x}") for x in NAMES]
    )
    entries = [(F.col(f"s_x{i}") ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in PAIRS]
    kinds = spread.select(*KIND, *[f"m_{x}" for x in NAMES], *entries)
    for _ in range(STEPS):
        kinds = keep(kinds.mapInPandas(_invert, kinds.schema), "kinds")
        near = _distance(rows, kinds).where("distance IS NOT NULL")
        reach = near.groupBy(*KIND).agg(F.percentile_approx("distance", CORE, 1000).alias("reach"))
        core = near.join(reach, KIND).where("distance <= reach")
        kinds = core.groupBy(*KIND).agg(
            *[F.avg(x).alias(f"m_{x}") for x in NAMES], *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i, j in PAIRS]
        )
    return keep(kinds.mapInPandas(_invert, kinds.schema), "kinds")


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts of every document (doc_id, text, lang, source), and whether it is good enough to keep.

    Words stand between ASCII white space.  ``base_failed`` marks fewer than 10 words,
    or more than a fifth of them in repeated windows of five words.  The rest is compared
    with its language and source; ``distance`` is null where fewer than 50 texts make
    an estimate, and such texts are kept.  Null texts have no words.  Null languages
    and sources are kinds of their own.  An empty table gives no rows.
    """
    columns = [F.col(c).cast(kind).alias(c) for c, kind in [("doc_id", "long"), ("lang", "string"), ("source", "string"), ("text", "string")]]
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    counted = keep(docs.select(*columns).mapInArrow(_count, schema), "text-counts")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    # a mark before known names tells them from null, and from the one kind of all rare sources
    named = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("null"))
    described = counted.withColumns({"base_failed": failed, "_lang": named("lang"), "_source": named("source")} | dict(zip(NAMES, shares())))
    good = described.where("NOT base_failed")
    rare = keep(good.groupBy(*KIND).count().where(F.col("count") < LEAST_TEXTS).select(*KIND, F.lit(True).alias("_rare")), "kinds")
    described = described.join(rare, KIND, "left").withColumn("_source", F.when(F.col("_rare"), "rare").otherwise(F.col("_source")))
    good = keep(described.where("NOT base_failed").select(*KIND, *NAMES), "text-shares")
    kinds = robust_estimates(good)
    # the core is closer together than all texts are; the median tells by how much
    wide = _distance(good, kinds).groupBy(*KIND).agg((F.percentile_approx("distance", 0.5, 1000) / MEDIAN).alias("_wide"))
    judged = _distance(described, kinds).join(keep(wide, "kinds"), KIND, "left")
    distance = F.when(~F.col("base_failed"), F.col("distance") / F.greatest(F.col("_wide"), F.lit(1.0)))
    return judged.withColumn("distance", distance).select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(F.col("distance") <= CUT, F.lit(True))).alias("kept"), "distance"
    )
