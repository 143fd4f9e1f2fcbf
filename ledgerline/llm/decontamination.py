"""Finding passages of benchmark items in documents with an FM-index per shard.

A shard is a block of documents that one task reads.  The task indexes all their
words, searches the windows of every benchmark item backwards through the index,
locates the occurrences and merges them into spans.  Documents never move
between tasks, and an index lives no longer than its block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.llm.fm_index import FmIndex
from ledgerline.llm.words import ALPHANUMERIC, chunks, split_words

WINDOW = 13
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 2 << 20
OCCURRENCES = 1 << 20
FOUND = "n_words long, n_hit long, spans array<struct<start:long,end:long>>, items array<string>"


class Phrases:
    """The distinct windows of a block of benchmark items."""

    def __init__(self, items: pa.Table, window: int):
        codes, ends, self.vocabulary = split_words(items["text"], ALPHANUMERIC)
        counts = np.diff(ends)
        lengths = np.minimum(counts, window)
        windows = np.where(counts > 0, counts - lengths + 1, 0)
        self.item = np.repeat(np.arange(len(counts)), windows)
        start = ends[self.item] + np.arange(len(self.item)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.length = lengths[self.item]
        place = np.minimum(start[:, None] + np.arange(window), max(0, len(codes) - 1))
        self.words = np.where(np.arange(window) < self.length[:, None], codes[place] if len(codes) else 0, -1)
        self.ids = items["item_id"].cast(pa.string()).to_pylist()


def _occurrences(index: FmIndex, phrases: Phrases, vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place in the shard, number of the phrase) of every occurrence, in blocks."""
    known = np.asarray(pc.fill_null(pc.index_in(phrases.vocabulary, vocabulary), -1)).astype(np.int64) + 1
    words = np.where(phrases.words >= 0, np.append(known, 0)[phrases.words], 0)
    present = np.flatnonzero(((words > 0) | (phrases.words < 0)).all(axis=1))
    low, high = index.search(words[present], phrases.length[present])
    counts = np.maximum(high - low, 0)
    sums = np.concatenate([[0], np.cumsum(counts)])
    for first in range(0, int(sums[-1]), OCCURRENCES):
        number = np.arange(first, min(first + OCCURRENCES, int(sums[-1])))
        which = np.searchsorted(sums, number, side="right") - 1
        yield index.locate(low[which] + number - sums[which]), present[which]


def _finder(phrases: Phrases, carried: list[str]):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches, "text", SHARD_BYTES):
            codes, ends, vocabulary = split_words(table["text"], ALPHANUMERIC)
            docs = table.num_rows
            sequence = np.insert(codes + 1, ends[1:], 0)
            bounds = ends + np.arange(docs + 1)
            edges = np.zeros(len(sequence) + 1, np.int64)
            for doc, spans in enumerate(table["spans"].to_pylist()):
                for span in spans:
                    edges[bounds[doc] + span["start"]] += 1
                    edges[bounds[doc] + span["end"]] -= 1
            pairs = [np.zeros(0, np.int64)]
            for place, phrase in _occurrences(FmIndex(sequence), phrases, vocabulary):
                np.add.at(edges, place, 1)
                np.add.at(edges, place + phrases.length[phrase], -1)
                doc = np.searchsorted(bounds, place, side="right") - 1
                pairs.append(np.unique(doc * len(phrases.ids) + phrases.item[phrase]))
            hit = np.cumsum(edges) > 0
            items: dict[int, set] = {}
            for pair in np.unique(np.concatenate(pairs)).tolist():
                items.setdefault(pair // len(phrases.ids), set()).add(phrases.ids[pair % len(phrases.ids)])
            change = np.flatnonzero(np.diff(np.concatenate([[False], hit])))
            starts, stops = change[::2], change[1::2]
            doc = np.searchsorted(bounds, starts, side="right") - 1
            places = np.searchsorted(doc, np.arange(docs + 1)).astype(np.int32)
            spans = pa.StructArray.from_arrays(
                [pa.array(starts - bounds[doc]), pa.array(stops - bounds[doc])], ["start", "end"]
            )
            hits = np.concatenate([[0], np.cumsum(stops - starts)])
            earlier = table["items"].to_pylist()
            found = [sorted(set(old) | {i for i in items.get(k, ()) if i is not None}) for k, old in enumerate(earlier)]
            columns = {c: table[c].combine_chunks() for c in carried} | {
                "n_words": pa.array(np.diff(ends)),
                "n_hit": pa.array(hits[places[1:]] - hits[places[:-1]]),
                "spans": pa.ListArray.from_arrays(places, spans),
                "items": pa.array(found, pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return find


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which words of each document lie in passages of ``items`` (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, in lower case for
    A-Z.  A passage is ``window`` consecutive words of an item, or all words of a
    shorter one.  Returns one row per row of ``docs``: doc_id, n_words, n_hit
    (words inside any occurrence), spans (merged, in words, end exclusive) and
    items (the distinct item_ids found, as text, sorted).

    Null and empty texts have no words; an item without words is never found; one
    with a null id is found but not named; repeated rows and ids are kept as they
    are.  A benchmark over 8 MB is searched in blocks of about that size, one pass
    over the documents for each, so no task holds more than one.
    """
    items = items.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = int(size // BLOCK_BYTES) + 1
    rows = docs.select(
        F.col("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.array().cast("array<struct<start:long,end:long>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    known = StructType([docs.schema["doc_id"]])
    for k in range(blocks):
        phrases = Phrases(items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).toArrow(), window)
        carried = ["doc_id"] if k == blocks - 1 else ["doc_id", "text"]
        text = [StructField("text", StringType())] if len(carried) > 1 else []
        rows = rows.mapInArrow(_finder(phrases, carried), StructType([*known, *text, *StructType.fromDDL(FOUND)]))
    return rows


def contaminated(share: int = 20) -> Column:
    """Whether at least one in ``share`` words of a document, and any at all, lies in a passage."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame, share: int = 20) -> DataFrame:
    """``docs``, with all columns, without the rows of which one in ``share`` words or more lies in a passage of ``items``."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc_id"), "text")
    return find_passages(whole, items).where(~contaminated(share)).select("doc_id.*")
