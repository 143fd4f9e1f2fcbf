"""Token ids of documents in ORC files that can be read by stripe and looked up by document.

The files hold one row per document in ascending doc_id: its id, the number of
ids before it in the file, and its token ids.  ORC stores the ids with integer
run-length encoding, keeps an index with smallest and largest doc_id for every
few thousand rows, and a Bloom filter on doc_id, so a lookup skips most stripes
by their metadata and a full read can take each stripe in its own task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import keep
from ledgerline.llm.words import VERBATIM, chunks, hash_words, split_words

ENCODED = "doc_id long, before long, ids array<int>"
LAYOUT = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "2000",
    "orc.stripe.size": str(32 << 20),
}


#: A worker encodes this much text at a time, and remembers the ids of so many words between tasks.
CHUNK_BYTES = 3 << 20
KNOWN_WORDS = 1_000_000
MARKS = "\x01\x02\x03\x04"


class _Coder:
    """Encodes texts; a worker process keeps it, and the words it knows, from task to task."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        # hashes of the known words in order, and where each one's count of ids stands
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and how many each text has."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int32, int(counts.sum())), counts

    def _joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``texts``, but as one text of words with a mark that none of them holds between them: half the time."""
        for mark in MARKS:
            text = f" {mark} ".join([*words, ""])
            alone = self.texts([mark])[0]
            if text.count(mark) == len(words) and len(alone) == 1:
                ids = self.texts([text])[0]
                marks = np.flatnonzero(ids == alone[0])
                # a word may have the mark's id, if that is the one of all unknown characters
                if len(marks) == len(words):
                    return ids[ids != alone[0]], np.diff(marks, prepend=-1) - 1
        return self.texts(words)

    def words(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``texts``, for distinct words, of which only unknown ones are encoded."""
        hashed = hash_words(vocabulary)
        at = np.searchsorted(self.hashes, hashed)
        known = np.append(self.hashes, np.uint64(0))[at] == hashed
        known &= at < len(self.hashes)
        place = np.append(self.places, 0)[at]
        new = np.flatnonzero(~known)
        ids, counts = [self.ids], [self.counts]
        words = vocabulary.take(pa.array(new)).to_pylist()
        for first in range(0, len(new), 5000):
            more = self._joined(words[first : first + 5000])
            ids.append(more[0])
            counts.append(more[1])
        place[new] = len(self.counts) + np.arange(len(new))
        ids, counts = np.concatenate(ids), np.concatenate(counts)
        starts = np.cumsum(counts) - counts
        kept = new[: max(0, KNOWN_WORDS - len(self.counts))]
        if len(kept):
            kept = kept[np.argsort(hashed[kept])]
            at = np.searchsorted(self.hashes, hashed[kept])
            self.hashes = np.insert(self.hashes, at, hashed[kept])
            self.places = np.insert(self.places, at, place[kept])
            self.counts = counts[: len(self.hashes)]
            self.ids = ids[: int(self.counts.sum())]
        return gather(ids, starts[place], counts[place]), counts[place]


@lru_cache(maxsize=1)
def _coder(tokenizer: str) -> _Coder:
    return _Coder(tokenizer)


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs of ``values`` from each of ``starts``, one after another."""
    places = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    places += np.arange(len(places))
    return values[places]


def _encoder(tokenizer: str, end_id: int, word_by_word: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, before = _coder(tokenizer), 0
        for table in chunks(batches, "text", CHUNK_BYTES):
            if word_by_word:
                codes, ends, vocabulary = split_words(table["text"], VERBATIM)
                ids, counts = coder.words(vocabulary)
            else:
                codes, ends = np.arange(table.num_rows), np.arange(table.num_rows + 1)
                ids, counts = coder.texts([t or "" for t in table["text"].to_pylist()])
            # one more unit, the end id, closes every document
            codes = np.insert(codes, ends[1:], len(counts))
            starts = np.append(np.cumsum(counts) - counts, len(ids))
            ids, counts = np.append(ids, np.int32(end_id)), np.append(counts, 1)
            places = np.concatenate([[0], np.cumsum(counts[codes])])[ends + np.arange(len(ends))]
            yield pa.RecordBatch.from_arrays(
                [
                    table["doc_id"].combine_chunks(),
                    pa.array(before + places[:-1]),
                    pa.ListArray.from_arrays(places.astype(np.int32), pa.array(gather(ids, starts[codes], counts[codes]))),
                ],
                ["doc_id", "before", "ids"],
            )
            before += int(places[-1])

    return encode


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, word_by_word: bool = False) -> None:
    """Encode the ``text`` of every row of ``docs`` and write it to the new folder ``folder``.

    ``tokenizer`` is the JSON of a tokenizer of the tokenizers library; ``end_id``
    closes each document.  Null and empty texts give the end id alone, null ids
    come first and rows that repeat a doc_id stay, next to each other.  Set
    ``word_by_word`` only for a tokenizer that drops white space and never looks
    beyond it: each distinct word is then encoded once per block of text.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_encoder(tokenizer, end_id, word_by_word), ENCODED).write.options(**LAYOUT).orc(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, before, ids) of every document; filters on doc_id skip stripes and row groups."""
    return spark.read.schema(ENCODED).orc(folder)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"]
        ends = np.asarray(ids.offsets)
        raw = memoryview(np.ascontiguousarray(np.asarray(ids.values), "<i4")).cast("B")
        sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["file"], batch["before"], pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
            ["doc_id", "file", "before", "n_tokens", "ids_crc32"],
        )


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in the sequence of all files, and their checksum.

    doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of the
    ids as little-endian 32-bit integers).  An empty folder of files gives no rows.
    """
    rows = read_tokens(spark, folder).withColumn("file", F.input_file_name())
    rows = rows.mapInArrow(_digest, "doc_id long, file string, before long, n_tokens long, ids_crc32 long")
    rows = keep(rows, "token-index")
    # files hold ranges of doc_id, so one small row for each puts them in order
    files = rows.groupBy("file").agg(
        F.sum("n_tokens").alias("ids"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")
    )
    order = Window.orderBy(F.col("low").asc_nulls_first(), F.col("high").asc_nulls_first())
    earlier = F.sum("ids").over(order.rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(earlier, F.lit(0)).alias("base"))
    return rows.join(files, "file").select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
