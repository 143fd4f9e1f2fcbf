"""How two tokenizers cut the same texts, and which of their tokens go together over the whole corpus.

Two tokens are linked where their bytes overlap.  For each pair of token ids, the
documents that hold it linked are counted, which needs all documents, and every
document then learns what its own links count for.

The counting is external.  Each block of documents sorts its pairs by the first
tokenizer's id, cuts them into RADIX parts by that id, and writes each part as a run of
zstd frames.  Runs are merged by a heap, a frame of each in memory at a time, in as many
passes as it takes for no task to read more than FAN_IN runs.  In that order all partners
of an id stand together, so its best count is known as soon as they have been read.  The
counts then go back to the blocks' records, and sums of them to the documents.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import keep
from ledgerline.llm.token_files import gather
from ledgerline.llm.words import chunks

RADIX = 64
FAN_IN = 64
FRAME_ENTRIES = 1 << 14
CHUNK_BYTES = 2 << 20
#: Words that a worker remembers the ids of.
KNOWN_WORDS = 300_000
#: Blocks whose records one task sums up for a part of the ids.
BLOCKS_PER_TASK = 256
#: Characters of which one that no text of a block holds can stand between its words.
MARKS = "\x1e\x1d\x1c\x1f\x01\x02\x03\x04"
#: Where neither tokenizer joins: before a single space, if something other than white space follows.
WORD_START = r"([^ ]) ([^\s\pZ\x0b\x1c-\x1f\x{85}])"

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RUN = "radix int, pairs array<binary>, records array<binary>"


class Coding(NamedTuple):
    """Token ids of all texts, one after another, and how many each text has."""

    ids: np.ndarray
    counts: np.ndarray


def _flat(ids: Sequence[Sequence[int]]) -> Coding:
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    return Coding(np.fromiter(chain.from_iterable(ids), np.int64, int(counts.sum())), counts)


def byte_values() -> dict[str, int]:
    """The byte that each character stands for in a byte-level vocabulary: itself where it can be seen."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    unseen = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + n): b for n, b in enumerate(unseen)}


class ByteLevel:
    """A byte-level tokenizer of the tokenizers library, from its JSON."""

    def __init__(self, made: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(made)
        self.tokenizer.encode_special_tokens = True
        table = byte_values()
        tokens = [self.tokenizer.id_to_token(n) or "" for n in range(self.tokenizer.get_vocab_size())]
        special = {t["id"] for t in json.loads(made)["added_tokens"]}
        self.bytes = pa.array([t.encode() if n in special else bytes(table[c] for c in t) for n, t in enumerate(tokens)], pa.large_binary())

    def encode(self, words: list[str]) -> list[Sequence[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


class Pieces:
    """A sentencepiece model, which puts a space before each text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(n) for n in range(self.model.get_piece_size())]
        plain = [bytes([int(p[3:5], 16)]) if self.model.is_byte(n) else p.replace("▁", " ").encode() for n, p in enumerate(pieces)]
        self.bytes = pa.array(plain, pa.large_binary())

        # pieces hold spaces at their start only, or texts must be encoded whole
        self.by_word = not any(" " in p.replace("▁", " ").lstrip(" ") for p in pieces)
        self.space = self.model.piece_to_id("▁")

    def encode(self, words: list[str]) -> list[Sequence[int]]:
        """The ids of words that begin with a space, which the model puts there by itself."""
        ids = self.model.encode([word[1:] for word in words], num_threads=1)
        return [found or [self.space] for found in ids]


class Coders:
    """Both tokenizers, and the words whose ids a worker remembers from block to block."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a, self.b = ByteLevel(byte_level), Pieces(pieces)
        self.known: dict[str, tuple[Sequence[int], Sequence[int]]] = {}

    def encode(self, texts: pa.Array) -> tuple[Coding, Coding]:
        """The texts, which begin with a space, in both codings; each distinct word is encoded once."""
        free = [m for m in MARKS if not pc.any(pc.match_substring(texts, m)).as_py()] if self.b.by_word else []
        if free:
            words = pc.split_pattern(pc.replace_substring_regex(texts, WORD_START, f"\\1{free[0]} \\2"), free[0])
            coded, ends = pc.list_flatten(words).dictionary_encode(), np.asarray(words.offsets).astype(np.int64)
        else:
            coded, ends = texts.dictionary_encode(), np.arange(len(texts) + 1)
        codes, distinct = np.asarray(coded.indices).astype(np.int64), coded.dictionary.to_pylist()
        new = [word for word in distinct if word not in self.known]
        found = dict(zip(new, zip(self.a.encode(new), self.b.encode(new))))
        both = [self.known.get(word) or found[word] for word in distinct]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
        self.known.update((word, ids) for word, ids in found.items() if len(word) < 30)
        return tuple(_spread(_flat([ids[side] for ids in both]), codes, ends) for side in (0, 1))


def _spread(words: Coding, codes: np.ndarray, ends: np.ndarray) -> Coding:
    """The ids of texts made of the words ``codes[ends[k]:ends[k + 1]]``."""
    counts = words.counts[codes]
    total = np.concatenate([[0], np.cumsum(counts)])
    return Coding(gather(words.ids, (np.cumsum(words.counts) - words.counts)[codes], counts), np.diff(total[ends]))


@lru_cache(maxsize=1)
def _coders(byte_level: str, pieces: bytes) -> Coders:
    return Coders(byte_level, pieces)


def _says(texts: list[str], coding: Coding, vocabulary: pa.Array) -> np.ndarray:
    """Whether the tokens of each text, put together, are the text."""
    taken = vocabulary.take(pa.array(coding.ids))
    places = np.frombuffer(taken.buffers()[1], np.int64, len(taken) + 1) if len(taken) else np.zeros(1, np.int64)
    ends = places[np.concatenate([[0], np.cumsum(coding.counts)])]
    data = memoryview(taken.buffers()[2] or b"")
    return np.array([t.encode() == bytes(data[a:b]) for t, a, b in zip(texts, ends[:-1].tolist(), ends[1:].tolist())], bool)


def _only(coding: Coding, chosen: np.ndarray) -> Coding:
    return Coding(coding.ids[np.repeat(chosen, coding.counts)], coding.counts[chosen])


def _lists(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Comma-joined decimal ids of each run of ``ids``."""
    texts = pa.array(ids).cast(pa.string())
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), texts), ",")


def pack(first: np.ndarray, second: np.ndarray) -> bytes:
    """Two columns of whole numbers, the first ascending, as one zstd frame."""
    both = np.stack([np.diff(first, prepend=0), second]).astype("<i8")
    return zstandard.compress(both.view(np.uint8).reshape(-1, 8).T.tobytes(), 3)


def unpack(frame: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(frame), np.uint8).reshape(8, -1)
    both = np.ascontiguousarray(planes.T).view("<i8").reshape(2, -1).copy()
    np.cumsum(both[0], out=both[0])
    return both


def _frames(first: np.ndarray, second: np.ndarray) -> list[bytes]:
    steps = range(0, len(first), FRAME_ENTRIES)
    return [pack(first[k : k + FRAME_ENTRIES], second[k : k + FRAME_ENTRIES]) for k in steps]


def _read(frames: list[bytes]) -> np.ndarray:
    return np.concatenate([np.zeros((2, 0), np.int64), *map(unpack, frames)], axis=1)


def merge_runs(runs: list[list[bytes]]) -> Iterator[np.ndarray]:
    """Pairs in order with their counts over all runs, a frame of each run in memory at a time."""
    heap = []
    for number, run in enumerate(runs):
        frames = iter(run)
        for frame in frames:
            frame = unpack(frame)
            heap.append((int(frame[0, -1]), number, frame, frames))
            break
    heapify(heap)
    while heap:
        # up to the smallest last pair of an open frame, every run has shown what it holds
        bound, ready, open_ = heap[0][0], [], []
        while heap:
            last, number, frame, frames = heappop(heap)
            cut = int(np.searchsorted(frame[0], bound, "right"))
            ready.append(frame[:, :cut])
            if cut == frame.shape[1]:
                following = next(frames, None)
                if following is None:
                    continue
                frame, cut = unpack(following), 0
            open_.append((int(frame[0, -1]), number, frame[:, cut:], frames))
        for entry in open_:
            heappush(heap, entry)
        ready = np.concatenate(ready, axis=1)
        pairs, place = np.unique(ready[0], return_inverse=True)
        yield np.stack([pairs, np.bincount(place, ready[1], len(pairs)).astype(np.int64)])


def _align_block(table: pa.Table, block: int, coders: Coders) -> pa.RecordBatch:
    """A row for each document of the block, and one for each part of the ids that it has pairs of."""
    a, b = coders.a, coders.b
    lengths = [np.asarray(pc.binary_length(coder.bytes)).astype(np.int64) for coder in (a, b)]
    rows = table.num_rows
    plain = [text or "" for text in table["text"].to_pylist()]
    texts = [f" {text}" for text in plain]
    first, second = coders.encode(pa.array(texts, pa.string()))
    usable = np.array([bool(text) for text in plain]) & _says(texts, first, a.bytes) & _says(texts, second, b.bytes)
    first, second, chosen = _only(first, usable), _only(second, usable), np.flatnonzero(usable)
    # both cut the same bytes, so places count through all texts; links lie between neighbouring cuts
    ends_a, ends_b = np.cumsum(lengths[0][first.ids]), np.cumsum(lengths[1][second.ids])
    closed = ends_a[np.cumsum(first.counts) - 1]
    cuts = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    twice = np.diff(cuts, prepend=-1) == 0
    cuts, shared = cuts[~twice], cuts[twice]
    doc = chosen[np.searchsorted(closed, cuts)]
    groups = np.searchsorted(shared, closed, "right")
    sides = [_lists(c.ids, np.searchsorted(e, np.append(0, shared), "right")) for c, e in ((first, ends_a), (second, ends_b))]
    joined = pa.ListArray.from_arrays(pa.array(np.append(0, groups), pa.int32()), pc.binary_join_element_wise(*sides, "|"))
    hashes = np.full(rows, "", object)
    hashes[chosen] = [sha256(text.encode()).hexdigest() for text in pc.binary_join(joined, ";").to_pylist()]
    counts = np.zeros((3, rows), np.int64)
    counts[:, chosen] = first.counts, second.counts, np.diff(groups, prepend=0)
    described = [*counts, np.bincount(doc, minlength=rows)]

    pair = first.ids[np.searchsorted(ends_a, cuts)] * len(b.bytes) + second.ids[np.searchsorted(ends_b, cuts)]
    record, times = np.unique(pair * rows + doc, return_counts=True)
    pair = record // rows
    radix = pair // len(b.bytes) % RADIX
    by = np.argsort(radix, kind="stable")
    runs = []
    for part in np.split(by, np.flatnonzero(np.diff(radix[by])) + 1) if len(by) else []:
        held = np.unique(pair[part], return_counts=True)
        runs.append((int(radix[part[0]]), _frames(*held), _frames(record[part], times[part])))
    kinds, pairs, records = zip(*runs) if runs else ((), (), ())
    columns = {
        "block": pa.array([block] * (rows + len(runs)), pa.int64()),
        "place": pa.array([*range(rows), *[rows] * len(runs)], pa.int64()),
        "doc_id": pa.concat_arrays([table["doc_id"].combine_chunks(), pa.nulls(len(runs), pa.int64())]),
    }
    for name, values in zip(("n_a", "n_b", "n_groups", "n_links"), described):
        columns[name] = pa.concat_arrays([pa.array(values), pa.nulls(len(runs), pa.int64())])
    columns["groups_sha256"] = pa.array([*hashes, *[None] * len(runs)], pa.string())
    columns["radix"] = pa.array([None] * rows + list(kinds), pa.int32())
    for name, values in (("pairs", pairs), ("records", records)):
        columns[name] = pa.array([None] * rows + list(values), pa.list_(pa.binary()))
    return pa.RecordBatch.from_pydict(columns)


def _align(byte_level: str, pieces: bytes):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = _coders(byte_level, pieces)
        first = TaskContext.get().partitionId() << 32
        for number, table in enumerate(chunks(batches, "text", CHUNK_BYTES)):
            yield _align_block(table, first + number, coders)

    return align


def _merge(runs: pa.Table) -> pa.Table:
    frames = [pack(*merged) for merged in merge_runs(runs["pairs"].to_pylist())]
    return pa.table({"radix": runs["radix"][:1], "block": runs["part"][:1], "pairs": pa.array([frames], pa.list_(pa.binary()))})


def _contribute(size: int):
    """Sums for the documents of each block from one part of the ids; ``size`` ids has the second tokenizer."""

    def contribute(runs: pa.Table, counted: pa.Table) -> pa.Table:
        pairs, counts = _read(counted["pairs"][0].as_py())
        side = pairs // size
        starts = np.flatnonzero(np.diff(side, prepend=-1))
        best = counts == np.repeat(np.maximum.reduceat(counts, starts), np.diff(np.append(starts, len(side))))
        packed = []
        for rows, frames in zip(runs["rows"].to_pylist(), runs["records"].to_pylist()):
            record, times = _read(frames)
            at, doc = np.searchsorted(pairs, record // rows), record % rows
            sums = [np.bincount(doc, times * values[at], rows).astype(np.int64) for values in (best, counts)]
            packed.append(pack(*sums))
        return pa.table({"block": runs["block"], "sums": pa.array(packed, pa.binary())})

    return contribute


def _add_up(block: pa.Table) -> pa.Table:
    best, total = sum(unpack(frame) for frame in block["sums"].to_pylist())
    places = pa.array(range(len(best)), pa.int64())
    return pa.table({"block": pa.repeat(block["block"][0], len(best)), "place": places, "n_best": best, "count_sum": total})


def count_pairs(runs: DataFrame, blocks: int) -> DataFrame:
    """(radix, pairs): one run of each part of the ids, with the number of documents for each pair."""
    while blocks > 1:
        blocks = -(-blocks // FAN_IN)
        parts = runs.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(blocks)))
        runs = keep(parts.groupBy("radix", "part").applyInArrow(_merge, "radix int, block long, pairs array<binary>"), "pair-counts")
    return runs.select("radix", "pairs")


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Compare how two tokenizers cut every text of ``docs`` (doc_id, text), with a space put before it.

    ``byte_level`` is the JSON of a byte-level tokenizer (A), ``pieces`` a sentencepiece
    model (B) that adds the space by itself.  Returns, for each row, doc_id, n_a and n_b
    (tokens), n_groups (runs of bytes that both cut out), n_links (overlapping tokens),
    n_best (links to the partner that the A token's id has in the most documents),
    count_sum (documents of each link's pair of ids, summed) and groups_sha256 (of the
    ids of all groups, as ``a1,a2|b1;a3|b2,b3``).  Texts that are null, empty, or not
    what the tokens of both say, have zeros and an empty text there.  Rows that repeat
    a doc_id are documents of their own.  An empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = keep(rows.mapInArrow(_align(byte_level, pieces), f"block long, place long, {DOCUMENT}, {RUN}"), "alignment")
    aligned = found.where("radix IS NULL").drop("radix", "pairs", "records")
    # after a block's documents, each of its runs has their number as its place
    runs = found.where("radix IS NOT NULL").select("block", F.col("place").alias("rows"), "radix", "pairs", "records")
    blocks = runs.select("block").distinct().count()
    counted = count_pairs(runs.select("block", "radix", "pairs"), blocks)
    tasks = -(-blocks // BLOCKS_PER_TASK) or 1
    task = F.pmod(F.xxhash64("block"), F.lit(tasks)).alias("task")
    sent = runs.select("block", "rows", "radix", "records", task).groupBy("radix", "task")
    copies = counted.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)).cast("array<long>"))).groupBy("radix", "task")
    size = Pieces(pieces).model.get_piece_size()
    sums = sent.cogroup(copies).applyInArrow(_contribute(size), "block long, sums binary")
    sums = sums.groupBy("block").applyInArrow(_add_up, "block long, place long, n_best long, count_sum long")
    total = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return aligned.join(sums, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *total, "groups_sha256"
    )
