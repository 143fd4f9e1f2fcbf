"""Scoring documents with a trigram model learned from the corpus.

Every word, pair and triple of words that the corpus holds counts, however rare it
is and however large the corpus.  So the model is as large as the corpus and lies
in shards, each a compact trie.  Documents are worked on in chunks.  A chunk sends
each of its distinct n-grams once, with how often its documents to learn from hold
it, and gets back how often the whole corpus does.

An n-gram's shard follows from all of its words.  Neither a frequent word nor a
frequent pair fills a shard: its successors are spread over all of them, and no
chunk names an n-gram twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.ngram_trie import NgramTrie, build_trie
from ledgerline.llm.words import SPACED, chunks, hash_words, mix, split_words

CHUNK_BYTES = 4 << 20
#: Text whose n-grams one shard holds; answering takes about 45 times that in memory.
SHARD_BYTES = 8 << 20
#: A task holds so many words of its chunks before it sends the distinct ones.
WORDS_TOGETHER = 1 << 21
#: What each distinct word's count is raised by, and one unseen word's.
ADDED = 0.1
#: How many occurrences the shorter context counts for after one word, and after two.
AFTER_ONE, AFTER_TWO = 200.0, 50.0
#: Stand for the place before a text and the end after it.
START, END = np.uint64(1), np.uint64(2)
#: A code's first bits tell its shard, the next one a word from an n-gram, the next ones an n-gram's context.
SHARD_BITS, CONTEXT_BITS, LAST_BITS = 22, 10, 22
#: Last bits that only words use: n-grams are many, and a byte less of each is a seventh of what is sent.
WORD_BITS = 8
#: All bits after the shard's.
REST_BITS = 1 + CONTEXT_BITS + LAST_BITS + WORD_BITS
NO_ID = -(1 << 63)
WORDS = pa.schema([("shard", pa.int64()), ("names", pa.binary()), ("tokens", pa.int64())])
#: What a chunk keeps of its texts until its answers come.
_TEXTS = {"words": np.uint32, "ends": np.int64, "ids": np.int64}
SENT = pa.schema([("shard", pa.int64()), ("chunk", pa.int64()), *((c, pa.binary()) for c in ("grams", "counts", *_TEXTS, "vocabulary"))])

#: A chunk's answers go to the shard of its texts, their home.
ANSWERS = pa.schema([("home", pa.int64()), ("shard", pa.int64()), ("counts", pa.binary())])
SCORES = pa.schema(
    [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
)


def _pack(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones, and so on, each compressed in blocks of their own."""
    coder = zstandard.ZstdCompressor(1).compressobj(size=values.nbytes)
    parts = []
    for plane in values.view(np.uint8).reshape(-1, values.itemsize).T:
        parts += [coder.compress(plane.tobytes()), coder.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)]
    return b"".join([*parts, coder.flush()])


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _word_code(word: np.ndarray) -> np.ndarray:
    rest = word & np.uint64((1 << REST_BITS - 1) - 1)
    return (word >> np.uint64(64 - SHARD_BITS) << np.uint64(REST_BITS) | rest).astype(np.int64)


def _gram_code(context: np.ndarray, gram: np.ndarray) -> np.ndarray:
    code = gram >> np.uint64(64 - SHARD_BITS) << np.uint64(1) | np.uint64(1)
    code = code << np.uint64(CONTEXT_BITS) | context >> np.uint64(64 - CONTEXT_BITS)
    code = code << np.uint64(LAST_BITS) | gram & np.uint64((1 << LAST_BITS) - 1)
    return (code << np.uint64(WORD_BITS)).astype(np.int64)


def _shard(codes: np.ndarray, shards: int) -> np.ndarray:
    return (codes >> REST_BITS) * shards >> SHARD_BITS


class Grams(NamedTuple):
    """The distinct n-grams of some texts, and for each token its text and the places of the n-grams that it ends."""

    codes: np.ndarray
    text: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    triple: np.ndarray


def _grams(words: np.ndarray, ends: np.ndarray, names: np.ndarray) -> Grams:
    """``words[ends[k]:ends[k + 1]]`` are the words of text ``k``, as places in ``names``."""
    texts = np.arange(len(ends) - 1)
    text = np.repeat(texts, np.diff(ends) + 1)
    word = np.full(len(text), len(names))
    word[np.arange(len(words)) + np.repeat(texts, np.diff(ends))] = words
    names = mix(np.append(names, END))
    last, starts = names[word], ends[:-1] + texts
    second, first = np.roll(last, 1), np.roll(last, 2)
    second[starts] = first[starts] = START
    first[starts + 1 - (np.diff(ends) == 0)] = START
    after_one = mix(second + END)
    after_two = mix(first * np.uint64(3) + after_one)
    every = [_word_code(names), _gram_code(after_one, mix(after_one + last)), _gram_code(after_two, mix(after_two + last))]
    codes, places = np.unique(np.concatenate(every), return_inverse=True)
    own, pair, triple = np.split(places, np.cumsum([len(names), len(text)]))
    return Grams(codes, text, own[word], pair, triple)


def _own_words(shards: int):
    """The distinct words of each task's documents to learn from, by shard, and the number of all of them."""

    def rows(names: list[np.ndarray], tokens: int) -> pa.RecordBatch:
        codes = np.unique(np.concatenate(names))
        shard, first = np.unique(_shard(codes, shards), return_index=True)
        packed = [{"shard": s, "names": _pack(np.diff(part, prepend=0)), "tokens": 0} for s, part in zip(shard.tolist(), np.split(codes, first[1:]))]
        return pa.RecordBatch.from_pylist([*packed, {"shard": -1, "names": None, "tokens": tokens}], WORDS)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, tokens = [], 0
        for table in chunks(batches, "text", CHUNK_BYTES):
            words, _, vocabulary = split_words(table.filter(table["learn"])["text"], SPACED)
            names.append(_word_code(mix(hash_words(vocabulary))))
            tokens += len(words)
            if sum(map(len, names)) >= WORDS_TOGETHER:
                yield rows(names, tokens)
                names, tokens = [], 0
        if names:
            yield rows(names, tokens)

    return send


def _count_words(shard: pa.Table) -> pa.Table:
    names = [np.cumsum(_unpack(part, np.int64)) for part in shard["names"].to_pylist() if part is not None]
    return pa.table({"words": [len(np.unique(np.concatenate(names))) if names else 0], "tokens": [pc.sum(shard["tokens"]).as_py()]})


def _send(shards: int):
    """Each chunk's distinct n-grams by shard, and its texts in a shard of their own, below 0."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for chunk, table in enumerate(chunks(batches, "text", CHUNK_BYTES), first):
            words, ends, vocabulary = split_words(table["text"], SPACED)
            ids = pc.fill_null(table["doc_id"], NO_ID).to_numpy()
            texts = {name: _pack(values) for name, values in zip(_TEXTS, (words.astype(np.uint32), ends, ids))}
            # as text, distinct words take half of what their hashes take
            texts["vocabulary"] = zstandard.compress(b" ".join(vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)), 3)
            grams = _grams(words, ends, hash_words(vocabulary))
            learn = table["learn"].to_numpy()[grams.text]
            counts = sum(np.bincount(places[learn], minlength=len(grams.codes)) for places in (grams.word, grams.pair, grams.triple))
            shard, start = np.unique(_shard(grams.codes, shards), return_index=True)
            rows = [{"shard": -1 - chunk, "chunk": chunk} | texts]
            for s, codes, times in zip(shard.tolist(), np.split(grams.codes, start[1:]), np.split(counts, start[1:])):
                rows.append({"shard": s, "chunk": chunk, "grams": _pack(np.diff(codes, prepend=0)), "counts": _pack(times)})
            yield pa.RecordBatch.from_pylist(rows, SENT)

    return send


def _answer(shard: pa.Table) -> pa.Table:
    """How often the corpus holds each n-gram that the chunks ask for; nothing for a chunk's texts."""
    if shard["shard"][0].as_py() < 0:
        return ANSWERS.empty_table()
    codes = np.concatenate([np.cumsum(_unpack(part, np.int64)) for part in shard["grams"].to_pylist()])
    counts = np.concatenate([_unpack(part, np.int64) for part in shard["counts"].to_pylist()])
    codes, counts = codes[counts > 0], counts[counts > 0]
    by = np.argsort(codes, kind="stable")
    codes, counts = codes[by], counts[by]
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    trie = NgramTrie(build_trie(codes[first], np.add.reduceat(counts, first) if len(first) else counts))
    del codes, counts, by
    answers = [_pack(trie.counts(np.cumsum(_unpack(part.as_py(), np.int64)))) for part in shard["grams"]]
    home = pc.subtract(-1, shard["chunk"])
    return pa.table([home, shard["shard"], pa.array(answers, pa.binary())], schema=ANSWERS)


def _score(texts: int, tokens: int, distinct: int):
    """The sums of a chunk's documents, from its texts and the answers of all shards."""
    whole = tokens + ADDED * (distinct + 1)

    def score(answers: pa.Table, sent: pa.Table) -> pa.Table:
        if sent["shard"][0].as_py() >= 0:
            return SCORES.empty_table()
        own = sent.to_pylist()[0]
        words, ends, ids = (_unpack(own[name], kind) for name, kind in _TEXTS.items())
        names = hash_words(pa.array(zstandard.decompress(own["vocabulary"]).split(), pa.binary()))
        grams = _grams(words, ends, names)
        counts = np.concatenate([_unpack(part, np.int64) for part in answers.sort_by("shard")["counts"].to_pylist()])
        word, pair, triple = counts[grams.word], counts[grams.pair], counts[grams.triple]
        # a context occurs as often as the n-gram that ends before the token, and every text starts once
        first = np.diff(grams.text, prepend=-1) > 0
        after_one, after_two = np.where(first, texts, np.roll(word, 1)), np.where(first, texts, np.roll(pair, 1))
        base = (word + ADDED) / whole
        chance = (pair + AFTER_ONE * base) / (after_one + AFTER_ONE)
        chance = (triple + AFTER_TWO * chance) / (after_two + AFTER_TWO)
        sums = [np.bincount(grams.text, values, len(ids)) for values in (np.ones(len(word)), word > 0, np.log10(base), np.log10(chance))]
        sums = [sums[0].astype(np.int64), sums[1].astype(np.int64), *sums[2:]]
        return pa.table([ids, *sums], schema=SCORES).filter(pa.array(ids != NO_ID))

    return score


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """Log probabilities of every document under a model learned from the rows where ``learn`` holds.

    ``docs`` has doc_id and text.  Tokens are the words between ASCII white space,
    A-Z in lower case, and one end for each text; null and empty texts have only the
    end.  Returns doc_id, n_tokens, n_known (tokens seen in learning), train_tokens,
    base_score (log10 by each token's own frequency, 0.1 added to every count) and
    score (log10 by the trigram model).

    The model mixes what followed the last two words with what followed the last one,
    and that with the words' own frequencies.  The shorter context counts like
    AFTER_TWO, or AFTER_ONE, further occurrences.

    Rows that repeat a doc_id are scored together as one document; rows without
    doc_id are left out, but learned from.  An empty table gives no rows.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")
    )
    size, texts = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if("learn")).first()
    shards = min(int(size // SHARD_BYTES) + 1, 1 << SHARD_BITS)

    words = rows.mapInArrow(_own_words(shards), "shard long, names binary, tokens long").groupBy("shard")
    counted = words.applyInArrow(_count_words, "words long, tokens long")
    distinct, tokens = counted.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    distinct, tokens = distinct + (texts > 0), tokens + texts

    columns = "shard long, chunk long, grams binary, counts binary, " + ", ".join(f"{name} binary" for name in [*_TEXTS, "vocabulary"])
    # both uses of what is sent share one shuffle, so texts wait where they are for their answers
    sent = rows.mapInArrow(_send(shards), columns).groupBy("shard")
    answers = sent.applyInArrow(_answer, "home long, shard long, counts binary").groupBy("home")
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    sums = answers.cogroup(sent).applyInArrow(_score(texts, tokens, distinct), schema).groupBy("doc_id")
    return sums.agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"),
        F.sum("score").alias("score"),
    )
