"""Words of whole Arrow batches, as numbers, without a Python object for each word."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_LOWER = bytes(range(256)).lower()
#: Words are what stands between ASCII white space; A-Z become a-z.
SPACED = _LOWER
#: Words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z become a-z.
ALPHANUMERIC = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in _LOWER)
#: Words are what stands between ASCII white space, as they are.
VERBATIM = bytes(range(256))


class Words(NamedTuple):
    """``codes[ends[k]:ends[k + 1]]`` are the words of text ``k``, as places in ``vocabulary``."""

    codes: np.ndarray
    ends: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array | pa.ChunkedArray, table: bytes) -> Words:
    """The words of every text, null counting as empty, after mapping its UTF-8 bytes through ``table``."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, places, data = texts.buffers()
    places = np.frombuffer(places, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = memoryview(data)[places[0] : places[-1]] if data else b""
    mapped = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer((places - places[0]).tobytes()), pa.py_buffer(bytes(data).translate(table))
    )
    lists = pc.ascii_split_whitespace(mapped)
    ends = np.asarray(lists.offsets).astype(np.int64)
    flat = lists.values[ends[0] : ends[-1]]
    real = np.asarray(pc.greater(pc.binary_length(flat), 0))
    ends = np.concatenate([[0], np.cumsum(real)])[ends - ends[0]]
    coded = flat.filter(pa.array(real)).dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    return Words(np.asarray(coded.indices).astype(np.int64), ends, coded.dictionary)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(vocabulary))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def give_back() -> None:
    """Return freed memory to the system; Arrow and the C library keep much of it for this process otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.pythonapi, "malloc_trim", None)
    if trim:
        trim(0)


def chunks(batches: Iterator[pa.RecordBatch], text: str, limit: int = 16 << 20) -> Iterator[pa.Table]:
    """The rows of ``batches``, in order, in tables of about ``limit`` bytes of text and 10,000 rows.

    That bounds a task's memory, since what work on earlier tables has freed is given
    back before the next one.  A text larger than that stands alone.
    """
    waiting, held, rows = [], 0, 0
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[text]), 0)).astype(np.int64)
        first = 0
        for k, size in enumerate(sizes):
            if held and held + size > limit or rows == 10_000:
                give_back()
                yield pa.Table.from_batches([*waiting, batch.slice(first, k - first)])
                waiting, held, rows, first = [], 0, 0, k
            held += size
            rows += 1
        waiting.append(batch.slice(first))
    if waiting:
        give_back()
        yield pa.Table.from_batches(waiting)
    # workers live on, so they keep nothing of this task's texts
    waiting.clear()
    give_back()
