"""A compact n-gram trie: monotone sequences in Elias-Fano code, counts as numbers of a small book.

An n-gram is a 63-bit code whose first bits say where it is filed and whose last
bits tell it from its neighbours.  The upper level has a pointer for each prefix of
the codes to the first n-gram below it; the lower level has the codes.  Neither
ever falls, so both take Elias-Fano code: low bytes as they are, high bits in
unary.  All arrays live in one memory-mapped file.
"""

from __future__ import annotations

import json
import tempfile

import numpy as np

#: How many n-grams stand below a prefix on average, as a power of two.
BELOW = 2


class EliasFano:
    """A sequence of numbers from 0 to 2**63 that never falls."""

    def __init__(self, parts: dict[str, np.ndarray], name: str):
        self.low, self.high, self.ones = (parts[f"{name}.{p}"] for p in ("low", "high", "ones"))
        self.width = int(parts[f"{name}.width"][0])
        self.low = self.low.reshape(-1, max(self.width, 1))

    @staticmethod
    def encode(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
        values = np.ascontiguousarray(values, np.int64)
        width = (int(values.max(initial=0) // max(1, len(values))).bit_length() + 7) // 8
        low = values.view(np.uint8).reshape(-1, 8)[:, : max(width, 1)]
        place = (values >> 8 * width) + np.arange(len(values))
        bits = np.zeros((int(place.max(initial=0)) // 64 + 2) * 64, bool)
        bits[place] = True
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
        parts = {"low": np.ascontiguousarray(low).ravel(), "high": high, "ones": ones, "width": np.array([width])}
        return {f"{name}.{p}": a for p, a in parts.items()}

    def get(self, place: np.ndarray) -> np.ndarray:
        """The values at ``place``: the position of the place-th set bit gives the high part."""
        block = np.searchsorted(self.ones, place, side="right") - 1
        word, left = self.high[block], (place - self.ones[block]).astype(np.uint64)
        at = np.zeros(len(place), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            half = np.bitwise_count((word >> at) & np.uint64((1 << width) - 1)).astype(np.uint64)
            over = left >= half
            left -= half * over
            at += np.uint64(width) * over
        high = block * 64 + at.astype(np.int64) - place
        if not self.width:
            return high
        low = np.zeros((len(place), 8), np.uint8)
        low[:, : self.width] = self.low[place]
        return high << 8 * self.width | low.view(np.int64).ravel()

    def find(self, value: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where ``value`` stands between ``low`` and ``high`` (exclusive), or -1."""
        found = np.full(len(value), -1)
        low, high = low.copy(), high.copy()
        live = np.flatnonzero(low < high)
        while len(live):
            middle = (low[live] + high[live]) >> 1
            here = self.get(middle)
            same, below = here == value[live], here < value[live]
            found[live[same]] = middle[same]
            low[live[below]] = middle[below] + 1
            high[live[~below]] = middle[~below]
            live = live[~same]
            live = live[low[live] < high[live]]
        return found


def build_trie(grams: np.ndarray, counts: np.ndarray) -> bytes:
    """The trie of n-grams, given by their codes in order, each once, and by how often each occurs."""
    start = grams[0] if len(grams) else 0
    grams = grams - start
    reach = int(grams.max(initial=0))
    shift = max(0, reach.bit_length() - max(0, len(grams).bit_length() - BELOW))
    book, number = np.unique(counts, return_inverse=True)
    parts = EliasFano.encode(np.searchsorted(grams >> shift, np.arange((reach >> shift) + 2)), "first")
    parts |= EliasFano.encode(grams, "gram")
    parts |= {"book": book, "number": number.astype(np.uint16 if len(book) < 1 << 16 else np.uint32)}
    parts |= {"shape": np.array([start, reach, shift])}
    places, at = {}, 0
    for name, array in parts.items():
        places[name] = (array.dtype.str, len(array), at)
        at += array.nbytes + -array.nbytes % 8
    head = json.dumps(places).encode()
    head += b" " * (-len(head) % 8)
    body = (a.tobytes() + bytes(-a.nbytes % 8) for a in parts.values())
    return b"".join([len(head).to_bytes(8, "little"), head, *body])


class NgramTrie:
    """Reads a trie's bytes through a memory-mapped temporary file without a name."""

    def __init__(self, data: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(data)
            file.flush()
            memory = np.memmap(file, np.uint8, "r")
        start = 8 + int.from_bytes(data[:8], "little")
        parts = {
            name: memory[start + at : start + at + count * np.dtype(kind).itemsize].view(np.ndarray).view(kind)
            for name, (kind, count, at) in json.loads(data[8:start]).items()
        }
        self.start, self.reach, self.shift = (int(x) for x in parts["shape"])
        self.first, self.gram = EliasFano(parts, "first"), EliasFano(parts, "gram")
        self.book, self.number = parts["book"], parts["number"]

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """How often each n-gram occurs; 0 for those that the trie does not hold."""
        result = np.zeros(len(grams), np.int64)
        inside = np.flatnonzero((grams >= self.start) & (grams - self.start <= self.reach))
        if not len(self.number) or not len(inside):
            return result
        value = grams[inside] - self.start
        prefix = value >> self.shift
        place = self.gram.find(value, self.first.get(prefix), self.first.get(prefix + 1))
        held = place >= 0
        result[inside[held]] = self.book[self.number[place[held]]]
        return result
