"""An FM-index over a sequence of words: find all occurrences of many phrases at once.

Words are numbers from 1; 0 ends every text.  The index sorts all suffixes, keeps
the word before each of them in a wavelet matrix, and answers how often a word
occurs before a row (its rank).  A phrase is searched from its last word to its
first, each step narrowing a range of rows; rows lead to places in the sequence by
walking back to the next sampled one.  All steps work on arrays, one entry for
each phrase or occurrence.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


class Bits:
    """A bit array with constant-time rank."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.blocks = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.blocks.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64)])

    def rank(self, place: np.ndarray) -> np.ndarray:
        """How many bits before ``place`` are set."""
        block = place >> 6
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & below)

    def get(self, place: np.ndarray) -> np.ndarray:
        return (self.blocks[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1


class Wavelet:
    """Rank and access for a sequence of numbers below ``2 ** bits``, one bit array for each bit."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels: list[tuple[int, Bits, int]] = []
        for shift in range(bits - 1, -1, -1):
            ones = (values >> shift) & 1 == 1
            self.levels.append((shift, Bits(ones), len(values) - int(np.count_nonzero(ones))))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How many entries before ``place`` equal ``value``."""
        start = np.zeros_like(place)
        for shift, bits, zeros in self.levels:
            ones = (value >> shift) & 1 == 1
            a, b = bits.rank(start), bits.rank(place)
            start, place = np.where(ones, zeros + a, start - a), np.where(ones, zeros + b, place - b)
        return place - start

    def get(self, place: np.ndarray) -> np.ndarray:
        value = np.zeros_like(place)
        for _, bits, zeros in self.levels:
            one, before = bits.get(place), bits.rank(place)
            value = value * 2 + one
            place = np.where(one, zeros + before, place - before)
        return value


def sort_suffixes(words: np.ndarray) -> np.ndarray:
    """The places of ``words`` in the order of the texts that start there.

    A text ends at its 0; equal texts keep the order of their places.  Three words
    settle most of the order; the places still tied are sorted again by twice as
    many words, until none is.
    """
    n, width = len(words), int(words.max(initial=0)).bit_length()
    later = np.concatenate([words, np.zeros(2, words.dtype)]).astype(np.int64)
    first, second, third = later[:n], later[1 : n + 1], later[2:]
    second = np.where(first == 0, 0, second)
    third = np.where(second == 0, 0, third)
    key = (first << 2 * width) | (second << width) | third
    order = np.argsort(key, kind="stable")
    key = key[order]
    # a key with a 0 holds the whole rest of its text, so the place decides
    whole = third[order] == 0
    new = np.ones(n, bool)
    new[1:] = (key[1:] != key[:-1]) | whole[1:]
    starts = np.flatnonzero(new)
    ranks = np.empty(n + 1, np.int64)
    ranks[order] = np.repeat(starts, np.diff(np.append(starts, n)))
    ranks[n] = -1
    open_ = np.flatnonzero(~new | ~np.append(new[1:], True))
    depth = 3
    while len(open_):
        places = order[open_]
        key = ranks[places] * (n + 1) + ranks[np.minimum(places + depth, n)] + 1
        by = np.argsort(key, kind="stable")
        places, key = places[by], key[by]
        order[open_] = places
        new = np.ones(len(open_), bool)
        new[1:] = key[1:] != key[:-1]
        starts = np.flatnonzero(new)
        ranks[places] = np.repeat(open_[starts], np.diff(np.append(starts, len(open_))))
        open_ = open_[~new | ~np.append(new[1:], True)]
        depth *= 2
    return order


class FmIndex:
    """The index of ``words``, in which every text ends with 0."""

    def __init__(self, words: np.ndarray):
        order = sort_suffixes(words)
        before = np.where(order > 0, words[order - 1], 0)
        self.rows = len(words)
        bits = max(1, int(words.max(initial=0)).bit_length())
        self.first = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=2**bits))]).astype(np.int64)
        self.wavelet = Wavelet(before, bits)
        # rows at a text's start are sampled too, so no walk crosses from one text to another
        sampled = (order % SAMPLE == 0) | (before == 0)
        self.sampled, self.places = Bits(sampled), order[sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of rows of each phrase: row k of ``phrases`` holds ``lengths[k]`` words above 0."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.rows, np.int64)
        for back in range(int(lengths.max(initial=0))):
            live = np.flatnonzero((lengths > back) & (low < high))
            word = phrases[live, lengths[live] - 1 - back]
            low[live] = self.first[word] + self.wavelet.rank(word, low[live])
            high[live] = self.first[word] + self.wavelet.rank(word, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The place in the sequence of each row."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        live = np.flatnonzero(~self.sampled.get(rows))
        while len(live):
            word = self.wavelet.get(rows[live])
            rows[live] = self.first[word] + self.wavelet.rank(word, rows[live])
            steps[live] += 1
            live = live[~self.sampled.get(rows[live])]
        return self.places[self.sampled.rank(rows)] + steps
