"""Elias-Fano coding of sorted integers, read where it lies on disk.

Of each value the low bits are packed side by side, and the high bits are
counted in unary, so n values up to u take about 2 + log2(u / n) bits each.
Files are memory-mapped: a search reads only the pages that it touches.
"""

from __future__ import annotations

import os
from itertools import count

import numpy as np

#: Bits whose ones and zeros are counted together, one machine word.
_BLOCK = 64
#: The lowest and the highest bit of every byte of a word.
_LOWEST, _HIGHEST = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
#: Values handled together, few enough to stay in a processor's cache.
_AT_ONCE = 1 << 15
#: Steps of a search that guess a value's place, before every other one halves what is left.
_GUESSES = 4
#: Position of the (i+1)-th one bit of each byte, lowest bit first.
_ONE_AT = np.zeros((256, 8), np.uint8)
for _byte in range(256):
    _ones = [i for i in range(8) if _byte >> i & 1]
    _ONE_AT[_byte, : len(_ones)] = _ones


def pack(path: str, values: np.ndarray, bits: int) -> None:
    """Store the lowest ``bits`` (at most 56) of each unsigned 64-bit value side by side."""
    parts = [
        np.packbits(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :bits], bitorder="little")
        for part in (values[i : i + _AT_ONCE] for i in range(0, len(values), _AT_ONCE))
    ]
    size = sum(map(len, parts))
    np.save(path, np.concatenate([*parts, np.zeros(16 - size % 8, np.uint8)]))  # whole words, and one to read on into


class Packed:
    """Values that ``pack`` stored, all below ``limit``."""

    def __init__(self, path: str, bits: int, limit: int | None = None):
        self.bits, self.mask, self.limit = bits, np.int64((1 << bits) - 1), int(limit or 1 << bits)
        self.words = np.asarray(np.load(path, mmap_mode="r")).view("<u8")

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.bits
        word, shift = bit >> 6, (bit & 63).view(np.uint64)
        both = self.words[word] >> shift | self.words[word + 1] << (np.uint64(64) - shift)  # a shift by 64 leaves nothing
        return both.view(np.int64) & self.mask

    def search(self, first: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Where each ``wanted`` value lies between ``first`` and ``end``, which hold ascending values, or -1.

        Stored values are spread evenly, so the first steps look where a value should lie; later on, every other one halves what is left.
        """
        parts = (slice(i, i + _AT_ONCE) for i in range(0, len(wanted), _AT_ONCE))
        return np.concatenate([np.empty(0, np.int64), *(self._search(first[p], end[p], wanted[p]) for p in parts)])

    def _search(self, low: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        found = np.full(len(wanted), -1, np.int64)
        number = np.flatnonzero(low < end)
        low, end, wanted = low[number], end[number], wanted[number]
        below, above = np.zeros(len(low)), np.full(len(low), float(self.limit))
        for step in count():
            if not len(number):
                return found
            size = end - low
            if step < _GUESSES or step % 2:
                middle = low + np.minimum(((wanted - below) / (above - below) * size).astype(np.int64), size - 1)
            else:
                middle = low + (size >> 1)
            met = self[middle]
            less, same = met < wanted, met == wanted
            found[number[same]] = middle[same]
            low, below = np.where(less, middle + 1, low), np.where(less, met, below)
            end, above = np.where(less, end, middle), np.where(less, above, met)
            left = np.flatnonzero((low < end) & ~same)
            number, low, end, wanted, below, above = (a[left] for a in (number, low, end, wanted, below, above))


def write(folder: str, values: np.ndarray) -> None:
    """Store ascending unsigned 64-bit ``values`` in a new ``folder``; equal values may follow each other."""
    os.makedirs(folder)
    base = values[0] if len(values) else np.uint64(0)
    values = values - base
    span = int(values[-1]) // len(values) if len(values) else 0
    low_bits = min(max(span.bit_length() - 1, 0), 56)
    high = (values >> np.uint64(low_bits)).astype(np.int64)
    bits = np.zeros(-(-(len(values) + (int(high[-1]) if len(values) else 0) + 2) // _BLOCK) * _BLOCK, np.uint8)
    bits[high + np.arange(len(values))] = 1
    ones = np.concatenate([[0], np.cumsum(bits.reshape(-1, _BLOCK).sum(1, dtype=np.int64))])
    np.save(f"{folder}/head.npy", np.array([base, low_bits, len(values)], np.uint64))
    np.save(f"{folder}/high.npy", np.packbits(bits, bitorder="little"))
    np.save(f"{folder}/before.npy", np.stack([np.arange(len(ones)) * _BLOCK - ones, ones]))  # zeros and ones before each block
    pack(f"{folder}/low.npy", values, low_bits)


class EliasFano:
    """Values that ``write`` stored."""

    def __init__(self, folder: str):
        head = np.load(f"{folder}/head.npy")
        self.base, self.low_bits, self.size = head[0], head[1], int(head[2])
        self.high = np.asarray(np.load(f"{folder}/high.npy", mmap_mode="r")).view("<u8")
        self.before = np.asarray(np.load(f"{folder}/before.npy", mmap_mode="r"))
        self.low = Packed(f"{folder}/low.npy", int(self.low_bits))

    def _select(self, bit: int, rank: np.ndarray) -> np.ndarray:
        """Position among the high bits of the (rank+1)-th that equals ``bit``."""
        block = np.searchsorted(self.before[bit], rank, "right") - 1
        rest = (rank - self.before[bit][block]).astype(np.uint64)
        word = self.high[block] if bit else ~self.high[block]
        upto = np.bitwise_count(word.view(np.uint8)).view("<u8") * _LOWEST  # in each byte, the ones up to its end
        at = np.bitwise_count((rest * _LOWEST | _HIGHEST) - upto & _HIGHEST).astype(np.uint64) << np.uint64(3)
        rest -= upto << np.uint64(8) >> at & np.uint64(255)
        byte = word >> at & np.uint64(255)
        return block * _BLOCK + at.astype(np.int64) + _ONE_AT[byte.astype(np.int64), rest.astype(np.int64)]

    def at(self, places: np.ndarray) -> np.ndarray:
        """The values at these places."""
        return np.concatenate([np.empty(0, np.uint64), *(self._at(places[i : i + _AT_ONCE]) for i in range(0, len(places), _AT_ONCE))])

    def _at(self, places: np.ndarray) -> np.ndarray:
        high = (self._select(1, places) - places).astype(np.uint64)
        return (high << self.low_bits | self.low[places].view(np.uint64)) + self.base

    def find(self, values: np.ndarray) -> np.ndarray:
        """A place of each of the unsigned 64-bit ``values``, or -1."""
        return np.concatenate([np.empty(0, np.int64), *(self._find(values[i : i + _AT_ONCE]) for i in range(0, len(values), _AT_ONCE))])

    def _find(self, values: np.ndarray) -> np.ndarray:
        found = np.full(len(values), -1, np.int64)
        relative = values - self.base
        high = relative >> self.low_bits
        open_ = np.flatnonzero((values >= self.base) & (high < np.uint64(self.before[0, -1]))) if self.size else found[:0]
        high = high[open_].astype(np.int64)
        first = np.where(high > 0, self._select(0, np.maximum(high - 1, 0)) + 1, 0) - high
        found[open_] = self.low.search(first, self._select(0, high) - high, relative[open_].view(np.int64) & self.low.mask)
        return found
