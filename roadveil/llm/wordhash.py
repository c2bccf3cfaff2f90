"""Words of a text as 64-bit hashes, computed over whole arrays.

A word is a maximal run of bytes other than the ASCII blanks 0x20 and 0x09 to
0x0D.  A run of items is hashed as a polynomial modulo 2**64, taken from prefix
sums, so every window of a text costs a few array operations whatever its
length.
"""

from __future__ import annotations

import re

import numpy as np

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
GAP = re.compile(rb"[\x20\x09-\x0D]")
#: Texts are hashed in pieces of about this many bytes, cut between words.
PIECE = 1 << 20


class Rolling:
    """Hashes of all runs of an array by prefix sums of ``item * base**position``."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.up) < n:
            n = 1 << (n - 1).bit_length()
            self.up, self.down = (
                np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(n - 1, b, np.uint64))])
                for b in (self.base, self.inverse)
            )

    def prefix(self, items: np.ndarray) -> np.ndarray:
        self._grow(len(items) + 1)
        sums = np.zeros(len(items) + 1, dtype=np.uint64)
        np.cumsum(items * self.up[: len(items)], out=sums[1:])
        return sums

    def runs(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTES, WORDS, CHECK = Rolling(0x9E3779B97F4A7C15), Rolling(0xD1342543DE82EF95), Rolling(0xAF251AF3B0F025B5)


def word_hashes(data: bytes) -> np.ndarray:
    """One hash for each word of ``data``, in order."""
    parts, at = [], 0
    while at < len(data):
        cut = GAP.search(data, at + PIECE) if len(data) - at > PIECE else None
        end = cut.start() if cut else len(data)
        piece = np.frombuffer(data, np.uint8, end - at, at)
        edge = np.flatnonzero(np.diff(~BLANK[piece], prepend=False, append=False))
        parts.append(BYTES.runs(BYTES.prefix(piece + np.uint64(1)), edge[::2], edge[1::2]))
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def windows(words: np.ndarray, size: int, by: Rolling = WORDS) -> np.ndarray:
    """The hash of each window of ``size`` consecutive words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    starts = np.arange(len(words) - size + 1)
    return by.runs(by.prefix(words), starts, starts + size)


def covered(starts: np.ndarray, size: np.ndarray | int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``size`` words from one of ``starts``."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:-1]) > 0
