"""Words and word windows of many texts at once, hashed with numpy on their UTF-8 bytes.

The separators of both word rules are ASCII, and ASCII bytes never occur inside a longer UTF-8
character, so splitting bytes gives exactly the words that splitting characters gives.  Equal words
always get equal hashes.  Callers that need certainty compare the words themselves after a hash hit.
Sums of powers hash short words well; long repetitive ones can be built to collide, so words above ``LONG``
bytes are hashed with BLAKE2.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20  # bytes hashed in one step; bounds the temporary arrays, not the texts
LONG = 64


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE, _WORD, _OTHER = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xA0761D6478BD642F  # odd, so they have inverses modulo 2^64
_UP, _DOWN = _powers(_BYTE, BLOCK + 1), _powers(pow(_BYTE, -1, 1 << 64), BLOCK + 1)


def _lookup(separators: set[int], lower: bool) -> np.ndarray:
    table = np.arange(1, 257, dtype=np.uint16)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Lower-cased letters and digits, and every character beyond ASCII.
PLAIN = _lookup({b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122)}, lower=True)
#: Everything between white space, unchanged.
SPACED = _lookup({0x20, *range(0x09, 0x0E)}, lower=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; NULL is an empty text."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


@dataclass
class Words:
    """Words of consecutive texts: byte ranges in ``data``, hashes, and where each text and its words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def windows(self, n: int, factor: int = _WORD) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word, and hash, of every run of ``n`` words that lies in one text."""
        if len(self.hashes) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(len(self.hashes) - n + 1, np.uint64)
        for j in range(n):
            total *= np.uint64(factor)
            total += self.hashes[j : j + len(total)]
        text_end = np.repeat(self.first[1:], np.diff(self.first))
        at = np.flatnonzero(np.arange(n, n + len(total)) <= text_end[: len(total)])
        return at, mix(total[at])

    def second_hashes(self, n: int) -> np.ndarray:
        """Another hash of the same runs; with the first it makes 128 bits."""
        return self.windows(n, _OTHER)[1]

    def word(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()


def _block_edges(data: np.ndarray, lo: int, hi: int, table: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut ``lo:hi`` into blocks that end at a separator, so that no word is cut."""
    while hi - lo > BLOCK:
        cut = lo + BLOCK
        gaps = np.flatnonzero(table[data[lo:cut]] == 0)
        if not len(gaps):  # a word longer than a block: take it whole
            rest = np.flatnonzero(table[data[cut:hi]] == 0)
            gaps = rest[:1] + BLOCK if len(rest) else np.array([hi - lo - 1])
        yield lo, lo + int(gaps[-1]) + 1
        lo += int(gaps[-1]) + 1
    if hi > lo:
        yield lo, hi


def split_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Find and hash the words of all texts in ``data``."""
    starts, ends, hashes = [], [], []
    for lo, hi in _block_edges(data, int(offsets[0]), int(offsets[-1]), table):
        codes = table[data[lo:hi]]
        inside = codes != 0
        edge = np.zeros(hi - lo + 1, bool)
        edge[0] = edge[-1] = True
        own = offsets[np.searchsorted(offsets, lo) : np.searchsorted(offsets, hi)] - lo
        edge[own] = True
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:] | edge[1:-1]
        start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        up, down = (_UP, _DOWN) if hi - lo <= BLOCK else (_powers(_BYTE, hi - lo + 1), _powers(pow(_BYTE, -1, 1 << 64), hi - lo + 1))
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(codes * up[: hi - lo], out=sums[1:])
        found = mix((sums[end] - sums[start]) * down[start])
        for i in np.flatnonzero(end - start > LONG):
            word = (codes[start[i] : end[i]] - 1).astype(np.uint8).tobytes()
            found[i] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        hashes.append(found)
        starts.append(start + lo)
        ends.append(end + lo)
    start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(
        data, start, np.concatenate(ends) if ends else start,
        np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.searchsorted(start, offsets), offsets,
    )


def same_bytes(data: np.ndarray, start: np.ndarray, other: np.ndarray, other_start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether ranges of two byte arrays are equal, by eight bytes at a time."""
    left, right = (np.ndarray(len(x) + 1, "<u8", np.append(x, np.zeros(8, np.uint8)), 0, 1) for x in (data, other))
    same, some, done = np.ones(len(length), bool), np.flatnonzero(length), 0
    while len(some):
        rest = length[some] - done
        beyond = 8 * (8 - np.minimum(rest, 8)).astype(np.uint64)
        same[some[(left[start[some] + done] ^ right[other_start[some] + done]) << beyond != 0]] = False
        some, done = some[rest > 8], done + 8
    return same


def word_batches(texts: pa.Array, table: np.ndarray, size: int = 8 * BLOCK) -> Iterator[tuple[int, int, Words]]:
    """Split a text column in runs of rows of about ``size`` bytes: first row, end row, their words."""
    data, offsets = utf8(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, stop, split_words(data, offsets[row : stop + 1], table)
        row = stop
