"""Words, hashes and word runs of many texts at once, as numpy arrays.

Tasks get their texts as Arrow batches.  :func:`blocks` cuts a batch into
pieces of bounded size that hold whole texts, and :class:`Words` finds the
words of a piece without a Python step per word.  A text that is null counts
as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that :func:`blocks` puts together; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

#: Space and the control characters tab, line feed, vertical tab, form feed and return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: ASCII characters that are neither letters nor digits.
NO_TERM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any few of them are even."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, UTF-8 bytes, offsets of the texts) for runs of whole texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class RangeHash:
    """64-bit hashes of any byte ranges of one buffer, from prefix sums of a polynomial."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        powers = np.full(n + 1, _BASE, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:n], out=self.sums[1:])
        powers[1:] = _BASE_INVERSE
        self.inverse = np.multiply.accumulate(powers, out=powers)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


class Words:
    """The words of a block of texts: runs of bytes that are not white space (or other ``separators``).

    ``starts`` and ``ends`` are byte positions, ``text`` the index of each
    word's text within the block, ``first`` the index of each text's first
    word (one more entry than texts), and ``hashes`` 64-bit word hashes.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False, separators: np.ndarray = SPACE):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        inside = ~separators[data]
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        bounds = offsets[offsets < len(data)]
        before[bounds] = False
        after[offsets[offsets > 0] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self.hashes = RangeHash(self.data).of(self.starts, self.ends)

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words that stays within one text."""
        if len(self.hashes) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        last = len(self.hashes) - n + 1
        at = np.flatnonzero(self.text[:last] == self.text[n - 1 :])
        return at, run_hashes(self.hashes, n)[at]

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive entries, which depends on their order."""
    last = len(hashes) - n + 1
    total = hashes[:last].copy()
    for k in range(1, n):
        total *= np.uint64(_BASE)
        total += hashes[k : k + last]
    return mix(total)


def sums_by(index: np.ndarray, n: int, values: np.ndarray | None = None) -> np.ndarray:
    """Whole-number sums (or counts) of ``values`` for each of ``n`` indexes."""
    return np.bincount(index, values, n).astype(np.int64)
