"""Simple-8b coding of unsigned integers, for many blocks at once.

A 64-bit word holds a selector in its four highest bits and as many values as
fit into the other 60, all with the selector's width.  A value of more than 60
bits is an escape: a word with selector 0, then the value in a word of its own.
Every ``BLOCK`` values start a new word, and the places of these words are kept,
so that any block can be read alone and all blocks can be read together.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256

#: Values per word and their width in bits, by selector; 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_LONGEST = int(COUNTS.max())


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs, at least one."""
    need = np.ones(values.shape, np.uint8)
    for width in WIDTHS[1:]:
        need[values >> np.uint64(width) > 0] = width + 1
    return need


def _selectors(need: np.ndarray) -> np.ndarray:
    """The selector that packs most values from each position on."""
    best = np.where(need > 60, 0, len(COUNTS) - 1).astype(np.uint8)
    size = need.shape[1] - _LONGEST
    most, span = need, 1  # the largest need among ``span`` values from each position
    for selector in range(len(COUNTS) - 2, 0, -1):
        count, width = int(COUNTS[selector]), int(WIDTHS[selector])
        while span * 2 <= count:
            most = np.maximum(most[:, : most.shape[1] - span], most[:, span:])
            span *= 2
        fits = np.maximum(most[:, :size], most[:, count - span : count - span + size]) <= width
        best[:, :size][fits] = selector
    return best[:, :size]


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code ``values``; returns the 64-bit words and the first word of every block."""
    n_blocks = -(-len(values) // BLOCK)
    padded = np.zeros((n_blocks, BLOCK + _LONGEST), np.uint64)
    flat = np.zeros(n_blocks * BLOCK, np.uint64)
    flat[: len(values)] = values
    padded[:, :BLOCK] = flat.reshape(n_blocks, BLOCK)
    selectors = _selectors(_bits(padded))

    # Step through all blocks side by side, from one word's first value to the next word's.
    begins = np.zeros((n_blocks, BLOCK), bool)
    sizes = np.minimum(BLOCK, len(values) - BLOCK * np.arange(n_blocks))
    lane, at = np.arange(n_blocks), np.zeros(n_blocks, np.int64)
    while len(lane):
        begins[lane, at] = True
        at = at + COUNTS[selectors[lane, at]]
        going = at < sizes[lane]
        lane, at = lane[going], at[going]

    lane, at = np.nonzero(begins)
    selector = selectors[lane, at]
    escape = selector == 0
    place = np.cumsum(1 + escape) - 1 - escape
    words = np.zeros(len(lane) + int(escape.sum()), np.uint64)
    where = lane * padded.shape[1] + at
    source = padded.ravel()
    words[place[escape] + 1] = source[where[escape]]
    for s in range(1, len(COUNTS)):
        mine = np.flatnonzero(selector == s)
        word = np.full(len(mine), s << 60, np.uint64)
        for k in range(int(COUNTS[s])):
            word |= source[where[mine] + k] << np.uint64(k * int(WIDTHS[s]))
        words[place[mine]] = word
    return words, place[np.searchsorted(lane, np.arange(n_blocks))]


def unpack(words: np.ndarray, first_words: np.ndarray, n: int) -> np.ndarray:
    """Decode ``n`` values from words whose blocks begin at ``first_words``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(selector == 0):
        if not raw[at]:
            raw[at + 1] = True
    codes = np.flatnonzero(~raw)
    selector = selector[codes]
    if (selector >= len(COUNTS)).any():
        raise ValueError("unknown selector: these aren't words of this format")
    block = np.searchsorted(first_words, codes, "right") - 1
    counts = COUNTS[selector]
    ends = np.cumsum(counts)
    block_start = (ends - counts)[np.searchsorted(codes, first_words)]
    target = block * BLOCK + (ends - counts) - block_start[block]
    values = np.zeros(len(first_words) * BLOCK + _LONGEST, np.uint64)
    last = np.minimum((block + 1) * BLOCK, n)
    for s in range(len(COUNTS)):
        mine = np.flatnonzero(selector == s)
        if s == 0:
            values[target[mine]] = words[codes[mine] + 1]
            continue
        width = int(WIDTHS[s])
        for k in range(int(COUNTS[s])):
            inside = mine[target[mine] + k < last[mine]]
            values[target[inside] + k] = (words[codes[inside]] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    return values[:n]
