"""Plain counts about whole texts that quality rules are built from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

from tessera.llm.words import SPACE, RangeHash, Words, blocks, sums_by

SYMBOLS = "#*$%&|<>"

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
]
FIELDS = T.StructType([T.StructField(c, T.LongType(), False) for c in COUNTS])

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), np.uint8))


def _distinct_per_text(text: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (values[1:] != values[:-1])
    return sums_by(text[new], n)


def count(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of :data:`COUNTS` for every text; those of a null text are zero.

    Words are runs of characters other than ASCII white space.  A duplicate
    line has a word and equals an earlier line of its text.  Repeated words
    are those in any five-word window that occurs more than once in the text.
    """
    parts: dict[str, list[np.ndarray]] = {c: [np.zeros(0, np.int64)] for c in COUNTS}
    for _, data, offsets in blocks(texts):
        n = len(offsets) - 1
        words = Words(data, offsets)

        def per_text(marks: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(marks)])
            return total[offsets[1:]] - total[offsets[:-1]]

        newlines = np.flatnonzero(data == 10)
        line_starts = np.union1d(offsets[:-1], newlines + 1)
        line_starts = line_starts[line_starts < len(data)]
        line_ends = np.minimum(
            np.append(newlines, len(data))[np.searchsorted(newlines, line_starts)],
            offsets[np.searchsorted(offsets, line_starts, "right")],
        )
        filled = np.searchsorted(words.starts, line_starts) < np.searchsorted(words.starts, line_ends)
        line_starts, line_ends = line_starts[filled], line_ends[filled]
        line_text = np.searchsorted(offsets, line_starts, "right") - 1
        n_lines = sums_by(line_text, n)

        at, windows = words.runs(5)
        repeated = np.zeros(len(words.starts) + 1, np.int64)
        if len(at):
            order = np.lexsort((windows, words.text[at]))
            same = (windows[order][1:] == windows[order][:-1]) & (words.text[at][order][1:] == words.text[at][order][:-1])
            twice = np.zeros(len(at), bool)
            twice[order[1:][same]] = True
            twice[order[:-1][same]] = True
            np.add.at(repeated, at[twice], 1)
            np.add.at(repeated, at[twice] + 5, -1)
        covered = np.cumsum(repeated)[:-1] > 0

        for name, values in {
            "n_words": words.counts(),
            "word_chars": per_text(~SPACE[data] & ((data & 0xC0) != 0x80)),
            "n_symbols": per_text(_IS_SYMBOL[data]),
            "n_dup_lines": n_lines - _distinct_per_text(line_text, RangeHash(data).of(line_starts, line_ends), n),
            "n_repeat_words": sums_by(words.text[covered], n),
            "n_lines": n_lines,
            "n_distinct_words": _distinct_per_text(words.text, words.hashes, n),
            "n_capitals": per_text((data >= 65) & (data <= 90)),
            "n_digits": per_text((data >= 48) & (data <= 57)),
        }.items():
            parts[name].append(values)
    return {name: np.concatenate(values).astype(np.int64) for name, values in parts.items()}
