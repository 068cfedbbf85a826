"""Token ids of whole texts, with each distinct word encoded once.

For tokenizers that drop white space and never join words across it, a text's
ids are those of its words in order.  Word frequencies are long-tailed, so
encoding distinct words is several times faster than encoding texts, and a
worker remembers the words it has seen, the frequent ones for good.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

from tessera.llm.words import Words

#: Words a worker remembers before it forgets those that it has seen least.
KEPT_WORDS = 600_000

VOCABULARY = "word_bpe_49k.json"


def default_tokenizer() -> str:
    """Path of the word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes get
    the letters from U+0100 on, in order.
    """
    itself = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    letters = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in itself)}
    return letters | {0x20: 0x20}


_BYTE_LETTERS = _byte_letters()


def byte_letters(pieces: str) -> str:
    """Pieces as a byte-level vocabulary writes them; the spaces between them stay."""
    return pieces.encode().decode("latin-1").translate(_BYTE_LETTERS)


class WordEncoder:
    """Encodes texts with a tokenizer file whose pieces never span white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self.tokenizer.to_str())
        suffix = parts["model"]["end_of_word_suffix"]
        split = parts["pre_tokenizer"]["pretokenizers"][0]
        if not suffix or split["behavior"] != "Removed" or not split["invert"]:
            raise ValueError(f"{path} isn't a vocabulary of words with white space dropped")
        self.split = regex.compile(split["pattern"]["Regex"] + "| ")
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith(suffix)]] = True
        self.special = [t["content"].encode() for t in parts["added_tokens"]]
        #: Hashes of the known words in order; of each the number of blocks it was in, and its place and length in ``ids``.
        self.hashes = np.zeros(0, np.uint64)
        self.uses = self.starts = self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.pieces: dict[str, bytes] = {}

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """The 32-bit ids of each word, as bytes."""
        if len(self.pieces) > KEPT_WORDS:
            self.pieces.clear()
        done: dict[bytes, bytes] = {}
        special = [w for w in words if b"<" in w and any(s in w for s in self.special)]
        found = self.tokenizer.encode_batch_fast([w.decode() for w in special], add_special_tokens=False)
        done.update((w, np.array(e.ids, np.uint32).tobytes()) for w, e in zip(special, found))
        rest = [w for w in words if w not in done] if special else words
        beyond = [w for w in rest if not w.isascii()]
        # A word with white space beyond ASCII's is split by itself, so that the others' bounds hold.
        spaced = {w for w in beyond if w.decode().split() != [w.decode()]}
        groups = [[w for w in rest if w.isascii()], [w for w in beyond if w not in spaced], *([w] for w in spaced)]
        for some in groups:
            split = self._split([w.decode() for w in some])
            self._learn_pieces(sorted({p for found in split for p in found}.difference(self.pieces)))
            done.update((w, b"".join(map(self.pieces.__getitem__, found))) for w, found in zip(some, split))
        return [done[w] for w in words]

    def _split(self, words: list[str]) -> list[list[str]]:
        """The pieces of each word, as the vocabulary's own rules normalise and split it."""
        if not words:
            return []
        text = " ".join(words)
        found = self.split.findall(text.lower() if text.isascii() else self.tokenizer.normalizer.normalize_str(text))
        if len(words) == 1:
            return [[piece for piece in found if piece != " "]]
        spaces = [i for i, piece in enumerate(found) if piece == " "]
        if len(spaces) != len(words) - 1:
            raise ValueError("the vocabulary's rules add or drop white space within words")
        return [found[a + 1 : b] for a, b in zip([-1, *spaces], [*spaces, len(found)])]

    def _learn_pieces(self, pieces: list[str]) -> None:
        for first in range(0, len(pieces), 2000):
            some = pieces[first : first + 2000]
            ids = np.array(self.plain.encode(byte_letters(" ".join(some)), add_special_tokens=False).ids, np.uint32)
            ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            if len(ends) != len(some):
                raise ValueError("the vocabulary lacks an end-of-word piece for some character")
            raw = ids.tobytes()
            self.pieces.update((p, raw[4 * a : 4 * b]) for p, a, b in zip(some, [0, *ends], ends))

    def _forget(self) -> None:
        """Keep the words that were in most blocks."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: KEPT_WORDS // 2])
        sizes = self.sizes[kept]
        starts = np.cumsum(sizes) - sizes
        self.ids = self.ids[np.repeat(self.starts[kept] - starts, sizes) + np.arange(sizes.sum())]
        self.hashes, self.uses, self.starts, self.sizes = self.hashes[kept], self.uses[kept], starts, sizes

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Add words to the memory, given in the order of their hashes."""
        found = self._encode_words(words)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        at = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.uses = np.insert(self.uses, at, 0)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])

    def _look_up(self, words: Words) -> np.ndarray:
        """Where each word of a block is in the memory, after learning those that are new."""
        if len(self.hashes) > KEPT_WORDS:
            self._forget()
        hashes, where, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        self.uses[np.searchsorted(self.hashes, hashes[~new])] += 1
        if new.any():
            raw, at = words.data.tobytes(), where[new]
            self._learn(hashes[new], [raw[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())])
        return np.searchsorted(self.hashes, hashes)[which]

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of ids of each text of a block."""
        words = Words(data, offsets)
        at = self._look_up(words)
        return np.bincount(words.text, self.sizes[at], len(offsets) - 1).astype(np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block's texts one after the other, and the number of ids of each."""
        words = Words(data, offsets)
        at = self._look_up(words)
        sizes = self.sizes[at]
        before = np.cumsum(sizes) - sizes
        order = np.repeat(self.starts[at] - before, sizes) + np.arange(sizes.sum())
        return self.ids[order], np.bincount(words.text, sizes, len(offsets) - 1).astype(np.int64)


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process for a vocabulary file."""
    return WordEncoder(path)
