"""Likelihood of texts under a unigram model of subword pieces, over all segmentations.

A text is a sequence of pieces and one end.  Pieces never span white space, so
the sum over all its segmentations is a product over its words, and each
distinct word of the corpus is summed once, by a forward recursion in log space.
The pieces come from an existing vocabulary; their probabilities are fitted to
the corpus's distinct words by expectation maximisation.  A word that training
texts have is also a piece of its own, by its discounted count; what the
discounts leave over is what the other segmentations share.

Texts are gathered in blocks.  A block sends one row per distinct word, with the
documents that have it; the rows meet the word's corpus count and score, and
return to their block to be added up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tables import map_groups
from tessera.llm.words import RangeHash, Words, blocks
from tessera.session import ship_package, stored

#: Bytes of text in a block.
GATHERED_BYTES = 32 << 20

#: Rounds of expectation maximisation, and what every piece counts beyond its expected uses.
ROUNDS = 2
PRIOR = 0.01

#: Taken off the count of every word of the training texts.
DISCOUNT = 0.75

_POSTING = np.dtype([("doc", "<u2"), ("n", "<u4")])

#: The end of a text, among words.
END = ""


class Vocabulary:
    """Pieces that may build words, as bytes; a leading space marks the begin of a word.

    The single-byte pieces stand for characters that have no piece, so that
    every word has a segmentation.  The last entry of ``log_p`` is the end.
    """

    def __init__(self, pieces: list[bytes], log_p: np.ndarray):
        self.log_p = log_p
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        hashes = RangeHash(data).of(np.concatenate([[0], ends[:-1]]), ends)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.longest = max(map(len, pieces))

    def edges(self, words: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
        """(end, start, pieces) for places of equally long words (a matrix of bytes), by their ends.

        Only places between which some word has a piece are listed; -1 marks the words that have none there.
        """
        n, length = words.shape
        ranges = RangeHash(words.ravel())
        row = np.arange(n)[:, None] * length
        found = []
        for size in range(1, min(length, self.longest) + 1):
            starts = row + np.arange(length - size + 1)
            hashes = ranges.of(starts, starts + size)
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            pieces = np.where(self.hashes[at] == hashes, self.order[at], -1)
            found += [(start + size, start, pieces[:, start]) for start in np.flatnonzero((pieces >= 0).any(0)).tolist()]
        return sorted(found, key=lambda edge: edge[:2])

    def sums(self, words: np.ndarray, uses: np.ndarray | None = None, counts: np.ndarray | None = None) -> np.ndarray:
        """Log probability of equally long words over all their segmentations.

        With ``counts``, the pieces' expected uses in so many of each word are added to ``uses``.
        """
        n, length = words.shape
        log_p = np.append(self.log_p, -np.inf)
        edges = self.edges(words)
        forward = np.full((length + 1, n), -np.inf)
        forward[0] = 0
        for end, start, pieces in edges:
            forward[end] = np.logaddexp(forward[end], forward[start] + log_p[pieces])
        if counts is not None:
            backward = np.full((length + 1, n), -np.inf)
            backward[length] = 0
            for end, start, pieces in reversed(edges):
                onward = log_p[pieces] + backward[end]
                some = pieces >= 0
                np.add.at(uses, pieces[some], (np.exp(forward[start] + onward - forward[length]) * counts)[some])
                backward[start] = np.logaddexp(backward[start], onward)
        return forward[length]

    def score(self, words: list[bytes], uses: np.ndarray | None = None, counts: np.ndarray | None = None) -> np.ndarray:
        """Natural log probability of each word; an empty word is the end of a text."""
        result = np.full(len(words), self.log_p[-1])
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for size in np.unique(sizes[sizes > 0]).tolist():
            mine = np.flatnonzero(sizes == size)
            step = max(1, 1_000_000 // (size * min(size, self.longest)))
            for first in range(0, len(mine), step):
                some = mine[first : first + step]
                data = b"".join([b" " + words[i] for i in some.tolist()])
                matrix = np.frombuffer(data, np.uint8).reshape(len(some), size + 1)
                result[some] = self.sums(matrix, uses, None if counts is None else counts[some])
        if counts is not None:
            uses[-1] += counts[sizes == 0].sum()
        return result


def read_vocabulary(path: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces and starting log probabilities from a sentencepiece model file.

    The file's scores order the pieces; their probabilities start out by Zipf's law on that order.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    normal, single = [], [bytes([b]) for b in range(256)]
    for i in range(model.get_piece_size()):
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            normal.append((-model.get_score(i), model.id_to_piece(i).replace("▁", " ").encode()))
    pieces = dict.fromkeys([p for _, p in sorted(normal)] + single)
    p = 1 / (10 + np.arange(len(pieces) + 1))
    return list(pieces), np.log(p / p.sum())


def word_postings(docs: DataFrame) -> DataFrame:
    """Rows per block and distinct word for docs with the columns id, text and held_out.

    ``n_training`` counts the word outside held-out texts, ``postings`` holds
    the documents with it.  The row of the text ends also lists the documents.
    """
    doc = T.StructType([docs.schema["id"], docs.schema["held_out"]])
    schema = T.StructType(
        [
            T.StructField("block", T.LongType()),
            T.StructField("word", T.StringType()),
            T.StructField("n_training", T.LongType()),
            T.StructField("postings", T.BinaryType()),
            T.StructField("docs", T.ArrayType(doc)),
        ]
    )

    def block_rows(batch: pa.RecordBatch, number: int) -> pa.RecordBatch:
        held_out = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
        known: dict[int, bytes] = {}
        hashes, texts = [], []
        for first, data, offsets in blocks(batch.column(1)):
            words = Words(data, offsets, lower=True)
            hashes.append(words.hashes)
            texts.append(words.text + first)
            distinct, where = np.unique(words.hashes, return_index=True)
            raw = words.data.tobytes()
            for h, a, b in zip(distinct.tolist(), words.starts[where].tolist(), words.ends[where].tolist()):
                if h not in known:
                    known[h] = raw[a:b]
        distinct, which = np.unique(np.concatenate(hashes), return_inverse=True)
        pairs, n = np.unique(which << 16 | np.concatenate(texts), return_counts=True)
        word, doc_index = pairs >> 16, pairs & 0xFFFF
        # One more word, the end, in every text.
        n_docs = batch.num_rows
        word = np.concatenate([word, np.full(n_docs, len(distinct))])
        doc_index = np.concatenate([doc_index, np.arange(n_docs)])
        n = np.concatenate([n, np.ones(n_docs, np.int64)])
        postings = np.empty(len(word), _POSTING)
        postings["doc"], postings["n"] = doc_index, n
        ends = np.searchsorted(word, np.arange(len(distinct) + 2)) * _POSTING.itemsize
        rows = len(distinct) + 1
        listed = pa.StructArray.from_arrays([batch.column(0), pa.array(held_out)], doc.names)
        list_ends = np.zeros(rows + 1, np.int32)
        list_ends[-1] = n_docs
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(rows, number)),
                pa.array([known[h] for h in distinct.tolist()] + [END.encode()], pa.binary()).cast(pa.string()),
                pa.array(np.bincount(word, n * ~held_out[doc_index], rows).astype(np.int64)),
                pa.Array.from_buffers(
                    pa.binary(), rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(postings)]
                ),
                pa.ListArray.from_arrays(pa.array(list_ends), listed),
            ],
            schema.names,
        )

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, _, offsets in blocks(batch.column(1), GATHERED_BYTES):
                for start in range(0, len(offsets) - 1, 1 << 16):
                    yield block_rows(batch.slice(first + start, min(len(offsets) - 1 - start, 1 << 16)), number)
                    number += 1

    ship_package(docs.sparkSession)
    return docs.select("id", "text", "held_out").mapInArrow(run, schema)


def fit_vocabulary(words: DataFrame, pieces: list[bytes], log_p: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Fit the pieces' log probabilities to the words with a training count, each taken once."""
    schema = "piece int, uses double"
    for _ in range(rounds):

        def run(batches, log_p=log_p):
            vocabulary, uses = Vocabulary(pieces, log_p), np.zeros(len(log_p))
            for batch in batches:
                vocabulary.score([w.encode() for w in batch.column(0).to_pylist()], uses, np.ones(batch.num_rows))
            used = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(uses[used])], ["piece", "uses"])

        found = (
            words.where("n_training > 0").select("word").mapInArrow(run, schema)
            .groupBy("piece").agg(F.sum("uses").alias("uses")).collect()  # one row per piece at most
        )
        uses = np.full(len(log_p), PRIOR)
        for piece, n in found:
            uses[piece] += n
        log_p = np.log(uses / uses.sum())
    return log_p


def score_texts(docs: DataFrame, held_out: str, vocabulary: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by the corpus outside the rows for which the SQL condition ``held_out`` is true.

    Returns the id, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (those that occur in training texts), ``train_tokens``, ``base_score``
    (log10 probability by word counts with one added) and ``score`` (log10
    probability over all segmentations into pieces).  ASCII capitals count as
    small letters.  A null text is empty and has only the end; a null
    condition is false.  Repeated rows count and return once each.
    """
    condition = F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out")
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), condition)
    postings = stored(word_postings(texts), "postings")
    words = stored(postings.groupBy("word").agg(F.sum("n_training").alias("n_training")), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n_training"), F.lit(0)), F.count_if(F.col("n_training") > 0)).first()
    pieces, start = read_vocabulary(vocabulary)
    log_p = fit_vocabulary(words, pieces, start)
    left_over = DISCOUNT * distinct / total if total else 1.0

    def add_scores(batches):
        fitted = Vocabulary(pieces, log_p)
        for batch in batches:
            in_pieces = fitted.score([w.encode() for w in batch.column(0).to_pylist()]) + np.log(left_over)
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(batch.column(1).to_numpy() - DISCOUNT, 0) / max(total, 1))
            scores = pa.array(np.logaddexp(whole, in_pieces) / np.log(10))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], ["word", "n_training", "score"])

    scored = words.mapInArrow(add_scores, "word string, n_training long, score double")
    rows = postings.select("block", "word", "postings", "docs").join(scored, "word").drop("word")
    schema = T.StructType(
        [
            T.StructField(id, docs.schema[id].dataType),
            T.StructField("held_out", T.BooleanType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("n_known", T.LongType()),
            T.StructField("train_tokens", T.LongType()),
            T.StructField("base_score", T.DoubleType()),
            T.StructField("score", T.DoubleType()),
        ]
    )

    def add_up(table: pa.Table) -> list[pa.RecordBatch]:
        listed = pa.concat_arrays(table["docs"].chunks).flatten()
        n_docs = len(listed)
        sums = np.zeros((4, n_docs))
        for batch in table.to_batches():
            held = batch.column(batch.schema.get_field_index("postings"))
            sizes = np.diff(np.frombuffer(held.buffers()[1], np.int32)[held.offset : held.offset + len(held) + 1])
            found = np.frombuffer(b"".join(held.to_pylist()), _POSTING)
            counts = batch.column(batch.schema.get_field_index("n_training")).to_numpy()
            score = batch.column(batch.schema.get_field_index("score")).to_numpy()
            base = np.log10((counts + 1) / (total + distinct + 1))
            for k, value in enumerate((np.ones(len(counts)), counts > 0, base, score)):
                weight = np.repeat(value, sizes // _POSTING.itemsize) * found["n"]
                sums[k] += np.bincount(found["doc"], weight, n_docs)
        whole = [pa.array(x.astype(np.int64)) for x in sums[:2]]
        trained = pa.array(np.full(n_docs, total, np.int64))
        columns = [*listed.flatten(), *whole, trained, *map(pa.array, sums[2:])]
        return [pa.RecordBatch.from_arrays(columns, schema.names)]

    return map_groups(rows, "block", add_up, schema)
