"""Ranked search for words over a whole corpus, with bit-sliced Bloom signatures.

Each document's terms set a few bits of its signature.  The signatures of many
documents are stored by bit: a slice holds one bit of all of them, so joining a
term's slices with AND shows at once which documents may hold it.  Hash clashes
only ever add documents.  A query's term weights summed over these bitmaps, times
the most that a term can count in a document, bound each score from above.  Terms
that a document repeats have signatures of their own, as they can count more.
Only documents whose bound reaches the best scores found so far are scored
exactly; all others are proven to rank lower.

Documents are read twice, once to count terms and once to score, and neither
time shuffled: tasks pass on their best documents of each query.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tables import map_batches
from tessera.llm.words import NO_TERM, Words, blocks, mix
from tessera.session import ship_package, stored

#: Queries that are answered in one pass over the documents.
QUERY_BLOCK = 1000

#: Signature bits for each distinct term, how many of them a term sets, and how many matrix cells a task holds at once.
BITS_PER_TERM = 8
SLICES = 3
HELD_CELLS = 4 << 20
TEXT_BLOCK = 4 << 20

#: A term's share of a score is its weight times PEAK * tf div (STEP * tf + DAMP * m).
PEAK, STEP, DAMP = 1_000_000_000, 1000, 8


def terms_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Terms: runs of ASCII letters, digits and characters beyond ASCII; ASCII capitals count as small letters."""
    return Words(data, offsets, lower=True, separators=NO_TERM)


def distinct_terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, hash and number of occurrences of each text's distinct terms, by text and hash."""
    order = np.lexsort((words.hashes, words.text))
    text, term = words.text[order], words.hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (term[1:] != term[:-1])
    at = np.flatnonzero(new)
    return text[at], term[at], np.diff(np.append(at, len(text)))


def gain(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    return PEAK * tf // (STEP * tf + DAMP * m)


class Queries:
    """A block of queries with their terms; weights and document statistics follow from :func:`count_terms`."""

    def __init__(self, table: pa.Table):
        self.ids = table["item"].combine_chunks()
        terms = table["terms"].combine_chunks()
        self.sizes = terms.value_lengths().to_numpy()
        self.starts = np.cumsum(self.sizes) - self.sizes
        hashes = terms.flatten().to_numpy().view(np.uint64)
        #: The distinct terms of all queries, and which of them each query has, one query after the other.
        self.terms, self.used = np.unique(hashes, return_inverse=True)
        self.documents = self.length = 0
        self.weights = np.zeros(len(self.terms), np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the terms these are, and whether they are among them at all."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return at, self.terms[at] == hashes

    def weigh(self, documents: int, length: int, frequencies: dict[int, int]) -> None:
        self.documents, self.length = documents, length
        for i in range(len(self.terms)):
            self.weights[i] = math.floor(1000 * math.log((2 * documents + 2) / (2 * frequencies.get(i, 0) + 1)))

    def dampers(self, n_terms: np.ndarray) -> np.ndarray:
        """How much each document's length weighs against its terms."""
        return 10 + 90 * n_terms * self.documents // max(self.length, 1)


class Ranking:
    """The best documents of each query so far: highest scores first, then smallest ids."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query = self.id = self.score = np.zeros(0, np.int64)
        #: A document with a lower score than this cannot enter.
        self.least = np.ones(queries, np.int64)

    def add(self, query: np.ndarray, id: np.ndarray, score: np.ndarray) -> None:
        good = score >= self.least[query]
        query = np.concatenate([self.query, query[good]])
        id = np.concatenate([self.id, id[good]])
        score = np.concatenate([self.score, score[good]])
        order = np.lexsort((id, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order, rank = order[rank < self.k], rank[rank < self.k]
        self.query, self.id, self.score = query[order], id[order], score[order]
        full = rank == self.k - 1
        self.least[self.query[full]] = self.score[full]


def weights_present(queries: Queries, n: int, doc: np.ndarray, term: np.ndarray, bits: int) -> np.ndarray:
    """For each query and document, the weights of its terms that the document seems to hold.

    ``doc`` and ``term`` list the distinct terms of ``n`` documents, whose signatures have some ``bits``.
    """
    width = np.uint64(1 << max(6, bits.bit_length()))
    signature = np.zeros((int(width), n), bool)
    for k in range(SLICES):
        signature[(mix(term + np.uint64(k)) % width).astype(np.int64), doc] = True
    slices = np.packbits(signature, axis=1)
    present = np.full((1, slices.shape[1]), 255, np.uint8)
    for k in range(SLICES):
        present = present & slices[(mix(queries.terms + np.uint64(k)) % width).astype(np.int64)]
    weighted = np.unpackbits(present, axis=1, count=n) * queries.weights[:, None]
    return np.add.reduceat(weighted[queries.used], queries.starts, axis=0)


def exact_scores(
    queries: Queries, query: np.ndarray, doc: np.ndarray, postings: tuple[np.ndarray, np.ndarray], m: np.ndarray
) -> np.ndarray:
    """The scores of pairs of a query and a document; ``postings`` has (document, term) keys in order and counts."""
    sizes = queries.sizes[query]
    first = np.cumsum(sizes) - sizes
    term = queries.used[np.repeat(queries.starts[query] - first, sizes) + np.arange(sizes.sum())]
    wanted = np.repeat(doc, sizes) * len(queries.terms) + term
    keys, counts = postings
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    tf = np.where(keys[at] == wanted, counts[at], 0)
    return np.add.reduceat(queries.weights[term] * gain(tf, np.repeat(m[doc], sizes)), first)


def rank_block(queries: Queries, ranking: Ranking, ids: np.ndarray, words: Words) -> None:
    """Enter a block of documents into the ranking."""
    n_terms = words.counts()
    m = queries.dampers(n_terms)
    text, term, count = distinct_terms(words)
    first = np.searchsorted(text, np.arange(len(ids) + 1))
    distinct = np.diff(first)
    which, known = queries.find(term)
    postings = text[known] * len(queries.terms) + which[known], count[known]
    order = np.argsort(postings[0])
    postings = postings[0][order], postings[1][order]
    most = np.zeros(len(ids), np.int64)
    np.maximum.at(most, text[known], count[known])
    once, peak = gain(np.ones(1, np.int64), m), gain(most, m)
    # Documents of like size share signatures, so that long ones don't fill up those of the others.
    by_size = np.argsort(distinct, kind="stable")
    by_size = by_size[most[by_size] > 0]
    while len(by_size):
        fit = HELD_CELLS // np.maximum(len(queries.used), 4 * BITS_PER_TERM * distinct[by_size])
        alike = distinct[by_size] <= 4 * distinct[by_size[0]]
        n = max(1, int(np.argmin(np.append((np.arange(len(by_size)) < fit) & alike, False))))
        some, by_size = by_size[:n], by_size[n:]
        rows = np.repeat(first[some] - np.cumsum(distinct[some]) + distinct[some], distinct[some])
        rows += np.arange(len(rows))
        doc, bits = np.repeat(np.arange(n), distinct[some]), BITS_PER_TERM * int(distinct[some[-1]])
        often = count[rows] > 1
        # Terms that occur once, as most do, count less than those that occur more often.
        bounds = weights_present(queries, n, doc, term[rows], bits) * once[some]
        bounds += weights_present(queries, n, doc[often], term[rows[often]], bits) * (peak - once)[some]
        if ranking.least.min() == 1 and n > ranking.k:
            # Documents with the highest bounds come first, so that they can exclude others.
            doc = np.argpartition(-bounds, ranking.k)[:, : ranking.k].ravel()
            query = np.repeat(np.arange(len(bounds)), ranking.k)
            ranking.add(query, ids[some[doc]], exact_scores(queries, query, some[doc], postings, m))
            bounds[query, doc] = 0
        query, doc = np.nonzero(bounds >= ranking.least[:, None])
        if len(query):
            ranking.add(query, ids[some[doc]], exact_scores(queries, query, some[doc], postings, m))


def count_terms(docs: DataFrame, queries: Broadcast) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, terms of all documents, and how many documents hold each term of the queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = queries.value
        holders = np.zeros(len(known.terms) + 2, np.int64)
        for batch in batches:
            for _, data, offsets in blocks(batch.column(1), TEXT_BLOCK):
                words = terms_of(data, offsets)
                at, found = known.find(words.hashes)
                pairs = np.unique(words.text[found] * len(known.terms) + at[found])
                holders[:-2] += np.bincount(pairs % len(known.terms), minlength=len(known.terms))
                holders[-2:] += np.count_nonzero(words.counts()), len(words.hashes)
        at = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(holders[at])], ["term", "n"])

    counted = docs.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = dict(map(tuple, counted.collect()))  # at most one row for each term of the block of queries
    n_terms = len(queries.value.terms)
    return counts.pop(n_terms, 0), counts.pop(n_terms + 1, 0), counts


def query_terms(items: DataFrame, item: str, text: str) -> DataFrame:
    """Each query's distinct terms, as hashes; queries without terms are left out."""
    schema = T.StructType(
        [T.StructField("item", items.schema[item].dataType), T.StructField("terms", T.ArrayType(T.LongType()))]
    )

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, data, offsets in blocks(batch.column(1)):
            texts, terms, _ = distinct_terms(terms_of(data, offsets))
            ends = np.searchsorted(texts, np.arange(len(offsets)))
            terms = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(terms.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(terms)), terms], schema.names)

    found = map_batches(items.where(F.col(item).isNotNull()).select(item, text), run, schema)
    return found.groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(
        F.size("terms") > 0
    )


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    id: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The ``k`` documents that match each item's words best: (item, rank, id, score).

    A score sums, over the item's distinct terms, the term's weight (rare terms
    weigh more) times a share that grows with its occurrences in the document and
    shrinks with the document's length.  Only scores above 0 count, and equal ones
    rank by the smaller id, which is a whole number.

    A null text has no terms.  Items without terms have no rows, and items that
    share an id are one item with the terms of both.  Documents without an id
    can't be found, but count in the statistics.  Repeated documents each have a rank.
    """
    spark = docs.sparkSession
    ship_package(spark)
    wanted = stored(query_terms(items, item, item_text), "query-terms")
    texts = docs.select(F.col(id).cast("long").alias("id"), text)
    n_blocks = -(-wanted.count() // QUERY_BLOCK)
    schema = T.StructType(
        [
            T.StructField("item", items.schema[item].dataType),
            T.StructField("id", T.LongType()),
            T.StructField("score", T.LongType()),
        ]
    )
    found = [spark.createDataFrame([], schema)]
    for i in range(n_blocks):
        block = Queries(wanted.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == i).toArrow())
        if len(block.ids):
            found.append(_best_documents(texts, block, k, schema))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (
        functools.reduce(DataFrame.unionByName, found)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select(F.col("item").alias(item), "rank", F.col("id").alias(id), "score")
    )


def _best_documents(texts: DataFrame, queries: Queries, k: int, schema: T.StructType) -> DataFrame:
    """Every task's best documents of each query."""
    context = texts.sparkSession.sparkContext
    queries.weigh(*count_terms(texts, context.broadcast(queries)))
    weighed = context.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = weighed.value
        ranking = Ranking(len(queries.ids), k)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, offsets in blocks(batch.column(1), TEXT_BLOCK):
                rank_block(queries, ranking, ids[first : first + len(offsets) - 1], terms_of(data, offsets))
        yield pa.RecordBatch.from_arrays(
            [queries.ids.take(pa.array(ranking.query)), pa.array(ranking.id), pa.array(ranking.score)], schema.names
        )

    return texts.where("id IS NOT NULL").mapInArrow(run, schema)
