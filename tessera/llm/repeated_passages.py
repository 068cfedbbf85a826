"""Passages of some length that occur in more than one document, wherever they stand.

Texts are cut into chunks of a few words by their content: a gear hash rolls
over the words, and a chunk ends where the hash is the largest of all nearby.
So text put in or taken out moves no ends further away, and a repeated passage
has the same chunks wherever it stands.  Chunks are compared by digest.  Runs
of chunks that several documents have are then extended word by word in both
directions, and count once they share ``n`` consecutive words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tables import filter_size, hash_filter, map_batches, may_hold
from tessera.llm.words import RangeHash, Words, blocks, mix
from tessera.session import stored

#: Words that documents must have in common, one after the other.
MIN_WORDS = 50

#: Words that the rolling hash covers.
MEMORY = 4

#: A chunk is frequent if more than one in so many chunks is a copy of it, so there are fewer frequent ones than this.
FREQUENT_SHARE = 10_000

#: Copies of a chunk or window that one task can always take.
FEW_COPIES = 1000


def _largest(values: np.ndarray, span: int) -> np.ndarray:
    """The largest of ``span`` values from each position on (fewer at the end)."""
    most, done = values.copy(), 1
    while done < span:
        step = min(done, span - done)
        np.maximum(most[:-step], most[step:], out=most[:-step])
        done += step
    return most


def reach(size: int) -> int:
    """Hashes of which the largest ends a chunk.

    The rolling hashes of a passage of ``size`` words then hold two such
    stretches that nothing outside the passage has an influence on, so that
    at least one whole chunk is the same in all its copies.
    """
    return max(1, (size - MEMORY + 3) // 4)


def chunk_ends(words: Words, span: int) -> np.ndarray:
    """Index of the last word of every chunk; the last word of a text always ends one.

    A word ends a chunk if its gear hash is the largest of some ``span``
    consecutive ones, so no chunk has more than ``span`` words.
    """
    if not len(words.hashes):
        return np.zeros(0, np.int64)
    rolled = words.hashes.copy()
    for step in (1, 2):  # doubles the words that each hash covers, up to MEMORY
        rolled[step:] += rolled[:-step] << np.uint64(16 * step)
    least = ~_largest(~_largest(rolled, span)[::-1], span)[::-1]
    ends = rolled == least
    ends[words.first[1:][words.counts() > 0] - 1] = True
    return np.flatnonzero(ends)


def _chunks(words: Words, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Last word and digest of every chunk."""
    ends = chunk_ends(words, span)
    starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)
    return ends, RangeHash(words.hashes).of(starts, ends + 1)


def text_chunks(texts: DataFrame, size: int) -> DataFrame:
    """The digest of every chunk of the texts (columns id and text), as rows (id, chunk)."""
    schema = T.StructType([T.StructField("id", texts.schema["id"].dataType), T.StructField("chunk", T.LongType())])

    def run(batch: pa.RecordBatch):
        for first, data, offsets in blocks(batch.column(1)):
            words = Words(data, offsets)
            ends, digests = _chunks(words, reach(size))
            ids = batch.column(0).slice(first, len(offsets) - 1).take(pa.array(words.text[ends]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(digests.view(np.int64))], schema.names)

    return map_batches(texts, run, schema)


def extensible_windows(words: Words, size: int, marked) -> np.ndarray:
    """First words of the windows of ``size`` words whose inner chunks are all ``marked``.

    Inner chunks are those between ends that depend on the window's words
    alone, so all copies of a window have the same.  Windows of two or more words
    have at least one.
    """
    last = len(words.hashes) - size + 1
    if last <= 0:
        return np.zeros(0, np.int64)
    span = reach(size)
    ends, digests = _chunks(words, span)
    others = np.concatenate([[0], np.cumsum(~marked(digests))])
    at = np.flatnonzero(words.text[:last] == words.text[size - 1 :])
    memory = MEMORY - 1 if span > 1 else 0  # with a span of 1 every word is a chunk, whatever the hashes
    from_end = np.searchsorted(ends, at + span - 1 + memory)
    to_end = np.searchsorted(ends, at + size - span, "right") - 1
    return at[others[to_end + 1] == others[from_end + 1]]


def _window_rows(texts: DataFrame, size: int, marked_by, known: np.ndarray) -> DataFrame:
    """Windows whose inner chunks ``marked_by(known, digests)`` marks: id, digest_a, digest_b, first_word, first_byte and end_byte."""
    schema = T.StructType(
        [T.StructField("id", texts.schema["id"].dataType)]
        + [T.StructField(x, T.LongType()) for x in ("digest_a", "digest_b", "first_word", "first_byte", "end_byte")]
    )
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def run(batch: pa.RecordBatch):
        for first, data, offsets in blocks(batch.column(1)):
            words = Words(data, offsets)
            at = extensible_windows(words, size, lambda digests: marked_by(shared.value, digests))
            if not len(at):
                continue
            text = words.text[at]
            digests = [RangeHash(x).of(at, at + size).view(np.int64) for x in (words.hashes, mix(~words.hashes))]
            places = [at - words.first[text], words.starts[at] - offsets[text], words.ends[at + size - 1] - offsets[text]]
            ids = batch.column(0).slice(first, len(offsets) - 1).take(pa.array(text))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, [*digests, *places])], schema.names)

    return map_batches(texts, run, schema)


def _is_frequent(frequent: np.ndarray, digests: np.ndarray) -> np.ndarray:
    return np.isin(digests.view(np.int64), frequent)


def _first_places(texts: DataFrame, size: int) -> DataFrame:
    """Every window that several documents have, with ``first_id``, the smallest id that has it."""
    shared = stored(
        text_chunks(texts, size)
        .groupBy("chunk")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("copies"))
        .where("first_id < last_id")
        .select("chunk", "copies"),
        "shared-chunks",
    )
    n_chunks, n_copies = shared.agg(F.count("*"), F.coalesce(F.sum("copies"), F.lit(0))).first()
    windows = _window_rows(texts, size, may_hold, hash_filter(shared, "chunk", filter_size(n_chunks)))
    digest = ["digest_a", "digest_b"]
    # One task would get all copies of a window.  Those of frequent ones are counted where they are read instead.
    # At most ``size`` windows start around each copy of a chunk, so few windows are frequent: they can be broadcast.
    many = max(FEW_COPIES, n_copies // FREQUENT_SHARE)
    frequent = np.array([r["chunk"] for r in shared.where(F.col("copies") > many).select("chunk").collect()], np.int64)
    firsts = (
        _window_rows(texts, size, _is_frequent, frequent)
        .groupBy(*digest)
        .agg(F.min("id").alias("known_first"), F.max("id").alias("known_last"), F.count("*").alias("copies"))
        .where(F.col("copies") > many)
        .drop("copies")
    )
    same = Window.partitionBy(*digest, F.when(F.col("known_first").isNotNull(), F.col("id")))
    return (
        windows.join(F.broadcast(firsts), digest, "left")
        .withColumns(
            {
                "first_id": F.coalesce("known_first", F.min("id").over(same)),
                "last_id": F.coalesce("known_last", F.max("id").over(same)),
            }
        )
        .where("first_id < last_id")
        .drop(*digest, "last_id", "known_first", "known_last")
    )


def repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """All text that lies in runs of at least ``min_words`` words which other documents have as well.

    Returns one row per passage and document that has it: the id,
    ``first_byte`` and ``end_byte`` in its UTF-8 text, ``n_words``,
    ``first_id`` (the smallest id with such a run) and ``kept``, which is true
    where the text stands first.  A run is cut where ``first_id`` changes, so
    its parts can be shorter; they don't overlap.  Whatever is not kept stands
    whole in the document ``first_id``, where it is kept, so all of it can go.
    White space between words makes no difference.  Null and empty texts have
    no passages, nor have rows without an id; rows that share an id are one
    document.
    """
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    along = Window.partitionBy("id").orderBy("first_word", "first_id")
    follows = (F.col("first_word") - F.lag("first_word").over(along) <= 1) & (F.col("first_id") == F.lag("first_id").over(along))
    runs = (
        _first_places(texts, min_words)
        .withColumn("new", (~F.coalesce(follows, F.lit(False))).cast("int"))
        .withColumn("run", F.sum("new").over(along))
        .groupBy("id", "run", "first_id")
        .agg(
            F.min("first_word").alias("first_word"),
            (F.max("first_word") + min_words).alias("end_word"),
            F.min("first_byte").alias("first_byte"),
            F.max("end_byte").alias("end_byte"),
        )
        .withColumn("kept", F.col("id") == F.col("first_id"))
    )
    # Windows overlap.  Words in a kept one are kept, and the others belong to the first run that has them.
    before = Window.partitionBy("id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("id").orderBy("run").rowsBetween(1, Window.unboundedFollowing)

    def first(unit: str):
        taken = F.when(F.col("kept"), F.max(F.when(F.col("kept"), F.col(f"end_{unit}"))).over(before))
        return F.greatest(f"first_{unit}", taken.otherwise(F.max(f"end_{unit}").over(before)))

    def end(unit: str):
        return F.least(f"end_{unit}", F.when(~F.col("kept"), F.min(F.when(F.col("kept"), F.col(f"first_{unit}"))).over(after)))

    return (
        runs.select(
            F.col("id").alias(id),
            first("byte").alias("first_byte"),
            end("byte").alias("end_byte"),
            (end("word") - first("word")).alias("n_words"),
            "first_id",
            "kept",
        )
        .where("n_words > 0")
    )
