"""Benchmark passages in training documents, found with spaced seeds.

A seed is a fixed mask over consecutive words: the words at its ones are
hashed, those at its zeros are ignored.  A passage with a few words replaced
still agrees with the benchmark under some mask at some place.  Hits are joined
by hash, gathered by document, item and diagonal (the difference of the two
word positions), and each diagonal is then verified word by word.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tables import hash_filter, map_batches, may_hold
from tessera.llm.words import Words, blocks, mix
from tessera.session import stored

#: Six words each, within spans of 8, 9 and 10.  For every distance from 4 to 12,
#: some mask fits between words that are replaced at that distance.
MASKS = ("11011011", "11110011", "110010111", "1110100011")

#: Agreeing words that make an overlap, fewer only if the whole item is shorter, and the share of its span that agrees.
MIN_WORDS = 12
MIN_SHARE = 0.75


def seeds(words: Words, masks: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every seed that fits into its text."""
    places, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for mask in masks:
        last = len(words.hashes) - len(mask) + 1
        if last <= 0:
            continue
        total = np.full(last, int(mask, 2), np.uint64)
        for k, bit in enumerate(mask):
            if bit == "1":
                total = total * np.uint64(0x9E3779B97F4A7C15) + words.hashes[k : k + last]
        at = np.flatnonzero(words.text[:last] == words.text[len(mask) - 1 :])
        places.append(at)
        found.append(mix(total)[at])
    return np.concatenate(places), np.concatenate(found)


def short_masks(sizes: list[int], min_share: float) -> tuple[str, ...]:
    """Masks for items of so many words: every choice of the words that may differ is left out by one of them."""
    found = set()
    for size in sizes:
        for left_out in combinations(range(size), int(size * (1 - min_share) + 1e-9)):
            found.add("".join("0" if k in left_out else "1" for k in range(size)).strip("0"))
    return tuple(sorted(found - {""}))


def _seed_rows(texts: DataFrame, masks: tuple[str, ...], known: np.ndarray | None = None) -> DataFrame:
    """Rows (id, position, seed) for texts with the columns id and text; ``known`` is a filter as packed bits."""
    schema = T.StructType(
        [
            T.StructField("id", texts.schema["id"].dataType),
            T.StructField("position", T.LongType()),
            T.StructField("seed", T.LongType()),
        ]
    )
    shared = texts.sparkSession.sparkContext.broadcast(known) if known is not None else None

    def run(batch: pa.RecordBatch):
        for first, data, offsets in blocks(batch.column(1)):
            words = Words(data, offsets, lower=True)
            at, found = seeds(words, masks)
            if shared is not None:
                hit = may_hold(shared.value, found)
                at, found = at[hit], found[hit]
            text = words.text[at]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(offsets) - 1).take(pa.array(text)),
                    pa.array(at - words.first[text]),
                    pa.array(found.view(np.int64)),
                ],
                schema.names,
            )

    return map_batches(texts, run, schema)


def word_hashes(texts: DataFrame) -> DataFrame:
    """(id, words): the hashes of each text's words as an array of longs."""
    schema = T.StructType(
        [T.StructField("id", texts.schema["id"].dataType), T.StructField("words", T.ArrayType(T.LongType()))]
    )

    def run(batch: pa.RecordBatch):
        for first, data, offsets in blocks(batch.column(1)):
            words = Words(data, offsets, lower=True)
            column = pa.ListArray.from_arrays(
                pa.array(words.first, pa.int32()), pa.array(words.hashes.view(np.int64))
            )
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(column)), column], schema.names)

    return map_batches(texts, run, schema)


def _best_span(agree: np.ndarray, min_share: float) -> tuple[int, int, int]:
    """The span with most agreeing words of which at least ``min_share`` agree: start, end, agreeing words."""
    # Weighted so that a span with a sum of at least zero has the share; the span begins and ends with an agreeing word.
    total = np.concatenate([[0.0], np.cumsum(np.where(agree, 1 - min_share, -min_share))])
    count = np.concatenate([[0], np.cumsum(agree)])
    best = (0, 0, 0)
    for start in np.flatnonzero(agree):
        ends = np.flatnonzero(total[start + 1 :] >= total[start] - 1e-9)
        if len(ends):
            end = int(start + 1 + ends[-1])
            if count[end] - count[start] > best[2]:
                best = (int(start), end, int(count[end] - count[start]))
    return best


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", masks: tuple[str, ...] = MASKS, min_words: int = MIN_WORDS, min_share: float = MIN_SHARE,
) -> DataFrame:
    """Passages that documents share with benchmark items, with some words replaced or not.

    Returns one row per document, item and diagonal: ``doc_id``, ``item_id``,
    ``first_word`` and ``last_word`` in the document, ``item_first_word``,
    ``n_same`` (words that agree) and ``item_words``.  An overlap has at least
    ``min_words`` agreeing words, or all but a quarter of a shorter item's,
    and ``min_share`` of its span agrees.  Words are compared in small
    letters.  Items shorter than every mask get masks of their own.  Texts and
    items that are null or empty, and rows without an id, have no overlaps.
    Rows that share an id are one.
    """
    items = benchmark.select(F.col(item).alias("id"), F.col(item_text).alias("text")).where("id IS NOT NULL")
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    sized = word_hashes(items).select("id", F.size("words").alias("size")).where(F.col("size").between(1, min(map(len, masks)) - 1))
    # Fewer sizes than the shortest mask has places.
    short = short_masks([r["size"] for r in sized.select("size").distinct().collect()], min_share)
    seed_rows = _seed_rows(items, masks)
    if short:
        seed_rows = seed_rows.union(_seed_rows(items.join(sized.select("id").distinct(), "id", "left_semi"), short))
    item_seeds = stored(seed_rows, "item-seeds")
    hits = _seed_rows(texts, masks + short, hash_filter(item_seeds, "seed"))
    diagonals = stored(
        hits.withColumnRenamed("id", "doc")
        .join(item_seeds.select("seed", F.col("id").alias("item"), F.col("position").alias("item_position")), "seed")
        .select("doc", "item", (F.col("position") - F.col("item_position")).alias("diagonal"))
        .distinct(),
        "diagonals",
    )
    item_words = word_hashes(items).select(F.col("id").alias("item"), F.col("words").alias("item_words")).dropDuplicates(["item"])
    found = texts.join(diagonals.select(F.col("doc").alias("id")).distinct(), "id")
    doc_words = word_hashes(found).select(F.col("id").alias("doc"), "words").dropDuplicates(["doc"])
    # The item's words, and the document's words beside them; places outside the document are null.
    pairs = diagonals.join(item_words, "item").join(doc_words, "doc").select(
        "doc",
        "item",
        "diagonal",
        "item_words",
        F.expr("slice(words, int(greatest(diagonal, 0)) + 1, int(size(item_words) + least(diagonal, 0)))").alias("beside"),
    )
    schema = T.StructType(
        [T.StructField("doc_id", docs.schema[id].dataType), T.StructField("item_id", benchmark.schema[item].dataType)]
        + [T.StructField(x, T.LongType()) for x in ("first_word", "last_word", "item_first_word", "n_same", "item_words")]
    )

    def verify(batch: pa.RecordBatch):
        rows = []
        for i in range(batch.num_rows):
            doc, item_id, diagonal, item_hashes, beside = (c[i] for c in batch.columns)
            own, other = item_hashes.values.to_numpy(), beside.values.to_numpy()
            skipped = max(-diagonal.as_py(), 0)
            agree = own[skipped : skipped + len(other)] == other
            first, end, same = _best_span(agree, min_share)
            if same >= min(min_words, min_share * len(own)):
                place = max(diagonal.as_py(), 0)
                rows.append(
                    (doc.as_py(), item_id.as_py(), place + first, place + end - 1, skipped + first, same, len(own))
                )
        if rows:
            columns = zip(*rows)
            types = [batch.column(0).type, batch.column(1).type, *[pa.int64()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

    return map_batches(pairs, verify, schema)


def without_benchmark(docs: DataFrame, overlaps: DataFrame, id: str = "doc_id") -> DataFrame:
    """The documents that have no overlap; rows without an id stay."""
    return docs.join(overlaps.select(F.col("doc_id").alias(id)).distinct(), id, "left_anti").select(docs.columns)
