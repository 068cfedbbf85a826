"""Hard negatives for contrastive training, mined by slots of scores.

An anchor's positives are its nearest rows of the same label.  Each positive
opens a window of scores in which negatives are hard but not suspicious: from a
share of its own score up to a limit just below it.  The limits of an anchor's
positives split the scores into disjoint slots.  Tasks combine what they see to
the best rows of each slot, and merging the slots from the lowest up gives every
window its answer, however the windows overlap: the best rows up to its limit.

All rows are scored against one block of anchors at a time, so what is broadcast
has a fixed size however many anchors there are.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ship_package, stored

#: Anchors that all rows are scored against in one go, and scores that a task holds at once.
ANCHOR_BLOCK = 8192
HELD_SCORES = 4 << 20

#: Vector components are scaled by this and rounded down, which makes scores whole numbers.
SCALE = 256

#: Scores of vectors no longer than this are exact as doubles, and as floats for the second length.
EXACT_LENGTH = 2.0**26
SHORT_LENGTH = 2.0**12


def whole_vectors(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Scaled vectors as rows of a matrix, filled up with zeros or cut to ``width`` (the longest one, if None)."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    width = int(lengths.max(initial=0)) if width is None else width
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    rows = np.zeros((len(lengths), width))
    at = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = at < width
    rows[np.repeat(np.arange(len(lengths)), lengths)[inside], at[inside]] = values[inside]
    return rows


class Best:
    """The ``k`` best columns of score rows seen so far: highest scores first, then smallest ids."""

    def __init__(self, rows: int, k: int):
        self.k = k
        self.scores = np.full((rows, k), -np.inf)
        self.ids = np.zeros((rows, k), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in new columns, given in ascending order of their ids; excluded scores are minus infinity."""
        k = min(self.k, scores.shape[1])
        if not k:
            return
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k, None]
        above, equal = scores > least, scores == least
        # Of those equal to the last one taken, only the first ones fit in.
        taken = above | (equal & (np.cumsum(equal, axis=1) <= k - above.sum(1, keepdims=True)))
        row, column = np.nonzero(taken)
        new = np.concatenate([self.scores, scores[row, column].reshape(-1, k)], axis=1)
        new_ids = np.concatenate([self.ids, ids[column].reshape(-1, k)], axis=1)
        order = np.lexsort((new_ids, -new))[:, : self.k]
        self.scores = np.take_along_axis(new, order, 1)
        self.ids = np.take_along_axis(new_ids, order, 1)


class Anchors:
    """A block of anchors: ids, labels and scaled vectors."""

    def __init__(self, table: pa.Table):
        vectors = whole_vectors(table["vector"].combine_chunks())
        lengths = np.sqrt((vectors**2).sum(1))
        exact = lengths <= EXACT_LENGTH
        self.ids = table["id"].to_numpy()[exact]
        self.labels = table["label"].to_numpy()[exact]
        self.vectors = vectors[exact]
        self.length = float(lengths[exact].max(initial=0))


def _score_rows(
    rows: DataFrame,
    anchors: Anchors,
    slots: np.ndarray | None,
    k: int,
) -> DataFrame:
    """Per task and anchor, the ``k`` best rows: those of its label, or of each slot among all other labels.

    ``slots`` has each anchor's limits in descending order; a slot reaches from
    one limit down to just above the next.
    """
    ship_package(rows.sparkSession)
    known = rows.sparkSession.sparkContext.broadcast((anchors, slots))
    n_slots = 1 if slots is None else slots.shape[1] - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, slots = known.value
        best = [Best(len(anchors.ids), k) for _ in range(n_slots)]
        step = max(1, HELD_SCORES // len(anchors.ids))
        for batch in batches:
            order = np.argsort(batch.column(0).to_numpy(), kind="stable")
            vectors = whole_vectors(batch.column(2), anchors.vectors.shape[1])
            lengths = np.sqrt((vectors**2).sum(1))
            order = order[lengths[order] <= EXACT_LENGTH]
            exact = np.float32 if anchors.length * lengths.max(initial=0) < SHORT_LENGTH**2 else np.float64
            ids, labels = batch.column(0).to_numpy()[order], batch.column(1).to_numpy()[order]
            ours, theirs = anchors.vectors.astype(exact), vectors[order].astype(exact)
            for first in range(0, len(order), step):
                part = slice(first, first + step)
                scores = ours @ theirs[part].T
                same = anchors.labels[:, None] == labels[part]
                if slots is None:
                    same &= anchors.ids[:, None] != ids[part]
                    best[0].add(np.where(same, scores, -np.inf), ids[part])
                    continue
                scores[same] = -np.inf
                for i, found in enumerate(best):
                    inside = (scores <= slots[:, i, None]) & (scores > slots[:, i + 1, None])
                    if inside.any():
                        found.add(np.where(inside, scores, -np.inf), ids[part])
        for i, found in enumerate(best):
            row, column = np.nonzero(found.scores > -np.inf)
            limits = np.zeros(len(row)) if slots is None else slots[row, i]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchors.ids[row]),
                    pa.array(limits.astype(np.int64)),
                    pa.array(found.scores[row, column].astype(np.int64)),
                    pa.array(found.ids[row, column]),
                ],
                ["anchor_id", "upper", "score", "id"],
            )

    return rows.mapInArrow(run, "anchor_id long, upper long, score long, id long")


def _first(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """Merge what the tasks kept: per group the first ``k`` rows as a sorted list of (descending score, id)."""
    entries = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "id")))
    return found.groupBy(*keys).agg(F.slice(entries, 1, k).alias("best"))


def _slots(anchors: Anchors, positives: pa.Table, n_positives: int) -> np.ndarray:
    """Each anchor's distinct upper limits, highest first, then the lowest score that any window takes, less one."""
    slots = np.full((len(anchors.ids), n_positives + 1), -np.inf)
    by_id = np.argsort(anchors.ids)
    row = by_id[np.searchsorted(anchors.ids, positives["anchor_id"].to_numpy(), sorter=by_id)]
    upper, lower = positives["upper"].to_numpy(), positives["lower"].to_numpy()
    order = np.lexsort((-upper, row))
    row, upper, lower = row[order], upper[order], lower[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (upper[1:] != upper[:-1])
    least = np.full(len(anchors.ids), np.inf)
    np.minimum.at(least, row, lower - 1)
    row, upper = row[new], upper[new]
    at = np.arange(len(row)) - np.searchsorted(row, row)
    slots[row, at] = upper
    slots[row, np.bincount(row, minlength=len(anchors.ids))[row]] = least[row]
    return slots


def hard_negatives(
    rows: DataFrame,
    anchor: Column,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    n_positives: int = 5,
    n_negatives: int = 3,
    low: int = 50,
    high: int = 95,
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels scoring ``low`` to ``high`` percent of the positive.

    A row's score is the inner product of its scaled vector with the anchor's;
    equal scores go by the smaller id.  Returns (anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score); ids are whole numbers.

    Rows take no part if their id, label or vector is null, if a component is
    null, infinite or not a number, or if the vector is so long that scores
    wouldn't be exact (a length of 262,144).  A vector counts as filled up with
    zeros where another one is longer.  Repeated rows each count, but an id is
    one anchor only, and never its own positive.  Positives with a score below
    zero have no window.  No rows give no rows.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    columns = [F.col(id).cast("long").alias("id"), F.xxhash64(label).alias("label"), F.col(vector).alias("vector")]
    chosen = (
        usable.where(anchor)
        .select(*columns)
        .groupBy("id")
        .agg(F.min(F.struct("label", "vector")).alias("row"))
        .select("id", "row.label", "row.vector")
    )
    chosen, usable = stored(chosen, "anchors"), usable.select(*columns)
    n_blocks = -(-chosen.count() // ANCHOR_BLOCK)
    found = []
    for i in range(n_blocks):
        block = Anchors(chosen.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == i).toArrow())
        if len(block.ids):
            found.append(_block_negatives(usable, block, n_positives, n_negatives, low, high))
    if not found:
        return rows.sparkSession.createDataFrame([], RESULT)
    return functools.reduce(DataFrame.unionByName, found)


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _block_negatives(
    usable: DataFrame, block: Anchors, n_positives: int, n_negatives: int, low: int, high: int
) -> DataFrame:
    nearest = _first(_score_rows(usable, block, None, n_positives), n_positives, "anchor_id")
    windows = stored(
        nearest.select("anchor_id", F.explode("best").alias("p"))
        .select("anchor_id", F.col("p.id").alias("positive_id"), (-F.col("p.order")).alias("positive_score"))
        .where("positive_score >= 0")
        .withColumn("upper", F.expr(f"{high} * positive_score div 100"))
        .withColumn("lower", F.expr(f"({low} * positive_score + 99) div 100")),
        "windows",
    )
    slots = _slots(block, windows.select("anchor_id", "upper", "lower").toArrow(), n_positives)
    best = _first(_score_rows(usable, block, slots, n_negatives), n_negatives, "anchor_id", "upper")
    below = Window.partitionBy("anchor_id").orderBy("upper")
    merged = (
        windows.select("anchor_id", "upper")
        .distinct()
        .join(best, ["anchor_id", "upper"], "left")
        .withColumn("best", F.slice(F.array_sort(F.flatten(F.collect_list("best").over(below))), 1, n_negatives))
    )
    in_window = F.filter("best", lambda x: -x["order"] >= F.col("lower"))
    return stored(
        windows.join(merged, ["anchor_id", "upper"])
        .select("anchor_id", "positive_id", "positive_score", F.posexplode(in_window).alias("rank", "n"))
        .select(
            "anchor_id",
            "positive_id",
            (F.col("rank") + 1).alias("rank"),
            F.col("n.id").alias("negative_id"),
            "positive_score",
            (-F.col("n.order")).alias("negative_score"),
        ),
        "negatives",
    )
