"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are dealt at random into parts of bounded size, and every part is
packed by itself: the longest pieces first, each into the open bin that it
fills best.  If none has room, a new bin is opened, of the length with the
least cost per token that it can be expected to hold.  At the end each bin is
cut to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tables import map_batches, map_groups
from tessera.llm.tokens import word_encoder
from tessera.llm.words import blocks
from tessera.session import stored

LENGTHS = (512, 1024, 2048, 4096)

#: Pieces that one task packs together; the bins left half empty are a few per part.
PART_PIECES = 50_000


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: a fixed part, a linear one and attention's square."""
    return 32 + length + length * length / 16_384


def token_counts(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its id and ``n_tokens``: its text's ids and one end id (alone if the text is null or empty)."""
    schema = T.StructType([T.StructField("id", docs.schema[id].dataType), T.StructField("n_tokens", T.LongType())])

    def run(batch: pa.RecordBatch):
        encoder = word_encoder(tokenizer)
        for first, data, offsets in blocks(batch.column(1), 2 << 20):
            counts = encoder.counts(data, offsets) + 1
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(counts)), pa.array(counts)], schema.names)

    return map_batches(docs.select(id, text), run, schema)


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack sizes that come in descending order; returns each one's bin and offset, and the bins' lengths."""
    lengths = tuple(sorted(lengths))
    costs = [sequence_cost(x) for x in lengths]
    bins = np.zeros(len(sizes), np.int64)
    offsets = np.zeros(len(sizes), np.int64)
    used: list[int] = []
    chosen: list[int] = []
    open_bins: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    rooms = 0  # bit r is set if some open bin has room r
    left = int(sizes.sum())
    smallest = int(sizes[-1]) if len(sizes) else 0
    for i, size in enumerate(sizes.tolist()):
        left -= size
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = open_bins[room].pop()
            if not open_bins[room]:
                rooms &= ~(1 << room)
        else:
            per_token = [
                (cost / (size if room - size < smallest else min(room, size + left)), room)
                for cost, room in zip(costs, lengths)
                if room >= size
            ]
            room = min(per_token)[1]
            at = len(used)
            used.append(0)
            chosen.append(room)
        bins[i], offsets[i] = at, used[at]
        used[at] += size
        room -= size
        if room:
            open_bins[room].append(at)
            rooms |= 1 << room
    return bins, offsets, np.array(lengths)[np.searchsorted(lengths, used)]


def pack_documents(counts: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Assign documents (columns id and n_tokens) to training sequences.

    Returns one row for each piece: ``id``, ``piece`` (from 0), ``first_token``
    within the document, ``n_tokens``, ``sequence`` (its number), its
    ``length``, and the piece's ``offset`` in it.  A document longer than the
    longest permitted length is cut into pieces of that length and a rest.
    Every token of every document is in one place.  Rows with a null or zero
    count have no tokens and give no piece.
    """
    longest = max(lengths)
    counts = stored(counts.select("id", "n_tokens").where("n_tokens > 0"), "token-counts")
    total = counts.agg(F.sum(F.ceil(F.col("n_tokens") / longest))).first()[0] or 0
    pieces = counts.select(
        "id",
        F.col("n_tokens").alias("all"),
        F.explode(F.expr(f"sequence(0L, (n_tokens - 1) div {longest})")).alias("piece"),
    ).select(
        F.pmod(F.xxhash64("id", "piece"), F.lit(-(-total // PART_PIECES) or 1)).alias("part"),
        "id",
        "piece",
        F.least(F.lit(longest), F.col("all") - F.col("piece") * longest).alias("n_tokens"),
    )
    schema = T.StructType(
        [T.StructField("id", counts.schema["id"].dataType)]
        + [T.StructField(x, T.LongType()) for x in ("piece", "first_token", "n_tokens", "sequence", "length", "offset")]
    )

    def run(table: pa.Table) -> list[pa.RecordBatch]:
        table = table.sort_by([("n_tokens", "descending"), ("id", "ascending"), ("piece", "ascending")])
        sizes = table["n_tokens"].to_numpy()
        bins, offsets, made = best_fit(sizes, lengths)
        piece = table["piece"].to_numpy()
        numbers = (table["part"][0].as_py() << 32) + bins
        columns = [piece, piece * longest, sizes, numbers, made[bins], offsets]
        return [pa.RecordBatch.from_arrays([table["id"].combine_chunks(), *map(pa.array, columns)], schema.names)]

    return map_groups(pieces, "part", run, schema)
