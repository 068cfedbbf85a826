"""Small helpers shared by the corpus operators: free column names, Arrow batches and groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import ship_package


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: T.StructType
) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``; empty batches are skipped."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from function(batch)

    return df.mapInArrow(run, schema)


def with_struct(
    df: DataFrame, text: str, name: str, fields: T.StructType, measure: Callable[[pa.Array], dict[str, object]]
) -> DataFrame:
    """Add a struct column ``name`` that ``measure`` computes from the texts of a batch."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        made = measure(batch.column(batch.schema.get_field_index(text)))
        column = pa.StructArray.from_arrays([pa.array(made[f.name]) for f in fields], fields.names)
        yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, name])

    return map_batches(df, run, T.StructType([*df.schema.fields, T.StructField(name, fields)]))


#: Usual bits of a :func:`hash_filter`, a power of two.  With more hashes more others pass as well, but none is lost.
FILTER_BITS = 1 << 24


#: The most bits of a filter that is sized to its values: 64 MB.
MOST_FILTER_BITS = 1 << 29


def filter_size(values: int) -> int:
    """Bits for a :func:`hash_filter` of so many values, of which few others pass."""
    return min(MOST_FILTER_BITS, max(1 << 20, 1 << (16 * values).bit_length()))


def hash_filter(df: DataFrame, column: str, size: int = FILTER_BITS) -> np.ndarray:
    """A filter of ``size`` bits over a column of 64-bit hashes: one bit for each value of their lowest bits."""
    bitmaps = (
        df.select(F.col(column).bitwiseAND(F.lit(size - 1)).alias("bit"))
        .groupBy(F.expr("bit div 32768").alias("page"))
        .agg(F.expr("bitmap_construct_agg(bit % 32768)").alias("bits"))
    )
    known = np.zeros((size // 32768, 4096), np.uint8)
    for page, bits in bitmaps.collect():  # at most as many pages as the filter has
        known[page] = np.frombuffer(bits, np.uint8)
    return known.ravel()


def may_hold(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among those that the filter was made of."""
    bit = hashes.astype(np.uint64) & np.uint64(8 * len(known) - 1)
    return (known[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def map_groups(
    df: DataFrame,
    key: str,
    function: Callable[[pa.Table], list[pa.RecordBatch]],
    schema: T.StructType,
) -> DataFrame:
    """Apply ``function`` to the rows of every value of the long column ``key``.

    The rows are shuffled and sorted by ``key``; each task then walks through
    its partition and holds one group at a time.  Callers bound the size of a
    group by their choice of key.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_parts: list[pa.RecordBatch] = []
        open_key = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), batch.num_rows]
            for first, last in zip(cuts, cuts[1:]):
                if open_parts and keys[first] != open_key:
                    yield from function(pa.Table.from_batches(open_parts))
                    open_parts = []
                open_key = keys[first]
                open_parts.append(batch.slice(first, last - first))
        if open_parts:
            yield from function(pa.Table.from_batches(open_parts))

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)
