"""Ranking and running aggregates within groups, without a hot window.

Scores are first aggregated to one row per (group, distinct score); rank,
dense rank and running aggregates with ties are prefix sums over those
distinct scores, computed with range partitioning, and joined back to the
rows.  Orders that must tell every row apart (row numbers, previous and
next rows) range-partition the rows themselves.  Either way a large group is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tessera.operators.layout import dense_index, join_null_safe, running_sums_before
from tessera.session import shared_root, ship_package


def score_steps(df: DataFrame, by: str, score: str, cols: list[str]) -> DataFrame:
    """Per (group, distinct score, null included): the chosen ones of rank, dense rank and running stats.

    Order is score descending with nulls last; every statistic covers the
    rows sorting before or tied with the score.  The distinct scores are
    prefix-summed with range partitioning, so neither a large group nor a
    group with very many distinct scores lands in one task.
    """
    per = df.groupBy(by, score).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count(score).alias("__nn"),
        F.sum(score).alias("__sum"),
    ).select(
        "*",
        F.col(score).isNull().alias("__is_null"),
        (-F.col(score)).alias("__neg"),
    )
    sums = running_sums_before(
        per,
        by,
        ["__is_null", "__neg"],
        {
            "__rows_before": F.col("__rows"),
            "__distinct_before": F.when(F.col(score).isNotNull(), F.lit(1)).otherwise(F.lit(0)),
            "__nn_before": F.col("__nn"),
            "__sum_before": F.col("__sum"),
        },
    )
    steps = sums
    if {"run_max", "run_min"} & set(cols):
        # Per group: the extremes of the non-null scores, one row per group.
        extremes = df.groupBy(by).agg(F.max(score).alias("__max"), F.min(score).alias("__min"))
        steps = join_null_safe(sums, extremes, [by])
    run_count = F.col("__nn_before") + F.col("__nn")
    run_sum = F.col("__sum_before") + F.coalesce(F.col("__sum"), F.lit(0.0))
    stats = {
        "rank": (F.col("__rows_before") + 1).cast("int"),
        "dense_rank": (F.col("__distinct_before") + 1).cast("int"),
        "run_count": run_count.cast("bigint"),
        "run_sum": F.when(run_count > 0, run_sum.cast("double")),
        "run_avg": F.when(run_count > 0, run_sum.cast("double") / run_count),
        "run_max": F.when(run_count > 0, F.col("__max")),
        "run_min": F.when(run_count > 0, F.coalesce(F.col(score), F.col("__min"))),
    }
    return steps.select(by, score, *(stats[c].alias(c) for c in cols))


def with_score_steps(df: DataFrame, by: str, score: str, cols: list[str]) -> DataFrame:
    """Attach the chosen :func:`score_steps` columns to every row."""
    return join_null_safe(df, score_steps(df, by, score, cols), [by, score], "inner")


def row_positions(df: DataFrame, by: str, order: list[Column]) -> DataFrame:
    """Row number within ``by`` in a strict ``order``, plus the global index ``__idx``."""
    indexed = dense_index(df, [F.col(by).asc_nulls_first(), *order], "__idx")
    starts = indexed.groupBy(by).agg(F.min("__idx").alias("__start"))
    return join_null_safe(indexed, starts, [by], "inner").withColumn(
        "row_number", (F.col("__idx") - F.col("__start") + 1).cast("int")
    ).drop("__start")


def _beside(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set each row's ``__prev`` and ``__next`` to ``__here`` of the rows around it in the partition."""

    def placed(before: pa.Array, part: pa.RecordBatch, after: pa.Array) -> pa.RecordBatch:
        here = part.column("__here")
        prev = pa.concat_arrays([before, here[:-1]])
        following = pa.concat_arrays([here[1:], after])
        names = [*part.schema.names, "__prev", "__next"]
        return pa.RecordBatch.from_arrays([*part.columns, prev, following], names=names)

    held = before = None
    for part in parts:
        if not part.num_rows:
            continue
        here = part.column("__here")
        if held is None:
            before = pa.nulls(1, here.type)
        else:
            yield placed(before, held, here[:1])
            before = held.column("__here")[-1:]
        held = part
    if held is not None:
        yield placed(before, held, pa.nulls(1, before.type))


def neighbor_values(df: DataFrame, by: str, order: list[Column], value: str, default: float) -> DataFrame:
    """Previous and next ``value`` within ``by`` in a strict order, as ``prev_value`` and ``next_value``.

    ``default`` stands in where no such row exists; a neighbour whose value is
    null gives null.  One range shuffle puts the rows in order over all
    partitions, so no group is gathered into one task.  A partition's outer
    rows find their neighbours in a table of one row per partition.
    """
    spark = df.sparkSession
    ship_package(spark)
    shared_root(spark)
    keys = [F.col(by).asc_nulls_first(), *order]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Checkpointed, so that both passes see the same placement, even after a lost executor.
    placed = (
        df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
        .select("*", F.struct(F.col(by).alias("g"), F.col(value).alias("v")).alias("__here"),
                F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__at"))
        .checkpoint(eager=True)
    )
    ends = placed.groupBy("__pid").agg(
        F.min_by("__here", "__at").alias("first"), F.max_by("__here", "__at").alias("last")
    )
    in_order = Window.orderBy("__pid")
    around = ends.select(
        "__pid", F.lag("last").over(in_order).alias("__before"), F.lead("first").over(in_order).alias("__after")
    )
    here = placed.schema["__here"].dataType
    schema = StructType([*placed.schema.fields, StructField("__prev", here), StructField("__next", here)])
    rows = placed.mapInArrow(_beside, schema).join(F.broadcast(around), "__pid", "left")

    def beside(inside: str, outside: str) -> Column:
        found = F.coalesce(inside, outside)
        return F.when(found.isNotNull() & found["g"].eqNullSafe(F.col(by)), found["v"]).otherwise(F.lit(default))

    return rows.select(
        *df.columns, beside("__prev", "__before").alias("prev_value"), beside("__next", "__after").alias("next_value")
    )
