"""Physical layout: modulo placement, partition profiles and dense indexes.

A dense index over a total order is the building block for row numbers and
neighbour lookups that must not funnel a whole group, or the whole table,
through one task: the rows are range-partitioned on the order, numbered
within each partition, and shifted by the sizes of the partitions before
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's rank here


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null; keeps the left key columns."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])


def dense_index(
    df: DataFrame,
    order: list[Column],
    index_col: str = "idx",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a zero-based position ``index_col`` following ``order``.

    Rows are range-partitioned and sorted on ``order`` (rows with equal keys
    land in the same partition), numbered inside each partition, and offset
    by the row counts of all earlier partitions.  The partitioned rows are
    checkpointed to the shared checkpoint folder first, so the counting pass
    and the numbering pass see the very same placement, even after a lost
    executor.  No step holds more than one partition in a task.
    """
    spark: SparkSession = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from tessera.session import shared_root

    shared_root(spark)
    placed = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local = F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    part = F.shiftright(F.col("__mid"), _LOCAL_BITS)
    placed = placed.withColumn("__pid", part).withColumn("__local", local)
    # One row per partition: bounded by the partition count, so a single
    # window over it is cheap and its broadcast is small.
    sizes = placed.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")).alias("__offset"),
    )
    return (
        placed.join(F.broadcast(offsets), "__pid")
        .withColumn(index_col, F.col("__offset") + F.col("__local"))
        .drop("__mid", "__pid", "__local", "__offset")
    )


def partition_by_modulo(df: DataFrame, key: str, n: int) -> DataFrame:
    """Place every row in partition ``pmod(key, n)`` exactly."""
    return df.repartitionById(n, F.pmod(F.col(key), F.lit(n)).cast("int"))


def partition_profile(df: DataFrame, n: int, key: str) -> DataFrame:
    """Per physical partition 0..n-1: row count and smallest/largest ``key``.

    Empty partitions appear with a zero count, through a join from the
    partition numbers.
    """
    spark = df.sparkSession
    stats = df.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.min(key).alias("min_id"),
        F.max(key).alias("max_id"),
    )
    parts = spark.range(n).select(F.col("id").cast("int").alias("partition"))
    return parts.join(stats, "partition", "left").select(
        "partition",
        F.coalesce("num_rows", F.lit(0)).cast("bigint").alias("num_rows"),
        "min_id",
        "max_id",
    )


def running_sums_before(
    df: DataFrame,
    by: str,
    order: list[str],
    values: dict[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add, for each ``values`` entry, the sum over the rows of the same ``by`` before this one.

    Prefix sums that no large group can funnel into one task: rows are
    range-partitioned on (by, order) and checkpointed, summed within each
    (partition, group) slice, and shifted by the totals of the same group
    in earlier partitions.  The shift table has at most one row per
    (partition, group) slice.  ``order`` columns sort ascending, nulls
    first; rows equal in (by, order) may come in any order.
    """
    spark: SparkSession = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from tessera.session import shared_root

    shared_root(spark)
    keys = [F.col(by), *[F.col(c) for c in order]]
    tmp = {name: f"__v_{name}" for name in values}
    placed = (
        df.select("*", *[F.coalesce(v, F.lit(0)).alias(tmp[k]) for k, v in values.items()])
        .repartitionByRange(n, *keys)
        .withColumn("__pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_w = Window.partitionBy("__pid", by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.select(
        "*", *[F.coalesce(F.sum(t).over(local_w), F.lit(0)).alias(f"__l_{k}") for k, t in tmp.items()]
    )
    slices = placed.groupBy("__pid", by).agg(*[F.sum(t).alias(f"__t_{k}") for k, t in tmp.items()])
    shift_w = Window.partitionBy(by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    shifts = slices.select(
        "__pid", by, *[F.coalesce(F.sum(f"__t_{k}").over(shift_w), F.lit(0)).alias(f"__s_{k}") for k in tmp]
    )
    out = join_null_safe(local, shifts, ["__pid", by])
    for k in tmp:
        out = out.withColumn(k, F.col(f"__s_{k}") + F.col(f"__l_{k}"))
    drop = ["__pid", *tmp.values(), *[f"__l_{k}" for k in tmp], *[f"__s_{k}" for k in tmp]]
    return out.drop(*drop)


def running_sum_before(
    df: DataFrame,
    by: str,
    order: list[str],
    value: Column,
    out: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``by`` before this one."""
    return running_sums_before(df, by, order, {out: value}, num_partitions)
