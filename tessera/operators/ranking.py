"""Top-k and rank operators that survive a hot group.

``Window.partitionBy(group)`` sends a whole group to one task; when one group
holds a third of the rows, that task holds a third of the table.  The
operators here rank inside salted sub-groups first, keep only bounded
candidate sets, and finish on those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.layout import join_null_safe

DEFAULT_SALT_BUCKETS = 64


def top_k_ranked(
    df: DataFrame,
    by: list[str],
    value: str,
    k: int,
    rank_col: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """Rows whose rank within ``by`` is at most ``k``, with that rank.

    rank = 1 + the number of rows of the group with a strictly larger
    ``value``; ties at the boundary all appear.  Rows with a null ``value``
    take no part.  Steps:

    1. per (group, salt bucket) keep the k largest values (row numbers, ties
       broken arbitrarily): their union holds the group's k largest values;
    2. per group the k-th largest value among those candidates is the cut;
    3. rows at or above the cut are the answer (a group with fewer than k
       rows keeps all), and their rank counts strictly larger values among
       rows at or above the cut, which are at most k distinct values.
    """
    if buckets is None:
        # At least one bucket per shuffle task, so a hot group spreads over all tasks.
        shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        buckets = max(DEFAULT_SALT_BUCKETS, shuffle)
    rows = df.where(F.col(value).isNotNull())
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(buckets))
    salted = rows.withColumn("__salt", salt)
    w_bucket = Window.partitionBy(*by, "__salt").orderBy(F.col(value).desc())
    cand = (
        salted.select(*by, value, "__salt")
        .withColumn("__rn", F.row_number().over(w_bucket))
        .where(F.col("__rn") <= k)
    )
    w_group = Window.partitionBy(*by).orderBy(F.col(value).desc())
    cuts = (
        cand.withColumn("__rn2", F.row_number().over(w_group))
        .where(F.col("__rn2") == k)
        .select(*by, F.col(value).alias("__cut"))
    )
    kept = join_null_safe(rows, cuts, by, "left").where(
        F.col("__cut").isNull() | (F.col(value) >= F.col("__cut"))
    ).drop("__cut")
    counts = kept.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__c"))
    w_rank = Window.partitionBy(*by).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.select(
        *by, value, (F.coalesce(F.sum("__c").over(w_rank), F.lit(0)) + 1).cast("int").alias(rank_col)
    )
    return join_null_safe(kept, ranks, by + [value], "inner")
