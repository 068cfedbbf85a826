"""Consumer offsets for a partitioned message log.

A log record is identified by (topic, partition, offset).  These operators
decide where a consumer group resumes, record the offset range each batch
consumed, and fold a finished run's end positions into the saved store.
All of them are aggregates and joins over tables with one row per log
partition or per saved mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.versions import current_rows, replace_groups


def log_ranges(log: DataFrame) -> DataFrame:
    """Per (topic, partition): earliest retained offset and latest (largest + 1)."""
    return log.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("latest")
    )


def latest_marks(marks: DataFrame) -> DataFrame:
    """Per (group, topic, partition): the most recent save; ties go to the larger offset."""
    best = marks.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("saved_at", "offset")).alias("__m")
    )
    return best.select(
        "group_id", "topic", "partition",
        F.col("__m.offset").alias("offset"), F.col("__m.saved_at").alias("saved_at"),
    )


def reconcile(log: DataFrame, marks: DataFrame, group: str) -> DataFrame:
    """Resume offset per log partition for ``group``.

    The larger of the saved offset and the earliest retained one; the
    latest offset when nothing was saved.  Marks of partitions absent from
    the log are ignored.
    """
    saved = latest_marks(marks.where(F.col("group_id") == group)).select(
        "topic", "partition", F.col("offset").alias("saved")
    )
    r = log_ranges(log).join(saved, ["topic", "partition"], "left")
    return r.select(
        "topic",
        "partition",
        F.when(F.col("saved").isNotNull(), F.greatest("saved", "earliest"))
        .otherwise(F.col("latest"))
        .alias("offset"),
    )


def batch_slot(ts, seconds: int = 5):
    """Start of the ``seconds``-long slot a timestamp falls in, from the epoch."""
    micros = F.unix_micros(ts)
    slot = F.floor(micros / F.lit(seconds * 1_000_000))
    return F.timestamp_micros(slot * F.lit(seconds * 1_000_000))


def ledger(log: DataFrame, seconds: int = 5, ts: str = "ts") -> DataFrame:
    """Offset range [from, until) consumed per (batch slot, topic, partition)."""
    return (
        log.withColumn("batch_start", batch_slot(F.col(ts), seconds))
        .groupBy("batch_start", "topic", "partition")
        .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))
    )


OFFSET_STORE = "group_id string, topic string, partition int, offset bigint"


def commit(store: str, marks: DataFrame, ends: DataFrame, group: str) -> DataFrame:
    """Record in the table at ``store`` that ``group`` finished at ``ends`` (topic, partition, offset).

    Returns the store's rows, one per (group, topic, partition).  An empty
    store first takes over the latest of ``marks``.  Rows of other groups and
    partitions stay, and committing the same ends again changes nothing.
    """
    spark, keys = marks.sparkSession, ["group_id", "topic", "partition"]
    if current_rows(spark, store, OFFSET_STORE, keys).isEmpty():
        replace_groups(latest_marks(marks).select(*keys, "offset"), store)
    replace_groups(ends.select(F.lit(group).alias("group_id"), "topic", "partition", "offset"), store)
    return current_rows(spark, store, OFFSET_STORE, keys)


def consumer_lag(log: DataFrame, marks: DataFrame) -> DataFrame:
    """Records that each group still has to read in each log partition, and since when the oldest waits.

    The groups' next offsets cut a partition into stretches.  Each record is
    counted once, in its stretch, and a group has before it all stretches from
    its own on; so the log isn't copied for every group.  Copies of a record
    count once.
    """
    ends = log_ranges(log)
    saved = latest_marks(marks).select("group_id", "topic", "partition", F.col("offset").alias("saved"))
    # Every group has a row for every log partition, so their names are few next to the result.
    names = F.array(*(F.lit(name) for (name,) in marks.select("group_id").distinct().collect())).cast("array<string>")
    each = ends.withColumn("group_id", F.explode(names))
    resume = each.join(saved, ["group_id", "topic", "partition"], "left").select(
        "group_id", "topic", "partition", F.when(F.col("saved").isNotNull(), F.greatest("saved", "earliest")).otherwise(F.col("latest")).alias("next_offset")
    )
    cuts = resume.groupBy("topic", "partition").agg(F.sort_array(F.collect_set("next_offset")).alias("cuts"))
    records = log.groupBy("topic", "partition", "offset").agg(F.min("ts").alias("ts"))
    stretches = (
        records.join(cuts, ["topic", "partition"])
        .withColumn("cut", F.array_max(F.filter("cuts", lambda cut: cut <= F.col("offset"))))
        .where("cut IS NOT NULL")
        .groupBy("topic", "partition", "cut")
        .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("ts"))
    )
    ahead = stretches.groupBy("topic", "partition").agg(F.collect_list(F.struct("cut", "n", "ts")).alias("stretches"))
    mine = F.filter("stretches", lambda s: s["cut"] >= F.col("next_offset"))
    return resume.join(ahead, ["topic", "partition"], "left").select(
        "group_id",
        "topic",
        "partition",
        "next_offset",
        F.coalesce(F.aggregate(mine, F.lit(0).cast("bigint"), lambda n, s: n + s["n"]), F.lit(0)).alias("unread"),
        F.array_min(F.transform(mine, lambda s: s["ts"])).alias("oldest_unread"),
    )
