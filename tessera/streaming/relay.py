"""Relaying a partitioned message log between topics.

The relay reads records with the log's columns (key, value, topic,
partition, offset), drops the key and writes the value to the sink topic.
With Spark's Kafka connector the source and sink are ``format("kafka")``;
any streaming DataFrame with the same columns (a file-backed log, say)
works the same way, which is how the relay is exercised without brokers.

Delivery is at least once towards a message log and exactly once towards a
file sink: every micro-batch is written to its own ``batch_id`` folder with
overwrite, and the offset ledger and offset store are updated in the same
micro-batch, after the records.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import affix
from tessera.operators import offsets
from tessera.streaming.runner import read_batches


def kafka_stream(spark: SparkSession, brokers: str, topics: str, starting: str = "latest") -> DataFrame:
    """A Kafka topic stream with string key and value (needs the Kafka connector)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
        .load()
        .select(F.col("key").cast("string"), F.col("value").cast("string"), "topic", "partition", "offset")
    )


def kafka_sink_options(brokers: str, topic: str, checkpoint: str) -> dict[str, str]:
    """Writer options for a keyless Kafka sink."""
    return {"kafka.bootstrap.servers": brokers, "topic": topic, "checkpointLocation": checkpoint}


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines received on a text socket (for demonstrations; not fault tolerant)."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def starting_offsets_json(resume: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON from (topic, partition, offset) rows.

    Collects one row per log partition, a count bounded by the topic layout.
    """
    spec: dict[str, dict[str, int]] = {}
    for r in resume.select("topic", "partition", "offset").collect():
        spec.setdefault(r["topic"], {})[str(r["partition"])] = int(r["offset"])
    return json.dumps(spec)


def relay_records(log: DataFrame, sink_topic: str, prefix: str | None = None) -> DataFrame:
    """Keyless sink records: value (optionally prefixed; null reads 'null' then), target topic.

    The source position travels along as ``source_partition`` and
    ``source_offset`` (Kafka headers when the sink is a topic).
    """
    value = affix("value", prefix) if prefix is not None else F.col("value")
    return log.select(
        F.lit(None).cast("string").alias("key"),
        value.alias("value"),
        F.lit(sink_topic).alias("topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )


RELAYED_SCHEMA = "key string, value string, topic string, source_partition int, source_offset bigint"


def relay(log: DataFrame, sink_topic: str, out: str, checkpoint: str, prefix: str | None = None) -> DataFrame:
    """Relay every record of the ``log`` stream to ``sink_topic`` stored under ``out``.

    Returns the sink's records reduced to one per source position.
    """
    spark = log.sparkSession
    records = relay_records(log, sink_topic, prefix)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/records/batch_id={batch_id}")

    q = (
        records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    stored = read_batches(spark, f"{out}/records", RELAYED_SCHEMA)
    return stored.dropDuplicates(["source_partition", "source_offset"]).select(
        "source_partition", "source_offset", "value"
    )


def resumable_relay(
    log: DataFrame,
    resume: DataFrame,
    group: str,
    sink_topic: str,
    out: str,
    checkpoint: str,
    prefix: str = "result:",
) -> DataFrame:
    """Relay from reconciled start offsets, keeping a ledger and committing end offsets.

    ``resume`` holds (topic, partition, offset) start positions; records
    before them are skipped by a join against that small table (one row per
    log partition).  Each micro-batch writes, in order: its records, its
    ledger rows (from, until) per partition, and the offset store with the
    group's exclusive end offsets merged in.  All three are folders named by
    batch id and written with overwrite, so a retried micro-batch replaces
    its own output; the checkpoint decides where a restart resumes.

    The start positions of the first run are kept under ``out`` and hold for
    all later runs, as "latest" would otherwise move past records that came
    while the relay was down.  A partition that is new to the log later on
    is relayed from its first record.
    """
    spark = log.sparkSession
    try:
        starts = spark.read.parquet(f"{out}/starts")
    except AnalysisException:
        resume.select("topic", "partition", F.col("offset").alias("__start")).write.parquet(f"{out}/starts")
        starts = spark.read.parquet(f"{out}/starts")
    topics = starts.select("topic").distinct()
    # Bounded side: one row per log partition.
    kept = (
        log.join(F.broadcast(topics), "topic")
        .join(F.broadcast(starts), ["topic", "partition"], "left")
        .where(F.col("offset") >= F.coalesce("__start", F.lit(0)))
    )
    kept = kept.select("key", "value", "topic", "partition", "offset")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        relay_records(batch, sink_topic, prefix).write.mode("overwrite").parquet(
            f"{out}/records/batch_id={batch_id}"
        )
        led = batch.groupBy("topic", "partition").agg(
            F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")
        )
        led.write.mode("overwrite").parquet(f"{out}/ledger/batch_id={batch_id}")
        # Commit: the exclusive end offsets this micro-batch reached.
        spark.read.parquet(f"{out}/ledger/batch_id={batch_id}").select(
            F.lit(group).alias("group_id"), "topic", "partition", F.col("until_offset").alias("offset")
        ).write.mode("overwrite").parquet(f"{out}/commits/batch_id={batch_id}")
        batch.unpersist()

    q = kept.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each).trigger(availableNow=True).start()
    q.awaitTermination()
    stored = read_batches(spark, f"{out}/records", RELAYED_SCHEMA)
    return stored.dropDuplicates(["source_partition", "source_offset"]).select(
        "source_partition", "source_offset", "value"
    )


def committed_offsets(spark: SparkSession, out: str) -> DataFrame:
    """The latest committed end offset per (group, topic, partition) of a relay."""
    commits = read_batches(spark, f"{out}/commits", "group_id string, topic string, partition int, offset bigint")
    return commits.groupBy("group_id", "topic", "partition").agg(F.max("offset").alias("offset"))
