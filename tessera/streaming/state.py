"""Keyed stream state: running totals, per-occurrence running counts, dedup.

State lives in the checkpoint's state store, or in tables beside the output, so
a restarted query resumes with the totals and seen positions it had committed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import escape_controls, explode_tokens, unescape_controls
from tessera.operators.layout import running_sum_before
from tessera.operators.offsets import batch_slot
from tessera.session import ship_package
from tessera.streaming.runner import latest_per_key, read_batches, run_foreach_batch, run_stateful, write_batch


def running_totals(lines: DataFrame, out: str, checkpoint: str, sep: str = " ", available_now: bool = True) -> DataFrame:
    """Every word's total so far, re-emitted whole at each micro-batch (complete mode).

    Returns the totals emitted by the last micro-batch stored under ``out``.
    """
    spark = lines.sparkSession
    tokens = explode_tokens(lines.where(F.col("value").isNotNull()).select("value"), "value", sep)
    totals = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("total"))
    run_stateful(totals, out, checkpoint, "complete", available_now)
    stored = read_batches(spark, out, "word string, total bigint")
    last = stored.agg(F.max("batch_id").alias("batch_id"))
    return stored.join(last, "batch_id").select("word", "total")


def _summed_counts(batches: int) -> list[int]:
    """The fewest stored count tables that together cover the first ``batches`` micro-batches.

    Table i covers as many micro-batches, up to the i-th, as the largest power
    of two that divides i.
    """
    tables = []
    while batches:
        tables.append(batches)
        batches -= batches & -batches
    return tables


def running_per_occurrence(lines: DataFrame, out: str, checkpoint: str, sep: str = " ") -> DataFrame:
    """For every token occurrence: the word's count up to and including it.

    Lines are taken by (arrived_at, seq), tokens by position; identical lines
    are taken whole, one after the other.  Within a micro-batch the count is a
    prefix sum over range-partitioned occurrences, so a frequent word is spread
    over many tasks.  Each word's count from before comes first in its range.
    Counts are stored so that a micro-batch reads few tables, however many
    came before it, and a retried one replaces its own.
    """
    spark = lines.sparkSession
    counts_schema = "word string, n bigint"

    def number(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.where(F.col("value").isNotNull()).select(
            "arrived_at", "seq", F.monotonically_increasing_id().alias("line"), "value"
        )
        tokens = explode_tokens(rows, "value", sep, pos="pos").select("word", "arrived_at", "seq", "line", "pos")
        counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))

        def stored_counts(tables: list[int]) -> DataFrame:
            if not tables:
                return session.createDataFrame([], counts_schema)
            return session.read.schema(counts_schema).parquet(*(f"{out}/counts/{i}" for i in tables))

        earlier = _summed_counts(batch_id)
        this = batch_id + 1
        covered = [i for i in earlier if i > this - (this & -this)]
        summed = counts.unionByName(stored_counts(covered)).groupBy("word").agg(F.sum("n").alias("n"))
        summed.write.mode("overwrite").parquet(f"{out}/counts/{this}")

        before = stored_counts(earlier).join(counts, "word", "left_semi")
        both = tokens.select("*", F.lit(1).alias("n"), F.lit(True).alias("is_new")).unionByName(
            before.select("word", "n", F.lit(False).alias("is_new")), allowMissingColumns=True
        )
        order = ["is_new", "arrived_at", "seq", "line", "pos"]
        numbered = running_sum_before(both, "word", order, F.col("n"), "before").where("is_new")
        write_batch(f"{out}/records")(
            numbered.select("word", "seq", "pos", (F.col("before") + 1).alias("running_total")), batch_id
        )

    q = (
        lines.writeStream.foreachBatch(number).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return read_batches(spark, f"{out}/records", "word string, seq bigint, pos int, running_total bigint").drop("batch_id")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def dedup_positions(log: DataFrame, out: str, checkpoint: str, keys: list[str]) -> DataFrame:
    """Pass each log position once: later deliveries of a seen position are dropped.

    Every position stays known, so a first delivery passes however late it
    comes.  The positions are kept on disk, in the checkpoint's state store.
    """
    spark = log.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DISK_STORE)
    try:
        q = (
            log.dropDuplicates(keys).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).option("path", out)
            .trigger(availableNow=True).start()
        )
        q.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)
    return spark.read.schema(log.schema).parquet(out)


def _slot_folder(ts: str, seconds: int, prefix: str, suffix: str):
    """Name of the folder for a row's slot: prefix-<slot start in ms>.suffix."""
    end = F.lit("." + suffix if suffix else "")
    return F.format_string("%s-%d%s", F.lit(prefix), F.unix_millis(batch_slot(F.col(ts), seconds)), end).alias("folder")


def _save_folders(
    rows: DataFrame, lines_of: Callable[[DataFrame], DataFrame], out: str, checkpoint: str
) -> DataFrame:
    """Save the lines (folder, value) that ``lines_of`` makes of every micro-batch as text files, and read them back.

    A folder has one file per micro-batch that brought lines for it, named for
    that micro-batch; a retried one replaces its own files.
    """
    spark = rows.sparkSession
    ship_package(spark)

    def save(batch: DataFrame, batch_id: int) -> None:
        def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, root = fs.FileSystem.from_uri(out)
            rows = (row for part in parts for row in zip(*(c.to_pylist() for c in part.columns)))
            for folder, lines in groupby(rows, itemgetter(0)):
                store.create_dir(f"{root}/{folder}")
                with store.open_output_stream(f"{root}/{folder}/lines-{batch_id}.txt") as file:
                    for _, value in lines:
                        file.write(f"{value}\n".encode())
            yield from ()

        # One task writes all of a folder's lines, so that they make one file.
        dealt = lines_of(batch).repartition("folder").sortWithinPartitions("folder")
        dealt.mapInArrow(write, "folder string").write.format("noop").mode("overwrite").save()

    q = (
        rows.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    try:
        read = spark.read.option("recursiveFileLookup", "true").schema("value string").text(out)
    except AnalysisException:
        # No micro-batch had lines, so the folder was never created.
        return spark.createDataFrame([], "folder string, value string")
    return read.select(F.element_at(F.split("_metadata.file_path", "/"), -2).alias("folder"), "value")


def batch_folders(lines: DataFrame, out: str, checkpoint: str, prefix: str, suffix: str, ts: str = "arrived_at",
                  seconds: int = 5) -> DataFrame:
    """Save each arrival slot's values in its own text folder prefix-<slot ms>.suffix.

    Returns (folder, value) for every line read back.
    """
    named = lines.where(F.col("value").isNotNull()).select(_slot_folder(ts, seconds, prefix, suffix), "value")
    return _save_folders(named, lambda batch: batch, out, checkpoint)


def key_count_folders(records: DataFrame, out: str, checkpoint: str, prefix: str, suffix: str, ts: str = "ts",
                      seconds: int = 5) -> DataFrame:
    """Save how often each key occurs in a slot as key/value text, one folder per slot, and merge the counts by hour.

    A line is the key, a tab and the count, with tabs, line ends and
    backslashes in the key escaped.  If several micro-batches bring records of
    one slot, each adds a file to its folder.  Records without a key or time
    are left out.  Returns (hour_start, counts) with one map of all keys per
    UTC hour, added up from the saved folders.
    """
    named = records.where(F.col("key").isNotNull() & F.col(ts).isNotNull()).select(
        _slot_folder(ts, seconds, prefix, suffix), "key"
    )

    def lines(batch: DataFrame) -> DataFrame:
        counts = batch.groupBy("folder", "key").count()
        return counts.select("folder", F.concat(escape_controls("key"), F.lit("\t"), "count").alias("value"))

    saved = _save_folders(named, lines, out, checkpoint)
    slot = F.substring("folder", len(prefix) + 2, 1 << 30)
    millis = F.substring_index(slot, ".", 1).cast("bigint")
    return (
        saved.select(
            F.timestamp_millis(F.floor(millis / 3_600_000) * 3_600_000).alias("hour_start"),
            unescape_controls(F.substring_index("value", "\t", 1)).alias("key"),
            F.substring_index("value", "\t", -1).cast("bigint").alias("n"),
        )
        .groupBy("hour_start", "key")
        .agg(F.sum("n").alias("n"))
        .groupBy("hour_start")
        .agg(F.map_from_entries(F.collect_list(F.struct("key", "n"))).alias("counts"))
    )


def latest_messages(log: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keep each key's newest record per topic, updated with every micro-batch.

    The newest record has the largest ts, then partition, then offset; one that
    comes after a newer one changes nothing, however late.  The state store
    holds one record per topic and key, and each micro-batch writes only the
    rows it changed, so restarts and any cut of the log give the same table.
    Records without a key are left out.
    """
    newest = F.max(F.struct("ts", "partition", "offset", "value")).alias("m")
    found = log.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(newest)
    columns = ["value", "ts", "partition", "offset"]
    run_stateful(found.select("topic", "key", *(f"m.{c}" for c in columns)), out, checkpoint, "update")
    changes = read_batches(
        log.sparkSession, out, "topic string, key string, value string, ts timestamp, partition int, offset bigint"
    )
    return latest_per_key(changes, ["topic", "key"], columns)


MERGE_LOCALLY = "spark.sql.sessionWindow.merge.sessions.in.local.partition"


def account_sessions(records: DataFrame, out: str, checkpoint: str, gap_seconds: int) -> DataFrame:
    """Group every key's records into sessions that end when nothing follows for longer than the gap.

    Each micro-batch adds the sessions that its own records make, and reading
    joins those no further apart than the gap.  So a late record can still
    lengthen a session or join two, and open sessions outlast a restart.
    ``records`` must come without copies; those without a key are left out.
    """
    gap = gap_seconds * 1_000_000

    def sessions(batch: DataFrame) -> DataFrame:
        # A record exactly one gap later still belongs to the session, while Spark's windows end before it.
        window = F.session_window("ts", f"{gap + 1} microseconds")
        # A busy key's records become sessions before they are shuffled.
        batch.sparkSession.conf.set(MERGE_LOCALLY, "true")
        return (
            batch.where(F.col("key").isNotNull())
            .groupBy("key", window.alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"))
            .select("key", F.unix_micros("w.start").alias("first"), (F.unix_micros("w.end") - gap - 1).alias("last"), "messages")
        )

    run_foreach_batch(records, sessions, out, checkpoint)
    parts = read_batches(records.sparkSession, out, "key string, first bigint, last bigint, messages bigint")
    in_order = Window.partitionBy("key").orderBy("first", "last", "batch_id")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") - reached > gap, F.lit(True))
    return (
        parts.withColumn("opens", opens.cast("int"))
        .withColumn("session", F.sum("opens").over(in_order))
        .groupBy("key", "session")
        .agg(
            F.timestamp_micros(F.min("first")).alias("session_start"),
            F.timestamp_micros(F.max("last")).alias("session_end"),
            F.sum("messages").alias("messages"),
        )
        .drop("session")
    )
