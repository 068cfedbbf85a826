"""Streaming word counts: per arrival batch, tumbling and sliding windows.

A line's arrival batch is the 5-second slot of its arrival time.  Per-batch
counts are stateless: every micro-batch counts its own (slot, word) pairs,
and partial counts of a slot that spans two micro-batches are added on
read.  Window counts are sums of such slots, so no line is ever too late.  Only
the punctual counts keep state, bounded by a watermark that drops late lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import explode_tokens
from tessera.operators.offsets import batch_slot
from tessera.streaming.runner import latest_per_key, read_batches, run_foreach_batch, run_stateful


def slot_tokens(lines: DataFrame, ts: str, value: str = "value", sep: str = " ", seconds: int = 5) -> DataFrame:
    """(batch_start, word) per token of every non-null line."""
    with_slot = lines.where(F.col(value).isNotNull()).select(
        batch_slot(F.col(ts), seconds).alias("batch_start"), value
    )
    return explode_tokens(with_slot, value, sep).select("batch_start", "word")


def count_per_slot(tokens: DataFrame) -> DataFrame:
    """Occurrences per (batch_start, word) within one micro-batch."""
    return tokens.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))


def batch_word_counts(
    lines: DataFrame, out: str, checkpoint: str, ts: str = "arrived_at", sep: str = " ", seconds: int = 5
) -> DataFrame:
    """Word counts within each arrival slot of a line stream; nothing carries over."""
    spark = lines.sparkSession
    run_foreach_batch(slot_tokens(lines, ts, "value", sep, seconds), count_per_slot, out, checkpoint)
    stored = read_batches(spark, out, "batch_start timestamp, word string, count bigint")
    return stored.groupBy("batch_start", "word").agg(F.sum("count").alias("count"))


def modulo_histogram(
    records: DataFrame, out: str, checkpoint: str, number: str = "seq", ts: str = "arrived_at", m: int = 10,
    seconds: int = 5,
) -> DataFrame:
    """Per arrival slot, records per remainder of ``number`` mod m (sign of the number)."""
    spark = records.sparkSession
    keyed = records.select(
        batch_slot(F.col(ts), seconds).alias("batch_start"), (F.col(number) % m).alias("remainder")
    )

    def per_batch(b: DataFrame) -> DataFrame:
        return b.groupBy("batch_start", "remainder").agg(F.count(F.lit(1)).alias("count"))

    run_foreach_batch(keyed, per_batch, out, checkpoint)
    stored = read_batches(spark, out, "batch_start timestamp, remainder bigint, count bigint")
    return stored.groupBy("batch_start", "remainder").agg(F.sum("count").alias("count"))


def window_word_counts(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    ts: str = "arrived_at",
    size_s: int = 5,
    slide_s: int | None = None,
    sep: str = " ",
) -> DataFrame:
    """Word counts per time window of ``ts``: tumbling, or sliding every ``slide_s`` seconds.

    Each micro-batch counts its own words per pane (a window as long as the
    slide), and a window's count is the sum of its panes over all
    micro-batches.  There is no state and no watermark, so a line counts
    however late it comes, and a token is counted once, not once per window.
    """
    slide_s = slide_s or size_s
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    panes = batch_word_counts(lines, out, checkpoint, ts, sep, slide_s)
    start = F.explode(F.array(*[F.lit(k * slide_s) for k in range(size_s // slide_s)]))
    return (
        panes.select("word", "count", "batch_start", start.alias("back"))
        .select(
            F.timestamp_seconds(F.unix_seconds("batch_start") - F.col("back")).alias("window_start"), "word", "count"
        )
        .groupBy("window_start", "word")
        .agg(F.sum("count").alias("count"))
        .select(
            "window_start",
            F.timestamp_seconds(F.unix_seconds("window_start") + size_s).alias("window_end"),
            "word",
            "count",
        )
    )


def punctual_word_counts(
    lines: DataFrame, out: str, checkpoint: str, ts: str, size: str, delay: str, sep: str = " "
) -> DataFrame:
    """Word counts per window of ``ts`` over lines that come in time.

    The watermark trails the newest ``ts`` seen by ``delay``.  Lines of
    windows that it has passed are dropped, and the windows leave the state.
    Returns each (window, word)'s final count.
    """
    spark = lines.sparkSession
    rows = lines.where(F.col("value").isNotNull()).withWatermark(ts, delay)
    tokens = explode_tokens(rows.select(ts, "value"), "value", sep).select(ts, "word")
    counts = tokens.groupBy(F.window(ts, size).alias("w"), "word").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"
    )
    run_stateful(counts, out, checkpoint, "update")
    stored = read_batches(
        spark, out, "window_start timestamp, window_end timestamp, word string, count bigint"
    )
    return latest_per_key(stored, ["window_start", "word"], ["window_end", "count"]).select(
        "window_start", "window_end", "word", "count"
    )


def file_batch_word_counts(
    spark: SparkSession,
    folder: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int = 1000,
    sep: str = " ",
) -> DataFrame:
    """Word counts per file over text files appearing in a watched folder.

    Each file is one batch, keyed by its file name (``batch`` column); the
    checkpoint remembers which files were read, so every file is counted
    exactly once, also across restarts.  All lines of a file are read in the
    same micro-batch, so per-file counts need no state.
    """
    lines = (
        spark.readStream.schema("value string")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .text(folder)
        .select("value", F.col("_metadata.file_name").alias("batch"))
    )
    tokens = explode_tokens(lines.where(F.col("value").isNotNull()), "value", sep).select("batch", "word")

    def per_batch(b: DataFrame) -> DataFrame:
        return b.groupBy("batch", "word").agg(F.count(F.lit(1)).alias("count"))

    run_foreach_batch(tokens, per_batch, out, checkpoint)
    stored = read_batches(spark, out, "batch string, word string, count bigint")
    return stored.groupBy("batch", "word").agg(F.sum("count").alias("count"))
