"""Running a streaming query to the end of its available input, idempotently.

Streaming jobs here write through ``foreachBatch`` into a folder per
micro-batch (``batch_id=<n>``) with overwrite, so a retried micro-batch
replaces its own output and never doubles it; the checkpoint records which
micro-batches committed, so a restart resumes after the last one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_batch(out: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer putting each micro-batch into ``out/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def run_foreach_batch(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    out: str,
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
) -> StreamingQuery:
    """Apply ``transform`` to every micro-batch and store it under ``out``.

    With ``available_now`` the call returns once all input available at the
    start has been processed.
    """
    sink = write_batch(out)

    def each(batch: DataFrame, batch_id: int) -> None:
        sink(transform(batch), batch_id)

    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(each)
    return _run(w, available_now)


def run_stateful(
    result: DataFrame, out: str, checkpoint: str, output_mode: str, available_now: bool = True
) -> StreamingQuery:
    """Run a stateful streaming result, storing every emitted micro-batch under ``out``."""
    w = (
        result.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch(out))
    )
    return _run(w, available_now)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    q = writer.trigger(processingTime="0 seconds").start()
    q.processAllAvailable()
    q.stop()
    return q


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All stored micro-batches, with their ``batch_id``; empty when none ran."""
    reader = spark.read.schema(f"{schema}, batch_id bigint")
    try:
        return reader.parquet(out)
    except AnalysisException:
        # No micro-batch had rows, so the folder was never created.
        return spark.createDataFrame([], f"{schema}, batch_id bigint")


def latest_per_key(batches: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For update-mode output: each key's values from the last micro-batch that emitted it."""
    last = F.max_by(F.struct(*values), "batch_id").alias("__last")
    return batches.groupBy(*keys).agg(last).select(*keys, *[F.col(f"__last.{v}").alias(v) for v in values])


def console_sink(stream: DataFrame, num_rows: int = 10, output_mode: str = "append") -> StreamingQuery:
    """Print the first ``num_rows`` rows of every micro-batch (for inspection)."""
    return (
        stream.writeStream.format("console").outputMode(output_mode)
        .option("numRows", str(num_rows)).option("truncate", "false").start()
    )
