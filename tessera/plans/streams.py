"""Stream jobs over ``feed_lines`` (a text line stream) and ``message_log``.

The tables are replayed as streams: the file stream source watches the
table's files, or the replay source serves their rows.  Every
job keeps its checkpoint and output under a fresh folder of the shared
checkpoint directory, runs until the available input is consumed, and
returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import offsets
from tessera.session import work_dir
from tessera.sources.replay import replay_stream
from tessera.sources.tables import SCHEMAS, read_table, read_table_stream, table_path
from tessera.streaming import relay, state, wordcount


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "feed_lines")


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


# Tokens of the feed's non-null values, split on one space like the JVM does.
_FEED_TOKENS = """
  SELECT arrived_at, sent_at, seq,
         to_timestamp(floor(epoch_us(arrived_at) / 5000000) * 5) AS batch_start,
         unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM feed_lines WHERE value IS NOT NULL
"""


def stream_batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts within each 5-second arrival batch of the line stream."""
    out, ck = _dirs(spark, "stream_batch_word_count")
    return wordcount.batch_word_counts(_feed(spark, data_dir), out, ck, "arrived_at", " ", 5)


STREAM_BATCH_WORD_COUNT_SQL = f"""
SELECT batch_start, word, CAST(COUNT(*) AS BIGINT) AS count FROM ({_FEED_TOKENS}) t GROUP BY 1, 2
"""


def custom_source_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch word counts over the feed served by the user-defined replay source."""
    out, ck = _dirs(spark, "custom_source_word_count")
    lines = replay_stream(spark, table_path(data_dir, "feed_lines"), SCHEMAS["feed_lines"])
    return wordcount.batch_word_counts(lines, out, ck, "arrived_at", " ", 5)


CUSTOM_SOURCE_WORD_COUNT_SQL = STREAM_BATCH_WORD_COUNT_SQL


def stream_tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts in 5-second windows of arrival time."""
    out, ck = _dirs(spark, "stream_tumbling_count")
    return wordcount.window_word_counts(_feed(spark, data_dir), out, ck, "arrived_at", 5)


STREAM_TUMBLING_COUNT_SQL = f"""
SELECT batch_start AS window_start, batch_start + INTERVAL 5 SECOND AS window_end, word,
       CAST(COUNT(*) AS BIGINT) AS count
FROM ({_FEED_TOKENS}) t GROUP BY 1, 2, 3
"""


def stream_sliding_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts in 15-second windows sliding every 5 seconds."""
    out, ck = _dirs(spark, "stream_sliding_count")
    return wordcount.window_word_counts(_feed(spark, data_dir), out, ck, "arrived_at", 15, 5)


STREAM_SLIDING_COUNT_SQL = f"""
WITH t AS ({_FEED_TOKENS}),
w AS (SELECT batch_start - to_seconds(k * 5) AS window_start, word
      FROM t, (VALUES (0), (1), (2)) s(k))
SELECT window_start, window_start + INTERVAL 15 SECOND AS window_end, word, CAST(COUNT(*) AS BIGINT) AS count
FROM w GROUP BY 1, 2, 3
"""


def stream_sliding_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 15-second word counts maintained from 5-second panes."""
    out, ck = _dirs(spark, "stream_sliding_incremental")
    return wordcount.window_word_counts(_feed(spark, data_dir), out, ck, "arrived_at", 15, 5)


STREAM_SLIDING_INCREMENTAL_SQL = STREAM_SLIDING_COUNT_SQL


def stream_modulo_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival batch, records per remainder of seq mod 10."""
    out, ck = _dirs(spark, "stream_modulo_histogram")
    return wordcount.modulo_histogram(_feed(spark, data_dir), out, ck, "seq", "arrived_at", 10, 5)


STREAM_MODULO_HISTOGRAM_SQL = """
SELECT to_timestamp(floor(epoch_us(arrived_at) / 5000000) * 5) AS batch_start,
       CAST(seq % 10 AS BIGINT) AS remainder, CAST(COUNT(*) AS BIGINT) AS count
FROM feed_lines GROUP BY 1, 2
"""


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word totals, all re-emitted each batch, kept in the checkpoint."""
    out, ck = _dirs(spark, "stream_running_totals")
    return state.running_totals(_feed(spark, data_dir), out, ck, " ")


STREAM_RUNNING_TOTALS_SQL = f"SELECT word, CAST(COUNT(*) AS BIGINT) AS total FROM ({_FEED_TOKENS}) t GROUP BY word"


def stream_running_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word occurrence, the word's count up to and including it."""
    out, ck = _dirs(spark, "stream_running_per_record")
    return state.running_per_occurrence(_feed(spark, data_dir), out, ck, " ")


def stream_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arrival batch's lines saved to its own folder feed-<ms>.txt, read back."""
    out, ck = _dirs(spark, "stream_batch_files")
    return state.batch_folders(_feed(spark, data_dir), out, ck, "feed", "txt", "arrived_at", 5)


STREAM_BATCH_FILES_SQL = """
SELECT 'feed-' || CAST(floor(epoch_us(arrived_at) / 5000000) * 5000 AS BIGINT) || '.txt' AS folder, value
FROM feed_lines WHERE value IS NOT NULL
"""


def stream_key_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per account, saved as one key/value text folder per five seconds and merged into one map per hour."""
    out, ck = _dirs(spark, "stream_key_count_files")
    return state.key_count_folders(read_table_stream(spark, data_dir, "message_log"), out, ck, "keys", "txt")


STREAM_KEY_COUNT_FILES_SQL = """
SELECT hour_start, map_from_entries(list(row(key, n) ORDER BY key)) AS counts
FROM (SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour_start, key, CAST(COUNT(*) AS BIGINT) AS n
      FROM message_log WHERE key IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2) t
GROUP BY hour_start
"""


def stream_event_time_counts(spark: SparkSession, data_dir: str, n_files: int = 1) -> DataFrame:
    """Word counts in 15-second windows of send time, late lines dropped by a watermark.

    The watermark trails the newest send time seen by two minutes: lines that
    arrive later than that after being sent no longer change their window,
    and windows older than the watermark leave the state store.  Every
    micro-batch takes the ``n_files`` oldest files left, so that the watermark moves on.
    """
    out, ck = _dirs(spark, "stream_event_time_counts")
    return wordcount.punctual_word_counts(
        read_table_stream(spark, data_dir, "feed_lines", n_files), out, ck, "sent_at", "15 seconds", "2 minutes"
    )


def stream_dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log with each (topic, partition, offset) passed once."""
    out, ck = _dirs(spark, "stream_dedup_deliveries")
    log = read_table_stream(spark, data_dir, "message_log")
    return state.dedup_positions(log, out, ck, ["topic", "partition", "offset"])


STREAM_DEDUP_DELIVERIES_SQL = "SELECT DISTINCT * FROM message_log"


def stream_latest_messages(spark: SparkSession, data_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Each account's newest message per topic; the log's files queue up and are taken some at a time."""
    out, ck = _dirs(spark, "stream_latest_messages")
    return state.latest_messages(read_table_stream(spark, data_dir, "message_log", files_per_batch), out, ck)


STREAM_LATEST_MESSAGES_SQL = """
SELECT topic, key, value, ts, "partition", "offset" FROM message_log WHERE key IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY topic, key ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1
"""


def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of activity of every account, which ten quiet minutes end; redelivered messages count once."""
    out, ck = _dirs(spark, "stream_account_sessions")
    log = read_table_stream(spark, data_dir, "message_log").select("topic", "partition", "offset", "key", "ts")
    state.dedup_positions(log, f"{out}/records", f"{ck}/records", ["topic", "partition", "offset"])
    records = spark.readStream.schema(log.schema).parquet(f"{out}/records")
    return state.account_sessions(records, f"{out}/sessions", f"{ck}/sessions", 600)


STREAM_ACCOUNT_SESSIONS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key, ts FROM message_log WHERE key IS NOT NULL),
o AS (SELECT key, ts, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS opens
      FROM m WINDOW w AS (PARTITION BY key ORDER BY ts)),
s AS (SELECT key, ts, SUM(opens) OVER (PARTITION BY key ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM o)
SELECT key, MIN(ts) AS session_start, MAX(ts) AS session_end, CAST(COUNT(*) AS BIGINT) AS messages
FROM s GROUP BY key, session
"""

SOURCE_TOPIC = "orders.in"
SINK_TOPIC = "relay.out"
GROUP = "relay-main"


def kafka_value_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 'orders.in' value relayed keyless to 'relay.out' (file-backed log)."""
    out, ck = _dirs(spark, "kafka_value_relay")
    log = read_table_stream(spark, data_dir, "message_log").where(F.col("topic") == SOURCE_TOPIC)
    return relay.relay(log, SINK_TOPIC, out, ck)


KAFKA_VALUE_RELAY_SQL = """
SELECT DISTINCT "partition" AS source_partition, "offset" AS source_offset, value
FROM message_log WHERE topic = 'orders.in'
"""


def kafka_prefixed_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """'orders.in' values relayed as 'result:<value>' from reconciled offsets, with ledger and commits."""
    out, ck = _dirs(spark, "kafka_prefixed_relay")
    static_log = read_table(spark, data_dir, "message_log")
    marks = read_table(spark, data_dir, "offset_marks")
    resume = offsets.reconcile(static_log, marks, GROUP).where(F.col("topic") == SOURCE_TOPIC)
    log = read_table_stream(spark, data_dir, "message_log").where(F.col("topic") == SOURCE_TOPIC)
    return relay.resumable_relay(log, resume, GROUP, SINK_TOPIC, out, ck, "result:")


KAFKA_PREFIXED_RELAY_SQL = """
WITH r AS (SELECT topic, "partition", MIN("offset") AS earliest, MAX("offset") + 1 AS latest
           FROM message_log GROUP BY topic, "partition"),
s AS (SELECT topic, "partition", "offset" FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY saved_at DESC, "offset" DESC) AS rn
        FROM offset_marks WHERE group_id = 'relay-main') t WHERE rn = 1),
st AS (SELECT r.topic, r."partition",
              CASE WHEN s."offset" IS NOT NULL THEN greatest(s."offset", r.earliest) ELSE r.latest END AS start
       FROM r LEFT JOIN s ON r.topic = s.topic AND r."partition" = s."partition")
SELECT DISTINCT m."partition" AS source_partition, m."offset" AS source_offset,
       'result:' || COALESCE(m.value, 'null') AS value
FROM message_log m JOIN st ON m.topic = st.topic AND m."partition" = st."partition"
WHERE m.topic = 'orders.in' AND m."offset" >= st.start
"""

STREAM_RUNNING_PER_RECORD_SQL = """
WITH l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY seq, arrived_at, sent_at, value) AS copy
           FROM feed_lines WHERE value IS NOT NULL),
k AS (SELECT seq, arrived_at, copy,
             CASE WHEN value = '' THEN ['']
                  WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
                  ELSE string_split(rtrim(value, ' '), ' ') END AS toks FROM l),
t AS (SELECT seq, arrived_at, copy, unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS pos FROM k)
SELECT word, seq, CAST(pos AS INTEGER) AS pos,
       CAST(ROW_NUMBER() OVER (PARTITION BY word ORDER BY arrived_at, seq, copy, pos) AS BIGINT) AS running_total
FROM t
"""
