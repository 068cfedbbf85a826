"""Message-log jobs over ``message_log`` and ``offset_marks``: counts and offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators import offsets
from tessera.session import work_dir
from tessera.sources.tables import read_table
from tessera.sources.versions import current_rows, replace_groups

GROUP = "relay-main"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "message_log")


def key_frequency_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each non-null message key, merged from per-task partial counts."""
    log = _log(spark, data_dir).where(F.col("key").isNotNull())
    return log.groupBy("key").agg(F.count(F.lit(1)).alias("count"))


KEY_FREQUENCY_MAP_SQL = """
SELECT key, CAST(COUNT(*) AS BIGINT) AS count FROM message_log WHERE key IS NOT NULL GROUP BY key
"""

# Keys counted on the side while the log is copied.
OBSERVED_KEYS = ["acct-000001", "acct-000002", "acct-000003"]


def observe_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the log to a folder, counting chosen keys in the same pass.

    The counts are observed metrics of the write itself: they are gathered
    from successful task attempts only and read once the write has finished.
    """
    obs = Observation("observed_keys")
    counted = _log(spark, data_dir).observe(
        obs, *[F.count_if(F.col("key") == k).alias(f"k{i}") for i, k in enumerate(OBSERVED_KEYS)]
    )
    counted.write.mode("overwrite").parquet(work_dir(spark, "observe_key_counts"))
    metrics = obs.get
    rows = [(k, int(metrics[f"k{i}"] or 0)) for i, k in enumerate(OBSERVED_KEYS)]
    return spark.createDataFrame(rows, "key string, count bigint")


OBSERVE_KEY_COUNTS_SQL = """
SELECT k.key, CAST(COUNT(m.key) AS BIGINT) AS count
FROM (VALUES ('acct-000001'), ('acct-000002'), ('acct-000003')) k(key)
LEFT JOIN message_log m ON m.key = k.key GROUP BY k.key
"""


def offsets_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume offset of group 'relay-main' in every log partition."""
    return offsets.reconcile(_log(spark, data_dir), read_table(spark, data_dir, "offset_marks"), GROUP)


_LATEST_MARKS = """
  SELECT group_id, topic, "partition", "offset" FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY saved_at DESC, "offset" DESC) AS rn
    FROM offset_marks) t WHERE rn = 1
"""

OFFSETS_RECONCILE_SQL = f"""
WITH r AS (SELECT topic, "partition", MIN("offset") AS earliest, MAX("offset") + 1 AS latest
           FROM message_log GROUP BY topic, "partition"),
s AS (SELECT * FROM ({_LATEST_MARKS}) m WHERE group_id = 'relay-main')
SELECT r.topic, r."partition",
       CASE WHEN s."offset" IS NOT NULL THEN greatest(s."offset", r.earliest) ELSE r.latest END AS "offset"
FROM r LEFT JOIN s ON r.topic = s.topic AND r."partition" = s."partition"
"""


LEDGER = "batch_start timestamp, topic string, partition int, from_offset bigint, until_offset bigint"


def offsets_ledger(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Offset range consumed per 5-second batch and log partition, written to a lasting table.

    ``table`` is the ledger's folder, a new one if not given.  Batches that it
    holds already are replaced, and all others stay.
    """
    table = table or work_dir(spark, "offsets_ledger")
    replace_groups(offsets.ledger(_log(spark, data_dir), 5), table)
    return current_rows(spark, table, LEDGER, ["batch_start"])


OFFSETS_LEDGER_SQL = """
SELECT to_timestamp(floor(epoch_us(ts) / 5000000) * 5) AS batch_start, topic, "partition",
       MIN("offset") AS from_offset, MAX("offset") + 1 AS until_offset
FROM message_log GROUP BY 1, 2, 3
"""


def offset_commit(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The offset store after group 'relay-main' consumed the whole log.

    ``store`` is the lasting store's folder, a new one if not given.
    """
    store = store or work_dir(spark, "offset_commit")
    ends = offsets.log_ranges(_log(spark, data_dir)).withColumnRenamed("latest", "offset")
    return offsets.commit(store, read_table(spark, data_dir, "offset_marks"), ends, GROUP)


OFFSET_COMMIT_SQL = f"""
WITH k AS ({_LATEST_MARKS}),
n AS (SELECT 'relay-main' AS group_id, topic, "partition", MAX("offset") + 1 AS "offset"
      FROM message_log GROUP BY topic, "partition")
SELECT * FROM n
UNION ALL
SELECT k.* FROM k WHERE NOT EXISTS (
  SELECT 1 FROM n WHERE n.group_id = k.group_id AND n.topic IS NOT DISTINCT FROM k.topic
                    AND n."partition" IS NOT DISTINCT FROM k."partition")
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every consumer group is behind in each partition of the log."""
    return offsets.consumer_lag(read_table(spark, data_dir, "message_log"), read_table(spark, data_dir, "offset_marks"))


CONSUMER_LAG_SQL = """
WITH r AS (SELECT topic, "partition", MIN("offset") AS earliest, MAX("offset") + 1 AS latest FROM message_log GROUP BY ALL),
s AS (SELECT * FROM offset_marks
      QUALIFY ROW_NUMBER() OVER (PARTITION BY group_id, topic, "partition" ORDER BY saved_at DESC, "offset" DESC) = 1),
n AS (SELECT g.group_id, r.topic, r."partition", COALESCE(greatest(s."offset", CASE WHEN s."offset" IS NOT NULL THEN earliest END), latest) AS next_offset
      FROM r CROSS JOIN (SELECT DISTINCT group_id FROM offset_marks) g
      LEFT JOIN s ON s.group_id = g.group_id AND s.topic = r.topic AND s."partition" = r."partition")
SELECT n.*, CAST(COUNT(DISTINCT m."offset") AS BIGINT) AS unread, MIN(m.ts) AS oldest_unread
FROM n LEFT JOIN message_log m ON m.topic = n.topic AND m."partition" = n."partition" AND m."offset" >= n.next_offset
GROUP BY ALL
"""
