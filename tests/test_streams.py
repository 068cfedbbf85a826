"""Stream jobs: final results against SQL statements, restarts against one pass."""

import os

import pytest

from tessera.plans import streams

from compare import assert_same, rows_of

EXACT = [
    ("stream_batch_word_count", ["batch_start", "word", "count"]),
    ("custom_source_word_count", ["batch_start", "word", "count"]),
    ("stream_tumbling_count", ["window_start", "window_end", "word", "count"]),
    ("stream_sliding_count", ["window_start", "window_end", "word", "count"]),
    ("stream_sliding_incremental", ["window_start", "window_end", "word", "count"]),
    ("stream_modulo_histogram", ["batch_start", "remainder", "count"]),
    ("stream_running_totals", ["word", "total"]),
    ("stream_running_per_record", ["word", "seq", "pos", "running_total"]),
    ("stream_batch_files", ["folder", "value"]),
    ("stream_key_count_files", ["hour_start", "counts"]),
    ("stream_dedup_deliveries", ["topic", "partition", "offset", "key", "value", "ts"]),
    ("kafka_value_relay", ["source_partition", "source_offset", "value"]),
    ("kafka_prefixed_relay", ["source_partition", "source_offset", "value"]),
]


@pytest.mark.parametrize("name,columns", EXACT)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, columns):
    data_dir = request.getfixturevalue(which)
    df = getattr(streams, name)(spark, data_dir)
    assert_same(df, data_dir, getattr(streams, name.upper() + "_SQL"), columns)


def test_event_time_counts_bounded_by_sent_windows(spark, small_dir):
    df = streams.stream_event_time_counts(spark, small_dir)
    assert df.columns == ["window_start", "window_end", "word", "count"]
    rows = df.collect()
    assert rows
    assert all((r["window_end"] - r["window_start"]).total_seconds() == 15 for r in rows)
    assert all(r["count"] > 0 for r in rows)


def test_event_time_counts_keep_punctual_lines_of_files_taken_together(spark, tmp_path):
    # Made-up lines: each part of the feed has two files, the later one written first.
    for minute in (10, 0, 30, 20):
        spark.sql(
            f"SELECT id AS seq, timestamp'2026-01-01' + make_interval(0, 0, 0, 0, 0, {minute}, id) AS sent_at, 'a b' AS value FROM range(60)"
        ).selectExpr("seq", "sent_at", "sent_at AS arrived_at", "value").coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed_lines.parquet")
    rows = streams.stream_event_time_counts(spark, str(tmp_path), 2).collect()
    assert sum(r["count"] for r in rows) == 4 * 60 * 2
