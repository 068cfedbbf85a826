"""Streams stopped after part of their input and restarted from the checkpoint.

Each test feeds a watched folder in two steps, runs the job after each, and
checks the final result against a one-pass computation over all rows.  The
rows are made up for the test and include empty, all-space and repeated
lines.
"""

import datetime as dt
import os
import tempfile
from collections import Counter

from tessera.sources.replay import replay_stream
from tessera.streaming import relay, state, wordcount

from compare import rows_of

FEED = "seq bigint, sent_at timestamp, arrived_at timestamp, value string"
T0 = dt.datetime(2026, 5, 4, 0, 0, 0)


def _feed_rows():
    words = ["a b a", "b  c", "", "   ", " lead", "c c ", "Z z", "a"]
    rows = []
    for i in range(40):
        at = T0 + dt.timedelta(seconds=3 * i)
        rows.append((i, at - dt.timedelta(seconds=1), at, words[i % len(words)]))
    rows.insert(8, rows[7])  # a line received twice, right after its first copy
    rows.append((99, T0, T0 + dt.timedelta(seconds=200), None))
    return rows


def _tokens(value):
    if value is None:
        return []
    if value == "":
        return [""]
    stripped = value.rstrip(" ")
    return stripped.split(" ") if stripped else []


def _two_step(spark, rows, run):
    base = tempfile.mkdtemp(prefix="restart-")
    watched, out, ck = f"{base}/in", f"{base}/out", f"{base}/ck"
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], FEED).coalesce(1).write.parquet(f"{watched}/part1")
    run(spark.readStream.schema(FEED).parquet(f"{watched}/*"), out, ck)
    spark.createDataFrame(rows[half:], FEED).coalesce(1).write.parquet(f"{watched}/part2")
    return run(spark.readStream.schema(FEED).parquet(f"{watched}/*"), out, ck)


def test_running_totals_survive_restart(spark):
    rows = _feed_rows()
    got = _two_step(spark, rows, lambda s, o, c: state.running_totals(s, o, c))
    want = Counter(t for r in rows for t in _tokens(r[3]))
    assert dict(rows_of(got)) == dict(want)


def test_batch_counts_survive_restart(spark):
    rows = _feed_rows()
    got = _two_step(spark, rows, lambda s, o, c: wordcount.batch_word_counts(s, o, c))
    want = Counter()
    for r in rows:
        slot = int(r[2].replace(tzinfo=dt.timezone.utc).timestamp()) // 5 * 5
        for t in _tokens(r[3]):
            want[(slot, t)] += 1
    got_map = {(int(b.replace(tzinfo=dt.timezone.utc).timestamp()), w): c for b, w, c in rows_of(got)}
    assert got_map == dict(want)


def test_running_per_occurrence_survives_restart(spark):
    rows = _feed_rows()
    got = _two_step(spark, rows, lambda s, o, c: state.running_per_occurrence(s, o, c))
    seen = Counter()
    want = []
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        for pos, t in enumerate(_tokens(r[3])):
            seen[t] += 1
            want.append((t, r[0], pos, seen[t]))
    assert rows_of(got) == sorted(want, key=repr)


def test_dedup_survives_restart(spark):
    schema = "topic string, partition int, offset bigint, key string, value string, ts timestamp"
    rows = [("t", p, o, None if o % 3 else "k", f"v{o}", T0 + dt.timedelta(seconds=o)) for p in range(2) for o in range(10)]
    rows = rows + rows[:5] + rows[12:15]
    base = tempfile.mkdtemp(prefix="dedup-")
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], schema).write.parquet(f"{base}/in/p1")
    state.dedup_positions(spark.readStream.schema(schema).parquet(f"{base}/in/*"), f"{base}/out", f"{base}/ck",
                          ["topic", "partition", "offset"])
    spark.createDataFrame(rows[half:], schema).write.parquet(f"{base}/in/p2")
    got = state.dedup_positions(spark.readStream.schema(schema).parquet(f"{base}/in/*"), f"{base}/out",
                                f"{base}/ck", ["topic", "partition", "offset"])
    assert rows_of(got) == rows_of(spark.createDataFrame(sorted(set(rows)), schema))


def test_hours_late_records_pass_and_count(spark):
    late = [dt.timedelta(hours=5), dt.timedelta(0)]
    schema = "topic string, partition int, offset bigint, ts timestamp"
    base = tempfile.mkdtemp(prefix="late-")
    for step, ahead in enumerate(late):
        rows = [("t", 0, 10 * step + i, T0 + ahead) for i in range(10)]
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/log/p{step}")
        log = spark.readStream.schema(schema).parquet(f"{base}/log/*")
        got = state.dedup_positions(log, f"{base}/passed", f"{base}/ck", ["topic", "partition", "offset"])
        lines = spark.createDataFrame([(i, T0, T0 + ahead, "a b") for i in range(5)], FEED)
        lines.write.parquet(f"{base}/feed/p{step}")
        for size, slide in ((5, None), (15, 5)):
            feed = spark.readStream.schema(FEED).parquet(f"{base}/feed/*")
            counts = wordcount.window_word_counts(feed, f"{base}/out{size}", f"{base}/ck{size}", "arrived_at", size, slide)
            assert counts.agg({"count": "sum"}).first()[0] == 10 * (step + 1) * size // (slide or size)
    assert got.count() == 20


def test_event_time_counts_drop_only_late_lines(spark):
    base = tempfile.mkdtemp(prefix="punctual-")
    # Seconds after T0 at which the lines of each step were sent; the last step has one far too late.
    for step, sent in enumerate([[0, 3], [600], [598, 10, 601]]):
        lines = [(s, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=900), "a") for s in sent]
        spark.createDataFrame(lines, FEED).write.parquet(f"{base}/in/p{step}")
        feed = spark.readStream.schema(FEED).parquet(f"{base}/in/*")
        got = wordcount.punctual_word_counts(feed, f"{base}/out", f"{base}/ck", "sent_at", "15 seconds", "2 minutes")
    assert [(r[0] - T0, r[3]) for r in sorted(got.collect())] == [
        (dt.timedelta(0), 2), (dt.timedelta(seconds=585), 1), (dt.timedelta(seconds=600), 2)
    ]


def test_relay_restart_keeps_its_first_start_offsets(spark):
    schema = "topic string, partition int, offset bigint, key string, value string, ts timestamp"
    base = tempfile.mkdtemp(prefix="relay-")
    for step in range(2):
        rows = [("orders.in", p, 10 * step + i, "k", "v", T0) for p in range(1 + step) for i in range(10)]
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/in/p{step}")
        # Never saved, so the group starts at the end of the log as it is at the time.
        resume = spark.createDataFrame([("orders.in", 0, 10 * (step + 1))], "topic string, partition int, offset bigint")
        log = spark.readStream.schema(schema).parquet(f"{base}/in/*")
        got = relay.resumable_relay(log, resume, "g", "relay.out", f"{base}/out", f"{base}/ck")
    assert sorted((r[0], r[1]) for r in got.collect()) == [(p, i) for p in (0, 1) for i in range(10, 20)]


def test_relay_restart_neither_loses_nor_repeats(spark):
    schema = "topic string, partition int, offset bigint, key string, value string, ts timestamp"
    rows = [("orders.in", p, o, "k", None if o == 13 else f"v{o}", T0) for p in range(3) for o in range(10, 30)]
    resume = spark.createDataFrame([("orders.in", 0, 15), ("orders.in", 1, 10), ("orders.in", 2, 30)],
                                   "topic string, partition int, offset bigint")
    base = tempfile.mkdtemp(prefix="relay-")
    out, ck = f"{base}/out", f"{base}/ck"
    spark.createDataFrame(rows[:25], schema).write.parquet(f"{base}/in/p1")

    def run():
        log = spark.readStream.schema(schema).parquet(f"{base}/in/*")
        return relay.resumable_relay(log, resume, "g", "relay.out", out, ck, "result:")

    run()
    spark.createDataFrame(rows[25:], schema).write.parquet(f"{base}/in/p2")
    got = run()
    starts = {0: 15, 1: 10, 2: 30}
    want = sorted(((p, o, "result:" + (v if v is not None else "null")) for _, p, o, _, v, _ in rows
                   if o >= starts[p]), key=repr)
    assert rows_of(got) == want
    records = spark.read.parquet(f"{out}/records")
    assert records.count() == len(want)
    committed = {(r["partition"], r["offset"]) for r in relay.committed_offsets(spark, out).collect()}
    assert committed == {(0, 30), (1, 30)}
    assert os.path.isdir(f"{out}/ledger")


def test_replay_source_restarts_within_a_slot(spark):
    rows = _feed_rows()
    base = tempfile.mkdtemp(prefix="replay-")
    # Each step has lines of every slot, so the second brings lines of slots read before.
    for step in range(2):
        spark.createDataFrame(rows[step::2], FEED).coalesce(2).write.mode("append").parquet(f"{base}/feed")
        lines = replay_stream(spark, f"{base}/feed", FEED)
        got = wordcount.batch_word_counts(lines, f"{base}/out", f"{base}/ck")
    want = Counter()
    for r in rows:
        slot = int(r[2].replace(tzinfo=dt.timezone.utc).timestamp()) // 5 * 5
        for t in _tokens(r[3]):
            want[(slot, t)] += 1
    got_map = {(int(b.replace(tzinfo=dt.timezone.utc).timestamp()), w): c for b, w, c in rows_of(got)}
    assert got_map == dict(want)


def test_batch_folders_have_their_names_and_replace_a_retried_batch(spark):
    base = tempfile.mkdtemp(prefix="folders-")
    start = int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) // 5 * 5000
    for step in range(2):
        lines = [(step, T0, T0 + dt.timedelta(seconds=5 * i), f"{step} {i}") for i in range(3)]
        spark.createDataFrame(lines, FEED).write.parquet(f"{base}/in/p{step}")
    names = {f"feed-{start + 5000 * i}.txt" for i in range(3)}
    want = sorted((f"feed-{start + 5000 * i}.txt", f"{step} {i}") for step in range(2) for i in range(3))
    # The second pass has a new checkpoint, as if the first had failed before its commit.
    for attempt in range(2):
        feed = spark.readStream.schema(FEED).parquet(f"{base}/in/*")
        got = state.batch_folders(feed, f"{base}/out", f"{base}/ck{attempt}", "feed", "txt")
        assert rows_of(got) == want
        assert {n for n in os.listdir(f"{base}/out") if not n.startswith("_")} == names


def test_watched_text_folder_reads_each_file_once(spark):
    base = tempfile.mkdtemp(prefix="watched-")
    folder, out, ck = f"{base}/in", f"{base}/out", f"{base}/ck"
    os.makedirs(folder)

    def drop(name, lines):
        with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")

    drop("1000.txt", ["a b a", "", "é  é"])
    wordcount.file_batch_word_counts(spark, folder, out, ck)
    drop("2000.txt", ["a", "b b "])
    got = wordcount.file_batch_word_counts(spark, folder, out, ck)
    assert rows_of(got) == sorted([("1000.txt", "a", 2), ("1000.txt", "b", 1), ("1000.txt", "", 2),
                                   ("1000.txt", "é", 2), ("2000.txt", "a", 1), ("2000.txt", "b", 2)], key=repr)


def test_starting_offsets_json_names_every_partition(spark):
    import json

    resume = spark.createDataFrame([("orders.in", 0, 15), ("orders.in", 2, 7), ("other", 1, 3)],
                                   "topic string, partition int, offset bigint")
    spec = json.loads(relay.starting_offsets_json(resume))
    assert spec == {"orders.in": {"0": 15, "2": 7}, "other": {"1": 3}}


def test_running_counts_continue_over_many_batches_and_retries(spark):
    rows = _feed_rows()
    base = tempfile.mkdtemp(prefix="occurrences-")
    for i in range(7):
        spark.createDataFrame(rows[6 * i: 6 * i + 6], FEED).coalesce(1).write.parquet(f"{base}/in/p{i}")
    want = Counter(t for r in rows for t in _tokens(r[3]))
    # The second pass has a new checkpoint, as if the first had failed before its commits.
    for attempt in range(2):
        feed = spark.readStream.schema(FEED).option("maxFilesPerTrigger", 1).parquet(f"{base}/in/*")
        got = state.running_per_occurrence(feed, f"{base}/out", f"{base}/ck{attempt}")
        assert sorted((r.word, r.running_total) for r in got.collect()) == sorted(
            (word, i + 1) for word, n in want.items() for i in range(n)
        )
