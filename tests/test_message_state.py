"""Newest messages and sessions: however a log is cut and ordered, and with a restart in between.

All messages are made up for the tests.
"""

import datetime as dt
import os
import random

from compare import rows_of

from tessera.streaming import state

LOG = "topic string, partition int, offset bigint, key string, value string, ts timestamp"
T0 = dt.datetime(2026, 5, 4)


def _log(rng, n):
    rows = []
    for i in range(n):
        key = rng.choice(["a", "A", "a ", "", None, "busy", "busy", "busy"])
        at = T0 + dt.timedelta(seconds=rng.choice([0, 300, 600, 601, 1200, 1800, 4000, 9000]) + rng.choice([0, 0, 600]))
        rows.append((rng.choice("xy"), i % 3, 5000 + i // 2, key, rng.choice([None, "", "text", f"v{i}"]), at))
    rows = list({r[:3]: r for r in rows}.values())
    return rows + rng.sample(rows, n // 5)  # delivered twice


def _run_in_steps(spark, rng, rows, base, run):
    """Feed the log in three shuffled parts of several files, with a new start of the query for each."""
    rng.shuffle(rows)
    third = len(rows) // 3 + 1
    for i in range(0, len(rows), third):
        spark.createDataFrame(rows[i : i + third], LOG).repartition(2).write.parquet(f"{base}/in/part{i}")
        stream = spark.readStream.schema(LOG).option("maxFilesPerTrigger", "1").parquet(f"{base}/in/*")
        found = run(stream)
    return rows_of(found)


def test_newest_message_whatever_the_order(spark, tmp_path):
    for seed in range(2):
        rng = random.Random(seed)
        rows, base = _log(rng, 60), str(tmp_path / str(seed))
        got = _run_in_steps(spark, rng, rows, base, lambda s: state.latest_messages(s, f"{base}/out", f"{base}/ck"))
        want = {}
        for topic, partition, offset, key, value, ts in rows:
            if key is not None:
                want[topic, key] = max(want.get((topic, key), (ts, -1, -1, None)), (ts, partition, offset, value), key=lambda r: r[:3])
        assert got == sorted(((t, k, v, ts, p, o) for (t, k), (ts, p, o, v) in want.items()), key=repr)


def test_late_messages_lengthen_and_join_sessions(spark, tmp_path):
    for seed in range(2):
        rng = random.Random(10 + seed)
        rows, base = _log(rng, 60), str(tmp_path / str(seed))

        def run(stream):
            state.dedup_positions(stream, f"{base}/records", f"{base}/ck1", ["topic", "partition", "offset"])
            records = spark.readStream.schema(LOG).parquet(f"{base}/records")
            return state.account_sessions(records, f"{base}/out", f"{base}/ck2", 600)

        got = _run_in_steps(spark, rng, rows, base, run)
        want = []
        for key in {r[3] for r in rows} - {None}:
            times = sorted(r[5] for r in set(rows) if r[3] == key)
            for i, ts in enumerate(times):
                if i == 0 or ts - times[i - 1] > dt.timedelta(minutes=10):
                    want.append([key, ts, ts, 0])
                want[-1][2:] = ts, want[-1][3] + 1
        assert got == sorted(map(tuple, want), key=repr)
        assert max(r[3] for r in got) > 5


def test_key_counts_survive_odd_keys_and_a_retried_batch(spark, tmp_path):
    rng = random.Random(5)
    keys = ["", " ", "a", "A", "\\", "\\t", "\t", "\\\\n", "a\nb\r\n", "\\\t\\", "x\u2028y", None]
    rows = [
        ("x", 0, i, rng.choice(keys), "v", rng.choice([None, T0, T0 + dt.timedelta(seconds=3), T0 + dt.timedelta(hours=2)]))
        for i in range(400)
    ]
    rows += rows[:50]  # delivered twice, and counted twice
    want = {}
    for r in rows:
        if r[3] is not None and r[5] is not None:
            hour = want.setdefault(r[5].replace(minute=0, second=0), {})
            hour[r[3]] = hour.get(r[3], 0) + 1
    out, checkpoint = f"{tmp_path}/out", f"{tmp_path}/checkpoint"

    def run():
        stream = spark.readStream.schema(LOG).option("maxFilesPerTrigger", "1").parquet(f"{tmp_path}/in")
        return {r["hour_start"]: r["counts"] for r in state.key_count_folders(stream, out, checkpoint, "keys", "txt").collect()}

    spark.createDataFrame([], LOG).write.parquet(f"{tmp_path}/in")
    assert run() == {}
    spark.createDataFrame(rows, LOG).repartition(3).write.mode("append").parquet(f"{tmp_path}/in")
    assert run() == want
    last = max((f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):  # as if the query had ended before it could note its last batch
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    assert run() == want
    ms = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert sorted(os.listdir(out)) == [f"keys-{ms}.txt", f"keys-{ms + 7_200_000}.txt"]
