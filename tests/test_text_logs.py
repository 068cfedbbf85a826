"""Text and message-log jobs against SQL statements and exact recounts."""

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import jvm_split
from tessera.plans import logs, text

from compare import assert_same, duck, rows_of

EXACT = [
    (text, "word_count", ["word", "count"]),
    (text, "top_words", ["position", "word", "count"]),
    (text, "line_byte_offsets", ["path", "line_no", "offset", "value"]),
    (text, "offsets_text_export", ["path", "line_no", "record"]),
    (logs, "key_frequency_map", ["key", "count"]),
    (logs, "observe_key_counts", ["key", "count"]),
    (logs, "offsets_reconcile", ["topic", "partition", "offset"]),
    (logs, "offsets_ledger", ["batch_start", "topic", "partition", "from_offset", "until_offset"]),
    (logs, "offset_commit", ["group_id", "topic", "partition", "offset"]),
]


@pytest.mark.parametrize("module,name,columns", EXACT)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, module, name, columns):
    data_dir = request.getfixturevalue(which)
    df = getattr(module, name)(spark, data_dir)
    assert_same(df, data_dir, getattr(module, name.upper() + "_SQL"), columns)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_token_maps_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r["path"]: dict(r["counts"]) for r in text.token_count_maps(spark, data_dir).collect()}
    want = {p: dict(m) for p, m in duck(data_dir).execute(text.TOKEN_COUNT_MAPS_SQL).fetchall()}
    assert got == want


def test_jvm_split_cases(spark):
    # '_' in the names below stands for the separator.
    cases = [("a\tb", ["a", "b"]), ("a\t\tb", ["a", "", "b"]), ("\ta", ["", "a"]),
             ("a\tb\t\t", ["a", "b"]), ("", [""]), ("\t\t", []), (None, None), (" a \t", [" a "])]
    df = spark.createDataFrame([(c,) for c, _ in cases], "value string")
    got = [r[0] for r in df.select(jvm_split("value", "\t")).collect()]
    assert got == [w for _, w in cases]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_frequent_tokens_guarantees(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = dict(duck(data_dir).execute(text.WORD_COUNT_SQL).fetchall())
    n = sum(exact.values())
    got = dict(rows_of(text.approx_word_counts(spark, data_dir)))
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got, w
    for w, est in got.items():
        assert exact[w] >= (0.001 - 0.0002) * n
        assert abs(est - exact[w]) <= 0.0002 * n


def test_frequent_tokens_with_tiny_capacity(spark):
    from tessera.operators.text import frequent_tokens

    lines = ["a\tb\ta\tc"] * 50 + ["d\te\tf\tg\th"] * 3 + [f"x{i}" for i in range(200)]
    df = spark.createDataFrame([(v,) for v in lines], "value string").repartition(4)
    n = 50 * 4 + 15 + 200
    got = dict(rows_of(frequent_tokens(df, 0.2, 0.05)))
    exact = {"a": 100, "b": 50, "c": 50}
    assert set(got) >= {w for w, c in exact.items() if c >= 0.2 * n}
    for w, est in got.items():
        assert exact.get(w, 0) >= (0.2 - 0.05) * n
        assert abs(est - exact[w]) <= 0.05 * n


def test_byte_offsets_example(spark):
    from tessera.operators.text import line_byte_offsets

    df = spark.createDataFrame([("f", 0, "é a"), ("f", 1, "bb"), ("g", 0, "")], "path string, line_no bigint, value string")
    assert rows_of(line_byte_offsets(df)) == [("f", 0, 0, "é a"), ("f", 1, 5, "bb"), ("g", 0, 0, "")]


def test_reconcile_and_commit_rules(spark, tmp_path):
    import datetime as dt

    from tessera.operators import offsets

    t = dt.datetime(2026, 5, 3, 12, 0, 0)
    log = spark.createDataFrame(
        [("t", p, o) for p in range(4) for o in range(10, 20)], "topic string, partition int, offset bigint"
    )
    marks = spark.createDataFrame(
        [
            ("g", "t", 0, 5, t),            # below the earliest retained offset
            ("g", "t", 1, 15, t),           # inside the retained range
            ("g", "t", 1, 12, t - dt.timedelta(hours=1)),  # older save
            ("g", "t", 2, 13, t),           # tie on saved_at: the larger offset wins
            ("g", "t", 2, 17, t),
            ("g", "gone", 0, 99, t),        # topic absent from the log
            ("h", "t", 3, 11, t),           # another group
        ],
        "group_id string, topic string, partition int, offset bigint, saved_at timestamp",
    )
    got = rows_of(offsets.reconcile(log, marks, "g"))
    assert got == [("t", 0, 10), ("t", 1, 15), ("t", 2, 17), ("t", 3, 20)]
    ends = offsets.log_ranges(log).select("topic", "partition", F.col("latest").alias("offset"))
    store = f"{tmp_path}/store"
    once = rows_of(offsets.commit(store, marks, ends, "g"))
    assert once == [("g", "gone", 0, 99), *(("g", "t", p, 20) for p in range(4)), ("h", "t", 3, 11)]
    assert rows_of(offsets.commit(store, marks, ends, "g")) == once
    # Another group's commit goes into the same store and leaves the first one's rows alone.
    assert rows_of(offsets.commit(store, marks, ends.where("partition = 3"), "h")) == [*once[:-1], ("h", "t", 3, 20)]


def test_rerun_batch_replaces_only_its_ledger_rows(spark, tmp_path):
    from tessera.sources.versions import current_rows, replace_groups

    schema = "batch int, partition int, until_offset bigint"
    rows = [(b, p, 10 * b + p) for b in range(10) for p in range(2)]
    assert current_rows(spark, f"{tmp_path}/ledger", schema, ["batch"]).count() == 0
    replace_groups(spark.createDataFrame(rows, schema), f"{tmp_path}/ledger")
    # Run again, batch 4 has records of one partition only.
    replace_groups(spark.createDataFrame([(4, 1, 45)], schema), f"{tmp_path}/ledger")
    want = sorted([r for r in rows if r[0] != 4] + [(4, 1, 45)])
    assert sorted(map(tuple, current_rows(spark, f"{tmp_path}/ledger", schema, ["batch"]).collect())) == want


def test_sequence_file_holds_small_and_large_keys(spark, tmp_path):
    from tessera.sources.hadoop import scan_sequence, sink_sequence

    rows = [(1, "a"), (50_000_000_000, "b")]
    sink_sequence(spark.createDataFrame(rows, "id bigint, name string").coalesce(1), f"{tmp_path}/seq", "id", "name")
    assert sorted(map(tuple, scan_sequence(spark, f"{tmp_path}/seq").collect())) == rows


def test_count_maps_merge_key_by_key(spark):
    from tessera.operators.text import merge_count_maps

    maps = spark.sql("SELECT map('a', 1L, 'b', 2L) AS x, map('b', 3L, 'c', 1L) AS y")
    got = maps.select(merge_count_maps("x", "y").alias("m")).first()["m"]
    assert got == {"a": 1, "b": 5, "c": 1}


def test_tab_separated_lines_and_unknown_save_modes(spark, tmp_path):
    from tessera.sources.files import scan_csv, sink_format

    lines = spark.createDataFrame([("1\tAda, Ltd",), ("2\t",)], "value string")
    sink_format(lines, f"{tmp_path}/t", "text")
    assert sorted(map(tuple, scan_csv(spark, f"{tmp_path}/t", sep="\t").collect())) == [("1", "Ada, Ltd"), ("2", None)]
    with pytest.raises(ValueError):
        sink_format(lines, f"{tmp_path}/u", "text", "sometimes")
