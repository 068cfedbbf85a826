"""Staff and exam-score jobs against SQL statements and round trips."""

import json

import pytest

from tessera.operators import records, udx
from tessera.plans import scores, staff

from compare import assert_same, duck, rows_of

STAFF = [
    ("pack_records", ["staff_id", "record"]),
    ("table_profile", ["position", "column_name", "data_type", "nullable", "num_nulls", "num_distinct"]),
    ("roster_parse", ["line_id", "name", "age"]),
    ("conform_staff", ["staff_id", "name", "salary"]),
    ("prefix_names", ["staff_id", "prefixed"]),
    ("mean_salary", ["avg_salary"]),
    ("mean_salary_by_name", ["name", "avg_salary"]),
    ("dept_salary_rank", ["dept", "staff_id", "name", "salary", "rank"]),
    ("modulo_partitioning", ["partition", "num_rows", "min_id", "max_id"]),
]
SCORES = [
    ("class_rank", ["student_id", "name", "cls_num", "score", "rank"]),
    ("class_rank_variants", ["student_id", "cls_num", "score", "dense_rank", "row_number"]),
    ("class_running_aggregates", ["student_id", "cls_num", "score", "run_count", "run_sum", "run_avg", "run_max", "run_min"]),
    ("class_neighbor_values", ["student_id", "cls_num", "score", "prev_score", "next_score", "first_score", "last_score"]),
    ("class_score_context", ["student_id", "cls_num", "score", "overall_avg", "class_avg", "class_size"]),
]


@pytest.mark.parametrize("module,name,columns", [(staff, n, c) for n, c in STAFF] + [(scores, n, c) for n, c in SCORES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, module, name, columns):
    data_dir = request.getfixturevalue(which)
    df = getattr(module, name)(spark, data_dir)
    assert_same(df, data_dir, getattr(module, name.upper() + "_SQL"), columns)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_json_codec_round_trip(spark, request, which):
    data_dir = request.getfixturevalue(which)
    df = staff.json_codec_roundtrip(spark, data_dir)
    assert df.columns == ["staff_id", "json", "name", "gender", "age", "salary", "dept"]
    got = rows_of(df.drop("json"))
    want = sorted(duck(data_dir).execute("SELECT * FROM staff").fetchall(), key=repr)
    assert got == sorted((tuple(r) for r in want), key=repr)
    for r in df.select("json", "name").collect():
        obj = json.loads(r["json"])
        assert obj.get("name") == r["name"]
        assert all(v is not None for v in obj.values())


def test_pack_unpack_round_trip(spark, odd_dir):
    from tessera.sources.tables import read_table

    s = read_table(spark, odd_dir, "staff")
    back = records.unpack_records(records.pack_records(s, "staff_id"))
    assert rows_of(back) == rows_of(s)


def test_roster_examples_and_strict_mode(spark):
    lines = spark.createDataFrame(
        [(1, "Ada, 31"), (2, " Bo ,7,extra"), (3, "Cy"), (4, "Di,x"), (5, "Ed,"), (6, ""), (7, "Al,\t-4\t"),
         (8, "Zed, 99999999999")],
        "line_id bigint, value string",
    )
    valid, bad = records.parse_roster(lines)
    assert rows_of(valid) == [(1, "Ada", 31), (2, " Bo ", 7), (7, "Al", -4)]
    assert sorted(r[0] for r in bad.collect()) == [3, 4, 5, 6, 8]
    with pytest.raises(records.InvalidRecords):
        records.parse_roster(lines, strict=True)


def test_conform_rejects_missing_field(spark):
    df = spark.createDataFrame([(1, "a")], "staff_id bigint, name string")
    with pytest.raises(ValueError):
        records.conform(df, "staff_id bigint, name string, salary decimal(38,0)")


def test_mean_aggregator_edge_cases(spark):
    empty = spark.createDataFrame([], "name string, salary bigint")
    assert [tuple(r) for r in udx.mean_by(empty, "salary", [], "m").collect()] == [(None,)]
    df = spark.createDataFrame(
        [("a", 3000), ("a", None), (None, 4000), (None, 5000), ("b", None)], "name string, salary bigint"
    ).repartition(3)
    assert rows_of(udx.mean_by(df, "salary", ["name"], "m")) == sorted(
        [("a", 3000.0), (None, 4500.0), ("b", None)], key=repr)
    assert rows_of(udx.mean_by(df, "salary", [], "m")) == [(4000.0,)]


def test_three_best_paid_keep_boundary_ties(spark):
    from tessera.operators.ranking import top_k_ranked

    rows = [("d", i, 100 - (i // 2)) for i in range(10)] + [("e", 99, None), (None, 50, 7)]
    df = spark.createDataFrame(rows, "dept string, staff_id bigint, salary bigint")
    got = rows_of(top_k_ranked(df, ["dept"], "salary", 3, buckets=4).select("dept", "staff_id", "rank"))
    assert got == sorted([("d", 0, 1), ("d", 1, 1), ("d", 2, 3), ("d", 3, 3), (None, 50, 1)], key=repr)


def test_parse_records_from_dataclass(spark):
    import dataclasses

    @dataclasses.dataclass
    class Person:
        name: str
        age: int

    lines = spark.createDataFrame([("Ada, 31",), ("Bo",), ("Cy,x",), (" Di ,4,extra",)], "value string")
    valid, bad = records.parse_records(lines, "value", Person)
    assert valid.schema.simpleString() == "struct<name:string,age:bigint>"
    assert rows_of(valid) == [(" Di ", 4), ("Ada", 31)]
    assert bad.count() == 2
