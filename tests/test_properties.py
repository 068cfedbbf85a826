"""Property checks: results independent of partitioning, against plain-Python recomputation."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.functions.text import jvm_split
from tessera.operators import udx
from tessera.operators.layout import dense_index
from tessera.operators.ranking import top_k_ranked

from compare import rows_of

FAST = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def java_split(s: str, sep: str) -> list[str]:
    """String.split semantics for a one-character literal separator."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@FAST
@given(st.lists(st.text(alphabet="ab\t é", max_size=8), min_size=1, max_size=10))
def test_split_matches_java_semantics(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = [r[0] for r in df.select(jvm_split("value", "\t")).collect()]
    assert got == [java_split(x, "\t") for x in lines]


@FAST
@given(
    st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.integers(0, 5)), min_size=0, max_size=40),
    st.integers(1, 4),
    st.integers(1, 7),
)
def test_top_k_matches_brute_force(spark, rows, k, buckets):
    data = [(g, i, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, id bigint, v bigint").repartition(3)
    got = rows_of(top_k_ranked(df, ["g"], "v", k, buckets=buckets).select("g", "id", "rank"))
    want = []
    for g, i, v in data:
        rank = 1 + sum(1 for g2, _, v2 in data if g2 == g and v2 > v)
        if rank <= k:
            want.append((g, i, rank))
    assert got == sorted(want, key=repr)


@FAST
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(-50, 50))), max_size=30),
       st.integers(1, 5))
def test_mean_independent_of_partitions(spark, rows, parts):
    df = spark.createDataFrame(rows, "name string, salary bigint").repartition(parts)
    got = dict(rows_of(udx.mean_by(df, "salary", ["name"], "m")))
    want = {}
    for name in {n for n, _ in rows}:
        vals = [s for n, s in rows if n == name and s is not None]
        want[name] = round(sum(vals) / len(vals), 6) if vals else None
    assert got == want


@FAST
@given(st.lists(st.tuples(st.sampled_from(["k", "m", None]), st.integers(0, 3)), min_size=1, max_size=30),
       st.integers(1, 6))
def test_dense_index_is_a_permutation_in_order(spark, rows, parts):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows, "a string, b int")
    out = dense_index(df, [F.col("a").asc_nulls_first(), F.col("b").asc()], "idx", parts).collect()
    assert sorted(r["idx"] for r in out) == list(range(len(rows)))
    ordered = [(r["a"], r["b"]) for r in sorted(out, key=lambda r: r["idx"])]
    assert ordered == sorted(rows, key=lambda t: (t[0] is not None, t[0] or "", t[1]))
    assert Counter(ordered) == Counter(rows)


@FAST
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.one_of(st.none(), st.floats(0, 10, width=16))),
                min_size=1, max_size=30))
def test_score_steps_match_brute_force(spark, rows):
    from tessera.operators.windows import with_score_steps

    data = [(i, c, s) for i, (c, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "id bigint, c int, s double").repartition(3)
    got = {r["id"]: (r["rank"], r["dense_rank"], r["run_count"]) for r in
           with_score_steps(df, "c", "s", ["rank", "dense_rank", "run_count"]).collect()}
    for i, c, s in data:
        group = [x for _, cc, x in data if cc == c]
        nonnull = [x for x in group if x is not None]
        if s is None:
            want = (1 + len(nonnull), 1 + len(set(nonnull)), len(nonnull))
        else:
            want = (1 + sum(1 for x in nonnull if x > s), 1 + len({x for x in nonnull if x > s}),
                    sum(1 for x in nonnull if x >= s))
        assert got[i] == want, (i, c, s)
