"""Graph jobs against SQL statements and brute-force recomputation."""

import math
from collections import defaultdict

import pytest

from tessera.operators import graph as ops
from tessera.plans import graph as plans

from compare import assert_same, duck, rows_of

EXACT = [
    ("graph_build", ["id", "name", "age"]),
    ("graph_from_edges", ["id", "attr"]),
    ("graph_from_pairs", ["src", "dst", "attr"]),
    ("graph_unique_edges", ["src", "dst", "attr"]),
    ("graph_in_degrees", ["id", "degree"]),
    ("graph_out_degrees", ["id", "degree"]),
    ("graph_triplets", ["src", "src_name", "src_age", "attr", "dst", "dst_name", "dst_age"]),
    ("graph_map_vertices", ["id", "next_id", "name", "age"]),
    ("graph_map_edges", ["src", "dst", "attr"]),
    ("graph_map_triplets", ["src", "src_name", "dst", "dst_name", "attr"]),
    ("graph_subgraph", ["src", "src_name", "src_age", "attr", "dst", "dst_name", "dst_age"]),
    ("graph_reverse", ["src", "dst", "attr"]),
    ("graph_neighbors", ["id", "neighbors"]),
    ("graph_neighbors_either", ["id", "neighbors"]),
    ("graph_aggregate_messages", ["id", "msg"]),
    ("most_followed_members", ["position", "id", "name", "degree"]),
    ("mutual_follows", ["a", "b", "a_to_b", "b_to_a"]),
]


@pytest.mark.parametrize("name,columns", EXACT)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, columns):
    data_dir = request.getfixturevalue(which)
    df = getattr(plans, name)(spark, data_dir)
    assert_same(df, data_dir, getattr(plans, name.upper() + "_SQL"), columns)


def _graph(data_dir):
    con = duck(data_dir)
    ids = [r[0] for r in con.execute(f"SELECT id FROM ({plans._VERTICES}) t").fetchall()]
    edges = con.execute(f"SELECT src, dst FROM ({plans._EDGES}) e").fetchall()
    return ids, edges


def test_pagerank_matches_power_iteration(spark, small_dir):
    ids, edges = _graph(small_dir)
    out = defaultdict(int)
    for s, _ in edges:
        out[s] += 1
    rank = {i: 1.0 for i in ids}
    for _ in range(1000):
        acc = defaultdict(float)
        for s, d in edges:
            acc[d] += rank[s] / out[s]
        new = {i: 0.15 + 0.85 * acc[i] for i in ids}
        delta = max(abs(new[i] - rank[i]) for i in ids)
        rank = new
        if delta < 1e-12:
            break
    got = dict(rows_of(plans.graph_pagerank(spark, small_dir)))
    assert set(got) == set(ids)
    for i in ids:
        assert math.isclose(got[i], rank[i], abs_tol=1e-4), (i, got[i], rank[i])


def test_connected_components_match_union_find(spark, odd_dir):
    ids, edges = _graph(odd_dir)
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for i in ids:
        members[find(i)].append(i)
    want = {i: min(m) for m in members.values() for i in m}
    got = dict(rows_of(plans.graph_connected_components(spark, odd_dir)))
    assert got == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_triangles_match_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    ids, edges = _graph(data_dir)
    adj = defaultdict(set)
    for s, d in edges:
        if s != d:
            adj[s].add(d)
            adj[d].add(s)
    want = {}
    for v in ids:
        n = sorted(adj[v])
        want[v] = sum(1 for i, b in enumerate(n) for c in n[i + 1:] if c in adj[b])
    got = dict(rows_of(plans.graph_triangle_count(spark, data_dir)))
    assert got == want


def test_small_harbour_graph(spark):
    # Made up for this test: 7 boats, a self-loop at 40, a parallel edge 10 -> 20, and no vertex row for 70.
    boats = [(10, "Ada", 31), (20, "Brik", 8), (30, "Coot", 15), (40, "Dory", 27), (50, "Eel", None), (60, "Finn", 44)]
    signals = [(10, 20, "like"), (10, 20, "like"), (40, 40, "hate"), (50, 10, "like"), (60, 70, "hate"), (30, 60, "like")]
    v = spark.createDataFrame(boats, "id bigint, name string, age int")
    e = spark.createDataFrame(signals, "src bigint, dst bigint, attr string")
    vs = ops.graph_build(v, e, "id", ["name", "age"])
    assert sorted(r["id"] for r in vs.collect()) == [10, 20, 30, 40, 50, 60, 70]
    assert dict(rows_of(ops.in_degrees(e))) == {10: 1, 20: 2, 40: 1, 60: 1, 70: 1}
    assert dict(rows_of(ops.aggregate_messages(vs, e))) == {10: "Eel", 20: "AdaAda", 40: "Dory", 60: "Coot", 70: "Finn"}
    kept = ops.subgraph(vs, e, e["src"] > 20, vs["age"] > 20, ["name"])
    assert [(r["src"], r["dst"]) for r in kept.collect()] == [(40, 40)]
    near = {r[0]: [x[0] for x in r[1]] for r in ops.neighbors(vs, e, ["name", "age"], "in").collect()}
    assert near[70] == [60] and near[30] == [] and near[40] == [40] and set(near[20]) == {10}
    parts = dict(rows_of(ops.connected_components(vs, e)))
    assert parts == {10: 10, 20: 10, 50: 10, 40: 40, 30: 30, 60: 30, 70: 30}


def test_components_of_a_long_chain(spark):
    # Ids along the chain jump up and down, so a label has no straight way through.
    n = 700
    chain = [i * 37 % 701 for i in range(n)]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])) + [(1000, 1001)], "src bigint, dst bigint")
    got = dict(rows_of(ops.component_labels(edges)))
    assert got == {**{i: min(chain) for i in chain}, 1000: 1000, 1001: 1000}


def test_edge_model_reaches_auc(spark, small_dir):
    from tessera.sources.tables import read_table

    vertices = plans._vertices(spark, small_dir)
    scores, auc = ops_model_fit(vertices, read_table(spark, small_dir, "follow_edges"))
    assert auc >= 0.65
    n_unlabelled = duck(small_dir).execute(
        "SELECT COUNT(*) FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL "
        "AND (attr IS NULL OR attr NOT IN ('like', 'hate'))").fetchone()[0]
    assert scores.count() == n_unlabelled
    assert scores.where("p_hate < 0 OR p_hate > 1 OR p_hate IS NULL").count() == 0


def ops_model_fit(vertices, edges):
    from tessera.operators import model

    return model.fit_and_score(vertices, edges)


def test_pagerank_needs_few_steps(spark):
    # Ranks around a circle settle slowly in plain steps: about 90 for this tolerance.
    edges = spark.createDataFrame([(i, (i + 1) % 9) for i in range(9)] + [(20, 0), (0, 4)], "src bigint, dst bigint")
    vertices = spark.createDataFrame([(i,) for i in (*range(9), 20, 21)], "id bigint")
    got = dict(rows_of(ops.pagerank(vertices, edges, max_iter=36)))
    into = defaultdict(float)
    for s, d in [(i, (i + 1) % 9) for i in range(9)] + [(20, 0), (0, 4)]:
        into[d] += got[s] / (2 if s == 0 else 1)
    assert all(math.isclose(got[i], 0.15 + 0.85 * into[i], abs_tol=1e-6) for i in got)
