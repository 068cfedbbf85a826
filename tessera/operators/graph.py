"""Property-graph operations on a pair of DataFrames.

A graph is ``vertices[id, ...attributes]`` and ``edges[src, dst, ...]``.
Every operation is joins and aggregates: degrees are partial-aggregated
counts, triplets are two equi-joins (AQE splits the partitions of hub
vertices), and the iterative algorithms (PageRank, connected components)
run one join-aggregate round per step, with the shared checkpoint folder
cutting lineage every few rounds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import affix
from tessera.session import stored


def valid_edges(edges: DataFrame) -> DataFrame:
    """Edges with both endpoints present; repeats, parallels and self-loops kept."""
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Distinct non-null ids appearing as ``src`` or ``dst``."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ids.where(F.col("id").isNotNull()).distinct()


def dedupe_vertices(vertices: DataFrame, id_col: str, attrs: list[str]) -> DataFrame:
    """One row per id: the row with the smallest attributes, in order, nulls first."""
    key = []
    for a in attrs:
        key += [F.col(a).isNotNull().alias(f"__nn_{a}"), F.col(a).alias(a)]
    best = vertices.groupBy(F.col(id_col).alias("id")).agg(F.min(F.struct(*key)).alias("__b"))
    return best.select("id", *[F.col(f"__b.{a}").alias(a) for a in attrs])


def graph_build(vertices: DataFrame, edges: DataFrame, id_col: str = "id", attrs: list[str] | None = None) -> DataFrame:
    """Vertex set of a graph: deduplicated vertices plus edge endpoints without a row.

    Endpoints missing from ``vertices`` get null attributes.
    """
    attrs = attrs if attrs is not None else [c for c in vertices.columns if c != id_col]
    v = dedupe_vertices(vertices.where(F.col(id_col).isNotNull()), id_col, attrs)
    missing = endpoint_ids(edges).join(v.select("id"), "id", "left_anti")
    filler = missing.select("id", *[F.lit(None).cast(v.schema[a].dataType).alias(a) for a in attrs])
    return v.unionByName(filler)


def graph_from_edges(edges: DataFrame, default: str = "abc") -> DataFrame:
    """Vertices of an edge list: every endpoint, all with one attribute."""
    return endpoint_ids(edges).select("id", F.lit(default).alias("attr"))


def graph_from_pairs(pairs: DataFrame) -> DataFrame:
    """Edges from bare pairs, each with attribute 1."""
    return valid_edges(pairs).select("src", "dst", F.lit(1).alias("attr"))


def graph_unique_edges(edges: DataFrame) -> DataFrame:
    """One edge per ordered pair; the attribute counts the merged edges."""
    return valid_edges(edges).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("attr"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """Incoming edge count per vertex with at least one."""
    e = edges.where(F.col("dst").isNotNull())
    return e.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Outgoing edge count per vertex with at least one."""
    e = edges.where(F.col("src").isNotNull())
    return e.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def _side(vertices: DataFrame, prefix: str, attrs: list[str]) -> DataFrame:
    return vertices.select(F.col("id").alias(prefix), *[F.col(a).alias(f"{prefix}_{a}") for a in attrs])


def triplets(
    vertices: DataFrame, edges: DataFrame, attrs: list[str], edge_attrs: list[str] | None = None, how: str = "left"
) -> DataFrame:
    """Every edge with its endpoints' attributes as ``src_<attr>`` and ``dst_<attr>``.

    ``vertices`` has one row per id (see :func:`dedupe_vertices`); endpoints without one get null attributes,
    or their edges are left out if ``how`` is 'inner'.
    """
    edge_attrs = edge_attrs if edge_attrs is not None else [c for c in edges.columns if c not in ("src", "dst")]
    e = valid_edges(edges).select("src", "dst", *edge_attrs)
    return (
        e.join(_side(vertices, "src", attrs), "src", how)
        .join(_side(vertices, "dst", attrs), "dst", how)
        .select("src", *[f"src_{a}" for a in attrs], *edge_attrs, "dst", *[f"dst_{a}" for a in attrs])
    )


def map_vertices(vertices: DataFrame) -> DataFrame:
    """New attribute (id + 1, old attributes); ids unchanged."""
    others = [c for c in vertices.columns if c != "id"]
    return vertices.select("id", (F.col("id") + 1).alias("next_id"), *others)


def map_edges(edges: DataFrame, suffix: str = "!!!") -> DataFrame:
    """Edge attribute followed by ``suffix``; a null attribute reads 'null'."""
    return valid_edges(edges).select("src", "dst", affix("attr", "", suffix).alias("attr"))


def map_triplets(vertices: DataFrame, edges: DataFrame, prefix: str = "so ") -> DataFrame:
    """Edge attribute rebuilt from the triplet: ``prefix`` + old attribute."""
    t = triplets(vertices, edges, ["name"], ["attr"])
    return t.select("src", "src_name", "dst", "dst_name", affix("attr", prefix).alias("attr"))


def subgraph(
    vertices: DataFrame, edges: DataFrame, edge_pred: Column, vertex_pred: Column, attrs: list[str],
    edge_attrs: list[str] | None = None,
) -> DataFrame:
    """Triplets of the edges passing ``edge_pred`` whose endpoints both pass ``vertex_pred``."""
    return triplets(vertices.where(vertex_pred), edges.where(edge_pred), attrs, edge_attrs, "inner")


def reverse(edges: DataFrame) -> DataFrame:
    """Every edge flipped."""
    others = [c for c in edges.columns if c not in ("src", "dst")]
    return valid_edges(edges).select(F.col("dst").alias("src"), F.col("src").alias("dst"), *others)


def _neighbor_struct(prefix: str, attrs: list[str]) -> Column:
    return F.struct(F.col(prefix).alias("id"), *[F.col(f"{prefix}_{a}").alias(a) for a in attrs])


def neighbors(vertices: DataFrame, edges: DataFrame, attrs: list[str], direction: str = "in") -> DataFrame:
    """Per vertex, its neighbours (id and attributes) sorted by id; empty when none.

    ``direction`` is 'in' (sources of incoming edges), 'out' (destinations
    of outgoing edges) or 'either' (both; a self-loop lists the vertex
    twice).  ``vertices`` has one row per id; endpoints without one are
    vertices too, with null attributes.  Lists are gathered with partial
    aggregation, so a hub's list is assembled from per-task pieces; the
    finished list of one vertex is one row and must fit a task, like any
    single value.
    """
    direction = direction.lower()
    if direction not in ("in", "out", "either"):
        raise ValueError("direction must be 'in', 'out' or 'either'")
    listed = {"in": ["src"], "out": ["dst"], "either": ["src", "dst"]}[direction]
    named = edges.select("src", "dst")
    for side in listed:
        named = named.join(_side(vertices, side, attrs), side, "left")
    whole = F.col("src").isNotNull() & F.col("dst").isNotNull()
    none = F.lit(None).cast(vertices.select(F.struct("id", *attrs).alias("n")).schema["n"].dataType)
    # Each end of an edge is a vertex, also if nothing is listed for it.
    ends = [
        F.struct(
            F.col(target).alias("id"),
            (F.when(whole, _neighbor_struct(side, attrs)) if side in listed else none).alias("n"),
        )
        for side, target in (("src", "dst"), ("dst", "src"))
    ]
    rows = named.select(F.inline(F.array(*ends))).unionByName(vertices.select("id", none.alias("n")))
    return (
        rows.where(F.col("id").isNotNull())
        .groupBy("id").agg(F.sort_array(F.collect_list("n")).alias("neighbors"))
    )


def aggregate_messages(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Each edge sends its source's name to the destination; names concatenated by source id.

    Vertices receiving no non-null name have no row.
    """
    e = valid_edges(edges).select("src", "dst")
    msgs = e.join(_side(vertices, "src", ["name"]), "src").where(F.col("src_name").isNotNull())
    return msgs.groupBy(F.col("dst").alias("id")).agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("src", "src_name"))), lambda s: s["src_name"]),
            "",
        ).alias("msg")
    )


def most_followed(vertices: DataFrame, edges: DataFrame, n: int = 10) -> DataFrame:
    """The n vertices with most incoming edges, names attached, positions 1..n."""
    from pyspark.sql import Window

    top = in_degrees(edges).orderBy(F.col("degree").desc(), F.col("id").asc()).limit(n)
    named = top.join(vertices.select("id", "name"), "id", "left")
    w = Window.orderBy(F.col("degree").desc(), F.col("id").asc())
    return named.select(F.row_number().over(w).cast("int").alias("position"), "id", "name", "degree")


def loop_partitions(spark, edges: DataFrame) -> int:
    """Partition count for iterative state, sized to the edge input.

    Two state partitions per input split of the edges: a small graph then runs
    each round in a few tasks, and partitions stay of one size however large it is.
    """
    return max(1, 2 * edges.rdd.getNumPartitions())


@contextmanager
def fixed_plans(spark, partitions: int):
    """Run an iterative loop with fixed plans, restoring the settings after.

    The loops below partition their state explicitly into ``partitions``
    parts and run many small rounds: adaptive re-planning of every query
    stage of every round costs more than it can save there, and every
    shuffle inside the loop uses the same partition count as the state, so
    joins with the state need no further exchange.
    """
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": str(partitions)}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    reset: float = 0.15,
    tol: float = 1e-6,
    max_iter: int = 1000,
    steps_per_round: int = 12,
) -> DataFrame:
    """Unnormalised PageRank: rank(v) = reset + (1 - reset) * sum of rank(u) / out(u).

    Parallel edges and repeats each count; vertices without outgoing edges
    pass nothing on.  Iterates until no rank would move by more than ``tol``
    in one more step.

    Edges are merged once into (src, dst, share) and stay partitioned and
    sorted by ``src``, like the ranks, so each step shuffles only the
    per-destination contributions.  A step passes on the last changes, not the
    ranks.  After ``steps_per_round`` steps the ranks move by the weighted sum
    of all these changes that leaves the least to change (see
    :func:`change_weights`), which takes far fewer steps than adding them up.
    Each round ends with a stored table of the ranks.
    """
    spark = vertices.sparkSession
    n = loop_partitions(spark, edges)
    e = valid_edges(edges).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
    out = e.groupBy("src").agg(F.sum("w").alias("out"))
    weights = (
        e.join(out, "src")
        .select("src", "dst", (F.lit(1 - reset) * F.col("w") / F.col("out")).alias("share"))
        .repartition(n, "src").sortWithinPartitions("src")
        .persist()
    )
    ranks = stored(vertices.select("id", F.lit(0.0).alias("rank"), F.lit(reset).alias("c0")), "ranks")
    names = [f"c{i}" for i in range(steps_per_round + 1)]
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]]
    done = 0
    with fixed_plans(spark, n):
        while done < max_iter:
            moves = ranks.repartition(n, "id").sortWithinPartitions("id").persist()
            changes = [moves]
            for a, b in zip(names, names[1:]):
                changes.append(
                    weights.join(changes[-1].select(F.col("id").alias("src"), a), "src")
                    .groupBy(F.col("dst").alias("id"))
                    .agg(F.sum(F.col(a) * F.col("share")).alias(b))
                    .sortWithinPartitions("id")
                    .persist()
                )
                moves = moves.join(changes[-1], "id", "left")
            moves = moves.fillna(0.0, names)
            by = change_weights(moves.agg(*products).first())
            done += steps_per_round
            moved, left = F.col("rank"), F.col("c0")
            for a, b, w in zip(names, names[1:], by):
                moved, left = moved + F.lit(w) * F.col(a), left - F.lit(w) * (F.col(a) - F.col(b))
            ranks = stored(moves.select("id", moved.alias("rank"), left.alias("c0")), "ranks")
            for df in changes:
                df.unpersist()
            delta = ranks.agg(F.max(F.abs("c0"))).first()[0]
            if delta is None or delta <= tol:
                break
        else:
            raise RuntimeError(f"ranks still move by more than {tol} after {max_iter} steps")
    weights.unpersist()
    return ranks.select("id", "rank")


def change_weights(products: Sequence[float | None]) -> list[float]:
    """Weights of successive changes c0, c1, ... whose weighted sum leaves the least to change.

    Each change is the step of the one before, so moving by w * c(i) lowers what
    is left by w * (c(i) - c(i + 1)).  ``products`` holds the inner product of
    each change with itself and all later ones.  The weights are the
    least-squares solution, or all 1 (plain steps) where rounding spoils it.
    """
    k = math.isqrt(2 * len(products))
    gram = np.zeros((k, k))
    gram[np.triu_indices(k)] = [p or 0.0 for p in products]
    gram = np.triu(gram) + np.triu(gram, 1).T
    drops = np.eye(k)[:, :-1] - np.eye(k, k=-1)[:, :-1]
    normal = drops.T @ gram @ drops
    scale = 1 / np.sqrt(np.maximum(np.diag(normal), 1e-300))
    best = scale * np.linalg.lstsq(normal * np.outer(scale, scale), scale * (drops.T @ gram[:, 0]), rcond=1e-13)[0]
    left = np.eye(k)[0] - drops @ best
    return (best if left @ gram @ left < gram[-1, -1] else np.ones(k - 1)).tolist()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Weakly connected components, labelled by their smallest vertex id."""
    found = component_labels(valid_edges(edges).select("src", "dst"))
    return vertices.select("id").join(found, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def component_labels(pairs: DataFrame) -> DataFrame:
    """The smallest id reachable from every id that occurs in ``pairs`` (two columns of ids).

    Returns (id, component) for ids with a partner other than themselves.
    Every pass points each vertex's larger neighbours, then its smaller
    ones, at the smallest vertex around it.  The links turn into stars
    around the smallest ids after about as many passes as the logarithm of
    the longest path, and the loop ends only when a pass changes nothing.
    Minima are taken before the shuffle and no neighbour list is built, so a
    hub's links stay spread over tasks.
    """
    a, b = pairs.columns
    spark = pairs.sparkSession
    links = stored(
        pairs.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("v"), F.least(a, b).alias("low"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = links.agg(F.count("v"), F.bit_xor(F.xxhash64("v", "low"))).first()
        if state == before:
            return links.select(F.col("v").alias("id"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
            )
        before = state
        both = links.unionByName(links.select(F.col("low").alias("v"), F.col("v").alias("low")))
        least = both.groupBy("v").agg(F.min(F.least("v", "low")).alias("m"))
        upper = stored(
            both.join(least, "v").where("low > v").select(F.col("low").alias("v"), F.col("m").alias("low")).distinct(),
            "links",
        )
        least = upper.groupBy("v").agg(F.min("low").alias("m"))
        links = stored(
            upper.join(least, "v")
            .where("low > m")
            .select(F.col("low").alias("v"), F.col("m").alias("low"))
            .unionByName(least.select("v", F.col("m").alias("low")))
            .distinct(),
            "links",
        )


def triangle_count(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the undirected simple graph.

    Edges are oriented from the endpoint of lower (degree, id) to the
    higher one.  Every vertex then has at most sqrt(2m) out-neighbours, so
    its neighbour set is a bounded array even for hubs.  For each oriented
    edge u->v the common out-neighbours w close a triangle, found exactly
    once; u and v gain the size of the intersection and each w gains one.
    No pair of neighbours is ever enumerated.
    """
    e = valid_edges(edges).where(F.col("src") != F.col("dst"))
    und = e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    deg = (
        und.select(F.explode(F.array("a", "b")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("deg"))
    )
    with_deg = (
        und.join(deg.withColumnRenamed("id", "a").withColumnRenamed("deg", "da"), "a")
        .join(deg.withColumnRenamed("id", "b").withColumnRenamed("deg", "db"), "b")
    )
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    dag = with_deg.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
    )
    out_sets = dag.groupBy("u").agg(F.collect_list("v").alias("nu"))
    closed = (
        dag.join(out_sets, "u")
        .join(out_sets.select(F.col("u").alias("v"), F.col("nu").alias("nv")), "v")
        .select("u", "v", F.array_intersect("nu", "nv").alias("w"))
        .where(F.size("w") > 0)
    )
    credits = (
        closed.select(F.col("u").alias("id"), F.size("w").cast("bigint").alias("t"))
        .unionByName(closed.select(F.col("v").alias("id"), F.size("w").cast("bigint").alias("t")))
        .unionByName(closed.select(F.explode("w").alias("id"), F.lit(1).cast("bigint").alias("t")))
    )
    per_vertex = credits.groupBy("id").agg(F.sum("t").alias("triangles"))
    return vertices.select("id").join(per_vertex, "id", "left").select(
        "id", F.coalesce("triangles", F.lit(0).cast("bigint")).alias("triangles")
    )


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Unordered pairs {a, b}, a < b, with edges both ways, and the edge count each way.

    Edges are merged per ordered pair first, so the join of the pair table
    with its mirror matches at most one row per pair, whatever the number of
    parallel edges.
    """
    pairs = valid_edges(edges).where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n")
    )
    forward = pairs.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.col("n").alias("a_to_b")
    )
    backward = pairs.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("a"), F.col("src").alias("b"), F.col("n").alias("b_to_a")
    )
    return forward.join(backward, ["a", "b"])
