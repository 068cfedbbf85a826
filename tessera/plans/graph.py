"""Social-graph jobs over ``members`` (vertices) and ``follow_edges`` (edges)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph, graph_paths, model
from tessera.session import work_dir
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)

ATTRS = ["name", "age"]


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follow_edges")


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member; enough where edges without a member row need no row of their own."""
    members = read_table(spark, data_dir, "members").where(F.col("member_id").isNotNull())
    return graph.dedupe_vertices(members, "member_id", ATTRS)


def _vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    members = read_table(spark, data_dir, "members")
    return graph.graph_build(members, _edges(spark, data_dir), "member_id", ATTRS)


# Vertex set as SQL: smallest (name, age) per member id, plus bare endpoints.
_VERTICES = """
  WITH m AS (SELECT member_id AS id, name, age,
                    ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY name NULLS FIRST, age NULLS FIRST) AS rn
             FROM members WHERE member_id IS NOT NULL),
  v AS (SELECT id, name, age FROM m WHERE rn = 1),
  ep AS (SELECT src AS id FROM follow_edges WHERE src IS NOT NULL
         UNION SELECT dst FROM follow_edges WHERE dst IS NOT NULL)
  SELECT id, name, age FROM v
  UNION ALL SELECT id, NULL, NULL FROM ep WHERE id NOT IN (SELECT id FROM v)
"""
_EDGES = "SELECT * FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL"


def graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex set from members and follow edges, missing endpoints added."""
    return _vertices(spark, data_dir).select("id", "name", "age")


GRAPH_BUILD_SQL = f"SELECT id, name, age FROM ({_VERTICES}) t"


def graph_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices of the edge list, each with attribute 'abc'."""
    return graph.graph_from_edges(_edges(spark, data_dir), "abc")


GRAPH_FROM_EDGES_SQL = """
SELECT id, 'abc' AS attr FROM (SELECT src AS id FROM follow_edges WHERE src IS NOT NULL
                               UNION SELECT dst FROM follow_edges WHERE dst IS NOT NULL) t
"""


def graph_from_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges from bare (src, dst) pairs, each with attribute 1."""
    return graph.graph_from_pairs(_edges(spark, data_dir).select("src", "dst"))


GRAPH_FROM_PAIRS_SQL = f"SELECT src, dst, CAST(1 AS INTEGER) AS attr FROM ({_EDGES}) e"


def graph_unique_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per ordered pair with the number of merged edges."""
    return graph.graph_unique_edges(_edges(spark, data_dir))


GRAPH_UNIQUE_EDGES_SQL = f"SELECT src, dst, CAST(COUNT(*) AS BIGINT) AS attr FROM ({_EDGES}) e GROUP BY src, dst"


def graph_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming edge count of every vertex with at least one."""
    return graph.in_degrees(_edges(spark, data_dir))


GRAPH_IN_DEGREES_SQL = """
SELECT dst AS id, CAST(COUNT(*) AS BIGINT) AS degree FROM follow_edges WHERE dst IS NOT NULL GROUP BY dst
"""


def graph_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing edge count of every vertex with at least one."""
    return graph.out_degrees(_edges(spark, data_dir))


GRAPH_OUT_DEGREES_SQL = """
SELECT src AS id, CAST(COUNT(*) AS BIGINT) AS degree FROM follow_edges WHERE src IS NOT NULL GROUP BY src
"""

_TRIPLETS = f"""
  SELECT e.src, s.name AS src_name, s.age AS src_age, e.attr, e.dst, d.name AS dst_name, d.age AS dst_age
  FROM ({_EDGES}) e JOIN ({_VERTICES}) s ON e.src = s.id JOIN ({_VERTICES}) d ON e.dst = d.id
"""


def graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge with both endpoints' names and ages."""
    return graph.triplets(_members(spark, data_dir), _edges(spark, data_dir), ATTRS, ["attr"])


GRAPH_TRIPLETS_SQL = _TRIPLETS


def graph_map_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vertex's attribute replaced by (id + 1, (name, age)), ids kept."""
    return graph.map_vertices(_vertices(spark, data_dir).select("id", "name", "age"))


GRAPH_MAP_VERTICES_SQL = f"SELECT id, id + 1 AS next_id, name, age FROM ({_VERTICES}) v"


def graph_map_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge attribute followed by '!!!'."""
    return graph.map_edges(_edges(spark, data_dir), "!!!")


GRAPH_MAP_EDGES_SQL = f"SELECT src, dst, COALESCE(attr, 'null') || '!!!' AS attr FROM ({_EDGES}) e"


def graph_map_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge attribute rebuilt from its triplet as 'so ' + old attribute."""
    return graph.map_triplets(_members(spark, data_dir), _edges(spark, data_dir), "so ")


GRAPH_MAP_TRIPLETS_SQL = f"""
SELECT src, src_name, dst, dst_name, 'so ' || COALESCE(attr, 'null') AS attr FROM ({_TRIPLETS}) t
"""


def graph_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triplets of edges from sources above id 3 between vertices older than 19."""
    return graph.subgraph(
        _members(spark, data_dir), _edges(spark, data_dir), F.col("src") > 3, F.col("age") > 19, ATTRS, ["attr"]
    )


GRAPH_SUBGRAPH_SQL = f"SELECT * FROM ({_TRIPLETS}) t WHERE src > 3 AND src_age > 19 AND dst_age > 19"


def graph_reverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge flipped."""
    return graph.reverse(_edges(spark, data_dir).select("src", "dst", "attr"))


GRAPH_REVERSE_SQL = f"SELECT dst AS src, src AS dst, attr FROM ({_EDGES}) e"


def graph_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vertex, the sources of its incoming edges, sorted by id."""
    return graph.neighbors(_members(spark, data_dir), _edges(spark, data_dir), ATTRS, "in")


GRAPH_NEIGHBORS_SQL = f"""
WITH v AS ({_VERTICES}),
n AS (SELECT e.dst AS target, list({{'id': s.id, 'name': s.name, 'age': s.age}}
             ORDER BY s.id, s.name, s.age) AS neighbors
      FROM ({_EDGES}) e JOIN v s ON e.src = s.id GROUP BY e.dst)
SELECT v.id, COALESCE(n.neighbors, []) AS neighbors FROM v LEFT JOIN n ON v.id = n.target
"""


def graph_neighbors_either(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vertex, its neighbours over incoming and outgoing edges."""
    return graph.neighbors(_members(spark, data_dir), _edges(spark, data_dir), ATTRS, "either")


GRAPH_NEIGHBORS_EITHER_SQL = f"""
WITH v AS ({_VERTICES}),
m AS (SELECT e.dst AS target, e.src AS other FROM ({_EDGES}) e
      UNION ALL SELECT e.src, e.dst FROM ({_EDGES}) e),
n AS (SELECT m.target, list({{'id': o.id, 'name': o.name, 'age': o.age}}
             ORDER BY o.id, o.name, o.age) AS neighbors
      FROM m JOIN v o ON m.other = o.id GROUP BY m.target)
SELECT v.id, COALESCE(n.neighbors, []) AS neighbors FROM v LEFT JOIN n ON v.id = n.target
"""


def graph_aggregate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source names sent along edges, concatenated per destination by source id."""
    return graph.aggregate_messages(_members(spark, data_dir), _edges(spark, data_dir))


GRAPH_AGGREGATE_MESSAGES_SQL = f"""
SELECT e.dst AS id, string_agg(s.name, '' ORDER BY s.id) AS msg
FROM ({_EDGES}) e JOIN ({_VERTICES}) s ON e.src = s.id
WHERE s.name IS NOT NULL GROUP BY e.dst
"""


def most_followed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vertices with most incoming edges, with member names."""
    return graph.most_followed(_members(spark, data_dir), _edges(spark, data_dir), 10)


MOST_FOLLOWED_MEMBERS_SQL = f"""
WITH d AS (SELECT dst AS id, COUNT(*) AS degree FROM follow_edges WHERE dst IS NOT NULL GROUP BY dst),
t AS (SELECT id, degree FROM d ORDER BY degree DESC, id LIMIT 10)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY t.degree DESC, t.id) AS INTEGER) AS position,
       t.id, v.name, CAST(t.degree AS BIGINT) AS degree
FROM t LEFT JOIN ({_VERTICES}) v ON t.id = v.id
"""


def graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnormalised PageRank of every vertex, iterated to a 1e-6 fixed point."""
    return graph.pagerank(_vertices(spark, data_dir), _edges(spark, data_dir), 0.15, 1e-6)


def graph_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected component of every vertex, named by its smallest id."""
    return graph.connected_components(_vertices(spark, data_dir), _edges(spark, data_dir))


def graph_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each vertex of the undirected simple follow graph."""
    return graph.triangle_count(_vertices(spark, data_dir), _edges(spark, data_dir))


def edge_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """'hate' probability for every unlabelled follow edge.

    The model is trained on 80% of the labelled edges (a fixed hash split);
    the area under the ROC curve on the other 20% is logged and written as
    a one-row ``metrics`` folder beside the scores.
    """
    scores, auc = model.fit_and_score(_vertices(spark, data_dir), _edges(spark, data_dir))
    base = work_dir(spark, "edge_sentiment_model")
    log.info("edge_sentiment_model test AUC %.4f", auc)
    spark.createDataFrame([(auc,)], "test_auc double").write.mode("overwrite").json(f"{base}/metrics")
    scores.write.mode("overwrite").parquet(f"{base}/scores")
    return spark.read.parquet(f"{base}/scores")


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member pairs following each other, with the number of follow edges each way."""
    return graph.mutual_follows(_edges(spark, data_dir))


MUTUAL_FOLLOWS_SQL = f"""
WITH p AS (SELECT src, dst, COUNT(*) AS n FROM ({_EDGES}) e WHERE src <> dst GROUP BY src, dst)
SELECT f.src AS a, f.dst AS b, CAST(f.n AS BIGINT) AS a_to_b, CAST(r.n AS BIGINT) AS b_to_a
FROM p f JOIN p r ON f.src = r.dst AND f.dst = r.src
WHERE f.src < f.dst
"""


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten members for each one to follow next."""
    return graph_paths.follow_suggestions(read_table(spark, data_dir, "members"), read_table(spark, data_dir, "follow_edges"))


FOLLOW_SUGGESTIONS_SQL = """
WITH f AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst),
p AS (SELECT a.src AS id, b.dst AS suggested_id, CAST(COUNT(*) AS BIGINT) AS common
      FROM f a JOIN f b ON a.dst = b.src
      WHERE a.src <> b.dst AND a.src IN (SELECT member_id FROM members) AND b.dst IN (SELECT member_id FROM members)
        AND NOT EXISTS (SELECT 1 FROM f WHERE f.src = a.src AND f.dst = b.dst)
      GROUP BY ALL),
r AS (SELECT id, CAST(ROW_NUMBER() OVER (PARTITION BY id ORDER BY common DESC, suggested_id) AS INTEGER) AS position,
             suggested_id, common FROM p)
SELECT * FROM r WHERE position <= 10
"""


def graph_label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities in the network of circles, by repeated majority votes."""
    follows = read_table(spark, data_dir, "circle_follows")
    members = read_table(spark, data_dir, "members").select(F.col("member_id").alias("id"))
    ids = members.where("id IS NOT NULL").unionByName(graph.endpoint_ids(follows)).distinct()
    return graph_paths.label_propagation(ids, follows)
