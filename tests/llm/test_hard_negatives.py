"""Hard negatives against scoring every pair of rows in plain Python."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tessera.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain(rows, is_anchor, n_positives=5, n_negatives=3, low=50, high=95):
    rows = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, v, label, _ in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for anchor in {r[0]: r for r in sorted(rows, reverse=True) if is_anchor(r[0])}.values():
        scored = sorted((-sum(a * b for a, b in zip(v, anchor[2])), i, label) for i, label, v in rows)
        positives = [(-s, i) for s, i, label in scored if label == anchor[1] and i != anchor[0]][:n_positives]
        for score, i in positives:
            hard = [(-s, j) for s, j, label in scored if label != anchor[1] and low * score <= -100 * s <= high * score]
            found += [(anchor[0], i, k + 1, j, score, s) for k, (s, j) in enumerate(hard[:n_negatives])]
    return sorted(found)


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", 7)  # several blocks of anchors
    monkeypatch.setattr(hn, "HELD_SCORES", 100)
    rng = random.Random(1)
    centres = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)], rng.randrange(4), "x") for i in range(300)]
    rows += [(300 + i, centres[0], i % 3, "many equal scores") for i in range(60)]
    rows += [
        (400, None, 1, ""), (404, [0.1, None, 0.2], 1, ""), (408, [float("nan")] * 6, 1, ""), (412, centres[1], None, ""),
        (416, [], 1, ""), (420, [0.5], 2, ""), (424, [0.2] * 9, 2, ""), (428, [-x for x in centres[0]], 0, ""),
        (432, [float("inf")] * 6, 0, ""), (None, centres[2], 1, ""), (7, centres[3], 2, "repeated id"), rows[4],
    ]
    # Floats as the table holds them.
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    rows = [tuple(r) for r in table.collect()]
    got = hn.hard_negatives(table, F.col("vec_id") % 4 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = plain(rows, lambda i: i % 4 == 0)
    assert len({r[0] for r in want}) > 50
    assert sorted(map(tuple, got.collect())) == want


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([(1, [0.5], 1, "")], SCHEMA)
    assert hn.hard_negatives(table, F.col("vec_id") == 2).collect() == []
    assert hn.hard_negatives(table, F.col("vec_id") == 1).collect() == []
    assert hn.hard_negatives(table.limit(0), F.col("vec_id") == 1).collect() == []


def test_very_long_vectors_take_no_part(spark):
    rows = [(i, [v], i % 2, "") for i, v in enumerate([1.0, 0.7, 1.0, 0.6, 1e30])]
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 4 == 0)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [
        (0, 2, 1, 1, 65536, 45824), (0, 2, 2, 3, 65536, 39168)
    ]
