"""Suggestions and communities against plain Python on small made-up graphs."""

import collections
import random

from compare import rows_of

from tessera import session
from tessera.operators import graph_paths

EDGES = "src bigint, dst bigint"


def _edges(rng, n, vertices):
    edges = [(rng.choice([1, rng.randrange(vertices)]), rng.choice([1, 2, rng.randrange(vertices)])) for _ in range(n)]
    return edges + edges[:9] + [(None, 1), (2, None), (3, 3)]


def test_suggestions_match_counting_all_paths(spark):
    edges = _edges(random.Random(1), 300, 40)
    members = [(i, "x") for i in range(0, 44, 2)] + [(1, "a"), (1, "b")]
    follows = collections.defaultdict(set)
    for a, b in edges:
        if None not in (a, b) and a != b:
            follows[a].add(b)
    ids, want = {i for i, _ in members}, []
    for a in ids:
        common = collections.Counter(c for b in follows[a] for c in follows[b] if c in ids and c != a and c not in follows[a])
        best = sorted(common.items(), key=lambda x: (-x[1], x[0]))[:4]
        want += [(a, i + 1, c, n) for i, (c, n) in enumerate(best)]
    tables = spark.createDataFrame(members, "member_id bigint, name string"), spark.createDataFrame(edges, EDGES)
    for paths in (1 << 20, 5):  # the second one deals every hub out over many parts
        assert rows_of(graph_paths.follow_suggestions(*tables, 4, paths)) == sorted(want, key=repr)
    assert graph_paths.follow_suggestions(tables[0].limit(0), tables[1]).count() == 0


def _votes(ids, edges, count=False):
    around = collections.defaultdict(list)
    for a, b in edges:
        if None not in (a, b) and a != b:
            around[a].append(b)
            around[b].append(a)
    rounds = [{i: i for i in ids}]
    while True:
        last, new = rounds[-1], {}
        for i in ids:
            votes = collections.Counter([last[i], *(last[x] for x in around[i])])
            new[i] = min(votes, key=lambda label: (-votes[label], label))
        rounds.append(new)
        if new == last or (len(rounds) > 2 and new == rounds[-3]):
            found = sorted(((i, min(new[i], last[i])) for i in ids), key=repr)
            return (found, len(rounds) - 1) if count else found


def test_communities_match_voting_in_plain_python(spark):
    rng = random.Random(2)
    circles = [(9 * c + rng.randrange(9), 9 * c + rng.randrange(9)) for c in range(6) for _ in range(25)]
    # Two sides that vote for each other's labels change places for ever.
    swapping = [(a, b) for a in (70, 71, 72) for b in (80, 81, 82)] * 2
    for edges in (circles + [(1, 30), (8, 50), (None, 4)], swapping, _edges(rng, 80, 40), [(5, 5)]):
        ids = {x for e in edges for x in e if x is not None} | {100}
        vertices = spark.createDataFrame([(i,) for i in ids], "id bigint")
        want = _votes(ids, edges)
        assert rows_of(graph_paths.label_propagation(vertices, spark.createDataFrame(edges, EDGES))) == want
        turned = spark.createDataFrame([(b, a) for a, b in edges], EDGES)
        if edges is swapping:
            assert rows_of(graph_paths.label_propagation(vertices, turned)) == want


def test_late_rounds_store_no_whole_state(spark):
    # Circles settle at once, while labels still move along a path.
    circles = [(100 * c + i, 100 * c + j) for c in range(1, 40) for i in range(6) for j in range(i)]
    path = [(i, i + 1) for i in range(30)] + [(i, i + 1) for i in range(0, 30, 3)]
    edges = circles + path
    ids = {x for e in edges for x in e}
    vertices, before = spark.createDataFrame([(i,) for i in ids], "id bigint"), len(session._STORED)
    got = rows_of(graph_paths.label_propagation(vertices, spark.createDataFrame(edges, EDGES)))
    want, rounds = _votes(ids, edges, True)
    assert got == want
    assert rounds > 6 and len(session._STORED) - before < rounds
