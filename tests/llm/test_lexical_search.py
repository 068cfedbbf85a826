"""Ranked search against scoring every document in plain Python."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
from plain import ASCII_SMALL

from tessera.llm import lexical_search


def terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(ASCII_SMALL))


def plain(docs, items, k=10):
    counted = [(i, collections.Counter(terms(t))) for i, t in docs]
    n_docs = sum(1 for _, c in counted if c)
    length = sum(sum(c.values()) for _, c in counted)
    df = collections.Counter(t for _, c in counted for t in c)
    wanted = collections.defaultdict(set)
    for i, text in items:
        wanted[i] |= set(terms(text))
    found = []
    for item, words in wanted.items():
        scored = []
        for i, c in counted:
            m = 10 + 90 * sum(c.values()) * n_docs // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in words
            )
            if score > 0 and i is not None and item is not None:
                scored.append((-score, i))
        found += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k])]
    return sorted(found)


def test_matches_scoring_every_document(spark, odd_docs, odd_texts, no_docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 12)
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 6))) for _ in range(600)]
    weights = [1 / (i + 1) for i in range(600)]

    def prose(n):
        return "".join(w + rng.choice([" ", ", ", "\n", "_"]) for w in rng.choices(vocabulary, weights, k=n))

    docs = [(i, prose(rng.choice([3, 30, 100, 2000]))) for i in range(400)]
    docs += [(1000 + i, docs[i % 3][1]) for i in range(40)]  # many equal scores
    docs += [(2000 + i, t) for i, t in enumerate(odd_texts)] + [docs[5], (None, docs[7][1])]
    items = [(i, prose(20)) for i in range(30)] + [(31, None), (32, "!?"), (33, docs[0][1]), (3, "ABBA 你好"), (None, "a b")]
    tables = [
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id int, text string"),
    ]
    got = lexical_search.search(*tables)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain(docs, items)
    assert lexical_search.search(no_docs, tables[1]).collect() == []
    assert lexical_search.search(odd_docs, tables[1].limit(0)).collect() == []


def test_bounds_exclude_most_documents(monkeypatch):
    """Once a ranking is there, the signatures and not exact scores decide about most further documents."""
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(20_000)]
    weights = [1 / (i + 9) for i in range(20_000)]

    def block(n):
        texts = [" ".join(rng.choices(vocabulary, weights, k=120)) for _ in range(n)]
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        return lexical_search.terms_of(data, np.cumsum([0, *map(len, texts)]))

    first, later = block(3000), block(3000)
    hashes = np.unique(first.hashes[: first.first[1]][:25])
    table = pa.table({"item": [0], "terms": pa.array([hashes.view(np.int64).tolist()], pa.list_(pa.int64()))})
    queries = lexical_search.Queries(table)
    frequencies = collections.Counter()
    for words in (first, later):
        _, term, _ = lexical_search.distinct_terms(words)
        at, found = queries.find(term)
        frequencies.update(at[found].tolist())
    queries.weigh(6000, len(first.hashes) + len(later.hashes), frequencies)
    scored = []
    exact = lexical_search.exact_scores

    def counted(queries, query, *rest):
        scored.append(len(query))
        return exact(queries, query, *rest)

    monkeypatch.setattr(lexical_search, "exact_scores", counted)
    ranking = lexical_search.Ranking(1, 10)
    lexical_search.rank_block(queries, ranking, np.arange(3000), first)
    assert ranking.id[0] == 0
    scored.clear()
    lexical_search.rank_block(queries, ranking, np.arange(3000, 6000), later)
    assert sum(scored) < 3000 / 10, scored
