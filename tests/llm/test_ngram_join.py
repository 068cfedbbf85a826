"""The exact n-gram join against comparing all pairs in plain Python."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from plain import ASCII_SMALL, words

from tessera.llm import group_links, near_dedup, ngram_join


def shingles(text):
    w = words((text or "").translate(ASCII_SMALL))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def components(sets, percent):
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return [find(i) for i in range(len(sets))]


def drifting_copies(rng, groups, longest):
    """Chains of copies that drift apart, around the threshold, by replaced, added and dropped words."""
    texts = []
    for _ in range(groups):
        text = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(1, longest))]
        for _ in range(rng.randint(2, 7)):
            texts.append(" ".join(text))
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice([[], ["new"], ["new", "words"]]) + text[at + rng.randint(0, 1) :] or ["one"]
    return texts


@pytest.mark.parametrize("costs", [(2, 32, 1024), (2, 3, 4)])  # the second one avoids nearly all shared segments
def test_matches_all_pairs(spark, odd_docs, odd_texts, no_docs, monkeypatch, costs):
    monkeypatch.setattr(ngram_join, "COSTS", costs)
    rng = random.Random(7)
    common = " ".join(f"c{i}" for i in range(30))
    texts = [*odd_texts, *drifting_copies(rng, 40, 15), *drifting_copies(rng, 30, 300)]
    texts += [f"{common} {' '.join(f'd{i}x{j}' for j in range(i % 20))}" for i in range(40)]
    sets = [shingles(t) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = ngram_join.similar_documents(docs)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    want = components(sets, 80)
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == {i: (len(s), want[i]) for i, s in enumerate(sets)}
    if costs[-1] > 4:
        rows = ngram_join.similar_documents(odd_docs).collect()
        assert len(rows) == odd_docs.count()
        assert [r["component_id"] for r in rows if r["doc_id"] is None] == [None]
        assert ngram_join.similar_documents(no_docs).count() == 0


@pytest.mark.parametrize("costly", [0, 0.5, 1])
def test_lookups_find_every_similar_set(costly):
    """Whatever segments cost, two sets that are similar enough meet in a lookup."""
    rng = np.random.default_rng(8)
    bands = ngram_join.Bands(80, 500)
    for size in [4, 5, 6, 8, 9, 10, 13, 14, 20, 40, 77, 150, 400]:
        for _ in range(60):
            a = rng.integers(1, 1 << 62, size).astype(np.uint64)
            dropped = rng.integers(0, size // 5 + 1)
            b = a[dropped:]
            more = 0
            while 100 * len(b) >= 80 * (size + more + 1) and len(b) + more + 1 <= size and rng.random() < 0.9:
                more += 1
            b = np.concatenate([b, rng.integers(1, 1 << 62, more).astype(np.uint64)])
            band = bands.of(np.array([len(b)]))
            text = np.zeros(size, np.int64)
            ours = ngram_join.Segments(bands, text, a, band)
            theirs = ngram_join.Segments(bands, text[: len(b)], b, band)
            cost = np.where(rng.random(len(ours.key)) < costly, 3, 1)
            wanted, _ = ngram_join.lookups(ours, cost, bands.needed(np.array([size]), band))
            less, _ = theirs.without_one(np.arange(len(theirs.key)))
            kept = [theirs.key, near_dedup.mix(less ^ ngram_join._DELETED), theirs.empty()[0]]
            assert np.isin(wanted, np.concatenate(kept)).any(), (size, dropped, more)


def test_large_groups_connect_like_all_pairs(spark, monkeypatch):
    """Numbers on a line, near when next to each other: chains within a group cross all its blocks."""
    monkeypatch.setattr(group_links, "PIVOT_SHARE", 2)
    rng = random.Random(9)
    rows = [(g, i, 6) for g in range(3) for i in rng.sample(range(1000 * g, 1000 * g + 260), 200)] + [(9, 5000, 1), (9, 5001, 1)]
    members = spark.createDataFrame(rows, "group long, id long, n_blocks long")

    def compare(table):
        ids = table["id"].to_numpy()
        return lambda i, others: abs(ids[others] - ids[i]) <= 1

    found = group_links.group_links(members, compare).collect()
    ids = sorted(r[1] for r in rows)
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in found:
        assert abs(a - b) == 1
        x, y = sorted((find(a), find(b)))
        root[y] = x
    assert all((find(a) == find(b)) == (b - a == 1) for a, b in zip(ids, ids[1:]))
