"""Every corpus operator against plain Python on small made-up texts, odd rows and empty tables included."""

from __future__ import annotations

import collections
import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from plain import ASCII_SMALL, words
from pyspark.sql import functions as F

from tessera.llm import (
    decontaminate,
    lattice_score,
    license_scan,
    near_dedup,
    packing,
    quality_rules,
    queries,
    repeated_passages,
    secret_scan,
    token_files,
    token_rollup,
)
from tessera.llm.simple8b import pack, unpack
from tessera.llm.tokens import default_tokenizer, word_encoder
from tessera.llm.words import Words


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def docs_of(spark, texts, first_id=0):
    return spark.createDataFrame([(first_id + i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def test_text_counts_match_plain_python(odd_docs, odd_texts):
    judged, report = quality_rules.judge(odd_docs, [])
    assert judged.columns == [*odd_docs.columns, report]
    got = {r["doc_id"]: r[report] for r in judged.collect()}
    for i, text in enumerate(odd_texts):
        w = words(text)
        windows = collections.Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {j for k in range(len(w) - 4) if windows[tuple(w[k : k + 5])] > 1 for j in range(k, k + 5)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        want = [
            len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
        ]
        assert [got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == want, i
        assert got[i]["base_failed"] == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))


def test_rules_find_junk_they_have_not_seen(spark, no_docs):
    rng = random.Random(1)
    good = [" ".join(prose(rng, 60)) for _ in range(300)]
    junk = [" ".join(w + "%%%" for w in prose(rng, 60)) for _ in range(150)]
    docs = docs_of(spark, good + junk)
    labels = spark.createDataFrame(
        [(i, int(i < 300)) for i in range(450) if i % 3] + [(None, 0), (1, None)], "doc_id long, quality int"
    )
    rules = quality_rules.rules_from_labels(docs, labels)
    judged, report = quality_rules.judge(docs, rules)
    kept = {r["doc_id"] for r in judged.where(f"{report}.kept").collect()}
    assert kept == set(range(300))
    assert quality_rules.rules_from_labels(no_docs, labels) == []


def shingles(text):
    w = words((text or "").translate(ASCII_SMALL))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_match_all_pairs(spark, odd_docs, odd_texts, no_docs):
    rng = random.Random(2)
    texts = list(odd_texts)
    for _ in range(12):  # chains of copies that drift apart, around the threshold
        text = prose(rng, rng.randint(20, 120))
        for _ in range(rng.randint(2, 8)):
            texts.append(" ".join(text))
            text = list(text)
            text[rng.randrange(len(text))] = "changed"
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    got = {r[0]: tuple(r[1:]) for r in near_dedup.near_duplicates(docs_of(spark, texts)).collect()}
    assert got == {i: (len(s), find(i), find(i) == i) for i, s in enumerate(sets)}
    rows = near_dedup.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert [(r["component_id"], r["kept"]) for r in rows if r["doc_id"] is None] == [(None, True)]
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LIST_BLOCK", 8)
    monkeypatch.setattr(near_dedup, "SET_BLOCK_BYTES", 4096)
    base = prose(random.Random(3), 80)
    texts = [" ".join(base[:i] + [f"new{i}"] + base[i + 1 :]) for i in range(60)]
    assert {r["component_id"] for r in near_dedup.near_duplicates(docs_of(spark, texts)).collect()} == {0}


def test_leaks_survive_replaced_words(spark, odd_docs, no_docs):
    rng = random.Random(4)
    items = [prose(rng, n) for n in (18, 30, 55)]
    changed = [w if i % 9 != 4 else "other" for i, w in enumerate(items[2])]
    texts = [
        " ".join(prose(rng, 50) + items[0] + prose(rng, 5)),
        " ".join(changed + prose(rng, 40)).upper(),
        " ".join(prose(rng, 200)),
        " ".join(prose(rng, 20) + items[1][:8] + prose(rng, 20)),
    ]
    benchmark = spark.createDataFrame(
        [(i, " ".join(x)) for i, x in enumerate(items)] + [(8, None), (9, ""), (None, "a b c d e f g h i j")],
        "item_id long, text string",
    )
    found = decontaminate.benchmark_overlaps(docs_of(spark, texts), benchmark)
    assert sorted((r["doc_id"], r["item_id"], r["first_word"], r["last_word"]) for r in found.collect()) == [
        (0, 0, 50, 67), (1, 2, 0, 54),
    ]
    kept = decontaminate.without_benchmark(docs_of(spark, texts), found)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3]
    assert decontaminate.benchmark_overlaps(odd_docs, benchmark).count() == 0
    assert decontaminate.benchmark_overlaps(no_docs, benchmark).count() == 0


def test_leaks_survive_regular_replacements(spark):
    rng = random.Random(13)
    item = prose(rng, 60)
    texts = [
        " ".join(f"new{i}" if i % every == at else w for i, w in enumerate(item))
        for every in range(4, 13)
        for at in range(every)
    ]
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    found = decontaminate.benchmark_overlaps(docs_of(spark, texts), benchmark)
    assert {r["doc_id"] for r in found.collect()} == set(range(len(texts)))


def test_short_items_are_found(spark):
    rng = random.Random(14)
    items = ["Which river is the longest", "name all seven hills of old Rome", "six times seven"]
    texts = [" ".join([*prose(rng, 9), x, *prose(rng, 9)]) for x in [*items, "name all seven peaks of old Rome", "six times eight"]]
    texts += ["all seven hills of old Rome", " ".join(prose(rng, 30))]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.benchmark_overlaps(docs_of(spark, texts), benchmark)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(0, 0), (1, 1), (2, 2), (3, 1), (5, 1)]


def test_secrets_are_told_from_other_strings(spark, odd_docs, no_docs):
    rng = random.Random(5)
    hexes = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    # Credentials and card numbers here are random and belong to nobody.
    texts = []
    for i in range(240):
        secret, number = f'token = "{hexes(40)}"', "".join(rng.choices("0123456789", k=16))
        texts.append(" ".join(prose(rng, 8) + [secret if i % 2 else f"card {number}"] + prose(rng, 8)))
    docs, tokenizer = docs_of(spark, texts), default_tokenizer()
    forest = secret_scan.train_forest(secret_scan.findings_by_form(docs.where("doc_id < 160"), tokenizer))
    found = {r["doc_id"] for r in secret_scan.find_secrets(docs, forest, tokenizer).collect()}
    assert found == set(range(1, 240, 2))
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(docs, forest, tokenizer).collect()}
    assert all(('token = "[secret]"' in t) == bool(i % 2) for i, t in clean.items())
    assert sorted(map(repr, secret_scan.redact_secrets(odd_docs, forest, tokenizer).collect())) == sorted(map(repr, odd_docs.collect()))
    assert secret_scan.train_forest(secret_scan.findings_by_form(no_docs, tokenizer)) is None
    assert secret_scan.find_secrets(docs, None, tokenizer).count() == 120


def test_short_and_odd_secrets_are_found(spark):
    rng = random.Random(15)
    # All credentials here are made up for the test.
    letters = lambda n: "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=n))
    made = [f'token = "{letters(16)}"' if i % 2 else f'password = "{letters(4)}{i}&{letters(3)}"' for i in range(120)]
    plain = [f"{name}: {word}" for name in ("token", "password") for word in ("the", "required", "string", "your", "number")]
    texts = [f"{' '.join(prose(rng, 5))} {x} {' '.join(prose(rng, 5))}" for x in made + plain * 6]
    tokenizer = default_tokenizer()
    forest = secret_scan.train_forest(secret_scan.findings_by_form(docs_of(spark, texts), tokenizer))
    new = ['password = "Tr0ub4dor&3"', 'token = "qwhzkfplmvbnxcrt"', "pwd=x7!k, next", "token: string"]
    clean = secret_scan.redact_secrets(docs_of(spark, new), forest, tokenizer).orderBy("doc_id").collect()
    assert [r["text"] for r in clean] == ['password = "[secret]"', 'token = "[secret]"', "pwd=[secret], next", "token: string"]


def test_rare_credentials_reach_the_forest(spark):
    n = len(secret_scan.FEATURES)
    rows = [([float(i)] * n, 0) for i in range(300)] + [([7.5] * n, 0)] * 300 + [([1000.0 + i] * n, 1) for i in range(3)]
    forest = secret_scan.train_forest(spark.createDataFrame(rows, "features array<double>, is_secret int"), max_findings=20)
    assert forest is not None
    low, high = forest.probability(np.array([[5.0] * n, [1001.0] * n]))
    assert low < 0.5 < high


def _with_n_tokens(changes):
    counted = packing.token_counts(changes.select(F.struct("source", "lang", "sign").alias("row"), "text"), default_tokenizer(), "row")
    return counted.select("id.*", (F.col("n_tokens") - 1).alias("n_tokens"))


def test_rollup_adds_signed_changes_once(spark, tmp_path, odd_docs):
    store = f"{tmp_path}/totals"
    schema = "text string, source string, lang string, sign int"
    load = spark.createDataFrame([("a b c", "s", "en", 1), ("d e", "s", None, 1), (None, "t", "en", 1)], schema)
    revise = spark.createDataFrame([("a b c", "s", "en", -1), ("a b c d", "s", "en", 1), (None, "t", "en", -1)], schema)
    for batch, changes in (("1", load), ("2", revise), ("2", revise), ("1", load)):
        token_rollup.commit_batch(store, batch, token_rollup.signed_totals(_with_n_tokens(changes), "v1"))
    got = {tuple(r) for r in token_rollup.current_totals(spark, store).collect()}
    assert got == {("s", "en", "v1", 1, 4), ("s", None, "v1", 1, 2)}
    totals = token_rollup.signed_totals(_with_n_tokens(odd_docs.withColumnRenamed("n_words", "sign")), "v1")
    assert totals.count() == 2


def test_token_totals_follow_revisions(spark, tmp_path):
    texts = ["a b\na b\nc", "d e", "f\nf\nf", None]
    rows = [(i, t, "s", "en") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(2, 1), (1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    (row,) = queries.token_totals(spark, str(tmp_path)).collect()
    assert (row["documents"], row["tokens"]) == (3, 5)


def test_packing_places_every_token_once(spark, odd_docs, no_docs):
    rng = random.Random(6)
    sizes = {i: rng.choice([0, 1, 3, 40, 100, 128, 129, 700]) for i in range(400)}
    counts = spark.createDataFrame(list(sizes.items()) + [(None, 5), (900, None)], "id long, n_tokens long")
    rows = packing.pack_documents(counts, (64, 128, 256)).collect()
    of_doc, of_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        of_doc[r["id"]].append((r["first_token"], r["n_tokens"]))
        of_sequence[r["sequence"], r["length"]].append((r["offset"], r["n_tokens"]))
    assert len({s for s, _ in of_sequence}) == len(of_sequence)
    for parts, whole in [(of_doc[i], n) for i, n in sizes.items()] + [(of_doc[None], 5)]:
        assert [a for a, _ in sorted(parts)] == list(itertools.accumulate([0] + [n for _, n in sorted(parts)]))[:-1][: len(parts)]
        assert sum(n for _, n in parts) == whole
    for (_, length), parts in of_sequence.items():
        used = sum(n for _, n in parts)
        assert length == min(x for x in (64, 128, 256) if x >= used)
        assert all(a + n == b for (a, n), (b, _) in itertools.pairwise(sorted(parts)))
    assert sum(n for p in of_sequence.values() for _, n in p) > 0.9 * sum(length for _, length in of_sequence)
    assert packing.pack_documents(packing.token_counts(no_docs, default_tokenizer())).count() == 0


def test_licenses_match_a_plain_search(odd_docs, no_docs, spark):
    texts = [
        "Released Under the MIT-License. under the mit license!", "CC BY-NC 4.0 and Apache License, Version 2.0", "under the mit",
        "Permission is hereby granted, free of charge, to any person who obtains a copy of this software", None, "",
    ]
    got = {r[0]: tuple(r[1:]) for r in license_scan.scan_licenses(docs_of(spark, texts)).collect()}
    assert got[0] == (9, 2, 1, 5, "mit", "mit", 1.0)
    assert got[1] == (11, 2, 0, 6, "apache-2,cc-by-nc", "apache-2,cc-by-nc", 1.0)
    assert got[2] == (3, 0, None, None, "", "", 0.0)
    assert got[3][1:6] == (0, None, None, "", "mit") and 0.6 <= got[3][6] < 1
    assert got[4] == got[5] == (0, 0, None, None, "", "", 0.0)
    assert license_scan.scan_licenses(odd_docs).count() == odd_docs.count()
    assert license_scan.scan_licenses(no_docs).count() == 0


def test_related_licenses_get_their_own_labels(spark):
    commons = "Licensed under a Creative Commons Attribution{} 4.0 International License."
    want = {
        commons.format(""): "cc-by",
        commons.format("-NonCommercial"): "cc-by-nc",
        commons.format("-ShareAlike"): "cc-by-sa",
        commons.format("-NoDerivatives"): "cc-by-nd",
        commons.format("-NonCommercial-ShareAlike"): "cc-by-nc-sa",
        "Shared as CC BY-NC-SA 4.0 by us": "cc-by-nc,cc-by-nc-sa",
        "Licensed under the GNU General Public License, version 2": "gpl-2",
        "Licensed under the GNU General Public License version 3": "gpl-3",
        "Licensed under the GNU General Public License version 1": "",
        "Released under the GNU Lesser General Public License version 3": "lgpl-3",
        "Released under the GNU Affero General Public License v3": "agpl-3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License, or (at your option) any later version": "gpl-2",
    }
    got = {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(docs_of(spark, want)).collect()}
    assert [got[i] for i in range(len(want))] == list(want.values())
    own = [("house", "for use within our own house only"), ("garden", "for use within our own garden only")]
    found = license_scan.scan_licenses(docs_of(spark, ["For use within our own garden only!"]), statements=own)
    assert found.first()["labels"] == "garden"


def test_repeated_passages_are_found_at_any_shift(spark, odd_docs, no_docs):
    rng = random.Random(7)
    passage = prose(rng, 55)
    texts = [" ".join(prose(rng, n) + passage + prose(rng, 30)) for n in range(0, 60, 3)]
    texts += [" ".join(prose(rng, 100)) for _ in range(20)]
    found = repeated_passages.repeated_passages(docs_of(spark, texts)).collect()
    assert {r["doc_id"] for r in found} == set(range(20))
    assert [r["doc_id"] for r in found if r["kept"]] == [0]
    joined = " ".join(passage)
    assert all(texts[r["doc_id"]].encode()[r["first_byte"] : r["end_byte"]].decode() in joined for r in found)
    assert repeated_passages.repeated_passages(odd_docs).count() == 0
    assert repeated_passages.repeated_passages(no_docs).count() == 0


def test_no_repeated_passage_is_lost(spark):
    rng = random.Random(11)
    passage = prose(rng, 1000)
    common = " ".join(passage[400:430])  # a phrase that the first document has alone
    texts = [" ".join([*prose(rng, 40), common, *prose(rng, 40)])]
    texts += [" ".join(prose(rng, 20) + passage + prose(rng, 20)) for _ in range(2)]
    found = repeated_passages.repeated_passages(docs_of(spark, texts)).collect()
    assert sorted((r["doc_id"], r["n_words"], r["first_id"], r["kept"]) for r in found) == [(1, 1000, 1, True), (2, 1000, 1, False)]


def test_repeated_passages_match_all_windows(spark):
    rng, size = random.Random(12), 50
    pool = [rng.choice("abc") * rng.randint(1, 3) for _ in range(900)]
    texts = []
    for _ in range(60):  # pieces of one text, many of them just long enough or just too short
        cuts = [(rng.randrange(800), rng.choice([30, 49, 50, 51, 52, 90])) for _ in range(rng.randint(1, 4))]
        texts.append(" ".join(w for a, n in cuts for w in [f"own{rng.random()}", *pool[a : a + n]]))
    first, having = {}, collections.Counter()
    windows = [[tuple(w[k : k + size]) for k in range(len(w) - size + 1)] for w in map(words, texts)]
    for i, own in enumerate(windows):
        for x in set(own):
            first.setdefault(x, i)
            having[x] += 1
    want = {}
    for i, own in enumerate(windows):
        for k, x in enumerate(own):
            if having[x] > 1:
                for j in range(k, k + size):
                    want[i, j] = want.get((i, j), False) or first[x] == i
    got = {}
    for r in repeated_passages.repeated_passages(docs_of(spark, texts)).collect():
        text = texts[r["doc_id"]].encode()
        start = len(text[: r["first_byte"]].split())
        assert len(text[r["first_byte"] : r["end_byte"]].split()) == r["n_words"]
        for j in range(start, start + r["n_words"]):
            assert (r["doc_id"], j) not in got
            got[r["doc_id"], j] = r["kept"]
    assert got == want and {True, False} == set(want.values())


def test_copies_of_a_passage_have_the_same_inner_chunks():
    rng = np.random.default_rng(3)
    for size in (2, 5, 9, 13, 50):
        for letters in (1, 2, 26):
            passage = [chr(97 + i) for i in rng.integers(0, letters, size)]
            seen = set()
            for _ in range(20):  # the same passage between words of its own
                own = [[f"o{i}" for i in rng.integers(0, 99, n)] for n in rng.integers(0, 40, 2)]
                text = " ".join([*own[0], *passage, *own[1]]).encode()
                found = []

                def note(digests):
                    found.append(digests)
                    return np.ones(len(digests), bool)

                block = Words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
                at = repeated_passages.extensible_windows(block, size, note)
                assert len(own[0]) in at
                chunks = set(found[0].tolist())
                seen = seen & chunks if seen else chunks
            assert seen, (size, letters)


def test_a_passage_in_very_many_documents(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "FEW_COPIES", 20)
    rng = random.Random(13)
    line, other = prose(rng, 60), prose(rng, 60)
    texts = [" ".join([f"before{i}", *line, f"after{i}", *(other if i % 20 == 3 else [])]) for i in range(100)]
    found = repeated_passages.repeated_passages(docs_of(spark, texts)).collect()
    want = [(i, 60, 0, i == 0) for i in range(100)] + [(i, 60, 3, i == 3) for i in range(3, 100, 20)]
    assert sorted((r["doc_id"], r["n_words"], r["first_id"], r["kept"]) for r in found) == sorted(want)


def test_token_files_round_trip(spark, tmp_path, odd_docs, odd_texts, no_docs):
    tokenizer = default_tokenizer()
    token_files.write_token_files(odd_docs, f"{tmp_path}/odd", tokenizer, end_id=2)
    got = sorted(map(tuple, token_files.read_token_files(spark, f"{tmp_path}/odd").collect()), key=lambda r: r[1])
    texts = ["no id but words here"] + odd_texts[:5] + odd_texts[4:]
    ids = [None, 0, 1, 2, 3, 4, *range(4, len(odd_texts))]
    start = 0
    for i, text, row in zip(ids, texts, got, strict=True):
        tokens = word_encoder(tokenizer).tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert row == (i, start, len(tokens), zlib.crc32(np.array(tokens, "<u4")))
        start += len(tokens)
    token_files.write_token_files(no_docs, f"{tmp_path}/none", tokenizer, end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 70_000), st.integers(0, 2**64 - 1)), max_size=700))
def test_simple8b_round_trip(values):
    values = np.array(values, np.uint64)
    coded, first_words = pack(values)
    assert (unpack(coded, first_words, len(values)) == values).all()


def test_word_sums_match_all_segmentations():
    pieces = [b" a", b" ab", b"a", b"b", b"ab", b"ba", b" "]
    log_p = np.log(np.array([0.2, 0.1, 0.15, 0.15, 0.1, 0.1, 0.1, 0.1]))
    p = dict(zip(pieces, np.exp(log_p)))

    def total(rest):
        return 1.0 if not rest else sum(p[rest[:k]] * total(rest[k:]) for k in range(1, len(rest) + 1) if rest[:k] in p)

    some = [b"a", b"ab", b"abba", b"bbbab", b""]
    got = lattice_score.Vocabulary(pieces, log_p).score(some)
    assert np.allclose(got[:-1], [math.log(total(b" " + w)) for w in some[:-1]]) and got[-1] == log_p[-1]


def test_base_scores_match_word_counts(spark, odd_docs, odd_texts, no_docs):
    import os

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = lattice_score.score_texts(odd_docs, "doc_id % 2 = 1", vocabulary).collect()
    texts = {i: words((t or "").translate(ASCII_SMALL)) + [""] for i, t in enumerate(odd_texts)}
    texts[None] = ["no", "id", "but", "words", "here", ""]
    counts = collections.Counter(w for i, t in texts.items() if i is None or i % 2 == 0 for w in t * (2 if i == 4 else 1))
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == odd_docs.count()
    for r in rows:
        t = texts[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), sum(counts[w] > 0 for w in t), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t))
        assert r["score"] < 0 and math.isfinite(r["score"])
    assert lattice_score.score_texts(no_docs, "false", vocabulary).count() == 0
