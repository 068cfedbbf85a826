"""The corpus pipeline's stages and the corpus queries on a small made-up corpus, with their results told in advance.

All texts, labels and credentials are made up for the tests.
"""

import math
import random
import struct
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import queries
from tessera.llm.tokens import default_tokenizer

from plain import words

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
KEY = "aK9x2Lq7Zt4Wb8Rv1Nc6Yd3M"


def _prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder of the tables, the documents' texts by id, and the ids that each stage must drop."""
    rng = random.Random(21)
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = _prose(rng, 40)
    texts = {i: " ".join(_prose(rng, 80)) for i in range(300)}
    texts |= {i: " ".join(w + "%%|" for w in _prose(rng, 80)) for i in range(300, 420)}
    labels = [(i, int(i < 300), 0) for i in range(420) if i % 3] + [(None, 0, 0), (1, None, None)]
    copied = texts[7].split()
    texts[500] = " ".join(copied)
    texts[501] = " ".join(copied[:-1] + ["otherwise"])
    texts[502] = " ".join(_prose(rng, 30) + item[:10] + ["replaced"] + item[11:] + _prose(rng, 30))
    for i in range(510, 530):
        key = "".join(rng.choices(KEY, k=24))
        texts[i] = " ".join([*_prose(rng, 40), f'api_key = "{key}"', *_prose(rng, 40), "Author: Szczepanski", *_prose(rng, 5)])
    texts[530] = None
    texts[531] = ""
    texts[532] = " ".join(_prose(rng, 9000))
    rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in texts.items()]
    rows.append(rows[20])  # the same row twice
    spark.createDataFrame(rows, DOCS).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    gone = {"quality rules": {*range(300, 420), 530, 531}, "near copies": {500, 501}, "benchmark leaks": {502}, "secrets": set()}
    return folder, texts, gone


def test_each_stage_drops_what_it_should(spark, corpus):
    folder, texts, gone = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = sorted([*texts, 20])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert result.schema == docs.schema, name
        left = [i for i in left if i not in gone[name]]
        assert sorted(r["doc_id"] for r in result.collect()) == left, name
        docs = result
    found = {r["doc_id"]: r for r in docs.collect()}
    for i, row in found.items():
        assert row["n_chars"] == len(row["text"])
        if 510 <= i < 530:
            before, secret, after = texts[i].split('"')
            assert row["text"] == f'{before}"[secret]"{after}'
        else:
            assert row["text"] == texts[i]

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs.dropDuplicates(["doc_id"]), folder).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokens = {i: len(tokenizer.encode(r["text"], add_special_tokens=False).ids) + 1 for i, r in found.items()}
    packed, sequences = dict.fromkeys(found, 0), {}
    for p in pieces:
        packed[p["doc_id"]] += p["n_tokens"]
        sequences.setdefault((p["sequence"], p["length"]), []).append((p["offset"], p["offset"] + p["n_tokens"]))
    assert packed == tokens
    assert len({number for number, _ in sequences}) == len(sequences)
    for (_, length), spans in sequences.items():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= length
        assert all(end == first for (_, end), (first, _) in zip(spans, spans[1:]))


def test_stages_take_an_empty_table(spark, corpus):
    folder = corpus[0]
    docs = spark.createDataFrame([], DOCS)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert result.count() == 0, name
        assert name == "packing" or result.columns == docs.columns


@pytest.fixture(scope="module")
def rows(corpus):
    """Ids and texts of the corpus's rows, the repeated one included."""
    texts = corpus[1]
    return [*texts.items(), (20, texts[20])]


def test_quality_query_counts_words_and_rejects_junk(spark, corpus, rows):
    found = queries.quality_verdicts(spark, corpus[0]).collect()
    assert Counter((r["doc_id"], r["n_words"], r["word_chars"]) for r in found) == Counter(
        (i, len(words(t)), sum(map(len, words(t)))) for i, t in rows
    )
    assert {r["doc_id"] for r in found if not r["kept"]} == corpus[2]["quality rules"]


@pytest.mark.parametrize("query", [queries.near_duplicate_groups, queries.similar_document_groups])
def test_copies_share_a_group(spark, corpus, rows, query):
    found = query(spark, corpus[0]).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in found) == Counter(
        (i, 7 if i in (500, 501) else i) for i, _ in rows
    )


def test_benchmark_queries_find_the_document_with_the_item(spark, corpus):
    leaks = queries.benchmark_leaks(spark, corpus[0]).collect()
    assert [(r["doc_id"], r["item_id"], r["first_word"], r["last_word"], r["n_same"]) for r in leaks] == [(502, 1, 30, 69, 39)]
    ranked = queries.benchmark_search(spark, corpus[0]).collect()
    assert {r["item_id"] for r in ranked} == {1}
    assert [r["doc_id"] for r in ranked if r["rank"] == 1] == [502]


def test_token_queries_match_the_tokenizer(spark, corpus, rows):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    start, want = 0, []
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert sorted(tuple(r) for r in queries.token_file_index(spark, corpus[0]).collect()) == want
    packed = Counter()
    for r in queries.packed_sequences(spark, corpus[0]).collect():
        packed[r["doc_id"]] += r["n_tokens"]
    tokens = Counter()
    for i, _, n, _ in want:
        tokens[i] += n
    assert packed == tokens


def test_likelihood_query_holds_out_a_seventh(spark, corpus, rows):
    lowered = [(i, [*words((t or "").lower()), None]) for i, t in rows]
    held = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, ws in lowered if i not in held for w in ws)
    n = sum(counts.values())
    want = sorted(
        (i, i in held, len(ws), sum(w in counts for w in ws), n,
         round(sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in ws), 4))
        for i, ws in lowered
    )
    found = queries.text_likelihoods(spark, corpus[0]).collect()
    assert sorted((*r[:5], round(r["base_score"], 4)) for r in found) == want
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in found)


def test_secret_query_finds_the_keys_and_nothing_else(spark, corpus):
    texts = corpus[1]
    found = queries.secret_findings(spark, corpus[0]).collect()
    assert {r["doc_id"]: texts[r["doc_id"]][r["first_char"]:r["end_char"]] for r in found} == {
        i: texts[i].split('"')[1] for i in range(510, 530)
    }


def test_license_and_passage_queries_cover_every_document(spark, corpus, rows):
    licenses = queries.license_findings(spark, corpus[0]).collect()
    assert Counter(r["doc_id"] for r in licenses) == Counter(i for i, _ in rows)
    assert {(r["n_base"], r["labels"]) for r in licenses} == {(0, "")}
    passages = queries.shared_passages(spark, corpus[0]).collect()
    assert {(r["doc_id"], r["first_id"], r["kept"]) for r in passages if r["doc_id"] != 20} == {
        (7, 7, True), (500, 7, False), (501, 7, False)
    }
