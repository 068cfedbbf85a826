"""Texts that once broke or misled the corpus operators; all names and credentials here are made up for the tests."""

from __future__ import annotations

import random
import time

import numpy as np

from tessera.llm import secret_scan, token_rollup, tokens
from tessera.llm.tokens import WordEncoder, default_tokenizer


def test_ids_match_the_tokenizer_beside_any_white_space(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_WORDS", 300)  # words are forgotten and learnt again
    encoder, rng = WordEncoder(default_tokenizer()), random.Random(1)
    pieces = [" ", " ", "　", " ", "\x85", "\x1c", " ", "\n", "É", "ß", "a", "Word", "12", "%", "<", "你好"]
    for _ in range(60):
        texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(20)]
        raw = [t.encode() for t in texts]
        data, offsets = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
        ids, counts = encoder.encode(data, offsets)
        want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert np.split(ids, np.cumsum(counts)[:-1])[-1].tolist() == want[-1]
        assert ids.tolist() == [i for found in want for i in found]
        assert encoder.counts(data, offsets).tolist() == list(map(len, want))


def values(text):
    return [text[a:b] for a, b in secret_scan.candidates(text)]


def test_names_within_words_assign_no_secrets():
    for text in ["Author: Szczepanski9 wrote this", "tokenizer: word_bpe_49k", "TOKENIZER: v2", "Authority: 12th district"]:
        assert values(text) == []
        assert secret_scan.SECRET_NAME.search(text) is None
    for text in ["auth: x7y", "accessToken: x7y", "DB_PASSWORD=x7y", "tokens = x7y", 'api_key: "x7y"', "token_value: x7y).", "PWD: x7y,"]:
        assert values(text) == ["x7y"], text


def test_long_runs_after_a_secret_name_take_linear_time():
    start = time.process_time()
    text = "auth: x" + "." * 1_000_000 + "y"
    assert values(text) == [text[6:]]
    assert values("auth: x" + "." * 1_000_000) == ["x"]
    assert time.process_time() - start < 2


def test_a_batch_delivered_again_replaces_its_rows_even_when_empty(spark, tmp_path):
    rows = [("s", "en", 5, 1), ("s", None, None, None), ("s", "en", 2, -1)]
    changes = spark.createDataFrame(rows, "source string, lang string, n_tokens long, sign int")
    store = str(tmp_path / "store")
    for batch in ("a", "b/1", "b/1"):
        token_rollup.commit_batch(store, batch, token_rollup.signed_totals(changes, "v1"))

    def totals():
        return sorted((tuple(r) for r in token_rollup.current_totals(spark, store).collect()), key=repr)

    assert totals() == [("s", "en", "v1", 0, 6), ("s", None, "v1", 2, 0)]
    token_rollup.commit_batch(store, "b/1", token_rollup.signed_totals(changes.limit(0), "v1"))
    assert totals() == [("s", "en", "v1", 0, 3), ("s", None, "v1", 1, 0)]
