"""Helpers for the corpus operators' tests; the session comes from the folder above."""

from __future__ import annotations

import pytest

@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made-up texts with the shapes that break text code."""
    return [
        None,
        "",
        " \n\t ",
        "one",
        "a b c d",
        "a b c d e",
        "A b C d e",
        "x " * 3000,
        "long" * 20_000,
        "É é ñ ß 你好 👍🏽 　 z\x1cq r",
        "line one is here\nline one is here\n\nline two",
        "### *** $$$ <b>&amp;</b> | 50% |",
        "\n".join(f"w{i} w{i + 1} and more of it {i * i}" for i in range(400)),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with ids, one repeated row, one row without an id, and columns that operators also use."""
    rows = [(i, t, "s", None, 7, "x") for i, t in enumerate(odd_texts)]
    rows += [rows[4], (None, "no id but words here", None, "en", 1, "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_words long, kept string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
