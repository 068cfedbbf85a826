"""License statements in documents, found by diagonal voting.

Every run of three words of every document is hashed and joined to the places
of the same run in known license phrases.  All runs of one copy of a phrase lie
on one diagonal (document position minus phrase position), so each match votes
for its diagonal; a word put in or left out moves the rest to a neighbouring
diagonal, and neighbours are merged.  What remains is verified by the share of
the phrase that was found and by the length of its span.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 3

#: Diagonals so far apart at most belong to one copy of a phrase.
MAX_SHIFT = 2

#: Share of a statement's word runs that must be found.
MIN_SHARE = 0.6

#: Short phrases that name a license and count only as they stand.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

_CC = {
    "": [""],
    "-nc": [" noncommercial", " non commercial"],
    "-sa": [" sharealike", " share alike"],
    "-nd": [" noderivatives", " noderivs", " no derivatives"],
    "-nc-sa": [" noncommercial sharealike", " non commercial share alike"],
    "-nc-nd": [" noncommercial noderivatives", " noncommercial noderivs", " non commercial no derivatives"],
}
_GNU = [
    ("gpl-2", "general", "2"), ("gpl-3", "general", "3"), ("agpl-3", "affero general", "3"),
    ("lgpl-2.1", "lesser general", "2 1"), ("lgpl-3", "lesser general", "3"),
]

#: Sentences from license notices, which may differ in a few words, but not in those in brackets:
#: these tell a license from its relatives.  Brackets hold at least :data:`K` words, a sentence at most 66.
STATEMENTS = [
    ("apache-2", "you may not use this file except in compliance with the license"),
    ("apache-2", "licensed under the [apache license version 2 0]"),
    ("boost-1", "distributed under the [boost software license version 1 0]"),
    ("bsd", "redistributions of source code must retain the above copyright notice"),
    ("epl-1", "made available under the terms of the [eclipse public license v1 0]"),
    ("epl-2", "made available under the terms of the [eclipse public license 2 0]"),
    ("epl-2", "made available under the terms of the [eclipse public license v 2 0]"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-1.1", "the contents of this file are subject to the [mozilla public license version 1 1]"),
    ("mpl-2", "this source code form is subject to the terms of the [mozilla public license v 2 0]"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    *(
        (f"cc-by{kind}", f"licensed under a creative [commons attribution{name} {version}] license")
        for kind, names in _CC.items()
        for name in names
        for version in ("4 0 international", "3 0 unported")
    ),
    *((f"cc-by{kind}", f"[cc by{kind.replace('-', ' ')} 4 0]") for kind in _CC),
    *(
        (label, sentence.format(name=name, version=version))
        for label, name, version in _GNU
        for sentence in (
            "licensed under the [gnu {name} public license version {version}]",
            "licensed under the [gnu {name} public license v{version}]",
            "under the terms of the [gnu {name} public license] as published by the free software foundation either [version {version} of the license]",
        )
    ),
]


def license_words(text: Column) -> Column:
    """Words of a text in small letters: runs of ASCII letters and digits and of all characters beyond ASCII."""
    small = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(small, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def phrase_runs(spark: SparkSession, phrases: list[tuple[str, str]], statements: list[tuple[str, str]]) -> DataFrame:
    """One row per run of :data:`K` words of every phrase, with its place; ``needed`` has a bit for each run in brackets."""
    rows = []
    for number, (label, phrase, exact) in enumerate([(*x, True) for x in phrases] + [(*x, False) for x in statements]):
        words, fixed = [], []
        for part, piece in enumerate(re.split(r"[\[\]]", phrase)):
            words += piece.split()
            fixed += [part if part % 2 else 0] * len(piece.split())
        runs = len(words) - K + 1
        if not 0 < runs <= 64:
            raise ValueError(f"a phrase must have {K} to {K + 63} words: {phrase}")
        needed = sum(1 << at for at in range(runs) if fixed[at] and fixed[at] == fixed[at + K - 1])
        needed -= (needed >> 63) << 64  # as a signed number
        rows += [(number, label, exact, len(words), runs, needed, at, *words[at : at + K]) for at in range(runs)]
    columns = "phrase int, label string, exact boolean, phrase_words int, runs int, needed long, at int, a string, b string, c string"
    return spark.createDataFrame(rows, columns).withColumn("run", F.xxhash64("a", "b", "c"))


def scan_licenses(
    docs: DataFrame, id: str = "doc_id", text: str = "text",
    phrases: list[tuple[str, str]] = PHRASES, statements: list[tuple[str, str]] = STATEMENTS,
) -> DataFrame:
    """License phrases and statements of every document.

    ``phrases`` and ``statements`` are pairs of a label and its words, in small
    letters and without punctuation, as in :data:`PHRASES` and
    :data:`STATEMENTS`.  Where several cover the same words of a document, the
    one with most word runs in common gives the label; short phrases always keep theirs.

    Returns per row of ``docs``: its id, ``n_words``, ``n_base`` (places of the
    short phrases), ``first_word`` and ``last_word`` (the first and last of
    these places, else null), ``base_labels`` and ``labels`` (those of the
    short phrases, and those of all findings; distinct, sorted, joined by
    commas, empty if there are none) and ``score`` (the largest share of a
    phrase that was found, 0 without findings).  A null or empty text has no
    words.  Rows that share an id share their findings.
    """
    worded = docs.select(F.col(id).alias("id"), license_words(F.col(text)).alias("words"))
    runs = (
        worded.where(F.size("words") >= K)
        .select("id", "words", F.explode(F.sequence(F.lit(0), F.size("words") - K)).alias("position"))
        .select("id", "position", *(F.get("words", F.col("position") + k).alias(f"word{k}") for k in range(K)))
        .withColumn("run", F.xxhash64("word0", "word1", "word2"))
    )
    same = (F.col("word0") == F.col("a")) & (F.col("word1") == F.col("b")) & (F.col("word2") == F.col("c"))
    phrase = ["id", "phrase", "label", "exact", "phrase_words", "runs", "needed"]
    diagonals = (
        # At most 64 rows for each phrase.
        runs.join(F.broadcast(phrase_runs(docs.sparkSession, phrases, statements)), "run")
        .where(same)
        .groupBy(*phrase, (F.col("position") - F.col("at")).alias("diagonal"))
        .agg(
            F.expr("bit_or(shiftleft(1L, at))").alias("found"),
            F.min("position").alias("first"),
            (F.max("position") + K - 1).alias("last"),
        )
    )
    along = Window.partitionBy("id", "phrase").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT, F.lit(True)) | F.col("exact")
    copies = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("copy", F.sum("apart").over(along))
        .groupBy(*phrase, "copy")
        .agg(
            F.bit_count(F.bit_or("found")).alias("same"),
            (F.bit_count(F.bit_or("found")) / F.col("runs")).alias("share"),
            (F.bit_or("found").bitwiseAND(F.col("needed")) == F.col("needed")).alias("named"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .where(
            F.when(F.col("exact"), F.col("share") == 1).otherwise(
                F.col("named") & (F.col("share") >= MIN_SHARE) & (F.col("last") - F.col("first") < 1.5 * F.col("phrase_words"))
            )
        )
    )
    # No copy is longer than this, so all that share words with it begin within this distance.
    longest = int(1.5 * max(len(words.split()) for _, words in [*phrases, *statements])) + 1
    near = Window.partitionBy("id").orderBy("first").rangeBetween(-longest, longest)
    copies = copies.withColumn("near", F.collect_set(F.struct("first", "last", "same", "share")).over(near)).withColumn(
        "best",
        ~F.exists(
            "near",
            lambda x: (x["first"] <= F.col("last"))
            & (x["last"] >= F.col("first"))
            & (F.struct(x["same"], x["share"]) > F.struct("same", "share")),
        ),
    )
    base = F.when(F.col("exact"), F.col("first"))
    findings = copies.where("best OR exact").groupBy("id").agg(
        F.count(base).alias("n_base"),
        F.min(base).cast("long").alias("first_word"),
        F.max(base).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    found = findings.withColumnRenamed("id", "found_id")
    return (
        worded.select("id", F.size("words").cast("long").alias("n_words"))
        .join(found, F.col("id").eqNullSafe(F.col("found_id")), "left")
        .select(
            F.col("id").alias(id),
            "n_words",
            F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
            "first_word",
            "last_word",
            F.coalesce("base_labels", F.lit("")).alias("base_labels"),
            F.coalesce("labels", F.lit("")).alias("labels"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )
