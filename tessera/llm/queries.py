"""The corpus jobs: each reads its tables from a folder and applies one operator to all their rows."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    decontaminate,
    lattice_score,
    lexical_search,
    license_scan,
    near_dedup,
    ngram_join,
    packing,
    quality_rules,
    repeated_passages,
    secret_scan,
    token_files,
    token_rollup,
)
from tessera.llm.tokens import VOCABULARY, default_tokenizer
from tessera.session import shared_root, stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    judged, report = quality_rules.judge(docs, quality_rules.rules_from_labels(docs, _table(spark, data_dir, "labels")))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"]
    return judged.select("doc_id", *(F.col(report)[c].alias(c) for c in columns))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages that occur in documents, also with some words replaced."""
    return decontaminate.benchmark_overlaps(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group stays."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are linked by sharing at least 80% of their five-word shingles."""
    return ngram_join.similar_documents(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    counts = packing.token_counts(_table(spark, data_dir, "documents"), default_tokenizer())
    return packing.pack_documents(counts).withColumnRenamed("id", "doc_id")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as coded token files and list what the files hold of each."""
    path = _new_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, default_tokenizer(), end_id=2)
    return token_files.read_token_files(spark, path)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals by source and language, without the documents labelled toxic.

    All documents come in, those with repeated lines are revised to have each
    line once, and the toxic ones are withdrawn.  The last batch is delivered
    twice, which makes no difference.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    toxic = _table(spark, data_dir, "labels").where("toxic = 1").select("doc_id").distinct()
    store = _new_folder(spark, "token-totals")
    once = F.array_join(F.array_distinct(F.split("text", "\n")), "\n")
    revised = F.when(F.col("text") != once, once)
    row = F.struct("doc_id", "source", "lang", revised.isNotNull().alias("revised")).alias("row")
    versions = [F.struct(F.lit(new).alias("new"), text.alias("text")) for new, text in ((False, F.col("text")), (True, revised))]
    texts = docs.select(row, F.explode(F.array(*versions)).alias("t"))
    # Texts are read once; from here on only their numbers of tokens are moved.
    counted = packing.token_counts(
        texts.where("NOT t.new OR row.revised").select(F.struct("row.doc_id", "row.source", "row.lang", "row.revised", "t.new").alias("row"), "t.text"),
        default_tokenizer(), "row",
    )
    # The end id isn't part of the text.
    counts = stored(counted.select("id.*", (F.col("n_tokens") - 1).alias("n_tokens")), "token-counts")
    withdrawn = counts.where("new OR NOT revised").join(toxic, "doc_id", "left_semi").withColumn("sign", F.lit(-1))
    for batch, changes in (
        ("load", counts.where("NOT new").withColumn("sign", F.lit(1))),
        ("revise", counts.where("revised").withColumn("sign", F.when(F.col("new"), 1).otherwise(-1))),
        ("withdraw-toxic", withdrawn),
        ("withdraw-toxic", withdrawn),
    ):
        token_rollup.commit_batch(store, batch, token_rollup.signed_totals(changes, VOCABULARY.removesuffix(".json")))
    return token_rollup.current_totals(spark, store)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and statements in every document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that several documents have in common, and where each stands first."""
    return repeated_passages.repeated_passages(_table(spark, data_dir, "documents"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them, by a checksum of their ids, is held out from training."""
    docs = _table(spark, data_dir, "documents")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return lattice_score.score_texts(docs, "crc32(cast(doc_id AS string)) % 7 = 2", vocabulary)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in documents, by a forest trained on the findings whose form settles what they are."""
    docs, tokenizer = _table(spark, data_dir, "documents"), default_tokenizer()
    forest = secret_scan.train_forest(secret_scan.findings_by_form(docs, tokenizer))
    return secret_scan.find_secrets(docs, forest, tokenizer)
