"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of ``docs``.

Null texts count as empty, and the first stage drops both.  Rows that share an
id are one document: they stay or go together, each with its own text.  Near
copies and benchmark leaks keep rows without an id.  An empty table gives an
empty result at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, near_dedup, packing, quality_rules, secret_scan
from tessera.llm.tokens import default_tokenizer
from tessera.session import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the learned quality rules reject."""
    rules = quality_rules.rules_from_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    judged, report = quality_rules.judge(docs, rules)
    return judged.where(F.col(report)["kept"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    copies = near_dedup.near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontaminate.without_benchmark(docs, decontaminate.benchmark_overlaps(docs, benchmark))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts, and count their characters anew."""
    tokenizer = default_tokenizer()
    forest = secret_scan.train_forest(secret_scan.findings_by_form(docs, tokenizer))
    clean = secret_scan.redact_secrets(docs, forest, tokenizer)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every document's tokens to training sequences."""
    return packing.pack_documents(packing.token_counts(docs, default_tokenizer())).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good_text),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
