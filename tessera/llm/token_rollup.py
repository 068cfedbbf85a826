"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes holds documents that came (+1) and went (-1); a revised
document is both, its old text going and its new text coming.  Each batch is
summed to one row per group and written to a folder of its own under the store,
and the totals are the sums over all batches.  Committing a batch again
replaces its own rows and nothing else, so a retry never counts twice.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["source", "lang", "tokenizer"]

BATCH_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, batch string"


def signed_totals(changes: DataFrame, version: str) -> DataFrame:
    """Sum changes (source, lang, n_tokens, sign) to documents and tokens per group.

    Null sources and languages are groups of their own.  A document without a
    number of tokens has none but counts as a document, and a change without a
    sign counts as an addition.
    """
    sign = F.coalesce("sign", F.lit(1)).cast("long")
    return changes.groupBy("source", "lang", F.lit(version).alias("tokenizer")).agg(
        F.sum(sign).alias("documents"), F.sum(sign * F.coalesce("n_tokens", F.lit(0))).alias("tokens")
    )


def commit_batch(store: str, batch: str, totals: DataFrame) -> None:
    """Write a batch's totals to its own folder of the store, replacing what the same batch wrote before."""
    folder = f"{store.rstrip('/')}/batch={quote(batch, safe='')}"
    totals.select(*GROUP, "documents", "tokens").write.mode("overwrite").parquet(folder)


def current_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens of each group over all batches; groups that went empty are left out."""
    return (
        spark.read.schema(BATCH_SCHEMA)
        .parquet(store)
        .groupBy(*GROUP)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents <> 0 OR tokens <> 0")
    )
