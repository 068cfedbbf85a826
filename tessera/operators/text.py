"""Token counts, frequency maps and byte offsets over lines of text.

Tokenising is the JVM-style split of :mod:`tessera.functions.text`, so
counting is a generator followed by a partial + final hash aggregate: a
very frequent token costs one buffer entry per task, not one giant group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import explode_tokens
from tessera.operators.layout import running_sum_before
from tessera.session import ship_package, stored


def word_count(lines: DataFrame, value: str = "value", sep: str = "\t") -> DataFrame:
    """Occurrences of every token, case-sensitive; null lines give nothing."""
    return explode_tokens(lines.select(value), value, sep).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )


def top_words(lines: DataFrame, n: int = 20, value: str = "value", sep: str = "\t") -> DataFrame:
    """The n most frequent tokens, ties by token, with positions 1..n."""
    top = word_count(lines, value, sep).orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    # The window numbers only the n rows the limit kept.
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "word", "count")


def token_count_maps(lines: DataFrame, key: str = "path", value: str = "value", sep: str = "\t") -> DataFrame:
    """Per key, a map from token to occurrences.

    Counts are merged per (key, token) with partial aggregation first, so a
    map is assembled from one entry per distinct token, never from raw rows.
    """
    counts = (
        explode_tokens(lines.where(F.col(key).isNotNull()).select(key, value), value, sep)
        .groupBy(key, "word")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return counts.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "c"))).alias("counts")
    )


def merge_count_maps(a, b):
    """Key-wise sum of two token-count map columns (missing keys count 0)."""
    return F.map_zip_with(a, b, lambda _, x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0)))


def line_byte_offsets(lines: DataFrame, key: str = "path", order: str = "line_no", value: str = "value") -> DataFrame:
    """Each line's byte offset in its file: UTF-8 bytes plus one newline per earlier line."""
    rows = lines.where(F.col(key).isNotNull() & F.col(order).isNotNull() & F.col(value).isNotNull())
    return running_sum_before(
        rows.select(key, order, value), key, [order], (F.octet_length(value) + 1).cast("bigint"), "offset"
    ).select(key, order, "offset", value)


def frequent_tokens(
    lines: DataFrame,
    support: float,
    error: float,
    value: str = "value",
    sep: str = "\t",
) -> DataFrame:
    """Tokens with count >= support * N, counted approximately in bounded memory.

    Each partition keeps a Misra-Gries summary of at most 1/error counters,
    folding in one Arrow batch of tokens at a time; only the summaries are
    shuffled and summed.  A summary undercounts by at most its partition's
    token count times ``error``, so the merged estimate is within
    ``error * N`` below the true count, and reporting estimates of at least
    (support - error) * N returns every frequent token and nothing rarer
    than (support - error) * N.
    """
    ship_package(lines.sparkSession)
    capacity = int(1.0 / error) + 1
    tokens = explode_tokens(lines.select(value), value, sep).select("word")

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            total += len(pdf)
            counters = counters.add(pdf["word"].value_counts(sort=False), fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"word": counters.index.astype(object), "est": counters.to_numpy(), "n": 0})
        yield pd.concat([out, pd.DataFrame({"word": [None], "est": [0], "n": [total]})], ignore_index=True)

    # Stored, as the total and the candidates both come from the small summaries.
    summaries = stored(tokens.mapInPandas(summarise, "word string, est bigint, n bigint"), "token-summaries")
    merged = summaries.groupBy("word").agg(F.sum("est").alias("est_count"), F.sum("n").alias("n"))
    total = merged.where(F.col("word").isNull()).select(F.col("n").alias("__total"), F.lit(1).alias("__one"))
    cands = merged.where(F.col("word").isNotNull()).withColumn("__one", F.lit(1))
    # One-row side: the total token count.
    return (
        cands.join(F.broadcast(total), "__one")
        .where(F.col("est_count") >= F.lit(support - error) * F.col("__total"))
        .select("word", "est_count")
    )
