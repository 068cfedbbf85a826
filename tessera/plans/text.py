"""Text-file jobs over ``text_lines`` (path, line_no, value): counts, maps, offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import text
from tessera.session import work_dir
from tessera.sources.hadoop import sink_key_value_text
from tessera.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


# Tokens of every non-null line, split on tab like the JVM does.
_TOKENS = """
  SELECT path, unnest(CASE WHEN value = '' THEN ['']
                           WHEN rtrim(value, chr(9)) = '' THEN CAST([] AS VARCHAR[])
                           ELSE string_split(rtrim(value, chr(9)), chr(9)) END) AS word
  FROM text_lines WHERE value IS NOT NULL
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every tab-separated token over all lines."""
    return text.word_count(_lines(spark, data_dir), "value", "\t")


WORD_COUNT_SQL = f"SELECT word, CAST(COUNT(*) AS BIGINT) AS count FROM ({_TOKENS}) t GROUP BY word"


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent tab-separated tokens."""
    return text.top_words(_lines(spark, data_dir), 20, "value", "\t")


TOP_WORDS_SQL = f"""
WITH c AS (SELECT word, COUNT(*) AS count FROM ({_TOKENS}) t GROUP BY word)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count DESC, word) AS INTEGER) AS position, word,
       CAST(count AS BIGINT) AS count
FROM c ORDER BY count DESC, word LIMIT 20
"""


def token_count_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file path, a map from token to occurrences."""
    return text.token_count_maps(_lines(spark, data_dir), "path", "value", "\t")


TOKEN_COUNT_MAPS_SQL = f"""
WITH c AS (SELECT path, word, COUNT(*) AS c FROM ({_TOKENS}) t WHERE path IS NOT NULL GROUP BY path, word)
SELECT path, map_from_entries(list({{'k': word, 'v': CAST(c AS BIGINT)}})) AS counts FROM c GROUP BY path
"""


def line_byte_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line keyed by its byte offset within its file."""
    return text.line_byte_offsets(_lines(spark, data_dir))


LINE_BYTE_OFFSETS_SQL = """
SELECT path, line_no,
       CAST(COALESCE(SUM(octet_length(encode(value)) + 1) OVER (PARTITION BY path ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS offset,
       value
FROM text_lines WHERE path IS NOT NULL AND line_no IS NOT NULL AND value IS NOT NULL
"""


def offsets_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines written as 'offset<TAB>line' text records, one folder per file, read back.

    The read-back recovers each record's file from its folder and its line
    number by joining the record's offset with the offsets table.
    """
    offsets = text.line_byte_offsets(_lines(spark, data_dir))
    out = work_dir(spark, "offsets_text_export")
    sink_key_value_text(offsets, out, "offset", "value", partition_by=["path"])
    back = spark.read.schema("value string, path string").option("basePath", out).text(out)
    parsed = back.select(
        "path",
        F.col("value").alias("record"),
        F.substring_index("value", "\t", 1).cast("bigint").alias("offset"),
    )
    return parsed.join(offsets.select("path", "offset", "line_no"), ["path", "offset"]).select(
        "path", "line_no", "record"
    )


OFFSETS_TEXT_EXPORT_SQL = f"""
SELECT path, line_no, CAST("offset" AS VARCHAR) || chr(9) || value AS record FROM ({LINE_BYTE_OFFSETS_SQL}) t
"""


def approx_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent tab-separated tokens (support 0.001) with counts within 0.0002 N."""
    return text.frequent_tokens(_lines(spark, data_dir), 0.001, 0.0002, "value", "\t")
