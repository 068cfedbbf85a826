"""File scans and sinks by format name, with explicit save modes.

Formats are Spark's own readers and writers; this module adds the checks
the original programs lacked (a path is required, unknown formats and save
modes are rejected) and routes the two pseudo formats 'textFile' and
'table' to the text reader and the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")
FILE_FORMATS = ("parquet", "orc", "json", "csv", "text")


def check_mode(mode: str) -> str:
    """Normalise a save mode name; unknown names are an error."""
    m = mode.lower().replace("_", "").replace("-", "")
    if m == "errorifexists":
        return "error"
    if m not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    return m


def scan_format(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read ``path`` in format ``fmt``; 'textFile' reads lines, 'table' a catalog table."""
    f = fmt.lower()
    if f == "table":
        return spark.read.table(path)
    if f == "textfile":
        f = "text"
    if not path:
        raise ValueError("a path is required")
    reader = spark.read.format(f).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``."""
    return spark.read.text(path)


def scan_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON Lines, schema inferred unless given."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, sep: str = ","
) -> DataFrame:
    """Delimited text with default options: no header, every column a string."""
    r = spark.read.option("sep", sep)
    if schema is not None:
        r = r.schema(schema)
    return r.csv(path)


#: Delimited text from which every value reads back unchanged: quotes are doubled, white space and line breaks kept,
#: and an empty string is quoted where a null is not.
EXACT_TEXT = {
    "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"
}


#: What the reader takes an unquoted empty field for, so that a quoted one stays an empty string; no text holds it.
ABSENT = "\x00\x00"


def scan_tab_separated(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Tab-separated text without a header, as :func:`sink_tab_separated` writes it."""
    return spark.read.schema(schema).options(**EXACT_TEXT, sep="\t", nullValue=ABSENT, multiLine="true", mode="FAILFAST").csv(path)


def sink_tab_separated(df: DataFrame, path: str) -> None:
    """Write ``df`` as tab-separated text without a header."""
    df.write.options(**EXACT_TEXT, sep="\t").csv(path)


def sink_format(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "error",
    partition_by: list[str] | None = None,
    **options: str,
) -> None:
    """Write ``df`` to ``path`` in format ``fmt`` under save mode ``mode``."""
    if not path:
        raise ValueError("a path is required")
    f = fmt.lower()
    if f not in FILE_FORMATS:
        raise ValueError(f"unknown file format {fmt!r}")
    w = df.write.format(f).mode(check_mode(mode)).options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def write_and_read(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Materialise ``df`` as files at ``path`` and return the files as a DataFrame.

    Used where a job's result is a written table: the read-back cuts the
    lineage, so downstream work restarts from the files, not the sources.
    """
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def sink_table(df: DataFrame, name: str, mode: str = "overwrite") -> None:
    """Persist ``df`` as catalog table ``name``."""
    df.write.mode(check_mode(mode)).saveAsTable(name)
