"""Database tables through Spark's JDBC source and sink.

Reads are split into parallel slices on a numeric column.  Spark's slice
bounds only set the stride, so the inclusive range is applied as a filter,
which Spark pushes into each slice's query and the database evaluates.
Appends go by column position: the frame's columns are renamed to the
target table's before writing.  Each task writes its partition in one
transaction, so a failed task leaves no rows behind for its retry to
double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """A whole database table."""
    return spark.read.jdbc(url, table, properties=properties or {})


def scan_jdbc_range(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lo: int,
    hi: int,
    slices: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rows with lo <= column <= hi, read in ``slices`` parallel queries."""
    df = spark.read.jdbc(
        url, table, column=column, lowerBound=lo, upperBound=hi + 1, numPartitions=slices,
        properties=properties or {},
    )
    return df.where(F.col(column).between(lo, hi))


def sink_jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a table's content with ``df`` (the table is truncated, not dropped)."""
    df.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=properties or {})


def sink_jdbc_append(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 1000
) -> None:
    """Append ``df`` into an existing table, matching columns by position."""
    spark = df.sparkSession
    target = spark.read.jdbc(url, table, properties=properties or {}).columns
    if len(target) != len(df.columns):
        raise ValueError(f"{table} has {len(target)} columns, the frame {len(df.columns)}")
    (
        df.toDF(*target).write.option("batchsize", str(batch_size))
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, mode="append", properties=properties or {})
    )
