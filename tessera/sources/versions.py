"""Lasting tables whose groups of rows are replaced, without touching any others.

Every write adds a new version of the groups it holds; readers see the newest
version of each group.  Nothing is deleted or rewritten, so a failed write
leaves the table as it was, and writing the same rows again changes nothing.
One writer at a time may add to a table.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.layout import join_null_safe


def replace_groups(rows: DataFrame, path: str) -> None:
    """Add ``rows`` to the table at ``path`` as the newest version of their groups."""
    rows.withColumn("version", F.lit(time.time_ns())).write.mode("append").parquet(path)


def current_rows(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest version of every group (``keys``); no rows if the table was never written."""
    try:
        versions = spark.read.schema(f"{schema}, version bigint").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    newest = versions.groupBy(*keys).agg(F.max("version").alias("version"))
    return join_null_safe(versions, newest, [*keys, "version"], "left_semi").drop("version")
