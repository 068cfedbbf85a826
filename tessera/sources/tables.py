"""Declared schemas of the workload's tables and a reader that applies them.

Declaring the schema avoids an inference pass and pins every column's type,
so a file that drifts fails at read time instead of changing results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Column layout of each input table, as DDL strings.
SCHEMAS: dict[str, str] = {
    "calendar_days": (
        "dateid string, years string, theyear string, month string, day string, "
        "weekday string, week string, quarter string, period string, halfmonth string"
    ),
    "stock_orders": "ordernumber string, locationid string, dateid string",
    "stock_lines": (
        "ordernumber string, rownum string, itemid string, number string, "
        "price string, amount double"
    ),
    "staff": (
        "staff_id bigint, name string, gender string, age int, salary bigint, dept string"
    ),
    "roster_lines": "line_id bigint, value string",
    "exam_scores": "student_id bigint, name string, cls_num int, score double",
    "text_lines": "line_id bigint, path string, line_no bigint, value string",
    "feed_lines": "seq bigint, sent_at timestamp, arrived_at timestamp, value string",
    "message_log": (
        "topic string, partition int, offset bigint, key string, value string, ts timestamp"
    ),
    "offset_marks": (
        "group_id string, topic string, partition int, offset bigint, saved_at timestamp"
    ),
    "members": "member_id bigint, name string, age int",
    "follow_edges": "src bigint, dst bigint, attr string, created_at timestamp",
    "circle_follows": "src bigint, dst bigint",
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir`` (one Parquet file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` as a file stream.

    A table stored as one Parquet file is watched through its folder with a
    file-name filter, since a file stream source needs a folder to list.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark's own file system is asked, as the folder may be in a store that only Spark reads.
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(at).isFile():
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)
