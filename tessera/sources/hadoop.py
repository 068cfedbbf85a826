"""Hadoop-style file formats: offset-keyed text records and sequence files.

Text output writes 'key<TAB>value' lines like a Hadoop text output format;
sequence files go through Spark's own Hadoop writers, which run per
partition on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def sink_key_value_text(df: DataFrame, path: str, key: str, value: str, partition_by: list[str] | None = None) -> None:
    """Write 'key<TAB>value' lines to a text folder, optionally one sub-folder per partition value."""
    out = df.select(*(partition_by or []), F.concat_ws("\t", F.col(key).cast("string"), F.col(value)).alias("value"))
    w = out.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)


def sink_sequence(df: DataFrame, path: str, key: str, value: str) -> None:
    """Save (key, value) as a SequenceFile of texts.

    The writer takes each file's types from its first record, which fails
    once small and large whole numbers meet; text holds any key.
    """
    df.select(F.col(key).cast("string"), F.col(value).cast("string")).rdd.map(tuple).saveAsSequenceFile(path)


def scan_sequence(spark: SparkSession, path: str, schema: str = "key bigint, value string") -> DataFrame:
    """Load a SequenceFile folder as a typed (key, value) DataFrame."""
    texts = spark.createDataFrame(spark.sparkContext.sequenceFile(path), "key string, value string")
    return texts.select(
        *(F.col(old).cast(f.dataType).alias(f.name) for old, f in zip(texts.columns, StructType.fromDDL(schema)))
    )


def scan_hadoop_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text through Hadoop's TextInputFormat: (offset, line) per line."""
    rdd = spark.sparkContext.newAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text",
    )
    return spark.createDataFrame(rdd, "offset bigint, value string")
