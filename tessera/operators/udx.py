"""User-defined functions and aggregates, kept off the hot path.

* The name prefix is a SQL function whose body is a Spark expression: the
  optimizer inlines it, so it runs inside generated code like a built-in.
* The mean is a user-defined aggregator with the classic four steps (zero,
  reduce, merge, finish).  Reduce runs map-side, one Arrow batch at a time,
  inside ``mapInArrow``, leaving one small buffer per group per partition;
  only those buffers are shuffled.  Merge and finish are a SQL function over a
  group's buffers that runs in the JVM, so neither a hot group nor a very large
  number of groups depends on single Python calls.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ship_package


def register_prefix_function(spark: SparkSession, name: str = "prefix_a", prefix: str = "A:") -> str:
    """Register SQL function ``name(s)`` = prefix + s, a null s reading 'null'."""
    quoted = prefix.replace("'", "''")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
        f"RETURN concat('{quoted}', coalesce(s, 'null'))"
    )
    return name


BUFFER_SCHEMA = "psum bigint, pcount bigint"


def register_mean_merge(spark: SparkSession, name: str = "mean_merge") -> str:
    """Register SQL function ``name(buffers)``: merge a group's (psum, pcount) buffers, then finish.

    Use it as ``name(collect_list(struct(psum, pcount)))``.  Nulls don't count,
    and a group without any value has a null mean.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(buffers ARRAY<STRUCT<psum: BIGINT, pcount: BIGINT>>)
        RETURNS DOUBLE
        RETURN reduce(
            buffers,
            named_struct('psum', 0L, 'pcount', 0L),
            (a, b) -> named_struct('psum', a.psum + coalesce(b.psum, 0L), 'pcount', a.pcount + b.pcount),
            a -> a.psum / nullif(a.pcount, 0L))
    """)
    return name


def partial_means(df: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """Reduce step: one (keys, psum, pcount) buffer per group per partition."""
    ship_package(df.sparkSession)
    schema = ", ".join([*(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys), BUFFER_SCHEMA])

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            new = pa.table(batch).group_by(keys).aggregate([(value, "sum"), (value, "count")])
            new = new.rename_columns([*keys, "psum", "pcount"])
            # All groups of a batch are added to the buffers at once.
            sums = pa.concat_tables([*held, new]).group_by(keys).aggregate([("psum", "sum"), ("pcount", "sum")])
            held = [sums.rename_columns(new.column_names)]
        for buffers in held:
            yield from buffers.to_batches()

    return df.select(*keys, F.col(value).cast("bigint")).mapInArrow(reduce_partition, schema)


def mean_by(df: DataFrame, value: str, keys: list[str], out: str = "avg") -> DataFrame:
    """Mean of ``value`` per ``keys`` (or over everything) through the aggregator.

    Always one row per group; with no keys exactly one row, even for empty input.
    """
    merge = register_mean_merge(df.sparkSession)
    buffers = F.collect_list(F.struct("psum", "pcount"))
    return partial_means(df, value, keys).groupBy(*keys).agg(F.call_function(merge, buffers).alias(out))
