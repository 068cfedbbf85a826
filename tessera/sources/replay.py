"""A user-defined stream source that serves the rows of a growing Parquet table.

A stream offset names the files read so far, so a restart neither repeats nor
skips rows, however late they come or how old their time stamps are.  Each
file is one partition, read a batch of rows at a time.  Paths may lie on any
storage that Arrow can open.
"""

from __future__ import annotations

import os
import sys

import pyarrow as pa
from pyarrow import dataset, fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tessera.session import ship_package

SOURCE_NAME = "table_replay"


class ReplayReader(DataSourceStreamReader):
    def __init__(self, options: dict, schema):
        self.path = options["path"]
        self.columns = schema.names

    def initialOffset(self) -> dict:
        return {"files": []}

    def latestOffset(self) -> dict:
        return {"files": sorted(dataset.dataset(self.path, format="parquet").files)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(file) for file in sorted(set(end["files"]) - set(start["files"]))]

    def read(self, partition: InputPartition):
        store, _ = fs.FileSystem.from_uri(self.path)
        file = dataset.dataset(partition.value, format="parquet", filesystem=store)
        # Timestamps without a zone (older Parquet encodings) hold UTC wall time.
        utc = pa.timestamp("us", tz="UTC")
        for rows in file.to_batches(columns=self.columns):
            fields = [f.with_type(utc) if pa.types.is_timestamp(f.type) else f for f in rows.schema]
            yield rows.cast(pa.schema(fields))


class TableReplaySource(DataSource):
    """``spark.readStream.format("table_replay")``; :func:`replay_stream` sets its options."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        raise ValueError("table_replay needs an explicit schema")

    def streamReader(self, schema):
        return ReplayReader(self.options, schema)


def replay_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Register the source and open a stream of the table at ``path``."""
    ship_package(spark)
    # The process that plans the stream may not see the package's files, so
    # the source's code travels by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(TableReplaySource)
    full = path if "://" in path else os.path.abspath(path)
    return spark.readStream.format(SOURCE_NAME).schema(schema).option("path", full).load()
