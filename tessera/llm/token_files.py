"""Token ids of a corpus as Simple-8b coded files, in ascending id order.

A folder of Parquet files holds one row for each run of documents: the
documents' ids and lengths, the coded 64-bit words, and the first word of every
block of ids.  Rows are numbered by file part and by their first token within
the part, so the whole is one long sequence of ids.  Spark's own writer commits
the files, so a repeated task leaves no second copy.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.simple8b import pack, unpack
from tessera.llm.tokens import word_encoder
from tessera.llm.words import blocks
from tessera.session import ship_package

#: Bytes of text that are encoded together and make one row.
ROW_BYTES = 2 << 20


def _file_schema(id_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("first_token", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("doc_ids", T.ArrayType(id_type)),
            T.StructField("doc_tokens", T.ArrayType(T.LongType())),
            T.StructField("block_words", T.BinaryType()),
            T.StructField("words", T.BinaryType()),
        ]
    )


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` to it, and write the ids to the new folder ``path``.

    A null text counts as empty and has only the end id.  Rows without an id
    come first; rows that share an id follow each other, ordered by text.
    """
    schema = _file_schema(docs.schema[id].dataType)

    def run(batches):
        encoder = word_encoder(tokenizer)
        part, position = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1), ROW_BYTES):
                ids, counts = encoder.encode(data, offsets)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                words, block_words = pack(ids)
                n = len(counts)
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "part": part,
                            "first_token": position,
                            "n_tokens": len(ids),
                            "doc_ids": batch.column(0).slice(first, n).to_pylist(),
                            "doc_tokens": counts + 1,
                            "block_words": block_words.astype("<u4").tobytes(),
                            "words": words.astype("<u8").tobytes(),
                        }
                    ],
                    schema=batch_schema,
                )
                position += len(ids)

    from pyspark.sql.pandas.types import to_arrow_schema

    batch_schema = to_arrow_schema(schema)
    ship_package(docs.sparkSession)
    ordered = docs.select(id, text).repartitionByRange(id).sortWithinPartitions(id, text)
    ordered.mapInArrow(run, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: per document its id, ``start``, ``n_tokens`` and the crc32 of its 32-bit ids.

    ``start`` is the number of ids before the document in the whole corpus.
    """
    files = spark.read.parquet(path)
    # One row per file part, however large the corpus.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")
    )
    schema = T.StructType(
        [
            T.StructField("doc_id", files.schema["doc_ids"].dataType.elementType),
            T.StructField("start", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids_crc32", T.LongType()),
        ]
    )

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                _, first, n, ids, sizes, block_words, words, skipped = (c[i] for c in batch.columns)
                tokens = unpack(
                    np.frombuffer(words.as_buffer(), "<u8"), np.frombuffer(block_words.as_buffer(), "<u4"), n.as_py()
                ).astype("<u4")
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                checks = [zlib.crc32(tokens[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                starts = ends - sizes + first.as_py() + skipped.as_py()
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(starts), pa.array(sizes), pa.array(checks, pa.int64())], schema.names
                )

    ship_package(spark)
    return files.join(F.broadcast(parts), "part").mapInArrow(run, schema)
