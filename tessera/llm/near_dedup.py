"""Near-duplicate documents, found by an inverted join of MinHash coordinates.

Documents with equal word-shingle sets form one class, and classes go on as
one.  Each class has a MinHash signature; its coordinate-value pairs are the
keys of an inverted index.  Two classes that agree in at least ``matches`` of
the ``coordinates`` share one of their rarest ``coordinates - matches + 1``
pairs, so only these (the prefix) are joined and long posting lists are
skipped.  Members of a posting list are counted against each other on their
whole signatures.  That gives clusters of candidates, within which the full
shingle sets decide about every link.

At 64 coordinates and 32 matches a pair of similarity 0.75 is missed with a
chance of about five in a million, before paths over other documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.group_links import Near, group_links
from tessera.llm.tables import hash_filter, map_batches, may_hold
from tessera.llm.words import Words, blocks, mix, run_hashes, sums_by
from tessera.operators.graph import component_labels
from tessera.session import stored

SHINGLE = 5
COORDINATES = 64
MATCHES = 32

#: Members of a posting list, and bytes of shingle sets, that are compared in one go.
LIST_BLOCK = 4096
SET_BLOCK_BYTES = 16 << 20

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of each distinct shingle of a block, in ascending order.

    ASCII capitals count as small letters.  A text with fewer words than
    ``size`` has its whole word sequence as its only shingle.
    """
    words = Words(data, offsets, lower=True)
    at, hashes = words.runs(size)
    texts = [words.text[at]]
    found = [hashes]
    counts = words.counts()
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            texts.append(short)
            found.append(mix(run_hashes(words.hashes, n)[words.first[short]] + np.uint64(n)))
    text, shingle = np.concatenate(texts), np.concatenate(found)
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    return text[new], shingle[new]


def signatures(docs: DataFrame, id: str, text: str, coordinates: int = COORDINATES) -> DataFrame:
    """Per row: id, number of shingles, a 128-bit digest of the shingle set, and its MinHash signature."""
    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id].dataType),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("digest_a", T.LongType()),
            T.StructField("digest_b", T.LongType()),
            T.StructField("signature", T.ArrayType(T.IntegerType())),
        ]
    )

    def run(batch: pa.RecordBatch):
        for first, data, offsets in blocks(batch.column(1)):
            n = len(offsets) - 1
            text_index, shingles = shingle_sets(data, offsets)
            sizes = sums_by(text_index, n)
            full = np.flatnonzero(sizes)
            digests = np.zeros((2, n), np.uint64)
            rows = np.zeros((len(full), coordinates), np.int32)
            if len(full):
                starts = np.searchsorted(text_index, full)
                digests[0, full] = np.add.reduceat(shingles, starts)
                digests[1, full] = np.add.reduceat(mix(shingles ^ np.uint64(0xA5A5A5A5)), starts)
                for k, factor in enumerate(_FACTORS[:coordinates]):
                    values = ((shingles * factor) >> np.uint64(32)).astype(np.uint32)
                    rows[:, k] = np.minimum.reduceat(values, starts).view(np.int32)
            ends = np.cumsum(np.where(sizes > 0, coordinates, 0))
            signature = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(rows.ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, n),
                    pa.array(sizes),
                    pa.array(digests[0].view(np.int64)),
                    pa.array(digests[1].view(np.int64)),
                    signature,
                ],
                schema.names,
            )

    return map_batches(docs.select(id, text), run, schema)


def candidate_links(classes: DataFrame, coordinates: int = COORDINATES, matches: int = MATCHES) -> DataFrame:
    """Links (a, b) that connect all ids whose signatures agree in at least ``matches`` coordinates."""
    postings = classes.select("id", F.posexplode("signature").alias("coordinate", "value"))
    shared = postings.groupBy("coordinate", "value").agg(F.count("id").alias("n")).where("n > 1")
    prefix = (
        postings.join(shared, ["coordinate", "value"])
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "coordinate", "value"))).alias("shared"))
        .where(F.size("shared") >= matches)
        # Values that no other class has come first in the order and take up the rest of the prefix.
        .select("id", F.expr(f"slice(shared, 1, size(shared) - {matches - 1})").alias("shared"))
    )
    members = (
        prefix.join(classes.select("id", "signature"), "id")
        .select("id", "signature", F.explode("shared").alias("at"))
        .select(
            F.xxhash64("at.coordinate", "at.value").alias("group"), "id", "signature",
            F.ceil(F.col("at.n") / LIST_BLOCK).alias("n_blocks"),
        )
    )

    def compare(table: pa.Table) -> Near:
        rows = table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, coordinates)
        return lambda i, others: (rows[others] == rows[i]).sum(1) >= matches

    return group_links(members, compare)


def confirmed_links(docs: DataFrame, id: str, text: str, clusters: DataFrame, percent: int) -> DataFrame:
    """Links that connect all candidates of a cluster whose full shingle sets are similar enough.

    ``clusters`` has the columns id, component and n_shingles.
    """
    cluster_size = clusters.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") * 8 / SET_BLOCK_BYTES).alias("n_blocks")
    )
    id_type = docs.schema[id].dataType
    schema = T.StructType([T.StructField("id", id_type), T.StructField("shingles", T.BinaryType())])
    # Most documents have no candidate; they are left out before anything is shuffled.
    known = docs.sparkSession.sparkContext.broadcast(
        hash_filter(clusters.select(F.xxhash64("id").alias("hash")), "hash")
    )

    def to_sets(batch: pa.RecordBatch):
        batch = batch.filter(pa.array(may_hold(known.value, batch.column(2).to_numpy())))
        for first, data, offsets in blocks(batch.column(1)):
            n = len(offsets) - 1
            text_index, shingles = shingle_sets(data, offsets)
            ends = np.concatenate([[0], np.cumsum(sums_by(text_index, n))]) * 8
            sets = pa.Array.from_buffers(
                pa.large_binary(), n, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(shingles)]
            ).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), sets], schema.names)

    sets = map_batches(docs.select(F.col(id).alias("id"), text, F.xxhash64(id)), to_sets, schema)
    members = sets.join(clusters.select("id", "component").join(cluster_size, "component"), "id")

    def compare(table: pa.Table) -> Near:
        return SimilarSets([np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()], percent)

    return group_links(members.select(F.xxhash64("component").alias("group"), "id", "n_blocks", "shingles"), compare)


class SimilarSets:
    """Tells which of many sets have at least ``percent`` of a union in common with one of them."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.codes = np.split(codes, np.cumsum(self.sizes)[:-1])
        self.marked = np.zeros(len(values), bool)
        self.members = np.zeros(0, np.int64)

    def __call__(self, i: int, others: np.ndarray) -> np.ndarray:
        if not len(self.members) or len(others) < 0.7 * len(self.members):
            self.members = others
            self.joined = np.concatenate([self.codes[j] for j in others])
            self.starts = np.concatenate([[0], np.cumsum(self.sizes[others])[:-1]])
        self.marked[self.codes[i]] = True
        common = np.add.reduceat(self.marked[self.joined], self.starts, dtype=np.int64)
        self.marked[self.codes[i]] = False
        common = common[np.searchsorted(self.members, others)]
        return 100 * common >= self.percent * (self.sizes[i] + self.sizes[others] - common)


def with_components(signed: DataFrame, classes: DataFrame, components: DataFrame) -> DataFrame:
    """Give every document the component of its class: (id, n_shingles, component_id, kept)."""
    set_key = ["n_shingles", "digest_a", "digest_b"]
    labels = classes.join(components, "id", "left").select(*set_key, F.coalesce("component", "id").alias("linked_to"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("linked_to", "id"))
    return (
        signed.select("id", *set_key)
        .join(labels, set_key, "left")
        .select(
            "id",
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
        )
    )


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Group documents whose distinct five-word shingles overlap by ``percent`` of their union.

    Returns (id, n_shingles, component_id, kept) for every row of ``docs``:
    the size of its shingle set, the smallest id that can be reached over
    links, and whether that is its own.  A null text counts as empty; a text
    without words has no shingles and no links.  Rows that share an id are
    one document.  A row without an id takes no part: it has a null
    component and is kept.  No rows give no rows.
    """
    signed = stored(signatures(docs, id, text), "signatures")
    classes = stored(
        signed.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("n_shingles", "digest_a", "digest_b")
        .agg(F.min("id").alias("id"), F.first("signature").alias("signature")),
        "classes",
    )
    clusters = component_labels(candidate_links(classes)).join(classes.select("id", "n_shingles"), "id")
    components = component_labels(confirmed_links(docs, id, text, stored(clusters, "clusters"), percent))
    return with_components(signed, classes, components).withColumnRenamed("id", id)
