"""Exact similarity join of documents on their five-word shingles.

Two sets of similar size that overlap enough differ in at most so many shingles.
A hash splits all shingles into more segments than that, so the two sets must have
some segments in common: with differences spread over the segments, not every one
can be hit.  Sets fall into bands by size, and each band has its own segments.

For every set it is enough to look up some of its segments.  A segment looked up as
it stands counts one towards the differences that must be covered; looked up with
its one-deletion neighbourhood, which also finds sets with one shingle more or less
there, it counts two.  Segments are chosen by cost: those that no other set has are
free, and segments that very many sets share are replaced by neighbourhoods of rare
ones.  Most documents are done at this point, as their free segments suffice.

Sets that meet in a lookup are compared by parity bits, which never differ in more
places than the sets do, and whole shingle sets decide in the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm import near_dedup
from tessera.llm.group_links import Near, group_links
from tessera.llm.near_dedup import shingle_sets
from tessera.llm.tables import filter_size, hash_filter, map_batches, may_hold
from tessera.llm.words import blocks, mix, sums_by
from tessera.operators.graph import component_labels
from tessera.session import stored

#: A segment costs more from each of these numbers of holders on; from the last one on it is avoided.
COSTS = (2, 32, 1024)

#: Segments beyond those needed, in percent, so that empty and frequent ones can be left out.
SPARE = 15

#: A set has at least four parity bits for each shingle, and at least these.
PARITY_BITS = 512

#: Sets that share a segment and are compared in one go.
LIST_BLOCK = 4096

_DELETED = np.uint64(0xD1B54A32D192ED03)


class Bands:
    """Sizes cut into bands, such that similar sets are in the same band or in neighbouring ones."""

    def __init__(self, percent: int, largest: int):
        self.percent = percent
        starts = [1]
        while starts[-1] <= largest:
            starts.append(max(starts[-1] + 1, -(-100 * starts[-1] // percent)))
        self.starts = np.array(starts)
        self.last = np.append(self.starts[1:] - 1, self.starts[-1])
        most = self.differences(self.last, 100 * self.last // percent)
        #: Segments of each band; without differences there is nothing to look for, as equal sets are one class.
        self.segments = np.where(most > 0, most + 1 + -(-SPARE * most // 100), 0)

    def differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The most shingles that only one of two similar sets of these sizes has."""
        return (100 - self.percent) * (a + b) // (100 + self.percent)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, sizes, "right") - 1

    def needed(self, sizes: np.ndarray, band: np.ndarray) -> np.ndarray:
        """What a set's lookups must add up to, to find all similar sets of a band that aren't larger."""
        return self.differences(sizes, np.minimum(sizes, self.last[band])) + 1


class Segments:
    """The segments of many sets in one band each: empty ones are left out.

    ``key`` identifies a segment with its shingles, ``text`` is its set, and its
    shingles are ``values[first:first + size]``.
    """

    def __init__(self, bands: Bands, text: np.ndarray, shingles: np.ndarray, band: np.ndarray):
        self.bands, self.band = bands, band
        count = bands.segments[band[text]].astype(np.uint64)
        inside = count > 0
        text, shingles, count = text[inside], shingles[inside], count[inside]
        number = ((shingles >> np.uint64(32)) * count) >> np.uint64(32)
        place = text * int(bands.segments.max(initial=0) + 1) + number.astype(np.int64)
        order = np.argsort(place, kind="stable")
        place = place[order]
        new = np.ones(len(place), bool)
        new[1:] = place[1:] != place[:-1]
        self.first = np.flatnonzero(new)
        self.size = np.diff(np.append(self.first, len(place)))
        self.text, self.number = text[order][new], number[order][new]
        self.values = mix(shingles[order] + _DELETED)
        sums = np.add.reduceat(self.values, self.first) if len(self.first) else self.values
        self.sums = sums
        self.key = self.keys(self.text, self.number, sums)

    def keys(self, text: np.ndarray, number: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return mix(sums + mix((self.band[text].astype(np.uint64) << np.uint64(40)) + number + np.uint64(1)))

    def without_one(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The keys of these segments less each one of their shingles, and whose they are."""
        size = self.size[which]
        owner = np.repeat(which, size)
        at = np.repeat(self.first[which] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return self.keys(self.text[owner], self.number[owner], self.sums[owner] - self.values[at]), self.text[owner]

    def empty(self) -> tuple[np.ndarray, np.ndarray]:
        """The keys of the sets' empty segments, and whose they are."""
        count = self.bands.segments[self.band]
        start = np.cumsum(count) - count
        there = np.zeros(count.sum(), bool)
        there[start[self.text] + self.number.astype(np.int64)] = True
        at = np.flatnonzero(~there)
        text = np.searchsorted(start, at, "right") - 1
        number = (at - start[text]).astype(np.uint64)
        return self.keys(text, number, np.zeros(len(at), np.uint64)), text


def lookups(segments: Segments, cost: np.ndarray, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys to look up for each set, and whose they are, with the least cost that finds all similar sets.

    ``cost`` is 0 for segments that no other set has.
    """
    order = np.lexsort((cost, segments.text))
    text = segments.text[order]
    rank = np.arange(len(order)) - np.searchsorted(text, text)
    chosen = order[(rank < needed[text])]
    avoided = len(COSTS)
    cheap = sums_by(segments.text[cost < avoided], len(needed))
    enough = cheap >= needed
    plain = chosen[enough[segments.text[chosen]] & (cost[chosen] > 0)]
    keys, texts = [segments.key[plain]], [segments.text[plain]]
    for i in np.flatnonzero(~enough & (segments.bands.segments[segments.band] > 0)):
        mine = np.arange(np.searchsorted(segments.text, i), np.searchsorted(segments.text, i, "right"))
        # One segment after the other by cost; neighbourhoods of single shingles would find all sets that lack them.
        mine = mine[np.lexsort((cost[mine], segments.size[mine] == 1))]
        usual = mine[cost[mine] < avoided]
        rest = mine[cost[mine] >= avoided]
        missing = int(needed[i]) - len(usual)
        wide = usual[segments.size[usual] > 1][:missing]
        missing -= len(wide)
        frequent = rest[:missing] if missing > 0 else rest[:0]
        missing -= len(frequent)
        if missing > 0:
            more = np.setdiff1d(mine, wide)[:missing]
            wide, missing = np.concatenate([wide, more]), missing - len(more)
        found = [
            segments.key[usual[cost[usual] > 0]],
            segments.key[frequent],
            segments.without_one(wide)[0],
            mix(segments.key[wide] ^ _DELETED),
        ]
        if missing > 0:
            empty, owner = segments.empty()
            found.append(empty[owner == i][:missing])
        keys += found
        texts += [np.full(len(x), i) for x in found]
    return np.concatenate(keys), np.concatenate(texts)


def parities(text: np.ndarray, shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set, whether an odd number of its shingles falls on each of some bits: all bytes, and bytes per set.
    """
    width = np.maximum(PARITY_BITS, 1 << np.ceil(np.log2(4 * np.maximum(sizes, 1))).astype(np.int64))
    start = np.cumsum(width) - width
    bit = (mix(shingles) & (width[text] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(start[text] + bit, minlength=width.sum()).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little"), width // 8


def folded(parity: np.ndarray, width: int) -> np.ndarray:
    """The parity bits that a set would have with fewer of them."""
    return np.bitwise_xor.reduce(parity.reshape(-1, width), axis=0)


class Sets:
    """The distinct shingle sets of a block of texts; ``id`` is a digest of the set."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        text, shingles = shingle_sets(data, offsets)
        sizes = sums_by(text, len(offsets) - 1)
        full = np.flatnonzero(sizes)
        digests = np.add.reduceat(shingles, np.searchsorted(text, full)) if len(full) else shingles
        self.id, first = np.unique(digests, return_index=True)
        place = np.full(len(sizes), -1)
        place[full[first]] = np.arange(len(first))
        once = place[text] >= 0
        self.text, self.shingles, self.size = place[text[once]], shingles[once], sizes[full[first]]
        order = np.argsort(self.text, kind="stable")
        self.text, self.shingles = self.text[order], self.shingles[order]

    def segments(self, bands: Bands) -> Iterator[tuple[Segments, np.ndarray]]:
        """The sets' segments in their own band, then in the one below if that has similar sets, and what they need."""
        own, lower = bands.of(self.size), bands.of(-(-bands.percent * self.size // 100))
        yield Segments(bands, self.text, self.shingles, own), bands.needed(self.size, own)
        below = (lower < own)[self.text]
        needed = np.where(lower < own, bands.needed(self.size, lower), 0)
        yield Segments(bands, self.text[below], self.shingles[below], lower), needed

    def rows(self, keys: np.ndarray, texts: np.ndarray) -> pa.RecordBatch:
        """Keys with the sets they belong to; a set's first row also has its size and parity bits."""
        _, first = np.unique(texts, return_index=True)
        some = texts[np.sort(first)]
        place = np.full(len(self.id), -1)
        place[some] = np.arange(len(some))
        mine = place[self.text] >= 0
        bits, width = parities(place[self.text[mine]], self.shingles[mine], self.size[some])
        length = np.zeros(len(keys) + 1, np.int32)
        length[np.sort(first) + 1] = width
        parity = pa.Array.from_buffers(
            pa.binary(), len(keys), [None, pa.py_buffer(np.cumsum(length, dtype=np.int32)), pa.py_buffer(bits)]
        )
        columns = [pa.array(keys.view(np.int64)), pa.array(self.id[texts].view(np.int64)), pa.array(self.size[texts])]
        return pa.RecordBatch.from_arrays([*columns, parity], ["group", "id", "size", "parity"])


ROWS = T.StructType(
    [
        T.StructField("group", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("size", T.LongType()),
        T.StructField("parity", T.BinaryType()),
    ]
)


def shared_segments(texts: DataFrame, bands: Bands) -> DataFrame:
    """Segments that more than one set has: (key, n), with the number of times they were seen."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in blocks(batch.column(0)):
            sets = Sets(data, offsets)
            for found, _ in sets.segments(bands):
                columns = [pa.array(found.key.view(np.int64)), pa.array(sets.id[found.text].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "id"])

    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("id", T.LongType())])
    seen = map_batches(texts, run, schema).groupBy("key")
    return seen.agg(F.count("id").alias("n"), F.min("id").alias("a"), F.max("id").alias("b")).where("a <> b").select("key", "n")


def find_lookups(texts: DataFrame, bands: Bands, shared: DataFrame) -> DataFrame:
    """What each set looks up to find all similar sets that aren't larger."""
    size = filter_size(shared.count())
    holders = texts.sparkSession.sparkContext.broadcast(
        [hash_filter(shared.where(F.col("n") >= least), "key", size) for least in COSTS]
    )

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in blocks(batch.column(0)):
            sets = Sets(data, offsets)
            for found, needed in sets.segments(bands):
                cost = np.sum([may_hold(known, found.key) for known in holders.value], axis=0)
                keys, owners = lookups(found, cost, needed)
                if len(keys):
                    yield sets.rows(keys, owners)

    return map_batches(texts, run, ROWS)


def find_postings(texts: DataFrame, bands: Bands, wanted: DataFrame) -> DataFrame:
    """The segments, one-deletion neighbourhoods and empty segments of all sets that are looked up."""
    known = texts.sparkSession.sparkContext.broadcast(hash_filter(wanted, "group", filter_size(wanted.count())))

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in blocks(batch.column(0)):
            sets = Sets(data, offsets)
            found, _ = next(sets.segments(bands))
            less, owners = found.without_one(np.arange(len(found.key)))
            empty, without = found.empty()
            keys = np.concatenate([found.key, mix(less ^ _DELETED), empty])
            texts = np.concatenate([found.text, owners, without])
            hit = may_hold(known.value, keys)
            if hit.any():
                yield sets.rows(keys[hit], texts[hit])

    return map_batches(texts, run, ROWS)


def candidate_links(rows: DataFrame, bands: Bands) -> DataFrame:
    """Links that connect all sets that share a key and may be similar by their sizes and parity bits."""
    members = rows.select("group", "id").distinct()
    groups = members.groupBy("group").agg(F.count("id").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members"))
    # Similar sets share many segments; of groups with the same members, one is enough.
    once = groups.where("n > 1").groupBy("n", "members").agg(F.min("group").alias("group"))
    profiles = rows.where("octet_length(parity) > 0").groupBy("id", "size").agg(F.min("parity").alias("parity"))
    blocks_of = F.ceil(F.col("n") / LIST_BLOCK).alias("n_blocks")

    def compare(table: pa.Table) -> Near:
        sizes = table["size"].to_numpy()
        parity = [np.frombuffer(x, np.uint64) for x in table["parity"].to_pylist()]
        width = min(map(len, parity))
        parity = np.stack([folded(x, width) for x in parity])

        def near(i: int, others: np.ndarray) -> np.ndarray:
            apart = np.bitwise_count(parity[others] ^ parity[i]).sum(1, dtype=np.int64)
            return apart <= bands.differences(sizes[others], sizes[i])

        return near

    return group_links(members.join(once.select("group", blocks_of), "group").join(profiles, "id"), compare)


def similar_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Group documents whose distinct five-word shingles overlap by ``percent`` of their union.

    Returns (id, n_shingles, component_id) for every row of ``docs``: the size
    of its shingle set and the smallest id that can be reached over links.
    ASCII capitals count as small letters, and a text of fewer words has its
    whole sequence as its only shingle.  A null text counts as empty; a text
    without words has no shingles and no links.  Rows that share an id are one
    document.  A row without an id takes no part: it has a null component.  No
    rows give no rows.
    """
    signed = stored(near_dedup.signatures(docs, id, text, coordinates=0).drop("signature"), "digests")
    classes = stored(
        signed.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("n_shingles", "digest_a", "digest_b")
        .agg(F.min("id").alias("id")),
        "classes",
    )
    bands = Bands(percent, signed.agg(F.max("n_shingles")).first()[0] or 0)
    texts = docs.where(F.col(id).isNotNull()).select(text)
    wanted = stored(find_lookups(texts, bands, stored(shared_segments(texts, bands), "shared-segments")), "lookups")
    postings = stored(find_postings(texts, bands, wanted), "postings")
    clusters = (
        component_labels(candidate_links(wanted.unionByName(postings), bands))
        .withColumnRenamed("id", "digest_a")
        .join(classes, "digest_a")
        .select("id", "component", "n_shingles")
    )
    links = near_dedup.confirmed_links(docs, id, text, stored(clusters, "clusters"), percent)
    return near_dedup.with_components(signed, classes, component_labels(links)).drop("kept").withColumnRenamed("id", id)
