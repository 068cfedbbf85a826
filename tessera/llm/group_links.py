"""Connecting the members of groups of any size, without comparing all pairs of a large one.

Links are wanted only for what they connect.  A small group is compared in one
task.  A large one is dealt out in blocks, and each block also gets the group's
pivots, a few of its members; near copies of each other are thereby connected across
blocks.  Only members left outside the group's main component are
then compared with every block, so a group of copies costs in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tables import map_groups
from tessera.operators.graph import component_labels
from tessera.session import stored

#: A large group has about one pivot for so many members of one block, and every block gets them all.
PIVOT_SHARE = 64

Near = Callable[[int, np.ndarray], np.ndarray]


def star_links(n: int, near: Near) -> list[tuple[int, int]]:
    """Links that connect 0..n-1 just as all near pairs do, at most n - 1 of them.

    ``near(i, others)`` tells which of the others are near ``i``.  A member
    that has been reached is not compared again with those reached before.
    """
    links = []
    left = np.arange(n)
    while len(left) > 1:
        open_members, left = [int(left[0])], left[1:]
        while open_members and len(left):
            member = open_members.pop()
            hit = near(member, left)
            found = left[hit]
            if len(found):
                left = left[~hit]
                links.extend((member, int(x)) for x in found)
                open_members.extend(found.tolist())
    return links


def group_links(members: DataFrame, compare: Callable[[pa.Table], Near]) -> DataFrame:
    """Links (a, b) that connect ids just as all near pairs within the groups do.

    ``members`` has a group (a long), an id, the group's number of blocks
    (``n_blocks``) and what ``compare`` needs.  It is computed anew where
    large groups have members outside their main component.
    """
    id_type = members.schema["id"].dataType
    long = T.LongType()
    schema = T.StructType(
        [T.StructField("a", id_type), T.StructField("b", id_type), T.StructField("group", long), T.StructField("n_blocks", long)]
    )

    def link(table: pa.Table) -> list[pa.RecordBatch]:
        """Links have no group; each member of a large group is listed as linked to itself."""
        ids, n = table["id"].combine_chunks(), table.num_rows
        found = []
        pairs = star_links(n, compare(table)) if n > 1 else []
        if pairs:
            a, b = (ids.take(pa.array(side)) for side in np.array(pairs).T)
            nothing = pa.nulls(len(pairs), pa.int64())
            found.append(pa.RecordBatch.from_arrays([a, b, nothing, nothing], schema.names))
        if table["n_blocks"][0].as_py() > 1:
            columns = [ids, ids, table["group"].combine_chunks(), table["n_blocks"].combine_chunks()]
            found.append(pa.RecordBatch.from_arrays(columns, schema.names))
        return found

    members = members.withColumn("n_blocks", F.greatest(F.col("n_blocks").cast("long"), F.lit(1)))
    block = F.pmod(F.xxhash64("id"), F.col("n_blocks"))
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)
    pivot = (F.col("n_blocks") > 1) & (F.pmod(F.xxhash64("id", F.lit("pivot")), PIVOT_SHARE * F.col("n_blocks")) == 0)
    dealt = members.withColumn("block", F.explode(F.when(pivot, all_blocks).otherwise(F.array(block))))
    parts = dealt.withColumn("part", F.xxhash64("group", "block")).drop("block")
    first = stored(map_groups(parts, "part", link, schema), "group-links")
    links, large = first.where("group IS NULL").select("a", "b"), first.where("group IS NOT NULL")
    if large.isEmpty():
        return links

    placed = stored(
        large.select("group", F.col("a").alias("id"), "n_blocks")
        .distinct()
        .join(component_labels(links), "id", "left")
        .withColumn("component", F.coalesce("component", "id")),
        "group-members",
    )
    sizes = placed.groupBy("group", "component").agg(F.count("id").alias("n"))
    main = sizes.groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("n"))
    marked = placed.join(main, "group").withColumn("outside", F.col("component") != F.col("main"))
    # Members outside take turns, so that those of one turn are no more than a block.
    turns = marked.groupBy("group").agg(
        F.ceil(F.count_if("outside") * F.first("n_blocks") / F.first("n")).cast("long").alias("n_turns")
    ).where("n_turns > 0")
    open_members = stored(marked.select("group", "id", "outside").join(turns, "group"), "group-members")
    if open_members.isEmpty():
        return links
    own_turn = F.pmod(F.xxhash64("id", F.lit("turn")), F.col("n_turns"))
    in_own_block = F.transform(F.sequence(F.lit(0).cast("long"), F.col("n_turns") - 1), lambda t: F.xxhash64("group", block, t))
    in_own_turn = F.transform(all_blocks, lambda b: F.xxhash64("group", b, own_turn))
    meetings = F.when(F.col("outside"), F.array_union(in_own_block, in_own_turn)).otherwise(in_own_block)
    again = members.join(open_members, ["group", "id"]).withColumn("part", F.explode(meetings))
    met = map_groups(again.drop("outside", "n_turns"), "part", link, schema)
    return links.unionByName(met.where("group IS NULL").select("a", "b"))
