"""Graph jobs over two-step paths and repeated votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.graph import fixed_plans, loop_partitions, valid_edges
from tessera.session import stored

#: Two-step paths through one vertex that one task puts together.
PATHS_PER_PART = 1 << 20


def follow_suggestions(members: DataFrame, edges: DataFrame, k: int = 10, paths: int = PATHS_PER_PART) -> DataFrame:
    """For each member, the ``k`` others whom most of those that the member follows follow.

    A vertex with many followers lies on as many paths for each vertex that it
    follows itself, so its followers are dealt out over parts of about ``paths``
    paths, and each part gets the vertices that it follows.  Paths are counted
    before they are shuffled.  Whom a member already follows takes part in the
    count as a mark, which saves a join.
    """
    known = members.where(F.col("member_id").isNotNull()).select(F.col("member_id").alias("id")).distinct()
    follows = stored(
        valid_edges(edges).where(F.col("src") != F.col("dst")).select("src", "dst").distinct(), "follows"
    )
    into = follows.join(known, follows["src"] == known["id"], "left_semi").select(F.col("src").alias("id"), F.col("dst").alias("via"))
    out = follows.join(known, follows["dst"] == known["id"], "left_semi").select(F.col("src").alias("via"), F.col("dst").alias("other"))
    parts = (
        into.groupBy("via").agg(F.count("id").alias("n_in"))
        .join(out.groupBy("via").agg(F.count("other").alias("n_out")), "via")
        .select("via", F.ceil(F.col("n_in") * F.col("n_out") / paths).cast("int").alias("parts"))
    )
    dealt = into.join(parts, "via").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).drop("parts")
    copied = out.join(parts, "via").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    found = dealt.join(copied, ["via", "part"]).where("id <> other").select("id", "other", F.lit(1).alias("path"))
    counted = (
        found.unionByName(follows.select(F.col("src").alias("id"), F.col("dst").alias("other"), F.lit(None).cast("int").alias("path")))
        .groupBy("id", "other")
        .agg(F.count("path").alias("common"), F.count_if(F.col("path").isNull()).alias("followed"))
        .where("followed = 0")
    )
    best = Window.partitionBy("id").orderBy(F.desc("common"), "other")
    return (
        counted.withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= k)
        .select("id", "position", F.col("other").alias("suggested_id"), "common")
    )


#: Rounds of votes between two stored states; a lost executor costs at most those.
ROUNDS_PER_STATE = 5


def label_propagation(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Communities by majority vote: every vertex takes the label that most of its ties and itself have.

    All vertices choose at once from the labels of the round before; the
    smallest of equally frequent labels wins.  The votes end when a round
    repeats the labels of one or of two rounds before, which always comes, and
    each vertex has the smaller of its last two labels.  Votes are added up
    before they are shuffled, so the ties of a hub spread over tasks.

    A vertex none of whose voters differs from two rounds before chooses as it
    did then.  So once few labels move, only the vertices around them vote, and
    the many late rounds shuffle little.  Ties and labels stay partitioned by vertex.
    """
    n = loop_partitions(vertices.sparkSession, edges)
    ties = valid_edges(edges).where(F.col("src") != F.col("dst")).select("src", "dst")
    both = ties.unionByName(ties.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    alone = vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"))
    # Each vertex votes for itself, as if it had one tie to itself.
    weights = stored(both.unionByName(alone).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("ties")), "ties")
    weights = weights.repartition(n, "src").sortWithinPartitions("src").persist()
    none = F.lit(None).cast("bigint")
    start = vertices.select("id", F.col("id").alias("label"), none.alias("before"), none.alias("earlier"))
    labels = start.repartition(n, "id").persist()
    kept, rounds = [labels], 0
    moved = size = labels.count()
    with fixed_plans(vertices.sparkSession, n):
        while True:
            votes = weights
            if moved * 8 < size:
                around = (
                    weights.join(labels.where(~F.col("label").eqNullSafe(F.col("earlier"))).select(F.col("id").alias("src")), "src")
                    .select(F.col("dst").alias("src")).distinct()
                )
                # Ties are the same both ways, so a vertex's own rows name its voters.
                votes = weights.join(around, "src").select(F.col("dst").alias("src"), F.col("src").alias("dst"), "ties")
            chosen = (
                votes.join(labels.select(F.col("id").alias("src"), "label"), "src")
                .groupBy(F.col("dst").alias("id"), "label").agg(F.sum("ties").alias("votes"))
                .groupBy("id").agg(F.max(F.struct("votes", (-F.col("label")).alias("low"))).alias("best"))
            )
            labels = labels.join(chosen, "id", "left").select(
                "id", F.coalesce(-F.col("best.low"), "before").alias("label"), F.col("label").alias("before"), F.col("before").alias("earlier")
            )
            rounds += 1
            if rounds % ROUNDS_PER_STATE == 0:
                labels = stored(labels, "labels").repartition(n, "id")
            labels = labels.persist()
            changed, moved = labels.agg(
                F.count_if(F.col("label") != F.col("before")), F.count_if(~F.col("label").eqNullSafe(F.col("earlier")))
            ).first()
            if rounds % ROUNDS_PER_STATE == 0:
                while kept:
                    kept.pop().unpersist()
            kept.append(labels)
            if not changed or not moved:
                break
        found = stored(labels.select("id", F.least("label", "before").alias("label")), "labels")
    for df in (*kept, weights):
        df.unpersist()
    return found
