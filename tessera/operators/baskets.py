"""Items bought together: frequent item sets of any size and the rules they give."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stored

RULES = "antecedent array<string>, consequent string, num_orders bigint, support double, confidence double, lift double"


def association_rules(
    lines: DataFrame, order: str, item: str, support: str = "0.003", confidence: str = "0.1"
) -> DataFrame:
    """Rules from a set of items to one more item, over the sets of distinct items of all orders.

    ``support`` and ``confidence`` are the least shares that a rule must reach,
    as decimal text; they are compared as whole numbers of orders, so a rule
    exactly at a threshold stays.  Lines without an item add nothing to their
    order, and no lines give no rules.
    """
    spark = lines.sparkSession
    # Merged before the shuffle, so an order with very many lines moves only its distinct items.
    baskets = stored(lines.groupBy(order).agg(F.collect_set(item).alias("items")), "baskets")
    total = baskets.count()
    if not total:
        return spark.createDataFrame([], RULES)
    least = max(1, math.ceil(Fraction(support) * total))
    # Half an order below the threshold, as the miner rounds a share of the orders up to a whole number.
    miner = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total)
    found = miner.fit(baskets.where(F.size("items") > 0)).freqItemsets
    sets = stored(found.select(F.sort_array("items").alias("items"), F.col("freq").alias("n")), "item-sets")
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("n_item"))
    share = Fraction(confidence)
    return (
        sets.where(F.size("items") > 1)
        .select("items", F.col("n").alias("num_orders"), F.explode("items").alias("consequent"))
        .withColumn("items", F.array_remove("items", F.col("consequent")))
        .join(sets, "items")
        .where(F.col("num_orders") * share.denominator >= F.col("n") * share.numerator)
        .join(single, "consequent")
        .select(
            F.col("items").alias("antecedent"),
            "consequent",
            "num_orders",
            (F.col("num_orders") / total).alias("support"),
            (F.col("num_orders") / F.col("n")).alias("confidence"),
            (F.col("num_orders") / F.col("n") / (F.col("n_item") / total)).alias("lift"),
        )
    )
