"""Association rules against counting every set of items."""

import itertools
import random
from fractions import Fraction

import pytest

from tessera.operators.baskets import association_rules

LINES = "ordernumber string, itemid string"


def plain(rows, support, confidence):
    baskets = {}
    for order, item in rows:
        baskets.setdefault(order, set()).update({item} - {None})
    counts = {}
    for basket in baskets.values():
        for n in range(1, len(basket) + 1):
            for some in itertools.combinations(sorted(basket), n):
                counts[some] = counts.get(some, 0) + 1
    rules = {}
    for some, n in counts.items():
        for item in some:
            rest = tuple(x for x in some if x != item)
            if rest and Fraction(n, len(baskets)) >= Fraction(support) and Fraction(n, counts[rest]) >= Fraction(confidence):
                rules[rest, item] = (
                    n, n / len(baskets), n / counts[rest], n / counts[rest] / (counts[item,] / len(baskets))
                )
    return rules


@pytest.mark.parametrize(("support", "confidence"), [("0.003", "0.1"), ("0.07", "0.5"), ("0.1", "0.3")])
def test_rules_match_counting_all_sets(spark, support, confidence):
    rng = random.Random(3)
    rows = [(f"o{o}", rng.choice(["a", "a", "b", "B", "é", "c1", "c10", "c2"])) for o in range(100) for _ in range(rng.randint(1, 6))]
    rows += [("o1", None), ("only null", None), rows[0], rows[0], (None, "a"), (None, "b")]
    # Seven of 100 orders hold this pair: exactly at a threshold that doubles miss.
    rows = [r for r in rows if r[0] not in ("only null", None)] + [(f"o{i}", x) for i in range(7) for x in ("y", "z")]
    got = association_rules(spark.createDataFrame(rows, LINES), "ordernumber", "itemid", support, confidence).collect()
    want = plain(rows, support, confidence)
    assert len(got) == len(want) > 0
    for r in got:
        assert tuple(r)[2:] == pytest.approx(want[tuple(r["antecedent"]), r["consequent"]])
    assert ((("y",), "z") in want) == (support != "0.1")


def test_no_lines_and_no_item(spark):
    lines = spark.createDataFrame([("o1", None), (None, "a"), (None, "b")], LINES)
    assert association_rules(lines.limit(0), "ordernumber", "itemid").count() == 0
    assert {tuple(r)[1:3] for r in association_rules(lines, "ordernumber", "itemid").collect()} == {("a", 1), ("b", 1)}
