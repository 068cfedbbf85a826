"""Quality rules learned as a decision list.

Sequential covering finds rules for low-quality text one after the other: a
rule grows by the condition that gains most on the documents not yet covered,
is cut back on documents held out from growing, and joins the list if it stays
precise there.  The list becomes one ordered Spark expression, in which the
first rule that holds decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm import text_statistics
from tessera.llm.tables import free_name, with_struct

#: Labelled documents that the rules are learned from, at most: those with the smallest hashes of their ids.
MAX_LABELLED = 20_000

#: Share of held-out documents under a rule that must be of low quality.
MIN_PRECISION = 0.9

MIN_COVERED = 5
MAX_CONDITIONS = 4
MAX_RULES = 12
THRESHOLDS = 48

#: What rules test; :func:`_measured` computes them from the text counts.
MEASURES = [
    "words",
    "chars_per_word",
    "symbols_per_word",
    "duplicate_line_share",
    "repeated_word_share",
    "distinct_word_share",
    "words_per_line",
    "capital_share",
    "digit_share",
]


@dataclass(frozen=True)
class Condition:
    """``measure`` above (or at most) ``threshold``."""

    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.measure] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


def covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(values) for c in rule])


def _grow(values: dict[str, np.ndarray], low: np.ndarray) -> Rule:
    """Add the condition with the most information gain until no good document is covered."""
    rule: Rule = ()
    inside = np.ones(len(low), bool)
    while low[inside].sum() < inside.sum() and len(rule) < MAX_CONDITIONS:
        p, n = low[inside].sum(), inside.sum()
        best = (0.0, None)
        for measure, column in values.items():
            mine = column[inside]
            edges = np.unique(np.quantile(mine, np.linspace(0, 1, THRESHOLDS + 1), method="lower"))[:-1]
            above = mine[:, None] > edges
            for side, mask in ((True, above), (False, ~above)):
                hit, total = low[inside].astype(float) @ mask, mask.sum(0)
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(hit > 0, hit * (np.log2(hit / total) - np.log2(p / n)), 0)
                k = int(gain.argmax()) if len(gain) else -1
                if k >= 0 and gain[k] > best[0]:
                    best = (float(gain[k]), Condition(measure, side, float(edges[k])))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(values)
    return rule


def _prune(rule: Rule, values: dict[str, np.ndarray], low: np.ndarray) -> Rule:
    """Keep as many leading conditions as are worth most on held-out documents, the fewer the better."""

    def worth(n: int) -> float:
        hit = covers(rule[:n], values)
        return (2 * low[hit].sum() - hit.sum()) / max(hit.sum(), 1)

    return rule[: max(range(1, len(rule) + 1), key=lambda n: (round(worth(n), 3), -n))] if rule else rule


def learn_rules(values: dict[str, np.ndarray], low: np.ndarray) -> list[Rule]:
    """Learn a list of rules for the documents marked ``low``; every third document is held out for pruning.

    Without documents, or without both kinds, there are no rules.
    """
    held_out = np.arange(len(low)) % 3 == 2
    rest = np.ones(len(low), bool)
    rules: list[Rule] = []
    while len(rules) < MAX_RULES and low[rest & ~held_out].sum() >= MIN_COVERED:
        pick = lambda mask: {k: v[mask] for k, v in values.items()}
        rule = _grow(pick(rest & ~held_out), low[rest & ~held_out])
        rule = _prune(rule, pick(rest & held_out), low[rest & held_out])
        hit = covers(rule, values) & rest if rule else np.zeros(len(low), bool)
        checked = low[hit & held_out]
        if hit.sum() < MIN_COVERED or not len(checked) or checked.mean() < MIN_PRECISION:
            break
        rules.append(rule)
        rest &= ~hit
    return rules


def rules_expression(rules: list[Rule], measures: Column) -> Column:
    """The text of the first rule that holds for a struct of measures, or null."""
    decided = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        holds = F.lit(True)
        for c in rule:
            value = measures[c.measure]
            holds = holds & ((value > c.threshold) if c.above else (value <= c.threshold))
        decided = decided.when(holds, F.lit(" AND ".join(map(str, rule))))
    return decided


def _measured(docs: DataFrame, text: str, name: str) -> tuple[DataFrame, Column]:
    """``docs`` with its text counts as struct ``name``, and the struct of measures over them."""
    counted = with_struct(docs, text, name, text_statistics.FIELDS, text_statistics.count)
    count = {c: F.col(name)[c] for c in text_statistics.COUNTS}
    one = F.lit(1)
    words, chars, lines = (F.greatest(count[c], one) for c in ("n_words", "word_chars", "n_lines"))
    measures = [
        count["n_words"].cast("double"),
        count["word_chars"] / words,
        count["n_symbols"] / words,
        count["n_dup_lines"] / lines,
        count["n_repeat_words"] / words,
        count["n_distinct_words"] / words,
        count["n_words"] / lines,
        count["n_capitals"] / chars,
        count["n_digits"] / chars,
    ]
    return counted, F.struct(*(v.alias(k) for k, v in zip(MEASURES, measures)))


def rules_from_labels(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", quality: str = "quality",
    max_labelled: int = MAX_LABELLED,
) -> list[Rule]:
    """Learn rules from documents labelled with quality 0 (low) or 1; null ids and labels are passed over.

    At most ``max_labelled`` documents are read for this, picked by a hash of
    their ids.  A document with several labels counts as low if any of them is.
    """
    sample = (
        labels.where(F.col(id).isNotNull() & F.col(quality).isNotNull())
        .groupBy(F.col(id).alias("id"))
        .agg(F.min(quality).alias("quality"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_labelled)
    )
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")
    counted, measures = _measured(texts, "text", "counts")
    # Bounded by max_labelled; sorted, so that the same labels give the same rules.
    rows = counted.select("id", "quality", measures.alias("m")).select("id", "quality", "m.*").toPandas()
    rows = rows.sort_values(["id", *MEASURES])
    return learn_rules({m: rows[m].to_numpy(float) for m in MEASURES}, (rows["quality"] == 0).to_numpy())


def judge(docs: DataFrame, rules: list[Rule], text: str = "text") -> tuple[DataFrame, str]:
    """Add a struct of text counts and the verdict to every document; returns it with the struct's name.

    The struct has the counts of :mod:`text_statistics`, ``base_failed`` (under
    ten words, or over a fifth of the words in repeated windows), ``rule`` (the
    first learned rule that holds) and ``kept``.  A null text counts as empty
    and fails.  All other columns stay, whatever their names.
    """
    name = free_name(docs, "quality_report")
    counted, measures = _measured(docs, text, name)
    count = F.col(name)
    failed = (count["n_words"] < 10) | (100 * count["n_repeat_words"] > 20 * count["n_words"])
    rule = rules_expression(rules, measures)
    return counted.withColumn(
        name,
        F.struct(
            *(count[c].alias(c) for c in text_statistics.COUNTS),
            failed.alias("base_failed"),
            rule.alias("rule"),
            (~failed & rule.isNull()).alias("kept"),
        ),
    ), name
