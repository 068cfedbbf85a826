"""Credentials in documents, told from other odd strings by a random forest.

Every long run of letters, digits and ``+/_-`` that isn't a plain word is a
candidate, and so is every value that is assigned to a secret's name.  A forest trained on labelled findings looks at its length, the
changes between kinds of characters, how much of it a dictionary covers, paths
and addresses around it, and the words before it.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tables import map_batches
from tessera.llm.tokens import word_encoder
from tessera.session import shared_root, stored

#: Labelled findings of each kind that the forest is trained on, at most: those with the smallest hashes.
MAX_FINDINGS = 10_000

REDACTED = "[secret]"

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
PLAIN_WORD = re.compile(r"[A-Z]?[a-z]+|[a-z]+(?:-[a-z]+)+")
#: A secret's name, also as part of a longer one (accessToken, DB_PASSWORD), but not within a word (author, TOKENIZER).
SECRET_NAME = re.compile(
    r"(?i:secret|token|passw(?:or)?d|pwd|credential|bearer|auth|(?:api|access|private)[_-]?key)"
    r"(?:s(?![a-z])|S(?![A-Za-z])|(?![a-z])(?!(?<=[A-Z]{2})[A-Z]))"
)
ASSIGNED = re.compile(r"""(?i)[=:]\s*["']?(?:(?:bearer|basic)\s+)?$""")
#: A value assigned to a secret's name: all between quotes, or else up to the next white space.
VALUE = re.compile(
    SECRET_NAME.pattern
    + r"""[\w-]{0,30}["']?\s{0,9}[=:]\s{0,9}(?:"(?:(?i:bearer|basic)\s+)?((?:[^"\\\n]|\\.)+)"|'(?:(?i:bearer|basic)\s+)?((?:[^'\\\n]|\\.)+)'"""
    + r"""|(?:(?i:bearer|basic)\s+)?([^\s"'=:]\S*))"""
)
ACCESS_KEY = re.compile(r"A[KS]IA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]+")

FEATURES = [
    "length", "digit_share", "capital_share", "kind_changes", "distinct_pair_share", "dictionary_share",
    "in_path", "assigned", "after_secret_name",
]


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.isupper() else 2 if c.islower() else 3


def dictionary_share(found: str, tokenizer: str) -> float:
    """How much of a string is vocabulary pieces of four characters or more; 1 for a whole word of the vocabulary."""
    pieces = word_encoder(tokenizer).tokenizer.encode(found, add_special_tokens=False).offsets
    return 1.0 if len(pieces) == 1 else sum(b - a for a, b in pieces if b - a >= 4) / len(found)


def features(text: str, first: int, end: int, tokenizer: str) -> list[float]:
    """The values of :data:`FEATURES` for a candidate within its text."""
    found, before = text[first:end], text[max(0, first - 40) : first]
    n = len(found)
    kinds = [_kind(c) for c in found]
    return [
        float(n),
        kinds.count(0) / n,
        kinds.count(1) / n,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        len(set(zip(found, found[1:]))) / max(n - 1, 1),
        dictionary_share(found, tokenizer),
        float("/" in found or before[-1:] in ("/", "@", ".", "\\") or text[end : end + 1] in ("@", "/", "\\")),
        float(ASSIGNED.search(before) is not None),
        float(SECRET_NAME.search(before) is not None),
    ]


def _assigned_value(found: re.Match) -> tuple[int, int]:
    """Start and end of the value in a match of :data:`VALUE`; closing marks after one without quotes aren't part of it."""
    first, end = found.span(found.lastindex)
    if found.lastindex == 3:
        end = first + 1 + len(found[3][1:].rstrip(",;.)]}\"'"))
    return first, end


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate in a text, in order; a long run within an assigned value is one of its own."""
    found = {m.span() for m in CANDIDATE.finditer(text) if not PLAIN_WORD.fullmatch(m[0])}
    found |= {x for m in VALUE.finditer(text) if text[slice(*(x := _assigned_value(m)))] != REDACTED}
    return sorted(found)


def label_by_form(text: str, first: int, end: int, tokenizer: str) -> int | None:
    """A finding's label where its form settles it: 1 for a credential, 0 for something else, else None.

    Known key formats are credentials, and so are values assigned to a secret's
    name that have digits, or at least eight characters of which a dictionary
    covers less than half.  Plain numbers, single words of the dictionary, and
    strings that stand beside no such name and are assigned to nothing, aren't.
    """
    found, before = text[first:end], text[max(0, first - 40) : first]
    named, assigned = SECRET_NAME.search(before) is not None, ASSIGNED.search(before) is not None
    if ACCESS_KEY.fullmatch(found):
        return 1
    if found.isdigit() or not (named or assigned):
        return 0
    if not (named and assigned):
        return None
    if any(c.isdigit() for c in found):
        return 1
    share = dictionary_share(found, tokenizer)
    return 0 if share == 1 and found.isalpha() else 1 if share < 0.5 and len(found) >= 8 else None


def findings_by_form(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Findings of all documents that :func:`label_by_form` labels: ``features`` and ``is_secret``.

    They serve where no reviewed findings exist.
    """
    schema = T.StructType(
        [T.StructField("features", T.ArrayType(T.DoubleType())), T.StructField("is_secret", T.IntegerType())]
    )

    def run(batch: pa.RecordBatch):
        rows = [
            (features(t, a, b, tokenizer), label)
            for t in batch.column(0).to_pylist()
            if t
            for a, b in candidates(t)
            if (label := label_by_form(t, a, b, tokenizer)) is not None
        ]
        if rows:
            values, labels = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(labels, pa.int32())], schema.names)

    return map_batches(docs.select(text), run, schema)


@dataclass(frozen=True)
class Forest:
    """Trees as arrays over all their nodes; a leaf's ``feature`` is negative."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The mean over all trees of the share of credentials in the leaf that each row falls into."""
        at = np.tile(self.roots, (len(rows), 1))
        while (self.feature[at] >= 0).any():
            feature = self.feature[at]
            low = np.take_along_axis(rows, np.maximum(feature, 0), 1) <= self.threshold[at]
            at = np.where(feature < 0, at, np.where(low, self.left[at], self.right[at]))
        return self.share[at].mean(1)


def train_forest(findings: DataFrame, trees: int = 20, depth: int = 6, max_findings: int = MAX_FINDINGS) -> Forest | None:
    """Train on labelled findings (columns features and is_secret), at most ``max_findings`` of each kind.

    Findings with the same features count once, so neither many copies of one
    nor a great majority of one kind keep others out.  Returns None if there
    are none of one kind.
    """
    known = stored(findings.where("is_secret IS NOT NULL").select("features", "is_secret").distinct(), "findings")
    some = [known.where(F.col("is_secret") == x).orderBy(F.xxhash64("features"), "features").limit(max_findings) for x in (0, 1)]
    rows = (
        some[0]
        .union(some[1])
        .select(array_to_vector("features").alias("features"), F.col("is_secret").cast("double").alias("label"))
        .persist()
    )
    if rows.select("label").distinct().count() < 2:
        rows.unpersist()
        return None
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="sqrt").fit(rows)
    rows.unpersist()
    spark = findings.sparkSession
    path = f"{shared_root(spark).rstrip('/')}/forest-{uuid.uuid4().hex[:12]}"
    model.write().save(path)
    # The saved nodes: at most trees * 2 ** (depth + 1) rows.
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").collect()
    roots = [i for i, n in enumerate(nodes) if n["id"] == 0]
    base = np.repeat(roots, np.diff([*roots, len(nodes)]))
    stats = np.array([n["impurityStats"] for n in nodes])
    return Forest(
        np.array(roots),
        np.array([n["split"]["featureIndex"] for n in nodes]),
        np.array([(n["split"]["leftCategoriesOrThreshold"] or [0.0])[0] for n in nodes]),
        base + np.array([n["leftChild"] for n in nodes]),
        base + np.array([n["rightChild"] for n in nodes]),
        stats[:, 1] / stats.sum(1),
    )


def _secrets(
    texts: list[str | None], forest: Forest | None, tokenizer: str, threshold: float
) -> list[tuple[int, int, int, float]]:
    """Text index, start, end and probability of every credential, in order; without a forest its form decides."""
    found = [(i, a, b) for i, t in enumerate(texts) if t for a, b in candidates(t)]
    if not found:
        return []
    if forest is None:
        chances = [float(label_by_form(texts[i], a, b, tokenizer) or 0) for i, a, b in found]
    else:
        chances = forest.probability(np.array([features(texts[i], a, b, tokenizer) for i, a, b in found])).tolist()
    secrets: list[tuple[int, int, int, float]] = []
    for (i, a, b), p in zip(found, chances):
        if p < threshold:
            continue
        if secrets and secrets[-1][0] == i and a < secrets[-1][2]:  # parts of one value
            _, a, end, other = secrets.pop()
            b, p = max(b, end), max(p, other)
        secrets.append((i, a, b, p))
    return secrets


def find_secrets(
    docs: DataFrame, forest: Forest | None, tokenizer: str, id: str = "doc_id", text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Credentials in every text: its id, ``first_char`` and ``end_char``, ``shown`` (the first four characters) and ``probability``.

    Null and empty texts have none; a repeated row's findings are repeated.
    """
    schema = T.StructType(
        [
            T.StructField(id, docs.schema[id].dataType),
            T.StructField("first_char", T.LongType()),
            T.StructField("end_char", T.LongType()),
            T.StructField("shown", T.StringType()),
            T.StructField("probability", T.DoubleType()),
        ]
    )

    def run(batch: pa.RecordBatch):
        texts = batch.column(1).to_pylist()
        rows = [(i, a, b, texts[i][a : a + 4], p) for i, a, b, p in _secrets(texts, forest, tokenizer, threshold)]
        if rows:
            where, *columns = zip(*rows)
            ids = batch.column(0).take(pa.array(where))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], schema.names)

    return map_batches(docs.select(id, text), run, schema)


def redact_secrets(
    docs: DataFrame, forest: Forest | None, tokenizer: str, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """``docs`` with every credential in its texts replaced by :data:`REDACTED`; all else stays as it is."""

    def run(batch: pa.RecordBatch):
        at = batch.schema.get_field_index(text)
        texts = batch.column(at).to_pylist()
        for i, a, b, _ in reversed(_secrets(texts, forest, tokenizer, threshold)):
            texts[i] = texts[i][:a] + REDACTED + texts[i][b:]
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.column(at).type))

    return map_batches(docs, run, docs.schema)
