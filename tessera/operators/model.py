"""Edge classification: is a follow edge 'hate' rather than 'like'?

Features describe the two endpoints only (ages, their gap, degrees), never
the edge's own label.  Training and scoring are Spark ML pipelines, so the
work is spread over the edge table like any other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import in_degrees, out_degrees, valid_edges

FEATURES = [
    "age_gap", "age_gap_sq", "src_age_f", "dst_age_f", "src_age_missing",
    "dst_age_missing", "src_out_log", "dst_in_log",
]


def edge_features(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges with endpoint features; label 1 for 'hate', 0 for 'like', null otherwise."""
    e = valid_edges(edges)
    v = vertices.select("id", "age")
    outd = out_degrees(edges).select(F.col("id").alias("src"), F.col("degree").alias("src_out"))
    ind = in_degrees(edges).select(F.col("id").alias("dst"), F.col("degree").alias("dst_in"))
    j = (
        e.join(v.select(F.col("id").alias("src"), F.col("age").alias("src_age")), "src", "left")
        .join(v.select(F.col("id").alias("dst"), F.col("age").alias("dst_age")), "dst", "left")
        .join(outd, "src", "left")
        .join(ind, "dst", "left")
    )
    gap = F.abs(F.col("src_age") - F.col("dst_age")).cast("double")
    return j.select(
        "src", "dst", "created_at", "attr",
        F.when(F.col("attr") == "hate", 1.0).when(F.col("attr") == "like", 0.0).alias("label"),
        F.coalesce(gap, F.lit(0.0)).alias("age_gap"),
        F.coalesce(gap * gap / 100.0, F.lit(0.0)).alias("age_gap_sq"),
        F.coalesce(F.col("src_age").cast("double"), F.lit(0.0)).alias("src_age_f"),
        F.coalesce(F.col("dst_age").cast("double"), F.lit(0.0)).alias("dst_age_f"),
        F.col("src_age").isNull().cast("double").alias("src_age_missing"),
        F.col("dst_age").isNull().cast("double").alias("dst_age_missing"),
        F.log1p(F.coalesce("src_out", F.lit(0))).alias("src_out_log"),
        F.log1p(F.coalesce("dst_in", F.lit(0))).alias("dst_in_log"),
    )


def binary_auc(scored: DataFrame, score: str, label: str) -> float:
    """Area under the ROC curve over all distinct scores; not a number if a label is missing altogether."""
    labelled = scored.where(F.col(label).isNotNull())
    if labelled.select(label).distinct().count() < 2:
        return float("nan")
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, numBins=0).evaluate(labelled)


def split_flag(train_share: int = 80):
    """Fixed split: a row trains when hash(src, dst, created_at) mod 100 < share."""
    return F.pmod(F.xxhash64("src", "dst", "created_at"), F.lit(100)) < train_share


def fit_and_score(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, float]:
    """Train on 80% of labelled edges, report test AUC, score unlabelled edges.

    The logistic model is fitted with Spark ML; scoring is the fitted linear
    form written as a column expression, so it runs in generated code like
    any projection.  Returns (scores of unlabelled edges: src, dst,
    created_at, p_hate; AUC on the held-out 20%).
    """
    feats = edge_features(vertices, edges)
    labelled = feats.where(F.col("label").isNotNull())
    train = labelled.where(split_flag())
    test = labelled.where(~split_flag())
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.0),
    ])
    lr = pipe.fit(train).stages[-1]
    margin = F.lit(float(lr.intercept))
    for name, w in zip(FEATURES, lr.coefficients.toArray()):
        margin = margin + F.lit(float(w)) * F.col(name)
    p_hate = (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("p_hate")
    auc = binary_auc(test.select("label", p_hate), "p_hate", "label")
    scored = feats.where(F.col("label").isNull()).select("src", "dst", "created_at", p_hate)
    return scored, float(auc)
