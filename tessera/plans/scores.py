"""Exam-score jobs over ``exam_scores``: ranks, running aggregates and context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.layout import join_null_safe
from tessera.operators.windows import neighbor_values, row_positions, with_score_steps
from tessera.sources.tables import read_table

# Strict class order: score descending (nulls last), then name, then id.
def _strict():
    return [F.col("score").desc_nulls_last(), F.col("name").asc_nulls_last(), F.col("student_id").asc()]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_scores")


def class_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank by score within class, highest first, with gaps after ties."""
    s = _scores(spark, data_dir)
    return with_score_steps(s, "cls_num", "score", ["rank"]).select(
        "student_id", "name", "cls_num", "score", "rank"
    )


CLASS_RANK_SQL = """
SELECT student_id, name, cls_num, score,
       CAST(RANK() OVER (PARTITION BY cls_num ORDER BY score DESC NULLS LAST) AS INTEGER) AS rank
FROM exam_scores
"""


def class_rank_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank and row number by score within class."""
    s = _scores(spark, data_dir)
    dense = with_score_steps(s, "cls_num", "score", ["dense_rank"])
    pos = row_positions(s, "cls_num", _strict()).select("student_id", "row_number")
    return dense.join(pos, "student_id").select("student_id", "cls_num", "score", "dense_rank", "row_number")


CLASS_RANK_VARIANTS_SQL = """
SELECT student_id, cls_num, score,
       CAST(DENSE_RANK() OVER (PARTITION BY cls_num ORDER BY score DESC NULLS LAST) AS INTEGER) AS dense_rank,
       CAST(ROW_NUMBER() OVER (PARTITION BY cls_num ORDER BY score DESC NULLS LAST, name NULLS LAST, student_id)
            AS INTEGER) AS row_number
FROM exam_scores
"""


def class_running_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count, sum, mean, max and min of scores within class, ties included."""
    s = _scores(spark, data_dir)
    cols = ["run_count", "run_sum", "run_avg", "run_max", "run_min"]
    return with_score_steps(s, "cls_num", "score", cols).select("student_id", "cls_num", "score", *cols)


CLASS_RUNNING_AGGREGATES_SQL = """
SELECT student_id, cls_num, score,
       CAST(COUNT(score) OVER w AS BIGINT) AS run_count, SUM(score) OVER w AS run_sum,
       AVG(score) OVER w AS run_avg, MAX(score) OVER w AS run_max, MIN(score) OVER w AS run_min
FROM exam_scores
WINDOW w AS (PARTITION BY cls_num ORDER BY score DESC NULLS LAST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def class_neighbor_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous/next score in class order, the class's first score and the peer-last score."""
    s = _scores(spark, data_dir)
    nb = neighbor_values(s, "cls_num", _strict(), "score", -1.0)
    first = s.groupBy("cls_num").agg(F.max("score").alias("first_score"))
    return join_null_safe(nb, first, ["cls_num"]).select(
        "student_id",
        "cls_num",
        "score",
        F.col("prev_value").alias("prev_score"),
        F.col("next_value").alias("next_score"),
        "first_score",
        F.col("score").alias("last_score"),
    )


CLASS_NEIGHBOR_VALUES_SQL = """
SELECT student_id, cls_num, score,
       LAG(score, 1, -1.0) OVER w AS prev_score, LEAD(score, 1, -1.0) OVER w AS next_score,
       FIRST_VALUE(score) OVER (PARTITION BY cls_num ORDER BY score DESC NULLS LAST) AS first_score,
       LAST_VALUE(score) OVER (PARTITION BY cls_num ORDER BY score DESC NULLS LAST
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_score
FROM exam_scores
WINDOW w AS (PARTITION BY cls_num ORDER BY score DESC NULLS LAST, name NULLS LAST, student_id)
"""


def class_score_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each score beside the overall mean and its class's mean and size.

    The overall mean is a one-row aggregate, broadcast to every row; class
    statistics are a group aggregate joined back by class.
    """
    s = _scores(spark, data_dir)
    overall = s.agg(F.avg("score").alias("overall_avg"))
    per_class = s.groupBy("cls_num").agg(
        F.avg("score").alias("class_avg"), F.count(F.lit(1)).alias("class_size")
    )
    # Constant-key join: the right side is exactly one row.
    with_overall = s.withColumn("__one", F.lit(1)).join(
        F.broadcast(overall.withColumn("__one", F.lit(1))), "__one"
    )
    return join_null_safe(with_overall, per_class, ["cls_num"]).select(
        "student_id", "cls_num", "score", "overall_avg", "class_avg", "class_size"
    )


CLASS_SCORE_CONTEXT_SQL = """
SELECT student_id, cls_num, score,
       AVG(score) OVER () AS overall_avg,
       AVG(score) OVER (PARTITION BY cls_num) AS class_avg,
       CAST(COUNT(*) OVER (PARTITION BY cls_num) AS BIGINT) AS class_size
FROM exam_scores
"""
