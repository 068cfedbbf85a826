"""Physical plans: pruning, pushdown, join strategies, reuse and no Python in SQL-only jobs."""

import pytest

from tessera.operators import sales as ops
from tessera.plans import graph, sales, scores, staff, text
from tessera.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_flagship_prunes_columns_and_broadcasts_calendar(spark, small_dir):
    df = sales.yearly_sales(spark, small_dir)
    plan = formatted(df)
    assert "ReadSchema: struct<ordernumber:string,amount:double>" in plan
    assert "ReadSchema: struct<dateid:string,theyear:string>" in plan
    assert "PushedFilters: [IsNotNull(dateid)]" in plan
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_summary_reads_each_input_once(spark, small_dir):
    lines = read_table(spark, small_dir, "stock_lines")
    orders = read_table(spark, small_dir, "stock_orders")
    cal = read_table(spark, small_dir, "calendar_days")
    df = ops.yearly_sales_summary(lines, orders, cal)
    # The report reads the checkpointed totals, never the source files again.
    assert "FileScan parquet" not in plan_of(df)
    assert "Scan ExistingRDD" in plan_of(df) or "LogicalRDD" in df._jdf.queryExecution().toString()


@pytest.mark.parametrize(
    "fn",
    [sales.yearly_sales, sales.yearly_max_order, sales.quarterly_sales, sales.location_running_revenue,
     text.word_count, scores.class_rank, graph.graph_triplets, graph.graph_neighbors,
     graph.graph_aggregate_messages],
)
def test_sql_only_jobs_run_no_python(spark, small_dir, fn):
    plan = plan_of(fn(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    assert "CartesianProduct" not in plan


def test_means_per_name_merge_without_python(spark, small_dir):
    plan = plan_of(staff.mean_salary_by_name(spark, small_dir))
    assert "MapInArrow" in plan
    for node in ("AggregateInPandas", "ArrowAggregatePython", "ArrowEvalPython"):
        assert node not in plan


@pytest.mark.parametrize(
    "fn", [graph.graph_triplets, graph.graph_map_triplets, graph.graph_subgraph, graph.graph_aggregate_messages]
)
def test_names_come_straight_from_the_members(spark, small_dir, fn):
    # Edges are read once, and no list of their endpoints is made.
    plan = formatted(fn(spark, small_dir))
    assert plan.count("follow_edges.parquet") == 1
    assert "Generate" not in plan


def test_rows_find_their_neighbours_without_another_shuffle(spark, small_dir):
    plan = plan_of(scores.class_neighbor_values(spark, small_dir))
    assert "SortMergeJoin" not in plan
    assert "MapInArrow" in plan


def test_ranks_compute_no_extremes(spark, small_dir):
    plan = plan_of(scores.class_rank(spark, small_dir))
    assert "max(score" not in plan and "min(score" not in plan
