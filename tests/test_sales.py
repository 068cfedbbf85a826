"""Sales reports against their SQL statements, on the small and the odd tables."""

import pytest

from tessera.plans import sales as plans

from compare import assert_same, rows_of, sql_rows

EXACT = [
    ("yearly_sales", ["theyear", "num_orders", "total_amount"]),
    ("yearly_max_order", ["theyear", "max_amount"]),
    ("yearly_max_item_amount", ["theyear", "max_amount"]),
    ("yearly_best_item", ["theyear", "itemid", "amount"]),
    ("yearly_sales_summary", ["theyear", "num_orders", "total_amount", "max_order_amount", "max_item_amount"]),
    ("quarterly_sales", ["theyear", "quarter", "num_orders", "total_amount"]),
    ("location_yearly_sales", ["locationid", "theyear", "num_orders", "total_amount"]),
    ("top_items_per_year", ["theyear", "itemid", "revenue", "rank"]),
    ("calendar_from_dates", ["dateid", "years", "theyear", "month", "day", "weekday", "week", "quarter", "period", "halfmonth"]),
    ("order_date_lookup", ["ordernumber", "rownum", "itemid", "number", "price", "amount", "dateid", "theyear"]),
    ("stock_lines_typed", ["ordernumber", "rownum_int", "itemid", "quantity", "price_value", "amount"]),
    ("order_index", ["ordernumber", "locationid", "dateid", "idx"]),
    ("largest_orders", ["position", "ordernumber", "total_amount"]),
    ("location_running_revenue", ["locationid", "dateid", "day_amount", "running_amount"]),
    ("order_header_conflicts", ["ordernumber", "num_headers", "num_dates", "num_locations"]),
    ("sales_tables_to_catalog", ["table_name", "num_rows"]),
    ("weekday_sales", ["weekday", "num_orders", "total_amount"]),
]


@pytest.mark.parametrize("name,columns", EXACT)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, columns):
    data_dir = request.getfixturevalue(which)
    df = getattr(plans, name)(spark, data_dir)
    assert_same(df, data_dir, getattr(plans, name.upper() + "_SQL"), columns)


def test_calendar_matches_ready_made_calendar(spark, small_dir):
    derived = plans.calendar_from_dates(spark, small_dir)
    from tessera.sources.tables import read_table

    cal = read_table(spark, small_dir, "calendar_days").dropDuplicates()
    joined = derived.join(cal, "dateid")
    assert joined.count() > 0
    for c in ["years", "theyear", "month", "day", "weekday", "week", "quarter", "period", "halfmonth"]:
        assert joined.where(derived[c] != cal[c]).count() == 0, c


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_distinct_orders_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = dict(rows_of(plans.approx_yearly_distinct_orders(spark, data_dir)))
    exact = {r[0]: r[1] for r in sql_rows(data_dir, plans.YEARLY_SALES_SQL)}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_quantiles_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r[0]: (r[1], r[2]) for r in rows_of(plans.approx_order_total_quantiles(spark, data_dir))}
    totals = sql_rows(data_dir, """
      WITH j AS (SELECT c.theyear, l.ordernumber, CAST(l.amount AS DECIMAL(30,2)) a
                 FROM stock_lines l JOIN stock_orders o ON l.ordernumber=o.ordernumber
                 JOIN calendar_days c ON o.dateid=c.dateid)
      SELECT theyear, CAST(SUM(a) AS DOUBLE) t FROM j GROUP BY theyear, ordernumber HAVING SUM(a) IS NOT NULL""")
    by_year: dict[str, list[float]] = {}
    for y, t in totals:
        by_year.setdefault(y, []).append(t)
    assert set(got) == set(by_year)
    for y, vals in by_year.items():
        vals.sort()
        n = len(vals)
        for q, target in zip(got[y], (0.5, 0.9)):
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - q) < 1e-6]
            assert ranks, (y, q)
            assert min(abs(r - target * n) for r in ranks) <= max(0.01 * n, 1)


def test_largest_orders_read_each_table_once(spark, small_dir):
    plan = plans.yearly_max_order(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 3
