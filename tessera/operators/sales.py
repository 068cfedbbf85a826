"""Yearly sales reports over order lines, order headers and a calendar.

A *joined sale* is one combination of an order line, a header of the same
order number and a calendar row of that header's date id.  Matching is exact
string equality, and repeated rows in any input multiply combinations, as
the comma-join SQL these reports come from does.

Plan shape: lines join headers on ``ordernumber`` (a shuffle join at scale;
both sides grow), then the calendar, which is fixed at one row per day and
which Spark broadcasts under its size threshold.  Every report first
aggregates to the (year, order) or (year, item) grain with map-side partial
aggregation, so a hot item or store only adds rows to the partial buffers,
never a giant group in one task.  Money is summed exactly in cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.money import as_money, cents, sum_cents
from tessera.operators.ranking import top_k_ranked


def joined_sales(lines: DataFrame, orders: DataFrame, calendar: DataFrame, *extra: str) -> DataFrame:
    """Joined sales with ``ordernumber``, ``itemid``, exact ``amount`` and year.

    ``extra`` names further header or calendar columns to carry along.
    """
    header_cols = [c for c in extra if c in orders.columns and c not in ("ordernumber", "dateid")]
    cal_cols = [c for c in extra if c in calendar.columns and c not in ("dateid", "theyear")]
    l = lines.select("ordernumber", "itemid", cents("amount").alias("amount"))
    o = orders.select("ordernumber", "dateid", *header_cols)
    c = calendar.select("dateid", "theyear", *cal_cols)
    return l.join(o, "ordernumber").join(c, "dateid")


def order_year_totals(sales: DataFrame, *keys: str) -> DataFrame:
    """Exact amount per (keys..., ordernumber) over joined sales."""
    return sales.groupBy(*keys, "ordernumber").agg(F.sum("amount").alias("amount"))


def orders_and_amount(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct orders and total amount per ``keys``.

    Aggregates to (keys, order) first, so the distinct count is a plain count
    of one pre-aggregated row per order.
    """
    per_order = order_year_totals(sales, *keys)
    return per_order.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_orders"),
        as_money(F.sum("amount")).alias("total_amount"),
    )


def by_year(report: DataFrame) -> DataFrame:
    """Sort a per-year report by year in one task.

    A report has one row per calendar year, so it fits one partition; the
    sort then needs no range-partitioning pass over the data.
    """
    return report.coalesce(1).orderBy("theyear")


def yearly_sales(lines: DataFrame, orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per year: distinct orders with sales and the total amount, by year."""
    sales = joined_sales(lines, orders, calendar)
    return by_year(orders_and_amount(sales, ["theyear"]))


def quarterly_sales(lines: DataFrame, orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per (year, calendar quarter): distinct orders and total amount."""
    sales = joined_sales(lines, orders, calendar, "quarter")
    return orders_and_amount(sales, ["theyear", "quarter"])


def location_yearly_sales(lines: DataFrame, orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per (store location, year): distinct orders and total amount."""
    sales = joined_sales(lines, orders, calendar, "locationid")
    return orders_and_amount(sales, ["locationid", "theyear"])


def _max_order_from(per_year_order: DataFrame) -> DataFrame:
    # An order's total T runs over all its joined sales in every year; each
    # year the order has joined sales in is credited with the whole T.  The
    # credited (order, year) pairs are exactly the keys of per_year_order,
    # because every header of an order with lines yields joined sales.  The
    # window holds one row per year of one order.
    total = F.sum("amount").over(Window.partitionBy("ordernumber"))
    return (
        per_year_order.select("theyear", total.alias("total"))
        .groupBy("theyear")
        .agg(as_money(F.max("total")).alias("max_amount"))
    )


def yearly_max_order(lines: DataFrame, orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per year, the largest order total, totals taken over all years."""
    per_year_order = order_year_totals(joined_sales(lines, orders, calendar), "theyear")
    return by_year(_max_order_from(per_year_order))


def item_year_revenue(sales: DataFrame) -> DataFrame:
    """Exact revenue per (year, item); a null item is its own group."""
    return sales.groupBy("theyear", "itemid").agg(F.sum("amount").alias("revenue"))


def yearly_max_item_amount(lines: DataFrame, orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per year, the largest revenue of a single item, the item not named."""
    rev = item_year_revenue(joined_sales(lines, orders, calendar))
    return by_year(rev.groupBy("theyear").agg(as_money(F.max("revenue")).alias("max_amount")))


def yearly_best_item(lines: DataFrame, orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per year, every item whose revenue equals the year's largest.

    The per-year maximum is an aggregate with one row per year, joined back
    to the (year, item) revenues; no window holds a whole year.
    """
    rev = item_year_revenue(joined_sales(lines, orders, calendar)).where(
        F.col("itemid").isNotNull() & F.col("revenue").isNotNull()
    )
    best = rev.groupBy("theyear").agg(F.max("revenue").alias("revenue"))
    return (
        rev.join(best, ["theyear", "revenue"])
        .select("theyear", "itemid", as_money("revenue").alias("amount"))
    )


def top_items_per_year(
    lines: DataFrame, orders: DataFrame, calendar: DataFrame, k: int = 3
) -> DataFrame:
    """The k highest-revenue items of each year, ranked with gaps."""
    rev = item_year_revenue(joined_sales(lines, orders, calendar)).where(F.col("itemid").isNotNull())
    ranked = top_k_ranked(rev, ["theyear"], "revenue", k)
    return ranked.select("theyear", "itemid", as_money("revenue").alias("revenue"), "rank")


def yearly_sales_summary(lines: DataFrame, orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """The three yearly reports side by side, from one pass over the inputs.

    One aggregate over two grouping sets, (year, order) and (year, item), is
    checkpointed to the shared checkpoint folder: the inputs are scanned and
    joined once, and the three report branches read only these totals.
    """
    from tessera.session import shared_root

    shared_root(lines.sparkSession)
    sets = [["theyear", "ordernumber"], ["theyear", "itemid"]]
    totals = (
        joined_sales(lines, orders, calendar)
        .groupingSets(sets, "theyear", "ordernumber", "itemid")
        .agg(F.sum("amount").alias("amount"), F.grouping("itemid").alias("is_order"))
        .checkpoint(eager=True)
    )
    per_year_order = totals.where("is_order = 1").select("theyear", "ordernumber", "amount")
    per_year_item = totals.where("is_order = 0").select("theyear", "itemid", F.col("amount").alias("revenue"))
    base = per_year_order.groupBy("theyear").agg(
        F.count(F.lit(1)).alias("num_orders"),
        as_money(F.sum("amount")).alias("total_amount"),
    )
    max_order = _max_order_from(per_year_order).withColumnRenamed("max_amount", "max_order_amount")
    max_item = per_year_item.groupBy("theyear").agg(
        as_money(F.max("revenue")).alias("max_item_amount")
    )
    return (
        base.join(max_order, "theyear", "left")
        .join(max_item, "theyear", "left")
        .select("theyear", "num_orders", "total_amount", "max_order_amount", "max_item_amount")
    )


def order_date_lookup(lines: DataFrame, orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every line with its order's date id and year; unmatched lines kept.

    The calendar is the small side of a left join and is broadcast by Spark
    under its size threshold; headers join by a shuffle on ``ordernumber``.
    """
    headers = orders.select("ordernumber", "dateid")
    cal = calendar.select("dateid", "theyear")
    return (
        lines.join(headers, "ordernumber", "left")
        .join(cal, "dateid", "left")
        .select("ordernumber", "rownum", "itemid", "number", "price", "amount", "dateid", "theyear")
    )


def location_running_revenue(lines: DataFrame, orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily revenue per store with its running total over calendar dates.

    The window is partitioned by store, but after aggregation a store holds
    at most one row per calendar day, so no window partition outgrows the
    calendar however skewed the stores are.
    """
    sales = joined_sales(lines, orders, calendar, "locationid", "month", "day")
    daily = sales.groupBy("locationid", "dateid", "theyear", "month", "day").agg(
        F.sum("amount").alias("day_amount")
    )
    w = (
        Window.partitionBy("locationid")
        .orderBy(
            F.col("theyear").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"), "dateid"
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "locationid",
        "dateid",
        as_money("day_amount").alias("day_amount"),
        as_money(F.sum("day_amount").over(w)).alias("running_amount"),
    )


def approx_yearly_distinct_orders(
    lines: DataFrame, orders: DataFrame, calendar: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Per year, a HyperLogLog++ estimate of distinct orders with sales."""
    sales = joined_sales(lines, orders, calendar)
    return by_year(sales.groupBy("theyear").agg(
        F.approx_count_distinct("ordernumber", rsd).alias("approx_orders")
    ))


def approx_order_total_quantiles(
    lines: DataFrame, orders: DataFrame, calendar: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Per year, approximate median and 90th percentile of order totals.

    ``percentile_approx`` keeps a bounded quantile summary per year and
    returns values that occur in the data, with rank error at most
    1/accuracy of the year's order count.
    """
    per_order = order_year_totals(joined_sales(lines, orders, calendar), "theyear").where(
        F.col("amount").isNotNull()
    )
    q = F.percentile_approx(as_money("amount"), [0.5, 0.9], accuracy)
    return (
        per_order.groupBy("theyear")
        .agg(q.alias("q"))
        .select("theyear", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def order_header_conflicts(orders: DataFrame) -> DataFrame:
    """Order numbers with more than one header row, with their variety."""
    return (
        orders.where(F.col("ordernumber").isNotNull())
        .groupBy("ordernumber")
        .agg(
            F.count(F.lit(1)).alias("num_headers"),
            F.count_distinct("dateid").alias("num_dates"),
            F.count_distinct("locationid").alias("num_locations"),
        )
        .where(F.col("num_headers") > 1)
    )


def largest_orders(lines: DataFrame, n: int = 20) -> DataFrame:
    """The n order numbers with the largest line totals, positions 1..n.

    A top-n sort: each task keeps its own n best rows and only those are
    merged, so nothing but n rows per task crosses the network.
    """
    totals = (
        lines.where(F.col("ordernumber").isNotNull())
        .groupBy("ordernumber")
        .agg(sum_cents("amount").alias("total"))
        .where(F.col("total").isNotNull())
    )
    top = totals.orderBy(F.col("total").desc(), F.col("ordernumber").asc()).limit(n)
    # The window runs over the n rows the limit kept.
    w = Window.orderBy(F.col("total").desc(), F.col("ordernumber").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "ordernumber",
        as_money("total").alias("total_amount"),
    )


def weekday_sales(lines: DataFrame, orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar weekday (1 = Monday): distinct orders with sales and total amount."""
    sales = joined_sales(lines, orders, calendar, "weekday")
    return orders_and_amount(sales, ["weekday"])


def line_outcomes(lines: DataFrame, orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every sales line with how often the yearly reports use it, and why: (ordernumber, amount, uses, outcome).

    A line is used once for each pair of a header of its order and a calendar
    day of that header.  These are counted per order, so lines that repeat
    aren't built.
    """
    days = calendar.groupBy("dateid").agg(F.count(F.lit(1)).alias("days"))
    headers = orders.groupBy("ordernumber", "dateid").agg(F.count(F.lit(1)).alias("headers"))
    uses = headers.join(days, "dateid", "left").groupBy("ordernumber").agg(
        F.sum(F.col("headers") * F.coalesce("days", F.lit(0))).alias("uses")
    )
    outcome = (
        F.when(F.col("uses").isNull(), "no_header").when(F.col("uses") == 0, "no_date").when(F.col("uses") == 1, "once")
    ).otherwise("multiplied")
    return lines.select("ordernumber", "amount").join(uses, "ordernumber", "left").select(
        "ordernumber", "amount", F.coalesce("uses", F.lit(0)).alias("uses"), outcome.alias("outcome")
    )


def reconciliation(outcomes: DataFrame) -> DataFrame:
    """Lines, orders and money per outcome; all four outcomes have a row."""
    per_order = outcomes.groupBy("outcome", "ordernumber", "uses").agg(
        F.count(F.lit(1)).alias("lines"), sum_cents("amount").alias("amount")
    )
    found = per_order.groupBy("outcome").agg(
        F.sum("lines").alias("num_lines"),
        F.count("ordernumber").alias("num_orders"),
        F.sum("amount").alias("line_amount"),
        F.sum(F.col("amount") * F.col("uses").cast("decimal(20,0)")).alias("reported_amount"),
    )
    all_four = outcomes.sparkSession.createDataFrame([(x,) for x in ("once", "multiplied", "no_date", "no_header")], "outcome string")
    return all_four.join(found, "outcome", "left").select(
        "outcome",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("num_lines", "num_orders")),
        *(F.coalesce(as_money(c), F.lit(0.0)).alias(c) for c in ("line_amount", "reported_amount")),
    )
