"""Sales jobs over the stock tables: ``stock_lines``, ``stock_orders``, ``calendar_days``.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
views named like the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.calendar import calendar_dimension
from tessera.operators import records, sales
from tessera.operators.baskets import association_rules
from tessera.operators.layout import dense_index
from tessera.session import work_dir
from tessera.sources.files import write_and_read
from tessera.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "stock_lines"),
        read_table(spark, data_dir, "stock_orders"),
        read_table(spark, data_dir, "calendar_days"),
    )


# Joined sales, as a reusable SQL fragment: line x header x calendar row.
_JOINED = """
  SELECT l.ordernumber, l.itemid, CAST(l.amount AS DECIMAL(30,2)) AS amount,
         o.locationid, o.dateid, c.theyear, c.quarter, c.month, c.day
  FROM stock_lines l
  JOIN stock_orders o ON l.ordernumber = o.ordernumber
  JOIN calendar_days c ON o.dateid = c.dateid
"""


def yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders with sales and total amount per calendar year."""
    return sales.yearly_sales(*_inputs(spark, data_dir))


YEARLY_SALES_SQL = f"""
WITH j AS ({_JOINED})
SELECT theyear, CAST(COUNT(DISTINCT ordernumber) AS BIGINT) AS num_orders,
       CAST(SUM(amount) AS DOUBLE) AS total_amount
FROM j GROUP BY theyear ORDER BY theyear
"""


def yearly_max_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest order total credited to each year (totals span all years)."""
    return sales.yearly_max_order(*_inputs(spark, data_dir))


YEARLY_MAX_ORDER_SQL = f"""
WITH j AS ({_JOINED}),
t AS (SELECT ordernumber, SUM(amount) AS total FROM j GROUP BY ordernumber)
SELECT c.theyear, CAST(MAX(t.total) AS DOUBLE) AS max_amount
FROM stock_orders o JOIN calendar_days c ON o.dateid = c.dateid
JOIN t ON t.ordernumber = o.ordernumber
GROUP BY c.theyear ORDER BY c.theyear
"""


def yearly_max_item_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest single-item revenue per year."""
    return sales.yearly_max_item_amount(*_inputs(spark, data_dir))


YEARLY_MAX_ITEM_AMOUNT_SQL = f"""
WITH j AS ({_JOINED}),
r AS (SELECT theyear, itemid, SUM(amount) AS revenue FROM j GROUP BY theyear, itemid)
SELECT theyear, CAST(MAX(revenue) AS DOUBLE) AS max_amount FROM r GROUP BY theyear ORDER BY theyear
"""


def yearly_best_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item or items with the highest revenue in each year."""
    return sales.yearly_best_item(*_inputs(spark, data_dir))


YEARLY_BEST_ITEM_SQL = f"""
WITH j AS ({_JOINED}),
r AS (SELECT theyear, itemid, SUM(amount) AS revenue FROM j
      WHERE itemid IS NOT NULL GROUP BY theyear, itemid HAVING SUM(amount) IS NOT NULL)
SELECT theyear, itemid, CAST(revenue AS DOUBLE) AS amount FROM r
WHERE revenue = (SELECT MAX(r2.revenue) FROM r r2 WHERE r2.theyear = r.theyear)
ORDER BY theyear, itemid
"""


def yearly_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three yearly reports in one table, written and read back."""
    out = sales.yearly_sales_summary(*_inputs(spark, data_dir))
    return sales.by_year(write_and_read(out, work_dir(spark, "yearly_sales_summary")))


YEARLY_SALES_SUMMARY_SQL = f"""
WITH j AS ({_JOINED}),
t AS (SELECT ordernumber, SUM(amount) AS total FROM j GROUP BY ordernumber),
mo AS (SELECT c.theyear, MAX(t.total) AS m FROM stock_orders o
       JOIN calendar_days c ON o.dateid = c.dateid JOIN t ON t.ordernumber = o.ordernumber
       GROUP BY c.theyear),
r AS (SELECT theyear, itemid, SUM(amount) AS revenue FROM j GROUP BY theyear, itemid),
mi AS (SELECT theyear, MAX(revenue) AS m FROM r GROUP BY theyear),
b AS (SELECT theyear, COUNT(DISTINCT ordernumber) AS n, SUM(amount) AS s FROM j GROUP BY theyear)
SELECT b.theyear, CAST(b.n AS BIGINT) AS num_orders, CAST(b.s AS DOUBLE) AS total_amount,
       CAST(mo.m AS DOUBLE) AS max_order_amount, CAST(mi.m AS DOUBLE) AS max_item_amount
FROM b LEFT JOIN mo ON b.theyear = mo.theyear LEFT JOIN mi ON b.theyear = mi.theyear
ORDER BY b.theyear
"""


def quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and amount per (year, quarter) of the calendar."""
    return sales.quarterly_sales(*_inputs(spark, data_dir))


QUARTERLY_SALES_SQL = f"""
WITH j AS ({_JOINED})
SELECT theyear, quarter, CAST(COUNT(DISTINCT ordernumber) AS BIGINT) AS num_orders,
       CAST(SUM(amount) AS DOUBLE) AS total_amount
FROM j GROUP BY theyear, quarter ORDER BY theyear, quarter
"""


def location_yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and amount per (store location, year)."""
    return sales.location_yearly_sales(*_inputs(spark, data_dir))


LOCATION_YEARLY_SALES_SQL = f"""
WITH j AS ({_JOINED})
SELECT locationid, theyear, CAST(COUNT(DISTINCT ordernumber) AS BIGINT) AS num_orders,
       CAST(SUM(amount) AS DOUBLE) AS total_amount
FROM j GROUP BY locationid, theyear
"""


def top_items_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-revenue items of each year, ranked with gaps."""
    return sales.top_items_per_year(*_inputs(spark, data_dir), k=3)


TOP_ITEMS_PER_YEAR_SQL = f"""
WITH j AS ({_JOINED}),
r AS (SELECT theyear, itemid, SUM(amount) AS revenue FROM j
      WHERE itemid IS NOT NULL GROUP BY theyear, itemid HAVING SUM(amount) IS NOT NULL),
k AS (SELECT theyear, itemid, revenue,
             CAST(RANK() OVER (PARTITION BY theyear ORDER BY revenue DESC) AS INTEGER) AS rank
      FROM r)
SELECT theyear, itemid, CAST(revenue AS DOUBLE) AS revenue, rank FROM k WHERE rank <= 3
"""


def calendar_from_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes for every distinct valid order date string."""
    orders = read_table(spark, data_dir, "stock_orders")
    return calendar_dimension(orders, "dateid")


CALENDAR_FROM_DATES_SQL = r"""
WITH d AS (
  SELECT DISTINCT dateid, TRY_CAST(dateid AS DATE) AS dt FROM stock_orders
  WHERE regexp_full_match(dateid, '[0-9]{4}-[1-9][0-9]?-[1-9][0-9]?')
)
SELECT dateid, strftime(dt, '%Y%m') AS years, CAST(year(dt) AS VARCHAR) AS theyear,
       CAST(month(dt) AS VARCHAR) AS month, CAST(day(dt) AS VARCHAR) AS day,
       CAST(isodow(dt) AS VARCHAR) AS weekday, CAST(weekofyear(dt) AS VARCHAR) AS week,
       CAST(quarter(dt) AS VARCHAR) AS quarter,
       CASE WHEN day(dt) <= 10 THEN '1' WHEN day(dt) <= 20 THEN '2' ELSE '3' END AS period,
       CASE WHEN day(dt) <= 15 THEN '1' ELSE '2' END AS halfmonth
FROM d WHERE dt IS NOT NULL AND strftime(dt, '%Y-%-m-%-d') = dateid
"""


def order_date_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales line with its order's date and year; unmatched lines kept."""
    return sales.order_date_lookup(*_inputs(spark, data_dir))


ORDER_DATE_LOOKUP_SQL = """
SELECT l.ordernumber, l.rownum, l.itemid, l.number, l.price, l.amount, o.dateid, c.theyear
FROM stock_lines l
LEFT JOIN stock_orders o ON l.ordernumber = o.ordernumber
LEFT JOIN calendar_days c ON o.dateid = c.dateid
"""


def stock_lines_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated order lines, written as a table; bad lines quarantined.

    The quarantine (original columns plus a reason) is written beside the
    typed table under the same job folder.
    """
    lines = read_table(spark, data_dir, "stock_lines")
    typed, bad = records.type_stock_lines(lines)
    base = work_dir(spark, "stock_lines_typed")
    write_and_read(bad, f"{base}/quarantine")
    return write_and_read(typed, f"{base}/typed")


_TRIMMED = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

STOCK_LINES_TYPED_SQL = f"""
WITH t AS (
  SELECT ordernumber, itemid, amount,
         {_TRIMMED.format(c='rownum')} AS r, {_TRIMMED.format(c='number')} AS n,
         {_TRIMMED.format(c='price')} AS p
  FROM stock_lines
)
SELECT ordernumber, TRY_CAST(r AS INTEGER) AS rownum_int, itemid,
       TRY_CAST(n AS INTEGER) AS quantity, TRY_CAST(p AS DOUBLE) AS price_value, amount
FROM t
WHERE regexp_full_match(r, '[+-]?[0-9]+') AND TRY_CAST(r AS INTEGER) IS NOT NULL
  AND regexp_full_match(n, '[+-]?[0-9]+') AND TRY_CAST(n AS INTEGER) IS NOT NULL
  AND regexp_full_match(p, '[+-]?[0-9]+(\\.[0-9]+)?') AND amount IS NOT NULL
"""


def order_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order header with its dense zero-based position in a total order."""
    orders = read_table(spark, data_dir, "stock_orders")
    order = [F.col("ordernumber").asc_nulls_first(), F.col("dateid").asc_nulls_first(),
             F.col("locationid").asc_nulls_first()]
    return dense_index(orders, order, "idx").select("ordernumber", "locationid", "dateid", "idx")


ORDER_INDEX_SQL = """
SELECT ordernumber, locationid, dateid,
       CAST(ROW_NUMBER() OVER (ORDER BY ordernumber NULLS FIRST, dateid NULLS FIRST,
                               locationid NULLS FIRST) - 1 AS BIGINT) AS idx
FROM stock_orders
"""


def largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty order numbers with the largest line totals."""
    return sales.largest_orders(read_table(spark, data_dir, "stock_lines"), 20)


LARGEST_ORDERS_SQL = """
WITH t AS (SELECT ordernumber, SUM(CAST(amount AS DECIMAL(30,2))) AS total FROM stock_lines
           WHERE ordernumber IS NOT NULL GROUP BY ordernumber HAVING SUM(amount) IS NOT NULL)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total DESC, ordernumber) AS INTEGER) AS position,
       ordernumber, CAST(total AS DOUBLE) AS total_amount
FROM t ORDER BY total DESC, ordernumber LIMIT 20
"""


def location_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per store with its running total over calendar dates."""
    return sales.location_running_revenue(*_inputs(spark, data_dir))


LOCATION_RUNNING_REVENUE_SQL = f"""
WITH j AS ({_JOINED}),
d AS (SELECT locationid, dateid, theyear, month, day, SUM(amount) AS day_amount
      FROM j GROUP BY locationid, dateid, theyear, month, day)
SELECT locationid, dateid, CAST(day_amount AS DOUBLE) AS day_amount,
       CAST(SUM(day_amount) OVER (PARTITION BY locationid
            ORDER BY CAST(theyear AS INT), CAST(month AS INT), CAST(day AS INT), dateid
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_amount
FROM d
"""


def approx_yearly_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct orders with sales per year (HyperLogLog++)."""
    return sales.approx_yearly_distinct_orders(*_inputs(spark, data_dir))


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of order totals per year."""
    return sales.approx_order_total_quantiles(*_inputs(spark, data_dir))


def order_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order numbers with more than one header row."""
    return sales.order_header_conflicts(read_table(spark, data_dir, "stock_orders"))


ORDER_HEADER_CONFLICTS_SQL = """
SELECT ordernumber, CAST(COUNT(*) AS BIGINT) AS num_headers,
       CAST(COUNT(DISTINCT dateid) AS BIGINT) AS num_dates,
       CAST(COUNT(DISTINCT locationid) AS BIGINT) AS num_locations
FROM stock_orders WHERE ordernumber IS NOT NULL
GROUP BY ordernumber HAVING COUNT(*) > 1
"""

# Catalog names the sales program gives its three inputs.
CATALOG_NAMES = {
    "calendar_days": "tb_date",
    "stock_orders": "tb_stock",
    "stock_lines": "tb_stock_detail",
}


def sales_tables_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the three sales inputs as catalog tables; row counts read back by name."""
    counts = None
    base = work_dir(spark, "sales_tables_to_catalog")
    database = spark.catalog.currentDatabase()
    for source, name in CATALOG_NAMES.items():
        # Qualified names: a temporary view of the same name must not shadow the table.
        qualified = f"spark_catalog.{database}.{name}"
        # Each table's files go to a fresh folder under the shared root.
        read_table(spark, data_dir, source).write.mode("overwrite").option(
            "path", f"{base}/{name}"
        ).saveAsTable(qualified)
        c = spark.read.table(qualified).agg(F.count(F.lit(1)).alias("num_rows")).select(
            F.lit(name).alias("table_name"), "num_rows"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


SALES_TABLES_TO_CATALOG_SQL = """
SELECT 'tb_date' AS table_name, CAST(COUNT(*) AS BIGINT) AS num_rows FROM calendar_days
UNION ALL SELECT 'tb_stock', CAST(COUNT(*) AS BIGINT) FROM stock_orders
UNION ALL SELECT 'tb_stock_detail', CAST(COUNT(*) AS BIGINT) FROM stock_lines
"""


# Field layouts of the sales program's three comma-separated files.
CALENDAR_FIELDS = [(c, "string") for c in
                   ["dateid", "years", "theyear", "month", "day", "weekday", "week", "quarter", "period", "halfmonth"]]
ORDER_FIELDS = [("ordernumber", "string"), ("locationid", "string"), ("dateid", "string")]
LINE_FIELDS = [("ordernumber", "string"), ("rownum", "string"), ("itemid", "string"),
               ("number", "string"), ("price", "string"), ("amount", "double")]


def sales_summary_from_text(
    spark: SparkSession, calendar_dir: str, orders_dir: str, lines_dir: str, quarantine_dir: str
) -> DataFrame:
    """The whole sales program from three headerless comma-separated text folders.

    Lines are split JVM-style and typed by position (every field a string
    except the line amount); lines that do not parse go to
    ``quarantine_dir/<name>``.  The typed records are registered as the
    views tb_date, tb_stock and tb_stock_detail, and the yearly summary is
    computed from those views.
    """
    from tessera.operators.records import parse_delimited

    parsed = {}
    for name, path, fields in (
        (CATALOG_NAMES["calendar_days"], calendar_dir, CALENDAR_FIELDS),
        (CATALOG_NAMES["stock_orders"], orders_dir, ORDER_FIELDS),
        (CATALOG_NAMES["stock_lines"], lines_dir, LINE_FIELDS),
    ):
        valid, bad = parse_delimited(spark.read.text(path), "value", fields, ",")
        bad.write.mode("overwrite").parquet(f"{quarantine_dir}/{name}")
        valid.createOrReplaceTempView(name)
        parsed[name] = valid
    return sales.yearly_sales_summary(
        spark.table(CATALOG_NAMES["stock_lines"]),
        spark.table(CATALOG_NAMES["stock_orders"]),
        spark.table(CATALOG_NAMES["calendar_days"]),
    )


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and amount per calendar weekday."""
    return sales.weekday_sales(*_inputs(spark, data_dir))


WEEKDAY_SALES_SQL = f"""
WITH j AS (SELECT s.*, c2.weekday FROM ({_JOINED}) s
           JOIN (SELECT DISTINCT dateid, weekday FROM calendar_days) c2 ON s.dateid = c2.dateid)
SELECT weekday, CAST(COUNT(DISTINCT ordernumber) AS BIGINT) AS num_orders,
       CAST(SUM(amount) AS DOUBLE) AS total_amount
FROM j GROUP BY weekday
"""


def item_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which items are bought together, over all orders."""
    return association_rules(read_table(spark, data_dir, "stock_lines"), "ordernumber", "itemid")


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the yearly reports make of every sales line: used once, several times, or not at all."""
    tables = [read_table(spark, data_dir, name) for name in ("stock_lines", "stock_orders", "calendar_days")]
    lines = write_and_read(sales.line_outcomes(*tables), work_dir(spark, "sales_reconciliation") + "/lines")
    return sales.reconciliation(lines)


SALES_RECONCILIATION_SQL = """
WITH u AS (SELECT o.ordernumber, COUNT(c.dateid) AS uses
           FROM stock_orders o LEFT JOIN calendar_days c ON o.dateid = c.dateid GROUP BY o.ordernumber),
l AS (SELECT l.ordernumber, CAST(l.amount AS DECIMAL(30, 2)) AS amount, COALESCE(u.uses, 0) AS uses,
             CASE WHEN u.uses IS NULL THEN 'no_header' WHEN u.uses = 0 THEN 'no_date'
                  WHEN u.uses = 1 THEN 'once' ELSE 'multiplied' END AS outcome
      FROM stock_lines l LEFT JOIN u ON l.ordernumber = u.ordernumber)
SELECT n.outcome, CAST(COUNT(l.outcome) AS BIGINT) AS num_lines, CAST(COUNT(DISTINCT l.ordernumber) AS BIGINT) AS num_orders,
       CAST(COALESCE(SUM(l.amount), 0) AS DOUBLE) AS line_amount,
       CAST(COALESCE(SUM(l.amount * l.uses), 0) AS DOUBLE) AS reported_amount
FROM (VALUES ('once'), ('multiplied'), ('no_date'), ('no_header')) n(outcome) LEFT JOIN l ON n.outcome = l.outcome
GROUP BY n.outcome
"""
