"""Employee-table jobs over ``staff`` and ``roster_lines``: typing, records, UDFs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import records, udx
from tessera.operators.layout import partition_by_modulo, partition_profile
from tessera.operators.ranking import top_k_ranked
from tessera.session import work_dir
from tessera.sources.files import scan_tab_separated, write_and_read
from tessera.sources.tables import SCHEMAS, read_table

STAFF_FIELDS = ["name", "gender", "age", "salary", "dept"]


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff")


def pack_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows as (staff_id, record struct of the other columns)."""
    return records.pack_records(_staff(spark, data_dir), "staff_id")


PACK_RECORDS_SQL = """
SELECT staff_id, {'name': name, 'gender': gender, 'age': age, 'salary': salary, 'dept': dept} AS record
FROM staff
"""


def json_codec_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows encoded as JSON text and decoded back with declared types."""
    return records.json_codec(_staff(spark, data_dir), "staff_id", STAFF_FIELDS)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema of the staff table with per-column null and distinct counts."""
    from tessera.sources.tables import table_path

    return records.table_profile(spark.read.parquet(table_path(data_dir, "staff")))


TABLE_PROFILE_SQL = """
SELECT * FROM (VALUES
  (0, 'staff_id', 'bigint', true, (SELECT COUNT(*) - COUNT(staff_id) FROM staff), (SELECT COUNT(DISTINCT staff_id) FROM staff)),
  (1, 'name', 'string', true, (SELECT COUNT(*) - COUNT(name) FROM staff), (SELECT COUNT(DISTINCT name) FROM staff)),
  (2, 'gender', 'string', true, (SELECT COUNT(*) - COUNT(gender) FROM staff), (SELECT COUNT(DISTINCT gender) FROM staff)),
  (3, 'age', 'int', true, (SELECT COUNT(*) - COUNT(age) FROM staff), (SELECT COUNT(DISTINCT age) FROM staff)),
  (4, 'salary', 'bigint', true, (SELECT COUNT(*) - COUNT(salary) FROM staff), (SELECT COUNT(DISTINCT salary) FROM staff)),
  (5, 'dept', 'string', true, (SELECT COUNT(*) - COUNT(dept) FROM staff), (SELECT COUNT(DISTINCT dept) FROM staff))
) AS t(position, column_name, data_type, nullable, num_nulls, num_distinct)
"""


def roster_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster lines parsed to (line_id, name, age); malformed lines quarantined."""
    valid, bad = records.parse_roster(read_table(spark, data_dir, "roster_lines"), strict=False)
    base = work_dir(spark, "roster_parse")
    write_and_read(bad, f"{base}/quarantine")
    return write_and_read(valid, f"{base}/valid")


ROSTER_PARSE_SQL = r"""
WITH s AS (
  SELECT line_id, value,
         string_split(regexp_replace(value, ',+$', ''), ',') AS parts
  FROM roster_lines WHERE value IS NOT NULL AND value <> ''
), t AS (
  SELECT line_id, parts[1] AS name,
         regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a,
         CASE WHEN regexp_replace(value, ',+$', '') = '' THEN 0 ELSE len(parts) END AS n
  FROM s
)
SELECT line_id, name, TRY_CAST(a AS INTEGER) AS age FROM t
WHERE n >= 2 AND regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS INTEGER) IS NOT NULL
"""


def conform_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff bound by name to (staff_id, name, salary decimal(38,0))."""
    return records.conform(_staff(spark, data_dir), "staff_id bigint, name string, salary decimal(38,0)")


CONFORM_STAFF_SQL = "SELECT staff_id, name, CAST(salary AS DECIMAL(38,0)) AS salary FROM staff"


def prefix_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name prefixed with 'A:' through a SQL-registered function."""
    fn = udx.register_prefix_function(spark, "prefix_a", "A:")
    _staff(spark, data_dir).createOrReplaceTempView("staff_names")
    return spark.sql(f"SELECT staff_id, {fn}(name) AS prefixed FROM staff_names")


PREFIX_NAMES_SQL = "SELECT staff_id, 'A:' || COALESCE(name, 'null') AS prefixed FROM staff"


def mean_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary over all staff through the mergeable mean aggregator."""
    return udx.mean_by(_staff(spark, data_dir), "salary", [], "avg_salary")


MEAN_SALARY_SQL = "SELECT CAST(AVG(salary) AS DOUBLE) AS avg_salary FROM staff"


def mean_salary_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary per exact name through the SQL-registered mergeable mean."""
    return udx.mean_by(_staff(spark, data_dir), "salary", ["name"], "avg_salary")


MEAN_SALARY_BY_NAME_SQL = "SELECT name, CAST(AVG(salary) AS DOUBLE) AS avg_salary FROM staff GROUP BY name"


def dept_salary_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-paid staff of each department, ranked with gaps."""
    staff = _staff(spark, data_dir).select("dept", "staff_id", "name", "salary")
    return top_k_ranked(staff, ["dept"], "salary", 3).select("dept", "staff_id", "name", "salary", "rank")


DEPT_SALARY_RANK_SQL = """
SELECT dept, staff_id, name, salary, rank FROM (
  SELECT dept, staff_id, name, salary,
         CAST(RANK() OVER (PARTITION BY dept ORDER BY salary DESC) AS INTEGER) AS rank
  FROM staff WHERE salary IS NOT NULL) t
WHERE rank <= 3
"""


def modulo_partitioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff placed in partition pmod(staff_id, 4), profiled per partition."""
    placed = partition_by_modulo(_staff(spark, data_dir), "staff_id", 4)
    return partition_profile(placed, 4, "staff_id")


MODULO_PARTITIONING_SQL = """
WITH p AS (SELECT * FROM range(4) r(p))
SELECT CAST(p.p AS INTEGER) AS partition, CAST(COUNT(s.staff_id) AS BIGINT) AS num_rows,
       MIN(s.staff_id) AS min_id, MAX(s.staff_id) AS max_id
FROM p LEFT JOIN staff s ON ((s.staff_id % 4) + 4) % 4 = p.p
GROUP BY p.p
"""


#: The name under which all sessions of an application find the staff table.
SHARED_STAFF = "employee"


def share_staff(spark: SparkSession, path: str, name: str = SHARED_STAFF) -> None:
    """Load a tab-separated staff export and share it by ``name`` with every session of the application.

    A later export under the same name takes its place.
    """
    scan_tab_separated(spark, path, SCHEMAS["staff"]).createOrReplaceGlobalTempView(name)


def shared_payroll(session: SparkSession, name: str = SHARED_STAFF) -> DataFrame:
    """Staff, total and mean salary of each department, from the shared table; any session may ask."""
    total = F.sum(F.col("salary").cast("decimal(38,0)"))
    return session.table(f"global_temp.{name}").groupBy("dept").agg(
        F.count(F.lit(1)).alias("num_staff"),
        total.alias("total_salary"),
        # From the exact total, as a mean of very many large salaries would round on the way.
        (total.cast("double") / F.nullif(F.count("salary"), F.lit(0))).alias("mean_salary"),
    )


def shared_payroll_report(spark: SparkSession, path: str) -> DataFrame:
    """Share the staff export at ``path`` from this session, and report payroll from another one."""
    share_staff(spark, path)
    return shared_payroll(spark.newSession())
