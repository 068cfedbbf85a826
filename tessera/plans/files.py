"""File-format jobs over ``staff``: save modes, sequence files and record files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_dir
from tessera.sources.files import scan_format, sink_format
from tessera.sources.hadoop import scan_sequence, sink_sequence
from tessera.sources.tables import SCHEMAS, read_table

ROUNDTRIP_FORMATS = ["parquet", "orc", "json"]


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality of two DataFrames with the same columns."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def save_mode_roundtrip(staff: DataFrame, fmt: str, path: str) -> tuple[int, int, int, bool]:
    """Write with error-if-exists, append, ignore and overwrite; count after each.

    Returns (rows after append, after ignore, after overwrite, content equal
    after overwrite).  Writing again with error-if-exists must fail.
    """
    spark = staff.sparkSession

    def count() -> int:
        return scan_format(spark, path, fmt).count()

    sink_format(staff, path, fmt, "errorifexists")
    sink_format(staff, path, fmt, "append")
    after_append = count()
    sink_format(staff, path, fmt, "ignore")
    after_ignore = count()
    sink_format(staff, path, fmt, "overwrite")
    after_overwrite = count()
    try:
        sink_format(staff, path, fmt, "error")
    except AnalysisException:
        pass
    else:
        raise AssertionError(f"error-if-exists wrote over an existing {fmt} folder")
    back = scan_format(spark, path, fmt)
    # JSON carries no types: compare by name after casting to the source types.
    back = back.select(*[F.col(f.name).cast(f.dataType) for f in staff.schema.fields])
    return after_append, after_ignore, after_overwrite, same_rows(back, staff)


def format_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff written under every save mode in parquet, orc and json, checked on read-back."""
    staff = read_table(spark, data_dir, "staff")
    base = work_dir(spark, "format_roundtrip")
    rows = []
    for fmt in ROUNDTRIP_FORMATS:
        rows.append((fmt, *save_mode_roundtrip(staff, fmt, f"{base}/{fmt}")))
    return spark.createDataFrame(
        rows,
        "format string, rows_after_append bigint, rows_after_ignore bigint, "
        "rows_after_overwrite bigint, same_content boolean",
    )


FORMAT_ROUNDTRIP_SQL = """
SELECT f AS format, 2 * n AS rows_after_append, 2 * n AS rows_after_ignore, n AS rows_after_overwrite,
       true AS same_content
FROM (VALUES ('parquet'), ('orc'), ('json')) t(f), (SELECT CAST(COUNT(*) AS BIGINT) AS n FROM staff) c
"""


def sequence_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff (id, name) saved as a sequence file and loaded back typed."""
    staff = read_table(spark, data_dir, "staff").where(F.col("name").isNotNull())
    path = work_dir(spark, "sequence_file_roundtrip") + "/seq"
    sink_sequence(staff, path, "staff_id", "name")
    return scan_sequence(spark, path, "key bigint, value string")


SEQUENCE_FILE_ROUNDTRIP_SQL = "SELECT staff_id AS key, name AS value FROM staff WHERE name IS NOT NULL"


def record_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole staff records saved as typed record files, reloaded with the declared schema."""
    staff = read_table(spark, data_dir, "staff")
    path = work_dir(spark, "record_file_roundtrip") + "/records"
    staff.write.mode("error").parquet(path)
    return spark.read.schema(SCHEMAS["staff"]).parquet(path)


RECORD_FILE_ROUNDTRIP_SQL = "SELECT * FROM staff"


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines files with the schema inferred from the data."""
    return spark.read.json(path)


def read_csv_default(spark: SparkSession, path: str) -> DataFrame:
    """Headerless comma-separated files with default options: positional string columns."""
    return spark.read.csv(path)
