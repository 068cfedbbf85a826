"""Calendar attributes derived from date strings.

Replaces a ready-made calendar file: every field of the calendar is computed
from the date itself with Spark's date functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Date strings as the calendar writes them: year-month-day, no leading zeros.
DATE_ID_PATTERN = r"^[0-9]{4}-[1-9][0-9]?-[1-9][0-9]?$"
DATE_ID_FORMAT = "yyyy-M-d"


def parse_date_id(col: Column | str) -> Column:
    """The date of a 'yyyy-M-d' string without leading zeros, else null."""
    c = F.col(col) if isinstance(col, str) else col
    d = F.try_to_date(c, DATE_ID_FORMAT)
    return F.when(
        c.rlike(DATE_ID_PATTERN) & (F.date_format(d, DATE_ID_FORMAT) == c), d
    )


def calendar_fields(date: Column) -> list[Column]:
    """The calendar's string fields for a date column, in calendar order."""
    day = F.dayofmonth(date)
    return [
        F.date_format(date, "yyyyMM").alias("years"),
        F.year(date).cast("string").alias("theyear"),
        F.month(date).cast("string").alias("month"),
        day.cast("string").alias("day"),
        (F.weekday(date) + 1).cast("string").alias("weekday"),
        F.weekofyear(date).cast("string").alias("week"),
        F.quarter(date).cast("string").alias("quarter"),
        F.when(day <= 10, "1").when(day <= 20, "2").otherwise("3").alias("period"),
        F.when(day <= 15, "1").otherwise("2").alias("halfmonth"),
    ]


def calendar_dimension(date_ids: DataFrame, col: str = "dateid") -> DataFrame:
    """One calendar row per distinct valid date string of ``col``."""
    dates = (
        date_ids.select(F.col(col).alias("dateid"))
        .where(F.col("dateid").isNotNull())
        .distinct()
        .select("dateid", parse_date_id("dateid").alias("_date"))
        .where(F.col("_date").isNotNull())
    )
    return dates.select("dateid", *calendar_fields(F.col("_date")))
