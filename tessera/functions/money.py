"""Cent-exact money sums.

Amounts arrive as doubles holding whole cents.  Summing doubles makes the
low digits depend on the order rows arrive in, so sums run over decimals and
are turned back into doubles only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type amounts are summed in: whole cents, room for very large values.
CENTS = "decimal(30,2)"


def cents(col: Column | str) -> Column:
    """The amount as an exact decimal of cents."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(CENTS)


def sum_cents(col: Column | str) -> Column:
    """Exact sum of an amount column, nulls skipped; null when all are null."""
    return F.sum(cents(col))


def as_money(col: Column | str) -> Column:
    """Exact decimal back to double for reporting."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")
