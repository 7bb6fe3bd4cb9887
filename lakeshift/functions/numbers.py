"""Exact arithmetic on money columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts carry two decimal places. Summing doubles changes the last digits with the
# partition count, so sums run over DECIMAL and are converted to DOUBLE once at the end.
MONEY = "decimal(18,2)"


def as_money(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(MONEY)


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a two-place amount column, as DOUBLE; NULL if all NULL."""
    return F.sum(as_money(c)).cast("double")
