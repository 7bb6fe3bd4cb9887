"""Ad hoc exploration helpers: projections and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, columns: list[str | Column] | None = None,
            renames: dict[str, str] | None = None) -> DataFrame:
    """Select ``columns`` (names, ``*``, SQL expressions such as
    ``CAST(delivery_time AS DATE) AS delivery_date``, or Columns), then rename."""
    out = df
    if columns:
        out = out.select(*[F.expr(c) if isinstance(c, str) else c for c in columns])
    for old, new in (renames or {}).items():
        out = out.withColumnRenamed(old, new)
    return out


def preview(df: DataFrame, n: int = 20, order_by: list[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the same rows on every run.

    An ordered preview runs as a per-partition top-n followed by a merge of at most
    ``n`` rows per partition, never a full sort.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)
