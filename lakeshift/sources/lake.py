"""Access to the tables of a lake root, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives below a lake root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The lake table ``name`` below ``root`` as a lazily scanned DataFrame.

    Nothing is read here: filters and projections applied later are pushed into the
    Parquet scan by Catalyst.
    """
    return spark.read.parquet(table_path(root, name))
