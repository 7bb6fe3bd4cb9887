"""Approximate summaries of the transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshift.operators import approx
from lakeshift.sources.lake import load


def approx_distinct_customers_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per region."""
    return approx.approx_distinct_by(load(spark, root, "txns"), "region", "customer_id",
                                     "est_customers")


def approx_amount_quantiles_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of the amount per region."""
    return approx.approx_quantiles_by(load(spark, root, "txns"), "region", "amount",
                                      {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_heavy_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers holding at least one percent of all transactions."""
    return approx.heavy_hitters(load(spark, root, "txns"), "customer_id", 0.01)
