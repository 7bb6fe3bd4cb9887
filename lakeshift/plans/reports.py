"""Reporting jobs: revenue, spend, daily totals and running deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import reports
from lakeshift.operators.explore import preview
from lakeshift.session import job_dir
from lakeshift.sources.catalog import publish_table, query_views
from lakeshift.sources.lake import load
from lakeshift.sources.parquet import read_parquet, write_parquet

REPORT_TABLE = "lake_reports.revenue_report"


def revenue_report_job(spark: SparkSession, root: str, table: str = REPORT_TABLE,
                       location: str | None = None) -> DataFrame:
    """Total revenue per customer segment, published as a table replacing the old one.

    Reads the transaction and customer datasets under ``root``, joins them on the
    customer id exactly as stored and sums amounts exactly. Returns the table read back.
    """
    txns = read_parquet(spark, f"{root.rstrip('/')}/txns.parquet")
    shoppers = read_parquet(spark, f"{root.rstrip('/')}/shoppers.parquet")
    report = reports.revenue_by_segment(txns, shoppers)
    return publish_table(report, table, location or job_dir(spark, "revenue_report", root))


REVENUE_BY_SEGMENT_SQL = """
SELECT s.segment, CAST(sum(CAST(t.amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM txns t JOIN shoppers s ON t.customer_id = s.customer_id
GROUP BY s.segment
"""


def daily_region_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and exact revenue per calendar day and region (well-formed times)."""
    return reports.daily_region_revenue(load(spark, root, "txns"))


# Shape of a well-formed event time, as a DuckDB regular expression.
_ISO = r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?'"

DAILY_REGION_REVENUE_SQL = f"""
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp, {_ISO})
                 THEN TRY_CAST(timestamp AS TIMESTAMP) END AS event_time
  FROM txns)
SELECT CAST(event_time AS DATE) AS day, region, count(*) AS n_rows,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM t WHERE event_time IS NOT NULL
GROUP BY 1, 2
"""


def customer_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: transactions, exact total, first and last well-formed time."""
    return reports.customer_spend_summary(load(spark, root, "txns"))


CUSTOMER_SPEND_SUMMARY_SQL = f"""
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp, {_ISO})
                 THEN TRY_CAST(timestamp AS TIMESTAMP) END AS event_time
  FROM txns WHERE customer_id IS NOT NULL)
SELECT customer_id, count(*) AS n_rows,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM t GROUP BY customer_id
"""


def top_customers_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest exact total amount."""
    return reports.top_customers_by_revenue(load(spark, root, "txns"), k)


TOP_CUSTOMERS_BY_REVENUE_SQL = """
WITH c AS (
  SELECT customer_id, sum(CAST(amount AS DECIMAL(18,2))) AS total, count(*) AS n_rows
  FROM txns WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY total DESC, customer_id ASC) AS INTEGER) AS rank,
       customer_id, CAST(total AS DOUBLE) AS total_amount, n_rows
FROM c WHERE total IS NOT NULL
ORDER BY total DESC, customer_id ASC
LIMIT 10
"""


def delivery_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Delivered quantity per day and distribution centre (positive quantities)."""
    return reports.delivery_daily_totals(load(spark, root, "deliveries"))


DELIVERY_DAILY_TOTALS_SQL = """
SELECT CAST(delivery_time AS DATE) AS delivery_date, distribution_center_id,
       count(*) AS n_rows, CAST(sum(quantity_to_delivery) AS BIGINT) AS total_quantity
FROM deliveries WHERE quantity_to_delivery > 0
GROUP BY 1, 2
"""


def running_deliveries_report(spark: SparkSession, root: str,
                              location: str | None = None) -> DataFrame:
    """Running delivered quantity per centre and product, written as a Parquet report.

    The report replaces the previous one at ``location``; the result is read back.
    """
    out = location or job_dir(spark, "running_deliveries", root)
    write_parquet(reports.running_deliveries(load(spark, root, "deliveries")), out)
    return spark.read.parquet(out)


RUNNING_DELIVERIES_SQL = """
SELECT CAST(delivery_time AS DATE) AS delivery_date, distribution_center_id, product_id,
       quantity_to_delivery,
       CAST(sum(quantity_to_delivery) OVER (
           PARTITION BY distribution_center_id, product_id
           ORDER BY delivery_time ASC NULLS FIRST
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_quantity
FROM deliveries WHERE quantity_to_delivery > 0
"""


def region_counts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions per region as stored (NULL its own group)."""
    return reports.count_by(load(spark, root, "txns"), "region")


REGION_COUNTS_SQL = "SELECT region, count(*) AS n_rows FROM txns GROUP BY region"


def notebook_exploration(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Interactive exploration: the published revenue report read by name, explored
    with SQL over temporary views, and previewed.

    Publishes the report (as the batch job does), then asks which share of all revenue
    each segment holds and how many transactions and customers stand behind it, and
    returns the first ``n`` rows ordered by revenue.
    """
    report = revenue_report_job(spark, root)
    txns = load(spark, root, "txns")
    shoppers = load(spark, root, "shoppers")
    sql = """
        WITH volume AS (
          SELECT s.segment, count(*) AS n_transactions,
                 count(DISTINCT t.customer_id) AS n_customers
          FROM transactions t JOIN customers s ON t.customer_id = s.customer_id
          GROUP BY s.segment)
        SELECT r.segment, r.total_revenue,
               r.total_revenue / sum(r.total_revenue) OVER () AS revenue_share,
               v.n_transactions, v.n_customers
        FROM report r LEFT JOIN volume v ON r.segment <=> v.segment
    """
    explored = query_views(spark, sql, report=report, transactions=txns, customers=shoppers)
    return preview(explored, n, [F.col("total_revenue").desc_nulls_last(),
                                 F.col("segment").asc_nulls_first()])
