"""Business reports over transactions, customers and deliveries.

Aggregations sum money as DECIMAL so that results do not depend on partitioning, and
pre-aggregate wide tables on their join key before joining, so that a customer who owns
a large share of all transactions becomes one row before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshift.functions.numbers import as_money
from lakeshift.functions.timestamps import strict_iso_timestamp


def enrich_transactions(transactions: DataFrame, customers: DataFrame,
                        on: str = "customer_id") -> DataFrame:
    """Transactions with their customer's columns: an inner equi-join keeping one copy
    of the key. NULL and unknown keys drop out; a customer listed twice doubles its
    transactions. Catalyst picks a broadcast join when the customer side is below the
    broadcast threshold, a shuffled join otherwise, and splits skewed keys at runtime."""
    return transactions.join(customers, on, "inner")


def segment_revenue_exact(transactions: DataFrame, customers: DataFrame,
                          on: str = "customer_id") -> DataFrame:
    """``revenue_by_segment`` with the total kept as DECIMAL, for summing partial results."""
    per_customer = (transactions.where(F.col(on).isNotNull())
                    .groupBy(on).agg(F.sum(as_money("amount")).alias("_amount")))
    return (per_customer.join(customers.select(on, "segment"), on, "inner")
            .groupBy("segment").agg(F.sum("_amount").alias("total_revenue")))


def revenue_by_segment(transactions: DataFrame, customers: DataFrame,
                       on: str = "customer_id") -> DataFrame:
    """Total transaction amount per customer segment.

    Inner join on the customer key compared exactly (NULL and unknown keys drop out; a
    customer listed k times counts k times, once per listed segment). Amounts are
    first summed per customer with a map-side partial aggregate, so the join and the
    segment aggregation see one row per customer however skewed the transactions are.
    """
    exact = segment_revenue_exact(transactions, customers, on)
    return exact.select("segment", F.col("total_revenue").cast("double").alias("total_revenue"))


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per group, with NULL as its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))


def valid_event_time(transactions: DataFrame, name: str = "event_time") -> DataFrame:
    """Adds the strictly parsed ``timestamp`` text as a TIMESTAMP_NTZ column."""
    return transactions.withColumn(name, strict_iso_timestamp("timestamp"))


def daily_region_revenue(transactions: DataFrame) -> DataFrame:
    """Transactions and revenue per calendar day and region.

    Only rows whose time text is well formed take part; region keeps its stored value
    and NULL is a group of its own.
    """
    return (valid_event_time(transactions).where(F.col("event_time").isNotNull())
            .groupBy(F.to_date("event_time").alias("day"), "region")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(as_money("amount")).cast("double").alias("total_amount")))


def customer_spend_summary(transactions: DataFrame) -> DataFrame:
    """Per customer: rows, exact total amount, and first and last well-formed time."""
    t = valid_event_time(transactions)
    return (t.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(as_money("amount")).cast("double").alias("total_amount"),
                 F.min("event_time").alias("first_time"),
                 F.max("event_time").alias("last_time")))


def top_customers_by_revenue(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest total amount, ranked from 1.

    Ties rank by customer id. The top-k runs as a per-partition bounded sort followed
    by a merge of at most ``k`` rows per partition, never a global sort.
    """
    totals = (transactions.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.sum(as_money("amount")).alias("_total"),
                   F.count(F.lit(1)).alias("n_rows"))
              .where(F.col("_total").isNotNull()))
    top = totals.orderBy(F.col("_total").desc(), F.col("customer_id").asc()).limit(k)
    order = Window.orderBy(F.col("_total").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "customer_id",
                      F.col("_total").cast("double").alias("total_amount"), "n_rows")


def positive_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries with a quantity above zero (zero, negative and NULL are dropped)."""
    return deliveries.where(F.col("quantity_to_delivery") > 0)


def delivery_daily_totals(deliveries: DataFrame) -> DataFrame:
    """Delivered quantity and row count per day and distribution centre."""
    return (positive_deliveries(deliveries)
            .groupBy(F.to_date("delivery_time").alias("delivery_date"), "distribution_center_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum("quantity_to_delivery").alias("total_quantity")))


def running_deliveries(deliveries: DataFrame) -> DataFrame:
    """Cumulative delivered quantity per centre and product, ordered by delivery time.

    Rows with equal times share one total (a RANGE frame); NULL times come first and
    equal each other. A pair's rows are cut into days: sums run inside a day, and only one
    row per day is windowed over a whole pair. Keys are compared by a stand-in and a NULL
    flag, whose plain equality lets the join reuse the partitioning of the window.
    """
    kept = positive_deliveries(deliveries).withColumn("delivery_date", F.to_date("delivery_time"))
    stand_ins = {"distribution_center_id": F.lit(0), "product_id": F.lit(0), "delivery_date": F.lit("1970-01-01").cast("date")}
    keyed = kept.select("*", *[F.coalesce(c, v).alias(f"_{c}") for c, v in stand_ins.items()],
                        *[F.isnull(c).alias(f"_no_{c}") for c in stand_ins])
    pair = ["_distribution_center_id", "_no_distribution_center_id", "_product_id", "_no_product_id"]
    day = [*pair, "_delivery_date", "_no_delivery_date"]
    until_now = (Window.partitionBy(*day).orderBy(F.col("delivery_time").asc_nulls_first())
                 .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = (Window.partitionBy(*pair).orderBy(F.desc("_no_delivery_date"), "_delivery_date")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = (keyed.groupBy(*day).agg(F.sum("quantity_to_delivery").alias("_day"))
              .select(*day, F.coalesce(F.sum("_day").over(earlier), F.lit(0)).alias("_before")))
    return (keyed.withColumn("_today", F.sum("quantity_to_delivery").over(until_now)).join(before, day)
            .select("delivery_date", "distribution_center_id", "product_id", "quantity_to_delivery",
                    (F.col("_today") + F.col("_before")).cast("bigint").alias("running_quantity")))
