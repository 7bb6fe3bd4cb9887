"""Repeatable synthetic customer and transaction tables.

Every random draw is derived from the row number and a seed through MD5, so the same
rows come out at any partition count (``rand(seed)`` would depend on partitioning).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Customer segments and transaction regions of the demo lake, in their original order.
SEGMENTS = ["VIP", "Standard", "New"]
REGIONS = ["US", "EU", "APAC"]

# Transaction ids are "<epoch seconds>_<suffix>" with a four-digit suffix from 1000 to 9999.
ID_SUFFIXES = 9000


def uniform(seed: int, field: str, i: Column) -> Column:
    """A draw in [0, 1) that depends only on (seed, field, row number)."""
    key = F.concat(F.lit(f"{seed}:{field}:"), i.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") / F.lit(2 ** 32)


def _choice(values: list[str], u: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        (F.floor(u * len(values)) + 1).cast("int"))


def generate_customers(spark: SparkSession, n: int = 10_000, seed: int = 42) -> DataFrame:
    """``n`` customers ``CUST_00000`` ... with a name, an address and a uniform segment."""
    i = F.col("id")
    return spark.range(n).select(
        F.format_string("CUST_%05d", i).alias("customer_id"),
        F.concat(F.lit("Customer_"), i.cast("string")).alias("name"),
        F.concat(F.lit("user_"), i.cast("string"), F.lit("@example.com")).alias("email"),
        _choice(SEGMENTS, uniform(seed, "segment", i)).alias("segment"),
    )


def generate_transactions(spark: SparkSession, as_of: dt.datetime, n: int = 500_000,
                          n_customers: int = 10_000, seed: int = 42) -> DataFrame:
    """``n`` transactions of uniform customers over the 31 days up to ``as_of``.

    Amounts are uniform in [10, 1000] at two places; regions are uniform; the time is
    ``as_of`` minus 0 to 30 whole days, written as ISO text without a zone (a zero
    fraction is omitted). Ids keep the ``<epoch>_<suffix>`` shape and are unique.
    """
    i = F.col("id")
    epoch = int(as_of.replace(tzinfo=dt.timezone.utc).timestamp())
    when = F.lit(as_of.replace(tzinfo=None)).cast("timestamp_ntz") - F.make_dt_interval(
        F.floor(uniform(seed, "days", i) * 31).cast("int"))
    text = F.date_format(when, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return spark.range(n).select(
        F.concat((F.lit(epoch) + F.floor(i / ID_SUFFIXES)).cast("string"), F.lit("_"),
                 (F.lit(1000) + i % ID_SUFFIXES).cast("string")).alias("transaction_id"),
        F.format_string("CUST_%05d", F.floor(uniform(seed, "customer", i) * n_customers)
                        .cast("bigint")).alias("customer_id"),
        F.round(F.lit(10.0) + uniform(seed, "amount", i) * 990, 2).alias("amount"),
        _choice(REGIONS, uniform(seed, "region", i)).alias("region"),
        F.regexp_replace(text, r"\.000000$", "").alias("timestamp"),
    )
