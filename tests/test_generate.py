"""Synthetic tables: shapes, ranges and independence from partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeshift.sources.generate import REGIONS, SEGMENTS, generate_customers, generate_transactions
from lakeshift.operators import reports
from tests.helpers import bag, rows_of

AS_OF = dt.datetime(2026, 5, 31, 14, 7)


def test_customers(spark):
    c = generate_customers(spark, 1000)
    rows = c.collect()
    assert rows[0].customer_id == "CUST_00000" and rows[7].email == "user_7@example.com"
    assert {r.segment for r in rows} == set(SEGMENTS)
    assert c.select("customer_id").distinct().count() == 1000


def test_transactions_ranges_and_unique_ids(spark):
    t = generate_transactions(spark, AS_OF, n=20_000, n_customers=500)
    stats = t.agg(F.min("amount"), F.max("amount"), F.countDistinct("transaction_id"),
                  F.min("timestamp"), F.max("timestamp")).collect()[0]
    assert 10 <= stats[0] and stats[1] <= 1000 and stats[2] == 20_000
    assert stats[3] >= "2026-04-30" and stats[4] <= "2026-05-31T14:07:00"
    assert {r.region for r in t.select("region").distinct().collect()} == set(REGIONS)
    assert t.where(~F.col("transaction_id").rlike(r"^\d+_\d{4}$")).count() == 0


def test_same_rows_at_any_partitioning(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = rows_of(generate_transactions(spark, AS_OF, n=3000).repartition(3))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = rows_of(generate_transactions(spark, AS_OF, n=3000).repartition(11))
    assert bag(a) == bag(b)


def test_generated_tables_feed_the_report(spark):
    customers = generate_customers(spark, 200)
    txns = generate_transactions(spark, AS_OF, n=5000, n_customers=200)
    report = rows_of(reports.revenue_by_segment(txns, customers))
    assert {r[0] for r in report} == set(SEGMENTS)
    assert abs(sum(r[1] for r in report) - txns.agg(F.sum("amount")).collect()[0][0]) < 1e-3
