"""Estimates against exact answers computed by brute force on the same rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from lakeshift.operators import approx

TXN = "transaction_id string, customer_id string, amount double, region string, timestamp string"


def _txns(spark):
    rows = []
    for i in range(60_000):
        region = ["EU", "US", "apac", None][i % 4] if i % 97 else "SMALL"
        customer = "HOT" if i % 3 == 0 else (None if i % 101 == 0 else f"C{(i * 7919) % 20_000}")
        amount = None if i % 53 == 0 else round(((i * 37) % 100_000) / 100 - 50, 2)
        rows.append((str(i), customer, amount, region, None))
    return spark.createDataFrame(rows, TXN).repartition(6)


def test_distinct_estimates(spark):
    t = _txns(spark)
    est = dict(approx.approx_distinct_by(t, "region", "customer_id", "est").collect())
    exact = dict(t.groupBy("region").agg(F.countDistinct("customer_id")).collect())
    for region, true in exact.items():
        if true <= 100:
            assert est[region] == true
        else:
            assert abs(est[region] - true) <= 0.05 * true


def test_quantile_ranks(spark):
    t = _txns(spark)
    got = {r.region: r for r in approx.approx_quantiles_by(
        t, "region", "amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}).collect()}
    for region, values in t.where("amount IS NOT NULL").groupBy("region") \
            .agg(F.sort_array(F.collect_list("amount")).alias("v")).collect():
        n = len(values)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            value = getattr(got[region], name)
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_hitters(spark):
    t = _txns(spark)
    heavy = dict(approx.heavy_hitters(t, "customer_id", 0.01).collect())
    n = t.where("customer_id IS NOT NULL").count()
    exact = dict(t.where("customer_id IS NOT NULL").groupBy("customer_id").count().collect())
    assert set(heavy) == {c for c, k in exact.items() if k >= 0.01 * n}
    assert all(abs(heavy[c] - exact[c]) <= 0.001 * n for c in heavy)
