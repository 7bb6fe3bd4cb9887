"""Streaming jobs: several micro-batches, restarts, late and repeated input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from lakeshift.streaming import common, jobs
from tests.helpers import bag, rows_of

STATIC = ["shoppers", "policy_docs", "memberships"]


@pytest.fixture()
def lake(spark, data_dir, scratch):
    """A lake whose streamed tables are folders of several files, the first half present."""
    src = f"{data_dir}/odd"
    root = f"{scratch}/lake"
    for name in STATIC:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    parts = {}
    for name in ("txns", "shopper_batches", "deliveries", "lake_files"):
        df = spark.read.parquet(f"{src}/{name}.parquet")
        parts[name] = df.randomSplit([1.0] * 4, seed=7)
    return root, scratch, parts


def _arrive(lake, name, indexes):
    root, scratch, parts = lake
    for i in indexes:
        parts[name][i].coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def test_late_deliveries_update_earlier_totals(spark, scratch):
    root = f"{scratch}/lake"
    schema = ("delivery_time timestamp_ntz, distribution_center_id bigint, product_id bigint, "
              "quantity_to_delivery bigint")
    on_time = spark.createDataFrame([("2026-01-02 00:00:00", 1, 1, 5), ("2026-01-03 00:00:00", 1, 1, 7)],
                                    "t string, c bigint, p bigint, q bigint").selectExpr(
        "CAST(t AS TIMESTAMP_NTZ) AS delivery_time", "c AS distribution_center_id",
        "p AS product_id", "q AS quantity_to_delivery")
    on_time.coalesce(1).write.parquet(f"{root}/deliveries.parquet")
    first = rows_of(jobs.streaming_running_deliveries(spark, root))
    assert sorted(r[4] for r in first) == [5, 12]
    late = spark.createDataFrame([(None, 1, 1, 2)], schema)
    late.coalesce(1).write.mode("append").parquet(f"{root}/deliveries.parquet")
    second = rows_of(jobs.streaming_running_deliveries(spark, root))
    assert sorted(r[4] for r in second) == [2, 7, 14]


def test_governed_feed(spark, lake):
    root, _, _ = lake
    _arrive(lake, "txns", [0, 1, 2, 3])
    feed = jobs.streaming_governed_transactions(spark, root, "analyst_emea", max_files_per_trigger=2)
    again = jobs.streaming_governed_transactions(spark, root, "analyst_emea", max_files_per_trigger=2)
    txns = spark.read.parquet(f"{root}/txns.parquet")
    assert bag(rows_of(again)) == bag(rows_of(txns.where("region = 'EU'")))
    assert feed.count() == again.count()
    with pytest.raises(PermissionError):
        jobs.streaming_governed_transactions(spark, root, "nobody_at_all")


def test_revenue_stream_starts_without_a_known_customer(spark, scratch):
    root = f"{scratch}/lake"
    spark.createDataFrame([("c1", "gold")], "customer_id string, segment string").write.parquet(f"{root}/shoppers.parquet")
    sale = lambda customer, amount: (spark.createDataFrame([(customer, amount)], "customer_id string, amount double")
                                     .write.mode("append").parquet(f"{root}/txns.parquet"))
    sale("unknown", 5.0)
    assert rows_of(jobs.streaming_revenue_by_segment(spark, root)) == []
    sale("c1", 2.5)
    assert rows_of(jobs.streaming_revenue_by_segment(spark, root)) == [("gold", 2.5)]


def test_a_batch_stopped_while_writing_leaves_others_whole(spark, scratch):
    path, schema = f"{scratch}/store", spark.range(1).schema
    common.store_batch(spark.range(3), path, 0)
    stopped = spark.range(4).select(F.when(F.col("id") == 3, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        common.store_batch(stopped, path, 1)
    assert common.read_stored(spark, path, schema).count() == 3
    for _ in range(2):  # the replay, and a replay of the replay
        common.store_batch(spark.range(4), path, 1)
        assert common.read_stored(spark, path, schema).count() == 7
