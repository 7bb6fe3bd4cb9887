"""Reports on small hand-made tables, including the odd rows real exports carry.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from lakeshift.operators import quality, reports
from tests.helpers import bag, rows_of

TXN = "transaction_id string, customer_id string, amount double, region string, timestamp string"
CUST = "customer_id string, name string, email string, segment string"
DELIV = ("delivery_time timestamp_ntz, distribution_center_id bigint, product_id bigint, "
         "quantity_to_delivery bigint")


def test_revenue_by_segment_edge_cases(spark):
    txns = spark.createDataFrame([
        ("1", "C1", 10.10, "EU", None),
        ("2", "C1", 0.20, "EU", None),
        ("3", "C2", 5.00, "US", None),       # C2 is listed twice: counts once per listing
        ("4", None, 99.0, "US", None),       # NULL key drops out
        ("5", "c1 ", 50.0, "US", None),      # differs from C1 in case and space
        ("6", "C3", None, "US", None),       # only NULL amounts: NULL total
        ("7", "C4", -3.25, "US", None),      # refunds count
    ], TXN)
    customers = spark.createDataFrame([
        ("C1", "a", "a@x", "VIP"), ("C2", "b", "b@x", "New"), ("C2", "b", "b@x", "vip"),
        ("C3", "c", "c@x", "Empty"), ("C4", "d", "d@x", "New"), ("C9", "z", "z@x", "Unused"),
    ], CUST)
    got = rows_of(reports.revenue_by_segment(txns, customers))
    assert bag(got) == bag([("VIP", 10.30), ("New", 1.75), ("vip", 5.0), ("Empty", None)])


def test_revenue_sum_is_exact(spark):
    txns = spark.createDataFrame([(str(i), "C1", 0.1, "EU", None) for i in range(1000)], TXN)
    customers = spark.createDataFrame([("C1", "a", "a@x", "VIP")], CUST)
    got = rows_of(reports.revenue_by_segment(txns.repartition(7), customers))
    assert got == [("VIP", 100.0)]


def _t(h):
    return None if h is None else dt.datetime(2026, 1, 1, h)


def test_running_deliveries_ties_and_nulls(spark):
    rows = [(_t(None), 1, 1, 2), (_t(1), 1, 1, 5), (_t(1), 1, 1, 7), (_t(2), 1, 1, 1),
            (_t(1), 1, 1, 0), (_t(1), 1, 1, -4), (_t(1), 1, 1, None),
            (_t(3), None, None, 4), (_t(4), None, None, 6), (_t(3), 2, 1, 9)]
    df = spark.createDataFrame(rows, DELIV)
    got = rows_of(reports.running_deliveries(df).select(
        "distribution_center_id", "product_id", "quantity_to_delivery", "running_quantity"))
    assert bag(got) == bag([(1, 1, 2, 2), (1, 1, 5, 14), (1, 1, 7, 14), (1, 1, 1, 15),
                            (None, None, 4, 4), (None, None, 6, 10), (2, 1, 9, 9)])


def test_running_deliveries_across_days_matches_single_window(spark):
    # Many days and one busy pair: the sliced computation must equal a plain window.
    rows = []
    for i in range(400):
        day = dt.datetime(2026, 1, 1) + dt.timedelta(hours=7 * (i % 97))
        rows.append((day, i % 3, 5 if i % 2 else i % 11, (i * 7) % 13 - 2))
    rows.append((None, 0, 5, 3))
    df = spark.createDataFrame(rows, DELIV).repartition(5)
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    w = (Window.partitionBy("distribution_center_id", "product_id")
         .orderBy(F.col("delivery_time").asc_nulls_first())
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    kept = df.where(F.col("quantity_to_delivery") > 0)
    expected = kept.select(F.to_date("delivery_time"), "distribution_center_id", "product_id",
                           "quantity_to_delivery", F.sum("quantity_to_delivery").over(w))
    assert bag(rows_of(reports.running_deliveries(df))) == bag(rows_of(expected))


def test_top_customers_ties_and_nulls(spark):
    txns = spark.createDataFrame([
        ("1", "B", 5.0, None, None), ("2", "A", 5.0, None, None), ("3", "C", 7.0, None, None),
        ("4", "D", None, None, None), ("5", None, 100.0, None, None), ("6", "A", None, None, None),
    ], TXN)
    got = rows_of(reports.top_customers_by_revenue(txns, 2))
    assert got == [(1, "C", 7.0, 1), (2, "A", 5.0, 2)]
    assert len(rows_of(reports.top_customers_by_revenue(txns, 10))) == 3


def test_validation_splits_every_row(spark):
    txns = spark.createDataFrame([
        ("1", "C1", 1.0, "EU", "2026-05-15T14:08:07.983360"),
        ("2", None, 1.0, "EU", "2026-05-15T14:08:07"),
        ("3", "C1", None, "EU", "2026-05-15T14:08:07"),
        ("4", "C1", 1.0, "EU", "2026-05-15 14:08:07"),
        ("5", "C1", 1.0, "EU", "2026-02-30T14:08:07"),
        ("6", "C1", 1.0, "EU", None),
        ("1", "C1", 1.0, "EU", "2026-05-15T14:08:07.983360"),
    ], TXN)
    clean, bad = quality.split_valid(quality.validate_transactions(txns))
    assert clean.count() == 2 and bad.count() == 5
    assert {r.reason for r in bad.collect()} == {
        "missing customer_id", "missing amount", "malformed timestamp", "impossible timestamp",
        "missing timestamp"}


def test_duplicate_ids_separates_repeats_from_collisions(spark):
    txns = spark.createDataFrame([
        ("1", "C1", 1.0, None, None), ("1", "C1", 1.0, None, None),
        ("2", "C1", 1.0, None, "a"), ("2", "C2", 1.0, None, "a"), ("2", "C2", 1.0, None, "a"),
        ("3", "C1", 1.0, None, None),
    ], TXN)
    got = rows_of(quality.duplicate_ids(txns))
    assert bag(got) == bag([("1", 2, 1), ("2", 3, 2)])


def test_orphans_keep_repeats_and_nulls(spark):
    txns = spark.createDataFrame([
        ("1", "C1", 1.0, None, None), ("2", "c1", 1.0, None, None), ("2", "c1", 1.0, None, None),
        ("3", None, 1.0, None, None)], TXN)
    customers = spark.createDataFrame([("C1", None, None, None), (None, None, None, None)], CUST)
    got = rows_of(quality.orphan_transactions(txns, customers))
    assert bag(got) == bag([("2", "c1", 1.0, None, None)] * 2 + [("3", None, 1.0, None, None)])


def test_enrich_project_preview(spark):
    from lakeshift.operators.explore import preview, project
    txns = spark.createDataFrame([("1", "C1", 1.0, "EU", None), ("2", "C9", 2.0, "US", None),
                                  ("3", None, 3.0, "US", None)], TXN)
    customers = spark.createDataFrame([("C1", "a", "a@x", "VIP"), ("C1", "a", "a@x", "New")], CUST)
    joined = reports.enrich_transactions(txns, customers)
    assert joined.columns[0] == "customer_id" and joined.count() == 2
    shaped = project(joined, ["customer_id", "amount * 2 AS doubled", "segment"], {"segment": "seg"})
    assert shaped.columns == ["customer_id", "doubled", "seg"]
    assert rows_of(preview(shaped, 1, ["seg"])) == [("C1", 2.0, "New")]
