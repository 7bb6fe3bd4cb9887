"""Catalog registration, publishing, adoption and evolution, point-in-time reads.

Customer names and addresses below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeshift.operators import evolve
from lakeshift.plans import tables
from lakeshift.sources.parquet import write_parquet
from tests.helpers import bag, rows_of

CUST = "customer_id string, name string, email string, segment string"
BATCH = CUST + ", country string, loaded_at timestamp_ntz"


def _checksums(folder):
    out = {}
    for base, _, files in os.walk(folder):
        for n in files:
            if n.endswith(".parquet"):
                with open(os.path.join(base, n), "rb") as f:
                    out[n] = hashlib.sha256(f.read()).hexdigest()
    return out


def test_adopt_and_evolve(spark, scratch):
    shoppers = spark.createDataFrame([("C1", "a", "a@x", "VIP"), ("C2", "b", None, "New"),
                                      ("C2", "b", None, "New")], CUST)
    shoppers.write.parquet(f"{scratch}/files")
    before = _checksums(f"{scratch}/files")
    early = spark.createDataFrame([("N-001", "Ines Okafor", "ines@example.net", "New")], CUST)
    late = spark.createDataFrame([("SE", "Tomas Lindqvist", "tomas@example.net", "New", "N-002")],
                                 "country string, name string, email string, segment string, customer_id string")
    table, steps = tables.adopt_and_evolve(spark, "evolve_test.customers", f"{scratch}/files",
                                           f"{scratch}/empty", early, "country", "STRING", late)
    assert [(s.step, s.rows_before, s.rows_after) for s in steps] == [
        ("create_empty", 0, 0), ("adopt_files", 0, 3), ("append", 3, 4),
        ("add_column country", 4, 4), ("append", 4, 5)]
    assert bag(rows_of(table)) == bag([
        ("C1", "a", "a@x", "VIP", None), ("C2", "b", None, "New", None), ("C2", "b", None, "New", None),
        ("N-001", "Ines Okafor", "ines@example.net", "New", None),
        ("N-002", "Tomas Lindqvist", "tomas@example.net", "New", "SE")])
    after = _checksums(f"{scratch}/files")
    assert all(after[n] == h for n, h in before.items())
    assert table.where(F.col("customer_id") == "N-001").count() == 1


def test_adoption_refusals(spark, scratch):
    spark.createDataFrame([("C1", "a", "a@x", "VIP")], CUST).write.parquet(f"{scratch}/files")
    spark.createDataFrame([(1, "x")], "id int, v string").write.parquet(f"{scratch}/other")
    evolve.create_empty_like(spark, spark.read.parquet(f"{scratch}/files"), "evolve_refuse.t",
                             f"{scratch}/empty")
    with pytest.raises(ValueError):
        evolve.adopt_files(spark, "evolve_refuse.t", f"{scratch}/other")
    assert spark.table("evolve_refuse.t").count() == 0
    evolve.adopt_files(spark, "evolve_refuse.t", f"{scratch}/files")
    with pytest.raises(ValueError):
        evolve.adopt_files(spark, "evolve_refuse.t", f"{scratch}/files")


def test_write_parquet_refuses_own_input(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/d")
    with pytest.raises(ValueError):
        write_parquet(spark.read.parquet(f"{scratch}/d"), f"{scratch}/d")
    write_parquet(spark.range(8), f"{scratch}/e", n_files=4)
    assert len([n for n in os.listdir(f"{scratch}/e") if n.endswith(".parquet")]) == 4


def _ts(day):
    return dt.datetime(2026, 5, day)


def test_history_snapshots_and_upsert(spark):
    base = spark.createDataFrame([("C1", "a", "a@x", "VIP"), ("C1", "a", "a@x", "New"),
                                  ("C2", "b", None, None)], CUST)
    batches = spark.createDataFrame([
        ("C1", "a2", "a2@x", "Standard", None, _ts(2)),
        ("C1", "a3", "a3@x", "Standard", "ES", _ts(3)),
        ("C1", "a4", "a4@x", "New", "FR", _ts(3)),        # tie on time: greater segment wins
        ("C3", "c", "c@x", None, None, _ts(1)),
        ("C3", "c", "c@x", None, None, _ts(1)),           # batch loaded twice
    ], BATCH)
    history = evolve.append_only_table(base, batches)
    assert evolve.read_as_of(history, _ts(2)).count() == 6
    assert rows_of(evolve.snapshot_row_counts(base, batches).orderBy("loaded_at")) == [
        (_ts(1), 5), (_ts(2), 6), (_ts(3), 8)]
    current = {r.customer_id: r for r in evolve.latest_per_key(base, batches).collect()}
    assert current["C1"].segment == "Standard" and current["C1"].country == "ES"
    assert current["C2"].loaded_at is None and current["C2"].email is None
    assert current["C3"].loaded_at == _ts(1)
    assert evolve.latest_per_key(base, batches).count() == 3


def test_file_stats_and_mixed_layouts(spark, scratch):
    df = spark.createDataFrame([("EU", 1.0), ("EU", 3.0), ("US", None), (None, 2.0)],
                               "region string, amount double")
    df.coalesce(1).write.parquet(f"{scratch}/one")
    stats = rows_of(tables.file_stats(spark, f"{scratch}/one", ["amount"]).drop("file_path"))
    assert stats == [(4, 1.0, 3.0)]
    df.where("amount < 2").write.parquet(f"{scratch}/old")
    df.where("amount >= 2 OR amount IS NULL").write.partitionBy("region").parquet(f"{scratch}/new")
    both = tables.read_layouts(spark, [f"{scratch}/old", f"{scratch}/new"], df.schema)
    assert bag(rows_of(both)) == bag(rows_of(df))


def test_file_stats_come_from_footers_or_the_column(spark, scratch):
    day = dt.datetime(2026, 5, 1, 12)
    rows = [(1, "b", 2.5, Decimal("1.10"), day.date(), day), (None, "é", float("nan"), None, None, None), (3, "x" * 5000, -1.0, Decimal("9.99"), None, day)]
    df = spark.createDataFrame(rows, "i INT, s STRING, d DOUBLE, m DECIMAL(9, 2), t DATE, n TIMESTAMP_NTZ")
    df.coalesce(1).write.parquet(f"{scratch}/data")
    df.where("i = 1").coalesce(1).write.mode("append").parquet(f"{scratch}/data")
    df.where("i = 1").write.parquet(f"{scratch}/data/_hidden")
    stats = tables.file_stats(spark, f"{scratch}/data", df.columns)
    columns = [f(c).alias(f"{f.__name__}_{c}") for c in df.columns for f in (F.min, F.max)]
    expected = (spark.read.parquet(f"{scratch}/data").groupBy(F.col("_metadata.file_path")).agg(F.count("*").alias("n_rows"), *columns))
    assert stats.columns[1:] == expected.columns[1:]
    assert bag(rows_of(stats.drop("file_path"))) == bag(rows_of(expected.drop("file_path")))
    with pytest.raises(FileNotFoundError):
        tables.file_stats(spark, f"{scratch}/nothing", ["i"])


def test_managed_tables_are_refused(spark, scratch):
    spark.createDataFrame([("C1", "a", "a@x", "VIP")], CUST).write.parquet(f"{scratch}/files")
    spark.sql("CREATE NAMESPACE IF NOT EXISTS evolve_managed")
    spark.sql("CREATE TABLE IF NOT EXISTS evolve_managed.t "
              "(customer_id STRING, name STRING, email STRING, segment STRING) USING parquet")
    with pytest.raises(ValueError):
        evolve.adopt_files(spark, "evolve_managed.t", f"{scratch}/files")
    with pytest.raises(ValueError):
        evolve.create_empty_like(spark, spark.read.parquet(f"{scratch}/files"), "evolve_managed.t",
                                 f"{scratch}/empty")
    assert spark.table("evolve_managed.t").count() == 0
    assert spark.read.parquet(f"{scratch}/files").count() == 1


def test_snapshot_counts_across_many_days(spark):
    base = spark.createDataFrame([("C0", None, None, None)], CUST)
    loads = [dt.datetime(2026, 1, 1) + dt.timedelta(hours=7 * i) for i in range(60)]
    rows = [("C%d" % i, None, None, None, None, t) for i, t in enumerate(loads) for _ in range(i % 3 + 1)]
    batches = spark.createDataFrame(rows, BATCH).repartition(5)
    got = dict(evolve.snapshot_row_counts(base, batches).collect())
    running, expected = 1, {}
    for i, t in enumerate(loads):
        running += i % 3 + 1
        expected[t] = running
    assert got == expected
