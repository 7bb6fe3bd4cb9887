"""Transfer planning on listings, and real copies between two folders.

Listings and file contents are made up for the test.
"""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F
from lakeshift.plans import transfer
from tests.helpers import rows_of

LISTING = "side string, rel_path string, n_bytes bigint, modified timestamp_ntz, checksum string, n_rows bigint"


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def _sha(path):
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


@pytest.fixture()
def lakes(scratch):
    src, dst = f"{scratch}/src", f"{scratch}/dst"
    _write(f"{src}/data/t1/part-0.parquet", b"same bytes")
    _write(f"{dst}/data/t1/part-0.parquet", b"same bytes")
    _write(f"{src}/data/t1/part-1.parquet", b"new version")
    _write(f"{dst}/data/t1/part-1.parquet", b"old version")   # equal size, other bytes
    _write(f"{src}/data/t2/dt=2026-01-01/part-0.parquet", b"x" * 3000)
    _write(f"{dst}/data/t3/part-0.parquet", b"only at the target")
    _write(f"{src}/data/t1/_SUCCESS", b"")
    _write(f"{src}/data/t1/.part-0.parquet.crc", b"crc")
    return src, dst


def test_discover_tables_registers_and_counts(spark, scratch):
    root = f"{scratch}/lake"
    df = spark.range(30).select(F.col("id"), (F.col("id") % 3).alias("k"))
    df.write.parquet(f"{root}/data/plain")
    df.write.partitionBy("k").parquet(f"{root}/data/parted")
    _write(f"{root}/other/notes.parquet", b"not under data/")
    got = rows_of(transfer.discover_tables(spark, root, "discovered_test"))
    names = {r[0]: r for r in got}
    assert set(names) == {"plain", "parted"}
    assert names["plain"][2] == 30 and names["parted"][2] == 30
    props = spark.sql("SHOW TBLPROPERTIES discovered_test.parted").collect()
    assert ("lakeshift.managed_by", "discovery") in [(p.key, p.value) for p in props]


def test_discovery_counts_new_files_on_a_second_run(spark, scratch):
    root, counts = f"{scratch}/lake", {"plain": 10, "Plain": 3, "sales-2024": 4, "parted": 6}
    for run in (1, 2):
        for name, n in counts.items():
            rows = spark.range(n).withColumn("k", F.lit(run)).coalesce(1).write.mode("append")
            (rows.partitionBy("k") if name == "parted" else rows).parquet(f"{root}/data/{name}")
        got = {r.table_name: r.n_rows for r in transfer.discover_tables(spark, root, "rediscovered_test").collect()}
        assert got == {name: n * run for name, n in counts.items()}
