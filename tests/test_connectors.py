"""Loads through connectors and policy documents in JSON, over rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lakeshift.operators import evolve, policies
from lakeshift.plans import governance, tables
from lakeshift.sources.policies import parse_policies
from lakeshift.sources.warehouse import WarehouseSource
from tests.conftest import duck
from tests.helpers import bag, rows_of


@pytest.fixture()
def warehouse(spark, scratch):
    spark.dataSource.register(WarehouseSource)
    return lambda df, mode="overwrite": df.write.format("warehouse").mode(mode).option("table", "sales").save(scratch)


def test_broken_policies_are_in_the_quarantine_and_nowhere_else(spark, scratch):
    good = ('{ "name":"all \\u00e9", "id": 7, "unknown": [1], "resources": {"table": {"values": ["t", "*", "t"]}, "database": {"values": ["db"]}},'
            ' "policyItems": [{"users": ["b", "a"], "accesses": [{"type": "select", "isAllowed": true}]}, {"groups": ["g"]}]}')
    mask = '{"id": 8, "policyType": 1, "isEnabled": false, "dataMaskPolicyItems": [{"users": ["m"]}], "policyItems": [{"users": ["not of this kind"]}]}'
    broken = ['{"id": 9, "name": "cut o', "no JSON", '{"id": "nine"}', "[1, 2]"]
    with open(f"{scratch}/policies.txt", "w") as file:
        file.write("\n".join([good, *broken, "", mask]))
    found = {r.policy_id: r for r in governance.policy_json_inventory(spark, f"{scratch}/policies.txt", f"{scratch}/out").collect()}
    assert tuple(found[7]) == (7, "all é", None, "access", True, ["db"], ["*", "t"], [], ["a", "b"], ["g"])
    assert tuple(found[8]) == (8, None, None, "mask", False, [], [], [], ["m"], [])
    assert set(found) == {7, 8}
    assert sorted(r.document for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()) == sorted(broken)
    rules = spark.read.parquet(f"{scratch}/out/rules").select("table_name", "principal").collect()
    assert set(map(tuple, rules)) == {(t, p) for t in ("t", "*") for p in ("a", "b")}


def test_no_documents_give_no_policies(spark):
    docs, broken = parse_policies(spark.createDataFrame([], "document STRING"))
    assert policies.policy_inventory(docs).count() == broken.count() == 0


def test_changes_compare_the_records_at_both_times(spark):
    day = lambda n: dt.datetime(2026, 5, n)
    base = spark.createDataFrame([("same", "n", "e", "VIP"), ("changed", "n", "e", "VIP"), ("later", "n", None, "VIP")], "customer_id STRING, name STRING, email STRING, segment STRING")
    batches = spark.createDataFrame(
        [("same", "n", "e", "VIP", None, day(2)), ("changed", "n", "e", "New", None, day(1)), ("changed", "n", "e", "Standard", "DE", day(3)),
         ("added", "x", None, None, None, day(2)), ("added", "y", None, None, None, day(3)), ("later", "m", None, "VIP", None, day(4)),
         ("early", "x", None, None, None, day(1)), ("early", "x", None, None, None, day(3))],
        "customer_id STRING, name STRING, email STRING, segment STRING, country STRING, loaded_at TIMESTAMP_NTZ")
    found = evolve.changes_between(base, batches, day(1), day(3))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert bag(rows_of(found)) == bag([
        ("changed", "changed", "n", "n", "e", "e", "New", "Standard", None, "DE", day(3)),
        ("added", "added", None, "y", None, None, None, None, None, None, day(3))])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(tables.customer_changes_between_loads, tables.CUSTOMER_CHANGES_BETWEEN_LOADS_SQL),
                                      (tables.customer_history_audit, tables.CUSTOMER_HISTORY_AUDIT_SQL)])
def test_customer_audits_match_reference_sql(spark, data_dir, scale, job, sql):
    root = f"{data_dir.rstrip('/')}/{scale}"
    assert bag(rows_of(job(spark, root))) == bag(duck(root).execute(sql).fetchall())
