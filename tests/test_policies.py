"""Policy flattening, governed reads and permission migration on hand-made documents.

The three core documents grant both analysts and root select on the two tables, filter
transactions to EU rows for analyst_emea, and mask email for both analysts. Extra
documents carry the odd cases: a disabled policy, unsupported features, denied access,
items naming nobody, table patterns. All users, groups, addresses and policies here are
made up for the test.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from lakeshift.operators import  policies
from lakeshift.plans import governance as plans
from lakeshift.sources.policies import json_name, parse_policies, read_policy_json
from tests.helpers import bag, rows_of

SELECT = [{"type": "select", "is_allowed": True}]


def res(db, tables, columns=None, excludes=False, recursive=False):
    r = {"database": {"values": db, "is_excludes": False, "is_recursive": False},
         "table": {"values": tables, "is_excludes": excludes, "is_recursive": False},
         "column": None if columns is None else
         {"values": columns, "is_excludes": False, "is_recursive": recursive}}
    return r


def doc(pid, name, ptype, resources, items=(), rf=(), dm=(), enabled=True, deny=None, sched=None):
    return {"policy_id": pid, "name": name, "service": "hive_lake", "policy_type": ptype,
            "is_enabled": enabled, "is_deny_all_else": deny, "validity_schedules": sched,
            "resources": resources, "policy_items": list(items),
            "row_filter_policy_items": list(rf), "data_mask_policy_items": list(dm)}


def item(users=(), groups=(), accesses=SELECT, **extra):
    d = {"users": list(users), "groups": list(groups), "accesses": accesses}
    d.update(extra)
    return d


@pytest.fixture(scope="module")
def policy_docs(spark, data_dir):
    schema = spark.read.parquet(f"{data_dir}/sf0.001/policy_docs.parquet").schema
    docs = [
        doc(1, "retail_read", None, res(["retail_lake"], ["txns", "shoppers"], ["*"]),
            items=[item(["analyst_emea", "analyst_amer", "root"])]),
        doc(2, "txns_region_filter", 2, res(["retail_lake"], ["txns"]),
            rf=[item(["analyst_emea"], row_filter_info={"filter_expr": "region = 'EU'"})]),
        doc(3, "shoppers_email_mask", 1, res(["retail_lake"], ["shoppers"], ["email"]),
            dm=[item(["analyst_emea", "analyst_amer"],
                     data_mask_info={"data_mask_type": "MASK_SHOW_FIRST_4"})]),
        # Odd documents.
        doc(4, "disabled", 0, res(["retail_lake"], ["txns"], ["*"]),
            items=[item(["mallory"])], enabled=False),
        doc(5, "excluding", 0, res(["retail_lake"], ["txns"], ["*"], excludes=True),
            items=[item(["eve"])]),
        doc(6, "denied_and_empty", 0, res(["retail_lake"], ["txns"], ["amount"]),
            items=[item(["trudy"], accesses=[{"type": "select", "is_allowed": False}]),
                   item([], []), item(["walter"], accesses=[{"type": "update", "is_allowed": True}])]),
        doc(7, "pattern_grant", 0, res(["ops"], ["orders_*"], ["*"]),
            items=[item([], ["data_eng"])]),
        doc(8, "scheduled", 0, res(["ops"], ["orders_1"], ["*"]),
            items=[item(["sam"])], sched=["2026-01-01/2026-02-01"]),
        doc(9, "table_only", 0, res(["retail_lake"], ["txns"]), items=[item(["tina"])]),
    ]
    return spark.createDataFrame(docs, schema)


@pytest.fixture(scope="module")
def memberships(spark):
    return spark.createDataFrame(
        [("bob", "data_eng"), ("carol", "data_eng"), (None, "data_eng"), ("analyst_emea", "eu_team")],
        "user_name string, group_name string")


@pytest.fixture(scope="module")
def hive_tables(spark):
    return spark.createDataFrame([
        ("retail_lake", "txns", "hdfs:///data/txns", "EXTERNAL_TABLE"),
        ("retail_lake", "shoppers", "hdfs:///data/shoppers", "EXTERNAL_TABLE"),
        ("retail_lake", "shoppers", "hdfs:///data/shoppers/", "EXTERNAL_TABLE"),
        ("ops", "orders_1", "hdfs:///data/orders_1", "EXTERNAL_TABLE"),
        ("ops", "orders_2", None, "VIRTUAL_VIEW"),
        ("ops", "ORDERS_3", "hdfs:///data/orders_3", "EXTERNAL_TABLE"),
    ], "schema_name string, table_name string, location string, table_type string")


@pytest.fixture(scope="module")
def principals(spark):
    return spark.createDataFrame([
        ("ranger", "user", "analyst_emea"), ("ranger", "user", "analyst_amer"),
        ("ranger", "user", "analyst_amer"), ("ranger", "user", "root"),
        ("ranger", "user", "ANALYST_X"), ("ranger", "user", " analyst_y"),
        ("ranger", "group", "analyst_emea"), ("ranger", "group", "data_eng"),
        ("ranger", "role", "analyst_role"), ("hdfs", "user", "analyst_fs"),
    ], "source string, principal_type string, name string")


def test_flatten_policies(policy_docs):
    rules, quarantine = policies.flatten_policies(policy_docs)
    rows = rows_of(rules.where(F.col("schema_name") == "retail_lake"))
    assert len(rows) == 11
    assert [r[8] for r in rows if r[7] == "walter"] == ["update"]
    assert [r[5] for r in rows if r[7] == "tina"] == [None]
    kinds = sorted((r[1], r[4], r[7]) for r in rows)
    assert kinds.count(("access", "txns", "root")) == 1
    assert ("row_filter", "txns", "analyst_emea") in kinds
    assert sorted(r.policy_id for r in quarantine.collect()) == [5, 8]
    assert rows_of(rules.where(F.col("principal").isin("mallory", "trudy", "eve", "sam"))) == []


def test_unsupported_features(policy_docs):
    got = rows_of(policies.unsupported_policy_features(policy_docs))
    assert bag(got) == bag([(5, "excluding", "is_excludes"), (8, "scheduled", "validity_schedules")])


def test_effective_access_and_coverage(policy_docs, memberships, hive_tables):
    access = rows_of(policies.effective_table_access(policy_docs, memberships, hive_tables))
    assert ("ops", "orders_1", "bob", "group") in access
    assert ("ops", "orders_2", "carol", "group") in access
    assert not any(r[1] == "ORDERS_3" for r in access)
    assert ("retail_lake", "txns", "root", "user") in access
    assert not any(r[2] in ("mallory", "trudy", "walter") for r in access)
    coverage = {(r[0], r[1]): r[2:] for r in rows_of(
        policies.policy_coverage_report(policy_docs, hive_tables))}
    assert coverage[("retail_lake", "txns")] == (4, 1, 0)
    assert coverage[("retail_lake", "shoppers")] == (1, 0, 1)
    assert coverage[("ops", "orders_1")] == (2, 0, 0)
    assert coverage[("ops", "ORDERS_3")] == (0, 0, 0)


@pytest.fixture(scope="module")
def txns(spark):
    return spark.createDataFrame([
        ("1", "C1", 10.0, "EU", None), ("2", "C2", 20.0, "US", None), ("3", "C1", 5.0, None, None),
        ("4", "C2", 1.0, "eu", None)],
        "transaction_id string, customer_id string, amount double, region string, timestamp string")


@pytest.fixture(scope="module")
def shoppers(spark):
    return spark.createDataFrame([
        ("C1", "Ann", "user_12@example.com", "VIP"), ("C2", "Bo", None, "New")],
        "customer_id string, name string, email string, segment string")


def test_unknown_principals_and_location_conflicts(policy_docs, principals, hive_tables, spark):
    unknown = {(r.principal_type, r.principal) for r in
               policies.unknown_policy_principals(policy_docs, principals).collect()}
    assert ("user", "tina") in unknown and ("group", "data_eng") not in unknown
    assert ("user", "analyst_emea") not in unknown and ("user", "mallory") not in unknown
    assert policies.location_conflicts(hive_tables).count() == 0
    moved = hive_tables.unionByName(spark.createDataFrame(
        [("ops", "orders_1", "hdfs:///archive/orders_1", "EXTERNAL_TABLE")], hive_tables.schema))
    rows = rows_of(policies.location_conflicts(moved))
    assert rows == [("ops", "orders_1", 2, "hdfs:///archive/orders_1,hdfs:///data/orders_1")]


def test_json_documents_flatten_like_the_table(spark, data_dir, scratch):
    docs = (spark.read.parquet(f"{data_dir}/sf0.001/policy_docs.parquet")
            .withColumn("is_deny_all_else", F.col("policy_id") % 3 == 0))  # some to be quarantined

    def renamed(value):
        if isinstance(value, dict):
            return {json_name(k): renamed(v) for k, v in value.items() if v is not None}
        return [renamed(v) for v in value] if isinstance(value, list) else value

    with open(f"{scratch}/policies.json", "w") as f:
        json.dump([renamed(r.asDict(recursive=True)) | {"isAuditEnabled": True} for r in docs.collect()], f)
    for ours, theirs in zip(policies.flatten_policies(read_policy_json(spark, f"{scratch}/policies.json")),
                            policies.flatten_policies(docs), strict=True):
        assert theirs.count() and bag(rows_of(ours)) == bag(rows_of(theirs))


def test_customers_as_user_keep_every_row(spark, scratch):
    spark.createDataFrame([("c1", "Ana", "a@x.org", "VIP"), ("c2", "Ben", None, "New"), ("c2", "Ben", None, "New")],
                          "customer_id STRING, name STRING, email STRING, segment STRING").write.parquet(f"{scratch}/shoppers.parquet")
    spark.createDataFrame([("ana", "staff")], "user_name STRING, group_name STRING").write.parquet(f"{scratch}/memberships.parquet")
    on = {"database": {"values": ["retail_lake"]}, "table": {"values": ["shoppers"]}}
    documents = [
        {"id": 1, "resources": {**on, "column": {"values": ["customer_id", "email"]}}, "policyItems": [{"groups": ["staff"], "accesses": [{"type": "select", "isAllowed": True}]}]},
        {"id": 2, "policyType": 2, "resources": on, "rowFilterPolicyItems": [
            {"users": ["ana"], "accesses": [{"type": "select", "isAllowed": True}], "rowFilterInfo": {"filterExpr": "segment = 'VIP'"}}]},
        {"id": 3, "policyType": 1, "resources": {**on, "column": {"values": ["email"]}}, "dataMaskPolicyItems": [
            {"users": ["ana"], "accesses": [{"type": "select", "isAllowed": True}], "dataMaskInfo": {"dataMaskType": "MASK_SHOW_FIRST_4"}}]}]
    texts = spark.createDataFrame([(json.dumps(d),) for d in documents], "document STRING")
    parse_policies(texts)[0].write.parquet(f"{scratch}/policy_docs.parquet")
    got = plans.customers_as_user(spark, scratch, "ana")
    assert sorted(map(tuple, got.collect()), key=str) == [("c1", "a@x.xxx"), ("c2", None), ("c2", None)]


def test_large_catalogs_spread_their_readers_over_tasks(spark, policy_docs):
    tables = spark.range(101).selectExpr("'retail_lake' AS schema_name", "if(id = 0, 'txns', concat('t', id)) AS table_name")
    members = spark.createDataFrame([("ana", "readers")], "user_name STRING, group_name STRING")
    assert policies.effective_table_access(policy_docs, members, tables).rdd.getNumPartitions() == 3
