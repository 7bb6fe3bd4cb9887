"""Physical plans: filters and projections reach the scan, aggregation runs partially
before the shuffle, and no Python runs on executors outside the file-copy step."""

from __future__ import annotations

import contextlib
import io

import pytest

from lakeshift.operators import reports
from lakeshift.plans import estimates, governance, quality, tables, transfer
from lakeshift.plans import reports as report_jobs
from lakeshift.sources.lake import load

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                    "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_revenue_plan_prunes_and_pre_aggregates(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    text = plan_text(reports.revenue_by_segment(load(spark, root, "txns"), load(spark, root, "shoppers")))
    assert "ReadSchema: struct<customer_id:string,amount:double>" in text
    assert "ReadSchema: struct<customer_id:string,segment:string>" in text
    assert "PushedFilters: [IsNotNull(customer_id)]" in text
    assert "partial_sum" in text


def test_user_row_filter_reaches_the_scan(spark, data_dir):
    text = plan_text(governance.region_count_as_user(spark, f"{data_dir}/sf0.01", "analyst_emea"))
    assert "EqualTo(region,EU)" in text
    assert "ReadSchema: struct<region:string>" in text


def test_positive_quantity_filter_reaches_the_scan(spark, data_dir):
    text = plan_text(reports.running_deliveries(load(spark, f"{data_dir}/sf0.01", "deliveries")))
    assert "GreaterThan(quantity_to_delivery,0)" in text


def test_running_totals_shuffle_four_times(spark, data_dir):
    deliveries = load(spark, f"{data_dir}/sf0.01", "deliveries")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        text = plan_text(reports.running_deliveries(deliveries))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert text.count("Arguments: hashpartitioning") == 4


@pytest.mark.parametrize("job", [
    report_jobs.daily_region_revenue, report_jobs.customer_spend_summary,
    report_jobs.top_customers_by_revenue, report_jobs.delivery_daily_totals,
    quality.dedupe_transactions, quality.orphan_transactions, quality.duplicate_transaction_ids,
    quality.migration_validation, quality.landed_table_diff_by_key,
    estimates.approx_distinct_customers_by_region, estimates.approx_amount_quantiles_by_region,
    governance.customers_as_user, governance.effective_table_access,
    governance.policy_coverage_report, governance.permissions_build,
    transfer.incremental_lake_sync, transfer.sync_volume_by_table, transfer.lake_discovery,
    tables.read_as_of, tables.snapshot_row_counts,
], ids=lambda f: f.__name__)
def test_no_python_on_executors(spark, data_dir, job):
    text = plan_text(job(spark, f"{data_dir}/sf0.01"))
    assert not any(op in text for op in PYTHON_OPERATORS)
