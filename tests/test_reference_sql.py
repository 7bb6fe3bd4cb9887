"""Every job that carries reference SQL gives the same bag of rows as DuckDB running it."""

from __future__ import annotations

import pytest

from lakeshift.plans import governance, quality, reports, tables, transfer
from lakeshift.streaming import jobs as streams
from tests.conftest import duck
from tests.helpers import bag, rows_of

CASES = [
    (reports.revenue_report_job, reports.REVENUE_BY_SEGMENT_SQL),
    (reports.daily_region_revenue, reports.DAILY_REGION_REVENUE_SQL),
    (reports.customer_spend_summary, reports.CUSTOMER_SPEND_SUMMARY_SQL),
    (reports.top_customers_by_revenue, reports.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (reports.delivery_daily_totals, reports.DELIVERY_DAILY_TOTALS_SQL),
    (reports.running_deliveries_report, reports.RUNNING_DELIVERIES_SQL),
    (reports.region_counts, reports.REGION_COUNTS_SQL),
    (quality.ingest_transactions_validated, quality.INGEST_TRANSACTIONS_VALIDATED_SQL),
    (quality.dedupe_transactions, quality.DEDUPE_TRANSACTIONS_SQL),
    (quality.orphan_transactions, quality.ORPHAN_TRANSACTIONS_SQL),
    (quality.duplicate_transaction_ids, quality.DUPLICATE_TRANSACTION_IDS_SQL),
    (quality.migration_validation, quality.MIGRATION_VALIDATION_SQL),
    (quality.landed_table_diff_by_key, quality.LANDED_TABLE_DIFF_BY_KEY_SQL),
    (governance.principal_reconciliation, governance.PRINCIPAL_RECONCILIATION_SQL),
    (governance.principal_mapping, governance.PRINCIPAL_MAPPING_SQL),
    (governance.unsupported_policy_features, governance.UNSUPPORTED_POLICY_FEATURES_SQL),
    (governance.policy_coverage_report, governance.POLICY_COVERAGE_REPORT_SQL),
    (governance.effective_table_access, governance.EFFECTIVE_TABLE_ACCESS_SQL),
    (governance.policy_extract, governance.POLICY_EXTRACT_SQL),
    (governance.permissions_build, governance.PERMISSIONS_BUILD_SQL),
    (governance.permissions_apply, governance.PERMISSIONS_APPLY_SQL),
    (governance.table_mapping, governance.TABLE_MAPPING_SQL),
    (transfer.incremental_lake_sync, transfer.INCREMENTAL_LAKE_SYNC_SQL),
    (transfer.mirror_lake_sync, transfer.MIRROR_LAKE_SYNC_SQL),
    (transfer.sync_volume_by_table, transfer.SYNC_VOLUME_BY_TABLE_SQL),
    (transfer.lake_discovery, transfer.LAKE_DISCOVERY_SQL),
    (tables.read_as_of, tables.READ_AS_OF_SQL),
    (tables.snapshot_row_counts, tables.SNAPSHOT_ROW_COUNTS_SQL),
    (tables.customer_upsert, tables.CUSTOMER_UPSERT_SQL),
    (streams.streaming_revenue_by_segment, reports.REVENUE_BY_SEGMENT_SQL),
    (streams.streaming_region_counts, reports.REGION_COUNTS_SQL),
    (streams.streaming_lake_sync, transfer.INCREMENTAL_LAKE_SYNC_SQL),
    (streams.streaming_customer_upsert, tables.CUSTOMER_UPSERT_SQL),
    (streams.streaming_running_deliveries, reports.RUNNING_DELIVERIES_SQL),
    (streams.streaming_dedupe_transactions, quality.DEDUPE_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql):
    root = f"{data_dir.rstrip('/')}/{scale}"
    got = rows_of(job(spark, root))
    expected = duck(root).execute(sql).fetchall()
    assert bag(got) == bag(expected)
