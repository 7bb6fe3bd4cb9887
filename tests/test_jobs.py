"""Jobs that write results: reruns leave the same single copy."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeshift.plans import quality, reports, tables
from tests.helpers import bag, rows_of


def test_revenue_report_rerun_keeps_one_copy(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    first = rows_of(reports.revenue_report_job(spark, root, "jobs_test.report", f"{scratch}/r"))
    second = rows_of(reports.revenue_report_job(spark, root, "jobs_test.report", f"{scratch}/r"))
    assert bag(first) == bag(second) and len(second) == len({r[0] for r in second})


def test_customer_upsert_rerun_changes_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    first = rows_of(tables.customer_upsert(spark, root, "jobs_test.current", f"{scratch}/c"))
    second = rows_of(tables.customer_upsert(spark, root, "jobs_test.current", f"{scratch}/c"))
    assert bag(first) == bag(second)
    assert len({r[0] for r in second}) == len(second)


def test_ingest_writes_clean_and_quarantine(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    clean = quality.ingest_transactions_validated(spark, root, f"{scratch}/ingest", "ingest_test")
    quarantine = spark.table("ingest_test.transactions_quarantine")
    assert clean.columns == ["transaction_id", "customer_id", "amount", "region", "event_time"]
    assert quarantine.columns[-1] == "reason"
    total = spark.read.parquet(f"{root}/txns.parquet").count()
    n_clean, n_bad = clean.count(), quarantine.count()
    assert n_clean + n_bad == total
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert clean.where(F.col("event_time").isNull()).count() == 0
    again = quality.ingest_transactions_validated(spark, root, f"{scratch}/ingest", "ingest_test")
    assert again.count() == n_clean


def test_running_report_replaces_old_dataset(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    a = reports.running_deliveries_report(spark, root, f"{scratch}/run").count()
    b = reports.running_deliveries_report(spark, root, f"{scratch}/run").count()
    assert a == b


def test_notebook_exploration_shares(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = rows_of(reports.notebook_exploration(spark, root))
    report = rows_of(reports.revenue_report_job(spark, root))
    assert {r[0] for r in rows} == {r[0] for r in report}
    assert abs(sum(r[2] for r in rows) - 1.0) < 1e-9
    assert [r[1] for r in rows] == sorted((r[1] for r in rows), reverse=True)
