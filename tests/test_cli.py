"""The command-line runner."""

from __future__ import annotations

from lakeshift.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "revenue_report_job" in out and "streaming_region_counts" in out
    assert "resolve_access" not in out


def test_runs_a_job_and_writes(spark, data_dir, scratch):
    assert "daily_region_revenue" in jobs()
    assert main(["daily_region_revenue", f"{data_dir}/sf0.001", "--out", f"{scratch}/out", "--show", "0"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
