from feedrecon.__main__ import available_jobs, main


def test_every_job_is_reachable_by_name():
    jobs = available_jobs()
    assert {"ledger_gaps", "gap_counts", "ingest_ledger", "workbook_export"} <= set(jobs)
    assert not any(name.startswith("_") for name in jobs)


def test_cli_writes_a_job_result(spark, small_dir, scratch):
    out = f"{scratch}/status"
    assert main(["status_distribution", small_dir, "--output", out]) == 0
    rows = {r.status: r.n for r in spark.read.parquet(out).collect()}
    assert "TOTAL" in rows and rows["TOTAL"] == sum(n for s, n in rows.items() if s != "TOTAL")
