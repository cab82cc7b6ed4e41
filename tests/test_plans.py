"""Plan shapes that matter at scale: pruning, anti-joins, map-side group limits."""

import contextlib
import io

from pyspark.sql import functions as F

from feedrecon.operators import reconcile as rc
from feedrecon.plans import jobs, stages
from feedrecon.sources.tables import read_feeds


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_period_slice_reads_one_month_folder(spark, small_dir):
    df = jobs.period_slice(spark, small_dir, 2026, 3)
    files = {r.f.split("/year=")[1].rsplit("/", 1)[0] for r in df.select(F.col("_metadata.file_path").alias("f")).collect()}
    assert files <= {"2026/month=03"}
    filters = next(line for line in _plan(df).splitlines() if line.startswith("PartitionFilters"))
    assert "= 2026)" in filters and "= 3)" in filters


def test_lineage_paths_hold_two_digit_months(spark, small_dir):
    rows = jobs.lineage_scan(spark, small_dir).select("file_path", "year", "month").collect()
    assert rows
    assert all(f"/year={r.year:04d}/month={r.month:02d}/" in r.file_path for r in rows)


def test_gap_join_is_anti_join_and_windows_limit_before_shuffle(spark, small_dir):
    feeds = read_feeds(spark, small_dir)
    left = stages.snapshot(feeds, "ledger")
    right = stages.snapshot(feeds, "invoice")
    gaps = rc.without_match(left, right, "tracking_no", "waybill_no")
    plan = _plan(gaps)
    assert "LeftAnti" in plan
    assert "WindowGroupLimit" in plan


def test_scans_prune_columns(spark, small_dir):
    feeds = read_feeds(spark, small_dir)
    counts = stages.snapshot(feeds, "ledger").groupBy("status").count()
    text = _plan(counts)
    ledger_scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "tracking_no" in line]
    assert ledger_scan and all("remark" not in line and "order_ref" not in line for line in ledger_scan)


def test_gap_join_reuses_snapshot_partitioning(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        feeds = read_feeds(spark, small_dir)
        gaps = rc.without_match(stages.snapshot(feeds, "ledger"), stages.snapshot(feeds, "invoice"), "tracking_no", "waybill_no")
        plan = _plan(gaps)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One exchange on each key, made by the snapshot windows; the sort-merge anti-join adds none.
    assert "SortMergeJoin LeftAnti" in plan
    assert plan.count("hashpartitioning(tracking_no") == 1
    assert plan.count("hashpartitioning(waybill_no") == 1


def test_history_layout_is_two_digit_snappy(spark, small_dir):
    import re

    paths = {r.f for r in jobs.lineage_scan(spark, small_dir).select(F.col("file_path").alias("f")).distinct().collect()}
    assert paths and all(p.endswith(".snappy.parquet") for p in paths)
    folders = {re.search(r"/year=([^/]+)/month=([^/]+)/", p).groups() for p in paths}
    assert all(re.fullmatch(r"[0-9]{4}", y) and re.fullmatch(r"[0-9]{2}", m) for y, m in folders)
    assert len({(int(y), int(m)) for y, m in folders}) == len(folders)
