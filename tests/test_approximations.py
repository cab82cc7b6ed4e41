"""Approximate and label jobs against brute-force answers on the smallest feed folder."""

from pyspark.sql import functions as F

from feedrecon.plans import jobs, stages
from feedrecon.sources.tables import read_feeds


def test_distinct_keys_within_five_percent(spark, small_dir):
    est = {(r.year, r.month): r.keys_estimate for r in jobs.approx_distinct_keys_by_month(spark, small_dir).collect()}
    exact = {
        (r.year, r.month): r.n
        for r in stages.history(read_feeds(spark, small_dir), "ledger").groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantile_ranks_within_one_percent(spark, small_dir):
    snap = stages.snapshot(read_feeds(spark, small_dir), "ledger").where(F.col("amount").isNotNull())
    amounts = {}
    for r in snap.select("status", "amount").collect():
        amounts.setdefault(r.status, []).append(r.amount)
    for r in jobs.approx_amount_quantiles(spark, small_dir).collect():
        values = sorted(amounts[r.status])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(v < got for v in values)
            upto = sum(v <= got for v in values)
            target = q * n
            assert below - 0.01 * n - 1 <= target <= upto + 0.01 * n + 1


def test_labels_distinct_on_descriptions(spark, small_dir):
    rows = jobs.group_label(spark, small_dir).collect()
    labels = [r.label for r in rows]
    assert len(labels) == len(set(labels))
    values = [r.value for r in rows if r.value is not None]
    prefixes = {}
    for v in values:
        prefixes.setdefault(v[:31], []).append(v)
    for r in rows:
        assert len(r.label) <= 31
        if r.value is not None and len(prefixes[r.value[:31]]) == 1:
            assert r.label == r.value[:31]


def test_period_report_parts_sum_to_input(spark, small_dir):
    parts = {r.part: r.n for r in jobs.report_by_period(spark, small_dir).collect()}
    unmatched = jobs.outer_join_unmatched(spark, small_dir).count()
    summary_rows = jobs.period_summary(spark, small_dir).count()
    assert parts.pop("summary") == summary_rows
    assert sum(parts.values()) == unmatched
