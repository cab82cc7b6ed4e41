"""Jobs over the smallest feed folder, compared with independent DuckDB SQL over the same tables."""

import duckdb
import pytest

from feedrecon.plans import expected_sql as sql
from feedrecon.plans import jobs

CASES = [
    ("file_discovery", jobs.file_discovery, sql.FILE_DISCOVERY_SQL),
    ("source_routing", jobs.source_routing, sql.SOURCE_ROUTING_SQL),
    ("required_columns", jobs.required_columns, sql.REQUIRED_COLUMNS_SQL),
    ("reject_counts", jobs.reject_counts, sql.REJECT_COUNTS_SQL),
    ("union_by_name", jobs.union_by_name, sql.UNION_BY_NAME_SQL),
    ("ingest_ledger", jobs.ingest_ledger, sql.INGEST_LEDGER_SQL),
    ("invoice_snapshot", jobs.invoice_snapshot, sql.INVOICE_SNAPSHOT_SQL),
    ("ledger_gaps", jobs.ledger_gaps, sql.LEDGER_GAPS_SQL),
    ("invoice_gaps", jobs.invoice_gaps, sql.INVOICE_GAPS_SQL),
    ("gap_counts", jobs.gap_counts, sql.GAP_COUNTS_SQL),
    ("status_distribution", jobs.status_distribution, sql.STATUS_DISTRIBUTION_SQL),
    ("key_overlap_summary", jobs.key_overlap_summary, sql.KEY_OVERLAP_SUMMARY_SQL),
    ("gap_rate_by_month", jobs.gap_rate_by_month, sql.GAP_RATE_BY_MONTH_SQL),
    ("match_lag_counts", jobs.match_lag_counts, sql.MATCH_LAG_COUNTS_SQL),
    ("parse_yyyymm", jobs.parse_yyyymm_values, sql.PARSE_YYYYMM_SQL),
    ("parse_day_first", jobs.parse_day_first_values, sql.PARSE_DAY_FIRST_SQL),
    ("parse_inferred", jobs.parse_inferred_values, sql.PARSE_INFERRED_SQL),
    ("key_to_string", jobs.key_to_string, sql.KEY_TO_STRING_SQL),
    ("drop_bad_dates", jobs.drop_bad_dates, sql.DROP_BAD_DATES_SQL),
    ("delivery_manifest", jobs.delivery_manifest, sql.DELIVERY_MANIFEST_SQL),
    ("schema_drift_report", jobs.schema_drift_report, sql.SCHEMA_DRIFT_REPORT_SQL),
    ("duplicate_keys_in_delivery", jobs.duplicate_keys_in_delivery, sql.DUPLICATE_KEYS_IN_DELIVERY_SQL),
    ("superseded_rows", jobs.superseded, sql.SUPERSEDED_ROWS_SQL),
    ("backdated_corrections", jobs.backdated_corrections, sql.BACKDATED_CORRECTIONS_SQL),
    ("key_variant_candidates", jobs.key_variant_candidates, sql.KEY_VARIANT_CANDIDATES_SQL),
    ("cross_month_matches", jobs.cross_month_matches, sql.CROSS_MONTH_MATCHES_SQL),
    ("month_reopen_log", jobs.month_reopen_log, sql.MONTH_REOPEN_LOG_SQL),
    ("hot_keys", jobs.hot_keys, sql.HOT_KEYS_SQL),
    ("reject_rows", jobs.reject_rows, sql.REJECT_ROWS_SQL),
    ("ingest_batch", jobs.ingest_batch, sql.INGEST_BATCH_SQL),
]


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in ["feed_files", "ledger_lines", "invoice_lines", "source_specs", "key_pairs"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


def _norm(rows):
    def cell(v):
        return round(v, 9) if isinstance(v, float) else tuple(v) if isinstance(v, list) else v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name,job,text", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, duck, small_dir, name, job, text):
    got = job(spark, small_dir).collect()
    assert _norm(got) == _norm(duck.execute(text).fetchall())


def test_ordered_outputs(spark, small_dir):
    gaps = jobs.ledger_gaps(spark, small_dir).collect()
    keys = [(r.period_raw, r.tracking_no) for r in gaps]
    assert keys == sorted(keys)
    counts = jobs.gap_counts(spark, small_dir).collect()
    assert [(r.gap, r.year, r.month) for r in counts] == sorted((r.gap, r.year, r.month) for r in counts)
    dist = jobs.status_distribution(spark, small_dir).collect()
    assert dist[0].status == "TOTAL"
    assert [r.n for r in dist] == sorted((r.n for r in dist), reverse=True)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_load_properties(spark, small_dir):
    import datetime as dt

    from feedrecon.operators.consolidate import latest_month_per_key

    history = jobs.ingest_ledger(spark, small_dir)
    snapshot = jobs.ledger_snapshot(spark, small_dir)
    # Replaying every delivery as a second run changes nothing.
    assert _rows(jobs.ingest_replay(spark, small_dir)) == _rows(history)
    # A snapshot taken after the last arrival is the full snapshot.
    assert _rows(jobs.snapshot_as_of(spark, small_dir, dt.datetime(2100, 1, 1))) == _rows(snapshot)
    # File-by-file sizes end at the batch sizes.
    steps = jobs.file_by_file_ingest(spark, small_dir).orderBy("step").collect()
    assert (steps[-1].history_rows, steps[-1].snapshot_rows) == (history.count(), snapshot.count())
    assert all(a.history_rows <= b.history_rows for a, b in zip(steps, steps[1:]))
    # Folding a second run into the snapshot equals rebuilding it from the merged history.
    merged = jobs.snapshot_incremental_merge(spark, small_dir)
    rebuilt = latest_month_per_key(jobs.partition_upsert(spark, small_dir), ("tracking_no",))
    assert _rows(merged) == _rows(rebuilt)
    # Months the correction run does not touch keep their row counts.
    for r in jobs.month_correction(spark, small_dir).collect():
        if not r.rewritten:
            assert r.n_before == r.n_after


def test_reject_law_and_key_overlap(spark, small_dir):
    for r in jobs.reject_counts(spark, small_dir).collect():
        if not r.file_rejected:
            assert r.rows_read == r.null_keys + r.bad_dates + r.valid
    sides = {r.side: r.keys for r in jobs.key_overlap_summary(spark, small_dir).collect()}
    gaps = {}
    for r in jobs.gap_counts(spark, small_dir).collect():
        gaps[r.gap] = gaps.get(r.gap, 0) + r.n
    assert sides["ledger_only"] == gaps.get("ledger_only", 0)
    assert sides["invoice_only"] == gaps.get("invoice_only", 0)
    assert sides["both"] + sides["ledger_only"] == jobs.ledger_snapshot(spark, small_dir).count()


def test_two_run_jobs_against_brute_force(spark, small_dir):
    from pyspark.sql import functions as F

    from feedrecon.operators.consolidate import latest_month_per_key
    from feedrecon.plans import stages
    from feedrecon.sources.tables import read_feeds

    cutoff = jobs.DEFAULT_CUTOFF
    feeds = read_feeds(spark, small_dir)
    before = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    old = {r.tracking_no: tuple(r) for r in stages.snapshot(feeds.restrict(before), "ledger").collect()}
    new = {r.tracking_no: tuple(r) for r in latest_month_per_key(jobs.partition_upsert(spark, small_dir), ("tracking_no",)).collect()}
    expected = {k: ("insert" if k not in old else "update") for k in new if k not in old or old[k] != new[k]}
    got = {r.tracking_no: r.change for r in jobs.snapshot_changes(spark, small_dir).collect()}
    assert got == expected
    run2 = stages.valid_rows(feeds.restrict(~before), "ledger").select("year", "month").distinct().collect()
    rewritten = {(r.year, r.month) for r in jobs.month_correction(spark, small_dir).collect() if r.rewritten}
    assert rewritten == {(r.year, r.month) for r in run2}


def test_monthly_close_counts_match_queries(spark, small_dir):
    got = {r.report: r.n for r in jobs.monthly_close(spark, small_dir).collect()}
    assert got == {
        "ledger_gaps": jobs.ledger_gaps(spark, small_dir).count(),
        "invoice_gaps": jobs.invoice_gaps(spark, small_dir).count(),
        "gap_counts": jobs.gap_counts(spark, small_dir).count(),
    }
