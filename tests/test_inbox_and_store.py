"""Inbox routing, header checks, storage round trips. File names and rows are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from feedrecon.operators.ordering import global_rank, running_totals
from feedrecon.plans import stages
from feedrecon.plans.ingest import load
from feedrecon.sources.store import write_months
from feedrecon.sources.tables import Feeds
from feedrecon.specs import ReconSpec, SourceSpec

LEDGER = SourceSpec("ledger", 1, "ledger", ("tracking_no",), "period_raw", "YYYYMM")
INVOICE = SourceSpec("invoice", 2, "invoice", ("waybill_no",), "date_raw", "DD-MM-YYYY")
PAIR = ReconSpec("p", "ledger", "tracking_no", "invoice", "waybill_no")
HEADER = ["tracking_no", "period_raw", "status"]


def _feeds(spark, files, ledger_rows, invoice_rows=()):
    ff = spark.createDataFrame(
        [(fid, name, dt.datetime(2026, 1, 1) + dt.timedelta(days=fid), 1, hdr) for fid, name, hdr in files],
        "file_id long, file_name string, received_at timestamp_ntz, size_bytes long, header array<string>",
    )
    ledger = spark.createDataFrame(list(ledger_rows), "file_id long, row_seq long, tracking_no string, period_raw string, status string")
    invoice = spark.createDataFrame(list(invoice_rows), "file_id long, row_seq long, waybill_no string, date_raw string")
    return Feeds(files=ff, lines={"ledger": ledger, "invoice": invoice}, sources=(LEDGER, INVOICE), pairs=(PAIR,))


def test_routing_and_discovery(spark):
    feeds = _feeds(spark, [(1, "LEDGER march.xlsx", HEADER), (2, "invoice_ledger.xlsx", HEADER),
                           (3, "notes.xlsx", ["a"]), (4, "ledger copy.csv", HEADER), (5, "Invoice x.XLSX", ["waybill_no"])], [])
    got = {r.file_id: (r.source, r.accepted, r.batch_seq) for r in stages.deliveries(feeds, ranked=True).collect()}
    # Code-point order: "Invoice" < "LEDGER" < "invoice_ledger" < "notes"; the .csv copy is no delivery.
    assert got == {5: ("invoice", False, 1), 1: ("ledger", True, 2), 2: ("ledger", True, 3), 3: (None, False, 4)}


def test_name_order_decides_not_arrival(spark):
    feeds = _feeds(spark, [(1, "ledger march.xlsx", HEADER), (2, "ledger april.xlsx", HEADER)],
                   [(1, 1, "K", "202603", "from march"), (2, 1, "K", "202603", "from april")])
    assert [r.status for r in stages.history(feeds, "ledger").collect()] == ["from march"]


def test_missing_column_rejects_file_whole(spark):
    feeds = _feeds(spark, [(1, "ledger a.xlsx", HEADER), (2, "ledger b.xlsx", ["tracking_no", "status"])],
                   [(1, 1, "K", "202603", "ok"), (2, 1, "J", "202603", "lost")])
    assert [r.tracking_no for r in stages.history(feeds, "ledger").collect()] == ["K"]
    rej = {r.file_id: (r.file_rejected, r.rows_read, r.valid) for r in stages.rejects(feeds).collect()}
    assert rej == {1: (False, 1, 1), 2: (True, 1, 0)}


def test_absent_header_column_is_null(spark):
    feeds = _feeds(spark, [(1, "ledger a.xlsx", ["tracking_no", "period_raw"])], [(1, 1, "K", "202603", "ignored")])
    assert [r.status for r in stages.history(feeds, "ledger").collect()] == [None]


def test_two_runs_equal_one_and_untouched_months_stay(spark, scratch):
    files = [(1, "ledger a.xlsx", HEADER), (2, "ledger b.xlsx", HEADER)]
    rows = [(1, 1, "K1", "202601", "a"), (1, 2, "K2", "202602", "a"), (2, 1, "K1", "202601", "b"), (2, 2, "K3", "202603", "b")]
    feeds = _feeds(spark, files, rows)
    one = load(spark, feeds, f"{scratch}/one", sources=("ledger",))
    two = load(spark, feeds.restrict(F.col("file_id") == 1), f"{scratch}/two", sources=("ledger",))
    first = two.state()["ledger"].months
    february = sorted(two.history("ledger", months=[(2026, 2)]).inputFiles())
    for _ in range(2):  # Replaying the second run changes nothing.
        load(spark, feeds.restrict(F.col("file_id") == 2), f"{scratch}/two", sources=("ledger",))
        second = two.state()["ledger"].months
        assert {month for month in second if second[month] != first.get(month)} == {"2026-01", "2026-03"}
        assert sorted(two.history("ledger", months=[(2026, 2)]).inputFiles()) == february
        for table in (two.history, two.snapshot):
            expected = one.history if table == two.history else one.snapshot
            assert sorted(map(tuple, table("ledger").collect())) == sorted(map(tuple, expected("ledger").collect()))


def test_global_rank_and_running_totals(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("v"))
    ranked = global_rank(df, ["v"], "r", slices=7).collect()
    assert sorted(r.r for r in ranked) == list(range(1, 1001))
    assert all(r.r == r.v + 1 for r in ranked)
    steps = spark.createDataFrame([(i, i) for i in range(1, 51)], "step int, x long")
    totals = {r.step: r.x for r in running_totals(steps, "step", ["x"], slices=5).collect()}
    assert totals == {i: i * (i + 1) // 2 for i in range(1, 51)}


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    from feedrecon.operators import reconcile as rc
    from feedrecon.sources.tables import read_feeds

    def run(parts):
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            feeds = read_feeds(spark, small_dir)
            feeds = Feeds(
                files=feeds.files,
                lines={k: v.repartition(parts) for k, v in feeds.lines.items()},
                sources=feeds.sources,
                pairs=feeds.pairs,
            )
            hist = sorted(tuple(r) for r in stages.history(feeds, "ledger").collect())
            left, right = stages.snapshot(feeds, "ledger"), stages.snapshot(feeds, "invoice")
            gaps = sorted(tuple(r) for r in rc.gap_counts(rc.unmatched_keys(left, right, "tracking_no", "waybill_no")).collect())
            return hist, gaps
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)

    assert run(2) == run(7)


def test_views_fall_back_to_history_and_skip_empty_sources(spark, scratch):
    from feedrecon.plans import catalog

    feeds = _feeds(spark, [(1, "ledger a.xlsx", HEADER)],
                   [(1, 1, "K1", "202601", "a"), (1, 2, "K1", "202602", "b"), (1, 3, "K2", "202601", "c")])
    store = load(spark, feeds, scratch, sources=("ledger",), snapshot=False)
    views = catalog.register_views(spark, store, ["ledger", "invoice"])
    sizes = {r.view_name: (r.origin, r.n) for r in catalog.view_sizes(spark, views).collect()}
    assert sizes == {"ledger": ("history", 2), "ledger_history": ("history", 3)}
    latest = {r.tracking_no: r.status for r in spark.table("ledger").collect()}
    assert latest == {"K1": "b", "K2": "c"}


def test_ranks_of_many_rows_are_gapless(spark):
    rows = spark.range(200_000).selectExpr("lpad(cast(id * 7919 % 200000 as string), 6, '0') as name", "repeat('x', 20) as payload")
    ranked = global_rank(rows, ["name"], "rank", slices=16)
    assert ranked.where("rank != cast(name as int) + 1").count() == 0
    assert ranked.select("rank").distinct().count() == 200_000


def test_months_are_written_in_few_files(spark, scratch):
    rows = spark.range(2000).repartition(50).selectExpr("id", "2024 as year", "cast(id % 6 + 1 as int) as month")
    write_months(rows, f"{scratch}/history")
    back = spark.read.parquet(f"{scratch}/history")
    assert back.count() == 2000
    assert len(back.inputFiles()) == 6


def test_later_load_keeps_earlier_reject_records(spark, scratch):
    files = [(1, "ledger a.xlsx", HEADER), (2, "ledger b.xlsx", HEADER)]
    feeds = _feeds(spark, files, [(1, 1, None, "202601", "a"), (1, 2, "K", "202601", "a"), (2, 1, "K", "bad", "b")])
    for file_id in (1, 2, 2):
        store = load(spark, feeds.restrict(F.col("file_id") == file_id), scratch, sources=("ledger",), snapshot=False)
    counts = store.deliveries("ledger").select("file_id", "null_keys", "bad_dates", "valid").collect()
    assert sorted(map(tuple, counts)) == [(1, 1, 0, 1), (2, 0, 1, 0)]
    rows = store.quarantine("ledger").select("file_id", "row_seq", "reason").collect()
    assert sorted(map(tuple, rows)) == [(1, 1, "null_key"), (2, 1, "bad_date")]


def test_quarantine_names_all_parts_of_a_key(spark):
    spec = SourceSpec("ledger", 1, "ledger", ("tracking_no", "status"), "period_raw", "YYYYMM")
    feeds = _feeds(spark, [(1, "ledger a.xlsx", HEADER)], [(1, 1, "K", "202601", None), (1, 2, "K", "202601", "a")])
    feeds = Feeds(files=feeds.files, lines=feeds.lines, sources=(spec, INVOICE), pairs=(PAIR,))
    assert [(r.row_seq, r.raw_key) for r in stages.reject_rows(feeds, sources=("ledger",)).collect()] == [(1, '["K",null]')]
