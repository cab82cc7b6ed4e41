"""Golden fixture: two ledger deliveries and one invoice delivery, made up for these tests."""

import datetime as dt

from pyspark.sql import functions as F

from feedrecon.operators import reconcile as rc
from feedrecon.operators.consolidate import keep_last_arrival, latest_month_per_key, superseded_rows
from feedrecon.operators.validate import REASON, apply_row_rules, valid_only
from feedrecon.specs import SourceSpec

LEDGER = SourceSpec("ledger", 1, "ledger", ("tracking_no",), "period_raw", "YYYYMM")
INVOICE = SourceSpec("invoice", 2, "invoice", ("waybill_no",), "date_raw", "DD-MM-YYYY")
ORDER = ("batch_seq", "row_seq")

LEDGER_ROWS = [
    (1, 1, "T001", "202602", "No Difference", 10.0),
    (1, 2, "T002", "202602", "Overcharge", 20.0),
    (1, 3, "T003", "202603", "Overcharge", 30.0),
    (1, 4, "T003", "202603", "Undercharge", 31.0),
    (1, 5, None, "202603", "Overcharge", 40.0),
    (1, 6, "T004", "202613", "Overcharge", 50.0),
    (1, 7, "T005", "202603", None, 60.0),
    (1, 8, "T006", "202604", "Overcharge", 70.0),
    (1, 9, "T007", "202503", "No Difference", 80.0),
    (2, 1, "T002", "202602", "Undercharge", 21.0),
    (2, 2, "T006", "202603", "No Difference", 71.0),
    (2, 3, "T001", "202603", "No Difference", 11.0),
    (2, 4, "T008", "202603", "Overcharge", 90.0),
]
INVOICE_ROWS = [
    (1, 1, "T001", "15-03-2026"),
    (1, 2, "T002", "01-05-2026"),
    (1, 3, "T008", "20-03-2026"),
    (1, 4, "P100", "02-03-2026"),
    (1, 5, "P101", "10-04-2026"),
    (1, 6, "P102", "31-02-2026"),
    (1, 7, None, "15-03-2026"),
    (1, 8, "t003", "16-03-2026"),
]


def _ledger(spark):
    return spark.createDataFrame(LEDGER_ROWS, "batch_seq int, row_seq long, tracking_no string, period_raw string, status string, amount double")


def _invoice(spark):
    return spark.createDataFrame(INVOICE_ROWS, "batch_seq int, row_seq long, waybill_no string, date_raw string")


def _snapshots(spark):
    lh = keep_last_arrival(valid_only(apply_row_rules(_ledger(spark), LEDGER)), LEDGER.key_columns, ORDER)
    ih = keep_last_arrival(valid_only(apply_row_rules(_invoice(spark), INVOICE)), INVOICE.key_columns, ORDER)
    return lh, latest_month_per_key(lh, LEDGER.key_columns), latest_month_per_key(ih, INVOICE.key_columns)


def test_rejects(spark):
    reasons = apply_row_rules(_ledger(spark), LEDGER).groupBy(REASON).count().collect()
    assert {r[REASON]: r["count"] for r in reasons} == {None: 11, "null_key": 1, "bad_date": 1}
    reasons = apply_row_rules(_invoice(spark), INVOICE).groupBy(REASON).count().collect()
    assert {r[REASON]: r["count"] for r in reasons} == {None: 6, "null_key": 1, "bad_date": 1}


def test_history_keeps_last_arrival_per_month(spark):
    hist, _, _ = _snapshots(spark)
    got = {(r.tracking_no, r.year, r.month): r.amount for r in hist.collect()}
    assert got == {
        ("T007", 2025, 3): 80.0,
        ("T001", 2026, 2): 10.0, ("T002", 2026, 2): 21.0,
        ("T001", 2026, 3): 11.0, ("T003", 2026, 3): 31.0, ("T005", 2026, 3): 60.0,
        ("T006", 2026, 3): 71.0, ("T008", 2026, 3): 90.0,
        ("T006", 2026, 4): 70.0,
    }


def test_snapshot_takes_latest_month(spark):
    _, snap, _ = _snapshots(spark)
    got = {r.tracking_no: r.amount for r in snap.collect()}
    assert got == {"T001": 11.0, "T002": 21.0, "T003": 31.0, "T005": 60.0, "T006": 70.0, "T007": 80.0, "T008": 90.0}
    assert snap.where(F.col("tracking_no") == "T001").first().period_raw == dt.datetime(2026, 3, 1)


def test_gaps_both_directions(spark):
    _, left, right = _snapshots(spark)
    lg = rc.without_match(left.where(rc.unsettled(F.col("status"))), right, "tracking_no", "waybill_no")
    assert sorted(r.tracking_no for r in lg.collect()) == ["T003", "T005", "T006"]
    ig = rc.without_match(right, left, "waybill_no", "tracking_no")
    assert sorted(r.waybill_no for r in ig.collect()) == ["P100", "P101", "t003"]
    counts = rc.gap_counts(rc.unmatched_keys(left, right, "tracking_no", "waybill_no")).collect()
    assert [tuple(r) for r in counts] == [
        ("invoice_only", 2026, 3, 2), ("invoice_only", 2026, 4, 1),
        ("ledger_only", 2025, 3, 1), ("ledger_only", 2026, 3, 2), ("ledger_only", 2026, 4, 1),
    ]


def test_status_distribution(spark):
    _, left, _ = _snapshots(spark)
    got = [tuple(r) for r in rc.status_distribution(left, 3).collect()]
    assert got == [("TOTAL", 5), ("No Difference", 2), ("Overcharge", 1), ("Undercharge", 1), (None, 1)]
    assert [tuple(r) for r in rc.status_distribution(left, 12).collect()] == [("TOTAL", 0)]


def test_superseded_rows_plus_history_is_all_valid(spark):
    valid = valid_only(apply_row_rules(_ledger(spark), LEDGER)).withColumn("file_id", F.col("batch_seq").cast("long"))
    lost = superseded_rows(valid, LEDGER.key_columns, ORDER).collect()
    assert sorted((r.tracking_no, r.row_seq, r.winner_row_seq) for r in lost) == [("T002", 2, 1), ("T003", 3, 4)]
    hist = keep_last_arrival(valid.drop("file_id"), LEDGER.key_columns, ORDER)
    assert len(lost) + hist.count() == valid.count()


def test_invalid_correction_never_displaces_valid_row(spark):
    rows = spark.createDataFrame(
        [(1, 1, "K1", "202603", "Overcharge", 1.0), (2, 1, "K1", "2026-03", "Undercharge", 2.0)],
        "batch_seq int, row_seq long, tracking_no string, period_raw string, status string, amount double",
    )
    hist = keep_last_arrival(valid_only(apply_row_rules(rows, LEDGER)), LEDGER.key_columns, ORDER)
    assert [r.amount for r in hist.collect()] == [1.0]


def test_composite_key_drops_any_null(spark):
    spec = SourceSpec("x", 1, "x", ("a", "b"), "d", "YYYYMM")
    rows = spark.createDataFrame([("1", None, "202601"), ("1", "2", "202601")], "a string, b string, d string")
    assert valid_only(apply_row_rules(rows, spec)).count() == 1


def test_hot_key_third_of_rows(spark):
    # Made-up feed: one placeholder key holds a third of all rows, spread over many partitions.
    rows = []
    for i in range(3000):
        key = "000000000000" if i % 3 == 0 else f"K{i}"
        rows.append((1 + i % 5, i, key, f"2026{1 + i % 12:02d}", "Overcharge", float(i)))
    df = spark.createDataFrame(rows, "batch_seq int, row_seq long, tracking_no string, period_raw string, status string, amount double")
    valid = valid_only(apply_row_rules(df.repartition(16), LEDGER))
    hist = keep_last_arrival(valid, LEDGER.key_columns, ORDER)
    hot = {(r.year, r.month): r.amount for r in hist.where(F.col("tracking_no") == "000000000000").collect()}
    expected = {}
    for batch, row, key, period, _, amount in rows:
        if key == "000000000000":
            ym = (int(period[:4]), int(period[4:]))
            if ym not in expected or (batch, row) > expected[ym][0]:
                expected[ym] = ((batch, row), amount)
    assert hot == {ym: v[1] for ym, v in expected.items()}
    snap = latest_month_per_key(hist, LEDGER.key_columns)
    assert snap.where(F.col("tracking_no") == "000000000000").first().month == max(m for _, m in expected)
    assert hist.count() == 2000 + len(expected)


def test_numeric_and_text_keys_match_by_canonical_text(spark):
    num = SourceSpec("num", 1, "num", ("k",), "d", "YYYYMM")
    txt = SourceSpec("txt", 2, "txt", ("w",), "d", "YYYYMM")
    left = spark.createDataFrame([(1, 1, 123.0, "202601"), (1, 2, 7.0, "202601")], "batch_seq int, row_seq long, k double, d string")
    right = spark.createDataFrame([(1, 1, "123", "202601"), (1, 2, "007", "202601")], "batch_seq int, row_seq long, w string, d string")
    ls = latest_month_per_key(keep_last_arrival(valid_only(apply_row_rules(left, num)), ("k",), ORDER), ("k",))
    rs = latest_month_per_key(keep_last_arrival(valid_only(apply_row_rules(right, txt)), ("w",), ORDER), ("w",))
    got = sorted((r.gap, r.key) for r in rc.unmatched_keys(ls, rs, "k", "w").collect())
    assert got == [("invoice_only", "007"), ("ledger_only", "7")]


def test_superseded_rows_of_a_hot_key_are_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(60_000).selectExpr(
            "id % 50 AS file_id", "id AS row_seq", "id % 50 AS batch_key", "if(id % 10 < 9, 'none', string(id)) AS k", "2026 AS year", "1 AS month"
        )
        lost = superseded_rows(rows.repartition(8), ["k"])
        assert len(lost.collect()) == 53_999
        assert "skewed" in lost._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
