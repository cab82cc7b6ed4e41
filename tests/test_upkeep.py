"""Stores over several runs: changing columns, withdrawals, small files, stopped loads. Rows are made up for the tests."""

import contextlib
import datetime as dt
import io
from dataclasses import replace

import pytest

from feedrecon.operators import reconcile as rc
from feedrecon.operators.consolidate import keep_last_arrival, snapshot_versions
from feedrecon.plans import ingest, stages
from feedrecon.plans.ingest import load
from feedrecon.sources.store import Store, common_type, gather_months, write_months
from feedrecon.sources.tables import Feeds
from feedrecon.specs import ReconSpec, SourceSpec

LEDGER = SourceSpec("ledger", 1, "ledger", ("parcel",), "period", "YYYYMM")


def delivery(spark, file_id, columns, rows, spec=LEDGER):
    """One delivery whose sheet has just these columns."""
    names = [c.split()[0] for c in columns.split(", ")]
    files = spark.createDataFrame(
        [(file_id, f"ledger {file_id:03d}.xlsx", dt.datetime(2026, 1, file_id), 1, names)],
        "file_id long, file_name string, received_at timestamp_ntz, size_bytes long, header array<string>",
    )
    lines = spark.createDataFrame([(file_id, i, *row) for i, row in enumerate(rows, 1)], f"file_id long, row_seq long, {columns}")
    return Feeds(files=files, lines={"ledger": lines}, sources=(spec,), pairs=())


def rows_of(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_columns_may_come_go_widen_and_change_their_names(spark, scratch):
    first = delivery(spark, 1, "parcel string, period string, pieces int", [("A", "202601", 1), ("B", "202602", 2), ("C", "202601", 3)])
    second = delivery(spark, 2, "parcel string, period string, pieces double, route string", [("B", "202602", 2.5, "r"), ("D", "202602", 4.5, "s")])
    renamed = replace(LEDGER, key_columns=("shipment",), date_column="settled")
    third = delivery(spark, 3, "shipment string, settled string, pieces string", [("C", "202601", "many"), ("E", "202603", "5")], renamed)
    for feeds in (first, second, third):
        store = load(spark, feeds, scratch)
    expected = [("A", 2026, 1, "1", None), ("B", 2026, 2, "2.5", "r"), ("C", 2026, 1, "many", None), ("D", 2026, 2, "4.5", "s"), ("E", 2026, 3, "5", None)]
    columns = ["shipment", "year", "month", "pieces", "route"]
    assert rows_of(store.history("ledger"), *columns) == rows_of(store.snapshot("ledger"), *columns) == expected
    assert store.history("ledger").columns == ["shipment", "settled", "pieces", "route", "year", "month"]
    assert store.rows("ledger").where("shipment = 'A' and settled is not null").count() == 1
    with pytest.raises(ValueError, match="already has columns"):
        load(spark, delivery(spark, 4, "route string, settled string", [("r", "202601")], replace(renamed, key_columns=("route",))), scratch)


def test_snapshot_rows_are_not_sorted_before_they_move(spark, scratch, monkeypatch, capsys):
    write = ingest.write_table

    def explained(df, path):
        if "/snapshot/" in path:
            df.explain()
        write(df, path)

    monkeypatch.setattr(ingest, "write_table", explained)
    store = load(spark, delivery(spark, 1, "parcel string, period string", [("A", "202601"), ("A", "202602"), ("B", "202601")]), scratch)
    plan = capsys.readouterr().out
    # Only where the rows of a key have met are they sorted and cut to one.
    assert ", Final" in plan and ", Partial" not in plan
    assert rows_of(store.snapshot("ledger"), "parcel", "month") == [("A", 2), ("B", 1)]


def test_a_large_month_is_gathered_once_in_parts(spark, capsys):
    rows = spark.range(4000).selectExpr("cast(id % 1000 as string) as k", "cast(2026 + id % 2 as int) as year", "cast(id % 2 + 1 as int) as month", "id as at")
    gathered = gather_months(rows, ["k"], {(2026, 1): 2000, (2027, 2): 2000}, part_rows=500)
    last = keep_last_arrival(gathered, ["k", "_part"], ["at"])
    last.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert last.count() == 1000 and gathered.select("_part").distinct().count() == 4


def test_the_last_rows_of_months_are_written_without_sorting_again(spark, capsys):
    rows = spark.range(40).selectExpr("cast(id % 10 as string) as k", "cast(2026 + id % 2 as int) as year", "cast(id % 2 + 1 as int) as month", "id as at")
    last = keep_last_arrival(gather_months(rows, ["k"], {(2026, 1): 20, (2027, 2): 20}), ["k"], ["at"])
    # Writing by month asks for this order.
    last.sortWithinPartitions("year", "month").explain()
    assert capsys.readouterr().out.count("- Sort [") == 1
    assert {(r.year, r.month) for r in last.collect()} == {("2026", "01"), ("2027", "02")}


def test_loading_moves_each_row_once_for_the_history(spark, scratch):
    load(spark, delivery(spark, 1, "parcel string, period string", [("A", "202601")]), scratch)
    rows = Store(spark, scratch).rows("ledger")
    assert not [path for path in rows.inputFiles() if "/year=" in path]  # stored as they came, not gathered by month first


def test_sheet_rows_of_older_stores_stay_readable(spark, scratch):
    store = load(spark, delivery(spark, 1, "parcel string, period string", [("A", "202601"), ("B", None)]), scratch)
    state = store.state()["ledger"]
    (loaded,) = state.brought
    write_months(store.rows("ledger").drop("_load"), store.path("ledger", "rows", "older"))
    both = replace(state, brought=("older", loaded), loads=state.loads | {"older": state.loads[loaded]})
    found = rows_of(store.rows("ledger", {"ledger": both}), "_load", "parcel", "month")
    assert found == sorted([(name, *row) for name in ("older", loaded) for row in (("A", 1), ("B", None))], key=str)


def test_common_types_hold_both():
    assert common_type("int", "bigint") == "bigint" and common_type("bigint", "double") == "double"
    assert common_type("int", "string") == common_type("timestamp_ntz", "double") == "string"


def test_versions_follow_the_snapshot(spark):
    def at(day):
        return dt.datetime(2026, 1, day)

    rows = [
        ("K", "a", 2026, 1, at(1), 1, 1), ("K", "a", 2026, 1, at(2), 2, 1), ("K", "b", 2025, 12, at(3), 3, 1),
        ("K", "b", 2026, 1, at(4), 4, 1), ("K", "a", 2026, 1, at(4), 4, 2), ("K", "b", 2026, 1, at(5), 5, 1), ("L", None, 2026, 1, at(2), 2, 2),
    ]
    valid = spark.createDataFrame(rows, "key string, status string, year int, month int, got timestamp_ntz, batch_key long, row_seq long")
    found = snapshot_versions(valid, ["key"], "got").select("key", "status", "valid_from", "valid_to")
    assert rows_of(found) == [("K", "a", at(1), at(5)), ("K", "b", at(5), None), ("L", None, at(2), None)]


def test_balance_and_dossier(spark):
    left = spark.createDataFrame([("A", 2026, 1, "USD", 5.0, "x"), ("B", 2026, 1, "USD", None, None)], "key string, year int, month int, currency string, amount double, status string")
    right = spark.createDataFrame([("A", 2026, 2, 4.5), ("C", 2026, 2, 1.25)], "key string, year int, month int, amount double")
    assert rows_of(rc.settlement_balance(left, right, "key", "key")) == [
        ("both", 2026, 1, "USD", 1, 5.0, 4.5), ("invoice_only", 2026, 2, None, 1, 0.0, 1.25), ("ledger_only", 2026, 1, "USD", 1, 0.0, 0.0)
    ]
    claims = spark.createDataFrame([("A", 1.1), ("A", 2.2), ("D", None)], "key string, amount double")
    found = rows_of(rc.shipment_dossier(left, right, claims, claims.limit(0)))
    assert found == [
        ("A", ["ledger", "invoice", "claims"], "x", 5.0, 4.5, 2, 3.3, None), ("B", ["ledger"], None, None, None, 0, None, None),
        ("C", ["invoice"], None, None, 1.25, 0, None, None), ("D", ["claims"], None, None, None, 1, None, None),
    ]
