"""A store kept between runs, and keys of several columns. Deliveries and rows are made up for the tests."""

import datetime as dt

import pytest

from feedrecon.__main__ import main
from feedrecon.plans import jobs


@pytest.fixture()
def folder(spark, scratch) -> str:
    """A feed folder whose ledger is keyed by two columns; its second delivery comes first by name."""
    header = ["parcel", "leg", "period", "status"]
    tables = {
        "feed_files": (
            [(1, "ledger b.xlsx", dt.datetime(2026, 1, 5), header), (2, "ledger a.xlsx", dt.datetime(2026, 8, 5), header)],
            "file_id long, file_name string, received_at timestamp_ntz, header array<string>",
        ),
        "ledger_lines": (
            [
                (1, 1, "P", "1", "202601", "first"),
                (1, 2, "P", "2", "202601", "first"),
                (1, 3, "P", None, "202601", "no leg"),
                (2, 1, "P", "1", "202601", "second"),
                (2, 2, "P", "3", "202602", "second"),
            ],
            "file_id long, row_seq long, parcel string, leg string, period string, status string",
        ),
        "invoice_lines": ([], "file_id long, row_seq long, waybill string, day string"),
        "source_specs": (
            [("ledger", 1, "ledger", ["parcel", "leg"], "period", "YYYYMM", 0), ("invoice", 2, "invoice", ["waybill"], "day", None, 0)],
            "source_name string, route_order int, file_pattern string, key_columns array<string>, date_column string, "
            "date_format string, sheet_index int",
        ),
        "key_pairs": (
            [("p", "ledger", "parcel", "invoice", "waybill")],
            "pair_name string, left_source string, left_key string, right_source string, right_key string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/feeds/{name}.parquet")
    return f"{scratch}/feeds"


def test_saved_sql_runs_from_the_command_line(spark, folder, scratch):
    with open(f"{scratch}/saved.sql", "w") as file:
        file.write("SELECT count(*) AS n FROM ledger_history;\n")
    assert main(["update_store", folder, "--store", f"{scratch}/store"]) == 0
    query = ["query_store", folder, "--store", f"{scratch}/store", "--sql-file", f"{scratch}/saved.sql"]
    assert main([*query, "--output", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").first().n == 3
    with pytest.raises(SystemExit):
        main(["update_store", folder])


def test_all_columns_of_a_key_count(spark, folder):
    hot = {(r.key, r.n) for r in jobs.hot_keys(spark, folder).collect()}
    assert hot == {('["P","1"]', 2), ('["P","2"]', 1), ('["P","3"]', 1)}
    assert {r.parcel_leg for r in jobs.approx_hot_keys(spark, folder).collect()} == {key for key, _ in hot}
    changes = {(r.parcel, r.leg): r.change for r in jobs.snapshot_changes(spark, folder).collect()}
    assert changes == {("P", "1"): "update", ("P", "3"): "insert"}
    assert {r.raw_key for r in jobs.key_to_string(spark, folder).collect()} == {"P", "1", "2", "3"}
