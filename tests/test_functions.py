import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrecon.functions.dates import parse_day_first, parse_inferred, parse_yyyymm
from feedrecon.functions.keys import canonical_key, loose_key


def _parse(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return {r["v"]: r["p"] for r in df.select("v", fn(F.col("v")).alias("p")).collect()}


def test_parse_yyyymm(spark):
    got = _parse(spark, parse_yyyymm, [" 202305 ", "\t202312", "202305.0", "2023-05", "20235", "202313", "202300", "n/a", "", None])
    assert got[" 202305 "] == dt.datetime(2023, 5, 1)
    assert got["\t202312"] == dt.datetime(2023, 12, 1)
    for bad in ["202305.0", "2023-05", "20235", "202313", "202300", "n/a", "", None]:
        assert got[bad] is None, bad


def test_parse_day_first(spark):
    values = ["15-03-2026", "5-3-2026", "15/03/2026", "15.03.2026", "2026-03-15", "15-03-2026 14:05",
              "01-05-2026", " 01-05-2026 ", "15-03-2026 7:05:09", "30-02-2026", "00-00-0000", "46096",
              "pendiente", "", "15-03/2026", "15-03-2026 24:00", None]
    got = _parse(spark, parse_day_first, values)
    assert got["15-03-2026"] == dt.datetime(2026, 3, 15)
    assert got["5-3-2026"] == dt.datetime(2026, 3, 5)
    assert got["15/03/2026"] == got["15.03.2026"] == got["2026-03-15"] == dt.datetime(2026, 3, 15)
    assert got["15-03-2026 14:05"] == dt.datetime(2026, 3, 15, 14, 5)
    assert got["15-03-2026 7:05:09"] == dt.datetime(2026, 3, 15, 7, 5, 9)
    assert got["01-05-2026"] == got[" 01-05-2026 "] == dt.datetime(2026, 5, 1)
    for bad in ["30-02-2026", "00-00-0000", "46096", "pendiente", "", "15-03/2026", "15-03-2026 24:00", None]:
        assert got[bad] is None, bad


def test_parse_inferred_is_month_first(spark):
    got = _parse(spark, parse_inferred, ["05-03-2026", "15-03-2026", "2026-03-15 10:00"])
    assert got["05-03-2026"] == dt.datetime(2026, 5, 3)
    assert got["15-03-2026"] is None
    assert got["2026-03-15 10:00"] == dt.datetime(2026, 3, 15, 10, 0)


def test_canonical_key_text(spark):
    df = spark.createDataFrame([("700012345678.0",), ("007",), ("T003",), ("7001 ",), ("12.50",), ("1.00",)], "k string")
    got = {r["k"]: r["c"] for r in df.select("k", canonical_key(F.col("k")).alias("c")).collect()}
    assert got == {"700012345678.0": "700012345678", "007": "007", "T003": "T003", "7001 ": "7001 ", "12.50": "12.50", "1.00": "1"}


def test_canonical_key_numbers(spark):
    df = spark.createDataFrame([(123.0, 123), (12345678901.0, 7)], "d double, l long")
    row = df.select(
        canonical_key(F.col("d"), T.DoubleType()).alias("d"), canonical_key(F.col("l"), T.LongType()).alias("l")
    ).collect()
    assert [r["d"] for r in row] == ["123", "12345678901"]
    assert [r["l"] for r in row] == ["123", "7"]


def test_loose_key(spark):
    df = spark.createDataFrame([(" lx001cn ",), ("700.0",), ("A.0",)], "k string")
    assert [r[0] for r in df.select(loose_key(F.col("k"))).collect()] == ["LX001CN", "700", "A.0"]


def test_a_trailing_line_break_is_not_ignored(spark):
    df = spark.createDataFrame([("202305\n", "700.0\n")], "period string, key string")
    row = df.select(parse_yyyymm(F.col("period")).alias("p"), canonical_key(F.col("key")).alias("k")).first()
    assert row.p is None and row.k == "700.0\n"
