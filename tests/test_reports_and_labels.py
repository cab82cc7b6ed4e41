from feedrecon.functions.labels import group_labels


def test_labels_distinct_and_prefix(spark):
    long_a = "x" * 31 + "A"
    long_b = "x" * 31 + "B"
    df = spark.createDataFrame([(v,) for v in ["short", long_a, long_b, None, "NULL", "y" * 40]], "v string")
    got = {r.value: r.label for r in group_labels(df, "v").collect()}
    assert got["short"] == "short"
    assert got["y" * 40] == "y" * 31
    assert got["NULL"] == "NULL"
    assert got[None] != "NULL"
    assert got[long_a] != got[long_b]
    assert all(len(v) <= 31 for v in got.values())
    assert len(set(got.values())) == len(got)
    assert got[long_a].startswith("x" * 10)
