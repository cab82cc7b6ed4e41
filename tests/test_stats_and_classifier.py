import random

from pyspark.sql import functions as F

from feedrecon.operators.stats import heavy_hitters, top_keys
from feedrecon.plans import classify


def test_heavy_hitters_bounds(spark):
    # Made-up keys: one holds 30% of rows, one 2%, one 0.7%, the rest are unique.
    keys = ["HOT"] * 3000 + ["WARM"] * 200 + ["MILD"] * 70 + [f"k{i}" for i in range(6730)]
    random.Random(7).shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(7)
    got = {r.key: r.share for r in heavy_hitters(df, F.col("key"), 0.01).collect()}
    assert set(got) >= {"HOT", "WARM"}
    assert all(not k.startswith("k") for k in got)
    assert abs(got["HOT"] - 0.30) <= 0.30 * 0.05
    assert abs(got["WARM"] - 0.02) <= 0.02 * 0.05


def test_top_keys_ties_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), ("a",), ("b",)], "key string")
    got = [(r["rank"], r.key, r.n) for r in top_keys(df, "key", 2).collect()]
    assert sorted(got) == [(1, "a", 2), (2, "b", 2)]


def test_classifier_learns_a_clear_rule(spark):
    # Made-up shipments: the status follows the sign of the amount difference.
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        diff = rng.uniform(-5, 5)
        status = "Overcharge" if diff > 1 else "Undercharge" if diff < -1 else "No Difference"
        rows.append((f"K{i}", status, 10.0 + diff, 10.0, diff, 1.0, 1.0, 0.0, "c", "USD", "test" if i % 5 == 0 else "train"))
    df = spark.createDataFrame(
        rows,
        "key string, status string, ledger_amount double, invoice_amount double, amount_diff double, weight double, "
        "pieces double, month_lag double, carrier string, currency string, split string",
    )
    model = classify.fit(df.where(F.col("split") == "train"))
    test = classify.predict(model, df.where(F.col("split") == "test"))
    accuracy = test.agg(F.avg((F.col("status") == F.col("predicted")).cast("double"))).first()[0]
    assert accuracy > 0.9
