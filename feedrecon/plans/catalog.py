"""SQL names for the stored sources, and running saved or ad-hoc SQL over them.

Each source is exposed as a temporary view named after it: its snapshot when one is stored, else
its history reduced to the latest month per key, else no view at all. ``<source>_history`` exposes
the raw history. Views that an earlier load registered for a source are dropped first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.operators.consolidate import latest_month_per_key
from feedrecon.operators.reconcile import LEFT_ONLY, RIGHT_ONLY
from feedrecon.sources.store import Store
from feedrecon.specs import ReconSpec


def register_views(spark: SparkSession, store: Store, sources: Iterable[str]) -> DataFrame:
    """Register one view per source (and its history); returns ``view_name, origin`` per view."""
    registered, state = [], store.state()
    for name in sources:
        for view in (name, f"{name}_history"):
            spark.catalog.dropTempView(view)
        if name not in state or not state[name].months:
            continue
        history = store.history(name, state)
        if state[name].snapshot:
            store.snapshot(name, state).createOrReplaceTempView(name)
            registered.append((name, "snapshot"))
        else:
            latest_month_per_key(history, state[name].keys).createOrReplaceTempView(name)
            registered.append((name, "history"))
        history.createOrReplaceTempView(f"{name}_history")
        registered.append((f"{name}_history", "history"))
    return spark.createDataFrame(registered, "view_name string, origin string")


def view_sizes(spark: SparkSession, views: DataFrame) -> DataFrame:
    """Row count of every registered view, computed by Spark, one small row per view."""
    names = [r["view_name"] for r in views.collect()]
    parts = [
        spark.table(n).agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("view_name"), "n") for n in names
    ]
    if not parts:
        return spark.createDataFrame([], "view_name string, origin string, n bigint")
    sizes = parts[0]
    for p in parts[1:]:
        sizes = sizes.unionByName(p)
    return views.join(sizes, "view_name").select("view_name", "origin", "n")


def gap_count_sql(pair: ReconSpec) -> str:
    """SQL over the views of a key pairing: keys on one side only, by direction and month."""
    return f"""
        WITH sides AS (
            SELECT l.`{pair.left_key}` AS in_left, r.`{pair.right_key}` AS in_right,
                   coalesce(l.year, r.year) AS year, coalesce(l.month, r.month) AS month
            FROM `{pair.left_source}` l FULL JOIN `{pair.right_source}` r ON l.`{pair.left_key}` = r.`{pair.right_key}`
        )
        SELECT if(in_right IS NULL, '{LEFT_ONLY}', '{RIGHT_ONLY}') AS gap, year, month, count(*) AS n
        FROM sides WHERE in_left IS NULL OR in_right IS NULL
        GROUP BY ALL ORDER BY gap, year, month
    """


def run_sql(spark: SparkSession, text: str, **params) -> DataFrame:
    """Run SQL text over the registered views, with named parameters (``:name``)."""
    return spark.sql(text, args=params or None)
