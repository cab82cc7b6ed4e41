"""Deduplication into history and snapshot.

* History: within one (key, year, month) the row that arrived last wins whole, nulls included.
* Snapshot: per key, the history row of its latest (year, month) wins, whenever it arrived.

Both are top-1-per-group windows. Spark plans them with a partial group limit before the shuffle,
so a key that holds a large share of all rows is cut to one row per group in every map task
before anything moves across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.session import stored

# Arrival order of a sheet row: its delivery's position in load order, then its row in the sheet.
ARRIVAL = ("batch_key", "row_seq")


def keep_last_arrival(valid: DataFrame, keys: Sequence[str], arrival: Sequence[str] = ARRIVAL) -> DataFrame:
    """One row per (keys, year, month): the greatest ``arrival``; arrival columns are dropped."""
    w = Window.partitionBy("year", "month", *keys).orderBy(*[F.col(c).desc() for c in arrival])
    return valid.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", *arrival)


def latest_month_per_key(history: DataFrame, keys: Sequence[str], tie_break: Sequence[str] = ()) -> DataFrame:
    """One row per key: its row of greatest (year, month), then greatest ``tie_break`` columns."""
    order = [F.col("year").desc(), F.col("month").desc(), *[F.col(c).desc() for c in tie_break]]
    w = Window.partitionBy(*keys).orderBy(*order)
    return history.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def superseded_rows(valid: DataFrame, keys: Sequence[str], arrival: Sequence[str] = ARRIVAL) -> DataFrame:
    """Valid rows that lost to a later arrival of their (keys, year, month), with the winner's id.

    The winner per group is found by an aggregate (partial before the shuffle), stored, and joined
    back. Adaptive execution splits a join only between two plain shuffles, so without the stored
    copy all rows of a placeholder key would meet in one task.
    """
    group = [*keys, "year", "month"]
    ident = F.struct(*[F.col(c) for c in arrival], F.col("file_id"))
    winners = stored(valid.groupBy(*group).agg(F.max(ident).alias("_win")), "winners")
    rows = valid.select(*group, "file_id", *arrival).dropDuplicates(["file_id", "row_seq"])
    joined = rows.join(winners, group)
    lost = joined.where(F.struct(*[F.col(c) for c in arrival], F.col("file_id")) != F.col("_win"))
    return lost.select(
        "file_id",
        "row_seq",
        *keys,
        "year",
        "month",
        F.col("_win.file_id").alias("winner_file_id"),
        F.col("_win.row_seq").alias("winner_row_seq"),
    )


def snapshot_versions(valid: DataFrame, keys: Sequence[str], received: str) -> DataFrame:
    """Every version of each snapshot row with the span ``valid_from`` to ``valid_to`` in which it held.

    ``valid`` are valid rows with the time at which they were ``received``; rows received together take effect
    together. A version ends when any column changes; the last one has no ``valid_to``. Rows are
    first reduced to one for each key and arrival time, so a hot key has at most one row per delivery.
    """
    columns = [c for c in valid.columns if c not in (*ARRIVAL, "file_id", received)]
    order = F.struct("year", "month", received, *ARRIVAL)
    arrived = valid.groupBy(*keys, received).agg(
        F.max(order).alias("_order"), F.max_by(F.struct(*columns), order).alias("_row")
    )
    through = Window.partitionBy(*keys).orderBy(received)
    so_far = through.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = arrived.select(*keys, received, F.max_by("_row", "_order").over(so_far).alias("_row"))
    before = held.withColumn("_before", F.lag("_row").over(through))
    changed = before.where(~F.col("_row").eqNullSafe(F.col("_before")))
    ended = changed.withColumn("valid_to", F.lead(received).over(through))
    return ended.select("_row.*", F.col(received).alias("valid_from"), "valid_to")
