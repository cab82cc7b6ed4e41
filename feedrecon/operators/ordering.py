"""Global positions and running totals without funnelling rows through one task.

A window with ``orderBy`` and no ``partitionBy`` sends every row to a single task. These helpers
instead range-partition the rows into slices, number or sum rows inside each slice, and add the
totals of the earlier slices. Only one row per slice meets in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.session import stored

_SLICE = "_slice"


def _slice_count(df: DataFrame, slices: int | None) -> int:
    if slices:
        return slices
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sliced(df: DataFrame, order: Sequence[Column], slices: int | None) -> DataFrame:
    ranged = df.repartitionByRange(_slice_count(df, slices), *order)
    # Stored, because every evaluation of a range partitioning samples bounds of its own.
    return stored(ranged.withColumn(_SLICE, F.spark_partition_id()), "slices")


def global_rank(df: DataFrame, order: Sequence[Column | str], name: str, slices: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order ``order``.

    The order must be total (break ties in the last columns), otherwise positions of tied rows are
    arbitrary.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranged = _sliced(df, order_cols, slices)
    local = ranged.withColumn("_pos", F.row_number().over(Window.partitionBy(_SLICE).orderBy(*order_cols)))
    sizes = ranged.groupBy(_SLICE).agg(F.count(F.lit(1)).alias("_size"))
    # One row per slice, so this single-task window is bounded by the slice count.
    offsets = sizes.select(
        _SLICE, (F.sum("_size").over(Window.orderBy(_SLICE)) - F.col("_size")).alias("_offset")
    )
    return local.join(F.broadcast(offsets), _SLICE).select(
        *[F.col(c) for c in df.columns], (F.col("_offset") + F.col("_pos")).cast("int").alias(name)
    )


def running_totals(df: DataFrame, order: str, values: Sequence[str], slices: int | None = None) -> DataFrame:
    """Replace each column of ``values`` by its running total in ascending ``order`` (unique)."""
    ranged = _sliced(df, [F.col(order)], slices)
    upto = Window.partitionBy(_SLICE).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        *[F.col(c) for c in df.columns if c not in values],
        _SLICE,
        *[F.sum(v).over(upto).alias(v) for v in values],
    )
    totals = ranged.groupBy(_SLICE).agg(*[F.sum(v).alias(v) for v in values])
    before = Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_SLICE, *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_off_{v}") for v in values])
    joined = local.join(F.broadcast(offsets), _SLICE)
    return joined.select(
        *[(F.col(c) + F.col(f"_off_{c}")).alias(c) if c in values else F.col(c) for c in df.columns]
    )
