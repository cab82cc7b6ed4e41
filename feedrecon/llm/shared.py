"""Helpers that several corpus operators share."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.session import stored

__all__ = ["in_small_batches", "kept_by_worker", "number_within", "stored"]

BATCH_ROWS = 500


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, after telling Spark to hand Python few rows at a time, since texts can be very long."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return df


def kept_by_worker(name: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returned when this Python worker first asked for ``name``.

    The code of this package is sent with every task, so a variable of a module would start anew with
    each of them. Only what is registered with the interpreter lasts as long as the worker.
    """
    kept = sys.modules.setdefault("feedrecon_kept_by_worker", ModuleType("feedrecon_kept_by_worker"))
    if name not in vars(kept):
        vars(kept)[name] = make()
    return vars(kept)[name]


def number_within(df: DataFrame, groups: Sequence[str], keys: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: each row's 0-based, gapless position in its group.

    A group may hold any share of the rows. It is cut into slices by the hash of ``keys``; rows are
    numbered inside a slice, and the sizes of the earlier slices are added. Groups are never null.
    Rows equal in ``keys`` get positions in any order.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*keys), F.lit(slices)))
    sizes = sliced.groupBy(*groups, "_slice").agg(F.count(F.lit(1)).alias("_size"))
    upto = Window.partitionBy(*groups).orderBy("_slice")
    before = sizes.select(*groups, "_slice", (F.sum("_size").over(upto) - F.col("_size")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*groups, "_slice").orderBy(*keys)) - 1
    numbered = sliced.withColumn("_inside", inside).join(before, [*groups, "_slice"])
    return numbered.select(*[F.col(c) for c in df.columns], (F.col("_before") + F.col("_inside")).alias(name))
