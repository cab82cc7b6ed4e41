"""Key and amount statistics: exact top keys, heavy hitters, distinct counts, quantiles.

The exact top-k counts every key with partial aggregation before the shuffle. The heavy-hitter
summary goes further: each partition keeps only the keys above a small share of its own rows, so
what crosses the network is bounded by ``1 / min_fraction`` rows per partition, whatever the
number of distinct keys.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Python tasks receive this module's code with their functions, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Part of the asked share below which a key's count is dropped from a partition's summary.
SUMMARY_FRACTION = 0.01


def top_keys(rows: DataFrame, key: str, k: int, group: str | None = None) -> DataFrame:
    """The ``k`` most frequent values of ``key`` (per ``group``), with count, share and rank.

    Ties are broken by key in code-point order. Counts are partial-aggregated per partition, and
    the top-k per group is limited on the map side as well.
    """
    groups = [group] if group else [F.lit("").alias("_all")]
    counts = rows.groupBy(*groups, key).agg(F.count(F.lit(1)).alias("n"))
    names = [group] if group else ["_all"]
    totals = counts.groupBy(*names).agg(F.sum("n").alias("_total"))
    w = Window.partitionBy(*names).orderBy(F.col("n").desc(), F.col(key).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    joined = ranked.join(totals, names)
    out = [group] if group else []
    return joined.select(*out, F.col("rank").cast("int"), key, "n", (F.col("n") / F.col("_total")).alias("share"))


def _merged(counts: list[pa.Table]) -> pa.Table:
    summed = pa.concat_tables(counts).group_by("key").aggregate([("n", "sum")])
    return summed.select(["key", "n_sum"]).rename_columns(["key", "n"])


def _partition_summary(min_fraction: float):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows, merged = [], 0, 0
        for batch in batches:
            found = pc.value_counts(batch.column(0))
            counts.append(pa.table({"key": found.field("values"), "n": found.field("counts")}))
            rows += len(batch)
            # Merging whenever the counts have doubled keeps both memory and work in proportion to the keys.
            if sum(map(len, counts)) > 2 * merged:
                counts = [_merged(counts)]
                merged = len(counts[0])
        if not counts:
            return
        summary = _merged(counts).combine_chunks().to_batches()
        if not summary:
            return
        values, n = summary[0].columns
        keep = pc.greater_equal(n, max(1.0, rows * min_fraction))
        yield pa.RecordBatch.from_arrays(
            [pc.filter(values, keep), pc.cast(pc.filter(n, keep), pa.int64()), pa.nulls(int(pc.sum(keep).as_py() or 0), pa.int64())],
            names=["key", "n", "rows"],
        )
        yield pa.RecordBatch.from_arrays(
            [pa.array([None], pa.string()), pa.array([0], pa.int64()), pa.array([rows], pa.int64())],
            names=["key", "n", "rows"],
        )

    return summarise


def heavy_hitters(rows: DataFrame, key: Column, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of ``rows`` (approximately), with their estimated share.

    Each partition reports its keys with at least a hundredth of ``min_share`` of its rows; the
    estimate of a key sums what the partitions reported, so it undercounts by at most that much.
    Every key with the true share ``min_share`` or more is reported, and none below 0.99 of it.
    """
    min_fraction = min_share * SUMMARY_FRACTION
    keys = rows.select(key.cast("string").alias("key")).where(F.col("key").isNotNull())
    summary = keys.mapInArrow(_partition_summary(min_fraction), "key string, n long, rows long")
    # Each partition reports its row count once, on a row without key; the grand total is one row.
    counted = summary.groupBy("key").agg(F.sum("n").alias("n"), F.sum("rows").alias("rows"))
    total = counted.where(F.col("key").isNull()).select(F.lit(1).alias("_one"), F.col("rows").alias("_total"))
    counts = counted.where(F.col("key").isNotNull()).withColumn("_one", F.lit(1))
    joined = counts.join(F.broadcast(total), "_one")
    share = F.col("n") / F.col("_total")
    return joined.where(share >= min_share - min_fraction).select("key", share.alias("share"))
