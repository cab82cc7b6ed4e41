"""Reconciliation of two snapshots on their shared key.

Keys match by exact canonical text, in any month on either side: the month is never part of the
join. Every join here is an equi-join on one key column, so Spark can broadcast a side whose
measured size is small and sort-merge otherwise; both snapshots are unique on the key, so no key
is hot on this side of the pipeline.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SETTLED_STATUS = "No Difference"
LEFT_ONLY = "ledger_only"
RIGHT_ONLY = "invoice_only"
TOTAL_LABEL = "TOTAL"


def unsettled(status: Column, settled: str = SETTLED_STATUS) -> Column:
    """True unless the status is exactly the settled value; a missing status is unsettled."""
    return ~status.eqNullSafe(F.lit(settled))


def without_match(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key equals no key of ``right`` (an anti-join), all left columns."""
    keys = right.select(F.col(right_key).alias("_other_key"))
    return left.join(keys, left[left_key] == keys["_other_key"], "left_anti")


def unmatched_keys(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_label: str = LEFT_ONLY,
    right_label: str = RIGHT_ONLY,
) -> DataFrame:
    """Keys present on one side only, both directions at once: ``gap, key, year, month``.

    One full outer join of the two key sets replaces two anti-joins, so each snapshot is shuffled
    once. ``year`` and ``month`` are the unmatched row's own snapshot month.
    """
    lk = left.select(F.col(left_key).alias("_lk"), F.col("year").alias("_ly"), F.col("month").alias("_lm"))
    rk = right.select(F.col(right_key).alias("_rk"), F.col("year").alias("_ry"), F.col("month").alias("_rm"))
    both = lk.join(rk, lk["_lk"] == rk["_rk"], "full_outer").where(F.col("_lk").isNull() | F.col("_rk").isNull())
    left_side = F.col("_rk").isNull()
    return both.select(
        F.when(left_side, F.lit(left_label)).otherwise(F.lit(right_label)).alias("gap"),
        F.when(left_side, F.col("_lk")).otherwise(F.col("_rk")).alias("key"),
        F.when(left_side, F.col("_ly")).otherwise(F.col("_ry")).alias("year"),
        F.when(left_side, F.col("_lm")).otherwise(F.col("_rm")).alias("month"),
    )


def gap_counts(unmatched: DataFrame) -> DataFrame:
    """Unmatched keys per direction and month; months without gaps are absent."""
    return (
        unmatched.groupBy("gap", "year", "month")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("gap", "year", "month")
    )


def status_distribution(snapshot: DataFrame, month: int = 3, year: int | None = None, status: str = "status") -> DataFrame:
    """Rows per status in one calendar month (every year unless ``year``), plus a ``TOTAL`` row.

    A missing status is its own group. ``TOTAL`` is present even when no row qualifies. Ordered by
    count descending, ``TOTAL`` first on a tie, then status.
    """
    rows = snapshot.where(F.col("month") == month)
    if year is not None:
        rows = rows.where(F.col("year") == year)
    per_status = rows.groupBy(F.col(status).cast("string").alias("status")).agg(F.count(F.lit(1)).alias("n"))
    # Folding the few counts into one row gives a total even where no row qualifies.
    part = F.struct("status", "n", F.lit(False).alias("is_total"))
    total = F.struct(
        F.lit(TOTAL_LABEL).alias("status"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.lit(True).alias("is_total")
    )
    folded = per_status.agg(F.concat(F.collect_list(part), F.array(total)).alias("parts"))
    both = folded.select(F.inline("parts"))
    ordered = both.orderBy(F.col("n").desc(), F.col("is_total").desc(), F.col("status").asc_nulls_last())
    return ordered.drop("is_total")


def matched_months(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Keys on both sides with each side's snapshot month and ``month_diff`` (right minus left)."""
    lk = left.select(F.col(left_key).alias("key"), F.col("year").alias("ledger_year"), F.col("month").alias("ledger_month"))
    rk = right.select(F.col(right_key).alias("key"), F.col("year").alias("invoice_year"), F.col("month").alias("invoice_month"))
    both = lk.join(rk, "key")
    diff = (F.col("invoice_year") * 12 + F.col("invoice_month")) - (F.col("ledger_year") * 12 + F.col("ledger_month"))
    return both.withColumn("month_diff", diff.cast("int"))


def settlement_balance(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Amounts of both sides by match, month and currency: ``side, year, month, currency, keys, settled, invoiced``.

    Month and currency are those of the left row, or the right row's month and no currency where the left
    lacks the key. A missing amount adds nothing.
    """
    lk = left.select(F.col(left_key).alias("_lk"), F.struct("year", "month", "currency", "amount").alias("l"))
    rk = right.select(F.col(right_key).alias("_rk"), F.struct("year", "month", "amount").alias("r"))
    matched = lk.join(rk, lk["_lk"] == rk["_rk"], "full_outer")
    side = F.when(F.col("_rk").isNull(), LEFT_ONLY).when(F.col("_lk").isNull(), RIGHT_ONLY).otherwise("both")
    groups = [
        side.alias("side"),
        F.coalesce("l.year", "r.year").alias("year"),
        F.coalesce("l.month", "r.month").alias("month"),
        F.col("l.currency").alias("currency"),
    ]

    def total(amount: str) -> Column:
        return F.round(F.coalesce(F.sum(amount), F.lit(0.0)), 2)

    return matched.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("keys"), total("l.amount").alias("settled"), total("r.amount").alias("invoiced")
    )


def shipment_dossier(ledger: DataFrame, invoices: DataFrame, claims: DataFrame, returns: DataFrame) -> DataFrame:
    """What each source says about every shipment that any of them knows.

    Each table comes with its shipment id as ``key`` and its ``amount``, the ledger also with ``status``. All
    but the claims have one row per key; claims are counted and added up. All rows meet in one shuffle.
    """
    tables = {"ledger": ledger, "invoice": invoices, "claims": claims, "returns": returns}
    tagged = [
        df.select("key", F.lit(name).alias("source"), "amount", F.col("status") if name == "ledger" else F.lit(None).cast("string").alias("status"))
        for name, df in tables.items()
    ]
    rows = reduce(DataFrame.unionByName, tagged)

    def of(source: str, value: str = "amount") -> Column:
        return F.when(F.col("source") == source, F.col(value))

    has = [F.when(F.count_if(F.col("source") == name) > 0, F.lit(name)) for name in tables]
    return rows.groupBy("key").agg(
        F.array_compact(F.array(*has)).alias("sources"),
        F.max("status").alias("status"),
        F.max(of("ledger")).alias("settled"),
        F.max(of("invoice")).alias("invoiced"),
        F.count_if(F.col("source") == "claims").alias("claims"),
        F.round(F.sum(of("claims")), 2).alias("claimed"),
        F.max(of("returns")).alias("returned"),
    )
