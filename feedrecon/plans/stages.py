"""The load pipeline as lazy DataFrames: deliveries, valid rows, history, snapshot.

Nothing here writes; the storing jobs in ``feedrecon.plans.ingest`` materialise these plans. One
plan covers all deliveries of a run: keep-last is associative, so a single job over every file
gives the same history as loading the files one by one in load order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.operators.consolidate import ARRIVAL, keep_last_arrival, latest_month_per_key
from feedrecon.operators.validate import REASON, reject_counts, valid_only
from feedrecon.sources.inbox import NAME_ORDER, routed_deliveries
from feedrecon.sources.sheets import classified_rows, sheet_reasons
from feedrecon.sources.tables import Feeds


def deliveries(feeds: Feeds, ranked: bool = False, order: tuple[str, ...] = NAME_ORDER) -> DataFrame:
    """Discovered inbox files with load order, routed source and header check."""
    return routed_deliveries(feeds.files, feeds.sources, ranked, order)


def classified(feeds: Feeds, source: str, delivered: DataFrame | None = None) -> DataFrame:
    """Rows of accepted deliveries of ``source`` with the row rules applied."""
    spec = feeds.spec(source)
    return classified_rows(feeds.lines[source], delivered if delivered is not None else deliveries(feeds), spec)


def valid_rows(feeds: Feeds, source: str, delivered: DataFrame | None = None) -> DataFrame:
    """Valid rows of ``source`` (every copy of a repeated sheet row included), with arrival order."""
    return valid_only(classified(feeds, source, delivered))


def _top_valid(ranked: DataFrame) -> DataFrame:
    return ranked.where(F.col(REASON).isNull()).drop(REASON)


def history(feeds: Feeds, source: str, delivered: DataFrame | None = None) -> DataFrame:
    """One row per (key, year, month): the last arrival, all columns; arrival columns dropped.

    Rejected rows never share a group with valid ones (their key or month is null), so they are
    dropped after the window. Filtering first would let the optimizer copy the date parse into
    the join condition and evaluate it twice per row.
    """
    rows = classified(feeds, source, delivered).drop("file_id")
    return _top_valid(keep_last_arrival(rows, feeds.spec(source).key_columns))


def snapshot(feeds: Feeds, source: str, delivered: DataFrame | None = None) -> DataFrame:
    """One row per key from its latest month in the history.

    The history row of a key's latest month is that month's last arrival, so the snapshot is the
    top row per key in (year, month, arrival) order, taken straight from the sheet rows: one
    shuffle instead of one for the history and another for the snapshot. A row with a bad date
    sorts after every dated row of its key and is dropped after the window.
    """
    rows = classified(feeds, source, delivered).drop("file_id")
    keys = feeds.spec(source).key_columns
    return _top_valid(latest_month_per_key(rows, keys, tie_break=ARRIVAL).drop(*ARRIVAL))


def _chosen(feeds: Feeds, sources: tuple[str, ...] | None):
    return [s for s in feeds.sources if sources is None or s.name in sources]


def rejects(feeds: Feeds, delivered: DataFrame | None = None, sources: tuple[str, ...] | None = None) -> DataFrame:
    """Per routed delivery of every source: rows read, file rejected, null keys, bad dates, valid."""
    delivered = delivered if delivered is not None else deliveries(feeds)
    routed = delivered.where(F.col("source").isNotNull())
    sheets = None
    for spec in _chosen(feeds, sources):
        part = sheet_reasons(feeds.lines[spec.name], routed, spec).select("file_id", "row_seq", REASON)
        sheets = part if sheets is None else sheets.unionByName(part)
    return reject_counts(sheets, routed)


def reject_rows(feeds: Feeds, delivered: DataFrame | None = None, sources: tuple[str, ...] | None = None) -> DataFrame:
    """Every sheet row of a routed delivery that does not reach history, with its reason."""
    delivered = delivered if delivered is not None else deliveries(feeds)
    routed = delivered.where(F.col("source").isNotNull())
    out = None
    for spec in _chosen(feeds, sources):
        part = (
            sheet_reasons(feeds.lines[spec.name], routed, spec)
            .where(F.col(REASON).isNotNull())
            .dropDuplicates(["file_id", "row_seq"])
            .select(
                F.lit(spec.name).alias("source"),
                "file_id",
                "row_seq",
                F.col(REASON).alias("reason"),
                "raw_key",
                "raw_date",
            )
        )
        out = part if out is None else out.unionByName(part)
    return out
