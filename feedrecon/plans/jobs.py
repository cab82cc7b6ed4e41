"""Jobs over a feed folder: each takes ``(spark, folder)`` and returns a DataFrame.

Jobs that store tables (histories, snapshots, reports) write into a fresh run folder below the
cluster's shared checkpoint folder and return what they stored, read back. Analytical jobs build
one lazy plan from the raw tables to the answer.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.functions.dates import parse_day_first, parse_inferred, parse_yyyymm
from feedrecon.functions.keys import canonical_key, key_text, loose_key
from feedrecon.functions.labels import group_labels
from feedrecon.operators import reconcile as rc
from feedrecon.operators.consolidate import superseded_rows
from feedrecon.operators.ordering import global_rank, running_totals
from feedrecon.plans import catalog, reports, stages
from feedrecon.plans.ingest import load
from feedrecon.session import new_run_dir, run_stamp
from feedrecon.sources.inbox import header_failures, schema_drift
from feedrecon.sources.sheets import routed_rows
from feedrecon.sources.store import SourceState, Store, months_filter, write_table
from feedrecon.sources.tables import Feeds, read_feeds
from feedrecon.specs import SourceSpec

DEFAULT_CUTOFF = _dt.datetime(2026, 7, 1, 0, 0, 0)
DEFAULT_AS_OF = _dt.datetime(2025, 12, 31, 23, 59, 59)


def _feeds(spark: SparkSession, folder: str) -> Feeds:
    return read_feeds(spark, folder)


def _left(feeds: Feeds) -> SourceSpec:
    """The source on the left of the key pairing (the settlement ledger)."""
    return feeds.spec(feeds.pair.left_source)


def _right(feeds: Feeds) -> SourceSpec:
    """The source on the right of the key pairing (the invoices)."""
    return feeds.spec(feeds.pair.right_source)


def _sides(feeds: Feeds) -> tuple[str, str, str, str]:
    p = feeds.pair
    return p.left_source, p.left_key, p.right_source, p.right_key


def _snapshots(feeds: Feeds) -> tuple[DataFrame, DataFrame, str, str]:
    left, lkey, right, rkey = _sides(feeds)
    delivered = stages.deliveries(feeds)
    return stages.snapshot(feeds, left, delivered), stages.snapshot(feeds, right, delivered), lkey, rkey


def _received_before(moment: _dt.datetime) -> Column:
    return F.col("received_at") < F.lit(moment).cast("timestamp_ntz")


def _received_upto(moment: _dt.datetime) -> Column:
    return F.col("received_at") <= F.lit(moment).cast("timestamp_ntz")


# --------------------------------------------------------------------------- inbox


def file_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries in load order: ``.xlsx`` files ranked by file name code points, then id."""
    return stages.deliveries(_feeds(spark, folder), ranked=True).select("file_id", "file_name", "batch_seq")


def source_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Each discovered delivery with the first source whose pattern its name contains, or null."""
    return stages.deliveries(_feeds(spark, folder)).select("file_id", "file_name", "source")


def required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Routed deliveries whose header lacks a key or date column, naming what is missing."""
    return header_failures(stages.deliveries(_feeds(spark, folder)))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and header column: deliveries having it, lacking it, first and last load rank."""
    return schema_drift(stages.deliveries(_feeds(spark, folder), ranked=True))


def _valid_sheet_months(feeds: Feeds, delivered: DataFrame) -> DataFrame:
    """Distinct valid sheet rows of every source as ``file_id, row_seq, source, key, year, month``."""
    out = None
    for spec in feeds.sources:
        rows = stages.valid_rows(feeds, spec.name, delivered).select(
            "file_id", "row_seq", F.lit(spec.name).alias("source"), key_text(spec.key_columns).alias("key"), "year", "month"
        )
        out = rows if out is None else out.unionByName(rows)
    return out.dropDuplicates(["source", "file_id", "row_seq"])


def period_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per routed delivery and month: how many of its distinct valid sheet rows fall in it."""
    feeds = _feeds(spark, folder)
    valid = _valid_sheet_months(feeds, stages.deliveries(feeds))
    return valid.groupBy("file_id", "source", "year", "month").agg(F.count(F.lit(1)).alias("n"))


def delivery_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One line per routed delivery: source, load rank, arrival, valid rows and months touched."""
    feeds = _feeds(spark, folder)
    delivered = stages.deliveries(feeds, ranked=True)
    valid = _valid_sheet_months(feeds, delivered)
    per_month = valid.groupBy("file_id", "year", "month").agg(F.count(F.lit(1)).alias("n"))
    period = F.col("year") * 100 + F.col("month")
    per_file = per_month.groupBy("file_id").agg(
        F.sum("n").alias("valid"),
        F.count(F.lit(1)).alias("months"),
        F.min(period).alias("first_period"),
        F.max(period).alias("last_period"),
    )
    routed = delivered.where(F.col("source").isNotNull())
    return routed.join(per_file, "file_id", "left").select(
        "file_id",
        "file_name",
        "source",
        F.col("batch_seq").cast("int"),
        "received_at",
        F.coalesce(F.col("valid"), F.lit(0)).cast("bigint").alias("valid"),
        F.coalesce(F.col("months"), F.lit(0)).cast("int").alias("months"),
        F.col("first_period").cast("int"),
        F.col("last_period").cast("int"),
    )


# --------------------------------------------------------------------------- row rules


def parse_yyyymm_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct settlement-month text of the ledger with its parsed month start."""
    feeds = _feeds(spark, folder)
    date = _left(feeds).date_column
    lines = feeds.lines[_left(feeds).name]
    return lines.select(date).distinct().select(date, parse_yyyymm(F.col(date)).alias("period"))


def parse_day_first_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct invoice date text parsed day first."""
    feeds = _feeds(spark, folder)
    date = _right(feeds).date_column
    lines = feeds.lines[_right(feeds).name]
    return lines.select(date).distinct().select(date, parse_day_first(F.col(date)).alias("parsed"))


def parse_inferred_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct invoice date text parsed as a source without a configured format."""
    feeds = _feeds(spark, folder)
    date = _right(feeds).date_column
    lines = feeds.lines[_right(feeds).name]
    return lines.select(date).distinct().select(date, parse_inferred(F.col(date)).alias("parsed"))


def key_to_string(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw key of both sources with its canonical text."""
    feeds = _feeds(spark, folder)
    raw = None
    for spec in feeds.sources:
        for column in spec.key_columns:
            keys = feeds.lines[spec.name].select(F.col(column).cast("string").alias("raw_key"))
            raw = keys if raw is None else raw.unionByName(keys)
    distinct = raw.where(F.col("raw_key").isNotNull()).distinct()
    return distinct.select("raw_key", canonical_key(F.col("raw_key")).alias("canonical"))


def _has_key(spec: SourceSpec) -> Column:
    return reduce(Column.__and__, [F.col(k).isNotNull() for k in spec.key_columns])


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows of accepted ledger deliveries that have a key, with the key as given."""
    feeds = _feeds(spark, folder)
    spec = _left(feeds)
    rows = routed_rows(feeds.lines[spec.name], stages.deliveries(feeds), spec)
    kept = rows.where(_has_key(spec))
    return kept.select("file_id", "row_seq", *spec.key_columns).dropDuplicates(["file_id", "row_seq"])


def drop_bad_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a key whose settlement month parses, with the parsed month."""
    feeds = _feeds(spark, folder)
    spec = _left(feeds)
    valid = stages.valid_rows(feeds, spec.name)
    return valid.select("file_id", "row_seq", F.col(spec.date_column).alias("period")).dropDuplicates(["file_id", "row_seq"])


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ledger sheet rows of all deliveries stacked by column name, before deduplication.

    Columns a delivery's header lacks are null. A verbatim repeat of a sheet row counts once.
    """
    feeds = _feeds(spark, folder)
    valid = stages.valid_rows(feeds, _left(feeds).name).drop("batch_key")
    return valid.dropDuplicates(["file_id", "row_seq"])


def reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per routed delivery: rows read, rejected whole or not, null keys, bad dates, valid rows."""
    return stages.rejects(_feeds(spark, folder))


def reject_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of every rejected sheet row, stored with its load and read back."""
    feeds = _feeds(spark, folder)
    store = load(spark, feeds, new_run_dir(spark, "reject_rows"))
    return reduce(DataFrame.unionByName, [store.quarantine(spec.name) for spec in feeds.sources])


def duplicate_keys_in_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Keys on two or more distinct valid sheet rows of one delivery, with their months."""
    feeds = _feeds(spark, folder)
    valid = _valid_sheet_months(feeds, stages.deliveries(feeds))
    per_month = valid.groupBy("source", "file_id", "key", "year", "month").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_month.groupBy("source", "file_id", "key").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).cast("int").alias("months")
    )
    return per_key.where(F.col("rows") >= 2).select("source", "file_id", "key", F.col("rows").cast("bigint"), "months")


def superseded(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ledger rows that lost to a later arrival of their key and month, with the winner."""
    feeds = _feeds(spark, folder)
    spec = _left(feeds)
    return superseded_rows(stages.valid_rows(feeds, spec.name), spec.key_columns)


# --------------------------------------------------------------------------- storing loads


def _load_side(spark: SparkSession, folder: str, side: Callable[[Feeds], SourceSpec], job: str) -> tuple[Store, str]:
    """Load all deliveries of one source into a store of its own."""
    feeds = _feeds(spark, folder)
    source = side(feeds).name
    return load(spark, feeds, new_run_dir(spark, job), sources=(source,)), source


def _stored_history(spark: SparkSession, folder: str, side: Callable[[Feeds], SourceSpec], job: str) -> DataFrame:
    store, source = _load_side(spark, folder, side, job)
    return store.history(source)


def _stored_snapshot(spark: SparkSession, folder: str, side: Callable[[Feeds], SourceSpec], job: str) -> DataFrame:
    store, source = _load_side(spark, folder, side, job)
    return store.snapshot(source)


def ingest_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Load every ledger delivery into the month history; returns the stored history."""
    return _stored_history(spark, folder, _left, "ingest_ledger")


def ingest_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Load every invoice delivery into the month history; returns the stored history."""
    return _stored_history(spark, folder, _right, "ingest_invoice")


def ledger_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ledger and rebuild its snapshot; returns the stored snapshot."""
    return _stored_snapshot(spark, folder, _left, "ledger_snapshot")


def invoice_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Load the invoices and rebuild their snapshot; returns the stored snapshot."""
    return _stored_snapshot(spark, folder, _right, "invoice_snapshot")


def partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ledger history under ``year=YYYY/month=MM`` and read it back from the folders."""
    return _stored_history(spark, folder, _left, "partitioned_write")


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored ledger snapshot back from Parquet."""
    return _stored_snapshot(spark, folder, _left, "parquet_scan")


def lineage_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored ledger history row with the path of the data file holding it."""
    store, source = _load_side(spark, folder, _left, "lineage_scan")
    return store.history(source, files=True).drop("file_size")


def hive_partition_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored invoice history with year and month taken from the folder names."""
    return _stored_history(spark, folder, _right, "hive_partition_scan")


def period_slice(spark: SparkSession, folder: str, year: int = 2026, month: int = 3) -> DataFrame:
    """Stored ledger history rows of one year and month; only that month's folder is read."""
    store, source = _load_side(spark, folder, _left, "period_slice")
    return store.history(source, months=[(year, month)])


def _load_all(spark: SparkSession, feeds: Feeds, job: str) -> Store:
    return load(spark, feeds, new_run_dir(spark, job))


def ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load all sources in one run; stored history rows and distinct keys per source and month."""
    feeds = _feeds(spark, folder)
    store = _load_all(spark, feeds, "ingest_batch")
    parts = []
    for spec in feeds.sources:
        counts = store.history(spec.name).groupBy("year", "month").agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct(*spec.key_columns).alias("keys")
        )
        parts.append(counts.select(F.lit(spec.name).alias("source"), "year", "month", "n", "keys"))
    return reduce(DataFrame.unionByName, parts)


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot and history rows of each source after a full load."""
    feeds = _feeds(spark, folder)
    store = _load_all(spark, feeds, "row_count")
    parts = []
    for spec in feeds.sources:
        tables = {"snapshot_rows": store.snapshot(spec.name), "history_rows": store.history(spec.name)}
        counts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(what).alias("what"), "n") for what, df in tables.items()]
        # Two labelled counts folded into one row by a global aggregate.
        row = counts[0].unionByName(counts[1]).agg(*[F.max(F.when(F.col("what") == what, F.col("n"))).alias(what) for what in tables])
        parts.append(row.select(F.lit(spec.name).alias("source"), *tables))
    return reduce(DataFrame.unionByName, parts)


def source_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register each source's view after a full load; row count of every registered view."""
    feeds = _feeds(spark, folder)
    store = _load_all(spark, feeds, "source_views")
    return catalog.view_sizes(spark, catalog.register_views(spark, store, [s.name for s in feeds.sources]))


def sql_query(spark: SparkSession, folder: str, text: str | None = None) -> DataFrame:
    """Run SQL over the source views after a full load; the saved gap count by default."""
    feeds = _feeds(spark, folder)
    store = _load_all(spark, feeds, "sql_query")
    catalog.register_views(spark, store, [s.name for s in feeds.sources])
    for spec in feeds.sources:
        if not spark.catalog.tableExists(spec.name):
            store.snapshot(spec.name).createOrReplaceTempView(spec.name)
    return catalog.run_sql(spark, text or catalog.gap_count_sql(feeds.pair))


def _two_runs(
    spark: SparkSession, feeds: Feeds, job: str, cutoff: _dt.datetime, sources: tuple[str, ...]
) -> tuple[Store, dict[str, SourceState]]:
    """Run 1 loads the deliveries received before ``cutoff``, run 2 the others.

    Returns the store and its state between the runs, which stays readable.
    """
    root = new_run_dir(spark, job)
    store = load(spark, feeds.restrict(_received_before(cutoff)), root, sources)
    between = store.state()
    load(spark, feeds.restrict(~_received_before(cutoff)), root, sources)
    return store, between


def partition_upsert(spark: SparkSession, folder: str, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Merge the deliveries received from ``cutoff`` on into the history stored by earlier ones."""
    feeds = _feeds(spark, folder)
    source = _left(feeds).name
    store, _ = _two_runs(spark, feeds, "partition_upsert", cutoff, (source,))
    return store.history(source)


def month_correction(spark: SparkSession, folder: str, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Months of the history with their rows before and after a correction run, and whether it rewrote them."""
    feeds = _feeds(spark, folder)
    source = _left(feeds).name
    store, between = _two_runs(spark, feeds, "month_correction", cutoff, (source,))

    def sizes(state: dict[str, SourceState], name: str) -> DataFrame:
        return store.history(source, state).groupBy("year", "month").agg(F.count(F.lit(1)).alias(name))

    after = store.state()
    touched = [tuple(map(int, month.split("-"))) for month, run in after[source].months.items() if between[source].months.get(month) != run]
    joined = sizes(after, "n_after").join(sizes(between, "n_before"), ["year", "month"], "left")
    return joined.select(
        "year", "month", F.coalesce("n_before", F.lit(0)).alias("n_before"), "n_after", months_filter(touched).alias("rewritten")
    )


def ingest_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ledger, then merge the same deliveries again as a second run; history after it."""
    feeds = _feeds(spark, folder)
    source, root = _left(feeds).name, new_run_dir(spark, "ingest_replay")
    load(spark, feeds, root, (source,))
    return load(spark, feeds, root, (source,)).history(source)


def snapshot_incremental_merge(spark: SparkSession, folder: str, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The ledger snapshot after a second run, which reads only the months of the history that it wrote."""
    feeds = _feeds(spark, folder)
    source = _left(feeds).name
    store, _ = _two_runs(spark, feeds, "snapshot_incremental_merge", cutoff, (source,))
    return store.snapshot(source)


def snapshot_changes(spark: SparkSession, folder: str, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Keys added to or changed in the ledger snapshot by a second run."""
    feeds = _feeds(spark, folder)
    spec = _left(feeds)
    store, between = _two_runs(spark, feeds, "snapshot_changes", cutoff, (spec.name,))
    new, old = store.snapshot(spec.name), store.snapshot(spec.name, between)
    keys = spec.key_columns
    o = old.select(*[F.col(c).alias(f"_o_{c}") for c in old.columns])
    joined = new.join(o, [new[key] == o[f"_o_{key}"] for key in keys], "left")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in old.columns])
    change = F.when(F.col(f"_o_{keys[0]}").isNull(), F.lit("insert")).when(~same, F.lit("update"))
    return joined.select(
        *keys,
        change.alias("change"),
        F.col("_o_year").alias("old_year"),
        F.col("_o_month").alias("old_month"),
        F.col("year").alias("new_year"),
        F.col("month").alias("new_month"),
    ).where(F.col("change").isNotNull())


def snapshot_as_of(spark: SparkSession, folder: str, moment: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The ledger snapshot rebuilt from the deliveries received at or before ``moment``."""
    feeds = _feeds(spark, folder).restrict(_received_upto(moment))
    return stages.snapshot(feeds, _left(feeds).name)


def file_by_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """History and snapshot sizes after each ledger delivery, loading them one by one in order.

    Keys are never deleted and a (key, month) group never disappears, so the history after step
    ``s`` holds exactly the groups first seen at a step up to ``s``, and the snapshot the keys
    first seen by then. The sizes are therefore running totals of first appearances, computed in
    one distributed pass instead of one load per delivery.
    """
    feeds = _feeds(spark, folder)
    spec = _left(feeds)
    delivered = stages.deliveries(feeds)
    routed = delivered.where(F.col("source") == spec.name).select("file_id", "batch_key")
    steps = global_rank(routed, ["batch_key"], "step")
    valid = stages.valid_rows(feeds, spec.name, delivered).join(steps.select("file_id", "step"), "file_id")
    keys = list(spec.key_columns)
    first_group = valid.groupBy(*keys, "year", "month").agg(F.min("step").alias("step"))
    first_key = first_group.groupBy(*keys).agg(F.min("step").alias("step"))
    new_groups = first_group.groupBy("step").agg(F.count(F.lit(1)).alias("history_rows"))
    new_keys = first_key.groupBy("step").agg(F.count(F.lit(1)).alias("snapshot_rows"))
    per_step = (
        steps.join(new_groups, "step", "left")
        .join(new_keys, "step", "left")
        .select(
            "step",
            "file_id",
            F.coalesce(F.col("history_rows"), F.lit(0)).cast("bigint").alias("history_rows"),
            F.coalesce(F.col("snapshot_rows"), F.lit(0)).cast("bigint").alias("snapshot_rows"),
        )
    )
    return running_totals(per_step, "step", ["history_rows", "snapshot_rows"]).select(
        F.col("step").cast("int"), "file_id", "history_rows", "snapshot_rows"
    )


# --------------------------------------------------------------------------- reconciliation


def _write_report(spark: SparkSession, df: DataFrame, query: str) -> DataFrame:
    root = new_run_dir(spark, "reports")
    path = reports.write_flat(df, root, query, run_stamp())
    return spark.read.parquet(path)


def ledger_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Unsettled ledger snapshot rows whose key no invoice mentions; reported and returned."""
    feeds = _feeds(spark, folder)
    left, right, left_key, _ = _snapshots(feeds)
    written = _write_report(spark, _ledger_gap_rows(feeds, left, right), "ledger_gaps")
    return written.orderBy(F.col(_left(feeds).date_column).asc_nulls_last(), left_key)


def invoice_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice snapshot rows whose key the ledger never mentions; reported and returned."""
    feeds = _feeds(spark, folder)
    left, right, _, right_key = _snapshots(feeds)
    written = _write_report(spark, _invoice_gap_rows(feeds, left, right), "invoice_gaps")
    return written.orderBy(F.col(_right(feeds).date_column).asc_nulls_last(), right_key)


def report_flat(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice gaps written whole as ``invoice_gaps_<run time>`` and read back."""
    return invoice_gaps(spark, folder)


def _unmatched(feeds: Feeds) -> DataFrame:
    left, right, lkey, rkey = _snapshots(feeds)
    return rc.unmatched_keys(left, right, lkey, rkey)


def outer_join_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot keys without a counterpart, both directions, any status."""
    return _unmatched(_feeds(spark, folder))


def gap_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched keys per direction and month; the report is split into one part per direction."""
    counts = rc.gap_counts(_unmatched(_feeds(spark, folder)))
    root = new_run_dir(spark, "reports")
    back = reports.write_parts(counts, f"{root}/{reports.report_name('gap_counts', run_stamp())}", "gap")
    return back.select(F.col("part").alias("gap"), "year", "month", "n").orderBy("gap", "year", "month")


def status_distribution(spark: SparkSession, folder: str, month: int = 3, year: int | None = None) -> DataFrame:
    """Ledger snapshot rows per status in one calendar month, plus TOTAL."""
    left, _, _, _ = _snapshots(_feeds(spark, folder))
    return rc.status_distribution(left, month, year)


def month_filter(spark: SparkSession, folder: str, month: int = 3) -> DataFrame:
    """Ledger snapshot rows of one calendar month, any year."""
    left, _, _, _ = _snapshots(_feeds(spark, folder))
    return left.where(F.col("month") == month)


def exclude_status(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger snapshot rows not exactly settled; a missing status is kept."""
    left, _, _, _ = _snapshots(_feeds(spark, folder))
    return left.where(rc.unsettled(F.col("status")))


def status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger snapshot rows per month and status."""
    left, _, _, _ = _snapshots(_feeds(spark, folder))
    return left.groupBy("year", "month", "status").agg(F.count(F.lit(1)).alias("n"))


def gap_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per ledger month: rows, unmatched, unmatched and unsettled, and the match rate."""
    left, right, lkey, rkey = _snapshots(_feeds(spark, folder))
    keys = right.select(F.col(rkey).alias("_k"), F.lit(True).alias("_matched"))
    flagged = left.join(keys, left[lkey] == keys["_k"], "left")
    unmatched = F.col("_matched").isNull()
    per_month = flagged.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.count_if(unmatched).alias("unmatched"),
        F.count_if(unmatched & rc.unsettled(F.col("status"))).alias("open_gaps"),
    )
    return per_month.withColumn(
        "match_rate", (F.col("ledger_rows") - F.col("unmatched")).cast("double") / F.col("ledger_rows")
    )


def cross_month_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Matched keys whose ledger and invoice snapshot months differ, with the distance."""
    left, right, lkey, rkey = _snapshots(_feeds(spark, folder))
    return rc.matched_months(left, right, lkey, rkey).where(F.col("month_diff") != 0)


def match_lag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Matched keys per months between ledger settlement and invoice, zero included."""
    left, right, lkey, rkey = _snapshots(_feeds(spark, folder))
    return rc.matched_months(left, right, lkey, rkey).groupBy("month_diff").agg(F.count(F.lit(1)).alias("n"))


def key_overlap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Keys in both snapshots, only in the ledger, only in the invoices: always three rows."""
    left, right, lkey, rkey = _snapshots(_feeds(spark, folder))
    lk = left.select(F.col(lkey).alias("_l"))
    rk = right.select(F.col(rkey).alias("_r"))
    joined = lk.join(rk, lk["_l"] == rk["_r"], "full_outer")
    totals = joined.agg(
        F.count_if(F.col("_l").isNotNull() & F.col("_r").isNotNull()).alias("both"),
        F.count_if(F.col("_r").isNull()).alias("ledger_only"),
        F.count_if(F.col("_l").isNull()).alias("invoice_only"),
    )
    return totals.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(s).alias("side"), F.col(s).cast("bigint").alias("keys")) for s in ("both", "ledger_only", "invoice_only")]
            )
        ).alias("r")
    ).select("r.side", "r.keys")


def key_variant_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched keys that equal a key of the other snapshot once case, spaces and ``.0`` are ignored."""
    left, right, lkey, rkey = _snapshots(_feeds(spark, folder))
    unmatched = rc.unmatched_keys(left, right, lkey, rkey).select("gap", "key").withColumn("_loose", loose_key(F.col("key")))
    others = (
        left.select(F.lit(rc.RIGHT_ONLY).alias("gap"), F.col(lkey).alias("other_key"))
        .unionByName(right.select(F.lit(rc.LEFT_ONLY).alias("gap"), F.col(rkey).alias("other_key")))
        .withColumn("_loose", loose_key(F.col("other_key")))
    )
    return unmatched.join(others, ["gap", "_loose"]).select("gap", "key", "other_key")


def key_month_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger keys held in two or more history months, with the count and span of months."""
    feeds = _feeds(spark, folder)
    spec = _left(feeds)
    hist = stages.history(feeds, spec.name)
    period = F.col("year") * 100 + F.col("month")
    spread = hist.groupBy(*spec.key_columns).agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.min(period).cast("int").alias("first_period"),
        F.max(period).cast("int").alias("last_period"),
    )
    return spread.where(F.col("months") >= 2)


def backdated_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose last arrival moved them to a month earlier than their snapshot month."""
    feeds = _feeds(spark, folder)
    delivered = stages.deliveries(feeds)
    spec = _left(feeds)
    keys = list(spec.key_columns)
    valid = stages.valid_rows(feeds, spec.name, delivered)
    last = valid.groupBy(*keys).agg(
        F.max(F.struct("batch_key", "row_seq", "file_id", "year", "month")).alias("_last")
    )
    snap = stages.snapshot(feeds, spec.name, delivered).select(
        *keys, F.col("year").alias("snapshot_year"), F.col("month").alias("snapshot_month")
    )
    joined = last.join(snap, keys)
    earlier = (F.col("_last.year") * 12 + F.col("_last.month")) < (F.col("snapshot_year") * 12 + F.col("snapshot_month"))
    return joined.where(earlier).select(
        *keys,
        F.col("_last.file_id").alias("last_file_id"),
        F.col("_last.year").alias("last_year"),
        F.col("_last.month").alias("last_month"),
        "snapshot_year",
        "snapshot_month",
    )


def month_reopen_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per ledger month: deliveries feeding it and the first and last of their arrival times."""
    feeds = _feeds(spark, folder)
    delivered = stages.deliveries(feeds)
    valid = stages.valid_rows(feeds, _left(feeds).name, delivered)
    fed = valid.select("year", "month", "file_id").distinct()
    arrivals = delivered.select("file_id", "received_at")
    return fed.join(arrivals, "file_id").groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


# --------------------------------------------------------------------------- reports


def _unmatched_with_period(feeds: Feeds) -> DataFrame:
    u = _unmatched(feeds)
    return u.withColumn("period", F.format_string("%04d-%02d", F.col("year"), F.col("month")))


def report_by_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched rows written as one part per gap direction, read back with the part label."""
    u = _unmatched(_feeds(spark, folder))
    root = new_run_dir(spark, "reports")
    back = reports.write_parts(u, f"{root}/{reports.report_name('outer_join_unmatched', run_stamp())}", "gap")
    return back.select("part", "key", "year", "month")


def report_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Period-tagged unmatched rows: a summary part plus one part per period; rows per part."""
    u = _unmatched_with_period(_feeds(spark, folder))
    root = new_run_dir(spark, "reports")
    manifest = reports.write_shaped(spark, u, root, "outer_join_unmatched", run_stamp())
    return manifest.select("part", "n")


def period_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per period and gap direction of the period-tagged unmatched rows."""
    return reports.period_summary(_unmatched_with_period(_feeds(spark, folder)))


def group_label(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct report-part labels for every distinct invoice description."""
    feeds = _feeds(spark, folder)
    return group_labels(feeds.lines[_right(feeds).name], "description")


def _ledger_gap_rows(feeds: Feeds, left: DataFrame, right: DataFrame) -> DataFrame:
    _, left_key, _, right_key = _sides(feeds)
    gaps = rc.without_match(left.where(rc.unsettled(F.col("status"))), right, left_key, right_key)
    return gaps.orderBy(F.col(_left(feeds).date_column).asc_nulls_last(), left_key)


def _invoice_gap_rows(feeds: Feeds, left: DataFrame, right: DataFrame) -> DataFrame:
    _, left_key, _, right_key = _sides(feeds)
    gaps = rc.without_match(right, left, right_key, left_key)
    return gaps.orderBy(F.col(_right(feeds).date_column).asc_nulls_last(), right_key)


def _saved_results(feeds: Feeds, store: Store, month: int = 3) -> dict[str, DataFrame]:
    """The reconciliation reports over the stored snapshots."""
    left_source, left_key, right_source, right_key = _sides(feeds)
    left, right = store.snapshot(left_source), store.snapshot(right_source)
    return {
        "ledger_gaps": _ledger_gap_rows(feeds, left, right),
        "invoice_gaps": _invoice_gap_rows(feeds, left, right),
        "gap_counts": rc.gap_counts(rc.unmatched_keys(left, right, left_key, right_key)),
        "status_distribution": rc.status_distribution(left, month),
    }


def saved_query_report(spark: SparkSession, folder: str) -> DataFrame:
    """After a full load, run the saved queries over the views and write each as a shaped report."""
    feeds = _feeds(spark, folder)
    store = _load_all(spark, feeds, "saved_query_report")
    catalog.register_views(spark, store, [s.name for s in feeds.sources])
    stamp = run_stamp()
    manifests = [reports.write_shaped(spark, df, f"{store.root}/reports", query, stamp) for query, df in _saved_results(feeds, store).items()]
    return reduce(DataFrame.unionByName, manifests)


def monthly_close(spark: SparkSession, folder: str) -> DataFrame:
    """Load all deliveries, then write the three reconciliation reports; rows per report."""
    feeds = _feeds(spark, folder)
    store = _load_all(spark, feeds, "monthly_close")
    catalog.register_views(spark, store, [s.name for s in feeds.sources])
    stamp, saved, parts = run_stamp(), _saved_results(feeds, store), []
    for query in ("ledger_gaps", "invoice_gaps", "gap_counts"):
        manifest = reports.write_shaped(spark, saved[query], f"{store.root}/reports", query, stamp)
        # A global aggregate has a row even for a report without parts.
        total = manifest.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))
        parts.append(total.select(F.lit(query).alias("report"), "n"))
    return reduce(DataFrame.unionByName, parts)


# --------------------------------------------------------------------------- key and amount statistics

HOT_KEY_SHARE = 0.01


def _distinct_sheet_keys(feeds: Feeds, source: str) -> DataFrame:
    """Distinct sheet rows of a source's line table with a non-null key, the key as given."""
    spec = feeds.spec(source)
    rows = feeds.lines[source].where(_has_key(spec)).select("file_id", "row_seq", key_text(spec.key_columns).alias("key"))
    return rows.dropDuplicates(["file_id", "row_seq"])


def hot_keys(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Exact top ``k`` raw keys per source by sheet rows, with their share of the source's rows."""
    from feedrecon.operators.stats import top_keys

    feeds = _feeds(spark, folder)
    rows = None
    for spec in feeds.sources:
        part = _distinct_sheet_keys(feeds, spec.name).withColumn("source", F.lit(spec.name))
        rows = part if rows is None else rows.unionByName(part)
    return top_keys(rows, "key", k, group="source").select("source", "rank", "key", "n", "share")


def approx_hot_keys(spark: SparkSession, folder: str, min_share: float = HOT_KEY_SHARE) -> DataFrame:
    """Ledger keys holding about ``min_share`` of raw sheet rows or more, from per-partition summaries."""
    from feedrecon.operators.stats import heavy_hitters

    feeds = _feeds(spark, folder)
    spec = _left(feeds)
    rows = _distinct_sheet_keys(feeds, spec.name)
    return heavy_hitters(rows, F.col("key"), min_share).select(F.col("key").alias("_".join(spec.key_columns)), "share")


def approx_distinct_keys_by_month(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ledger keys per month over all valid rows (HyperLogLog++)."""
    feeds = _feeds(spark, folder)
    spec = _left(feeds)
    valid = stages.valid_rows(feeds, spec.name)
    return valid.groupBy("year", "month").agg(
        F.approx_count_distinct(
            F.col(spec.key_columns[0]) if len(spec.key_columns) == 1 else F.struct(*spec.key_columns), rsd
        ).cast("double").alias("keys_estimate")
    )


def approx_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per status in the ledger snapshot."""
    feeds = _feeds(spark, folder)
    snap = stages.snapshot(feeds, _left(feeds).name).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    per = snap.groupBy("status").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select(
        "status", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def workbook_export(spark: SparkSession, folder: str, rows_per_book: int = 200_000) -> DataFrame:
    """Render the unmatched-key report as workbooks, one per gap direction and chunk, on executors."""
    from feedrecon.sources.workbooks import export_workbooks

    u = _unmatched(_feeds(spark, folder))
    labels = group_labels(u, "gap", "_label").withColumnRenamed("value", "_gap_value")
    tagged = u.join(labels, u["gap"].eqNullSafe(labels["_gap_value"])).drop("_gap_value")
    out = f"{new_run_dir(spark, 'reports')}/{reports.report_name('outer_join_unmatched', run_stamp())}"
    manifest = export_workbooks(
        tagged, out, F.col("_label"), rows_per_book=rows_per_book, drop=("gap", "_label"), order=("year", "month", "key")
    )
    target = f"{out}/_manifest"
    write_table(manifest, target)
    return spark.read.parquet(target)


def discrepancy_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on settled matched shipments, predict every matched shipment's status.

    Returns ``key, split, status, predicted, confidence``; held-out rows (``split = 'test'``)
    measure accuracy on shipments the model never saw.
    """
    from feedrecon.plans import classify

    left, right, lkey, rkey = _snapshots(_feeds(spark, folder))
    rows = classify.shipment_features(left, right, lkey, rkey)
    root = new_run_dir(spark, "discrepancy_classifier")
    write_table(rows, f"{root}/features")
    features = spark.read.parquet(f"{root}/features")
    model = classify.fit(features.where(F.col("split") == "train"))
    return classify.predict(model, features)
