"""Storing loads: deliveries become sheet rows, history, snapshot and reject counts of a store.

The line table of a source is read once: its judged rows are stored as they came, and all other
tables follow from them. The stored rows of the months that a load touches count as arriving before
the new ones, keep-last picks the winners, and only those months are written again. Since every row
stays stored with its delivery, a delivery can be taken back later.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.operators.consolidate import ARRIVAL, keep_last_arrival, latest_month_per_key
from feedrecon.operators.validate import REASON, reject_counts
from feedrecon.plans import stages
from feedrecon.sources.sheets import judged_rows
from feedrecon.sources.store import (
    DELIVERIES,
    HISTORY,
    LOAD,
    ORIGIN,
    ROWS,
    SNAPSHOT,
    Month,
    SourceState,
    Store,
    column_types,
    gather_months,
    month_name,
    month_sizes,
    quoted,
    write_gathered,
    write_table,
)
from feedrecon.sources.tables import Feeds
from feedrecon.specs import SourceSpec

ARRIVED = (LOAD, "batch_key", "row_seq")
#: Small loads that may at least lie beside the stored tables before they are merged.
LOADS_BESIDE = 8


def replace_months(
    store: Store, source: str, state: SourceState, load: str, rows: DataFrame, months: Mapping[Month, int], arrival: Sequence[str] = ARRIVED
) -> SourceState:
    """Write ``months`` of the history anew: the last arrival of each key among ``rows``.

    ``months`` come with their number of rows. Rows move once: where a month comes together, its winners are
    picked and written.
    """
    arrived = rows.select(*arrival, *map(quoted, state.columns), "year", "month")
    gathered = gather_months(arrived, state.keys, months)
    group = [*state.keys, *({"_part"} & set(gathered.columns))]
    write_gathered(keep_last_arrival(gathered, group, arrival).drop("_part"), store.path(source, HISTORY, load))
    held = dict(state.months)
    for month in months:
        held[month_name(*month)] = load
    return replace(state, months=held)


def update_snapshot(store: Store, source: str, before: SourceState, after: SourceState, load: str) -> SourceState:
    """Bring the snapshot up to date with the months that ``load`` wrote.

    A key takes its row of a new month unless its present one is of a later month, so months that the
    load did not write are not read. Without a snapshot, or if the load wrote every month, it is made from
    the whole history.
    """
    months = [tuple(map(int, name.split("-"))) for name, held in after.months.items() if held == load]
    if before.snapshot is None or len(months) == len(after.months):
        rows = store.history(source, {source: after}).withColumn("_new", F.lit(1))
    else:
        fresh = store.history(source, {source: after}, months).withColumn("_new", F.lit(1))
        rows = store.snapshot(source, {source: replace(after, snapshot=before.snapshot, added=before.added)}).withColumn("_new", F.lit(0)).unionByName(fresh)
    # A key has few rows here, so they move as they are; to cut them before they move, each task would sort all of its rows.
    met = rows.repartition(*map(quoted, after.keys))
    write_table(latest_month_per_key(met, after.keys, tie_break=("_new",)).drop("_new"), store.path(source, SNAPSHOT, load))
    return replace(after, snapshot=load)


def add_beside(store: Store, source: str, state: SourceState, load: str, valid: DataFrame, months: Mapping[Month, int]) -> SourceState:
    """Write the last arrivals of a load beside the stored months, which are neither read nor written.

    They have the latest month of each key too, so they also bring the snapshot up to date.
    """
    replace_months(store, source, state, load, valid, months, ARRIVAL)
    return replace(state, added=state.added | {load: [month_name(*month) for month in months]})


def store_rows(store: Store, feeds: Feeds, delivered: DataFrame, spec: SourceSpec, load: str) -> SourceState:
    """Write the judged sheet rows that the deliveries bring to one source; returns the state that has them."""
    name, earlier = spec.name, store.state().get(spec.name)
    rows = judged_rows(feeds.lines[name], delivered, spec)
    columns = column_types(rows.schema, without=(*ORIGIN, "year", "month"))
    state = earlier.following(spec, columns) if earlier else SourceState(spec.key_columns, spec.date_column, columns)
    state = replace(state, loads=state.loads | {load: dict(state.columns)}, brought=(*state.brought, load), plain=(*state.plain, load))
    write_table(rows.selectExpr(*ORIGIN, *state.read_as(columns), "year", "month"), store.path(name, ROWS, load))
    return state


def store_tables(
    store: Store, delivered: DataFrame, name: str, state: SourceState, load: str, snapshot: bool = True, beside: bool = False
) -> SourceState:
    """Write what follows from the stored sheet rows of ``load``: history, snapshot and reject counts.

    With ``beside``, the rows are added beside the stored tables. They are merged when half of all loads
    lie there, so that over many loads each row is written again only a few times.
    """
    arrived = store.rows(name, {name: state}, [load])

    def history_then_snapshot() -> SourceState:
        valid = arrived.where(F.col(REASON).isNull())
        months = month_sizes(valid)
        if not months:
            return state
        if beside and state.snapshot and len(state.added) < max(LOADS_BESIDE, len(state.brought) // 2):
            return add_beside(store, name, state, load, valid, months)
        if state.added:
            months = dict.fromkeys((tuple(map(int, month.split("-"))) for touched in state.beside().values() for month in touched), 0) | months
        if state.added or any(month_name(*month) in state.months for month in months):
            stored = store.history(name, {name: state}, months)
            months = {month: n + months[month] for month, n in (dict.fromkeys(months, 0) | month_sizes(stored)).items()}
            # A missing batch_key sorts before that of any delivery.
            earliest = stored.select("*", F.lit(None).cast(ORIGIN["batch_key"]).alias("batch_key"), F.lit(0).cast("bigint").alias("row_seq"))
            valid = earliest.unionByName(valid, allowMissingColumns=True)
        after = replace(replace_months(store, name, state, load, valid, months, ARRIVAL), added={})
        return update_snapshot(store, name, state, after, load) if snapshot else replace(after, snapshot=None)

    def count_rejects() -> None:
        counts = reject_counts(arrived.select("file_id", "row_seq", REASON), delivered.where(F.col("source") == name))
        write_table(counts, store.path(name, DELIVERIES, load))

    with ThreadPoolExecutor(max_workers=2) as pool:
        main, counted = pool.submit(history_then_snapshot), pool.submit(count_rejects)
        counted.result()
        return main.result()


def stage_source(store: Store, feeds: Feeds, delivered: DataFrame, spec: SourceSpec, load: str, snapshot: bool = True) -> SourceState:
    """Write all that the deliveries bring to one source; returns the state that shows it."""
    return store_tables(store, delivered, spec.name, store_rows(store, feeds, delivered, spec, load), load, snapshot)


def stage_load(store: Store, feeds: Feeds, sources: tuple[str, ...] | None = None, snapshot: bool = True, delivered: DataFrame | None = None) -> dict[str, SourceState]:
    """Write a whole load without showing it; ``Store.publish`` with the returned states does that.

    Every routed header is checked before anything is written; failing deliveries are rejected whole.
    The sources share nothing once routed, so their jobs are submitted concurrently.
    """
    delivered = stages.deliveries(feeds) if delivered is None else delivered
    names, load = sources or tuple(s.name for s in feeds.sources), store.new_load()
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        staged = {name: pool.submit(stage_source, store, feeds, delivered, feeds.spec(name), load, snapshot) for name in names}
        return {name: done.result() for name, done in staged.items()}


def load(spark: SparkSession, feeds: Feeds, root: str, sources: tuple[str, ...] | None = None, snapshot: bool = True, delivered: DataFrame | None = None) -> Store:
    """Load every delivery of ``feeds`` into the store below ``root`` and show the result in one step."""
    store = Store(spark, root)
    store.publish(stage_load(store, feeds, sources, snapshot, delivered))
    return store
