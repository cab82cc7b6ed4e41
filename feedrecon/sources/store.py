"""Stored tables of the sources, shown to readers one whole state at a time.

Layout below the root of a store::

    <source>/rows/_load=L/                         every sheet row that load L brought, rejected ones included
    <source>/history/_load=L/year=YYYY/month=MM/   one row per (key, year, month)
    <source>/snapshot/_load=L/                     one row per key
    <source>/deliveries/_load=L/                   reject counts per delivery
    states/state=N/                                which loads make up the tables of all sources

A load only adds folders. Readers see none of them until the next state names them, which is one
small file written last. So a load that stops earlier changes nothing, months that it does not touch
keep their files, and earlier states stay readable. Months are written with two digits.

A small load may add its history rows beside the stored months and snapshot instead of writing those again.
Readers then take the row of the latest load for each key, until a later load merges them.

A state also lists the columns of every source. Exports may add, drop, widen or rename columns:
rows of earlier loads are read under the present names and types, with null where they had no such
column.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrecon.specs import SourceSpec

ROWS, HISTORY, SNAPSHOT, DELIVERIES = "rows", "history", "snapshot", "deliveries"
LOAD = "_load"
#: What is stored of a sheet row besides its columns; the raw texts only where it was rejected.
ORIGIN = {
    "file_id": "bigint",
    "row_seq": "bigint",
    "batch_key": "struct<position:string,file_id:bigint>",
    "_reason": "string",
    "_raw_key": "string",
    "_raw_date": "string",
}
#: Rows of a month that one task sorts and writes as a file.
PART_ROWS = 500_000
DELIVERY_COLUMNS = "file_id bigint, source string, rows_read bigint, file_rejected boolean, null_keys bigint, bad_dates bigint, valid bigint"

Month = tuple[int, int]


@dataclass(frozen=True)
class SourceState:
    """What the tables of one source consist of.

    ``columns`` are the present names and types, ``former`` the earlier names of renamed ones.
    ``loads`` has the columns as each load wrote them, ``brought`` those loads that brought deliveries,
    ``months`` the load that holds each month of the history (``YYYY-MM``), ``snapshot`` the load that
    wrote it, ``withdrawn`` the deliveries taken back. ``plain`` are the loads whose sheet rows were stored as
    they came; those of older stores lie in month folders. ``added`` are the loads whose rows lie beside the months
    and the snapshot, with the months they touch; where a later load wrote either again, they no longer count.
    """

    keys: tuple[str, ...]
    date: str
    columns: dict[str, str]
    former: dict[str, list[str]] = field(default_factory=dict)
    loads: dict[str, dict[str, str]] = field(default_factory=dict)
    brought: tuple[str, ...] = ()
    months: dict[str, str] = field(default_factory=dict)
    snapshot: str | None = None
    withdrawn: tuple[int, ...] = ()
    plain: tuple[str, ...] = ()
    added: dict[str, list[str]] = field(default_factory=dict)

    def beside(self) -> dict[str, list[str]]:
        """The months of each load whose rows lie beside those that ``months`` names."""
        found = {load: [m for m in touched if self.months.get(m, "") < load] for load, touched in self.added.items()}
        return {load: touched for load, touched in found.items() if touched}

    def following(self, spec: SourceSpec, columns: Mapping[str, str]) -> SourceState:
        """This state with the names that ``spec`` gives to key and date, and with new or wider ``columns``."""
        before, after = (*self.keys, self.date), (*spec.key_columns, spec.date_column)
        if len(before) != len(after):
            raise ValueError(f"{spec.name} is stored by {len(self.keys)} key columns, not by {len(spec.key_columns)}")
        renamed = {old: new for old, new in zip(before, after) if old != new}
        taken = [new for new in renamed.values() if new in self.columns and new not in renamed]
        if taken:
            raise ValueError(f"{spec.name} already has columns named {taken}")
        merged = {renamed.get(name, name): kind for name, kind in self.columns.items()}
        former = {renamed.get(name, name): names for name, names in self.former.items()}
        for old, new in renamed.items():
            former[new] = [old, *former.get(new, [])]
        for name, kind in columns.items():
            merged[name] = common_type(merged[name], kind) if name in merged else kind
        return replace(self, keys=spec.key_columns, date=spec.date_column, columns=merged, former=former)

    def read_as(self, written: Mapping[str, str]) -> list[str]:
        """The present columns as SQL expressions over a file with the columns ``written``."""
        source = {new: next((old for old in names if old in written), None) for new, names in self.former.items() if new not in written}
        found = []
        for name, kind in self.columns.items():
            origin = source[name] if name in source else name if name not in source.values() else None
            value = quoted(origin) if origin in written else "NULL"
            found.append(f"{value if written.get(origin) == kind else f'CAST({value} AS {kind})'} AS {quoted(name)}")
        return found


def common_type(a: str, b: str) -> str:
    """A type that holds every value of both."""
    whole = ["tinyint", "smallint", "int", "bigint"]
    if a == b:
        return a
    if a in whole and b in whole:
        return max(a, b, key=whole.index)
    if {a, b} <= {*whole, "float", "double"}:
        return "double"
    return "string"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_types(schema: T.StructType, without: Iterable[str] = ()) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields if f.name not in without}


def _schema(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{quoted(name)} {kind}" for name, kind in columns.items())


def month_name(year: int, month: int) -> str:
    return f"{year:04d}-{month:02d}"


def write_months(df: DataFrame, path: str) -> None:
    """Write rows under ``year=YYYY/month=MM``; those without a date go to a folder of their own.

    Rows are gathered by month first, so the number of files follows the size of the data and not
    the number of tasks; Spark splits months that are too large for one task.
    """
    write_gathered(as_folders(df.hint("rebalance", F.col("year"), F.col("month"))), path)


def as_folders(df: DataFrame) -> DataFrame:
    """Year and month as the names of their folders; a missing one becomes the empty text, which has a folder of its own."""
    names = {column: F.lpad(F.col(column).cast("string"), width, "0") for column, width in (("year", 4), ("month", 2))}
    return df.withColumns({column: F.coalesce(name, F.lit("")) for column, name in names.items()})


def write_gathered(df: DataFrame, path: str) -> None:
    """Write rows that are already gathered, with year and month ``as_folders``, under ``year=YYYY/month=MM``."""
    df.write.option("compression", "snappy").partitionBy("year", "month").parquet(path)


def gather_months(rows: DataFrame, keys: Iterable[str], sizes: Mapping[Month, int], part_rows: int = PART_ROWS) -> DataFrame:
    """Bring the rows of each month together; those of a month over ``part_rows`` by the hash of their key, in ``_part``.

    Year and month come ``as_folders``. Where rows are then sorted by them first, Spark writes them without sorting again.
    """
    parts = {month: -(-n // part_rows) for month, n in sizes.items() if n > part_rows}
    if not parts:
        return as_folders(rows).repartition("year", "month")
    count = F.create_map(*[F.lit(x) for (year, month), n in parts.items() for x in (year * 100 + month, n)])
    part = F.pmod(F.xxhash64(*keys), F.coalesce(F.try_element_at(count, F.col("year") * 100 + F.col("month")), F.lit(1)))
    return as_folders(rows.withColumn("_part", part)).repartition("year", "month", "_part")


def months_filter(months: Iterable[Month]) -> Column:
    """A predicate on the partition columns selecting exactly ``months`` (prunes folders)."""
    by_year: dict[int, list[int]] = defaultdict(list)
    for year, month in months:
        by_year[int(year)].append(int(month))
    chosen = [(F.col("year") == year) & F.col("month").isin(sorted(found)) for year, found in sorted(by_year.items())]
    return reduce(Column.__or__, chosen, F.lit(False))


def month_sizes(rows: DataFrame) -> dict[Month, int]:
    """Rows per (year, month); bounded by the calendar, so safe to bring to the driver."""
    found = rows.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")).collect()
    return {(r["year"], r["month"]): r["n"] for r in found}


def touched_months(rows: DataFrame) -> list[Month]:
    """Distinct (year, month) of ``rows``; bounded by the calendar, so safe to bring to the driver."""
    found = rows.select("year", "month").distinct().collect()
    return sorted((int(r["year"]), int(r["month"])) for r in found)


class Store:
    """The tables of all sources below ``root``.

    Reading methods take the state to read ``at``, by default the newest. They return None for a
    source that was never loaded and an empty table for one without rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._made: set[str] = set()
        # The newest state seen so far. States never change, so only later ones have to be looked for.
        self._seen: tuple[int, dict] = (0, {})

    # ------------------------------------------------------------------ states

    def newest(self) -> int:
        """Number of the newest state; 0 before the first."""
        newest = self._seen[0]
        if not newest:
            files = self._state_files(f"{self.root}/states")
            return max((int(n) for name in files for n in re.findall(r"/state=(\d+)/[^/]+$", name)), default=0)
        while self._state_files(f"{self.root}/states/state={newest + 1}"):
            newest += 1
        return newest

    def _state_files(self, path: str) -> list[str]:
        try:
            return self.spark.read.schema("value string").text(path).inputFiles()
        except AnalysisException as error:
            if "PATH_NOT_FOUND" in str(error):
                return []
            raise

    def state(self) -> dict[str, SourceState]:
        """The newest state of each source."""
        return {name: SourceState(**found) for name, found in self._content().get("sources", {}).items()}

    def applied(self) -> int:
        """Number of the last streamed batch in the newest state; -1 before the first."""
        return self._content().get("batch", -1)

    def _content(self) -> dict:
        newest = self.newest()
        if newest != self._seen[0]:
            self._seen = newest, json.loads(self.spark.read.text(f"{self.root}/states/state={newest}").first()[0])
        return dict(self._seen[1])

    def publish(self, sources: Mapping[str, SourceState], batch: int | None = None) -> None:
        """Show the given state of some sources to readers, all in one step; others stay as they are."""
        content = self._content()
        content["sources"] = content.get("sources", {}) | {name: asdict(found) for name, found in sources.items()}
        if batch is not None:
            content["batch"] = batch
        text = self.spark.range(0, 1, 1, 1).select(F.lit(json.dumps(content)).alias("value"))
        text.write.text(f"{self.root}/states/state={self.newest() + 1}")

    def new_load(self) -> str:
        """Name of a load to come. Names sort in the order of loads and never occur twice."""
        name = f"{self.newest() + 1:08d}-{uuid4().hex[:6]}"
        self._made.add(name)
        return name

    # ------------------------------------------------------------------ tables

    def path(self, source: str, table: str, load: str) -> str:
        return f"{self.root}/{source}/{table}/{LOAD}={load}"

    def _state_of(self, source: str, at: Mapping[str, SourceState] | None) -> SourceState | None:
        return (self.state() if at is None else at).get(source)

    def _read(
        self,
        source: str,
        table: str,
        state: SourceState,
        loads: Mapping[str, list[Month] | None],
        extra: Mapping[str, str],
        files: bool = False,
    ) -> DataFrame | None:
        """Rows that some loads wrote, or some months of them, under the present columns; with the load's name."""
        alike = defaultdict(list)
        for load in loads:
            alike[tuple(state.loads[load].items()), table == ROWS and load in state.plain].append(load)
        parts = []
        for (written, _), found in alike.items():
            schema = _schema({**dict(written), **extra, LOAD: "string", "year": "int", "month": "int"})
            reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{source}/{table}")
            rows = reader.parquet(*[self.path(source, table, load) for load in found])
            if all(loads[load] is not None for load in found):
                rows = rows.where(reduce(Column.__or__, [(F.col(LOAD) == load) & months_filter(loads[load]) for load in found]))
            file = [f"_metadata.{name} AS {name}" for name in ("file_path", "file_size")] if files else []
            parts.append(rows.selectExpr(*extra, *state.read_as(dict(written)), LOAD, "year", "month", *file))
        return reduce(DataFrame.unionByName, parts) if parts else None

    def _none(self, state: SourceState, extra: Mapping[str, str] | None = None) -> DataFrame:
        return self.spark.createDataFrame([], _schema({**(extra or {}), **state.columns, "year": "int", "month": "int"}))

    def history(
        self, source: str, at: Mapping[str, SourceState] | None = None, months: Iterable[Month] | None = None, files: bool = False
    ) -> DataFrame | None:
        """The history, or only some ``months`` of it; with ``files``, also the path and size of every row's file."""
        state = self._state_of(source, at)
        if state is None:
            return None
        wanted = None if months is None else {month_name(*month) for month in months}
        held, beside = defaultdict(list), state.beside()
        for month, load in [*state.months.items(), *((month, load) for load, touched in beside.items() for month in touched)]:
            if wanted is None or month in wanted:
                held[load].append(tuple(map(int, month.split("-"))))
        # A month may lie in many loads and counts in one, so folders are chosen by both.
        found = self._read(source, HISTORY, state, held, {}, files)
        if found is None:
            empty = self._none(state)
            return empty.select("*", F.lit("").alias("file_path"), F.lit(0).cast("bigint").alias("file_size")) if files else empty
        return _last_row(found, [*state.keys, "year", "month"], [LOAD]) if set(held) & set(beside) else found.drop(LOAD)

    def snapshot(self, source: str, at: Mapping[str, SourceState] | None = None) -> DataFrame | None:
        """One row per key, from its latest month."""
        state = self._state_of(source, at)
        if state is None:
            return None
        if state.snapshot is None:
            return self._none(state)
        if any(load > state.snapshot for load in state.added):
            rows = self.snapshot_parts(source, {source: state})
            return _last_row(rows, state.keys, ["year", "month", LOAD]).select(*map(quoted, state.columns), "year", "month")
        written = state.loads[state.snapshot]
        stored = self.spark.read.schema(_schema({**written, "year": "int", "month": "int"})).parquet(self.path(source, SNAPSHOT, state.snapshot))
        return stored.selectExpr(*state.read_as(written), "year", "month")

    def snapshot_parts(self, source: str, at: Mapping[str, SourceState] | None = None) -> DataFrame | None:
        """The stored snapshot and the history rows beside it, with their load; of each key, the greatest month and load counts."""
        state = self._state_of(source, at)
        if state is None or state.snapshot is None:
            return None
        added = [load for load in state.added if load > state.snapshot]
        stored = self._read(source, SNAPSHOT, state, {state.snapshot: None}, {})
        return stored.unionByName(self._read(source, HISTORY, state, dict.fromkeys(added), {})) if added else stored

    def rows(self, source: str, at: Mapping[str, SourceState] | None = None, loads: Iterable[str] | None = None) -> DataFrame | None:
        """Every sheet row that was loaded, with its delivery, reject reason and load; not those of withdrawn deliveries."""
        state = self._state_of(source, at)
        if state is None:
            return None
        found = self._read(source, ROWS, state, dict.fromkeys(state.brought if loads is None else loads), ORIGIN)
        if found is None:
            return self._none(state, {**ORIGIN, LOAD: "string"})
        return found.where(~F.col("file_id").isin(list(state.withdrawn))) if state.withdrawn else found

    def deliveries(self, source: str, at: Mapping[str, SourceState] | None = None) -> DataFrame | None:
        """Reject counts of every delivery as its last load found them, withdrawn ones included, with that load."""
        state = self._state_of(source, at)
        if state is None:
            return None
        if not state.brought:
            return self.spark.createDataFrame([], f"{DELIVERY_COLUMNS}, {LOAD} string")
        base = f"{self.root}/{source}/{DELIVERIES}"
        paths = [self.path(source, DELIVERIES, load) for load in state.brought]
        counts = self.spark.read.schema(f"{DELIVERY_COLUMNS}, {LOAD} string").option("basePath", base).parquet(*paths)
        last = counts.groupBy("file_id").agg(F.max_by(F.struct(*counts.columns), LOAD).alias("last"))
        return last.select("last.*")

    def quarantine(self, source: str, at: Mapping[str, SourceState] | None = None) -> DataFrame | None:
        """Every rejected sheet row once: ``source, file_id, row_seq, reason, raw_key, raw_date``."""
        rows = self.rows(source, at)
        if rows is None:
            return None
        rejected = rows.where(F.col("_reason").isNotNull()).join(self.deliveries(source, at).select("file_id", LOAD), ["file_id", LOAD], "left_semi")
        return rejected.dropDuplicates(["file_id", "row_seq"]).select(
            F.lit(source).alias("source"),
            "file_id",
            "row_seq",
            F.col("_reason").alias("reason"),
            F.col("_raw_key").alias("raw_key"),
            F.col("_raw_date").alias("raw_date"),
        )


    def remove_replaced(self, source: str, before: Mapping[str, SourceState]) -> None:
        """Remove the month folders that this object wrote and that the state ``before`` still used, but no longer the newest.

        Folders from other runs stay: another reader may still use them.
        """
        now, context = self.state()[source].months, self.spark.sparkContext
        for month, load in before[source].months.items():
            if now.get(month) != load and load in self._made:
                year, number = month.split("-")
                folder = context._jvm.org.apache.hadoop.fs.Path(f"{self.path(source, HISTORY, load)}/year={year}/month={number}")
                folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def _last_row(rows: DataFrame, group: Iterable[str], order: Iterable[str]) -> DataFrame:
    """The greatest row of each group by ``order``, without the name of its load."""
    last = Window.partitionBy(*map(quoted, group)).orderBy(*[F.col(c).desc() for c in order])
    return rows.withColumn("_rn", F.row_number().over(last)).where(F.col("_rn") == 1).drop("_rn", LOAD)


def write_table(df: DataFrame, path: str) -> None:
    """Replace a table that is not divided by month."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
