"""Discovery, routing and header checks of inbox deliveries.

Works on the inbox table (one row per file, with its sheet header), never on the rows inside the
files, so everything here is cheap and is computed before any row is read or written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon.operators.ordering import global_rank
from feedrecon.specs import SourceSpec

DELIVERY_EXTENSION = ".xlsx"


NAME_ORDER = ("file_name", "file_id")
ARRIVAL_ORDER = ("received_at", "file_id")
LIST_ORDER = ("position", "file_id")


def listed_only(files: DataFrame, positions: DataFrame) -> DataFrame:
    """The files that an explicit list names (``file_id, position``), to be loaded in ``LIST_ORDER``."""
    padded = F.lpad(F.col("position").cast("string"), 20, "0")
    return files.join(positions.select("file_id", padded.alias("position")), "file_id")


def discover(files: DataFrame, ranked: bool = False, order: tuple[str, ...] = NAME_ORDER) -> DataFrame:
    """Deliveries a run loads, with ``batch_key``, their position in load order.

    Only ``.xlsx`` files (extension in any case) are deliveries. Load order is the code-point order
    of the file name, then ``file_id``: name order, not arrival time, decides which arrival wins.
    ``batch_key`` holds the name as text and the id, which sorts in load order without any global
    pass. With ``ranked``, ``batch_seq`` adds the 1-based rank in that order. An incremental load
    passes ``ARRIVAL_ORDER`` instead, so that arrival time decides, and an explicit list ``LIST_ORDER``.
    """
    position, file_id = order
    workbooks = files.where(F.lower(F.col("file_name")).endswith(DELIVERY_EXTENSION)).withColumn(
        "batch_key", F.struct(F.col(position).cast("string").alias("position"), F.col(file_id).alias("file_id"))
    )
    if not ranked:
        return workbooks
    return global_rank(workbooks, [F.col(c) for c in order], "batch_seq")


def route_expr(sources: Sequence[SourceSpec], file_name: Column) -> Column:
    """Name of the first source (by route order) whose pattern occurs in the name, ignoring case."""
    name = F.lower(file_name)
    expr = None
    for spec in sorted(sources, key=lambda s: s.route_order):
        cond = name.contains(spec.file_pattern.lower())
        expr = F.when(cond, F.lit(spec.name)) if expr is None else expr.when(cond, F.lit(spec.name))
    return expr if expr is not None else F.lit(None).cast("string")


def missing_expr(sources: Sequence[SourceSpec], source: Column, header: Column) -> Column:
    """Required columns (keys, then date) of the routed source that the header lacks, in order."""
    expr = None
    for spec in sources:
        required = F.array(*[F.lit(c) for c in spec.required_columns])
        lacking = F.filter(required, lambda c: ~F.array_contains(header, c))
        expr = F.when(source == spec.name, lacking) if expr is None else expr.when(source == spec.name, lacking)
    return expr if expr is not None else F.lit(None).cast("array<string>")


def routed_deliveries(
    files: DataFrame, sources: Sequence[SourceSpec], ranked: bool = False, order: tuple[str, ...] = NAME_ORDER
) -> DataFrame:
    """Discovered deliveries with their ``source`` (null when skipped) and header check.

    ``missing`` lists the required columns the header lacks; ``accepted`` is true when the delivery
    is routed and lacks nothing. A rejected delivery is rejected whole, before anything is written.
    """
    found = discover(files, ranked, order)
    routed = found.withColumn("source", route_expr(sources, F.col("file_name")))
    checked = routed.withColumn("missing", missing_expr(sources, F.col("source"), F.col("header")))
    return checked.withColumn("accepted", F.col("source").isNotNull() & (F.size("missing") == 0))


def header_failures(deliveries: DataFrame) -> DataFrame:
    """Routed deliveries whose header lacks a required column, naming what is missing."""
    return deliveries.where(F.col("source").isNotNull() & (F.size("missing") > 0)).select(
        "file_id", "file_name", "source", "missing", F.col("header").alias("available")
    )


def schema_drift(deliveries: DataFrame) -> DataFrame:
    """Per source and header column: how many routed deliveries have it, lack it, and when.

    ``first_batch`` and ``last_batch`` are the lowest and highest load rank of deliveries having it.
    """
    routed = deliveries.where(F.col("source").isNotNull())
    per_source = routed.groupBy("source").agg(F.count(F.lit(1)).alias("_routed"))
    columns = routed.select("source", "file_id", "batch_seq", F.explode(F.array_distinct("header")).alias("column_name"))
    having = columns.groupBy("source", "column_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("batch_seq").alias("first_batch"),
        F.max("batch_seq").alias("last_batch"),
    )
    return having.join(per_source, "source").select(
        "source",
        "column_name",
        "files",
        (F.col("_routed") - F.col("files")).alias("missing_files"),
        F.col("first_batch").cast("int"),
        F.col("last_batch").cast("int"),
    )
