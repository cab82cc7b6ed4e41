"""Decoded sheet rows of routed deliveries.

A sheet row is identified by ``(file_id, row_seq)``; a row that appears twice verbatim is the same
sheet row. Columns a delivery's header does not list are null, whatever the decoded row holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.dates import parse_date
from feedrecon.functions.keys import key_text
from feedrecon.operators.validate import BAD_DATE, MISSING_COLUMN, NULL_KEY, REASON, apply_row_rules
from feedrecon.specs import SourceSpec
from feedrecon.sources.tables import SHEET_COLUMNS


def payload_columns(lines: DataFrame) -> list[str]:
    """Columns of a line table other than the sheet-row identity."""
    return [c for c in lines.columns if c not in SHEET_COLUMNS]


def routed_rows(lines: DataFrame, deliveries: DataFrame, spec: SourceSpec, accepted_only: bool = True) -> DataFrame:
    """Rows of the deliveries routed to ``spec``, with ``batch_key`` and ``accepted``.

    The join key is ``file_id``. The delivery side is one narrow row per file (its load key and
    one flag per payload column saying whether the header lists it), so Spark's size check
    broadcasts it while it is below the broadcast threshold and falls back to a shuffled join on
    ``file_id`` beyond that.
    """
    payload = payload_columns(lines)
    files = deliveries.where(F.col("source") == spec.name)
    if accepted_only:
        files = files.where(F.col("accepted"))
    flags = [F.array_contains("header", c).alias(f"_has_{i}") for i, c in enumerate(payload)]
    files = files.select("file_id", "batch_key", "accepted", *flags)
    joined = lines.join(files, "file_id")
    return joined.select(
        "file_id",
        "row_seq",
        "batch_key",
        "accepted",
        *[F.when(F.col(f"_has_{i}"), F.col(c)).alias(c) for i, c in enumerate(payload)],
    )


def classified_rows(lines: DataFrame, deliveries: DataFrame, spec: SourceSpec) -> DataFrame:
    """Rows of accepted deliveries of ``spec`` with row rules applied (``_reason`` null when valid)."""
    return apply_row_rules(routed_rows(lines, deliveries, spec).drop("accepted"), spec)


def judged_rows(lines: DataFrame, deliveries: DataFrame, spec: SourceSpec) -> DataFrame:
    """Every row of every delivery routed to ``spec``, valid or with its reject reason, in one pass.

    Keys are canonical and the date is parsed. A rejected row has no ``year`` and ``month`` but its key
    and date as they stand in the line table, in ``_raw_key`` and ``_raw_date``.
    """
    raw = lines.select(
        "*", key_text(spec.key_columns).alias("_raw_key"), F.col(spec.date_column).cast("string").alias("_raw_date")
    )
    has_raw = deliveries.withColumn("header", F.concat("header", F.array(F.lit("_raw_key"), F.lit("_raw_date"))))
    rules = apply_row_rules(routed_rows(raw, has_raw, spec, accepted_only=False), spec)
    judged = rules.withColumn(REASON, F.when(F.col("accepted"), F.col(REASON)).otherwise(F.lit(MISSING_COLUMN)))
    valid = F.col(REASON).isNull()
    return judged.withColumns(
        {
            "year": F.when(valid, F.col("year")),
            "month": F.when(valid, F.col("month")),
            "_raw_key": F.when(~valid, F.col("_raw_key")),
            "_raw_date": F.when(~valid, F.col("_raw_date")),
        }
    ).drop("accepted")


def sheet_reasons(lines: DataFrame, deliveries: DataFrame, spec: SourceSpec) -> DataFrame:
    """Every row of every delivery routed to ``spec`` with its reject reason, raw key and raw date.

    ``_reason`` is ``missing_column`` for all rows of a delivery failing the header check, else
    ``null_key`` or ``bad_date`` by the row rules, else null (valid). ``raw_key`` and ``raw_date``
    are the decoded text as it stands in the line table.
    """
    files = deliveries.where(F.col("source") == spec.name).select("file_id", "accepted")
    rows = lines.join(files, "file_id")
    null_key = F.lit(False)
    for k in spec.key_columns:
        null_key = null_key | F.col(k).isNull()
    parsed = parse_date(F.col(spec.date_column), spec.date_format)
    return rows.select(
        "file_id",
        "row_seq",
        F.when(~F.col("accepted"), F.lit(MISSING_COLUMN))
        .when(null_key, F.lit(NULL_KEY))
        .when(parsed.isNull(), F.lit(BAD_DATE))
        .alias(REASON),
        key_text(spec.key_columns).alias("raw_key"),
        F.col(spec.date_column).cast("string").alias("raw_date"),
    )
