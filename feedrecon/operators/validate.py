"""Row rules of a load: null keys, canonical keys, date parsing, reject accounting.

Rules apply in a fixed order: a row with a null key is rejected as ``null_key`` (even if its date
is also bad); otherwise its key becomes canonical and a date that does not parse rejects it as
``bad_date``. Valid rows gain ``year`` and ``month`` of their date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.dates import parse_date
from feedrecon.functions.keys import canonical_key
from feedrecon.specs import SourceSpec

REASON = "_reason"
NULL_KEY = "null_key"
BAD_DATE = "bad_date"
MISSING_COLUMN = "missing_column"


def apply_row_rules(rows: DataFrame, spec: SourceSpec) -> DataFrame:
    """Add ``_reason`` (null for valid rows), canonical keys, the parsed date, ``year`` and ``month``.

    The key columns are replaced by their canonical text and the date column by its parsed value; columns
    of the sheet named ``year`` or ``month`` give way to those of the date.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in spec.key_columns])
    parsed = parse_date(F.col(spec.date_column), spec.date_format)
    out = rows.withColumn("_parsed", parsed).withColumn(
        REASON, F.when(null_key, F.lit(NULL_KEY)).when(F.col("_parsed").isNull(), F.lit(BAD_DATE))
    )
    replaced = []
    for c in rows.columns:
        if c in spec.key_columns:
            replaced.append(canonical_key(F.col(c), types[c]).alias(c))
        elif c in ("year", "month"):
            continue
        elif c == spec.date_column:
            replaced.append(F.col("_parsed").alias(c))
        else:
            replaced.append(F.col(c))
    return out.select(
        *replaced,
        F.year("_parsed").alias("year"),
        F.month("_parsed").alias("month"),
        REASON,
    )


def valid_only(classified: DataFrame) -> DataFrame:
    """Rows that pass every rule, without the reason column."""
    return classified.where(F.col(REASON).isNull()).drop(REASON)


def reject_counts(sheet: DataFrame, reasons: DataFrame) -> DataFrame:
    """Per routed delivery: rows read, whether the file was rejected, null keys, bad dates, valid.

    ``sheet`` holds every row of every routed delivery as ``file_id, row_seq`` with ``_reason``
    (``missing_column`` for rows of rejected files); ``reasons`` is one row per routed delivery with
    ``file_id``, ``source`` and ``accepted``. A sheet row repeated verbatim is counted once, so
    copies are removed on the two identity columns only, never on whole rows.
    """
    distinct_rows = sheet.select("file_id", "row_seq", REASON).dropDuplicates(["file_id", "row_seq"])
    per_file = distinct_rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col(REASON) == NULL_KEY).alias("null_keys"),
        F.count_if(F.col(REASON) == BAD_DATE).alias("bad_dates"),
        F.count_if(F.col(REASON).isNull()).alias("valid"),
    )
    joined = reasons.select("file_id", "source", "accepted").join(per_file, "file_id", "left")
    rejected = ~F.col("accepted")

    def count(c: str) -> F.Column:
        return F.when(rejected, F.lit(0)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast("bigint")

    return joined.select(
        "file_id",
        "source",
        F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint").alias("rows_read"),
        rejected.alias("file_rejected"),
        count("null_keys").alias("null_keys"),
        count("bad_dates").alias("bad_dates"),
        count("valid").alias("valid"),
    )
