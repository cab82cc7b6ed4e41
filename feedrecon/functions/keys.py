"""Canonical and loose forms of record keys.

Keys arrive as text or as numeric cells. They are stored and compared in one canonical text form:
the text exactly as typed, except that a numeric cell rendered as ``700012345678.0`` loses its
``.0``. Nothing is trimmed or case-folded, so ``t003`` and ``T003`` are different keys; the loose
form exists only to diagnose such near misses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrecon.functions.dates import strip_white

# Digits, a dot, then only zeros: a whole number written by a numeric spreadsheet cell.
_WHOLE_NUMBER_TEXT = r"^([0-9]+)\.0+\z"


def canonical_key(c: Column, data_type: T.DataType | None = None) -> Column:
    """Canonical text of a key column of the given type (string when not stated)."""
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("string")
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e38))
        return F.when(whole, c.cast("decimal(38,0)").cast("string")).otherwise(c.cast("string"))
    text = c.cast("string")
    # Most keys hold no dot; the regular expression runs only for those that do.
    return F.when(text.contains("."), F.regexp_replace(text, _WHOLE_NUMBER_TEXT, "$1")).otherwise(text)


def key_text(columns: Sequence[str]) -> Column:
    """One text for a record's key: the column's own text, or a JSON array if there are several."""
    texts = [F.col(c).cast("string") for c in columns]
    return texts[0] if len(texts) == 1 else F.to_json(F.array(*texts))


def loose_key(c: Column) -> Column:
    """Key with surrounding white space removed, upper-cased, and a numeric ``.0`` tail dropped."""
    return F.regexp_replace(F.upper(strip_white(c.cast("string"))), _WHOLE_NUMBER_TEXT, "$1")
