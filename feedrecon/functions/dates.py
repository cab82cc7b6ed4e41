"""Date parsers for the date column of a source.

Every parser is a Column expression built from Spark's string functions, regular expressions and
``try_make_timestamp_ntz``, so parsing runs inside the JVM. Each row is parsed on its own
(a fixed list of accepted shapes, never a format guessed from other rows); a value that does not
fit returns null, which later rejects the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedrecon.specs import FORMAT_DAY_FIRST, FORMAT_YEAR_MONTH

# Accepted shapes. Day (or month) first: one or two digits, the same separator twice, a four-digit
# year. ISO: YYYY-MM-DD. Either may be followed by one space and H:MM or H:MM:SS (24-hour clock).
_TIME = r"(?: [0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?"
_TWO_PARTS_FIRST = r"^[0-9]{1,2}([-/.])[0-9]{1,2}\1[0-9]{4}" + _TIME + r"\z"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}" + _TIME + r"\z"
_NUMBER = r"[0-9]+"


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


# Characters removed around a value: spaces and tabs, and for free text any ASCII white space.
_BLANKS = " \t"
_WHITE = " \t\n\r\f\x0b"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.btrim(c, F.lit(_BLANKS))


def strip_white(c: Column) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks, form feeds)."""
    return F.btrim(c, F.lit(_WHITE))


def parse_yyyymm(c: Column) -> Column:
    """``202305`` (text or number, spaces and tabs around allowed) -> 2023-05-01 00:00, else null."""
    s = strip_blanks(c.cast("string"))
    # Six digits; try_make_timestamp_ntz turns months 00 and 13..99 into null.
    return F.when(
        s.rlike(r"^[0-9]{6}\z"),
        F.try_make_timestamp_ntz(
            F.substring(s, 1, 4).cast("int"),
            F.substring(s, 5, 2).cast("int"),
            F.lit(1),
            F.lit(0),
            F.lit(0),
            F.lit(0),
        ),
    )


def _timestamp_from(parts: Column, year: int, month: int, day: int) -> Column:
    """Timestamp from the numbers of a matched date text (1-based positions), null if impossible."""

    def num(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i)).cast("int")

    hour, minute, second = (F.coalesce(num(i), F.lit(0)) for i in (4, 5, 6))
    valid_clock = (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(
        valid_clock,
        F.try_make_timestamp_ntz(num(year), num(month), num(day), hour, minute, second.cast("decimal(8,6)")),
    )


def _parse_shapes(c: Column, day_first: bool) -> Column:
    def parse(s: Column) -> Column:
        parts = F.regexp_extract_all(s, F.lit(_NUMBER), 0)
        first = (3, 2, 1) if day_first else (3, 1, 2)
        return _let(
            parts,
            lambda p: F.when(s.rlike(_ISO), _timestamp_from(p, 1, 2, 3)).when(
                s.rlike(_TWO_PARTS_FIRST), _timestamp_from(p, *first)
            ),
        )

    return _let(strip_white(c.cast("string")), parse)


def parse_day_first(c: Column) -> Column:
    """Day-first text: D-M-YYYY, D/M/YYYY, D.M.YYYY or YYYY-MM-DD, each with an optional time.

    ``01-05-2026`` is the 1st of May. Impossible dates, serial numbers and words give null.
    """
    return _parse_shapes(c, day_first=True)


def parse_inferred(c: Column) -> Column:
    """Parse as a source without a configured format: ISO first, otherwise month first."""
    return _parse_shapes(c, day_first=False)


def parse_date(c: Column, date_format: str | None) -> Column:
    """Dispatch on a source's declared date format."""
    if date_format == FORMAT_YEAR_MONTH:
        return parse_yyyymm(c)
    if date_format == FORMAT_DAY_FIRST:
        return parse_day_first(c)
    return parse_inferred(c)
