"""Configuration of sources and of the key pairing between them.

Both come from small configuration tables (one row per source, one row per pairing). They are read
once on the driver and then drive every DataFrame expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Date formats a source may declare; anything else (or null) means "infer".
FORMAT_YEAR_MONTH = "YYYYMM"
FORMAT_DAY_FIRST = "DD-MM-YYYY"


@dataclass(frozen=True)
class SourceSpec:
    """One configured source of deliveries.

    A delivery belongs to the first source, by ``route_order``, whose ``file_pattern`` occurs in its
    file name ignoring case. ``key_columns`` identify a record, ``date_column`` holds the date that
    decides its month, parsed according to ``date_format``.
    """

    name: str
    route_order: int
    file_pattern: str
    key_columns: tuple[str, ...]
    date_column: str
    date_format: str | None = None
    sheet_index: int = 0

    @property
    def required_columns(self) -> tuple[str, ...]:
        """Columns a delivery's header must hold: the keys, then the date."""
        return (*self.key_columns, self.date_column)

    @property
    def lines_table(self) -> str:
        """Name of the table holding the decoded sheet rows of this source's deliveries."""
        return f"{self.name}_lines"


@dataclass(frozen=True)
class ReconSpec:
    """Which column of each source holds the shared identifier."""

    name: str
    left_source: str
    left_key: str
    right_source: str
    right_key: str


def source_specs_from_table(df: DataFrame) -> tuple[SourceSpec, ...]:
    """Read the source configuration table, ordered by routing priority."""
    specs = [
        SourceSpec(
            name=r["source_name"],
            route_order=int(r["route_order"]),
            file_pattern=r["file_pattern"],
            key_columns=tuple(r["key_columns"]),
            date_column=r["date_column"],
            date_format=r["date_format"],
            sheet_index=int(r["sheet_index"] or 0),
        )
        for r in df.collect()
    ]
    return tuple(sorted(specs, key=lambda s: (s.route_order, s.name)))


def recon_specs_from_table(df: DataFrame) -> tuple[ReconSpec, ...]:
    """Read the key pairing table."""
    return tuple(
        ReconSpec(
            name=r["pair_name"],
            left_source=r["left_source"],
            left_key=r["left_key"],
            right_source=r["right_source"],
            right_key=r["right_key"],
        )
        for r in df.collect()
    )
