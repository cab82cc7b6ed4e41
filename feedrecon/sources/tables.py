"""The input tables of a feed folder and their loading.

A feed folder holds one Parquet table per name: ``feed_files`` (the inbox, one row per delivered
file with its header), ``<source>_lines`` (decoded sheet rows of that source's deliveries),
``source_specs`` and ``key_pairs`` (configuration).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession

from feedrecon.session import apply_recommended_conf
from feedrecon.specs import ReconSpec, SourceSpec, recon_specs_from_table, source_specs_from_table

SHEET_COLUMNS = ("file_id", "row_seq")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a feed folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feeds:
    """The inbox, the decoded rows per source, and the configuration, as DataFrames."""

    files: DataFrame
    lines: dict[str, DataFrame] = field(hash=False)
    sources: tuple[SourceSpec, ...]
    pairs: tuple[ReconSpec, ...]

    def spec(self, name: str) -> SourceSpec:
        for s in self.sources:
            if s.name == name:
                return s
        raise KeyError(f"no configured source named {name!r}")

    @property
    def pair(self) -> ReconSpec:
        """The (first) configured key pairing."""
        if not self.pairs:
            raise ValueError("no key pairing configured")
        return self.pairs[0]

    def restrict(self, condition: Column) -> "Feeds":
        """The same feeds with only the inbox files satisfying ``condition`` delivered."""
        return replace(self, files=self.files.where(condition))


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Load a feed folder: configuration first, then one line table per configured source."""
    apply_recommended_conf(spark)
    sources = source_specs_from_table(read_table(spark, folder, "source_specs"))
    pairs = recon_specs_from_table(read_table(spark, folder, "key_pairs"))
    lines = {s.name: read_table(spark, folder, s.lines_table) for s in sources}
    return Feeds(files=read_table(spark, folder, "feed_files"), lines=lines, sources=sources, pairs=pairs)
