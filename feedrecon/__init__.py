"""feedrecon: consolidation and reconciliation of recurring business data feeds on Spark.

Deliveries (decoded spreadsheet sheets) land in an inbox. Each one is routed to a configured
source, validated, and upserted into a month-partitioned Parquet history; a one-row-per-key
snapshot is rebuilt from that history. The snapshots of two sources are then reconciled to find
keys present on one side only, counted by month, and exported as reports.

Every step is a DataFrame transformation, so the same code runs on a laptop and on a cluster.
"""

from feedrecon.specs import ReconSpec, SourceSpec

__all__ = ["ReconSpec", "SourceSpec"]
