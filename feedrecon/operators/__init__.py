"""DataFrame-to-DataFrame operators: validation, consolidation, reconciliation, statistics."""
