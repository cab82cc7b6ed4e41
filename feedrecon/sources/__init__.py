"""Inputs and stored tables: the inbox, decoded sheet rows, the Parquet history and snapshot."""
