"""Readers for trade tables, CSV lines and message topics."""

from ticklake.sources.tables import read_table, read_trades

__all__ = ["read_table", "read_trades"]
