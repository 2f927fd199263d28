"""Readers and typed loaders of the raw fleet tables (fault feeds, vehicles, claims, ledger)."""

from faultline.sources.tables import read_table, write_table

__all__ = ["read_table", "write_table"]
