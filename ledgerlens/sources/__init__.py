"""Readers for the upload tables and CSV exports."""

from ledgerlens.sources.tables import LedgerTables, read_table

__all__ = ["LedgerTables", "read_table"]
