"""Readers for the raw order tables and delivered CSV export files."""

from tillroll.sources.tables import read_table

__all__ = ["read_table"]
