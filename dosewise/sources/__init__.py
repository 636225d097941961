"""Readers for the record tables and for raw CSV export lines."""

from dosewise.sources.tables import read_administrations, read_table

__all__ = ["read_administrations", "read_table"]
