"""Readers and writers for the warehouse tables."""

from scanledger.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
