"""Typed readers for the input tables and the report sink."""

from campaignlens.sources.tables import INPUT_TABLES, SCHEMAS, Inputs, read_table
from campaignlens.sources.sink import publish_table, read_report, write_report

__all__ = ["INPUT_TABLES", "SCHEMAS", "Inputs", "publish_table", "read_table", "read_report", "write_report"]
