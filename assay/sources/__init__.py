"""Inputs and outputs: named tables, delivered files, queries, JDBC, writers."""

from assay.sources.tables import Tables

__all__ = ["Tables"]
