"""Inputs and outputs: declared-schema table reads, landed pages, sinks."""

from garpscan.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
