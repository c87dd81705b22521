"""Readers for snapshot tables, SQL sources, table copies and sinks."""
