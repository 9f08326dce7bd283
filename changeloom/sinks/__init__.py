"""Sinks for change data: stored tables, cell tables and SQL databases."""
