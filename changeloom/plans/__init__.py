"""Replication metadata: source types, table definitions, routing and schema history."""
