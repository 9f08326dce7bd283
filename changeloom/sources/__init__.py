"""Readers for logs, CDC messages, deliveries and database snapshots."""
