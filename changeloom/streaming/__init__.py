"""Restartable Structured Streaming jobs that keep target tables up to date."""
