"""Brute-force reference implementations of the jobs that replay a log row by row in plain Python.

Each function is named after its job, takes the data directory and returns the expected rows.
"""
