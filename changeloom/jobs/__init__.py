"""Runnable jobs over a directory of CDC data; see ``inputs`` for the input tables.

Each job takes a SparkSession and the data directory and returns its result. Jobs that persist data
also take a ``work_dir``, which defaults to a new directory under the shared checkpoint directory;
a streaming job resumes when rerun with the same ``work_dir``. Modules ending in ``_sql`` define
equivalent DuckDB queries for their sibling modules, named after the jobs in uppercase.
"""
