"""Change data capture (CDC) on Spark: apply inserts, updates, deletes and schema changes to tables.

``sources`` read change logs, ``plans`` define source-to-target mappings, ``operators`` and
``functions`` transform DataFrames and Columns, ``sinks`` write the results, ``streaming`` updates
them incrementally, and ``jobs`` composes these into runnable jobs.
"""

__version__ = "0.1.0"
