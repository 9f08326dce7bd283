"""Helpers for resolving work directories and writing job output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.sinks.tables import StoredTable
from changeloom.workspace import new_temp_path


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    """Return ``work_dir`` if set, otherwise a new temporary path in the shared directory."""
    return work_dir or new_temp_path(spark, "job")


def publish(df: DataFrame, work_dir: str | None, name: str) -> DataFrame:
    """Overwrite a table in the job's work directory with ``df`` and read it back."""
    spark = df.sparkSession
    output = StoredTable(spark, f"{resolve_work_dir(spark, work_dir)}/{name}").create(
        df.schema
    )
    output.replace(df)
    return output.read()
