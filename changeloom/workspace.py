"""Shared storage for intermediate results, and size-checked metadata collection and broadcast."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeloom.locations import Location, ScratchDirectory

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Session config limiting the metadata rows (catalog columns, schema events, etc.) to collect.
MAX_METADATA_ROWS_SETTING = "spark.changeloom.maxMetadataRows"
MAX_METADATA_ROWS = 1_000_000

MAX_BROADCAST_BYTES = 32 << 20


def get_shared_folder(spark: SparkSession) -> Location:
    """Return a directory that is accessible to all executors and survives executor loss.

    On a cluster, set it with ``spark.checkpoint.dir``. Only a local session may leave that unset,
    in which case it uses a temporary directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="changeloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        path = sc.getCheckpointDir()
    return Location(spark, path)


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return (get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}").path


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back to avoid recomputation."""
    spark = rows.sparkSession
    path = path or new_temp_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Truncates lineage in a loop by materializing each iteration and deleting the previous one."""

    def __init__(self) -> None:
        self._scratch: ScratchDirectory | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, invalidating the DataFrame returned by the previous call."""
        previous_dir, self._scratch = self._scratch, ScratchDirectory(
            get_shared_folder(rows.sparkSession)
        )
        materialized_df = materialize(rows, (self._scratch / "rows").path)
        if previous_dir is not None:
            previous_dir.discard()
        return materialized_df


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block and delete the files on exit."""
    with ScratchDirectory(get_shared_folder(rows.sparkSession)) as scratch_dir:
        yield materialize(rows, (scratch_dir / "rows").path)


def collect_metadata(
    rows: DataFrame, description: str, max_rows: int | None = None
) -> list[dict[str, Any]]:
    """Collect metadata, such as a catalog, to the driver; raise if it exceeds ``max_rows``."""
    if max_rows is None:
        limit = rows.sparkSession.conf.get(
            MAX_METADATA_ROWS_SETTING, str(MAX_METADATA_ROWS)
        )
        max_rows = int(limit)
        description = f"{description}, the limit that {MAX_METADATA_ROWS_SETTING} sets"
    collected_rows = rows.limit(max_rows + 1).collect()
    if len(collected_rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return [row.asDict(recursive=True) for row in collected_rows]


def create_metadata_df(
    spark: SparkSession,
    records: Iterable[Mapping[str, Any]],
    schema: str,
    *,
    to_join: bool = False,
) -> DataFrame:
    """Create a metadata DataFrame, with a broadcast hint if ``to_join`` is set and it is small."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        list(records), schema=to_arrow_schema(spark_schema)
    )
    df = spark.createDataFrame(arrow_table, spark_schema)
    return (
        df.hint("broadcast")
        if to_join and arrow_table.nbytes <= MAX_BROADCAST_BYTES
        else df
    )
