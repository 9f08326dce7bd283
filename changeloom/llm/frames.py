"""Shared helpers for corpus operators: input selection, Arrow batching and materialization."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeloom.functions.columns import require_columns
from changeloom.locations import ScratchDirectory
from changeloom.workspace import materialize, get_shared_folder

# A task's working arrays take tens of times as much memory as the text slice it is processing.
SLICE_BYTES, SLICE_ROWS = 1 << 20, 2048

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 7 MB unless the session already sets a limit. Executors hold several
    off-heap copies of each text batch, and that memory is not released."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 7 << 20)


def with_positional_names(df: DataFrame) -> DataFrame:
    """Rename the columns to ``c0``, ``c1``, ... to avoid name collisions."""
    return df.toDF(*[f"c{index}" for index in range(len(df.columns))])


def get_positional_column(df: DataFrame, name: str) -> Column:
    """Resolve the first column named exactly ``name`` against ``with_positional_names(df)``."""
    require_columns(df, [name], "input")
    return F.col(f"c{df.columns.index(name)}")


def select_by_name(df: DataFrame, *names: str) -> DataFrame:
    """Select columns by exact name, regardless of how the other columns are named."""
    return with_positional_names(df).select(
        *[get_positional_column(df, name).alias(name) for name in names]
    )


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any ``extra_columns``."""
    limit_arrow_batch_size(docs.sparkSession)
    return select_by_name(docs, "doc_id", "text", *extra_columns).withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": sanitize_text(F.col("text"))}
    )


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield the bounds of roughly equal slices that exceed ``limit`` by at most one item."""
    if len(sizes):
        offsets = np.cumsum(sizes) - sizes
        total = int(offsets[-1] + sizes[-1])
        slice_ids = offsets // (total // (total // limit + 1) + 1)
        yield from pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
        )


def group_batches(
    batches: Iterator[pa.RecordBatch],
    limit: int,
    size_fn: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive batches until their total size, measured by ``size_fn``, exceeds ``limit``."""
    group, total = [], 0
    for batch in filter(len, batches):
        group = [*group, batch]
        total = total + size_fn(batch)
        if total > limit:
            yield group
            group, total = [], 0
    if group:
        yield group


def row_sizes(batch: pa.RecordBatch | pa.Table, min_size: int) -> np.ndarray:
    """Return the byte length of each row's ``text``, if present, with a floor of ``min_size``."""
    if "text" not in batch.schema.names:
        return np.full(batch.num_rows, min_size)
    return np.maximum(
        pc.binary_length(batch["text"]).to_numpy(), min_size, dtype=np.int64
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Apply ``func``, which returns columns keyed by name, to size-bounded slices of whole rows."""
    limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slice_bounds(
                row_sizes(batch, max_bytes // max_rows), max_bytes
            ):
                yield pa.RecordBatch.from_pydict(
                    func(batch[start:end]), schema=arrow_schema
                )

    return df.mapInArrow(map_batches, spark_schema)


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder, clean up its shuffle files and read it back."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class TempTables(ScratchDirectory):
    """Temporary tables in the shared folder, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(get_shared_folder(spark))

    def store(self, df: DataFrame) -> DataFrame:
        return store(df, (self / uuid.uuid4().hex).path)
