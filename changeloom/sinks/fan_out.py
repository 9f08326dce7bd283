"""Helpers for splitting a multi-table DataFrame and writing each table separately."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeloom.locations import Location, ScratchDirectory
from changeloom.workspace import get_shared_folder

# Maximum number of tables written concurrently, so that small writes share the cluster.
MAX_CONCURRENT_WRITES = 8

# Limits the number of tasks that read a small table, to avoid writing many small files.
_MIN_TASK_BYTES = 1 << 20

# Output file count above which it is worth shuffling before a partitioned write.
MAX_SPLIT_FILES = 20_000

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_WRITES,
) -> list[Result]:
    """Run ``action`` on each item concurrently in the caller's job group and wait for completion."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def repartition_for_write(
    rows: DataFrame, by: Sequence[str], partition_count: int
) -> DataFrame:
    """Prepare shuffled rows for a write to ``partition_count`` output partitions.

    Each task would write one file per partition. If that produces too many files, rebalance on the
    ``by`` columns first, so that adaptive query execution splits large partitions and coalesces
    small ones.
    """
    num_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.hint("rebalance", *by)
        if partition_count > 1 and partition_count * num_tasks > MAX_SPLIT_FILES
        else rows
    )


class StagedPartitions(NamedTuple):
    """Staged rows without the partition column, readable per partition value or all together."""

    by_value: dict[int, DataFrame]
    read_all: Callable[[], DataFrame]


@contextmanager
def fan_out(rows: DataFrame, by: str) -> Iterator[StagedPartitions]:
    """Materialize ``rows`` once and yield one DataFrame per value of the integer column ``by``.

    Rows are staged in the shared folder, one subfolder per value, so that each reader scans only
    its own rows; filtering a cached DataFrame would launch a task per partition for every table.
    The DataFrames are valid only until the context exits.
    """
    spark = rows.sparkSession
    schema = StructType([field for field in rows.schema if field.name != by])

    def read_partition(partition_dir: Location) -> DataFrame:
        num_tasks = math.ceil(partition_dir.size() / _MIN_TASK_BYTES)
        return spark.read.schema(schema).parquet(partition_dir.path).coalesce(num_tasks)

    with ScratchDirectory(get_shared_folder(spark)) as scratch:
        staging_dir = scratch / "rows"
        rows.write.partitionBy(by).parquet(staging_dir.path)
        by_value = {
            int(name.removeprefix(f"{by}=")): read_partition(staging_dir / name)
            for name in staging_dir.names()
            if name.startswith(f"{by}=")
        }
        yield StagedPartitions(
            by_value,
            lambda: spark.read.schema(schema).parquet(staging_dir.path).drop(by),
        )


def write_partitioned(rows: DataFrame, path: str, by: Sequence[str]) -> DataFrame:
    """Write ``rows`` as Parquet partitioned by the ``by`` columns, and read the result back.

    Filters on those columns then benefit from partition pruning.
    """
    rows.write.partitionBy(*by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .to(rows.schema.toNullable())
    )
