"""Jobs that partition work across readers and writers and profile the load on a sink."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from changeloom.jobs import inputs
from changeloom.jobs.inputs import PRODUCT_KEY
from changeloom.jobs.outputs import resolve_work_dir
from changeloom.operators import partitioning, profiling
from changeloom.operators.forecast import forecast_hourly_volume
from changeloom.operators.partitioning import PARTITION_ID, ByModulo, ByRange
from changeloom.sinks.fan_out import write_partitioned
from changeloom.sources.envelopes import parse_data_events

CHUNK_ROWS = 200
LOAD_WRITERS = 8
HOT_KEY_SHARE = 0.01
TRAINING_START = datetime(2025, 3, 3)
TRAINING_WEEKS = 3

HISTORY_PARTITIONS = ByRange(
    "logged_at",
    [date(2025, 3, 10), date(2025, 3, 17), date(2025, 3, 24), date(2025, 3, 29)],
)
HISTORY_SUBPARTITIONS = ByModulo("product_id", 8)


def snapshot_chunk_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the unevenly distributed product ids into snapshot ranges of equal row count."""
    products = inputs.table(spark, data_dir, "products")
    ranges = partitioning.chunk_ranges(products, "product_id", CHUNK_ROWS)
    return ranges.withColumnsRenamed({"start": "start_id", "end": "end_id"})


def cluster_by_partition(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the changelog for a partitioned history table so that no file spans partitions."""
    clustered = partitioning.cluster_by_partition(
        inputs.table(spark, data_dir, "product_changes"),
        HISTORY_PARTITIONS,
        HISTORY_SUBPARTITIONS,
        order=["product_id", "seq"],
    )
    output_dir = f"{resolve_work_dir(spark, work_dir)}/history"
    history = write_partitioned(clustered, output_dir, [PARTITION_ID])
    return history.select("seq", "product_id", PARTITION_ID, "write_order")


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes and distinct changed products per day; the ratio shows compaction savings."""
    changes = inputs.read_product_changelog(spark, data_dir)
    return profiling.count_changed_keys_per_day(changes, PRODUCT_KEY, "logged_at")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot product keys that dominate the changelog and would overload a single writer."""
    changes = inputs.table(spark, data_dir, "product_changes")
    return profiling.find_hot_keys(changes, "product_id", HOT_KEY_SHARE)


def approx_load_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate product id split points that balance the deliveries across bulk-load writers."""
    deliveries = inputs.table(spark, data_dir, "product_loads")
    return partitioning.split_points(deliveries, "product_id", LOAD_WRITERS)


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the commit-to-capture latency for each table."""
    return profiling.compute_capture_lag(
        parse_data_events(inputs.read_envelopes(spark, data_dir))
    )


def forecast_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly writes for the week after the training period, to schedule loads off-peak."""
    changes = inputs.table(spark, data_dir, "product_changes")
    return forecast_hourly_volume(
        changes, "seq", "logged_at", TRAINING_START, TRAINING_WEEKS
    )
