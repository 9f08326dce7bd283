"""Job input tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``.

``products``
    The initial snapshot of a keyed table; ``product_changes`` is its changelog and
    ``product_loads`` holds its unvalidated bulk loads.
``change_envelopes``
    A single CDC stream for multiple source databases; ``source_columns`` is their catalog,
    ``schema_events`` holds their schema changes and ``applied_gtids`` is the target's applied GTID set.
``stored_cells``
    Three wide-column tables, whose changelogs are ``account_changes``, ``meter_changes`` and
    ``attribute_changes``.
``typed_rows``, ``events``
    A table covering every convertible type, and non-CDC application events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.locations import Location
from changeloom.operators.cells import CELL_SCHEMA
from changeloom.operators.changelog import normalize_changelog
from changeloom.plans.catalog import CATALOG_SCHEMA, Catalog, TableDef, read_catalog
from changeloom.plans.routing import Routing
from changeloom.plans.schema_history import SCHEMA_EVENTS_SCHEMA
from changeloom.plans.source_types import BIGINT, INT, TEXT, DateTime, Decimal
from changeloom.sources.envelopes import ENVELOPE_LOG_SCHEMA
from changeloom.sources.files import FileLog
from changeloom.sources.gtids import GTID_SET_SCHEMA

_CHANGE_SCHEMA = "seq bigint, row_kind string, logged_at timestamp_ntz"
_PRODUCT_SCHEMA = (
    "product_id bigint, product_name string, description string, weight decimal(20,10), "
    "category string, stock int"
)
SCHEMAS = {
    "products": _PRODUCT_SCHEMA,
    "product_changes": f"{_CHANGE_SCHEMA}, {_PRODUCT_SCHEMA}, sku string",
    "product_loads": (
        "line_no bigint, load_id bigint, product_id bigint, product_name string, "
        "description string, weight_text string, category string, stock int"
    ),
    "change_envelopes": ENVELOPE_LOG_SCHEMA,
    "source_columns": CATALOG_SCHEMA,
    "schema_events": SCHEMA_EVENTS_SCHEMA,
    "applied_gtids": GTID_SET_SCHEMA,
    "stored_cells": f"wide_table string, {CELL_SCHEMA}",
    "account_changes": (
        f"{_CHANGE_SCHEMA}, rowkey string, profile struct<nickname: string, age: int, verified: boolean>, "
        "wallet struct<visits: bigint, balance: decimal(12,2), last_seen: timestamp_ntz>"
    ),
    "meter_changes": (
        f"{_CHANGE_SCHEMA}, site string, meter_id bigint, reading double, volts int, health string, "
        "firmware string, event_ms bigint, reading_sec bigint, health_sec bigint"
    ),
    "attribute_changes": (
        f"{_CHANGE_SCHEMA}, tenant string, entity string, column_key string, column_value string"
    ),
}

# Session config key and default for the maximum bytes a streaming job reads per micro-batch. This
# also limits how much data is reprocessed after a failure.
BATCH_BYTES_SETTING = "spark.changeloom.batchBytes"
BATCH_BYTES = 256 << 30

PRODUCT_KEY = ["product_id"]
PRODUCT_VALUE_COLUMNS = ["product_name", "description", "weight", "category", "stock"]
PRODUCT_COLUMNS = PRODUCT_KEY + PRODUCT_VALUE_COLUMNS

SCALAR_COLUMNS = [
    *["flag", "tiny", "small", "whole", "big", "ratio", "score", "amount"],
    *["caption", "raw_bytes", "local_at", "instant_at"],
]

ORDER_SHARDS = Routing(databases="shop_.*", including="orders_[0-9]+")
ORDER_TYPES = {
    "order_id": BIGINT,
    "customer_id": BIGINT,
    "status": TEXT,
    "amount": Decimal(20, 4),
    "note": TEXT,
    "placed_at": DateTime(),
}
ORDERS = TableDef.declare(ORDER_TYPES, keys=["order_id"])
CUSTOMERS = TableDef.declare(
    {"id": BIGINT, "first_name": TEXT, "last_name": TEXT, "email": TEXT, "tier": TEXT},
    keys=["id"],
)
STOCK = TableDef.declare(
    {"warehouse": TEXT, "sku_id": BIGINT, "quantity": INT}, keys=["warehouse", "sku_id"]
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table in full, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def log(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> FileLog:
    """Open an input table as a source that supports both batch and streaming reads."""
    path = f"{data_dir}/{name}.parquet"
    batch_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)))
    return FileLog(spark, path, SCHEMAS[name], max_bytes=batch_bytes, spread=spread)


def size(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the size of an input table in bytes."""
    return Location(spark, f"{data_dir}/{name}.parquet").size()


def open_capture_log(spark: SparkSession, data_dir: str) -> FileLog:
    return log(spark, data_dir, "change_envelopes", spread=True)


def read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_capture_log(spark, data_dir).read()


def catalog(
    spark: SparkSession, data_dir: str, routing: Routing | None = None
) -> Catalog:
    """Read the source table definitions, optionally filtered by ``routing``."""
    source_columns = table(spark, data_dir, "source_columns")
    return read_catalog(
        routing.filter_tables(source_columns) if routing else source_columns
    )


def read_product_changelog(
    spark: SparkSession, data_dir: str, **options: bool
) -> DataFrame:
    """Read the product changelog as upserts and deletes; see ``normalize_changelog`` for options."""
    return normalize_changelog(
        table(spark, data_dir, "product_changes"), PRODUCT_KEY, **options
    )
