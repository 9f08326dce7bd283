"""Jobs for the accounts, meters and attributes wide-column tables. Binary output is hex-encoded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from changeloom.functions.cell_bytes import from_bytes
from changeloom.jobs import inputs
from changeloom.jobs.inputs import CUSTOMERS, SCALAR_COLUMNS
from changeloom.jobs.outputs import publish, resolve_work_dir
from changeloom.operators import cell_state, cells
from changeloom.operators.cells import (
    CELL_COLUMNS,
    FAMILY,
    QUALIFIER,
    ROW_KEY,
    VALUE,
    VERSION,
    VERSION_SOURCE,
    CellOptions,
)
from changeloom.operators.changelog import (
    OP,
    REASON,
    SEQ,
    UPSERT,
    drop_deletes,
    deduplicate_by_position,
    is_delete,
    normalize_changelog,
)
from changeloom.operators.decode import decode_changes, parse_image_field
from changeloom.plans.routing import DB, TABLE
from changeloom.sinks.cell_table import CellTable
from changeloom.sinks.tables import Batch, Journal
from changeloom.sources.envelopes import parse_envelopes
from changeloom.streaming.runner import StreamOptions, run_stream
from changeloom.streaming.tables import stream_cells
from changeloom.workspace import computed_once

CLOCK = "logged_at"
METER_KEY = ["site", "meter_id"]
METER_VALUES = ["reading", "volts", "health", "firmware"]
ATTRIBUTE_KEY = ["tenant", "entity"]

# 2025-02-24 00:00 UTC.
ATTRIBUTES_AS_OF_MS = 1_740_355_200_000

_PUT = [SEQ, QUALIFIER, ROW_KEY, VERSION, VALUE]


def _select_readable(rows: DataFrame, *names: str) -> DataFrame:
    display_columns = {
        SEQ: F.col(SEQ).alias("seq"),
        ROW_KEY: F.hex(ROW_KEY).alias("row_key_hex"),
        VALUE: F.hex(VALUE).alias("value_hex"),
    }
    return rows.select(*[display_columns.get(name, name) for name in names])


def _stored(
    spark: SparkSession, data_dir: str, wide_table: str, *families: str
) -> DataFrame:
    cells_df = inputs.table(spark, data_dir, "stored_cells").where(
        F.col("wide_table") == wide_table
    )
    return cells_df.where(F.col(FAMILY).isin(*families)) if families else cells_df


def _read_changes(
    spark: SparkSession, data_dir: str, name: str, keys: list[str]
) -> DataFrame:
    return normalize_changelog(inputs.table(spark, data_dir, name), keys)


def _read_change_stream(
    spark: SparkSession, data_dir: str, name: str, keys: list[str]
) -> DataFrame:
    return normalize_changelog(
        inputs.log(spark, data_dir, name, spread=True).stream(), keys
    )


def _to_meter_cells(changes: DataFrame, options: CellOptions) -> DataFrame:
    columns = [*METER_KEY, *METER_VALUES, *sorted(options.version_columns)]
    return cells.rows_to_cells(
        changes.select(SEQ, OP, CLOCK, *columns), METER_KEY, options, CLOCK
    )


def _build_meter_puts(
    spark: SparkSession, data_dir: str, options: CellOptions
) -> DataFrame:
    upserts = drop_deletes(_read_changes(spark, data_dir, "meter_changes", METER_KEY))
    return _to_meter_cells(deduplicate_by_position(upserts), options)


def _get_latest_meter_cells(
    spark: SparkSession, data_dir: str, options: CellOptions
) -> DataFrame:
    log_df = inputs.log(spark, data_dir, "meter_changes", spread=True).read()
    mutations = _to_meter_cells(normalize_changelog(log_df, METER_KEY), options)
    merged = cell_state.apply_cell_mutations(
        _stored(spark, data_dir, "meters", "f"), mutations
    )
    return _select_readable(
        cell_state.get_latest_cells(merged), ROW_KEY, QUALIFIER, VERSION, VALUE
    )


def _apply_mutation_stream(
    seed_df: DataFrame, mutations: DataFrame, work_dir: str | None
) -> DataFrame:
    work = resolve_work_dir(seed_df.sparkSession, work_dir)
    target = CellTable(seed_df.sparkSession, f"{work}/cells").seed(seed_df)
    stream_cells(mutations, target, StreamOptions(f"{work}/stream"))
    return _select_readable(target.read(), *CELL_COLUMNS)


def family_cell_sink(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream nested account rows into a wide-column table, with one column family per struct."""
    changes = _read_change_stream(spark, data_dir, "account_changes", ["rowkey"])
    mutations = cells.families_to_cells(changes, CLOCK)
    return _apply_mutation_stream(
        _stored(spark, data_dir, "accounts"), mutations, work_dir
    )


def flat_cell_sink(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream sparse meter rows into a wide-column table; nulls do not overwrite existing values."""
    changes = _read_change_stream(spark, data_dir, "meter_changes", METER_KEY)
    mutations = _to_meter_cells(changes, CellOptions())
    return _apply_mutation_stream(
        _stored(spark, data_dir, "meters"), mutations, work_dir
    )


def versioned_cell_sink(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream meter rows versioned by device event time, so individual versions can be corrected."""
    changes = _read_change_stream(spark, data_dir, "meter_changes", METER_KEY)
    options = CellOptions(version_column="event_ms", mark_version_columns=False)
    return _apply_mutation_stream(
        _stored(spark, data_dir, "meters"), _to_meter_cells(changes, options), work_dir
    )


def dynamic_cell_sink(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream attribute rows into a wide-column table; each row supplies its column qualifier."""
    changes = _read_change_stream(spark, data_dir, "attribute_changes", ATTRIBUTE_KEY)
    mutations = cells.dynamic_to_cells(changes, ATTRIBUTE_KEY, clock=CLOCK)
    return _apply_mutation_stream(
        _stored(spark, data_dir, "attributes"), mutations, work_dir
    )


def envelopes_to_cells(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream CDC events into a customer serving table, quarantining invalid messages.

    Every put has the same version, so the table holds only the current value of each cell.
    """
    work = resolve_work_dir(spark, work_dir)
    target = CellTable(spark, f"{work}/cells")
    quarantine = Journal(spark, f"{work}/quarantine")
    has_null_key = (F.col(TABLE) == "customers") & parse_image_field(
        CUSTOMERS.key_columns[0]
    ).isNull()
    reason = F.coalesce(REASON, F.when(has_null_key, "null_key")).alias(REASON)
    image_cols = ["image", "before"]

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        events = parse_envelopes(batch_df).select(
            SEQ, reason, "envelope", "op", DB, TABLE, *image_cols
        )
        is_invalid = F.col(REASON).isNotNull()
        with computed_once(
            events.where(is_invalid | (F.col(TABLE) == "customers"))
        ) as filtered:
            quarantine.record(
                filtered.where(is_invalid).select(SEQ, REASON, "envelope"), batch
            )
            changes = decode_changes(filtered.where(~is_invalid), CUSTOMERS, keep=[DB])
            target.merge(
                cells.rows_to_cells(changes, [DB, "id"], clock=F.lit(0)), batch
            )

    run_stream(
        inputs.open_capture_log(spark, data_dir).stream(),
        write_batch,
        StreamOptions(f"{work}/stream"),
    )
    return _select_readable(target.read(), ROW_KEY, QUALIFIER, VALUE, SEQ)


def cells_excluding_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest meter cells after applying changes to all columns except ``firmware``."""
    return _get_latest_meter_cells(spark, data_dir, CellOptions(exclude=["firmware"]))


def cells_ignoring_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest meter cells, ignoring deletes so retired meters keep their last values."""
    return _get_latest_meter_cells(spark, data_dir, CellOptions(ignore_deletes=True))


def delete_newest_cell_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply attribute changes; a delete removes only the latest version, exposing the prior one."""
    changes = _read_changes(spark, data_dir, "attribute_changes", ATTRIBUTE_KEY)
    merged = cell_state.apply_cell_mutations(
        _stored(spark, data_dir, "attributes", "f"),
        cells.dynamic_to_cells(changes, ATTRIBUTE_KEY, clock=CLOCK),
        cell_state.NEWEST_VERSION,
    )
    return _select_readable(merged, ROW_KEY, QUALIFIER, VERSION, VALUE)


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot stored account cells into typed rows using the latest version of each schema column."""
    schema = StructType.fromDDL(inputs.SCHEMAS["account_changes"])
    families = {name: schema[name].dataType for name in ("profile", "wallet")}
    accounts = cell_state.cells_to_rows(_stored(spark, data_dir, "accounts"), families)
    return _select_readable(accounts, *accounts.columns)


def dynamic_cells_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's attributes as of ``ATTRIBUTES_AS_OF_MS`` in a single JSON document."""
    cells_df = _stored(spark, data_dir, "attributes", "f").select(*CELL_COLUMNS)
    documents = cell_state.cells_to_documents(cells_df, ATTRIBUTES_AS_OF_MS)
    return _select_readable(
        documents, ROW_KEY, "column_count", "newest_version_ms", "document"
    )


def families_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert account upserts to cell puts."""
    upserts = drop_deletes(
        _read_changes(spark, data_dir, "account_changes", ["rowkey"])
    )
    puts = cells.families_to_cells(deduplicate_by_position(upserts), CLOCK)
    return _select_readable(puts, SEQ, FAMILY, QUALIFIER, ROW_KEY, VERSION, VALUE)


def family_delete_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert account deletes to delete markers."""
    deletes = _read_changes(spark, data_dir, "account_changes", ["rowkey"]).where(
        is_delete()
    )
    markers = cells.families_to_cells(deduplicate_by_position(deletes), CLOCK)
    return _select_readable(markers, SEQ, FAMILY, QUALIFIER, ROW_KEY)


def row_delete_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert meter deletes to delete markers, versioned by device event time when present."""
    deletes = _read_changes(spark, data_dir, "meter_changes", METER_KEY).where(
        is_delete()
    )
    markers = _to_meter_cells(
        deduplicate_by_position(deletes), CellOptions(version_column="event_ms")
    )
    return _select_readable(markers, SEQ, QUALIFIER, ROW_KEY, VERSION)


def composite_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (tenant, entity) pair's row key and the number of distinct pairs sharing it."""
    changes = inputs.table(spark, data_dir, "attribute_changes")
    row_keys = cells.find_row_key_collisions(changes, ATTRIBUTE_KEY, "seq")
    return _select_readable(
        row_keys, *ATTRIBUTE_KEY, ROW_KEY, "changes", "pairs_sharing"
    )


def cells_with_keys_and_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build meter puts that also write key columns and null values as cells."""
    options = CellOptions(write_keys=True, ignore_nulls=False)
    return _select_readable(_build_meter_puts(spark, data_dir, options), *_PUT)


def cells_version_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build meter puts with each measurement versioned by its own timestamp, given in seconds."""
    options = CellOptions(
        version_map={
            "reading": "reading_sec",
            "volts": "reading_sec",
            "health": "health_sec",
        },
        versions_in_millis=False,
    )
    return _select_readable(_build_meter_puts(spark, data_dir, options), *_PUT)


def cells_version_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build meter puts versioned by reading time, falling back to health-check, then log time."""
    options = CellOptions(
        version_column="reading_sec",
        version_map={"health": "health_sec", "firmware": "health_sec"},
        versions_in_millis=False,
    )
    return _select_readable(
        _build_meter_puts(spark, data_dir, options), *_PUT, VERSION_SOURCE
    )


def cell_round_trip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write typed rows as cells and read them back; only sub-millisecond precision is lost."""
    source_df = inputs.table(spark, data_dir, "typed_rows").select(
        "row_id", *SCALAR_COLUMNS
    )
    upserts = source_df.withColumns({SEQ: F.lit(None).cast("long"), OP: F.lit(UPSERT)})
    puts = cells.rows_to_cells(upserts, ["row_id"], clock=F.lit(0))
    cells_df = publish(puts.select(*CELL_COLUMNS), work_dir, "cells")
    decoded_df = cell_state.cells_to_rows(
        cells_df, {"f": source_df.drop("row_id").schema}
    )
    display_columns = {
        ROW_KEY: from_bytes(F.col(ROW_KEY), LongType()),
        "raw_bytes": F.hex("raw_bytes"),
        "instant_at": F.unix_millis("instant_at"),
    }
    renames = {ROW_KEY: "row_id", "raw_bytes": "raw_hex", "instant_at": "instant_ms"}
    return decoded_df.withColumns(display_columns).withColumnsRenamed(renames)
