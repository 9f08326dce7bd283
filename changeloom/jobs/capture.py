"""Batch jobs for the CDC stream: decoding, routing, startup modes and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.jobs import inputs
from changeloom.jobs.inputs import CUSTOMERS, ORDER_SHARDS, ORDER_TYPES, ORDERS, STOCK
from changeloom.jobs.outputs import publish, resolve_work_dir
from changeloom.operators import capture
from changeloom.operators.apply import get_live_rows
from changeloom.operators.changelog import OP, SEQ, deduplicate_by_position
from changeloom.operators.conflicts import find_conflict_groups
from changeloom.operators.decode import decode_changes
from changeloom.operators.lineage import trace_key_lineage
from changeloom.plans.catalog import TableDef, TableName
from changeloom.plans.routing import DB, TABLE, TARGET_TABLE, Routing
from changeloom.plans.schema_history import (
    ALTER,
    build_table_histories,
    read_schema_events,
)
from changeloom.plans.source_types import TEXT
from changeloom.sinks.fan_out import repartition_for_write, write_partitioned
from changeloom.sources import gtids
from changeloom.sources.envelopes import (
    parse_data_events,
    is_log_event,
    parse_envelopes,
    parse_table_events,
)
from changeloom.sources.startup import LogOffset, from_offset

STAGING_ROUTES = Routing(
    databases="shop_.*",
    including="orders_.*|customer.*|stock",
    excluding=".*_bak|.*_drafts",
    prefix="ods_",
    suffix="_v1",
)
ORDER_MERGES = Routing(
    databases="shop_.*",
    including="orders_.*",
    merge_patterns=["orders_.*", "orders_[0-9]+"],
    merge_targets=["orders_misc", "orders_all"],
)
RESUME_OFFSET = LogOffset("binlog.000343", 900_000_000, skip_events=2, skip_rows=1)
SHIPMENTS = TableName("depot", "shipments")

_HEADER = [SEQ, DB, TABLE, "op"]


def _read_data_events(
    spark: SparkSession, data_dir: str, mentioning: str | None = None
) -> DataFrame:
    return parse_data_events(
        inputs.read_envelopes(spark, data_dir), mentioning=mentioning
    )


def _read_order_changes(
    spark: SparkSession, data_dir: str, table: TableDef
) -> DataFrame:
    events = ORDER_SHARDS.filter_tables(_read_data_events(spark, data_dir, "orders_"))
    return decode_changes(events, table, keep=[DB, TABLE])


def _rename_seq_column(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed(SEQ, "seq")


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the envelopes of all order shards into a typed changelog without precision loss."""
    changes = deduplicate_by_position(_read_order_changes(spark, data_dir, ORDERS))
    return _rename_seq_column(changes).withColumnRenamed(OP, "change_op")


def quarantine_envelopes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Quarantine invalid envelopes with a rejection reason; ``strict`` fails on malformed ones."""
    events = parse_envelopes(inputs.read_envelopes(spark, data_dir), strict=strict)
    invalid_events = capture.find_invalid_events(
        events, inputs.catalog(spark, data_dir)
    )
    return publish(_rename_seq_column(invalid_events), work_dir, "quarantine")


def apply_column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured field that has a column default, with and without the default applied."""
    catalog = inputs.catalog(spark, data_dir)
    return _rename_seq_column(
        capture.preview_column_defaults(_read_data_events(spark, data_dir), catalog)
    )


def filter_and_rename_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route events from the main shop tables to their renamed staging tables."""
    routed = STAGING_ROUTES.route(_read_data_events(spark, data_dir).select(*_HEADER))
    return _rename_seq_column(deduplicate_by_position(routed))


def merge_shards(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the order tables into two targets and write them; the last write wins on ID collisions."""
    routed = ORDER_MERGES.route(_read_data_events(spark, data_dir, "orders_"))
    changes = decode_changes(routed, ORDERS, keep=[TARGET_TABLE])
    merged = get_live_rows(changes, [TARGET_TABLE, "order_id"]).drop(SEQ)
    return write_partitioned(
        merged, f"{resolve_work_dir(spark, work_dir)}/orders", [TARGET_TABLE]
    )


def merge_shards_keep_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order shards losslessly by adding the shard to the key and keeping all columns."""
    superset_table_def = TableDef.declare({**ORDER_TYPES, "coupon": TEXT}, ORDERS.keys)
    changes = _read_order_changes(spark, data_dir, superset_table_def)
    return get_live_rows(changes, [DB, TABLE, "order_id"]).drop(SEQ)


def shard_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order IDs that collide across shards and how many rows a merge by ID would lose."""
    return capture.find_shard_collisions(
        _read_order_changes(spark, data_dir, ORDERS.only()), ORDERS.keys
    )


def split_by_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each catalog table's envelopes to its own partition and return per-table statistics."""
    catalog = inputs.catalog(spark, data_dir)
    events = _read_data_events(spark, data_dir).select(*_HEADER, "envelope")
    catalog_events = deduplicate_by_position(capture.filter_tables(events, catalog))
    repartitioned = repartition_for_write(catalog_events, [DB, TABLE], len(catalog))
    output_path = f"{resolve_work_dir(spark, work_dir)}/streams"
    written = write_partitioned(
        _rename_seq_column(repartitioned), output_path, [DB, TABLE]
    )
    op_by_metric = {
        "snapshot_rows": "r",
        "inserts": "c",
        "updates": "u",
        "deletes": "d",
    }
    table_stats = written.groupBy(DB, TABLE).agg(
        *[
            F.count_if(F.col("op") == op).alias(name)
            for name, op in op_by_metric.items()
        ],
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return capture.reindex_by_table(table_stats, catalog).fillna(0, list(op_by_metric))


def align_to_latest_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full change history of the shipments table, aligned to its latest schema."""
    shipments_routing = Routing(databases=SHIPMENTS.database, including=SHIPMENTS.table)
    initial_table_def = inputs.catalog(spark, data_dir, shipments_routing).get(
        SHIPMENTS, TableDef(())
    )
    alter_events = inputs.table(spark, data_dir, "schema_events").where(
        F.col("kind") == ALTER
    )
    history = build_table_histories(
        {SHIPMENTS: initial_table_def}, read_schema_events(alter_events)
    )[SHIPMENTS]
    events = parse_table_events(
        inputs.read_envelopes(spark, data_dir), SHIPMENTS.table, SHIPMENTS.database
    )
    return _rename_seq_column(capture.align_to_latest(events, SHIPMENTS, history))


def apply_truncates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out events that precede the last TRUNCATE or DROP of their table."""
    events = deduplicate_by_position(
        _read_data_events(spark, data_dir).select(*_HEADER)
    )
    retained_events = capture.drop_truncated_events(
        events, inputs.table(spark, data_dir, "schema_events")
    )
    return _rename_seq_column(retained_events.select(*_HEADER, "reset_seq"))


def write_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes received, writes after compaction and rows stored for each table."""
    return capture.write_metrics(
        _read_data_events(spark, data_dir), inputs.catalog(spark, data_dir)
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between captured rows and the catalog read at startup."""
    return capture.detect_schema_drift(
        _read_data_events(spark, data_dir), inputs.catalog(spark, data_dir)
    )


def replay_from_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each database's stock table from log events only, ignoring the snapshot."""
    events = parse_table_events(inputs.read_envelopes(spark, data_dir), "stock").where(
        is_log_event()
    )
    stock = get_live_rows(decode_changes(events, STOCK, keep=[DB]), [DB, *STOCK.keys])
    return stock.select(DB, *STOCK.names, F.col(SEQ).alias("last_seq"))


def replay_from_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes starting at ``RESUME_OFFSET`` in the source binlog."""
    events = _read_data_events(spark, data_dir).select(
        *_HEADER, "log_file", "log_pos", "log_row"
    )
    return _rename_seq_column(
        deduplicate_by_position(from_offset(events, RESUME_OFFSET))
    )


def replay_after_gtid_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes whose transactions are not in the target's applied GTID set."""
    events = (
        _read_data_events(spark, data_dir)
        .where(is_log_event())
        .select(*_HEADER, "gtid")
    )
    applied_gtids = gtids.AppliedTransactions(
        inputs.table(spark, data_dir, "applied_gtids")
    )
    return _rename_seq_column(deduplicate_by_position(applied_gtids.exclude(events)))


def advance_gtid_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GTID set to resume from after consuming the log, and report its gaps."""
    return gtids.add_transactions(
        inputs.table(spark, data_dir, "applied_gtids"),
        _read_data_events(spark, data_dir),
    )


def key_change_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each customer primary key change to the customer's final ID."""
    events = parse_table_events(inputs.read_envelopes(spark, data_dir), "customers")
    return _rename_seq_column(trace_key_lineage(events, CUSTOMERS.key_columns[0]))


def transaction_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transactions that modify the same rows; separate groups can be replayed in parallel."""
    return find_conflict_groups(
        _read_data_events(spark, data_dir), inputs.catalog(spark, data_dir)
    )
