"""Validation and reporting for a CDC stream, based on the source catalog."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions import json_values
from changeloom.functions.columns import let
from changeloom.operators.changelog import (
    DELETE,
    OP,
    REASON,
    SEQ,
    UPSERT,
    deduplicate_by_position,
    log_order,
)
from changeloom.operators.decode import (
    KEY,
    TARGET,
    LayoutDecoder,
    is_old_key_delete,
    table_error_reason,
)
from changeloom.operators.grouping import group_by_key, join_lookup
from changeloom.plans.catalog import Catalog, TableName
from changeloom.plans.layouts import Layout, build_identity_layouts
from changeloom.plans.routing import DB, TABLE
from changeloom.plans.schema_history import DROP, TRUNCATE, TableHistory
from changeloom.sources.envelopes import REMOVE
from changeloom.workspace import create_metadata_df


def filter_tables(events: DataFrame, names: Iterable[TableName]) -> DataFrame:
    """Keep only the events of the given tables."""
    return events.join(
        _create_table_names_df(events.sparkSession, names, to_join=True),
        [DB, TABLE],
        "left_semi",
    )


def reindex_by_table(report: DataFrame, names: Iterable[TableName]) -> DataFrame:
    """Reindex a per-table report to exactly one row per given table, with nulls where missing."""
    return _create_table_names_df(report.sparkSession, names, to_join=False).join(
        report, [DB, TABLE], "left"
    )


def _create_table_names_df(
    spark: SparkSession, names: Iterable[TableName], *, to_join: bool
) -> DataFrame:
    records = ({DB: name.database, TABLE: name.table} for name in names)
    return create_metadata_df(
        spark, records, f"{DB} string, {TABLE} string", to_join=to_join
    )


def find_invalid_events(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Return ``_seq``, ``reason`` and ``envelope`` for each parsed message that cannot be applied.

    Besides errors in the message itself, this reports ``unknown_table``, ``needs_key`` (an update
    or delete on a table without a key) and ``null_key`` (a key field is missing or null).
    """
    layouts = [
        Layout(name, name, table.key_columns, ()) for name, table in catalog.items()
    ]
    with_layouts = LayoutDecoder(layouts).attach(events, "left")

    def is_missing_or_null(field: Column) -> Column:
        value = json_values.get_json_fields(F.col("image"))[field["name"]]
        return let(value, lambda v: v.isNull() | F.is_variant_null(v))

    reason = F.coalesce(
        table_error_reason(), F.when(F.exists("_keys", is_missing_or_null), "null_key")
    )
    validated = with_layouts.select(SEQ, reason.alias(REASON), "envelope")
    return deduplicate_by_position(validated.where(F.col(REASON).isNotNull()))


def preview_column_defaults(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Preview the effect of column defaults, with one row per upsert and column that has a default.

    ``kept_text`` is the captured value, and ``filled_text`` replaces a null with the default.
    Empty strings and zeros are not replaced. Defaults based on the source's clock are not applied.
    """
    fields_with_defaults = {
        name: fields
        for name, table in catalog.items()
        if (fields := tuple(c for c in table.columns if c.constant_default is not None))
    }
    decoder = LayoutDecoder(
        [
            Layout(name, name, (), fields)
            for name, fields in fields_with_defaults.items()
        ]
    )
    defaults = create_metadata_df(
        events.sparkSession,
        (
            {TARGET: target_index, "field_no": field_index, "default": field.default}
            for target_index, name in enumerate(decoder.targets)
            for field_index, field in enumerate(fields_with_defaults[name])
        ),
        f"{TARGET} int, field_no int, default string",
        to_join=True,
    )
    fields = decoder.fields(events.where(F.col("op") != REMOVE))
    return fields.join(defaults, [TARGET, "field_no"]).select(
        SEQ,
        F.col("written_as").alias("column_name"),
        DB,
        TABLE,
        F.col("field_text").alias("kept_text"),
        F.coalesce("field_text", "default").alias("filled_text"),
    )


def align_to_latest(
    events: DataFrame, name: TableName, history: TableHistory
) -> DataFrame:
    """Align a table's events to its latest schema, with one row per event and ``column_name``.

    ``written_as`` is the column's name at the time of the event. It is null if the column did not
    exist yet, even if an unrelated column had the same name at that time.
    """
    fields = LayoutDecoder(history.layouts(name)).fields(events)
    column_name = F.lit(history.latest.table.names).cast("array<string>")[
        F.col("field_no")
    ]
    return fields.select(
        SEQ, column_name.alias("column_name"), "op", "written_as", "field_text"
    )


def drop_truncated_events(events: DataFrame, schema_events: DataFrame) -> DataFrame:
    """Drop events that precede their table's last TRUNCATE or DROP, and add its ``reset_seq``."""
    resets = schema_events.where(F.col("kind").isin(TRUNCATE, DROP))
    last_resets = resets.groupBy(DB, TABLE).agg(F.max("seq").alias("reset_seq"))
    joined = join_lookup(events, last_resets, [DB, TABLE])
    return joined.where(
        F.col("reset_seq").isNull() | (F.col(SEQ) >= F.col("reset_seq"))
    )


def detect_schema_drift(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Report fields found only in upserts (``unknown``) or only in the catalog (``missing``).

    Replication drops unknown fields and writes null for missing ones. Only events with drift
    are shuffled.
    """
    declared_fields = create_metadata_df(
        events.sparkSession,
        (
            {DB: db, TABLE: name, "declared": table.names}
            for (db, name), table in catalog.items()
        ),
        f"{DB} string, {TABLE} string, declared array<string>",
        to_join=True,
    )
    upserts = events.where(F.col("op") != REMOVE)
    field_names = F.map_keys(json_values.get_json_fields(F.col("image")))
    observed_fields = upserts.select(SEQ, DB, TABLE, field_names.alias("seen"))
    expected = F.coalesce("declared", F.array().cast("array<string>"))

    def build_finding(finding: str, names: Column) -> Column:
        return F.struct(F.lit(finding).alias("finding"), names.alias("names"))

    findings = F.array(
        build_finding("unknown", F.array_except("seen", expected)),
        build_finding("missing", F.array_except(expected, "seen")),
    )
    return (
        observed_fields.join(declared_fields, [DB, TABLE], "left")
        .select(SEQ, DB, TABLE, F.inline(findings))
        .select(SEQ, DB, TABLE, "finding", F.explode("names").alias("field_name"))
        .groupBy(DB, TABLE, "field_name", "finding")
        .agg(
            F.count_distinct(SEQ).alias("event_count"),
            F.min(SEQ).alias("first_seq"),
            F.max(SEQ).alias("last_seq"),
        )
    )


def write_metrics(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Count, per table, the data events received and the writes of one flush to an empty target."""
    changes = (
        LayoutDecoder(build_identity_layouts(catalog))
        .changes(events)
        .where(F.col(TARGET).isNotNull())
    )
    per_key = group_by_key(
        changes,
        [DB, TABLE, KEY],
        F.count_if(~is_old_key_delete()).alias("received"),
        F.max(F.when(F.col(REASON).isNull(), log_order()))[OP].alias(OP),
    )
    per_table = per_key.groupBy(DB, TABLE).agg(
        F.sum("received").alias("received"),
        F.count_if(F.col(OP) == UPSERT).alias("upserts_written"),
        F.count_if(F.col(OP) == DELETE).alias("deletes_written"),
    )
    upserts = F.col("upserts_written")
    deletes = F.col("deletes_written")
    metrics = reindex_by_table(per_table, catalog).fillna(0)
    return metrics.withColumns({"written": upserts + deletes, "target_rows": upserts})


def find_shard_collisions(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Find keys changed by multiple shards, and count the live rows that a merge would lose."""
    per_shard = changes.groupBy(*keys, DB, TABLE).agg(F.max(log_order()).alias("last"))
    merged = per_shard.groupBy(*keys).agg(
        F.count("*").alias("shard_count"),
        F.count_if(F.col("last")[OP] == UPSERT).alias("live_shards"),
        (F.max("last")[OP] == UPSERT).alias("merged_alive"),
    )
    lost_rows = F.col("live_shards") - F.col("merged_alive").cast("long")
    return merged.where(F.col("shard_count") > 1).withColumn("lost_rows", lost_rows)
