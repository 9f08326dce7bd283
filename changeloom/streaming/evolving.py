"""Replicate tables with schema evolution from a stream of row changes and schema changes."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from changeloom.functions.columns import quoted_col
from changeloom.locations import Location, VersionedDocument
from changeloom.operators.changelog import OP, SEQ
from changeloom.operators.decode import KEY, TEXTS, build_typed_columns
from changeloom.plans.catalog import Catalog, TableDef, TableName
from changeloom.plans.schema_history import (
    TableHistory,
    evolve_catalog,
    build_table_histories,
    parse_schema_events,
    collect_schema_records_and_max_seq,
)
from changeloom.plans.stored_columns import stored_schema
from changeloom.sinks.fan_out import run_concurrently
from changeloom.sinks.keyed_table import with_log_columns
from changeloom.sinks.tables import Batch
from changeloom.sinks.warehouse import (
    Warehouse,
    canonical_texts,
    combine_fields,
    list_fields,
)
from changeloom.sources.envelopes import parse_data_events
from changeloom.streaming.dispatch import dispatch
from changeloom.streaming.runner import StreamOptions, run_stream

AS_WRITTEN = "_as_written"


def union_with_schema_events(
    envelopes: DataFrame, schema_events: DataFrame
) -> DataFrame:
    """Union envelopes and schema events into one log; schema events have a non-null ``kind``."""
    return envelopes.select("seq", "envelope").unionByName(
        schema_events, allowMissingColumns=True
    )


class EvolvingTables:
    """Applies row changes and CREATE, ALTER, TRUNCATE and DROP events to typed tables.

    Each row is decoded with the schema in effect at its log position and then migrated through
    later schema changes. This is equivalent to flushing all earlier rows before each schema change,
    but takes one pass per batch and tolerates late rows. Late schema events are not supported: the
    stream fails if one arrives in a later batch than rows that follow it in the log.

    Two helper columns make ALTER lossless: ``_key`` holds the row's original key, and
    ``_as_written`` holds the original text of values altered by a type change. An ALTER that only
    appends columns does not rewrite any rows.
    """

    def __init__(self, catalog: Catalog, warehouse: Warehouse, history_path: str):
        """``catalog`` defines the initial tables; schema events are stored at ``history_path``."""
        self._catalog = catalog
        self._warehouse = warehouse
        history_dir = Location(warehouse.spark, history_path)
        self._seen = VersionedDocument(history_dir / "events")
        self._reached = VersionedDocument(history_dir / "reached")

    def follow(self, log_df: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Apply a streaming log built by ``union_with_schema_events``."""
        return run_stream(log_df, self.write, options)

    def write(self, log_df: DataFrame, batch: Batch | None = None) -> None:
        """Idempotently apply one batch of a log built by ``union_with_schema_events``."""
        self._note_schema_events(log_df)
        events = parse_schema_events(self._schema_records())
        histories = build_table_histories(self._catalog, events)
        table_names = sorted({*self._catalog, *(event.name for event in events)})
        run_concurrently(
            log_df.sparkSession,
            lambda name: self._reshape(name, histories.get(name)),
            table_names,
        )

        def write_table(name: TableName, changes: DataFrame) -> None:
            self._warehouse.write(
                name, _to_stored_rows(changes, histories[name]), batch
            )

        layouts = [
            layout
            for name, history in histories.items()
            for layout in history.layouts(name)
        ]
        dispatch(parse_data_events(log_df), layouts, write_table, canonical=True)

    def definitions(self) -> Catalog:
        """Return the catalog after applying all schema events seen so far."""
        return evolve_catalog(
            self._catalog, parse_schema_events(self._schema_records())
        )

    def read(self, name: TableName) -> DataFrame:
        """Return the non-deleted rows of a table, with its latest schema."""
        return self._warehouse.table(name).read().drop(KEY, AS_WRITTEN)

    def fields(self) -> DataFrame:
        """Return all tables in ``Warehouse.fields`` format, with original keys and text values."""
        field_dfs = [
            list_fields(
                table.read(),
                name,
                F.concat_ws("|", KEY),
                _get_original_texts(definition),
            )
            for name, definition in self.definitions().items()
            if (table := self._warehouse.table(name)).exists()
        ]
        return combine_fields(self._warehouse.spark, field_dfs)

    def _schema_records(self) -> list[dict[str, Any]]:
        return (self._seen.read() or {"events": []})["events"]

    def _note_schema_events(self, log_df: DataFrame) -> None:
        """Persist the batch's new schema events, then advance the log's high-water mark."""
        known_records = self._schema_records()
        high_water_mark = (self._reached.read() or {}).get("seq")
        known_seqs = {record["seq"] for record in known_records}
        batch_records, max_seq = collect_schema_records_and_max_seq(log_df)
        if new_records := {
            record["seq"]: record
            for record in batch_records
            if record["seq"] not in known_seqs
        }:
            if high_water_mark is not None and min(new_records) < high_water_mark:
                raise ValueError(
                    f"the schema event at {min(new_records)} arrived after position {high_water_mark}"
                )
            self._seen.publish({"events": [*known_records, *new_records.values()]})
        if max_seq is not None and (
            high_water_mark is None or max_seq > high_water_mark
        ):
            self._reached.publish({"seq": max_seq})

    def _reshape(self, name: TableName, history: TableHistory | None) -> None:
        """Migrate a stored table to its latest schema, recording the version in the same commit."""
        table = self._warehouse.table(name)
        if history is None:
            table.drop()
            return
        latest_epoch = history.latest
        schema = _build_stored_schema(history.latest.table)
        table.create(schema, [KEY], defined_at=latest_epoch.from_seq)
        stored_epoch = history.epoch_from(table.properties["defined_at"])
        if stored_epoch is latest_epoch:
            return
        layers = []
        # If the stored epoch is no longer in the history, the table was since truncated or dropped.
        if stored_epoch is not None and stored_epoch.only_lacks_columns_of(
            latest_epoch.table
        ):
            layers = table.layers
        elif stored_epoch is not None and table.layers:
            texts = _get_original_texts(stored_epoch.table)
            source_columns = [
                stored_epoch.ancestors[column_name]
                for column_name in latest_epoch.table.names
            ]
            migrated_texts = [
                texts[column.name] if column else F.lit(None).cast("string")
                for column in source_columns
            ]
            migrated_df = table.state().select(
                KEY, SEQ, OP, F.array(*migrated_texts).alias(TEXTS)
            )
            layers.append(table.stage(_to_stored_rows(migrated_df, history)))
        table.commit(layers, schema=schema, defined_at=latest_epoch.from_seq)


def _build_stored_schema(definition: TableDef) -> StructType:
    helper_fields = [
        StructField(name, ArrayType(StringType())) for name in (KEY, AS_WRITTEN)
    ]
    return with_log_columns(StructType([*stored_schema(definition), *helper_fields]))


def _to_stored_rows(changes: DataFrame, history: TableHistory) -> DataFrame:
    """Cast the canonical ``_texts`` to typed columns, keeping any text that does not round-trip."""
    definition = history.latest.table
    texts = [F.col(TEXTS)[i] for i in range(len(definition.columns))]
    preserved_texts = [
        (
            F.nullif(text, field.type.canonical(text))
            if history.was_retyped(field)
            else F.lit(None)
        )
        for text, field in zip(texts, definition.columns, strict=True)
    ]
    as_written = F.array(*preserved_texts).cast("array<string>").alias(AS_WRITTEN)
    return changes.select(*build_typed_columns(definition), KEY, as_written, SEQ, OP)


def _get_original_texts(definition: TableDef) -> dict[str, Column]:
    return {
        name: F.coalesce(F.get(quoted_col(AS_WRITTEN), i), text)
        for i, (name, text) in enumerate(canonical_texts(definition).items())
    }
