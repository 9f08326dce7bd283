"""Track schema evolution through the CREATE, ALTER, TRUNCATE and DROP events in the log.

Schema events are structured, so no DDL is parsed. A CREATE or ALTER event carries the full
resulting schema, including the previous name of each existing column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.json_text import MESSAGE_ZONE
from changeloom.plans.catalog import Catalog, ColumnDef, TableDef, TableName
from changeloom.plans.layouts import Layout
from changeloom.plans.routing import DB, TABLE
from changeloom.workspace import collect_metadata

CREATE = "CREATE"
ALTER = "ALTER"
TRUNCATE = "TRUNCATE"
DROP = "DROP"
SCHEMA_EVENT_COLUMNS = ("seq", DB, TABLE, "kind", "new_columns")
SCHEMA_EVENTS_SCHEMA = (
    "seq bigint, db_name string, table_name string, kind string, "
    "new_columns array<struct<column_name: string, type_name: string, column_size: int, "
    "decimal_digits: int, key_seq: int, old_name: string>>"
)


@dataclass(frozen=True)
class SchemaEvent:
    """A schema change. ``old_names`` maps each column to its previous name, or None if new."""

    seq: int
    name: TableName
    kind: str
    table: TableDef
    old_names: Mapping[str, str | None]

    @classmethod
    def from_record(
        cls, record: Mapping[str, Any], zone: str = MESSAGE_ZONE
    ) -> SchemaEvent:
        """Parse a record, skipping ``new_columns`` entries with a null or duplicate name."""
        entries = {}
        for entry in record["new_columns"] or ():
            if entry is not None and entry["column_name"] is not None:
                entries.setdefault(entry["column_name"], entry)
        return cls(
            seq=record["seq"],
            name=TableName(record[DB], record[TABLE]),
            kind=record["kind"],
            table=TableDef(
                tuple(ColumnDef.from_record(entry, zone) for entry in entries.values())
            ),
            old_names={name: entry["old_name"] for name, entry in entries.items()},
        )


def read_schema_events(
    events: DataFrame, zone: str = MESSAGE_ZONE
) -> list[SchemaEvent]:
    """Collect and parse the events in a ``SCHEMA_EVENTS_SCHEMA`` DataFrame, in log order."""
    return parse_schema_events(collect_schema_records(events), zone)


def collect_schema_records(
    log_df: DataFrame, *extra_columns: str
) -> list[dict[str, Any]]:
    """Collect the distinct schema events (rows with a non-null ``kind``) from a log."""
    events = log_df.where(F.col("kind").isNotNull()).select(
        *SCHEMA_EVENT_COLUMNS, *extra_columns
    )
    return collect_metadata(events.distinct(), "schema events")


def collect_schema_records_and_max_seq(
    log_df: DataFrame,
) -> tuple[list[dict[str, Any]], int | None]:
    """Like ``collect_schema_records``, but also return the log's max position, in a single pass."""
    event = F.when(F.col("kind").isNotNull(), F.struct(*SCHEMA_EVENT_COLUMNS)).alias(
        "event"
    )
    groups = collect_metadata(
        log_df.groupBy(event).agg(F.max("seq").alias("end")), "schema events"
    )
    records = [group["event"] for group in groups if group["event"] is not None]
    return records, max((group["end"] for group in groups), default=None)


def parse_schema_events(
    records: Iterable[Mapping[str, Any]], zone: str = MESSAGE_ZONE
) -> list[SchemaEvent]:
    """Parse records into events, deduplicated and sorted by log position."""
    records_by_seq = {record["seq"]: record for record in records}
    return [
        SchemaEvent.from_record(records_by_seq[seq], zone)
        for seq in sorted(records_by_seq)
    ]


@dataclass(frozen=True)
class SchemaEpoch:
    """A range of the log, starting at ``from_seq``, in which a table's schema is unchanged.

    ``ancestors`` maps each column of the latest schema to its definition in this epoch, or None if
    it did not exist yet.
    """

    from_seq: int | None
    table: TableDef
    ancestors: Mapping[str, ColumnDef | None]

    @classmethod
    def starting(cls, from_seq: int | None, table: TableDef) -> SchemaEpoch:
        return cls(from_seq, table, {column.name: column for column in table.columns})

    def only_lacks_columns_of(self, latest: TableDef) -> bool:
        """Return whether ``latest`` matches this epoch's schema apart from any appended columns."""
        ancestors = [self.ancestors[name] for name in latest.names]
        if ancestors != [
            *self.table.columns,
            *[None] * len(ancestors[len(self.table.columns) :]),
        ]:
            return False
        column_pairs = zip(self.table.columns, latest.columns, strict=False)
        return all(
            (old.name, old.type) == (new.name, new.type) for old, new in column_pairs
        )


@dataclass(frozen=True)
class TableHistory:
    """A table's schema epochs since its last CREATE or TRUNCATE; earlier rows no longer exist."""

    epochs: tuple[SchemaEpoch, ...]

    @classmethod
    def starting(cls, from_seq: int | None, table: TableDef) -> TableHistory:
        return cls((SchemaEpoch.starting(from_seq, table),))

    @property
    def latest(self) -> SchemaEpoch:
        return self.epochs[-1]

    def epoch_from(self, from_seq: int | None) -> SchemaEpoch | None:
        return next(
            (epoch for epoch in self.epochs if epoch.from_seq == from_seq), None
        )

    def altered(self, event: SchemaEvent) -> TableHistory:
        """Return the history after an ALTER, with column lineage updated in every epoch."""

        def remap_ancestors(epoch: SchemaEpoch) -> SchemaEpoch:
            ancestors = {
                new: epoch.ancestors.get(old) for new, old in event.old_names.items()
            }
            return SchemaEpoch(epoch.from_seq, epoch.table, ancestors)

        return TableHistory(
            (
                *map(remap_ancestors, self.epochs),
                SchemaEpoch.starting(event.seq, event.table),
            )
        )

    def was_retyped(self, column: ColumnDef) -> bool:
        """Return whether a column of the latest schema had a different type in any epoch."""
        ancestors = (epoch.ancestors[column.name] for epoch in self.epochs)
        return any(
            ancestor.type != column.type
            for ancestor in ancestors
            if ancestor is not None
        )

    def layouts(self, name: TableName) -> list[Layout]:
        """Return one layout per epoch, mapping its events directly to the latest schema."""
        end_seqs = [epoch.from_seq for epoch in self.epochs[1:]] + [None]
        return [
            Layout(
                source=name,
                target=name,
                keys=epoch.table.key_columns,
                fields=tuple(
                    epoch.ancestors[column] for column in self.latest.table.names
                ),
                from_seq=epoch.from_seq,
                to_seq=end_seq,
            )
            for epoch, end_seq in zip(self.epochs, end_seqs, strict=True)
        ]


def build_table_histories(
    catalog: Catalog, events: Iterable[SchemaEvent]
) -> dict[TableName, TableHistory]:
    """Replay schema events and return the history of each table that exists afterwards.

    Events that do not apply, such as a CREATE for an existing table, are skipped.
    """
    histories = {
        name: TableHistory.starting(None, table) for name, table in catalog.items()
    }
    for event in events:
        history = histories.get(event.name)
        if history is None:
            if event.kind == CREATE and event.table.columns:
                histories[event.name] = TableHistory.starting(event.seq, event.table)
        elif event.kind == ALTER and event.table.columns:
            histories[event.name] = history.altered(event)
        elif event.kind == TRUNCATE:
            histories[event.name] = TableHistory.starting(
                event.seq, history.latest.table
            )
        elif event.kind == DROP:
            del histories[event.name]
    return histories


def evolve_catalog(catalog: Catalog, events: Iterable[SchemaEvent]) -> Catalog:
    """Apply schema events to a catalog and return the resulting table definitions."""
    return {
        name: history.latest.table
        for name, history in build_table_histories(catalog, events).items()
    }
