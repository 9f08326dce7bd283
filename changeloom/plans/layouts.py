"""Mappings from each source table's event fields to its target columns.

Layouts are joined to the events as data, so one small query plan can decode any number of tables
in a single pass.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from changeloom.functions.json_text import MESSAGE_ZONE
from changeloom.plans.catalog import (
    Catalog,
    ColumnDef,
    TableDef,
    TableName,
    catalog_from_records,
)
from changeloom.plans.routing import DB, TABLE, TARGET_DB, TARGET_TABLE, Routing
from changeloom.plans.source_types import TEXT
from changeloom.workspace import collect_metadata, create_metadata_df

log = logging.getLogger(__name__)

SOURCE_DB = "_source_db"
SOURCE_TABLE = "_source_table"

_DESCRIPTION_SCHEMA = (
    f"{DB} string, {TABLE} string, column_name string, {TARGET_DB} string, {TARGET_TABLE} string, "
    "target_type string, nullable boolean, created boolean"
)


class IncompatibleTableError(ValueError):
    """Raised when a selected table has a column type that the target does not support."""


@dataclass(frozen=True)
class ConstantColumn(ColumnDef):
    """A target column set to the literal ``text`` for every event from a source table."""

    text: str = ""


@dataclass(frozen=True)
class Layout:
    """The fields to read from ``source`` for log positions in ``[from_seq, to_seq)``.

    ``fields`` has one entry per target column; None means that the column has no source field.
    """

    source: TableName
    target: TableName
    keys: tuple[ColumnDef, ...]
    fields: tuple[ColumnDef | None, ...]
    from_seq: int | None = None
    to_seq: int | None = None

    @classmethod
    def of(cls, source: TableName, target: TableName, table: TableDef) -> Layout:
        """Map fields to target columns by name, using constants for the source lineage columns."""
        lineage = {SOURCE_DB: source.database, SOURCE_TABLE: source.table}

        def fill_lineage(columns: Iterable[ColumnDef]) -> tuple[ColumnDef, ...]:
            return tuple(
                (
                    ConstantColumn(c.name, c.type, text=lineage[c.name])
                    if c.name in lineage
                    else c
                )
                for c in columns
            )

        return cls(
            source, target, fill_lineage(table.key_columns), fill_lineage(table.columns)
        )


def build_identity_layouts(catalog: Catalog) -> list[Layout]:
    """Build layouts that map each table to a target with the same name and schema."""
    return [Layout.of(name, name, table) for name, table in catalog.items()]


@dataclass(frozen=True)
class SyncPlan:
    """The source tables, target tables and routes of a replication.

    ``routes`` covers every selected source, and ``skipped`` lists the incompatible ones.
    """

    sources: Catalog
    routes: dict[TableName, TableName]
    targets: Catalog
    skipped: tuple[TableName, ...]

    @property
    def replicated(self) -> list[TableName]:
        return sorted(self.routes.keys() - set(self.skipped))

    def layouts(self, sources: Iterable[TableName] | None = None) -> list[Layout]:
        """Return the layouts for ``sources``, defaulting to all replicated sources."""
        return [
            Layout.of(source, self.routes[source], self.targets[self.routes[source]])
            for source in (self.replicated if sources is None else sources)
        ]

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per selected source column with its target, type and ``created`` flag."""
        skipped = set(self.skipped)
        records = (
            {
                DB: name.database,
                TABLE: name.table,
                "column_name": field.name,
                TARGET_DB: self.routes[name].database,
                TARGET_TABLE: self.routes[name].table,
                "target_type": (
                    None if field.name in unsupported else field.dataType.simpleString()
                ),
                "nullable": field.nullable,
                "created": name not in skipped,
            }
            for name, table in self.sources.items()
            for unsupported in [table.unsupported_columns]
            for field in table.schema()
        )
        return create_metadata_df(spark, records, _DESCRIPTION_SCHEMA)


def plan_sync(
    source_columns: DataFrame,
    routing: Routing,
    *,
    ignore_incompatible: bool = False,
    keep_source: bool = False,
    zone: str = MESSAGE_ZONE,
) -> SyncPlan:
    """Build a sync plan by applying the routing rules to a catalog.

    Each target takes the schema and primary key of its first source in name order, so rows from
    different sources with the same key overwrite each other. With ``keep_source``, merge targets
    instead get the union of their sources' columns, with the source name added to the key.
    """
    records = collect_metadata(routing.route(source_columns), "catalog columns")
    routes = {
        TableName(record[DB], record[TABLE]): TableName(
            record[TARGET_DB], record[TARGET_TABLE]
        )
        for record in records
    }
    sources = catalog_from_records(records, zone)
    sources_by_target = defaultdict(list)
    skipped = []
    for name, table in sources.items():
        if not table.unsupported_columns:
            sources_by_target[routes[name]].append(table)
            continue
        message = f"{name} has columns of unsupported types: {', '.join(table.unsupported_columns)}"
        if not ignore_incompatible:
            raise IncompatibleTableError(message)
        log.warning("%s; leaving it out", message)
        skipped.append(name)
    union_targets = set(routing.merge_targets) if keep_source else set()
    targets = {
        name: (
            _merge_source_definitions(tables)
            if name.table in union_targets
            else tables[0]
        )
        for name, tables in sources_by_target.items()
    }
    return SyncPlan(sources, routes, targets, tuple(skipped))


def _merge_source_definitions(tables: Sequence[TableDef]) -> TableDef:
    first_table = tables[0]
    lineage_cols = [
        ColumnDef(
            name, TEXT, key_seq=position if first_table.keys else None, nullable=False
        )
        for position, name in enumerate((SOURCE_DB, SOURCE_TABLE), start=-2)
    ]
    merged_cols = {
        column.name: replace(column, nullable=True) for column in first_table.columns
    }
    for column in (column for table in tables[1:] for column in table.columns):
        merged_cols.setdefault(
            column.name, replace(column, key_seq=None, nullable=True)
        )
    return TableDef((*lineage_cols, *merged_cols.values()), first_table.comment)
