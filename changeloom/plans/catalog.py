"""Definitions of source and target tables, read from a catalog with one row per column."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from changeloom.functions.json_text import MESSAGE_ZONE
from changeloom.plans.source_types import (
    DeclaredType,
    SourceType,
    Unsupported,
    resolve_source_type,
)
from changeloom.workspace import collect_metadata, create_metadata_df

log = logging.getLogger(__name__)

CATALOG_SCHEMA = (
    "db_name string, table_name string, ordinal int, column_name string, type_name string, "
    "column_size int, decimal_digits int, key_seq int, is_nullable boolean, default_value string, "
    "column_comment string, table_comment string"
)


class TableName(NamedTuple):
    """A case-sensitive qualified table name: ``Orders`` and ``orders`` are different tables."""

    database: str
    table: str

    def __str__(self) -> str:
        return f"{self.database}.{self.table}"


@dataclass(frozen=True)
class ColumnDef:
    """A column definition.

    ``key_seq`` is its position in the primary key, and ``default`` is the raw catalog string.
    """

    name: str
    type: SourceType
    key_seq: int | None = None
    nullable: bool = True
    default: str | None = None
    comment: str | None = None
    declared: DeclaredType | None = None

    @classmethod
    def from_record(
        cls, record: Mapping[str, Any], zone: str = MESSAGE_ZONE
    ) -> ColumnDef:
        size = record["column_size"]
        digits = record["decimal_digits"]
        return cls(
            name=record["column_name"],
            type=resolve_source_type(record["type_name"], size, digits, zone),
            key_seq=record["key_seq"],
            nullable=record.get("is_nullable", True),
            default=record.get("default_value"),
            comment=_none_if_blank(record.get("column_comment")),
            declared=DeclaredType.of(record["type_name"], size, digits),
        )

    @property
    def required(self) -> bool:
        return not self.nullable or self.key_seq is not None

    @property
    def is_supported(self) -> bool:
        return not isinstance(self.type, Unsupported)

    @property
    def length(self) -> int | None:
        """The maximum length in characters or bytes, if the catalog declares one."""
        return (
            self.declared.size if self.declared and self.declared.has_length else None
        )

    @property
    def constant_default(self) -> str | None:
        """The default value, or None for CURRENT_TIMESTAMP, which a replica cannot reproduce."""
        return (
            None
            if (self.default or "").lower() == "current_timestamp"
            else self.default
        )

    def field(self) -> StructField:
        attributes = {"default": self.default, "comment": self.comment}
        metadata = {
            name: value for name, value in attributes.items() if value is not None
        }
        return StructField(self.name, self.type.spark_type, not self.required, metadata)


@dataclass(frozen=True)
class TableDef:
    """A table's ordered columns. Columns with a ``key_seq``, if any, form the primary key."""

    columns: tuple[ColumnDef, ...]
    comment: str | None = None

    @classmethod
    def declare(
        cls, column_types: Mapping[str, SourceType], keys: Sequence[str] = ()
    ) -> TableDef:
        """Build a table definition in code instead of reading it from a catalog."""
        if unknown_keys := [key for key in keys if key not in column_types]:
            raise ValueError(f"unknown key column: {', '.join(unknown_keys)}")
        key_positions = {key: position for position, key in enumerate(keys, start=1)}
        return cls(
            tuple(
                ColumnDef(name, col_type, key_positions.get(name))
                for name, col_type in column_types.items()
            )
        )

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def key_columns(self) -> tuple[ColumnDef, ...]:
        key_cols = [column for column in self.columns if column.key_seq is not None]
        return tuple(sorted(key_cols, key=lambda column: (column.key_seq, column.name)))

    @property
    def keys(self) -> list[str]:
        return [column.name for column in self.key_columns]

    @property
    def unsupported_columns(self) -> list[str]:
        return [column.name for column in self.columns if not column.is_supported]

    def only(self, *names: str) -> TableDef:
        """Return a definition with only the primary key and the named columns."""
        selected_cols = tuple(
            c for c in self.columns if c.name in names or c.key_seq is not None
        )
        return TableDef(selected_cols, self.comment)

    def schema(self) -> StructType:
        return StructType([column.field() for column in self.columns])


Catalog = dict[TableName, TableDef]


def read_catalog(source_columns: DataFrame, zone: str = MESSAGE_ZONE) -> Catalog:
    """Read the table definitions in ``source_columns``, sorted by table name.

    The input follows ``CATALOG_SCHEMA``, whose last four columns are optional. ``zone`` is the
    time zone of incoming TIMESTAMP values.
    """
    return catalog_from_records(
        collect_metadata(source_columns, "catalog columns"), zone
    )


def catalog_from_records(
    records: Iterable[Mapping[str, Any]], zone: str = MESSAGE_ZONE
) -> Catalog:
    """Build a catalog from rows already collected to the driver. See ``read_catalog``."""
    records_by_table = defaultdict(list)
    for record in sorted(
        records, key=lambda record: (record["ordinal"], record["column_name"])
    ):
        records_by_table[TableName(record["db_name"], record["table_name"])].append(
            record
        )
    catalog = {}
    for name, column_records in sorted(records_by_table.items()):
        comments = (
            _none_if_blank(record.get("table_comment")) for record in column_records
        )
        columns = tuple(
            ColumnDef.from_record(record, zone) for record in column_records
        )
        catalog[name] = TableDef(columns, next(filter(None, comments), None))
    return catalog


def fill_catalog(
    source_columns: DataFrame, fallbacks: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Fill nulls in one table's catalog rows, and log a warning for each.

    ``fallbacks`` maps column names to values for attributes such as ``key_seq`` or ``column_size``.
    """
    records = collect_metadata(source_columns, "catalog columns")
    for record in records:
        name = record["column_name"]
        for attribute, value in fallbacks.get(name, {}).items():
            if record[attribute] is None:
                log.warning(
                    "the catalog has no %s for %s; using %s", attribute, name, value
                )
                record[attribute] = value
    return create_metadata_df(source_columns.sparkSession, records, CATALOG_SCHEMA)


def _none_if_blank(text: str | None) -> str | None:
    return text if text and text.strip() else None
