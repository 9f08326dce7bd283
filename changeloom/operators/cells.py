"""Converts row changes to cell mutations for wide-column tables.

A *cell* consists of ``row_key``, ``col_family``, ``qualifier``, ``version_ms`` and ``cell_value``,
with the key and value encoded as cell bytes. A *mutation* is a cell with ``_seq`` and ``_op``: an
upsert is a put, and a delete is a tombstone for one version or, if the version is null, for the
column. The conversions are projections, so they also work on streaming DataFrames.

``clock`` is the fallback version for puts. It is an expression in epoch milliseconds, or the name
of a column that is not part of the table. It defaults to the wall clock, in which case replaying
a batch writes different versions.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DayTimeIntervalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from changeloom.functions import temporal
from changeloom.functions.cell_bytes import interval_to_millis, row_key, to_bytes
from changeloom.functions.columns import any_of, quoted_col, case_when
from changeloom.operators.changelog import (
    OP,
    SEQ,
    drop_deletes,
    is_upsert,
    get_payload_columns,
)

ROW_KEY = "row_key"
FAMILY = "col_family"
QUALIFIER = "qualifier"
VERSION = "version_ms"
VALUE = "cell_value"
VERSION_SOURCE = "version_source"
CELL = (ROW_KEY, FAMILY, QUALIFIER)
CELL_COLUMNS = (*CELL, VERSION, VALUE)
CELL_SCHEMA = "row_key binary, col_family string, qualifier string, version_ms bigint, cell_value binary"


@dataclass(frozen=True)
class CellOptions:
    """Options for converting flat rows to cells.

    ``write_keys``
        Also store the key columns as cells. This is the only safe way to recover a key's parts.
    ``ignore_nulls``
        Skip puts for nulls, which preserves the old value. Otherwise a null is stored as a value.
    ``exclude``
        Columns that are never written. A delete still removes them.
    ``version_column``, ``version_map``
        The version column for the whole row, and per-column fallbacks for when it is null.
        Version columns are not written. Numeric versions are seconds unless ``versions_in_millis``.
    ``mark_version_columns``
        Whether a delete also tombstones the version columns, in case another writer stored them.
    """

    family: str = "f"
    delimiter: str = ":"
    write_keys: bool = False
    ignore_nulls: bool = True
    ignore_deletes: bool = False
    exclude: Collection[str] = ()
    version_column: str | None = None
    version_map: Mapping[str, str] = field(default_factory=dict)
    versions_in_millis: bool = True
    mark_version_columns: bool = True

    @property
    def version_columns(self) -> set[str]:
        return {self.version_column, *self.version_map.values()} - {None}


class _CellSpec(NamedTuple):
    """A cell that each row may emit. ``versions`` holds its version sources in priority order."""

    family: str
    qualifier: Column
    value: Column
    is_put: Column
    is_marked: Column
    versions: Mapping[str, Column]


def rows_to_cells(
    changes: DataFrame,
    keys: Sequence[str],
    options: CellOptions | None = None,
    clock: str | Column | None = None,
) -> DataFrame:
    """Convert flat rows to mutations, with one cell per column and its name as the qualifier.

    A delete tombstones every column.
    """
    options = options or CellOptions()
    fields = _get_validated_fields(changes, keys, options, clock)
    specs = []
    for name, struct_field in fields.items():
        if name in keys and not options.write_keys:
            continue
        is_version = name in options.version_columns
        is_put = F.lit(not is_version and name not in options.exclude)
        specs.append(
            _CellSpec(
                family=options.family,
                qualifier=F.lit(name),
                value=to_bytes(quoted_col(name), struct_field.dataType),
                is_put=(
                    is_put & quoted_col(name).isNotNull()
                    if options.ignore_nulls
                    else is_put
                ),
                is_marked=F.lit(options.mark_version_columns or not is_version),
                versions=_get_version_sources(fields, options, name),
            )
        )
    if not specs:
        raise ValueError("the table has no column to store; set write_keys")
    return _build_flat_mutations(
        changes, [fields[key] for key in keys], specs, options, clock
    )


def dynamic_to_cells(
    changes: DataFrame,
    keys: Sequence[str],
    options: CellOptions | None = None,
    clock: str | Column | None = None,
) -> DataFrame:
    """Convert rows with dynamic qualifiers to mutations. A delete tombstones only its qualifier.

    Apart from key and version columns, the table must have exactly two columns, both strings: the
    qualifier, then the value. Rows with a null qualifier are skipped.
    """
    options = options or CellOptions()
    fields = _get_validated_fields(changes, keys, options, clock)
    payload_fields = [
        f for name, f in fields.items() if name not in {*keys, *options.version_columns}
    ]
    if len(payload_fields) != 2 or not all(
        isinstance(f.dataType, StringType) for f in payload_fields
    ):
        raise ValueError(
            "dynamic columns need exactly two non-key columns, both strings"
        )
    qualifier = quoted_col(payload_fields[0].name)
    value = quoted_col(payload_fields[1].name)
    is_put = qualifier.isNotNull() & ~qualifier.isin(*options.exclude)
    spec = _CellSpec(
        family=options.family,
        qualifier=qualifier,
        value=to_bytes(value, StringType()),
        is_put=is_put & value.isNotNull() if options.ignore_nulls else is_put,
        is_marked=qualifier.isNotNull(),
        versions=_get_version_sources(fields, options, payload_fields[1].name),
    )
    return _build_flat_mutations(
        changes, [fields[key] for key in keys], [spec], options, clock
    )


def families_to_cells(
    changes: DataFrame,
    clock: str | Column | None = None,
    *,
    delete_whole_row: bool = False,
) -> DataFrame:
    """Convert nested rows to mutations. Each struct is a family; the other column is the row key.

    An upsert puts each non-null field. A delete tombstones all fields of each family in which it
    has a non-null field, so a key-only delete is a no-op unless ``delete_whole_row`` is set.
    """
    fields = _get_table_fields(changes, clock).values()
    families = [f for f in fields if isinstance(f.dataType, StructType)]
    keys = [f for f in fields if f not in families]
    if len(keys) != 1 or not families:
        raise ValueError(
            "a nested table needs structs and exactly one other column, the row key"
        )
    specs = []
    for family in families:
        values = [
            (subfield, quoted_col(family.name)[subfield.name])
            for subfield in family.dataType
        ]
        is_marked = F.lit(delete_whole_row) | any_of(
            value.isNotNull() for _, value in values
        )
        for subfield, value in values:
            encoded = to_bytes(value, subfield.dataType)
            specs.append(
                _CellSpec(
                    family.name,
                    F.lit(subfield.name),
                    encoded,
                    value.isNotNull(),
                    is_marked,
                    {},
                )
            )
    return _build_mutations(changes, row_key(keys), specs, clock)


def _get_table_fields(
    changes: DataFrame, clock: str | Column | None
) -> dict[str, StructField]:
    names = get_payload_columns(changes, [clock] if isinstance(clock, str) else [])
    return {name: changes.schema[name] for name in names}


def _get_validated_fields(
    changes: DataFrame,
    keys: Sequence[str],
    options: CellOptions,
    clock: str | Column | None,
) -> dict[str, StructField]:
    if not keys:
        raise ValueError("a wide-column table needs a key")
    fields = _get_table_fields(changes, clock)
    if (
        unknown := {*keys, *options.version_map, *options.version_columns}
        - fields.keys()
    ):
        raise ValueError(f"unknown column: {', '.join(sorted(unknown))}")
    return fields


def _get_version_sources(
    fields: Mapping[str, StructField], options: CellOptions, name: str
) -> dict[str, Column]:
    sources = {"row": options.version_column, "map": options.version_map.get(name)}
    return {
        label: _to_millis(fields[source], options.versions_in_millis)
        for label, source in sources.items()
        if source is not None
    }


def _to_millis(version_field: StructField, in_millis: bool = True) -> Column:
    """Convert a version column to milliseconds, or null if scaling from seconds overflows."""
    value = quoted_col(version_field.name)
    match version_field.dataType:
        case LongType():
            return value if in_millis else F.try_multiply(value, F.lit(1000))
        case TimestampType() | TimestampNTZType():
            return temporal.epoch_millis(value, version_field.dataType)
        case DayTimeIntervalType():
            return interval_to_millis(value)
    raise TypeError(
        f"version column {version_field.name} must be a bigint, timestamp or interval"
    )


def _build_flat_mutations(
    changes: DataFrame,
    keys: Sequence[StructField],
    specs: Sequence[_CellSpec],
    options: CellOptions,
    clock: str | Column | None,
) -> DataFrame:
    filtered = drop_deletes(changes) if options.ignore_deletes else changes
    return _build_mutations(filtered, row_key(keys, options.delimiter), specs, clock)


def _build_mutations(
    changes: DataFrame,
    key: Column,
    specs: Sequence[_CellSpec],
    clock: str | Column | None,
) -> DataFrame:
    """Build mutations with a ``version_source`` of ``row``, ``map``, ``clock``, or null if none."""
    if isinstance(clock, str):
        clock = _to_millis(changes.schema[clock])
    elif clock is None:
        clock = F.unix_millis(F.current_timestamp())

    def build_mutation(spec: _CellSpec, value_column: str) -> Column:
        versions = {**spec.versions, "clock": F.col("_clock_ms")}
        source = case_when(
            (version.isNotNull(), label) for label, version in versions.items()
        )
        return F.struct(
            F.lit(spec.family).alias(FAMILY),
            spec.qualifier.alias(QUALIFIER),
            F.coalesce(*versions.values()).alias(VERSION),
            F.col(value_column).alias(VALUE),
            source.alias(VERSION_SOURCE),
            F.when(is_upsert(), spec.is_put)
            .otherwise(spec.is_marked)
            .alias("_is_wanted"),
        )

    value_columns = {
        f"_value_{i}": F.when(is_upsert() & spec.is_put, spec.value)
        for i, spec in enumerate(specs)
    }
    clock_ms = F.when(is_upsert(), clock.cast("long"))
    rows = changes.withColumns({"_key": key, "_clock_ms": clock_ms, **value_columns})
    mutation_columns = F.inline(F.array(*map(build_mutation, specs, value_columns)))
    exploded = rows.select(SEQ, OP, F.col("_key").alias(ROW_KEY), mutation_columns)
    return exploded.where("_is_wanted").drop("_is_wanted")


def find_row_key_collisions(
    rows: DataFrame, keys: Sequence[str], seq: str, delimiter: str = ":"
) -> DataFrame:
    """Return each distinct key with its ``row_key``, ``changes`` count and ``pairs_sharing``.

    ``pairs_sharing`` counts the keys that encode to the same ``row_key``. Keys can collide only
    through delimiter placement, so each window partition is small.
    """
    change_counts = rows.groupBy(*keys).agg(F.count_distinct(seq).alias("changes"))
    keyed = change_counts.withColumn(
        ROW_KEY, row_key([rows.schema[key] for key in keys], delimiter)
    )
    return keyed.withColumn(
        "pairs_sharing", F.count("*").over(Window.partitionBy(ROW_KEY))
    )
