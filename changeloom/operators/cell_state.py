"""Applies mutations to the cells of a wide-column table and reads the cells back as rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from changeloom.functions.cell_bytes import from_bytes
from changeloom.functions.columns import any_of, columns
from changeloom.functions.json_text import to_json_text
from changeloom.operators.cells import (
    CELL,
    CELL_COLUMNS,
    FAMILY,
    QUALIFIER,
    ROW_KEY,
    VALUE,
    VERSION,
)
from changeloom.operators.changelog import (
    OP,
    compact_changes,
    drop_deletes,
    is_delete,
    log_order,
    prepend_snapshot,
)
from changeloom.operators.grouping import group_by_key, last_per_key, join_lookup
from changeloom.operators.newest_deletes import resolve_delete_versions
from changeloom.operators.ordered import SLICE, KeySlicer

# Scope of a delete without a version: all existing versions, or only the latest.
ALL_VERSIONS, NEWEST_VERSION = "all", "latest"
DELETE_SCOPES = (ALL_VERSIONS, NEWEST_VERSION)

# Using one aggregate per column saves a shuffle, but evaluates every aggregate for every cell.
_FEW_COLUMNS_THRESHOLD = 24


def apply_cell_mutations(
    cells: DataFrame, mutations: DataFrame, delete_scope: str = ALL_VERSIONS
) -> DataFrame:
    """Apply the mutations to the stored ``cells``; see ``resolve_live_cells``."""
    return resolve_live_cells(
        prepend_snapshot(cells.select(*CELL_COLUMNS), mutations), delete_scope
    )


def resolve_live_cells(
    mutations: DataFrame, delete_scope: str = ALL_VERSIONS
) -> DataFrame:
    """Apply the mutations in log order and return the live cell versions with their ``_seq``.

    A put overwrites the same version and leaves other versions unchanged. A delete affects only
    puts that precede it in the log, so a later put is kept even if its version is older.
    """
    if delete_scope not in DELETE_SCOPES:
        raise ValueError(
            f"unknown delete scope {delete_scope!r}; use one of {DELETE_SCOPES}"
        )
    versioned = (
        resolve_delete_versions(mutations)
        if delete_scope == NEWEST_VERSION
        else filter_after_column_delete(mutations)
    )
    return drop_deletes(compact_changes(versioned, [*CELL, VERSION])).drop(OP)


def filter_after_column_delete(mutations: DataFrame) -> DataFrame:
    """Keep the versioned mutations that follow their column's last unversioned delete, if any."""
    has_version = F.col(VERSION).isNotNull()
    column_deletes = mutations.where(is_delete() & ~has_version)
    last_deletes = column_deletes.groupBy(*CELL).agg(F.max(log_order()).alias("_wiped"))
    joined = join_lookup(mutations.where(has_version), last_deletes, CELL)
    after_delete = joined.where(
        F.col("_wiped").isNull() | (log_order() > F.col("_wiped"))
    )
    return after_delete.select(*columns(mutations.columns))


def get_latest_cells(cells: DataFrame, as_of_ms: int | None = None) -> DataFrame:
    """Return the latest version of each cell, at or before ``as_of_ms`` if given."""
    visible = cells if as_of_ms is None else cells.where(F.col(VERSION) <= as_of_ms)
    return last_per_key(visible, CELL, F.col(VERSION))


def cells_to_rows(cells: DataFrame, families: Mapping[str, StructType]) -> DataFrame:
    """Pivot cells to one typed row per ``row_key``, using each declared column's latest version.

    If the latest value cannot be decoded, the result is null, with no fallback to older versions.
    A qualifier declared in multiple families is named ``<family>_<qualifier>``.
    """
    declared_fields = [
        (family, field) for family, fields in families.items() for field in fields
    ]
    qualifiers = [field.name for _, field in declared_fields]
    output_names = [
        field.name if qualifiers.count(field.name) == 1 else f"{family}_{field.name}"
        for family, field in declared_fields
    ]
    is_declared = any_of(
        (F.col(FAMILY) == family) & F.col(QUALIFIER).isin(fields.names)
        for family, fields in families.items()
    )
    declared_cells = cells.where(is_declared)
    column_key = F.concat_ws(":", FAMILY, QUALIFIER)
    declared_keys = [f"{family}:{field.name}" for family, field in declared_fields]
    if len(declared_fields) <= _FEW_COLUMNS_THRESHOLD:
        values = [
            F.max_by(VALUE, F.when(column_key == key, F.col(VERSION)))
            for key in declared_keys
        ]
    else:
        declared_cells = get_latest_cells(declared_cells)
        values_by_key = F.map_from_entries(F.collect_list(F.struct(column_key, VALUE)))
        values = [values_by_key[key] for key in declared_keys]
    decoded_columns = [
        from_bytes(value, field.dataType).alias(name)
        for name, value, (_, field) in zip(
            output_names, values, declared_fields, strict=True
        )
    ]
    return group_by_key(declared_cells, [ROW_KEY], *decoded_columns)


def cells_to_documents(
    cells: DataFrame, as_of_ms: int | None = None, *, paged: bool = False
) -> DataFrame:
    """Serialize one family's latest cells to a JSON ``document`` per row key, sorted by qualifier.

    Also returns ``column_count`` and ``newest_version_ms``. Invalid UTF-8 values become null.
    A very wide row is sorted and serialized in parallel, as consecutive pages that are concatenated
    at the end. Its document must still fit in memory; set ``paged`` to get one row per page instead.
    """
    slicer = KeySlicer(cells, [ROW_KEY], [QUALIFIER])
    cell_json = to_json_text(
        F.create_map(QUALIFIER, from_bytes(F.col(VALUE), StringType()))
    )
    members = slicer.assign(get_latest_cells(cells, as_of_ms)).withColumns(
        {
            "column_count": F.lit(1),
            "newest_version_ms": F.col(VERSION),
            "document": F.substring(cell_json, 2, F.length(cell_json) - 2),
        }
    )
    fragments = _concat_json_members(members, [ROW_KEY, SLICE], QUALIFIER)
    if slicer.cuts_any_key and not paged:
        fragments = _concat_json_members(fragments, [ROW_KEY], SLICE)
    return fragments.withColumn(
        "document", F.concat(F.lit("{"), "document", F.lit("}"))
    ).drop(SLICE)


def _concat_json_members(
    fragments: DataFrame, group_keys: list[str], order_by: str
) -> DataFrame:
    sorted_fragments = F.sort_array(F.collect_list(F.struct(order_by, "document")))
    return fragments.groupBy(*group_keys).agg(
        F.sum("column_count").alias("column_count"),
        F.max("newest_version_ms").alias("newest_version_ms"),
        F.array_join(sorted_fragments["document"], ",").alias("document"),
    )
