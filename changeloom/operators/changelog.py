"""The changelog format, and transformations that convert rows to it.

A *changelog* is a DataFrame with a table's columns plus two metadata columns:

``_op``
    ``UPSERT`` or ``DELETE``.
``_seq``
    The position in the source log, of any orderable type. It alone determines ordering: rows
    may be stored or arrive in any order, and an equal position indicates a duplicate delivery.

Snapshot rows, which predate the log, have a null ``_seq`` and sort before all changes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from changeloom.functions.columns import (
    all_not_null,
    any_of,
    as_column,
    quoted_col,
    columns,
    columns_except,
    require_columns,
)
from changeloom.operators.grouping import last_per_key

OP, SEQ = "_op", "_seq"
UPSERT, DELETE = "UPSERT", "DELETE"
REASON = "reason"


class SplitResult(NamedTuple):
    """Accepted rows, and rejected rows with a ``reason``. Each input row is in exactly one."""

    accepted: DataFrame
    rejected: DataFrame


def is_upsert() -> Column:
    return F.col(OP) == UPSERT


def is_delete() -> Column:
    return F.col(OP) == DELETE


def log_order() -> Column:
    """Return the sort key for changes. At the same position, a delete sorts before an upsert."""
    return F.struct(SEQ, OP)


def get_payload_columns(changes: DataFrame, keys: Sequence[str] = ()) -> list[str]:
    """Return the column names other than ``_seq``, ``_op`` and ``keys``."""
    return columns_except(changes, SEQ, OP, *keys)


def normalize_changelog(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    kind: str = "row_kind",
    seq: str = "seq",
    retract: bool = False,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Convert rows of kind INSERT, UPDATE_BEFORE, UPDATE_AFTER or DELETE to a changelog.

    Before-images and unknown kinds are dropped, or become deletes if ``retract`` is set. Rows with
    a null key are also dropped; set ``keep_null_keys`` to quarantine them with ``split_null_keys``.
    A table without a key supports only inserts, so any other kind fails the job.
    """
    require_columns(rows, keys, "key")
    row_kind = quoted_col(kind)
    if keys:
        op = F.when(row_kind.isin("INSERT", "UPDATE_AFTER"), UPSERT).otherwise(DELETE)
        is_valid = (
            F.lit(True)
            if retract
            else row_kind.isin("INSERT", "UPDATE_AFTER", "DELETE")
        )
    else:
        op = F.lit(UPSERT)
        is_valid = F.assert_true(
            row_kind == "INSERT", "updates and deletes need a key"
        ).isNull()
    if not keep_null_keys:
        is_valid &= all_not_null(keys)
    payload = columns(columns_except(rows, kind, seq))
    return rows.where(is_valid).select(
        quoted_col(seq).alias(SEQ), op.alias(OP), *payload
    )


def split_null_keys(rows: DataFrame, keys: Sequence[str]) -> SplitResult:
    """Reject rows with a null in any key column, since they cannot identify a target row."""
    has_key = all_not_null(keys)
    return SplitResult(
        rows.where(has_key), rows.where(~has_key).withColumn(REASON, F.lit("null_key"))
    )


def split_inserts(rows: DataFrame, kind: str = "row_kind") -> SplitResult:
    """Accept inserts and reject all other rows, since a table without a key is append-only."""
    is_insert = quoted_col(kind).eqNullSafe("INSERT")
    rejected = rows.where(~is_insert).withColumn(REASON, F.lit("needs_key"))
    return SplitResult(rows.where(is_insert), rejected)


def to_changelog(
    rows: DataFrame, mapper: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Convert any input to a changelog. ``mapper`` adds ``_seq`` and ``_op`` (null skips a row)."""
    mapped = rows.transform(mapper)
    require_columns(mapped, [SEQ, OP], "changelog")
    op_assertion = F.assert_true(
        F.col(OP).isin(UPSERT, DELETE), "_op must be UPSERT, DELETE or null"
    )
    return mapped.where(F.when(F.col(OP).isNotNull(), op_assertion.isNull()))


def prepend_snapshot(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the snapshot and changes in the snapshot's schema, ordering the snapshot rows first."""
    snapshot_upserts = snapshot.withColumns(
        {SEQ: F.lit(None).cast(changes.schema[SEQ].dataType), OP: F.lit(UPSERT)}
    )
    return snapshot_upserts.unionByName(project_to_target(changes, snapshot.schema))


def get_column_default(field: StructField) -> Column:
    """Return the value for a column the writer omits: the default in its metadata, or null."""
    return F.lit(field.metadata.get("default")).try_cast(field.dataType)


def build_target_columns(
    rows: DataFrame, fields: Iterable[StructField]
) -> list[Column]:
    """Build each target column from ``rows``, cast to the target type or defaulted if missing."""
    source_types = {field.name: field.dataType for field in rows.schema}

    def build_column(field: StructField) -> Column:
        if field.name not in source_types:
            return get_column_default(field).alias(field.name)
        if source_types[field.name] == field.dataType:
            return quoted_col(field.name)
        return quoted_col(field.name).cast(field.dataType).alias(field.name)

    return [build_column(field) for field in fields]


def project_to_target(rows: DataFrame, schema: StructType) -> DataFrame:
    """Match the target schema's columns, order and types, keeping any ``_seq`` and ``_op``."""
    metadata_columns = [
        name for name in (SEQ, OP) if name in rows.columns and name not in schema.names
    ]
    return rows.select(*metadata_columns, *build_target_columns(rows, schema))


def deduplicate_by_position(rows: DataFrame) -> DataFrame:
    """Keep one row per log position, or one delete and one upsert where a position has both.

    Spark plans this as a top-1 per group, which also drops duplicates before the shuffle.
    """
    dedup_keys = [SEQ, OP] if OP in rows.columns else [SEQ]
    row_number = F.row_number().over(Window.partitionBy(*dedup_keys).orderBy(SEQ))
    return (
        rows.withColumn("_copy_no", row_number)
        .where(F.col("_copy_no") == 1)
        .drop("_copy_no")
    )


def drop_deletes(changes: DataFrame) -> DataFrame:
    """Drop deletes. To ignore them, do this before compaction, or a final delete hides upserts."""
    return changes.where(is_upsert())


def compact_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the latest change per key, whether upsert or delete. With no keys, keep all rows."""
    return last_per_key(changes, keys, log_order()) if keys else changes


def compact_by_computed_keys(
    changes: DataFrame, computed_keys: Mapping[str, str | Column]
) -> DataFrame:
    """Add the computed keys as columns and compact by them, keeping all rows with a null key."""
    keyed = changes.withColumns(
        {name: as_column(key) for name, key in computed_keys.items()}
    )
    has_null_key = any_of(quoted_col(name).isNull() for name in computed_keys)
    with_surrogate_key = keyed.withColumn("_alone", F.when(has_null_key, log_order()))
    return compact_changes(with_surrogate_key, [*computed_keys, "_alone"]).drop(
        "_alone"
    )


def with_write_expressions(
    changes: DataFrame, expressions: Mapping[str, Column]
) -> DataFrame:
    """Apply write-time column expressions to upserts. Deletes keep their untransformed key."""
    computed_columns = {}
    for name, expression in expressions.items():
        on_upsert = F.when(is_upsert(), expression)
        computed_columns[name] = (
            on_upsert.otherwise(quoted_col(name))
            if name in changes.columns
            else on_upsert
        )
    return changes.withColumns(computed_columns)
