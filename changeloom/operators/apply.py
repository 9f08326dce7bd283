"""Compute a table's state after a write. Functions return the new state without persisting it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from changeloom.functions.columns import (
    all_not_null,
    quoted_col,
    columns,
    require_columns,
)
from changeloom.operators.changelog import (
    OP,
    SEQ,
    UPSERT,
    get_column_default,
    compact_changes,
    drop_deletes,
    is_delete,
    is_upsert,
    log_order,
    get_payload_columns,
    project_to_target,
    prepend_snapshot,
)


def _require_key(target: DataFrame, keys: Sequence[str], action: str) -> None:
    if not keys:
        raise ValueError(f"cannot {action} a table without a key")
    require_columns(target, keys, "key")


def get_live_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the result of applying ``changes`` to an empty table, with each row's ``_seq``."""
    return drop_deletes(compact_changes(changes, keys)).drop(OP)


def apply_changelog(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    *,
    seq_as: str | None = None,
) -> DataFrame:
    """Apply ``changes`` to ``target``: the latest change per key replaces or deletes the whole row.

    The target is joined only against the changed keys, so it is not shuffled when there are few.
    For a table without a key, upserts are appended and deletes fail. ``seq_as`` names an extra
    column with the sequence number of the change that wrote each row, null for untouched rows.
    """
    changes = project_to_target(changes, target.schema)
    if keys:
        target = delete_by_key(target, changes, keys)
        upserts = drop_deletes(compact_changes(changes, keys))
    else:
        upserts = changes.where(
            F.assert_true(is_upsert(), "deletes need a key").isNull()
        )
    state = prepend_snapshot(target, upserts).drop(OP)
    return state.withColumnRenamed(SEQ, seq_as) if seq_as else state.drop(SEQ)


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to a table without a key, keeping duplicates."""
    return target.unionByName(project_to_target(rows, target.schema).drop(SEQ, OP))


def delete_by_key(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete the target rows whose key appears in ``rows``. Null keys never match."""
    _require_key(target, keys, "delete from")
    keys_to_delete = rows.select(*columns(keys)).distinct()
    return target.join(keys_to_delete, list(keys), "left_anti").select(
        *columns(target.columns)
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Merge the upserts in ``changes`` into ``target``, writing all supplied columns, even if null.

    Other columns keep their existing value, or take their default when the key is new.
    """
    _require_key(target, keys, "upsert into")
    defaults = defaults or {}
    update_columns = get_payload_columns(changes, keys)
    require_columns(target, [*update_columns, *defaults], "target")
    latest = compact_changes(drop_deletes(changes), keys)
    incoming = latest.select(
        *columns(keys), F.struct(OP, *columns(update_columns)).alias("_incoming")
    )
    joined = target.withColumn("_stored", F.lit(True)).join(
        incoming, list(keys), "full"
    )

    def merge_column(field: StructField) -> Column:
        name = field.name
        existing = quoted_col(field.name)
        if name in keys:
            return existing
        if name in update_columns:
            incoming_row = F.col("_incoming")
            return F.when(
                incoming_row.isNotNull(), incoming_row[name].cast(field.dataType)
            ).otherwise(existing)
        default = (
            F.lit(defaults[name]) if name in defaults else get_column_default(field)
        )
        return F.when(F.col("_stored"), existing).otherwise(
            default.cast(field.dataType)
        )

    return joined.select(
        *[merge_column(field).alias(field.name) for field in target.schema]
    )


def insert_ignore(
    target: DataFrame, rows: DataFrame, *, added_as: str | None = None
) -> DataFrame:
    """Insert missing rows into a table that has only key columns, skipping rows with any null.

    ``added_as`` names an extra boolean column that flags the newly inserted rows.
    """
    keys = target.columns
    incoming = rows.select(*columns(keys)).where(all_not_null(keys))
    existing = target.withColumn("_added", F.lit(False))
    combined = existing.union(incoming.withColumn("_added", F.lit(True)))
    deduped = combined.groupBy(*columns(keys)).agg(F.bool_and("_added").alias("_added"))
    return (
        deduped.withColumnRenamed("_added", added_as)
        if added_as
        else deduped.drop("_added")
    )


def partial_update(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply sparse changes: a null keeps the previous value, and a delete clears all values.

    Each column takes its last non-null value after the key's last delete. This needs a single
    aggregation rather than a replay, so hot keys are partially aggregated before the shuffle.
    """
    _require_key(target, keys, "update")
    payload_columns = get_payload_columns(target, keys)

    def last_non_null(name: str) -> Column:
        versioned_value = F.struct(
            log_order().alias("at"), quoted_col(name).alias("value")
        )
        return F.max_by(
            versioned_value,
            F.when(is_upsert() & quoted_col(name).isNotNull(), log_order()),
        )

    def resolve_value(name: str) -> Column:
        is_live = F.col("_deleted").isNull() | (
            quoted_col(name)["at"] > F.col("_deleted")
        )
        return F.when(is_live, quoted_col(name)["value"]).alias(name)

    aggregated = (
        prepend_snapshot(target, changes)
        .groupBy(*columns(keys))
        .agg(
            F.max(log_order()).alias("_last"),
            F.max(F.when(is_delete(), log_order())).alias("_deleted"),
            *[last_non_null(name).alias(name) for name in payload_columns],
        )
    )
    live_rows = aggregated.where(F.col("_last")[OP] == UPSERT)
    return live_rows.select(
        *[quoted_col(n) if n in keys else resolve_value(n) for n in target.columns]
    )


def compute_net_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the minimal set of writes equivalent to applying the full changelog to ``target``.

    Returns the keys, ``net_op`` (INSERT, UPDATE or DELETE), ``changed_columns`` (comma-separated,
    for updates) and the new values, which are null for deletes.
    """
    _require_key(target, keys, "compare changes with")
    payload_columns = get_payload_columns(target, keys)
    existing = target.select(
        *columns(keys), F.struct(*columns(payload_columns)).alias("_stored")
    )
    latest = compact_changes(project_to_target(changes, target.schema), keys)
    exists = F.col("_stored").isNotNull()
    changed_columns = F.concat_ws(
        ",",
        *[
            F.when(~quoted_col(name).eqNullSafe(F.col("_stored")[name]), name)
            for name in payload_columns
        ],
    )
    net_op = (
        F.when(is_delete(), F.when(exists, "DELETE"))
        .when(~exists, "INSERT")
        .when(changed_columns != "", "UPDATE")
    )
    net_changes = latest.join(existing, list(keys), "left").select(
        *columns(keys),
        net_op.alias("net_op"),
        F.when(is_upsert() & exists, changed_columns).alias("changed_columns"),
        *[
            F.when(is_upsert(), quoted_col(name)).alias(name)
            for name in payload_columns
        ],
    )
    return net_changes.where(F.col("net_op").isNotNull())
