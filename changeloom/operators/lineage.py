"""Trace rows through chains of updates that change their primary key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions.columns import with_columns_once
from changeloom.operators.changelog import SEQ
from changeloom.operators.decode import parse_before_field, parse_image_field
from changeloom.operators.ordered import OrderedGroups, next_value
from changeloom.plans.catalog import ColumnDef
from changeloom.plans.routing import DB
from changeloom.sources.envelopes import INSERT, REMOVE, UPDATE, is_log_event
from changeloom.workspace import IterationCheckpointer, materialize

_LEAVES, _ARRIVES = "leaves", "arrives"


def trace_key_lineage(events: DataFrame, key: ColumnDef) -> DataFrame:
    """Trace each update that changes ``key`` to the end of its chain of key changes.

    A chain continues if the next event on the new key, ignoring non-key updates, changes that key
    again. Returns ``_seq``, ``db_name``, ``old_id``, ``new_id``, ``final_id``, ``hops`` (the number
    of key changes from this one through the last) and the row's final status, ``fate``: ``live``,
    ``deleted``, or ``overwritten`` by an insert or by another row's key change.
    """
    key_events = materialize(_extract_key_events(events, key))
    with_next_df = OrderedGroups(key_events, ["id", DB], [SEQ]).scan(
        follower=next_value(F.struct(SEQ, "role"))
    )
    next_role = F.col("follower.role")
    status = (
        F.when(next_role.isNull(), "live")
        .when(next_role == REMOVE, "deleted")
        .otherwise("overwritten")
    )
    key_changes = with_next_df.where(F.col("role") == _ARRIVES).select(
        SEQ,
        DB,
        "old_id",
        F.col("id").alias("new_id"),
        F.col("id").alias("final_id"),
        F.lit(1).cast("long").alias("hops"),
        status.alias("fate"),
        F.when(next_role == _LEAVES, F.col("follower")[SEQ]).alias("next_seq"),
    )
    return _resolve_chains(key_changes).drop("next_seq")


def _extract_key_events(events: DataFrame, key: ColumnDef) -> DataFrame:
    """Return one row per insert or delete, and two per key change (the old and the new key)."""
    op = F.col("op")
    old_id = F.col("old_id")
    new_id = F.col("new_id")
    keyed_df = with_columns_once(
        events.where(is_log_event()),
        old_id=F.when(op == UPDATE, parse_before_field(key)),
        new_id=parse_image_field(key),
    )

    def build_event(key_value: Column, role: Column) -> Column:
        return F.struct(key_value.alias("id"), role.alias("role"))

    key_change = F.array(
        build_event(old_id, F.lit(_LEAVES)), build_event(new_id, F.lit(_ARRIVES))
    )
    is_insert_or_delete = op.isin(INSERT, REMOVE) & new_id.isNotNull()
    key_events = F.when(old_id != new_id, key_change).when(
        is_insert_or_delete, F.array(build_event(new_id, op))
    )
    return keyed_df.select(SEQ, DB, old_id, F.inline(key_events))


def _resolve_chains(key_changes: DataFrame) -> DataFrame:
    """Resolve chains by pointer jumping, so a chain of n key changes takes log n iterations.

    A key change has at most one predecessor, so the join key is never skewed.
    """
    checkpointer = IterationCheckpointer()
    while True:
        key_changes = checkpointer.store(key_changes)
        if key_changes.where(F.col("next_seq").isNotNull()).isEmpty():
            return key_changes
        chain_tail = F.struct("final_id", "hops", "fate", "next_seq").alias("rest")
        successors_df = key_changes.select(F.col(SEQ).alias("next_seq"), chain_tail)
        extended_df = key_changes.join(successors_df, "next_seq").withColumns(
            {
                "hops": F.col("hops") + F.col("rest.hops"),
                **{
                    name: F.col("rest")[name]
                    for name in ("final_id", "fate", "next_seq")
                },
            }
        )
        key_changes = key_changes.where(F.col("next_seq").isNull()).unionByName(
            extended_df.drop("rest")
        )
