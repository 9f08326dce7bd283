"""Bulk loads: validate a bounded input, write it in parallel, and commit it atomically.

A failed load leaves the target table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions.columns import (
    all_not_null,
    quoted_col,
    columns,
    require_columns,
)
from changeloom.operators.changelog import (
    DELETE,
    OP,
    SEQ,
    UPSERT,
    get_payload_columns,
    build_target_columns,
)
from changeloom.operators.grouping import first_per_key, last_per_key, join_lookup
from changeloom.operators.validation import ColumnRule, is_invalid, split_rejects
from changeloom.sinks.keyed_table import LOAD_NO, KeyedTable
from changeloom.sinks.tables import Batch, StoredTable
from changeloom.workspace import materialize

REPLACE = "REPLACE"
IGNORE = "IGNORE"
STOP_ON_DUP = "STOP_ON_DUP"
FULL = "full"
INC = "inc"
INC_REPLACE = "inc_replace"
POLICIES = (REPLACE, IGNORE, STOP_ON_DUP)
METHODS = (FULL, INC, INC_REPLACE)

LOAD_ROWS, REPLACED = "_load_rows", "_replaced"


@dataclass(frozen=True)
class LoadOptions:
    """Options that control how a load handles duplicate keys and invalid rows.

    ``policy``
        ``REPLACE``: keep the last incoming row per key. ``IGNORE``: keep the existing row, or the
        first incoming row for a new key. ``STOP_ON_DUP``: fail if a key is duplicated in the input
        or already exists in the target.
    ``method``
        ``full`` follows the policy. ``inc`` is insert-only, so it does not support ``REPLACE``.
        ``inc_replace`` upserts regardless of the policy. No method truncates the table first.
    ``max_error_rows``
        The maximum number of invalid rows allowed; None means no limit.
    ``parallelism``
        The number of write tasks; None lets Spark decide.
    """

    policy: str = REPLACE
    method: str = FULL
    max_error_rows: int | None = 0
    parallelism: int | None = None

    def __post_init__(self) -> None:
        if self.policy not in POLICIES:
            raise ValueError(f"unknown policy {self.policy!r}; use one of {POLICIES}")
        if self.method not in METHODS:
            raise ValueError(f"unknown method {self.method!r}; use one of {METHODS}")
        if self.method == INC and self.policy == REPLACE:
            raise ValueError("method inc cannot replace rows; use inc_replace")
        if (
            (self.max_error_rows or 0) < 0
            or self.parallelism is not None
            and self.parallelism < 1
        ):
            raise ValueError(
                "the error budget cannot be negative, nor the parallelism below 1"
            )

    @property
    def on_duplicate(self) -> str:
        return REPLACE if self.method == INC_REPLACE else self.policy


class LoadError(RuntimeError):
    """Raised when a load is rejected. ``evidence`` holds the offending rows or keys."""

    def __init__(self, message: str, evidence: DataFrame):
        super().__init__(message)
        self.evidence = evidence


class ErrorBudgetExceeded(LoadError):
    """Raised on too many invalid rows. ``evidence`` holds them, each with its ``reason``."""


class DuplicateKeys(LoadError):
    """Raised on duplicate keys. ``evidence`` holds the output of ``find_duplicates``."""


class LoadResult(NamedTuple):
    """The result of a load, read back from storage.

    For a keyed target, ``written`` also has ``_load_rows`` (the number of valid input rows for the
    key) and ``_replaced`` (whether the key already existed in the target). ``deliveries`` is the
    report produced by ``load_deliveries``.
    """

    written: DataFrame
    rejected: DataFrame
    deliveries: DataFrame | None = None


def bulk_load(
    target: StoredTable,
    rows: DataFrame,
    rules: Sequence[ColumnRule],
    order: str,
    options: LoadOptions | None = None,
    *,
    rejects_path: str | None = None,
    name: str | None = None,
) -> LoadResult | None:
    """Load ``rows`` into an existing table, using the ``order`` column as the input order.

    Invalid rows are written with a reason to the table at ``rejects_path`` and never count as
    duplicates. A load with a ``name`` is idempotent: rerunning it is a no-op that returns None.
    """
    options = options or LoadOptions()
    batch = Batch(f"load:{name}") if name else None
    if target.has_applied(batch):
        return None
    _validate_load_input(rows)
    valid_df, invalid_df = split_rejects(rows, rules)
    rejected_df = _write_side_output(invalid_df, rejects_path)
    if (
        options.max_error_rows is not None
        and (count := rejected_df.count()) > options.max_error_rows
    ):
        raise ErrorBudgetExceeded(
            f"{count} bad rows, {options.max_error_rows} allowed", rejected_df
        )
    return LoadResult(
        _write_and_commit(target, valid_df, quoted_col(order), options, batch),
        rejected_df,
    )


def load_deliveries(
    target: StoredTable,
    rows: DataFrame,
    rules: Sequence[ColumnRule],
    delivery: str,
    order: str,
    options: LoadOptions | None = None,
    *,
    rejects_path: str | None = None,
    report_path: str | None = None,
) -> LoadResult:
    """Load multiple deliveries, accepting or rejecting each in full against its own error budget.

    This is equivalent to one load per value of ``delivery``, in ascending order, but takes a single
    pass and a single commit. The report has ``row_count``, ``bad_rows`` and ``accepted``.

    ``STOP_ON_DUP`` is not supported: whether a delivery has duplicates depends on which earlier
    deliveries were accepted, which cannot be determined in one pass. Load those individually.
    """
    options = options or LoadOptions()
    if options.on_duplicate == STOP_ON_DUP:
        raise ValueError(
            "deliveries that must not have duplicates need a bulk_load each"
        )
    _validate_load_input(rows)
    valid_df, invalid_df = split_rejects(rows, rules)
    counts_df = rows.groupBy(quoted_col(delivery)).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_invalid(rows, rules)).alias("bad_rows"),
    )
    max_errors = options.max_error_rows
    is_accepted = F.lit(True) if max_errors is None else F.col("bad_rows") <= max_errors
    report_df = _write_side_output(
        counts_df.withColumn("accepted", is_accepted), report_path
    )
    rejected_df = _write_side_output(invalid_df, rejects_path)
    failed_deliveries_df = report_df.where(~F.col("accepted")).select(
        quoted_col(delivery)
    )
    accepted_df = join_lookup(valid_df, failed_deliveries_df, [delivery], "left_anti")
    written_df = _write_and_commit(
        target,
        accepted_df,
        F.struct(quoted_col(delivery), quoted_col(order)),
        options,
        None,
    )
    return LoadResult(written_df, rejected_df, report_df)


def find_duplicates(
    target_df: DataFrame, rows: DataFrame, keys: Sequence[str], order: Column
) -> DataFrame:
    """Find the keys that are duplicated in ``rows`` or already exist in ``target_df``.

    Returns the keys, ``load_rows``, their ``first`` and ``last`` input order, and ``in_target``.
    """
    key_stats_df = rows.groupBy(*columns(keys)).agg(
        F.count("*").alias("load_rows"),
        F.min(order).alias("first"),
        F.max(order).alias("last"),
    )
    existing_keys_df = target_df.select(*columns(keys), F.lit(True).alias("in_target"))
    joined_df = key_stats_df.join(existing_keys_df, list(keys), "left").fillna(
        {"in_target": False}
    )
    return joined_df.where((F.col("load_rows") > 1) | F.col("in_target"))


def _write_side_output(rows: DataFrame, path: str | None) -> DataFrame:
    """Write a side output, overwriting the output of any earlier attempt at the same load."""
    if path is None:
        return materialize(rows)
    table = StoredTable(rows.sparkSession, path).create(rows.schema)
    table.replace(rows)
    return table.read()


def _validate_load_input(rows: DataFrame) -> None:
    if rows.isStreaming:
        raise ValueError(
            "a bulk load needs bounded input; follow a stream with stream_upserts"
        )
    for op_column in {OP, "row_kind"}.intersection(rows.columns):
        if not rows.where(F.col(op_column).isin(DELETE, "UPDATE_BEFORE")).isEmpty():
            raise ValueError("a bulk load cannot take deletes")


def _write_and_commit(
    target: StoredTable,
    rows: DataFrame,
    order: Column,
    options: LoadOptions,
    batch: Batch | None,
) -> DataFrame:
    """Write the valid rows and commit. Only a full ``REPLACE`` load rewrites existing rows."""
    if not isinstance(target, KeyedTable):
        target.append(_with_parallelism(rows, options), batch)
        return target.scan(target.layers[-1:])
    target.fold()
    keys = target.keys
    layers = target.layers
    rows = _cast_keys_to_target(target, rows)
    affected_partitions = target.partitions_of(rows)
    retained_layers = layers
    if options.on_duplicate == STOP_ON_DUP:
        duplicates_df = materialize(
            find_duplicates(target.read(affected_partitions), rows, keys, order)
        )
        if not duplicates_df.isEmpty():
            raise DuplicateKeys("the load has duplicate keys", duplicates_df)
    deduplicate = last_per_key if options.on_duplicate == REPLACE else first_per_key
    source_df = deduplicate(rows, keys, order, **{LOAD_ROWS: F.count("*")})
    target_df = target.state(affected_partitions)
    property_updates = {}
    if options.method == INC_REPLACE:
        load_no = F.lit(target.version_number).cast("long")
        merged_df = _merge_rows(target, target_df, source_df, "right").withColumn(
            LOAD_NO, load_no
        )
        property_updates = {"has_changes": True, "has_ranked_loads": True}
    elif options.policy == REPLACE:
        merged_df = _merge_rows(target, target_df, source_df, "full")
        partitioned_layers = [] if affected_partitions is None else layers
        retained_layers = [
            layer.keeping(lambda value: value not in affected_partitions)
            for layer in partitioned_layers
        ]
    else:
        merged_df = _merge_rows(target, target_df, source_df, "right").where(
            ~F.col(REPLACED)
        )
    layer = target.stage(
        _with_parallelism(merged_df, options), len(affected_partitions or ())
    )
    # Keys can overlap across layers only after changes or upserted rows were added as a layer.
    overlapping = bool(retained_layers) and (target.properties | property_updates).get(
        "has_changes", False
    )
    target.commit(
        [*retained_layers, layer],
        batch,
        replacing=layers,
        overlapping=overlapping,
        **property_updates,
    )
    written_df = target.scan([layer], schema=merged_df.schema).where(
        F.col(LOAD_ROWS).isNotNull()
    )
    return written_df.drop(SEQ, OP, LOAD_NO)


def _cast_keys_to_target(target: KeyedTable, rows: DataFrame) -> DataFrame:
    """Cast key columns to the target's types, which deduplication and partitioning depend on."""
    keys, schema = target.keys, target.schema
    require_columns(rows, keys, "key")
    typed_df = rows.withColumns(
        {key: quoted_col(key).cast(schema[key].dataType) for key in keys}
    )
    return typed_df.where(
        F.assert_true(all_not_null(keys), "a loaded row has a null key").isNull()
    )


def _merge_rows(
    target: KeyedTable, target_df: DataFrame, source_df: DataFrame, how: str
) -> DataFrame:
    """Upsert the source rows into the target rows using a full or right join.

    A loaded row inherits its key's log position, so that an older, late-arriving change does not
    overwrite the load, while newer changes still apply.
    """
    keys, schema = target.keys, target.schema
    fields = [schema[name] for name in get_payload_columns(target_df, keys)]
    payload = F.struct(*build_target_columns(source_df, fields), LOAD_ROWS)
    joined_df = target_df.join(
        source_df.select(*columns(keys), payload.alias("_new")), keys, how
    )
    new_row = F.col("_new")
    is_loaded = F.lit(True) if how == "right" else new_row.isNotNull()
    merged_cols = {
        f.name: F.when(is_loaded, new_row[f.name]).otherwise(quoted_col(f.name))
        for f in fields
    }
    audit_cols = {LOAD_ROWS: new_row[LOAD_ROWS], REPLACED: F.col(OP).eqNullSafe(UPSERT)}
    op = F.when(is_loaded, UPSERT).otherwise(F.col(OP))
    return joined_df.withColumns({**merged_cols, **audit_cols, OP: op}).select(
        *columns(schema.names), *audit_cols
    )


def _with_parallelism(rows: DataFrame, options: LoadOptions) -> DataFrame:
    return (
        rows if options.parallelism is None else rows.repartition(options.parallelism)
    )
