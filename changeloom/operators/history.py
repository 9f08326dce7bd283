"""Point-in-time snapshots, row version history and consistency audits from a changelog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions.columns import all_not_null, quoted_col, columns, case_when
from changeloom.operators.changelog import (
    OP,
    SEQ,
    UPSERT,
    is_upsert,
    log_order,
    get_payload_columns,
    prepend_snapshot,
)
from changeloom.operators.ordered import (
    OrderedGroups,
    count_before,
    last_before,
    next_value,
)


def table_as_of(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    clock: str,
    instants: Sequence[Column],
) -> DataFrame:
    """Return a snapshot of the table at each of the ascending ``instants``.

    The result has ``as_of``, the table's columns and ``_seq``. A snapshot includes the changes
    whose ``clock`` is before the instant, applied in log order. A single aggregation finds each
    key's latest change in every period between two instants, so the log is read and shuffled once
    regardless of the number of instants.
    """
    period = case_when(
        (quoted_col(clock) < instant, idx) for idx, instant in enumerate(instants)
    )
    bucketed_df = changes.where(quoted_col(clock) < instants[-1]).withColumn(
        "_period", period
    )
    log_df = prepend_snapshot(target.withColumn("_period", F.lit(0)), bucketed_df)
    change = F.struct(
        log_order().alias("_at"), *columns(get_payload_columns(target, keys))
    )
    latest_per_period = [
        F.max_by(change, F.when(F.col("_period") == idx, log_order()))
        for idx in range(len(instants))
    ]
    periods_df = log_df.groupBy(*columns(keys)).agg(
        F.array(*latest_per_period).alias("_periods")
    )

    def keep_latest(acc: Column, candidate: Column) -> Column:
        return F.when(
            acc.isNull() | (candidate["_at"] > acc["_at"]), candidate
        ).otherwise(acc)

    elapsed_periods = F.slice("_periods", 1, F.col("_period") + 1)
    snapshots_df = periods_df.select(
        "*", F.posexplode(F.array(*instants)).alias("_period", "as_of")
    )
    snapshots_df = snapshots_df.withColumn(
        "_row", F.aggregate(elapsed_periods, F.col("_periods")[0], keep_latest)
    )
    row = F.col("_row")
    return snapshots_df.where(row["_at"][OP] == UPSERT).select(
        "as_of",
        *[
            quoted_col(name) if name in keys else row[name].alias(name)
            for name in target.columns
        ],
        row["_at"][SEQ].alias(SEQ),
    )


def build_row_versions(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history: every row version with its validity range of log positions.

    Returns the keys, ``version_no`` (from 1 per key), ``from_seq`` (null for a row of
    ``target``), ``to_seq`` (exclusive, null while current) and the payload columns. A no-op change
    does not create a new version.
    """
    payload_cols = get_payload_columns(target, keys)
    history = OrderedGroups(prepend_snapshot(target, changes), keys, [SEQ, OP])
    row = F.when(is_upsert(), F.struct(*columns(payload_cols)))
    with_previous_df = history.scan(_before=last_before(F.struct(row.alias("row"))))
    changed_df = with_previous_df.where(~row.eqNullSafe(F.col("_before.row"))).drop(
        "_before"
    )
    versions_df = history.scan(
        changed_df,
        _opened=count_before(is_upsert()),
        _closed_by=next_value(F.struct(SEQ)),
    )
    return versions_df.where(is_upsert()).select(
        *columns(keys),
        (F.col("_opened") + 1).alias("version_no"),
        F.col(SEQ).alias("from_seq"),
        F.col("_closed_by")[SEQ].alias("to_seq"),
        *columns(payload_cols),
    )


def audit_changelog(
    target: DataFrame,
    raw_changes: DataFrame,
    keys: Sequence[str],
    *,
    kind: str = "row_kind",
    seq: str = "seq",
) -> DataFrame:
    """Find raw changes that conflict with the row's prior state, which suggests lost changes.

    Returns ``seq``, the keys, ``previous_seq`` (the key's last write) and a ``finding``:
    ``insert_existing``, ``update_missing``, ``delete_missing`` or ``stale_before``.
    """
    log_df = raw_changes.where(all_not_null(keys)).withColumnsRenamed(
        {seq: SEQ, kind: OP}
    )
    history = OrderedGroups(prepend_snapshot(target, log_df), keys, [SEQ])
    row_kind = F.col(OP)
    image = F.struct(*columns(get_payload_columns(target, keys)))
    writes_row = row_kind.isin(UPSERT, "INSERT", "UPDATE_AFTER")
    write = F.struct(F.col(SEQ), F.when(writes_row, image).alias("row"))
    with_previous_df = history.scan(
        _met=last_before(F.when(writes_row | (row_kind == "DELETE"), write))
    )
    previous_row = F.col("_met.row")
    finding = (
        F.when((row_kind == "INSERT") & previous_row.isNotNull(), "insert_existing")
        .when(
            row_kind.isin("UPDATE_BEFORE", "UPDATE_AFTER") & previous_row.isNull(),
            "update_missing",
        )
        .when((row_kind == "DELETE") & previous_row.isNull(), "delete_missing")
        .when((row_kind == "UPDATE_BEFORE") & (previous_row != image), "stale_before")
    )
    findings_df = with_previous_df.select(
        F.col(SEQ).alias(seq),
        *columns(keys),
        finding.alias("finding"),
        F.col("_met")[SEQ].alias("previous_seq"),
    )
    return findings_df.where(F.col("finding").isNotNull())
