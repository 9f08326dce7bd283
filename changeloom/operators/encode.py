"""Encode typed rows and changelogs as JSON change messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions import temporal
from changeloom.functions.columns import quoted_col, columns, case_when
from changeloom.functions.json_text import to_json_text, to_message_value
from changeloom.operators.changelog import SplitResult, split_null_keys
from changeloom.operators.ordered import OrderedGroups, last_before
from changeloom.plans.catalog import TableName
from changeloom.sources.envelopes import INSERT, REMOVE, UPDATE

_OP_BY_ROW_KIND = {"INSERT": INSERT, "UPDATE_AFTER": UPDATE, "DELETE": REMOVE}


def _build_image_struct(df: DataFrame, col_names: Sequence[str]) -> Column:
    fields = [
        to_message_value(quoted_col(name), df.schema[name].dataType).alias(name)
        for name in col_names
    ]
    return F.struct(*fields)


def to_image_json(df: DataFrame, col_names: Sequence[str]) -> Column:
    """Serialize the given columns of ``df`` as the JSON row image of a change message."""
    return to_json_text(_build_image_struct(df, col_names))


def encode_envelopes(
    df: DataFrame,
    source: TableName,
    keys: Sequence[str],
    fields: Sequence[str],
    *,
    clock: str,
    kind: str = "row_kind",
    seq: str = "seq",
) -> SplitResult:
    """Encode raw changes as a log of ``seq`` and ``envelope``, rejecting rows with a null key.

    An update's ``before`` is the key's previous row if that is an UPDATE_BEFORE, and null if the
    before-image was lost. ``clock`` is the timestamp column that becomes ``ts_ms``.
    """
    valid_df, rejected_df = split_null_keys(df, keys)
    projected_df = valid_df.select(
        *columns(dict.fromkeys([seq, kind, clock, *keys, *fields]))
    )
    row_kind = quoted_col(kind)
    image = _build_image_struct(df, fields)
    before_image = F.struct(F.when(row_kind == "UPDATE_BEFORE", image).alias("image"))
    with_previous_df = OrderedGroups(projected_df, keys, [seq]).scan(
        _previous=last_before(before_image)
    )
    before = F.when(row_kind == "DELETE", image).when(
        row_kind == "UPDATE_AFTER", F.col("_previous.image")
    )
    envelope = F.struct(
        before.alias("before"),
        F.when(row_kind != "DELETE", image).alias("after"),
        F.struct(
            F.lit(source.database).alias("db"), F.lit(source.table).alias("table")
        ).alias("source"),
        case_when((row_kind == name, op) for name, op in _OP_BY_ROW_KIND.items()).alias(
            "op"
        ),
        temporal.epoch_millis(quoted_col(clock), df.schema[clock].dataType).alias(
            "ts_ms"
        ),
    )
    events_df = with_previous_df.where(row_kind.isin(*_OP_BY_ROW_KIND))
    log_df = events_df.select(
        quoted_col(seq).alias("seq"), to_json_text(envelope).alias("envelope")
    )
    return SplitResult(log_df, rejected_df)
