"""Parse JSON change data capture (CDC) messages into *events* in a single pass.

A message, or *envelope*, looks like this::

    {"before": {...}, "after": {...}, "op": "u", "ts_ms": 1741093487175,
     "source": {"db": "shop", "table": "orders", "ts_ms": 1741093487161,
                "gtid": "server:57", "file": "binlog.000038", "pos": 4, "row": 0}}

``op`` is r (snapshot read), c (insert), u (update) or d (delete). An event's row *image* is
``before`` for a delete and ``after`` otherwise. Fields are matched by exact name, duplicate keys
resolve to the last value, and a field of the wrong JSON type is treated as missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions import json_values
from changeloom.functions.columns import with_columns_once
from changeloom.operators.changelog import REASON, SEQ
from changeloom.plans.routing import DB, TABLE

ENVELOPE_LOG_SCHEMA = "seq bigint, envelope string"
READ, INSERT, UPDATE, REMOVE = "r", "c", "u", "d"


def parse_envelopes(log_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse a log with ``seq`` and ``envelope`` columns into one event per row.

    Returns ``_seq``, ``envelope``, ``op``, ``db_name``, ``table_name``, ``image`` and ``before``
    (both variants), ``captured_ms``, ``commit_ms``, ``gtid``, ``log_file``, ``log_pos`` and
    ``log_row``; Spark prunes the unused columns. ``reason`` is null for a data event; otherwise it
    is the first that applies of ``empty``, ``bad_json``, ``unknown_op``, ``no_source`` and
    ``no_image``, or ``too_large`` for a message over Spark's 128 MB limit. With ``strict``, an
    oversized message, malformed JSON or an unknown op fails the job.
    """
    json_values.allow_duplicate_json_keys(log_df.sparkSession)
    envelope = F.col("envelope")
    parsed = F.col("_parsed")
    events_df = with_columns_once(
        log_df.select(F.col("seq").alias(SEQ), envelope),
        _parsed=json_values.parse_with_sentinel(envelope),
    )
    events_df = with_columns_once(
        events_df,
        _is_object=json_values.has_valid_sentinel(parsed, envelope)
        & json_values.is_object_at(parsed, "$[0]"),
        op=F.try_variant_get(parsed, "$[0].op", "string"),
        **{
            DB: json_values.get_json_string(parsed, "$[0].source.db"),
            TABLE: json_values.get_json_string(parsed, "$[0].source.table"),
        },
    )
    return events_df.select(
        SEQ,
        envelope,
        "op",
        DB,
        TABLE,
        _read_from_image(json_values.value_at).alias("image"),
        json_values.value_at(parsed, "$[0].before").alias("before"),
        json_values.get_json_integer(parsed, "$[0].ts_ms").alias("captured_ms"),
        json_values.get_json_integer(parsed, "$[0].source.ts_ms").alias("commit_ms"),
        json_values.get_json_string(parsed, "$[0].source.gtid").alias("gtid"),
        json_values.get_json_string(parsed, "$[0].source.file").alias("log_file"),
        json_values.get_json_integer(parsed, "$[0].source.pos").alias("log_pos"),
        json_values.get_json_integer(parsed, "$[0].source.row").alias("log_row"),
        _error_reason(strict).alias(REASON),
    )


def _read_from_image(extract: Callable[[Column, str], Column]) -> Column:
    before, after = (
        extract(F.col("_parsed"), f"$[0].{field}") for field in ("before", "after")
    )
    return F.when(F.col("op") == REMOVE, before).otherwise(after)


def _error_reason(strict: bool) -> Column:
    envelope = F.col("envelope")
    op = F.col("op")
    is_malformed = ~F.col("_is_object")
    is_too_large = F.octet_length(envelope) > json_values.MAX_DOCUMENT_BYTES

    def raise_if_strict(reason: str) -> Column:
        message = F.concat(
            F.lit(f"{reason} at log position "), F.col(SEQ).cast("string")
        )
        return F.raise_error(message) if strict else F.lit(reason)

    return (
        F.when(envelope.isNull() | (envelope == ""), "empty")
        .when(is_malformed & is_too_large, raise_if_strict("too_large"))
        .when(is_malformed, raise_if_strict("bad_json"))
        .when(
            op.isNull() | ~op.isin(READ, INSERT, UPDATE, REMOVE),
            raise_if_strict("unknown_op"),
        )
        .when(F.col(DB).isNull() | F.col(TABLE).isNull(), "no_source")
        .when(~_read_from_image(json_values.is_object_at), "no_image")
    )


def may_contain(text: str) -> Column:
    """Return a prefilter that is false only if a message cannot contain ``text``, even escaped."""
    return F.col("envelope").contains(text) | F.col("envelope").contains("\\")


def parse_data_events(log_df: DataFrame, *, mentioning: str | None = None) -> DataFrame:
    """Parse row change events, filtering out heartbeats, notices and malformed messages.

    ``mentioning`` is text that every relevant message contains in a JSON string, such as the table
    name. It is used as a prefilter to skip most other messages without parsing them.
    """
    if mentioning is not None:
        log_df = log_df.where(may_contain(mentioning))
    return parse_envelopes(log_df).where(F.col(REASON).isNull())


def parse_table_events(
    log_df: DataFrame, table: str, database: str | None = None
) -> DataFrame:
    """Parse the data events for one table, optionally limited to one database."""
    events_df = parse_data_events(log_df, mentioning=table).where(F.col(TABLE) == table)
    return events_df if database is None else events_df.where(F.col(DB) == database)


def is_log_event() -> Column:
    """Return a predicate that matches events from the source's log rather than its snapshot."""
    return F.col("op") != READ
