"""Tests for multi-table replication. All messages are synthetic test data."""

from __future__ import annotations

from dataclasses import replace

import pytest
from changeloom.plans.catalog import TableName
from changeloom.plans.routing import Routing
from changeloom.sources.envelopes import ENVELOPE_LOG_SCHEMA
from changeloom.sources.gtids import gtid_set
from changeloom.streaming.runner import StreamOptions
from tests.support import (
    FileStreamSource,
    assert_rows_equal,
    make_catalog_df,
    declared,
    make_schema_event_column,
    make_df,
    make_cdc_message,
)

ITEMS = TableName("shop", "items")
NOTES = TableName("shop", "notes")
TABLES = {
    "shop.items": [
        declared("id", "INT", 1, table_comment="For sale"),
        declared("tier", "VARCHAR", default_value="basic", column_comment="Price tier"),
    ],
    "shop.notes": [declared("text", "TEXT", is_nullable=False, column_comment=" ")],
}


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox", ENVELOPE_LOG_SCHEMA)


@pytest.fixture
def options(tmp_path):
    return StreamOptions(f"{tmp_path}/stream", max_retries=1)


def make_item_event(
    seq: int, op: str, key: int, tier: str | None = None, **source
) -> tuple:
    row_image = {"before" if op == "d" else "after": {"id": key, "tier": tier}}
    return seq, make_cdc_message(op, **row_image, **source)


def make_note_event(seq: int, op: str = "c") -> tuple:
    return seq, make_cdc_message(op, "shop.notes", after={"text": "same"})


def test_routing_matches_full_names_and_last_merge_rule_takes_precedence(spark):
    routing = Routing(
        databases="shop",
        including="a|b.*",
        excluding=".*_bak",
        prefix="<",
        suffix=">",
        merge_patterns=["b.*", "b1|b2"],
        merge_targets=["rest", "shards"],
    )
    table_names = [
        ("shop", name) for name in ("a", "a\n", "aa", "A", "b1", "b12", "b1_bak")
    ]
    df = make_df(
        spark, "db_name string, table_name string", [*table_names, ("workshop", "a")]
    )
    routed_df = routing.route(df).select("table_name", "target_db", "target_table")
    assert_rows_equal(
        routed_df,
        [("a", "shop", "<a>"), ("b1", "shop", "shards"), ("b12", "shop", "rest")],
    )


def make_binlog_event(
    key: int, op: str = "c", row: int = 0, pos: int | None = None
) -> tuple:
    return make_item_event(
        key, op, key, ts_ms=key, gtid=f"s:{key}", file="log.1", pos=pos or key, row=row
    )


def write_job_inputs(spark, data_dir, tables, messages) -> str:
    make_catalog_df(spark, tables).write.parquet(f"{data_dir}/source_columns.parquet")
    envelopes_df = make_df(spark, ENVELOPE_LOG_SCHEMA, enumerate(messages))
    envelopes_df.write.parquet(f"{data_dir}/change_envelopes.parquet")
    return str(data_dir)
