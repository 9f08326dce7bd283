"""Tests for bulk loads: duplicate key policies, load methods, error budgets and CSV input."""

from __future__ import annotations

import itertools
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StringType, StructType

from changeloom.jobs import inputs, loads
from changeloom.operators.changelog import DELETE, UPSERT
from changeloom.operators.validation import ColumnRule, split_rejects
from changeloom.sinks import bulk
from changeloom.sinks.bulk import LoadOptions
from changeloom.sinks.keyed_table import KeyedTable
from changeloom.sinks.tables import StoredTable
from changeloom.sources.files import UNREADABLE_LINE, read_csv, write_csv
from tests.support import FileStreamSource, assert_rows_equal, make_df

TABLE = "id int, name string"
LINES = "line int, id int, name string"
COLUMN_RULES = [
    ColumnRule("id", IntegerType(), required=True),
    ColumnRule("name", StringType(), max_length=6),
]
EXISTING_ROWS = [(1, "stored"), (2, "stored")]
INCOMING_ROWS = [(3, 3, "second"), (1, 1, None), (2, 3, "first")]


@pytest.fixture
def target(spark, tmp_path):
    return KeyedTable(spark, f"{tmp_path}/t").seed(
        make_df(spark, TABLE, EXISTING_ROWS), ["id"]
    )


def load(target, rows, name=None, **options):
    df = make_df(target.spark, LINES, rows)
    return bulk.bulk_load(
        target, df, COLUMN_RULES, "line", LoadOptions(**options), name=name
    )


def test_replace_policy_keeps_last_duplicate_and_unmatched_rows(target):
    result = load(target, INCOMING_ROWS, parallelism=2)
    assert_rows_equal(target.read(), [(1, None), (2, "stored"), (3, "second")])
    assert_rows_equal(result.written, [(1, None, 1, True), (3, "second", 2, False)])


def test_ignore_policy_keeps_first_duplicate_and_only_appends(target):
    original_layers = target.layers
    load(target, INCOMING_ROWS, method=bulk.INC, policy=bulk.IGNORE)
    assert_rows_equal(target.read(), [*EXISTING_ROWS, (3, "first")])
    assert target.layers[:-1] == original_layers
    assert load(
        target, INCOMING_ROWS, method=bulk.INC, policy=bulk.IGNORE
    ).written.isEmpty()


def test_stop_on_dup_policy_commits_only_without_duplicate_keys(target):
    with pytest.raises(bulk.DuplicateKeys) as exc_info:
        load(target, INCOMING_ROWS, policy=bulk.STOP_ON_DUP)
    assert_rows_equal(
        exc_info.value.evidence, [(1, 1, 1, 1, True), (3, 2, 2, 3, False)]
    )
    assert_rows_equal(target.read(), EXISTING_ROWS)
    load(
        target,
        [(1, 3, "new"), (2, 3, "too long")],
        policy=bulk.STOP_ON_DUP,
        max_error_rows=1,
    )
    assert_rows_equal(target.read(), [*EXISTING_ROWS, (3, "new")])


def test_single_invalid_row_fails_load_by_default(target):
    with pytest.raises(bulk.ErrorBudgetExceeded) as exc_info:
        load(target, [(1, 5, "fine"), (2, None, "too long")])
    assert_rows_equal(
        exc_info.value.evidence, [(2, None, "too long", "null_id,long_name")]
    )
    assert_rows_equal(target.read(), EXISTING_ROWS)


def test_incremental_replace_rewrites_only_affected_partitions(spark, tmp_path):
    existing_df = make_df(spark, TABLE, [(key, "stored") for key in range(6)])
    target = KeyedTable(spark, f"{tmp_path}/t").seed(
        existing_df, ["id"], partition_by="id % 3"
    )
    unaffected_files = target.read(["0", "2"]).inputFiles()
    version = target.version_number
    rows = [(1, 1, "a"), (2, 1, "b"), (3, 7, "c")]
    load(target, rows, method=bulk.INC_REPLACE, policy=bulk.STOP_ON_DUP)
    assert sorted(target.read(["0", "2"]).inputFiles()) == sorted(unaffected_files)
    assert_rows_equal(target.read(["1"]), [(1, "b"), (4, "stored"), (7, "c")])
    assert target.version_number == version + 1


def test_incremental_replace_writes_only_delta_and_supersedes_earlier_changes(
    spark, tmp_path
):
    existing_df = spark.range(100_000).selectExpr(
        "int(id) AS id", "left(sha1(string(id)), 6) AS name"
    )
    target = KeyedTable(spark, f"{tmp_path}/t").seed(existing_df, ["id"])
    base_layer = target.layers[0]
    changelog_schema = f"_seq bigint, _op string, {TABLE}"
    target.merge(
        make_df(
            spark, changelog_schema, [(5, UPSERT, 0, "zzz"), (6, DELETE, 1000, None)]
        )
    )
    for name in ("second", "last"):
        load(target, [(i, i * 1000, name) for i in range(100)], method=bulk.INC_REPLACE)
    assert (
        target.layers[0] == base_layer
        and target.layers[-1].size < base_layer.size / 100
    )
    assert target.read().where("name = 'last'").count() == 100
    for change in [(5, UPSERT, 0, "zzz"), (7, UPSERT, 2000, "newer")] * 2:
        target.merge(make_df(spark, changelog_schema, [change]))
    assert len(target.layers) < 5
    name_counts_df = target.read().where("id % 1000 = 0").groupBy("name").count()
    assert_rows_equal(name_counts_df, [("last", 99), ("newer", 1)])


def test_narrower_key_type_maps_to_same_hash_partition(spark, tmp_path):
    existing_df = make_df(spark, "id bigint, name string", EXISTING_ROWS)
    target = KeyedTable(spark, f"{tmp_path}/t").seed(
        existing_df, ["id"], partition_by="hash(id) % 99"
    )
    load(target, [(1, 1, "new")])
    assert_rows_equal(target.read(), [(1, "new"), (2, "stored")])


@pytest.mark.parametrize("policy", bulk.POLICIES)
def test_deleted_key_can_be_reloaded(spark, target, policy):
    changelog_schema = f"_seq bigint, _op string, {TABLE}"
    target.merge(make_df(spark, changelog_schema, [(5, DELETE, 1, None)]))
    load(target, [(1, 1, "loaded")], policy=policy)
    assert target.state().count() == 2
    target.merge(make_df(spark, changelog_schema, [(4, UPSERT, 1, "late")]))
    assert_rows_equal(target.read(), [(1, "loaded"), (2, "stored")])


def test_named_load_into_keyless_table_is_idempotent(spark, tmp_path):
    target = StoredTable(spark, f"{tmp_path}/t").create(StructType.fromDDL(TABLE))
    assert load(target, INCOMING_ROWS, name="march").written.count() == 3
    assert load(target, INCOMING_ROWS, name="march") is None
    assert target.read().count() == 3


def test_error_budget_applies_per_delivery(spark, target):
    rows = [
        (9, 1, 1, "late"),
        (9, 2, None, "bad"),
        (2, 3, 1, "early"),
        (2, 4, 4, "new"),
    ]
    rows += [(5, 5, 2, "lost"), (5, 6, None, "bad"), (5, 7, None, "too long")]
    df = make_df(spark, f"delivery int, {LINES}", rows)
    options = LoadOptions(max_error_rows=1)
    result = bulk.load_deliveries(target, df, COLUMN_RULES, "delivery", "line", options)
    assert_rows_equal(
        result.deliveries, [(2, 2, 0, True), (5, 3, 2, False), (9, 2, 1, True)]
    )
    assert_rows_equal(target.read(), [(1, "late"), (2, "stored"), (4, "new")])
    assert result.rejected.count() == 3


def test_unsupported_loads_raise_before_writing(spark, tmp_path, target):
    with pytest.raises(ValueError, match="cannot replace"):
        LoadOptions(method=bulk.INC)
    with pytest.raises(ValueError, match="unknown policy"):
        LoadOptions(policy="MERGE")
    stream_df = FileStreamSource(spark, tmp_path / "inbox", LINES).source.stream()
    with pytest.raises(ValueError, match="bounded input"):
        bulk.bulk_load(target, stream_df, COLUMN_RULES, "line")
    df = make_df(spark, LINES, INCOMING_ROWS)
    strict_options = LoadOptions(bulk.STOP_ON_DUP)
    with pytest.raises(ValueError, match="a bulk_load each"):
        bulk.load_deliveries(target, df, COLUMN_RULES, "line", "line", strict_options)
    deletes_df = make_df(spark, LINES, INCOMING_ROWS).withColumn(
        "row_kind", F.lit(DELETE)
    )
    with pytest.raises(ValueError, match="cannot take deletes"):
        bulk.bulk_load(target, deletes_df, COLUMN_RULES, "line")


def test_strings_are_parsed_strictly_against_column_type(spark):
    # Synthetic invalid prices.
    invalid_prices = ["", " 1", "1\n", "1.", ".5", "+1", "1e1", "100", "0.001", "١"]
    df = make_df(
        spark, "price string", [(text,) for text in [*invalid_prices, "-09.5", None]]
    )
    valid_df, rejected_df = split_rejects(df, [ColumnRule("price", DecimalType(4, 2))])
    assert_rows_equal(valid_df, [(Decimal("-9.50"),), (None,)])
    assert_rows_equal(rejected_df, [(text, "bad_price") for text in invalid_prices])


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "\x00",
        "#",
        "null",
        "\\N",
        "é😀",
        "﻿",
    ]
    values = [None, *sorted(set(map("".join, itertools.product(tokens, repeat=3))))]
    schema = "first string, number int, last string"
    df = make_df(
        spark, schema, [(None, None, None), *[(v, i, v) for i, v in enumerate(values)]]
    )
    write_csv(df, f"{tmp_path}/csv")
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/csv", schema).drop(UNREADABLE_LINE), df
    )


def test_malformed_csv_lines_are_quarantined(spark, tmp_path):
    header = ",".join(StructType.fromDDL(inputs.SCHEMAS["product_loads"]).names)
    # The last two lines are synthetic and intentionally malformed.
    lines = [header, "1,1,7,saw,,1.5,,3", "2,1,7,saw,,1.5,,many", "3,1,7,saw"]
    (tmp_path / "delivery.csv").write_text("\n".join(lines))
    loaded_df = loads.load_csv_deliveries(
        spark, f"{tmp_path}/delivery.csv", str(tmp_path)
    )
    assert_rows_equal(loaded_df, [(7, "saw", None, Decimal("1.5"), None, 3, 1)])
    rejected_df = StoredTable(spark, f"{tmp_path}/rejected").read()
    assert_rows_equal(
        rejected_df.select("line_no", "reason"), [(2, "bad_line"), (3, "bad_line")]
    )
