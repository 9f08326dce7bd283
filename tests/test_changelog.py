"""Tests for normalizing, compacting and applying changelogs."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from changeloom.operators import apply, changelog
from changeloom.operators.changelog import DELETE, UPSERT
from tests.support import assert_rows_equal, make_df

RAW_SCHEMA = "seq bigint, row_kind string, id int, name string"
CHANGELOG_SCHEMA = "_seq bigint, _op string, id int, name string, score int"
TABLE_SCHEMA = "id int, name string, score int"


@pytest.fixture
def raw(spark):
    row_kinds = ["INSERT", "UPDATE_BEFORE", "UPDATE_AFTER", "DELETE", "insert"]
    rows = [(seq, kind, 1, "a") for seq, kind in enumerate(row_kinds)]
    return make_df(spark, RAW_SCHEMA, [*rows, (9, "INSERT", None, "b")])


def test_normalize_drops_before_images_unknown_kinds_and_null_keys(raw):
    changes_df = changelog.normalize_changelog(raw, ["id"])
    assert_rows_equal(
        changes_df.select("_seq", "_op"), [(0, UPSERT), (2, UPSERT), (3, DELETE)]
    )


def test_retract_mode_maps_non_upsert_kinds_to_delete(raw):
    changes_df = changelog.normalize_changelog(raw, ["id"], retract=True)
    assert_rows_equal(
        changes_df.where(changelog.is_delete()).select("_seq"), [(1,), (3,), (4,)]
    )


def test_null_keys_can_be_quarantined(raw):
    changes_df = changelog.normalize_changelog(raw, ["id"], keep_null_keys=True)
    valid_df, rejected_df = changelog.split_null_keys(changes_df, ["id"])
    assert valid_df.count() == 3
    assert_rows_equal(rejected_df, [(9, UPSERT, None, "b", "null_key")])


def test_updates_and_deletes_require_key(spark, raw):
    assert (
        changelog.normalize_changelog(raw.where("row_kind = 'INSERT'"), []).count() == 2
    )
    with pytest.raises(SparkRuntimeException, match="need a key"):
        changelog.normalize_changelog(raw, []).count()
    target_df = make_df(spark, TABLE_SCHEMA, [])
    deletes_df = make_df(spark, CHANGELOG_SCHEMA, [(1, DELETE, 1, None, None)])
    with pytest.raises(SparkRuntimeException, match="need a key"):
        apply.apply_changelog(target_df, deletes_df, []).count()
    with pytest.raises(ValueError, match="without a key"):
        apply.delete_by_key(target_df, deletes_df, [])
    with pytest.raises(ValueError, match="unknown key column: code"):
        changelog.normalize_changelog(raw, ["code"])


def test_keeps_latest_record_per_key(spark):
    upserts = [
        (3, UPSERT, 1, "Tom", 89),
        (1, UPSERT, 1, "Tom", 99),
        (2, UPSERT, 2, "Jerry", 88),
    ]
    state_df = apply.apply_changelog(
        make_df(spark, TABLE_SCHEMA, []),
        make_df(spark, CHANGELOG_SCHEMA, upserts),
        ["id"],
    )
    assert_rows_equal(state_df, [(1, "Tom", 89), (2, "Jerry", 88)])


def test_keyless_table_keeps_duplicate_rows(spark):
    target_df = make_df(spark, TABLE_SCHEMA, [(1, "a", 1)])
    inserts_df = make_df(
        spark, CHANGELOG_SCHEMA, [(1, UPSERT, 1, "a", 1), (2, UPSERT, 1, "a", 1)]
    )
    assert_rows_equal(
        apply.apply_changelog(target_df, inserts_df, []), [(1, "a", 1)] * 3
    )
    assert_rows_equal(apply.append_rows(target_df, inserts_df), [(1, "a", 1)] * 3)


def test_retraction_sorts_before_after_image_with_same_seq(spark):
    changes_df = make_df(
        spark, CHANGELOG_SCHEMA, [(5, UPSERT, 1, "new", 2), (5, DELETE, 1, "old", 1)]
    )
    assert_rows_equal(apply.get_live_rows(changes_df, ["id"]), [(5, 1, "new", 2)])


def test_supports_binary_keys_struct_seq_and_special_characters_in_column_names(spark):
    schema = "_seq struct<file: string, pos: int>, _op string, `a.key` binary, `b ``c` map<int,int>"
    rows = [
        (("log.2", 1), UPSERT, b"\x00", {1: 2}),
        (("log.1", 9), UPSERT, b"\x00", {1: 1}),
        (("log.1", 5), UPSERT, b"", None),
    ]
    changes_df = make_df(spark, schema, rows)
    state_df = apply.apply_changelog(
        changes_df.drop("_seq", "_op").limit(0), changes_df, ["a.key"]
    )
    assert {row[0]: row[1] for row in state_df.collect()} == {
        b"\x00": {1: 2},
        b"": None,
    }


def test_projection_uses_target_column_order_types_and_defaults(spark):
    target_schema = StructType(
        [
            StructField("score", DecimalType(20, 10)),
            StructField("id", LongType()),
            StructField("tier", StringType(), metadata={"default": "basic"}),
        ]
    )
    projected_df = changelog.project_to_target(
        make_df(spark, CHANGELOG_SCHEMA, [(1, UPSERT, 7, "x", 3)]), target_schema
    )
    assert projected_df.columns == ["_seq", "_op", "score", "id", "tier"]
    assert_rows_equal(projected_df, [(1, UPSERT, Decimal(3), 7, "basic")])


def test_upsert_of_column_subset_writes_nulls_and_preserves_other_columns(spark):
    target_df = make_df(spark, TABLE_SCHEMA, [(1, "a", 5), (2, None, 6)])
    rows = [(1, UPSERT, 1, "x", None), (2, UPSERT, 3, "x", 7)]
    changes_df = make_df(spark, CHANGELOG_SCHEMA, rows).drop("name")
    state_df = apply.upsert(target_df, changes_df, ["id"], defaults={"name": "unnamed"})
    assert_rows_equal(state_df, [(1, "a", None), (2, None, 6), (3, "unnamed", 7)])


def test_rows_with_null_computed_key_are_not_compacted(spark):
    rows = [
        (1, UPSERT, 1, "a", 0),
        (2, DELETE, 2, "A", 0),
        *[(3, UPSERT, 3, None, 0)] * 2,
    ]
    changes_df = make_df(spark, CHANGELOG_SCHEMA, [*rows, (4, UPSERT, 3, None, 0)])
    compacted_df = changelog.compact_by_computed_keys(
        changes_df, {"code": F.upper("name")}
    )
    assert_rows_equal(
        compacted_df.select("_seq", "code"), [(2, "A"), (3, None), (4, None)]
    )


def test_write_expressions_do_not_modify_delete_keys(spark):
    changes_df = make_df(
        spark, CHANGELOG_SCHEMA, [(1, UPSERT, 1, "a", 0), (2, DELETE, 1, "a", 0)]
    )
    transformed_df = changelog.with_write_expressions(
        changes_df, {"name": F.upper("name")}
    )
    assert_rows_equal(
        apply.get_live_rows(transformed_df, ["name"]).select("name"), [("A",)]
    )


def test_to_changelog_skips_null_ops_and_raises_on_unknown_ops(spark):
    df = make_df(
        spark, "_seq int, wanted string", [(1, UPSERT), (2, None), (3, "MERGE")]
    )

    def mapper(events_df):
        return events_df.withColumnRenamed("wanted", "_op")

    assert_rows_equal(
        changelog.to_changelog(df.where("_seq < 3"), mapper), [(1, UPSERT)]
    )
    with pytest.raises(SparkRuntimeException, match="must be UPSERT"):
        changelog.to_changelog(df, mapper).collect()


@pytest.mark.parametrize("sparse", [False, True])
def test_batched_apply_matches_row_by_row_replay(spark, sparse):
    rng = random.Random(7)
    ops = [UPSERT] * 3 + [DELETE]
    names = [None, "", "x"]
    log = [
        (n, rng.choice(ops), rng.randrange(20), rng.choice(names), n)
        for n in range(-30, 60)
    ]
    expected = {key: (key, "stored", 0) for key in range(10, 25)}
    state_df = make_df(spark, TABLE_SCHEMA, list(expected.values()))
    for _, op, key, name, score in log:
        old_row = expected.pop(key, (key, None, None))
        if op == UPSERT:
            expected[key] = (
                key,
                old_row[1] if sparse and name is None else name,
                score,
            )
    apply_batch = apply.partial_update if sparse else apply.apply_changelog
    for batch in (log[:40], log[:40], log[40:]):
        shuffled_rows = rng.sample(batch * 2, 2 * len(batch))
        state_df = apply_batch(
            state_df, make_df(spark, CHANGELOG_SCHEMA, shuffled_rows), ["id"]
        )
    assert_rows_equal(state_df, expected.values())
