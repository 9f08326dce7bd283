"""Short end-to-end scenarios with explicit expected rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeloom.operators import cells
from changeloom.operators.cells import CellOptions
from changeloom.operators.changelog import normalize_changelog
from changeloom.operators.validation import ColumnRule
from changeloom.sinks.bulk import LoadOptions, bulk_load
from changeloom.sinks.cell_table import CellTable
from changeloom.sinks.keyed_table import KeyedTable
from tests.support import assert_rows_equal, make_schema_event_column, make_df, number

NOW_MS = 1_700_000_000_000


def make_insert_changelog(spark, schema: str, rows: list[tuple]):
    insert_rows = [(seq, "INSERT", *row) for seq, row in enumerate(rows)]
    raw_df = make_df(spark, f"seq bigint, row_kind string, {schema}", insert_rows)
    return normalize_changelog(raw_df, raw_df.columns[2:3])


def test_upsert_and_bulk_load_cast_to_target_decimal_scale(spark, tmp_path):
    rows = [
        (101, "scooter", "3.14"),
        (105, "hammer", "0.875"),
        (109, "spare tire", "22.2"),
    ]
    changes_df = make_insert_changelog(
        spark, "id int, name string, weight string", rows
    )
    schema = StructType.fromDDL("id int, name string, weight decimal(20,10)")
    upsert_table, bulk_table = (
        KeyedTable(spark, f"{tmp_path}/{name}").create(schema, ["id"]) for name in "ab"
    )
    upsert_table.merge(changes_df)
    rules = [ColumnRule(field.name, field.dataType) for field in schema]
    bulk_load(bulk_table, changes_df, rules, "_seq", LoadOptions(parallelism=4))
    for table in (upsert_table, bulk_table):
        weights_df = table.read().select("id", F.col("weight").cast("string"))
        assert_rows_equal(
            weights_df,
            [(101, "3.1400000000"), (105, "0.8750000000"), (109, "22.2000000000")],
        )


def test_column_families_store_only_non_null_fields(spark, tmp_path):
    rows = [
        ("1", (1,), ("1", 1)),
        ("2", (None,), ("2", None)),
        ("3", (3,), (None, None)),
    ]
    changes_df = make_insert_changelog(
        spark, "k string, one struct<q1: int>, two struct<q2: string, q3: int>", rows
    )
    table = CellTable(spark, f"{tmp_path}/cells")
    table.merge(cells.families_to_cells(changes_df))
    columns = ["row_key", "qualifier", "cell_value"]
    family_one_df, family_two_df = (
        table.read([family]).select(*columns) for family in ("one", "two")
    )
    assert_rows_equal(family_one_df, [(b"1", "q1", number(1)), (b"3", "q1", number(3))])
    assert_rows_equal(
        family_two_df, [(b"1", "q2", b"1"), (b"1", "q3", number(1)), (b"2", "q2", b"2")]
    )


@pytest.mark.parametrize(
    ("options", "versions"),
    [
        (CellOptions(exclude=["t1", "t2"]), (0, 0)),
        (CellOptions(version_column="t1", exclude=["t2"]), (NOW_MS, NOW_MS)),
        (CellOptions(version_map={"a": "t1", "b": "t2"}), (NOW_MS, NOW_MS + 1000)),
    ],
)
def test_flat_rows_are_stored_with_configured_cell_versions(
    spark, tmp_path, options, versions
):
    schema = "k string, t1 bigint, t2 bigint, a int, b string, c int"
    changes_df = make_insert_changelog(
        spark, schema, [("row1", NOW_MS, NOW_MS + 1000, 100, "value1", None)]
    )
    table = CellTable(spark, f"{tmp_path}/cells")
    table.merge(cells.rows_to_cells(changes_df, ["k"], options, F.lit(0)))
    expected = zip("ab", versions, [number(100), b"value1"], strict=True)
    assert_rows_equal(
        table.read().drop("_seq"), [(b"row1", "f", *cell) for cell in expected]
    )
