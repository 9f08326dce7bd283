"""Tests for converting rows to cell mutations and resolving the resulting cell state."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeloom.operators import cell_state, cells
from changeloom.operators.cell_state import ALL_VERSIONS, NEWEST_VERSION
from changeloom.operators.cells import CellOptions
from changeloom.operators.changelog import DELETE, UPSERT
from changeloom.sinks.cell_table import CellTable
from changeloom.streaming.runner import StreamOptions
from changeloom.streaming.tables import stream_cells
from changeloom.workspace import IterationCheckpointer
from tests.support import FileStreamSource, assert_rows_equal, make_df, number

CELL_SCHEMA = "row_key binary, col_family string, qualifier string, version_ms bigint, cell_value binary"
MUTATION_SCHEMA = f"_seq bigint, _op string, {CELL_SCHEMA}"
NESTED_SCHEMA = "_seq int, _op string, key string, one struct<a: int>, two struct<b: string, c: int>"


def make_flat_cells(
    spark, schema, row, op=UPSERT, convert=cells.rows_to_cells, **options
):
    changes_df = make_df(
        spark, f"_seq int, _op string, key string, {schema}", [(1, op, "k", *row)]
    )
    mutations_df = convert(changes_df, ["key"], CellOptions(**options), F.lit(7))
    return mutations_df.select("qualifier", "version_ms", "cell_value")


def test_family_upsert_writes_only_non_null_fields(spark):
    rows = [(1, UPSERT, "1", (1,), ("x", None)), (2, UPSERT, "2", None, (None, None))]
    puts_df = cells.families_to_cells(make_df(spark, NESTED_SCHEMA, rows), F.lit(7))
    expected = [(b"1", "one", "a", 7, number(1)), (b"1", "two", "b", 7, b"x")]
    assert_rows_equal(puts_df.select(*cells.CELL_COLUMNS), expected)


def test_family_delete_emits_tombstones_for_non_null_families(spark):
    rows = [(1, DELETE, "1", None, ("", None)), (2, DELETE, "2", None, None)]
    deletes_df = make_df(spark, NESTED_SCHEMA, rows)
    columns = ["_seq", "qualifier", "version_ms", "cell_value"]
    tombstones_df = cells.families_to_cells(deletes_df).select(*columns)
    assert_rows_equal(tombstones_df, [(1, "b", None, None), (1, "c", None, None)])
    assert cells.families_to_cells(deletes_df, delete_whole_row=True).count() == 6


def test_ignore_nulls_controls_whether_nulls_are_written(spark):
    assert_rows_equal(
        make_flat_cells(spark, "a int, b string", (None, "")), [("b", 7, b"")]
    )
    puts_df = make_flat_cells(
        spark, "a int", (None,), ignore_nulls=False, write_keys=True
    )
    assert_rows_equal(puts_df, [("key", 7, b"k"), ("a", 7, None)])


def test_excluded_column_is_skipped_by_puts_but_not_deletes(spark):
    assert_rows_equal(
        make_flat_cells(spark, "a int, b int", (1, 2), exclude=["b"]),
        [("a", 7, number(1))],
    )
    tombstones_df = make_flat_cells(
        spark, "a int, b int", (1, 2), DELETE, exclude=["b"]
    )
    assert_rows_equal(tombstones_df, [("a", None, None), ("b", None, None)])
    assert_rows_equal(
        make_flat_cells(spark, "a int", (1,), DELETE, ignore_deletes=True), []
    )


@pytest.mark.parametrize(
    ("times", "versions"),
    [
        ((5, 6), (5000, 5000)),
        ((None, 6), (6000, 7)),
        ((2**62, 6), (6000, 7)),
        ((None, None), (7, 7)),
    ],
)
def test_version_falls_back_from_row_to_column_to_write_time(spark, times, versions):
    options = {
        "version_column": "t",
        "version_map": {"a": "u"},
        "versions_in_millis": False,
    }
    puts_df = make_flat_cells(
        spark, "t bigint, u bigint, a int, b int", (*times, 1, 2), **options
    )
    assert_rows_equal(puts_df.drop("cell_value"), zip("ab", versions, strict=True))


def test_timestamp_version_is_not_rescaled(spark):
    row = (datetime(1970, 1, 1, 0, 0, 2), 1)
    options = {"version_column": "t", "versions_in_millis": False}
    puts_df = make_flat_cells(spark, "t timestamp_ntz, a int", row, **options)
    assert_rows_equal(puts_df, [("a", 2000, number(1))])


def test_dynamic_columns_take_qualifier_from_row(spark):
    schema = "name string, value string, t bigint"
    options = {"version_column": "t"}
    for op, row, expected in [
        (UPSERT, ("", "v", 3), [("", 3, b"v")]),
        (UPSERT, (None, "v", 3), []),
        (DELETE, ("q", None, None), [("q", None, None)]),
    ]:
        assert_rows_equal(
            make_flat_cells(spark, schema, row, op, cells.dynamic_to_cells, **options),
            expected,
        )


def test_invalid_schemas_raise_before_reading_rows(spark):
    with pytest.raises(ValueError, match="exactly one other column"):
        cells.families_to_cells(make_df(spark, f"{NESTED_SCHEMA}, second string", []))
    with pytest.raises(ValueError, match="needs a key"):
        cells.rows_to_cells(make_df(spark, NESTED_SCHEMA, []), [])
    with pytest.raises(TypeError, match="cannot hold struct"):
        cells.rows_to_cells(make_df(spark, NESTED_SCHEMA, []), ["key"])
    with pytest.raises(ValueError, match="both strings"):
        make_flat_cells(
            spark, "name string, value int", ("a", 1), convert=cells.dynamic_to_cells
        )
    with pytest.raises(ValueError, match="unknown column: b, t"):
        make_flat_cells(spark, "a int", (1,), version_map={"b": "t"})
    with pytest.raises(TypeError, match="version column t"):
        make_flat_cells(spark, "t string, a int", ("1", 1), version_column="t")


def generate_mutations(seed: int, count: int, delete_ratio: float) -> list[tuple]:
    """Generate mutations skewed to one hot cell.

    Versions generally increase, but include duplicates and out-of-order values.
    """
    rng, log = random.Random(seed), []
    for seq in range(count):
        version = rng.choice([seq // 2, seq // 2, rng.randrange(count)])
        cell = (b"k", "f", rng.choice(["hot"] * 9 + [f"q{rng.randrange(9)}"]))
        if rng.random() < delete_ratio:
            log.append(
                (seq, DELETE, *cell, version if rng.random() < 0.2 else None, None)
            )
        else:
            log.append((seq, UPSERT, *cell, version, number(seq)))
    return log


def replay_mutations(
    existing_cells: list[tuple], log: list[tuple], delete_scope: str
) -> list[tuple]:
    table = defaultdict(dict)
    for _, op, *cell, version, value in [
        (None, UPSERT, *cell) for cell in existing_cells
    ] + log:
        versions = table[tuple(cell)]
        if op == UPSERT:
            versions[version] = value
        elif version is None and delete_scope == ALL_VERSIONS:
            versions.clear()
        else:
            versions.pop(
                max(versions, default=None) if version is None else version, None
            )
    return [
        (*cell, *item) for cell, versions in table.items() for item in versions.items()
    ]


EXISTING_CELLS = [
    (b"k", "f", "hot", 10**9, None),
    (b"k", "f", "hot", -1, b""),
    (b"k", "g", "hot", 1, b""),
]


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("delete_share", [0.1, 0.5])
def test_newest_version_deletes_match_replay_when_cell_is_split_into_blocks(
    spark, delete_share
):
    log = generate_mutations(5, 160, delete_share)
    mutations_df = make_df(spark, MUTATION_SCHEMA, log + log[::5])
    state_df = cell_state.apply_cell_mutations(
        make_df(spark, CELL_SCHEMA, EXISTING_CELLS), mutations_df, NEWEST_VERSION
    )
    assert_rows_equal(
        state_df.select(*cells.CELL_COLUMNS),
        replay_mutations(EXISTING_CELLS, log, NEWEST_VERSION),
    )


@pytest.mark.parametrize("puts", [100_000, 400_000])
def test_consecutive_deletes_on_hot_cell_resolve_in_one_pass_without_skew(
    spark, monkeypatch, puts
):
    original_store = IterationCheckpointer.store
    checkpoints = []
    monkeypatch.setattr(
        IterationCheckpointer,
        "store",
        lambda *args: checkpoints.append(original_store(*args)) or checkpoints[-1],
    )
    mutations_df = spark.range(2 * puts - 3).selectExpr(
        "id AS _seq",
        f"if(id < {puts}, 'UPSERT', 'DELETE') AS _op",
        *["X'6B' AS row_key", "'f' AS col_family", "'hot' AS qualifier"],
        f"if(id < {puts}, id * 7 % {puts}, NULL) AS version_ms",
        "X'' AS cell_value",
    )
    live_df = cell_state.resolve_live_cells(mutations_df, NEWEST_VERSION)
    assert_rows_equal(live_df.select("version_ms"), [(0,), (1,), (2,)])
    [checkpoint_df] = checkpoints
    assert (
        checkpoint_df.groupBy("_slice").count().agg(F.max("count")).first()[0] < 40_000
    )


def test_compaction_drops_deleted_puts_and_still_masks_late_puts(spark, tmp_path):
    def make_mutation(seq, op, version):
        return seq, op, b"k", "f", "hot", version, None

    table = CellTable(spark, f"{tmp_path}/cells").seed(
        make_df(spark, CELL_SCHEMA, EXISTING_CELLS)
    )
    table.merge(
        make_df(
            spark,
            MUTATION_SCHEMA,
            [make_mutation(5, DELETE, None), make_mutation(6, UPSERT, 6)],
        )
    )
    table.compact()
    compacted_df = table.mutations.scan(partitions=["f"]).select("_op", "version_ms")
    assert_rows_equal(compacted_df, [(DELETE, None), (UPSERT, 6)])
    table.merge(make_df(spark, MUTATION_SCHEMA, [make_mutation(4, UPSERT, 4)]))
    assert_rows_equal(table.read(["f"]).select("version_ms"), [(6,)])


@pytest.mark.parametrize("scope", [ALL_VERSIONS, NEWEST_VERSION])
def test_streaming_handles_out_of_order_mutations_and_restarts(spark, tmp_path, scope):
    log = generate_mutations(8, 200, 0.15)
    shuffled = random.Random(0).sample(log + log[::4], 250)
    file_stream = FileStreamSource(spark, tmp_path / "inbox", MUTATION_SCHEMA)
    for start in (0, 150):
        file_stream.deliver(
            *[
                shuffled[offset : offset + 50]
                for offset in range(start, start + 150, 50)
            ]
        )
        table = CellTable(spark, f"{tmp_path}/cells", scope).seed(
            make_df(spark, CELL_SCHEMA, EXISTING_CELLS)
        )
        stream_cells(
            file_stream.source.stream(), table, StreamOptions(f"{tmp_path}/stream")
        )
    assert_rows_equal(
        table.read().select(*cells.CELL_COLUMNS),
        replay_mutations(EXISTING_CELLS, log, scope),
    )
    assert_rows_equal(table.read(["g"]).select(*cells.CELL_COLUMNS), EXISTING_CELLS[2:])


def test_cells_to_rows_does_not_fall_back_to_older_version(spark):
    versions = [("f", 1, number(5)), ("f", 2, b"\1"), ("g", 1, number(6))]
    cell_rows = [
        (b"k", family, "n", version, value) for family, version, value in versions
    ]
    family_schemas = dict.fromkeys("fg", StructType.fromDDL("n int"))
    result_df = cell_state.cells_to_rows(
        make_df(spark, CELL_SCHEMA, cell_rows), family_schemas
    )
    assert result_df.columns == ["row_key", "f_n", "g_n"]
    assert_rows_equal(result_df, [(b"k", None, 6)])


def test_wide_table_round_trips_through_cells(spark):
    value_exprs = [f"nullif(id + {i}, 20) AS c{i}" for i in range(40)]
    changes_df = spark.range(6).selectExpr(
        "id AS _seq", "'UPSERT' AS _op", "id % 3 AS key", *value_exprs
    )
    puts_df = cells.rows_to_cells(
        changes_df, ["key"], CellOptions(ignore_nulls=False), F.col("_seq")
    )
    latest_df = changes_df.where("_seq >= 3").drop("_seq", "_op", "key")
    assert_rows_equal(
        cell_state.cells_to_rows(puts_df, {"f": latest_df.schema}).drop("row_key"),
        latest_df,
    )


@pytest.mark.usefixtures("tiny_slices")
def test_wide_row_is_paginated_and_reassembled_in_order(spark):
    fields = {name: f"{{{name}}}" for name in sorted(map(str, range(100)))}
    cells_df = make_df(
        spark, CELL_SCHEMA, [(b"k", "f", q, 1, v.encode()) for q, v in fields.items()]
    )
    pages = cell_state.cells_to_documents(cells_df, paged=True).collect()
    page_sizes = [len(json.loads(page.document)) for page in pages]
    assert max(page_sizes) <= 25 and sum(page_sizes) == 100
    expected_json = json.dumps(fields, separators=(",", ":"))
    assert_rows_equal(
        cell_state.cells_to_documents(cells_df), [(b"k", 100, 1, expected_json)]
    )
