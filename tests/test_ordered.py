"""Tests for running aggregates over skewed keys that are too large for a single task."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from changeloom.operators import ordered
from changeloom.operators.ordered import SLICE, OrderedGroups
from tests.support import assert_rows_equal, make_df

SCHEMA = "key string, position int, value int"

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.fixture(scope="module")
def uneven_rows():
    rng = random.Random(3)
    keys = ["hot"] * 600 + ["warm"] * 150 + [f"cold {i // 3}" for i in range(150)]
    values = [rng.randrange(999) if rng.random() < 0.02 else None for _ in keys]
    rows = zip(keys, range(len(keys)), values, strict=True)
    return [("hot", None, 5), *rows]


def test_running_aggregates_are_exact_across_slices(spark, uneven_rows):
    value = F.col("value")
    df_with_duplicates = make_df(spark, SCHEMA, uneven_rows + uneven_rows[::7])
    groups = OrderedGroups(df_with_duplicates, ["key"], ["position"])
    scanned_df = groups.scan(
        last=ordered.last_before(value),
        highest=ordered.max_before(value),
        filled=ordered.count_before(value.isNotNull()),
        following=ordered.next_value(F.col("position")),
    )
    expected = []
    for _, group in groupby(uneven_rows, key=lambda row: row[0]):
        rows, prior_values = list(group), []
        for row, next_position in zip(
            rows, [*[row[1] for row in rows[1:]], None], strict=True
        ):
            last_value = prior_values[-1] if prior_values else None
            expected.append(
                (
                    *row,
                    last_value,
                    max(prior_values, default=None),
                    len(prior_values),
                    next_position,
                )
            )
            prior_values += [row[2]] * (row[2] is not None)
    assert_rows_equal(scanned_df.drop(SLICE), expected)


def test_hot_key_is_split_across_slices(spark, uneven_rows):
    groups = OrderedGroups(make_df(spark, SCHEMA, uneven_rows), ["key"], ["position"])
    slice_sizes = [
        row["count"] for row in groups.rows.groupBy("key", SLICE).count().collect()
    ]
    assert max(slice_sizes) < len(uneven_rows) / 10


def test_number_rows_deduplicates_heavily_repeated_rows(spark):
    df = make_df(spark, SCHEMA, [("a", 2, 0)] * 300 + [("a", 1, 0), ("a", 3, 0)])
    assert ordered.KeySlicer(df, ["key"], ["position"]).has_hot_copies
    numbered_df = ordered.number_rows(df, ["key"], ["position"], "number")
    assert_rows_equal(
        numbered_df.select("position", "number"), [(1, 1), (2, 2), (3, 3)]
    )


def test_number_rows_handles_empty_input(spark):
    assert_rows_equal(
        ordered.number_rows(make_df(spark, SCHEMA, []), [], ["position"], "number"), []
    )
