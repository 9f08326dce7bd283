"""Tests for whole-table conversions, covering edge cases of each data type."""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime

import pytest
from changeloom.operators.encode import to_image_json
from tests.models.conversions import to_json
from tests.support import assert_rows_equal, make_df

# This local time does not exist in the test session's time zone (DST gap).
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 500)


@pytest.fixture
def temporals(spark):
    row = (
        date(1582, 10, 10),
        43200010,
        DST_GAP_TIMESTAMP,
        DST_GAP_TIMESTAMP.replace(tzinfo=UTC),
    )
    return make_df(
        spark, "day date, time int, local timestamp_ntz, instant timestamp", [row]
    )


def test_nested_maps_with_non_string_keys_serialize_as_pairs(spark):
    nested_type = "struct<slots: map<int, struct<at: timestamp_ntz>>>"
    schema = f"outer {nested_type}, nothing {nested_type}"
    df = make_df(spark, schema, [(([(2, (DST_GAP_TIMESTAMP,)), (1, None)],), None)])
    pairs_json = '[[2,{"at":"2025-03-09 02:30:00.000500"}],[1,null]]'
    expected = '{"outer":{"slots":' + pairs_json + '},"nothing":null}'
    assert_rows_equal(df.select(to_image_json(df, df.columns)), [(expected,)])
