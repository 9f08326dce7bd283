"""Tests for cell byte encodings, checked against Python's ``struct`` and by exact round trips."""

from __future__ import annotations

import math
import struct
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from changeloom.functions.cell_bytes import from_bytes, row_key, to_bytes
from tests.models.cells import cell_bytes
from tests.models.messages import EXACT_DECIMAL_CONTEXT
from tests.support import generate_floats, assert_rows_equal, make_df, settings


def generate_decimals(precision: int, scale: int) -> list[Decimal]:
    boundaries = [
        2**bits + offset for bits in range(127) for offset in (-1, 0, 1)
    ] + [10**precision - 1]
    unscaled_values = [
        value * sign
        for value in boundaries
        for sign in (1, -1)
        if value < 10**precision
    ]
    return [
        EXACT_DECIMAL_CONTEXT.scaleb(Decimal(unscaled), -scale)
        for unscaled in unscaled_values
    ]


ENCODING_CASES = {
    "boolean": (None, [True, False]),
    "tinyint": ("b", [-128, -1, 0, 127]),
    "smallint": ("h", [-(2**15), -1, 255, 2**15 - 1]),
    "int": ("i", [-(2**31), -1, 58, 2**31 - 1]),
    "bigint": ("q", [-(2**63), -1, 0, 2**63 - 1]),
    "float": ("f", generate_floats("f")),
    "double": ("d", [*generate_floats("d"), math.nan]),
    "decimal(12,2)": (None, generate_decimals(12, 2)),
    "decimal(18,18)": (None, generate_decimals(18, 18)),
    "decimal(20,10)": (None, generate_decimals(20, 10)),
    "decimal(38,0)": (None, generate_decimals(38, 0)),
    "decimal(38,37)": (None, generate_decimals(38, 37)),
    "string": (None, ["", " a:b ", "生态", "\x00😀"]),
    "binary": (None, [b"", b"\xff\x00"]),
    "timestamp_ntz": (
        None,
        [datetime.min, datetime(1969, 12, 31, 1), datetime(2025, 3, 9, 2, 30)],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("type_name", ENCODING_CASES)
def test_values_match_reference_encoding_and_round_trip(spark, type_name, ansi):
    format_char, values = ENCODING_CASES[type_name]
    data_type, values = DataType.fromDDL(type_name), [*values, None]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        expected = [(value, cell_bytes(value, format_char)) for value in values]
        df = make_df(spark, f"value {type_name}, data binary", expected).repartition(2)
        codec_exprs = [
            from_bytes(F.col("data"), data_type),
            to_bytes(F.col("value"), data_type),
        ]
        assert_rows_equal(df.select(*codec_exprs), expected)


def test_dates_and_intervals_round_trip(spark):
    df = spark.sql(
        "SELECT DATE '1969-12-31' d, INTERVAL '-1.5' SECOND t, INTERVAL '14' MONTH m"
    )
    encoded = {
        field: to_bytes(F.col(field.name), field.dataType) for field in df.schema
    }
    expected = (struct.pack(">i", -1), struct.pack(">q", -1500), struct.pack(">i", 14))
    assert_rows_equal(df.select(*encoded.values()), [expected])
    day, time, months = (
        from_bytes(data, field.dataType) for field, data in encoded.items()
    )
    decoded_df = df.select(day, time, months.cast("int"))
    assert_rows_equal(decoded_df, [(date(1969, 12, 31), timedelta(seconds=-1.5), 14)])


# Synthetic truncated and invalid byte sequences.
@pytest.mark.parametrize(
    ("type_name", "broken"),
    [
        ("string", [b"\xe7\x94", b"\xff", b"\xed\xa0\x80"]),
        ("boolean", [b"", b"\x00\x01"]),
        ("int", [b"", b"\x01\x02\x03", b"\xff" * 9]),
        ("double", [b"", b"\x01" * 4]),
        ("timestamp_ntz", [b"\x7f" * 8, b"\x80" * 8]),
        ("decimal(12,2)", [b"", b"\0\0\0\2", b"\0\0\0\3\1", b"\0\0\0\2" + b"\x7f" * 6]),
        (
            "decimal(38,0)",
            [bytes(4) + body for body in (b"\x7f" * 16, b"\x80" * 16, b"\1" * 40)],
        ),
    ],
)
def test_invalid_bytes_decode_to_null(spark, type_name, broken):
    df = make_df(spark, "data binary", [(data,) for data in broken]).repartition(2)
    decoded_df = df.select(from_bytes(F.col("data"), DataType.fromDDL(type_name)))
    assert_rows_equal(decoded_df, [(None,)] * len(broken))


def test_decodes_decimal_with_redundant_sign_bytes(spark):
    df = make_df(spark, "data binary", [(b"\0\0\0\2" + b"\xff" * 30,)])
    decoded_df = df.select(from_bytes(F.col("data"), DataType.fromDDL("decimal(12,2)")))
    assert_rows_equal(decoded_df, [(Decimal("-0.01"),)])


@pytest.mark.parametrize("type_name", ["array<int>", "map<int,int>", "struct<a: int>"])
def test_rejects_nested_types(spark, type_name):
    with pytest.raises(TypeError, match="cannot hold"):
        to_bytes(F.col("value"), DataType.fromDDL(type_name))


def test_row_key_omits_null_field_and_its_delimiter(spark):
    df = make_df(
        spark, "a string, b tinyint", [("x", 1), (None, 1), ("x", None), (None, None)]
    )
    keys_df = df.select(row_key(df.schema.fields, "::"))
    assert_rows_equal(keys_df, [(b"x::\x01",), (b"\x01",), (b"x::",), (b"",)])
