"""Serialize and deserialize typed values using the byte encodings of wide-column clients.

==========================  ==============================================================
string, binary              UTF-8; raw bytes
boolean                     ``FF`` or ``00``
tinyint to bigint           1, 2, 4 or 8 bytes of big-endian two's complement
float, double               big-endian IEEE-754
decimal                     the scale as an int, then the minimal-length unscaled value
date                        epoch days as an int
timestamp, timestamp_ntz    epoch milliseconds, rounded down, as a bigint
intervals                   months as an int; milliseconds as a bigint
==========================  ==============================================================

Floats are decomposed using exact power-of-two arithmetic, which avoids the need for a
Python UDF.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
    YearMonthIntervalType,
)

from changeloom.functions import temporal
from changeloom.functions.columns import quoted_col


class _FloatFormat(NamedTuple):
    width: int
    fraction_bits: int
    bias: int


_INTEGER_WIDTHS = {ByteType(): 1, ShortType(): 2, IntegerType(): 4, LongType(): 8}
_FLOAT_FORMATS = {
    FloatType(): _FloatFormat(width=4, fraction_bits=23, bias=127),
    DoubleType(): _FloatFormat(width=8, fraction_bits=52, bias=1023),
}
_LONG_DIGITS = 18
_TWO_TO_64 = f"{2**64}BD"
_MILLISECOND = "INTERVAL '0.001' SECOND"
_MONTH = "INTERVAL '1' MONTH"


def to_bytes(value: Column, data_type: DataType) -> Column:
    """Encode ``value`` as cell bytes, preserving nulls. Nested types raise ``TypeError``."""
    if data_type in _INTEGER_WIDTHS:
        return _integer_to_bytes(value, _INTEGER_WIDTHS[data_type])
    if data_type in _FLOAT_FORMATS:
        layout = _FLOAT_FORMATS[data_type]
        return _integer_to_bytes(
            _float_to_bits(value.cast("double"), layout), layout.width
        )
    match data_type:
        case StringType() | BinaryType():
            return value.cast("binary")
        case BooleanType():
            return F.when(value, F.lit(b"\xff")).when(~value, F.lit(b"\x00"))
        case DecimalType():
            return _decimal_to_bytes(value, data_type)
        case DateType():
            return _integer_to_bytes(F.unix_date(value), 4)
        case TimestampType() | TimestampNTZType():
            return _integer_to_bytes(temporal.epoch_millis(value, data_type), 8)
        case YearMonthIntervalType():
            return _integer_to_bytes(F.call_function("div", value, F.expr(_MONTH)), 4)
        case DayTimeIntervalType():
            return _integer_to_bytes(interval_to_millis(value), 8)
    raise TypeError(f"a cell cannot hold {data_type.simpleString()}")


def from_bytes(data: Column, data_type: DataType) -> Column:
    """Decode ``data`` as ``data_type``, returning null if the encoding is invalid."""
    if data_type in _INTEGER_WIDTHS:
        return _bytes_to_integer(data, _INTEGER_WIDTHS[data_type]).cast(data_type)
    if data_type in _FLOAT_FORMATS:
        layout = _FLOAT_FORMATS[data_type]
        return _bits_to_float(_bytes_to_integer(data, layout.width), layout).cast(
            data_type
        )
    match data_type:
        case BinaryType():
            return data
        case StringType():
            return F.try_validate_utf8(data.cast("string"))
        case BooleanType():
            return F.when(F.length(data) == 1, data != F.lit(b"\x00"))
        case DecimalType():
            return _bytes_to_decimal(data, data_type)
        case DateType():
            return temporal.days_to_date(_bytes_to_integer(data, 4))
        case TimestampNTZType():
            return temporal.millis_to_local(_bytes_to_integer(data, 8))
        case TimestampType():
            return temporal.millis_to_instant(_bytes_to_integer(data, 8))
        case YearMonthIntervalType():
            return F.try_multiply(F.expr(_MONTH), _bytes_to_integer(data, 4)).cast(
                data_type
            )
        case DayTimeIntervalType():
            return F.try_multiply(
                F.expr(_MILLISECOND), _bytes_to_integer(data, 8)
            ).cast(data_type)
    raise TypeError(f"a cell cannot hold {data_type.simpleString()}")


def interval_to_millis(interval: Column) -> Column:
    return F.call_function("div", interval, F.expr(_MILLISECOND))


def row_key(fields: Sequence[StructField], delimiter: str = ":") -> Column:
    """Build a row key by encoding the key fields and joining them with ``delimiter``.

    A null field is omitted along with its trailing delimiter. Delimiters are not escaped, so
    distinct keys can collide, and a row key must never be split to recover its fields.
    """
    parts = [to_bytes(quoted_col(field.name), field.dataType) for field in fields]
    delimited = [
        F.concat(part, F.lit(delimiter.encode())) for part in parts[:-1]
    ] + parts[-1:]
    return F.concat(*[F.coalesce(part, F.lit(b"")) for part in delimited])


def _long_to_hex(number: Column) -> Column:
    return F.lpad(F.hex(number.cast("long")), 16, "0")


def _integer_to_bytes(number: Column, width: int) -> Column:
    return F.substring(F.unhex(_long_to_hex(number)), -width, width)


def _bytes_to_integer(data: Column, width: int) -> Column:
    """Decode a big-endian integer, sign-extending it to a bigint with a left and right shift."""
    padding_bits = 64 - 8 * width
    bits = F.conv(F.hex(F.when(F.length(data) == width, data)), 16, -10).cast("long")
    return F.shiftright(F.shiftleft(bits, padding_bits), padding_bits)


def _float_to_bits(number: Column, layout: _FloatFormat) -> Column:
    """Return the IEEE-754 bit pattern of ``number`` as a signed integer."""
    infinity_bits = (2 * layout.bias + 1) << layout.fraction_bits
    quiet_nan_bits = infinity_bits | 1 << (layout.fraction_bits - 1)
    magnitude = F.abs(number)
    # log2 is inexact near a power of two, so round it and compare to get the exact floor.
    rounded_log2 = F.rint(F.log2(magnitude))
    floor_log2 = rounded_log2 - (F.pow(2.0, rounded_log2) > magnitude).cast("int")
    exponent = F.greatest(floor_log2, F.lit(1 - layout.bias))
    significand = magnitude / F.pow(2.0, exponent) * float(1 << layout.fraction_bits)
    # A normal number's implicit leading bit carries into the exponent field; a subnormal has none.
    exponent_field = (exponent + (layout.bias - 1)).try_cast("long")
    finite_bits = F.shiftleft(
        exponent_field, layout.fraction_bits
    ) + significand.try_cast("long")
    magnitude_bits = F.when(magnitude == math.inf, infinity_bits).otherwise(finite_bits)
    is_negative = (number < 0) | ((number == 0) & (F.pow(number, -1.0) < 0))
    sign_bit = F.when(is_negative, -(1 << (8 * layout.width - 1))).otherwise(0)
    return F.when(F.isnan(number), quiet_nan_bits).otherwise(magnitude_bits + sign_bit)


def _bits_to_float(bits: Column, layout: _FloatFormat) -> Column:
    implicit_bit = 1 << layout.fraction_bits
    exponent_mask = 2 * layout.bias + 1
    fraction = bits.bitwiseAND(implicit_bit - 1)
    exponent_field = F.shiftright(bits, layout.fraction_bits).bitwiseAND(exponent_mask)
    significand = fraction / float(implicit_bit) + (exponent_field > 0).cast("int")
    finite_value = significand * F.pow(
        2.0, F.greatest(exponent_field, F.lit(1)) - layout.bias
    )
    magnitude = (
        F.when(exponent_field < exponent_mask, finite_value)
        .when(fraction == 0, math.inf)
        .otherwise(math.nan)
    )
    return magnitude * F.when(bits < 0, -1.0).when(bits >= 0, 1.0)


def _strip_sign_extension(hex_digits: Column) -> Column:
    """Strip redundant leading sign bytes from a two's complement hex string."""
    return F.regexp_replace(
        hex_digits, r"\A(?:(?:00)+(?=[0-7])|(?:FF)+(?=[89A-F]))", ""
    )


def _decimal_to_bytes(value: Column, data_type: DecimalType) -> Column:
    digits = F.replace(value.try_cast("string"), F.lit("."))
    if data_type.precision <= _LONG_DIGITS:
        padded = _long_to_hex(digits)
    else:
        unscaled = digits.cast("decimal(38,0)")
        base = F.expr(_TWO_TO_64)
        high = F.call_function("div", unscaled, base) - (unscaled % base < 0).cast(
            "long"
        )
        low = F.conv(F.pmod(unscaled, base).cast("string"), 10, 16)
        padded = F.concat(_long_to_hex(high), F.lpad(low, 16, "0"))
    return F.unhex(
        F.concat(F.lit(f"{data_type.scale:08X}"), _strip_sign_extension(padded))
    )


def _bytes_to_decimal(data: Column, data_type: DecimalType) -> Column:
    payload = F.unhex(
        _strip_sign_extension(F.hex(F.substring(data, 5, F.length(data))))
    )
    width = 8 if data_type.precision <= _LONG_DIGITS else 16
    sign_byte = F.when(F.substring(data, 5, 1) >= F.lit(b"\x80"), b"\xff").otherwise(
        b"\x00"
    )
    padded = F.lpad(payload, width, sign_byte)
    unscaled = _bytes_to_integer(F.substring(padded, 1, 8), 8)
    if width == 16:
        low = F.conv(F.hex(F.substring(padded, 9, 8)), 16, 10).cast("decimal(20,0)")
        # Borrow one so the product does not overflow 38 digits for the most negative values.
        borrow = (unscaled < 0).cast("int")
        base = F.expr(_TWO_TO_64)
        unscaled = F.try_add(
            F.try_multiply(unscaled + borrow, base), low - borrow * base
        )
    scale_matches = F.substring(data, 1, 4) == F.lit(data_type.scale.to_bytes(4, "big"))
    text = F.concat(unscaled.cast("string"), F.lit(f"E-{data_type.scale}"))
    return F.when(
        scale_matches & F.length(payload).between(1, width), text.try_cast(data_type)
    )
