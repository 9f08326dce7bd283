"""MySQL column types, with their Spark type mappings and string conversions.

Change messages encode every value as a JSON scalar. Each source type defines which scalar kinds
it accepts, how to ``parse`` their text into a typed column (null if the value is invalid for the
type), and how to ``render`` that column as a canonical string.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from changeloom.functions import json_values, temporal
from changeloom.functions.columns import regexp_full_match
from changeloom.functions.json_text import MESSAGE_ZONE
from changeloom.functions.numbers import format_wide_decimal

MAX_DECIMAL_DIGITS = 38

_NUMERIC_JSON_KINDS = (json_values.INTEGER, json_values.DECIMAL, json_values.DOUBLE)
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"


class SourceType:
    """Base source type. By default, accepts JSON strings and uses casts to parse and render."""

    spark_type: DataType = StringType()
    json_kinds: tuple[str, ...] = (json_values.STRING,)
    needs_every_digit = False

    # True if parsing is lossy (distinct values can collide), so the raw text must also be kept.
    loses_detail = False

    def parse(self, text: Column) -> Column:
        """Parse a scalar's text into a typed value, or null if it is invalid for this type."""
        return text.try_cast(self.spark_type)

    def render(self, value: Column) -> Column:
        """Format a typed value as its canonical string."""
        return value.try_cast("string")

    def from_database(self, value: Column) -> Column:
        """Convert a column from Spark's JDBC reader to this type."""
        return value.cast(self.spark_type)

    def text_from_database(self, value: Column) -> Column:
        return self.render(self.from_database(value))

    def canonical(self, text: Column) -> Column:
        """Normalize text: in a DECIMAL(9,2), both ``1.5`` and ``15e-1`` become ``1.50``."""
        return self.render(self.parse(text))


@dataclass(frozen=True)
class Text(SourceType):
    def parse(self, text: Column) -> Column:
        return text

    def render(self, value: Column) -> Column:
        return value


@dataclass(frozen=True)
class Unsupported(SourceType):
    """A type with no Spark equivalent, such as a spatial type. Only string values are preserved."""

    type_name: str


@dataclass(frozen=True)
class Boolean(SourceType):
    spark_type = BooleanType()
    json_kinds = (json_values.BOOLEAN,)


@dataclass(frozen=True)
class Integer(SourceType):
    """An integer type that accepts whole numbers in any notation: 1200, 1200.0 or 1.2e3.

    ``bounds`` is the source type's range, if it is narrower than the Spark type's.
    """

    spark_type: DataType
    bounds: tuple[int, int] | None = None
    json_kinds = _NUMERIC_JSON_KINDS
    needs_every_digit = True

    def parse(self, text: Column) -> Column:
        value = self._digits(text).try_cast(self.spark_type)
        if isinstance(self.spark_type, IntegralType):
            value = F.coalesce(text.try_cast(self.spark_type), value)
        if self.bounds is None:
            return value
        low, high = (F.expr(str(bound)) for bound in self.bounds)
        return F.when(value.between(low, high), value)

    @staticmethod
    def _digits(text: Column) -> Column:
        """Return a whole number as an integer string; other input gives an empty string or null."""
        decimal_text = text.try_cast("decimal(38,18)").try_cast("string")
        nonzero_integer = F.regexp_extract(decimal_text, r"\A(-?[1-9][0-9]*)\.0+\z", 1)
        return F.when(text.try_cast("double") == 0, "0").otherwise(nonzero_integer)


@dataclass(frozen=True)
class Floating(SourceType):
    spark_type: DataType
    json_kinds = _NUMERIC_JSON_KINDS

    def parse(self, text: Column) -> Column:
        value = text.try_cast(self.spark_type)
        return F.when(F.abs(value) < math.inf, value)


@dataclass(frozen=True)
class Decimal(SourceType):
    precision: int
    scale: int
    json_kinds = _NUMERIC_JSON_KINDS
    needs_every_digit = True

    @property
    def spark_type(self) -> DataType:
        return DecimalType(self.precision, self.scale)


@dataclass(frozen=True)
class WideDecimal(SourceType):
    """A decimal that exceeds Spark's maximum precision, stored losslessly as a string."""

    precision: int
    scale: int
    json_kinds = _NUMERIC_JSON_KINDS
    needs_every_digit = True

    def parse(self, text: Column) -> Column:
        return format_wide_decimal(text, self.precision, self.scale)


@dataclass(frozen=True)
class Binary(SourceType):
    """Binary data, base64-encoded in change messages."""

    spark_type = BinaryType()

    def parse(self, text: Column) -> Column:
        return F.try_to_binary(text, F.lit("base64"))

    def render(self, value: Column) -> Column:
        return F.replace(F.base64(value), F.lit("\r\n"))


@dataclass(frozen=True)
class Date(SourceType):
    spark_type = DateType()

    def parse(self, text: Column) -> Column:
        return F.when(regexp_full_match(text, _DATE_PATTERN), text.try_cast("date"))


@dataclass(frozen=True)
class Time(SourceType):
    """Stored as milliseconds since midnight, because Parquet tables cannot hold Spark's time type."""

    spark_type = IntegerType()
    loses_detail = True

    def parse(self, text: Column) -> Column:
        local_datetime = DateTime().parse(F.concat(F.lit("1970-01-01 "), text))
        return (temporal.local_to_micros(local_datetime) / 1000).cast("int")

    def render(self, value: Column) -> Column:
        return temporal.format_time(value)

    def from_database(self, value: Column) -> Column:
        return self.parse(self.text_from_database(value))

    def text_from_database(self, value: Column) -> Column:
        return F.substring_index(value.cast("string"), " ", -1)

    def canonical(self, text: Column) -> Column:
        """Return a valid time string unchanged, preserving full fractional-second precision."""
        return F.when(regexp_full_match(text, _TIME_PATTERN), text)


@dataclass(frozen=True)
class DateTime(SourceType):
    spark_type = TimestampNTZType()

    def parse(self, text: Column) -> Column:
        return F.when(
            regexp_full_match(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"),
            text.try_cast("timestamp_ntz"),
        )

    def render(self, value: Column) -> Column:
        return temporal.format_datetime(value)


@dataclass(frozen=True)
class Timestamp(SourceType):
    """An instant, encoded in change messages as local time in ``zone``."""

    zone: str = MESSAGE_ZONE
    spark_type = TimestampType()

    def parse(self, text: Column) -> Column:
        return temporal.local_to_instant(DateTime().parse(text), self.zone)

    def render(self, value: Column) -> Column:
        return temporal.format_datetime(temporal.instant_to_local(value, self.zone))


def _unsigned_integer(bits: int, spark_type: DataType) -> Integer:
    return Integer(spark_type, (0, 2**bits - 1))


INT = Integer(IntegerType())
BIGINT = Integer(LongType())
TEXT = Text()

# MySQL types whose mapping does not depend on size. Unsigned integers are widened to avoid overflow.
_TYPES_BY_NAME: dict[str, SourceType] = {
    "TINYINT": Integer(ByteType()),
    "SMALLINT": Integer(ShortType()),
    "MEDIUMINT": Integer(IntegerType(), (-(2**23), 2**23 - 1)),
    **dict.fromkeys(["INT", "INTEGER"], INT),
    "BIGINT": BIGINT,
    "TINYINT UNSIGNED": _unsigned_integer(8, ShortType()),
    "SMALLINT UNSIGNED": _unsigned_integer(16, IntegerType()),
    "MEDIUMINT UNSIGNED": _unsigned_integer(24, IntegerType()),
    **dict.fromkeys(
        ["INT UNSIGNED", "INTEGER UNSIGNED"], _unsigned_integer(32, LongType())
    ),
    **dict.fromkeys(
        ["BIGINT UNSIGNED", "SERIAL"], _unsigned_integer(64, DecimalType(20, 0))
    ),
    **dict.fromkeys(["BOOL", "BOOLEAN"], Boolean()),
    **dict.fromkeys(["REAL", "FLOAT"], Floating(FloatType())),
    **dict.fromkeys(["DOUBLE", "DOUBLE PRECISION"], Floating(DoubleType())),
    **dict.fromkeys(["CHAR", "VARCHAR", "JSON", "ENUM", "SET"], TEXT),
    **dict.fromkeys(["TINYTEXT", "TEXT", "MEDIUMTEXT", "LONGTEXT"], TEXT),
    **dict.fromkeys(["BINARY", "VARBINARY"], Binary()),
    **dict.fromkeys(["TINYBLOB", "BLOB", "MEDIUMBLOB", "LONGBLOB"], Binary()),
    "DATE": Date(),
    "TIME": Time(),
    "DATETIME": DateTime(),
    "YEAR": Integer(ShortType()),
}


# MySQL type synonyms, plus types that a replica stores as a more general type.
_TYPE_ALIASES = {
    "INTEGER": "INT",
    "SERIAL": "BIGINT",
    "BOOL": "BOOLEAN",
    "REAL": "FLOAT",
    "DOUBLE PRECISION": "DOUBLE",
    **dict.fromkeys(["NUMERIC", "FIXED"], "DECIMAL"),
    **dict.fromkeys(["TINYBLOB", "MEDIUMBLOB", "LONGBLOB"], "BLOB"),
    **dict.fromkeys(["TINYTEXT", "MEDIUMTEXT", "LONGTEXT", "ENUM", "SET"], "TEXT"),
}


@dataclass(frozen=True)
class DeclaredType:
    """A type as declared in the catalog, used to create the same column in a SQL database."""

    name: str
    size: int | None = None
    digits: int | None = None
    is_unsigned: bool = False

    @classmethod
    def of(
        cls, type_name: str | None, size: int | None, digits: int | None
    ) -> DeclaredType:
        tokens = (type_name or "").upper().split()
        name = " ".join(
            token for token in tokens if token not in ("UNSIGNED", "ZEROFILL")
        )
        return cls(
            _TYPE_ALIASES.get(name, name),
            size,
            digits,
            "UNSIGNED" in tokens or name == "SERIAL",
        )

    @property
    def has_length(self) -> bool:
        return self.name in ("CHAR", "VARCHAR", "BINARY", "VARBINARY")

    @property
    def sql(self) -> str:
        """The SQL type with its length, precision or scale, excluding UNSIGNED."""
        if self.has_length:
            return f"{self.name}({self.size or 0})"
        if self.name in ("TIME", "DATETIME", "TIMESTAMP"):
            return f"{self.name}({self.digits or 0})"
        if self.name == "DECIMAL":
            return (
                f"DECIMAL({10 if self.size is None else self.size},{self.digits or 0})"
            )
        return self.name


def resolve_source_type(
    type_name: str | None,
    size: int | None = None,
    digits: int | None = None,
    zone: str = MESSAGE_ZONE,
) -> SourceType:
    """Return the source type for a catalog entry. Decimals default to precision 10 and scale 0."""
    name = (type_name or "").upper().removesuffix(" ZEROFILL")
    if name not in _TYPES_BY_NAME:
        name = name.removesuffix(" UNSIGNED")
    if name in ("DECIMAL", "NUMERIC", "FIXED"):
        scale = max(digits or 0, 0)
        precision = max(10 if size is None else size, scale, 1)
        return (Decimal if precision <= MAX_DECIMAL_DIGITS else WideDecimal)(
            precision, scale
        )
    if name == "BIT":
        return Binary() if (size or 1) > 1 else Boolean()
    if name == "TIMESTAMP":
        return Timestamp(zone)
    return _TYPES_BY_NAME.get(name, Unsupported(name))
