"""Serialize typed values to JSON for change messages and array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from changeloom.functions import temporal
from changeloom.functions.numbers import format_shortest_doubles

# Default time zone for timestamps in change messages; jobs can override it.
MESSAGE_ZONE = "+08:00"


def to_json_text(value: Column) -> Column:
    """Serialize a struct, map or array to compact JSON with explicit nulls and exact decimals."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def to_message_value(
    value: Column, data_type: DataType, zone: str = MESSAGE_ZONE
) -> Column:
    """Convert a value to its change message representation, ready for ``to_json_text``.

    Timestamps become strings with microsecond precision. A map with non-string keys becomes an
    array of ``[key, value]`` pairs to preserve the key type.
    """
    if not _needs_reshaping(data_type):
        return value
    match data_type:
        case TimestampNTZType():
            return temporal.format_datetime(value)
        case TimestampType():
            return temporal.format_datetime(temporal.instant_to_local(value, zone))
        case ArrayType(elementType=element_type):
            return F.transform(
                value, lambda item: to_message_value(item, element_type, zone)
            )
        case MapType(keyType=StringType(), valueType=value_type):
            return F.transform_values(
                value, lambda _, item: to_message_value(item, value_type, zone)
            )
        case MapType():
            return F.transform(
                F.map_entries(value),
                lambda entry: _map_entry_to_pair(entry, data_type, zone),
            )
    fields = [
        to_message_value(value[field.name], field.dataType, zone).alias(field.name)
        for field in data_type
    ]
    return F.when(value.isNotNull(), F.struct(*fields))


def _map_entry_to_pair(entry: Column, map_type: MapType, zone: str) -> Column:
    """Convert a map entry to a ``[key, value]`` array, using variants to allow mixed types."""
    parts = [(entry["key"], map_type.keyType), (entry["value"], map_type.valueType)]
    return F.array(
        *[
            _to_variant(to_message_value(part, dtype, zone), dtype)
            for part, dtype in parts
        ]
    )


def _to_variant(value: Column, data_type: DataType) -> Column:
    is_nested = isinstance(data_type, (ArrayType, MapType, StructType))
    return F.to_variant_object(value) if is_nested else value.cast("variant")


def _needs_reshaping(data_type: DataType) -> bool:
    match data_type:
        case ArrayType(elementType=inner) | MapType(
            keyType=StringType(), valueType=inner
        ):
            return _needs_reshaping(inner)
        case StructType():
            return any(_needs_reshaping(field.dataType) for field in data_type)
    return isinstance(data_type, (MapType, TimestampType, TimestampNTZType))


def array_shape(data_type: DataType) -> tuple[int, DataType]:
    """Return the array nesting depth of ``data_type`` and its innermost element type."""
    depth = 0
    while isinstance(data_type, ArrayType):
        depth = depth + 1
        data_type = data_type.elementType
    return depth, data_type


def format_array_literal(value: Column, data_type: ArrayType) -> Column:
    """Format a possibly nested array as a literal such as ``[[1,2],[3]]``."""
    _, element_type = array_shape(data_type)
    text = to_json_text(to_message_value(value, data_type, "UTC"))
    return (
        format_shortest_doubles(text) if isinstance(element_type, DoubleType) else text
    )
