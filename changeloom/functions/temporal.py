"""Convert dates and timestamps to and from epoch values and strings.

Most Spark time functions interpret a ``timestamp_ntz`` in the session time zone, which shifts
values that fall in a daylight saving gap. These helpers use interval arithmetic instead. In this
module, a *local* timestamp is a ``timestamp_ntz`` and an *instant* is a ``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

MS_PER_DAY = 86_400_000

# Bounds of the SQL date range, 0001-01-01 and 9999-12-31, relative to the Unix epoch.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896
FIRST_MS = FIRST_DAY * MS_PER_DAY
LAST_MS = (LAST_DAY + 1) * MS_PER_DAY - 1

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    quotient = F.call_function("div", dividend, F.lit(divisor))
    return quotient - (dividend % divisor < 0).cast("long")


def local_to_micros(local_ts: Column) -> Column:
    return F.call_function("div", local_ts - F.expr(_EPOCH), F.expr(_MICROSECOND))


def micros_to_local(micros: Column) -> Column:
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def epoch_millis(timestamp: Column, data_type: DataType) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down. Local timestamps are read as UTC."""
    is_local = isinstance(data_type, TimestampNTZType)
    return (
        floor_divide(local_to_micros(timestamp), 1000)
        if is_local
        else F.unix_millis(timestamp)
    )


def millis_to_local(millis: Column) -> Column:
    """Convert epoch milliseconds to a local timestamp, or null outside years 1 to 9999."""
    return F.when(
        millis.between(FIRST_MS, LAST_MS), micros_to_local(millis.cast("long") * 1000)
    )


def millis_to_instant(millis: Column) -> Column:
    """Convert epoch milliseconds to an instant, or null outside years 1 to 9999."""
    return F.when(millis.between(FIRST_MS, LAST_MS), F.timestamp_millis(millis))


def days_to_date(days: Column) -> Column:
    """Convert epoch days to a date, or null outside years 1 to 9999."""
    return F.when(
        days.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(days.cast("int"))
    )


def null_if_out_of_range(local_ts: Column) -> Column:
    """Return ``local_ts`` if it is within years 1 to 9999, otherwise null."""
    min_ts = F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    max_ts = F.expr("TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'")
    return F.when(local_ts.between(min_ts, max_ts), local_ts)


def instant_to_local(instant: Column, zone: str = "UTC") -> Column:
    """Convert an instant to local time in ``zone``; null if over a day outside years 1 to 9999."""
    in_range = F.unix_millis(instant).between(
        FIRST_MS - MS_PER_DAY, LAST_MS + MS_PER_DAY
    )
    utc_ts = F.when(in_range, micros_to_local(F.unix_micros(instant)))
    return (
        utc_ts
        if zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ts)
    )


def local_to_instant(local_ts: Column, zone: str = "UTC") -> Column:
    """Convert a local timestamp in ``zone`` to an instant."""
    return F.timestamp_micros(
        local_to_micros(F.convert_timezone(F.lit(zone), F.lit("UTC"), local_ts))
    )


def millis_to_time_of_day(day_ms: Column) -> Column:
    """Convert milliseconds since midnight to local time on 1970-01-01, or null if out of range."""
    return F.when(
        day_ms.between(0, MS_PER_DAY - 1), micros_to_local(day_ms.cast("long") * 1000)
    )


def format_time(day_ms: Column) -> Column:
    """Format as ``HH:mm:ss``, followed by any nonzero fraction with trailing zeros removed."""
    return F.substring(millis_to_time_of_day(day_ms).cast("string"), 12, 15)


def format_datetime(local_ts: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, or return null outside years 1 to 9999."""
    text = F.substring(
        F.concat(null_if_out_of_range(local_ts).cast("string"), F.lit(".")), 1, 26
    )
    return F.rpad(F.substring_index(text, ".", 2), 26, "0")


def format_instant(instant: Column) -> Column:
    """Format as ISO 8601 in UTC, using the shortest exact fraction of 0, 3 or 6 digits."""
    text = F.translate(format_datetime(instant_to_local(instant)), " ", "T")
    return F.concat(F.regexp_replace(text, r"(?:\.000)?000\z", ""), F.lit("Z"))


def format_local(local_ts: Column, pattern: str) -> Column:
    """Format with a Spark datetime pattern, using ``to_json`` to avoid time zone conversion."""
    wrapper = F.struct(null_if_out_of_range(local_ts).alias("time"))
    return F.get_json_object(
        F.to_json(wrapper, {"timestampNTZFormat": pattern}), "$.time"
    )
