"""Reference implementations of the jobs that serialize values as text."""

from __future__ import annotations

import base64
import json
import math
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from tests.support import read_ordered_log, stored

EPOCH = datetime(1970, 1, 1)


def _to_naive_utc(moment: datetime) -> datetime:
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def epoch_ms(moment: datetime) -> int:
    return (_to_naive_utc(moment) - EPOCH) // timedelta(milliseconds=1)


def _add_to_epoch(**offset) -> datetime | None:
    try:
        return None if None in offset.values() else EPOCH + timedelta(**offset)
    except OverflowError:
        return None


def _time_of_day(millis_of_day: int | None) -> datetime | None:
    is_valid = millis_of_day is not None and 0 <= millis_of_day < 86_400_000
    return _add_to_epoch(milliseconds=millis_of_day) if is_valid else None


def json_string(text: str | None) -> str:
    serialized = json.dumps(text, ensure_ascii=False)
    return re.sub(
        r"\\(?:u(....)|.)", lambda m: rf"\u{m[1].upper()}" if m[1] else m[0], serialized
    )


def double_text(number: float) -> str:
    if not math.isfinite(number):
        return f'"{json.dumps(number)}"'
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return repr(number)
    normalized = Decimal(repr(number)).normalize()
    leading_digit, *fraction_digits = map(str, normalized.as_tuple().digits)
    return f"{'-' if number < 0 else ''}{leading_digit}.{''.join(fraction_digits) or 0}E{normalized.adjusted()}"


def to_json(value) -> str:
    match value:
        case dict():
            return (
                "{"
                + ",".join(f"{json_string(k)}:{to_json(v)}" for k, v in value.items())
                + "}"
            )
        case list() | tuple():
            return "[" + ",".join(map(to_json, value)) + "]"
        case float():
            return double_text(value)
        case Decimal():
            return str(value)
        case bytes():
            return json_string(base64.b64encode(value).decode())
    return json_string(value)


def _json_or_null(value) -> str | None:
    return None if value is None else to_json(value)


def _as_object(entries: list | None) -> dict | None:
    return None if entries is None else dict(entries)


def conform_wire_types(data_dir):
    for row in stored(data_dir, "typed_rows"):
        day = _add_to_epoch(days=row.epoch_day)
        time = _time_of_day(row.day_ms)
        yield (
            *(row.row_id, day and day.date(), _add_to_epoch(milliseconds=row.epoch_ms)),
            *(time and f"{time:%H:%M:%S}", time and time.replace(microsecond=0)),
            *(row.amount, _json_or_null(row.amount)),
        )


def normalize_temporals(data_dir):
    for row in stored(data_dir, "typed_rows"):
        day = _add_to_epoch(days=row.epoch_day)
        time = _time_of_day(row.day_ms)
        localized = row.instant_at and _to_naive_utc(row.instant_at) + timedelta(
            hours=8
        )
        yield (
            row.row_id,
            day and day.date().isoformat(),
            time and f"{time:%H:%M:%S.%f}".rstrip("0").rstrip("."),
            row.local_at and row.local_at.isoformat(" ", "microseconds"),
            localized and localized.isoformat(" ", "microseconds"),
        )


def arrays_to_literals(data_dir):
    for row in stored(data_dir, "typed_rows"):
        yield row.row_id, *map(
            _json_or_null, [row.ints, row.flags, row.grid, row.deep, row.words]
        )


def _format_utc_timestamp(instant: datetime) -> str:
    micros = instant.microsecond
    precision = (
        "microseconds" if micros % 1000 else "milliseconds" if micros else "seconds"
    )
    return _to_naive_utc(instant).isoformat("T", precision) + "Z"


def flatten_for_export(data_dir):
    for row in stored(data_dir, "typed_rows"):
        tags = ",".join("null" if tag is None else tag for tag in row.tags or [])
        yield (
            row.row_id,
            None if row.tags is None else tags,
            _json_or_null(_as_object(row.attrs)),
            _json_or_null(row.holder),
            row.instant_at and _format_utc_timestamp(row.instant_at),
        )


def typed_rows_to_json(data_dir):
    column_names = (
        "row_id flag big amount caption raw_bytes ints attrs slots holder".split()
    )
    for row in stored(data_dir, "typed_rows"):
        image = {name: getattr(row, name) for name in column_names} | {
            "attrs": _as_object(row.attrs)
        }
        yield row.row_id, to_json(image)


def encode_envelopes(data_dir):
    column_names = "product_id product_name description weight category stock".split()
    op_codes = {"INSERT": "c", "UPDATE_AFTER": "u", "DELETE": "d"}
    before_images = {}
    for row in read_ordered_log(data_dir, "product_changes"):
        image = {name: getattr(row, name) for name in column_names}
        op = op_codes.get(row.row_kind)
        before = {"u": before_images.get(row.product_id), "d": image}.get(op)
        before_images[row.product_id] = (
            image if row.row_kind == "UPDATE_BEFORE" else None
        )
        if op and row.product_id is not None:
            envelope = {"before": before, "after": None if op == "d" else image}
            envelope |= {"source": {"db": "catalog", "table": "products"}, "op": op}
            yield row.seq, to_json(envelope | {"ts_ms": epoch_ms(row.logged_at)})
