"""Reference model of CDC messages, using Python's JSON parser and exact decimals."""

from __future__ import annotations

import decimal
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal
from functools import cache
from types import SimpleNamespace

from tests.support import read_ordered_log, stored

INTEGER_BITS = {
    "TINYINT": 8,
    "SMALLINT": 16,
    "YEAR": 16,
    "MEDIUMINT": 24,
    "INT": 32,
    "BIGINT": 64,
}
SPATIAL_TYPES = {"GEOMETRY", "POINT", "POLYGON"}
EXACT_DECIMAL_CONTEXT = decimal.Context(prec=400, rounding=decimal.ROUND_HALF_UP)


def make_column(
    name, type_name, size=None, digits=None, key_seq=None
) -> SimpleNamespace:
    return SimpleNamespace(
        column_name=name,
        type_name=type_name,
        column_size=size,
        decimal_digits=digits,
        key_seq=key_seq,
    )


def parse_message(seq: int, text: str | None) -> SimpleNamespace:
    """Parse a CDC message into a data event. Invalid messages have only ``seq`` and ``fault``."""

    def make_invalid_event(fault: str) -> SimpleNamespace:
        return SimpleNamespace(seq=seq, fault=fault)

    if not text:
        return make_invalid_event("empty")
    try:
        payload = json.loads(text, parse_float=Decimal)
    except ValueError:
        return make_invalid_event("bad_json")
    if not isinstance(payload, dict):
        return make_invalid_event("bad_json")
    op = payload.get("op")
    source = payload.get("source")
    if op not in ("r", "c", "u", "d"):
        return make_invalid_event("unknown_op")
    table_id = (
        (source.get("db"), source.get("table")) if isinstance(source, dict) else (None,)
    )
    if not all(isinstance(part, str) for part in table_id):
        return make_invalid_event("no_source")
    image = payload.get("before" if op == "d" else "after")
    before = payload.get("before")
    if not isinstance(image, dict):
        return make_invalid_event("no_image")
    return SimpleNamespace(
        seq=seq,
        fault=None,
        op=op,
        name=table_id,
        db=table_id[0],
        table=table_id[1],
        image=image,
        before=before if isinstance(before, dict) else {},
        source=source,
        captured_ms=payload.get("ts_ms"),
    )


@cache
def events(
    data_dir: str, databases: str = ".*", tables: str = ".*"
) -> list[SimpleNamespace]:
    log = read_ordered_log(data_dir, "change_envelopes")
    return [
        event
        for event in (parse_message(row.seq, row.envelope) for row in log)
        if not event.fault
        and re.fullmatch(databases, event.db)
        and re.fullmatch(tables, event.table)
    ]


def catalog(data_dir: str) -> dict[tuple[str, str], list[SimpleNamespace]]:
    columns_by_table = defaultdict(list)
    for row in sorted(stored(data_dir, "source_columns"), key=lambda row: row.ordinal):
        columns_by_table[row.db_name, row.table_name].append(row)
    return dict(sorted(columns_by_table.items()))


def key_columns(columns) -> list[SimpleNamespace]:
    key_cols = [column for column in columns if column.key_seq is not None]
    return sorted(key_cols, key=lambda column: (column.key_seq, column.column_name))


def format_decimal(value: Decimal | int, precision: int, scale: int) -> str | None:
    rounded = EXACT_DECIMAL_CONTEXT.quantize(Decimal(value), Decimal(1).scaleb(-scale))
    if rounded.copy_abs() >= 10 ** (precision - scale):
        return None
    return f"{rounded or rounded.copy_abs():f}"


def format_column_value(image: dict, column: SimpleNamespace) -> str | None:
    value = image.get(column.column_name)
    base_type, *modifiers = (column.type_name or "TEXT").upper().split()
    if base_type in INTEGER_BITS:
        min_value = (
            0 if "UNSIGNED" in modifiers else -(2 ** (INTEGER_BITS[base_type] - 1))
        )
        in_range = (
            type(value) in (int, Decimal)
            and min_value <= value < min_value + 2 ** INTEGER_BITS[base_type]
        )
        return str(int(value)) if in_range and value == int(value) else None
    if base_type in ("DECIMAL", "DOUBLE"):
        if type(value) not in (int, Decimal):
            return None
        if base_type == "DOUBLE":
            return repr(float(value))
        return format_decimal(
            value, column.column_size or 10, column.decimal_digits or 0
        )
    if base_type in ("BOOLEAN", "BIT"):
        return json.dumps(value) if isinstance(value, bool) else None
    return value if isinstance(value, str) else None


def format_row_values(image: dict, columns) -> tuple[str | None, ...]:
    return tuple(format_column_value(image, column) for column in columns)


def changes(event: SimpleNamespace, columns) -> Iterator[tuple[tuple, str, dict]]:
    """Yield ``(key, op, image)`` for each change an event makes to a table with these columns."""
    key_cols = key_columns(columns)
    if not key_cols:
        if event.op in "rc":
            yield (str(event.seq),), "UPSERT", event.image
        return
    key = format_row_values(event.image, key_cols)
    old_key = format_row_values(event.before, key_cols)
    if None in key:
        return
    if event.op == "u" and None not in old_key and old_key != key:
        yield old_key, "DELETE", event.before
    yield key, "DELETE" if event.op == "d" else "UPSERT", event.image


def apply_event(
    state: dict, event: SimpleNamespace, columns, key_prefix: tuple = ()
) -> None:
    """Apply an event in place to ``state``, a map of prefixed keys to ``{column: text}`` rows."""
    for key, op, image in changes(event, columns):
        state.pop(key_prefix + key, None)
        if op == "UPSERT":
            state[key_prefix + key] = {
                column.column_name: format_column_value(image, column)
                for column in columns
            }
