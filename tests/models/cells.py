"""Reference implementations of the wide-column jobs, encoding cells with ``struct`` and ``int.to_bytes``."""

from __future__ import annotations

import math
import struct
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from tests.models.conversions import EPOCH, epoch_ms, json_string
from tests.models.messages import EXACT_DECIMAL_CONTEXT
from tests.support import read_ordered_log, stored

UPSERTS = ("INSERT", "UPDATE_AFTER")
METER = {"reading": "d", "volts": "i", "health": None, "firmware": None}
ACCOUNT = {
    "profile": {"nickname": None, "age": "i", "verified": None},
    "wallet": {"visits": "q", "balance": None, "last_seen": None},
}
SCALARS = {
    **{"flag": None, "tiny": "b", "small": "h", "whole": "i", "big": "q", "ratio": "f"},
    **{"score": "d", "amount": None, "caption": None, "raw_bytes": None},
    **{"local_at": None, "instant_at": None},
}


def cell_bytes(value, format_char: str | None = None) -> bytes | None:
    """Serialize a cell value. ``format_char`` is the ``struct`` format character for an integer or float."""
    if value is None or isinstance(value, bytes):
        return value
    if format_char:
        return struct.pack(f">{format_char}", math.nan if math.isnan(value) else value)
    if isinstance(value, bool):
        return b"\xff" if value else b"\x00"
    if isinstance(value, datetime):
        return struct.pack(">q", epoch_ms(value))
    if isinstance(value, Decimal):
        scale = -value.as_tuple().exponent
        unscaled = int(EXACT_DECIMAL_CONTEXT.scaleb(value, scale))
        num_bytes = max(unscaled, ~unscaled).bit_length() // 8 + 1
        return struct.pack(">i", scale) + unscaled.to_bytes(
            num_bytes, "big", signed=True
        )
    return value.encode()


def _to_hex(data: bytes | None) -> str | None:
    return None if data is None else data.hex().upper()


class WideTable:
    def __init__(self, data_dir: str, name: str):
        self.cells = defaultdict(dict)
        for row in stored(data_dir, "stored_cells"):
            if row.wide_table == name:
                versions = self.cells[row.row_key, row.col_family, row.qualifier]
                versions[row.version_ms] = row.cell_value

    def versions(self) -> list[tuple]:
        return [
            (_to_hex(key), family, qualifier, version, _to_hex(value))
            for (key, family, qualifier), versions in self.cells.items()
            for version, value in versions.items()
        ]


def _iter_meter_rows(data_dir):
    for row in read_ordered_log(data_dir, "meter_changes"):
        if row.site is not None and row.meter_id is not None:
            values = {
                name: cell_bytes(getattr(row, name), format_char)
                for name, format_char in METER.items()
            }
            yield row, row.site.encode() + b":" + cell_bytes(row.meter_id, "q"), values


def _build_meter_table(
    data_dir, *, by_event_time=False, excluded=None, deletes=("DELETE",)
) -> WideTable:
    table = WideTable(data_dir, "meters")
    for row, key, values in _iter_meter_rows(data_dir):
        event_version = row.event_ms if by_event_time else None
        for name, value in values.items():
            versions = table.cells[key, "f", name]
            if row.row_kind in UPSERTS and value is not None and name != excluded:
                versions[
                    epoch_ms(row.logged_at) if event_version is None else event_version
                ] = value
            elif row.row_kind in deletes and event_version is None:
                versions.clear()
            elif row.row_kind in deletes:
                versions.pop(event_version, None)
    return table


def flat_cell_sink(data_dir):
    return _build_meter_table(data_dir).versions()


def versioned_cell_sink(data_dir):
    return _build_meter_table(data_dir, by_event_time=True).versions()


def _get_latest_cells(table: WideTable) -> list[tuple]:
    return [
        (_to_hex(key), qualifier, max(versions), _to_hex(versions[max(versions)]))
        for (key, family, qualifier), versions in table.cells.items()
        if versions and family == "f"
    ]


def cells_excluding_columns(data_dir):
    return _get_latest_cells(_build_meter_table(data_dir, excluded="firmware"))


def cells_ignoring_deletes(data_dir):
    return _get_latest_cells(_build_meter_table(data_dir, deletes=()))


def _get_attribute_versions(data_dir, *, newest_only: bool) -> list[tuple]:
    table = WideTable(data_dir, "attributes")
    for row in read_ordered_log(data_dir, "attribute_changes"):
        if None in (row.tenant, row.entity, row.column_key):
            continue
        versions = table.cells[
            f"{row.tenant}:{row.entity}".encode(), "f", row.column_key
        ]
        if row.row_kind in UPSERTS and row.column_value is not None:
            versions[epoch_ms(row.logged_at)] = row.column_value.encode()
        elif row.row_kind == "DELETE" and not newest_only:
            versions.clear()
        elif row.row_kind == "DELETE" and versions:
            del versions[max(versions)]
    return table.versions()


def dynamic_cell_sink(data_dir):
    return _get_attribute_versions(data_dir, newest_only=False)


def delete_newest_cell_version(data_dir):
    versions = _get_attribute_versions(data_dir, newest_only=True)
    return [(key, *rest) for key, family, *rest in versions if family == "f"]


def _iter_account_families(data_dir):
    for row in read_ordered_log(data_dir, "account_changes"):
        for family, fields in ACCOUNT.items() if row.rowkey is not None else []:
            family_items = (getattr(row, family) or {}).items()
            yield row, family, {
                n: cell_bytes(v, fields[n]) for n, v in family_items if v is not None
            }


def families_to_cells(data_dir):
    return [
        (
            row.seq,
            family,
            name,
            _to_hex(row.rowkey.encode()),
            epoch_ms(row.logged_at),
            _to_hex(value),
        )
        for row, family, values in _iter_account_families(data_dir)
        if row.row_kind in UPSERTS
        for name, value in values.items()
    ]


def family_cell_sink(data_dir):
    table = WideTable(data_dir, "accounts")
    for row, family, values in _iter_account_families(data_dir):
        for name in ACCOUNT[family]:
            versions = table.cells[row.rowkey.encode(), family, name]
            if row.row_kind in UPSERTS and name in values:
                versions[epoch_ms(row.logged_at)] = values[name]
            elif row.row_kind == "DELETE" and values:
                versions.clear()
    return table.versions()


def cells_with_keys_and_nulls(data_dir):
    return [
        (row.seq, name, _to_hex(key), epoch_ms(row.logged_at), _to_hex(value))
        for row, key, values in _iter_meter_rows(data_dir)
        if row.row_kind in UPSERTS
        for name, value in {"site": key[:-9], "meter_id": key[-8:], **values}.items()
    ]


def _iter_versioned_puts(data_dir, row_version_column, version_map):
    for row, key, values in _iter_meter_rows(data_dir):
        for name, value in values.items() if row.row_kind in UPSERTS else []:
            seconds_by_source = {
                "row": vars(row).get(row_version_column),
                "map": vars(row).get(version_map.get(name)),
            }
            valid_versions = [
                (version_source, seconds * 1000)
                for version_source, seconds in seconds_by_source.items()
                if seconds is not None and -(2**63) <= seconds * 1000 < 2**63
            ]
            version_source, version = [
                *valid_versions,
                ("clock", epoch_ms(row.logged_at)),
            ][0]
            if value is not None:
                yield row.seq, name, _to_hex(key), version, _to_hex(
                    value
                ), version_source


def cells_version_map(data_dir):
    version_map = {
        "reading": "reading_sec",
        "volts": "reading_sec",
        "health": "health_sec",
    }
    return [put[:-1] for put in _iter_versioned_puts(data_dir, None, version_map)]


def cells_version_fallback(data_dir):
    version_map = {"health": "health_sec", "firmware": "health_sec"}
    return list(_iter_versioned_puts(data_dir, "reading_sec", version_map))


def _try_decode_utf8(data: bytes | None) -> str | None:
    try:
        return None if data is None else data.decode()
    except UnicodeDecodeError:
        return None


def _decode_cell_value(name: str, data: bytes | None):
    if name == "nickname" or data is None:
        return _try_decode_utf8(data)
    if name == "balance":
        cents = int.from_bytes(data[4:], "big", signed=True)
        is_valid = (
            len(data) > 4 and data[:4] == struct.pack(">i", 2) and abs(cents) < 10**12
        )
        return Decimal(cents).scaleb(-2) if is_valid else None
    if len(data) != {"age": 4, "verified": 1}.get(name, 8):
        return None
    number = int.from_bytes(data, "big", signed=True)
    if name != "last_seen":
        return number != 0 if name == "verified" else number
    try:
        return EPOCH + timedelta(milliseconds=number)
    except OverflowError:
        return None


def cells_to_rows(data_dir):
    rows = defaultdict(dict)
    for (key, family, qualifier), versions in WideTable(
        data_dir, "accounts"
    ).cells.items():
        if qualifier in ACCOUNT.get(family, ()):
            rows[key][qualifier] = versions[max(versions)]
    names = [name for fields in ACCOUNT.values() for name in fields]
    return [
        (_to_hex(key), *[_decode_cell_value(n, row.get(n)) for n in names])
        for key, row in rows.items()
    ]


def dynamic_cells_as_of(data_dir):
    rows = defaultdict(list)
    for (key, family, name), versions in sorted(
        WideTable(data_dir, "attributes").cells.items()
    ):
        visible_versions = [
            version for version in versions if version <= 1_740_355_200_000
        ]
        if visible_versions and family == "f":
            value = json_string(_try_decode_utf8(versions[max(visible_versions)]))
            rows[key].append((max(visible_versions), f"{json_string(name)}:{value}"))
    return [
        (
            _to_hex(key),
            len(members),
            max(members)[0],
            "{" + ",".join(m for _, m in members) + "}",
        )
        for key, members in rows.items()
    ]


def encode_cell_bytes(data_dir):
    return [
        (row.row_id, name, _to_hex(cell_bytes(getattr(row, name), format_char)))
        for row in stored(data_dir, "typed_rows")
        for name, format_char in SCALARS.items()
    ]


def cell_round_trip(data_dir):
    result = []
    for row in stored(data_dir, "typed_rows"):
        *unchanged_values, raw_bytes, local_at, instant_at = values = [
            getattr(row, name) for name in SCALARS
        ]
        if any(value is not None for value in values):
            local_at = local_at and EPOCH + timedelta(milliseconds=epoch_ms(local_at))
            result.append(
                (
                    row.row_id,
                    *unchanged_values,
                    _to_hex(raw_bytes),
                    local_at,
                    instant_at and epoch_ms(instant_at),
                )
            )
    return result
