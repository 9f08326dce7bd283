"""The jobs that decode the capture stream."""

from __future__ import annotations

import base64
import re
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from tests.models.messages import (
    SPATIAL_TYPES,
    apply_event,
    catalog,
    changes,
    make_column,
    events,
    key_columns,
    parse_message,
    format_column_value,
    format_row_values,
)
from tests.support import read_ordered_log, stored

ORDER = [
    make_column("order_id", "BIGINT", key_seq=1),
    make_column("customer_id", "BIGINT"),
    make_column("status", "VARCHAR"),
    make_column("amount", "DECIMAL", 20, 4),
    make_column("note", "TEXT"),
    make_column("placed_at", "DATETIME"),
]
ORDER_TYPES = [int, int, str, Decimal, str, datetime.fromisoformat, str]
CUSTOMER = [
    make_column("id", "BIGINT", key_seq=1),
    *[
        make_column(name, "VARCHAR")
        for name in ("first_name", "last_name", "email", "tier")
    ],
]


def _cast_values(values, types) -> tuple:
    return tuple(
        None if text is None else kind(text) for text, kind in zip(values, types)
    )


def _fields(rows: dict, scope_size: int) -> list[tuple]:
    return [
        (*key[:scope_size], "|".join(key[scope_size:]), name, text)
        for key, row in rows.items()
        for name, text in row.items()
    ]


def _get_non_spatial_tables(data_dir: str) -> dict:
    tables = catalog(data_dir).items()
    return {
        n: t
        for n, t in tables
        if not any(c.type_name.upper() in SPATIAL_TYPES for c in t)
    }


def _get_new_columns(schema_event) -> list:
    entries = {}
    for entry in filter(None, schema_event.new_columns or []):
        if entry["column_name"] is not None:
            entries.setdefault(entry["column_name"], type(schema_event)(**entry))
    return list(entries.values())


def decode_envelopes(data_dir):
    return [
        (
            event.seq,
            op,
            *event.name,
            *_cast_values(format_row_values(image, ORDER), ORDER_TYPES),
        )
        for event in events(data_dir, "shop_.*", "orders_[0-9]+")
        for _, op, image in changes(event, ORDER)
    ]


def merge_shards(data_dir):
    rows = {}
    for event in events(data_dir, "shop_.*", "orders_.*"):
        target = (
            "orders_all"
            if re.fullmatch("orders_[0-9]+", event.table)
            else "orders_misc"
        )
        apply_event(rows, event, ORDER, (target,))
    return [
        (key[0], *_cast_values(row.values(), ORDER_TYPES)) for key, row in rows.items()
    ]


def merge_shards_keep_source(data_dir):
    rows = {}
    for event in events(data_dir, "shop_.*", "orders_[0-9]+"):
        apply_event(rows, event, [*ORDER, make_column("coupon", "VARCHAR")], event.name)
    return [
        (*key[:2], *_cast_values(row.values(), ORDER_TYPES))
        for key, row in rows.items()
    ]


def _get_order_shards(data_dir) -> dict:
    tables = catalog(data_dir).items()
    return {
        n: t for n, t in tables if re.fullmatch("shop_.* orders_[0-9]+", " ".join(n))
    }


def replicate_orders(data_dir):
    shards, rows = _get_order_shards(data_dir), {}
    for event in events(data_dir):
        if event.name in shards:
            apply_event(rows, event, shards[min(shards)])
    return [_cast_values(row.values(), ORDER_TYPES) for row in rows.values()]


def sync_shards_with_defaults(data_dir):
    shards = _get_order_shards(data_dir)
    columns = {}
    rows = {}
    for fields in shards.values():
        for field in fields:
            columns.setdefault(field.column_name, field)
    for event in events(data_dir):
        if event.name in shards:
            apply_event(rows, event, columns.values(), event.name)
    for key, row in rows.items():
        filled = [
            columns[name].default_value if row[name] is None else row[name]
            for name in row
        ]
        yield *key[:2], *_cast_values(filled, ORDER_TYPES)


def quarantine_envelopes(data_dir):
    tables, found = catalog(data_dir), []
    for row in read_ordered_log(data_dir, "change_envelopes"):
        event = parse_message(row.seq, row.envelope)
        if event.fault:
            reason = event.fault
        elif event.name not in tables:
            reason = "unknown_table"
        elif not (keys := key_columns(tables[event.name])) and event.op in "ud":
            reason = "needs_key"
        elif any(event.image.get(key.column_name) is None for key in keys):
            reason = "null_key"
        else:
            continue
        found.append((row.seq, reason, row.envelope))
    return found


def apply_column_defaults(data_dir):
    tables, found = catalog(data_dir), []
    for event in events(data_dir):
        for field in tables.get(event.name, []) if event.op != "d" else []:
            default = field.default_value
            kept = format_column_value(event.image, field)
            if default is not None and default.lower() != "current_timestamp":
                filled = default if kept is None else kept
                found.append((event.seq, field.column_name, *event.name, kept, filled))
    return found


def align_to_latest_schema(data_dir):
    name = ("depot", "shipments")
    alters = [
        (row.seq, _get_new_columns(row))
        for row in read_ordered_log(data_dir, "schema_events")
        if (row.db_name, row.table_name) == name
        and row.kind == "ALTER"
        and _get_new_columns(row)
    ]
    schemas = [catalog(data_dir)[name], *[columns for _, columns in alters]]
    found = []
    for event in events(data_dir, *name):
        in_force = sum(seq <= event.seq for seq, _ in alters)
        for final in schemas[-1]:
            then = final
            for earlier in reversed(schemas[in_force:-1]):
                then = then and {c.column_name: c for c in earlier}.get(then.old_name)
            written = (
                (then.column_name, format_column_value(event.image, then))
                if then
                else (None, None)
            )
            found.append((event.seq, final.column_name, event.op, *written))
    return found


def _get_last_changes(data_dir) -> dict:
    tables, last = catalog(data_dir), {}
    for event in events(data_dir):
        for key, op, _ in (
            changes(event, tables[event.name]) if event.name in tables else []
        ):
            last[event.name, key] = (op, event.seq)
    return last


def write_metrics(data_dir):
    log = stored(data_dir, "change_envelopes")
    delivered = (parse_message(row.seq, row.envelope) for row in log)
    received = Counter(event.name for event in delivered if not event.fault)
    written = Counter(
        (name, op) for (name, _), (op, _) in _get_last_changes(data_dir).items()
    )
    return [
        (*name, received[name], upserts, deletes, upserts + deletes, upserts)
        for name in catalog(data_dir)
        for upserts, deletes in [(written[name, "UPSERT"], written[name, "DELETE"])]
    ]


def stream_custom_sink(data_dir):
    tables = catalog(data_dir)
    return [
        (*name, "|".join(key), *last)
        for (name, key), last in _get_last_changes(data_dir).items()
        if key_columns(tables[name])
    ]


def key_change_lineage(data_dir):
    steps = []
    for event in events(data_dir, ".*", "customers"):
        old = format_column_value(event.before, CUSTOMER[0])
        new = format_column_value(event.image, CUSTOMER[0])
        if event.op in "cd":
            steps.append((event, None, new))
        elif event.op == "u" and None not in (old, new) and old != new:
            steps.append((event, old, new))
    found = []
    for place, (move, old_id, new_id) in enumerate(steps):
        if old_id is None:
            continue
        current, hops, fate = new_id, 1, "live"
        for later, old, new in steps[place + 1 :]:
            if later.db == move.db and old == current:
                current, hops = new, hops + 1
            elif later.db == move.db and new == current:
                fate = "deleted" if later.op == "d" else "overwritten"
                break
        found.append(
            (move.seq, move.db, int(old_id), int(new_id), int(current), hops, fate)
        )
    return found


def transaction_conflict_groups(data_dir):
    tables = catalog(data_dir)
    first_seq = {}
    neighbours = defaultdict(set)
    for event in events(data_dir):
        gtid, columns = event.source.get("gtid"), tables.get(event.name, [])
        if event.op != "r" and isinstance(gtid, str) and key_columns(columns):
            for key, _, _ in changes(event, columns):
                first_seq.setdefault(gtid, event.seq)
                neighbours[gtid].add((event.name, key))
                neighbours[event.name, key].add(gtid)
    found = {}
    for start, group_id in first_seq.items():
        if start in found:
            continue
        reached, frontier = {start}, {start}
        while (
            frontier := {other for node in frontier for other in neighbours[node]}
            - reached
        ):
            reached |= frontier
        members = reached & first_seq.keys()
        found |= {
            gtid: (gtid, first_seq[gtid], group_id, len(members)) for gtid in members
        }
    return list(found.values())


def sync_database(data_dir):
    routes, targets, rows = {}, {}, {}
    for (db, table), columns in _get_non_spatial_tables(data_dir).items():
        wanted = re.fullmatch("orders_.*|customer.*|stock|audit_log|places", table)
        if db.startswith("shop_") and wanted and not table.endswith("_bak"):
            is_shard = re.fullmatch("orders_[0-9]+", table)
            routes[db, table] = "orders_all" if is_shard else f"ods_{table}_v1"
            targets.setdefault(routes[db, table], columns)
    for event in events(data_dir):
        if target := routes.get(event.name):
            apply_event(rows, event, targets[target], (target,))
    return _fields(rows, 1)


def _mirror_tables(data_dir, databases, tables=".*", ops="rcud"):
    declared = _get_non_spatial_tables(data_dir)
    rows = {}
    for event in events(data_dir, databases, tables):
        if event.name in declared and event.op in ops:
            apply_event(rows, event, declared[event.name], event.name)
    return _fields(rows, 2)


def sync_database_mirror(data_dir):
    return _mirror_tables(data_dir, "shop_.*")


def sync_snapshot_only(data_dir):
    return [
        ("staging", *row[1:]) for row in _mirror_tables(data_dir, "shop_east", ops="r")
    ]


def follow_shop_tables(data_dir, tables):
    return [row[1:] for row in _mirror_tables(data_dir, "shop_east", "|".join(tables))]


def follow_evolving_database(data_dir, database):
    tables = {
        table: fields
        for (db, table), fields in catalog(data_dir).items()
        if db == database
    }
    rows = defaultdict(dict)
    schema_events = read_ordered_log(data_dir, "schema_events")
    steps = [
        (event.seq, 0, event) for event in schema_events if event.db_name == database
    ]
    steps += [(event.seq, 1, event) for event in events(data_dir, database)]
    for _, is_data, step in sorted(steps, key=lambda step: step[:2]):
        name = step.table if is_data else step.table_name
        if name not in tables:
            if not is_data and step.kind == "CREATE" and _get_new_columns(step):
                tables[name] = _get_new_columns(step)
        elif is_data:
            apply_event(rows[name], step, tables[name], (name,))
        elif step.kind == "ALTER" and _get_new_columns(step):
            tables[name] = _get_new_columns(step)
            rows[name] = {
                key: {
                    field.column_name: row.get(field.old_name) for field in tables[name]
                }
                for key, row in rows[name].items()
            }
        elif step.kind in ("TRUNCATE", "DROP"):
            rows[name] = {}
            if step.kind == "DROP":
                del tables[name]
    return [field for table_rows in rows.values() for field in _fields(table_rows, 1)]


def migrate_table_types(data_dir):
    def day_ms(text):
        since_midnight = (
            datetime.combine(date.min, time.fromisoformat(text)) - datetime.min
        )
        return since_midnight // timedelta(milliseconds=1)

    def in_utc(text):
        return datetime.fromisoformat(text) - timedelta(hours=8)

    ledger = [
        (make_column("entry_id", "BIGINT UNSIGNED", key_seq=1), Decimal),
        (make_column("branch", "TINYINT UNSIGNED"), int),
        (make_column("units", "INT UNSIGNED"), int),
        (make_column("net", "DECIMAL", 20, 10), Decimal),
        (make_column("wide_total", "DECIMAL", 45, 5), str),
        (make_column("rate", "DOUBLE"), float),
        (make_column("settled", "BIT"), lambda text: text == "true"),
        (
            make_column("digest", "VARBINARY"),
            lambda text: base64.b64decode(text).hex().upper(),
        ),
        (make_column("booked_on", "DATE"), date.fromisoformat),
        (make_column("booked_time", "TIME"), day_ms),
        (make_column("booked_at", "DATETIME"), datetime.fromisoformat),
        (make_column("synced_at", "TIMESTAMP"), in_utc),
        (make_column("fiscal_year", "YEAR"), int),
        (make_column("side", "ENUM"), str),
    ]
    columns, types = zip(*ledger, strict=True)
    rows = {}
    for event in events(data_dir, "finance", "ledger"):
        apply_event(rows, event, columns)
    return [_cast_values(row.values(), types) for row in rows.values()]


TARGET_TYPES = {
    "TINYINT": "tinyint",
    "TINYINT UNSIGNED|SMALLINT|YEAR": "smallint",
    "SMALLINT UNSIGNED|MEDIUMINT( UNSIGNED)?|INT(EGER)?|TIME": "int",
    "INT(EGER)? UNSIGNED|BIGINT": "bigint",
    "BIGINT UNSIGNED|SERIAL": "decimal(20,0)",
    "BOOL(EAN)?": "boolean",
    "(REAL|FLOAT)( UNSIGNED)?": "float",
    "DOUBLE( PRECISION)?( UNSIGNED)?": "double",
    "(VAR)?CHAR|JSON|ENUM|SET|(TINY|MEDIUM|LONG)?TEXT": "string",
    "(VAR)?BINARY|(TINY|MEDIUM|LONG)?BLOB": "binary",
    "DATE": "date",
    "DATETIME": "timestamp_ntz",
    "TIMESTAMP": "timestamp",
}


def _target_type(field) -> str | None:
    name = field.type_name.upper().removesuffix(" ZEROFILL")
    size = field.column_size
    if name == "BIT":
        return "binary" if size and size > 1 else "boolean"
    if re.fullmatch("(NUMERIC|FIXED|DECIMAL)( UNSIGNED)?", name):
        size = size or 10
        return "string" if size > 38 else f"decimal({size},{field.decimal_digits or 0})"
    return next(
        (kind for names, kind in TARGET_TYPES.items() if re.fullmatch(names, name)),
        None,
    )


def sync_create_tables_only(data_dir):
    return [
        (
            *(
                db,
                f"ods_{table}",
                field.column_name,
                field.ordinal,
                _target_type(field),
            ),
            *(
                field.is_nullable and field.key_seq is None,
                field.key_seq,
                field.default_value,
            ),
            all(map(_target_type, columns)),
        )
        for (db, table), columns in catalog(data_dir).items()
        for field in columns
    ]


def stream_join_sink(data_dir):
    customers = {}
    for event in events(data_dir, "shop_.*", "customers"):
        apply_event(customers, event, CUSTOMER, (event.db,))
    return [
        (*order[:6], customer.get("email"), customer.get("tier"))
        for order in merge_shards_keep_source(data_dir)
        for customer in [customers.get((order[0], str(order[3])), {})]
    ]


def envelopes_to_cells(data_dir):
    rows = defaultdict(dict)
    for event in events(data_dir, ".*", "customers"):
        for (key,), op, image in changes(event, CUSTOMER):
            row_key = (
                event.db.encode() + b":" + int(key).to_bytes(8, "big", signed=True)
            )
            if op == "DELETE":
                rows[row_key].clear()
                continue
            for field in CUSTOMER[1:]:
                if (text := format_column_value(image, field)) is not None:
                    rows[row_key][field.column_name] = (
                        text.encode().hex().upper(),
                        event.seq,
                    )
    return [
        (key.hex().upper(), name, *cell)
        for key in rows
        for name, cell in rows[key].items()
    ]


def _sql_type(field) -> str | None:
    name = re.sub(" UNSIGNED| ZEROFILL", "", field.type_name.upper())
    renames = {"INTEGER": "INT", "SERIAL": "BIGINT", "BOOL": "BOOLEAN", "REAL": "FLOAT"}
    renames |= {
        "DOUBLE PRECISION": "DOUBLE",
        "NUMERIC|FIXED": "DECIMAL",
        ".*BLOB": "BLOB",
    }
    for old, new in (renames | {".*TEXT|ENUM|SET": "TEXT"}).items():
        name = new if re.fullmatch(old, name) else name
    size = field.column_size
    digits = field.decimal_digits or 0
    if name.endswith(("CHAR", "BINARY")):
        return f"{name}({size or 0})"
    if name == "DECIMAL":
        return f"{name}({10 if size is None else size},{digits})"
    return (
        None
        if name in SPATIAL_TYPES
        else f"{name}({digits})" if "TIME" in name else name
    )


def plan_sql_replica(data_dir):
    images = defaultdict(list)
    for event in events(data_dir):
        images[event.name] += [event.image] * (event.op != "d")
    for field in stored(data_dir, "source_columns"):
        name, default = (field.db_name, field.table_name), field.default_value
        values = [format_column_value(image, field) for image in images[name]]
        if default is not None and default.lower() != "current_timestamp":
            default = "'" + default.replace("'", "''") + "'"
        sql_type = _sql_type(field)
        required = field.key_seq is not None or not field.is_nullable
        is_text = re.match("(VAR)?CHAR|TEXT", sql_type or "")
        longest = max(
            (len(text) for text in values if is_text and text is not None), default=None
        )
        is_unsigned = bool(re.search("UNSIGNED|SERIAL", field.type_name.upper()))
        refused = values.count(None) * required
        yield *name, field.column_name, sql_type, is_unsigned, default, required, refused, longest


def counter_bounds(data_dir):
    """Per table: received, skipped, the highest position, and how often each key changes."""
    delivered = defaultdict(list)
    for row in stored(data_dir, "change_envelopes"):
        if not (event := parse_message(row.seq, row.envelope)).fault:
            delivered[event.name].append(event)
    for name, columns in _get_non_spatial_tables(data_dir).items():
        keys = [
            [key for key, _, _ in changes(event, columns)] for event in delivered[name]
        ]
        last = max((event.seq for event in delivered[name]), default=None)
        yield name, len(keys), keys.count([]), last, Counter(
            key for own in keys for key in own
        )


def replica_findings(data_dir, is_applied):
    """How the keyed tables differ between all events and those that ``is_applied`` accepts."""
    tables = {
        name: t
        for name, t in _get_non_spatial_tables(data_dir).items()
        if key_columns(t)
    }
    source, replica = {}, {}
    for event in events(data_dir):
        for rows in [source, replica][
            : (event.name in tables) * (1 + is_applied(event))
        ]:
            apply_event(rows, event, tables[event.name], event.name)
    for key in source.keys() | replica.keys():
        place = (*key[:2], "|".join(key[2:]))
        if key not in source or key not in replica:
            yield *place, "missing" if key in source else "extra", None
        elif unequal := sorted(
            name for name, _ in source[key].items() - replica[key].items()
        ):
            yield *place, "different", ",".join(unequal)
