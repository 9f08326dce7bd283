"""Decode CDC events into changelogs: typed for one table, or as text for many tables at once.

In both cases, ops r, c and u upsert the image's key and op d deletes it. An update that changes
the key also deletes the old key, at the same log position. A field that is missing or does not
match its declared type is decoded as null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions import json_values
from changeloom.functions.columns import (
    all_of,
    columns,
    case_when,
    let,
    columns_except,
    with_columns_once,
)
from changeloom.operators.changelog import (
    DELETE,
    OP,
    REASON,
    SEQ,
    UPSERT,
    deduplicate_by_position,
)
from changeloom.plans.catalog import ColumnDef, TableDef, TableName
from changeloom.plans.layouts import ConstantColumn, Layout
from changeloom.plans.routing import DB, TABLE
from changeloom.plans.source_types import SourceType
from changeloom.plans.stored_columns import stored_columns
from changeloom.sources.envelopes import REMOVE, UPDATE
from changeloom.workspace import create_metadata_df

TARGET, KEY, TEXTS = "_target", "_key", "_texts"

_BEFORE_PATH, _AFTER_PATH = "$.before", "$.after"
_FIELD_SCHEMA = (
    "struct<name string, kinds string, every_digit boolean, type_no int, fixed string>"
)
_LAYOUT_SCHEMA = (
    f"_layout_db string, _layout_table string, _from_seq bigint, _to_seq bigint, {TARGET} int, "
    f"_keys array<{_FIELD_SCHEMA}>, _fields array<{_FIELD_SCHEMA}>"
)


def _image_path() -> Column:
    return F.when(F.col("op") == REMOVE, _BEFORE_PATH).otherwise(_AFTER_PATH)


def _extract_scalar_text(
    value: Column,
    path: Column,
    name: Column,
    allowed_types: Column,
    full_precision: Column | None,
) -> Column:
    """Return field ``name`` of the image at ``path`` as text, if its JSON type is allowed.

    ``allowed_types`` is a space-separated string because ``array_contains`` is many times slower
    inside a lambda.
    """
    json_type = json_values.json_type_of(value)
    text = value.try_cast("string")
    if full_precision is not None:
        literal = json_values.get_number_literal(F.col("envelope"), path, name)
        text = F.when(
            full_precision & (json_type == json_values.DOUBLE), literal
        ).otherwise(text)
    return F.when(allowed_types.contains(json_type), text)


def _parse_field(image: Column, path: Column, field: ColumnDef) -> Column:
    allowed_types = F.lit(" ".join(field.type.json_kinds))
    full_precision = F.lit(True) if field.type.needs_every_digit else None
    value = json_values.get_json_field(image, field.name)
    return field.type.parse(
        _extract_scalar_text(
            value, path, F.lit(field.name), allowed_types, full_precision
        )
    )


def parse_image_field(field: ColumnDef) -> Column:
    """Parse a field of the event's row image into its declared type."""
    return _parse_field(F.col("image"), _image_path(), field)


def parse_before_field(field: ColumnDef) -> Column:
    """Parse a field of the event's ``before`` image into its declared type."""
    return _parse_field(F.col("before"), F.lit(_BEFORE_PATH), field)


def _to_keyed_changes(
    events: DataFrame, extract_key: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return one change per event, plus a delete of the old key when an update changes the key.

    ``extract_key(image, path)`` must return null if any key field is null. Adds ``_op``, ``_key``,
    and the ``_image`` and ``_path`` that the change's values are read from.
    """
    before_path = F.lit(_BEFORE_PATH)
    new_key = F.col("_new_key")
    old_key = F.col("_old_key")
    keyed_df = with_columns_once(
        events,
        _new_key=extract_key(F.col("image"), _image_path()),
        _old_key=F.when(
            F.col("op") == UPDATE, extract_key(F.col("before"), before_path)
        ),
    )

    def build_change(op: Column, key: Column, image_col: str, path: Column) -> Column:
        fields = [key.alias(KEY), F.col(image_col).alias("_image"), path.alias("_path")]
        return F.struct(op.alias(OP), *fields)

    change_op = F.when(F.col("op") == REMOVE, DELETE).otherwise(UPSERT)
    change = build_change(change_op, new_key, "image", _image_path())
    old_key_delete = build_change(F.lit(DELETE), old_key, "before", before_path)
    changes = F.when(new_key != old_key, F.array(change, old_key_delete)).otherwise(
        F.array(change)
    )
    return keyed_df.select(
        *columns(columns_except(events, "image", "before")), F.inline(changes)
    )


def is_old_key_delete() -> Column:
    """Return true for the extra delete emitted when an update changes the key."""
    return (F.col("op") == UPDATE) & (F.col(OP) == DELETE)


def decode_changes(
    events: DataFrame, table: TableDef, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode data events that share one table definition into a typed changelog.

    The ``keep`` columns are passed through. Events with a null key field are skipped, as are
    updates and deletes when the table has no key.
    """
    if table.keys:

        def extract_key(image: Column, path: Column) -> Column:
            parts = [_parse_field(image, path, field) for field in table.key_columns]
            aliased = [
                part.alias(name) for part, name in zip(parts, table.keys, strict=True)
            ]
            return F.when(
                all_of(part.isNotNull() for part in parts), F.struct(*aliased)
            )

        changes = _to_keyed_changes(events, extract_key).where(F.col(KEY).isNotNull())
    else:
        changes = events.where(~F.col("op").isin(UPDATE, REMOVE)).withColumns(
            {OP: F.lit(UPSERT), "_image": F.col("image"), "_path": F.lit(_AFTER_PATH)}
        )

    def extract_value(field: ColumnDef) -> Column:
        if field.key_seq is not None:
            return F.col(KEY)[field.name]
        return _parse_field(F.col("_image"), F.col("_path"), field)

    value_cols = [extract_value(field).alias(field.name) for field in table.columns]
    return changes.select(SEQ, OP, *columns(keep), *value_cols)


class LayoutDecoder:
    """Decodes the events of any number of tables in one pass, with a constant-size query plan.

    Each event is joined to its layout and its fields are extracted as text, so rows from different
    tables can share a shuffle. ``build_typed_columns`` later casts each table's rows to its schema.
    """

    def __init__(self, layouts: Sequence[Layout]):
        self.layouts = list(layouts)
        self.targets: list[TableName] = sorted({layout.target for layout in layouts})

    @cached_property
    def _type_numbers(self) -> dict[SourceType, int]:
        fields = [
            field for layout in self.layouts for field in (*layout.keys, *layout.fields)
        ]
        distinct_types = dict.fromkeys(
            field.type for field in fields if field is not None
        )
        return {source_type: idx for idx, source_type in enumerate(distinct_types)}

    def attach(self, events: DataFrame, how: str = "inner") -> DataFrame:
        """Join each event to the layout active at its log position.

        ``_target`` is an index into ``self.targets``.
        """
        target_indexes = {name: idx for idx, name in enumerate(self.targets)}
        records = [
            {
                "_layout_db": layout.source.database,
                "_layout_table": layout.source.table,
                "_from_seq": layout.from_seq,
                "_to_seq": layout.to_seq,
                TARGET: target_indexes[layout.target],
                "_keys": [self._describe(field) for field in layout.keys],
                "_fields": [self._describe(field) for field in layout.fields],
            }
            for layout in self.layouts
        ]
        join_cond = (F.col(DB) == F.col("_layout_db")) & (
            F.col(TABLE) == F.col("_layout_table")
        )
        if any(layout.from_seq is not None for layout in self.layouts):
            join_cond &= F.col("_from_seq").isNull() | (
                F.col(SEQ) >= F.col("_from_seq")
            )
            join_cond &= F.col("_to_seq").isNull() | (F.col(SEQ) < F.col("_to_seq"))
        layouts_df = create_metadata_df(
            events.sparkSession, records, _LAYOUT_SCHEMA, to_join=True
        )
        joined_df = events.join(layouts_df, join_cond, how)
        return joined_df.drop("_layout_db", "_layout_table", "_from_seq", "_to_seq")

    def changes(self, events: DataFrame, *, canonical: bool = False) -> DataFrame:
        """Add ``_op``, ``_target``, ``_key`` and ``_texts``, or a ``reason`` if decoding fails.

        ``_key`` holds the canonical text of each key field, or the log position if the table has
        no key. ``_texts`` has one entry per target column: the raw text, or the canonical text if
        ``canonical`` is set. The reasons added here are ``unknown_table``, ``needs_key`` and
        ``null_key``.
        """

        def extract_key(image: Column, path: Column) -> Column:
            parts = self._canonical(self._texts(image, path, "_keys"), "_keys")
            return let(
                parts,
                lambda key: F.when(F.forall(key, lambda part: part.isNotNull()), key),
            )

        changes = _to_keyed_changes(self.attach(events, "left"), extract_key)
        texts = self._texts(F.col("_image"), F.col("_path"), "_fields")
        position_key = F.array(F.col(SEQ).cast("string"))
        decoded_df = changes.withColumns(
            {
                REASON: F.coalesce(
                    table_error_reason(), F.when(F.col(KEY).isNull(), "null_key")
                ),
                KEY: F.when(F.size("_keys") == 0, position_key).otherwise(F.col(KEY)),
                TEXTS: self._canonical(texts, "_fields") if canonical else texts,
            }
        )
        return decoded_df.drop("_keys", "_fields", "_image", "_path")

    def fields(
        self, events: DataFrame, transform: Callable[[Column], Column] | None = None
    ) -> DataFrame:
        """Return one row per deduplicated event and target column, regardless of the event's key.

        Returns ``_seq``, ``op``, ``db_name``, ``table_name``, ``_target``, ``field_no`` (0-based),
        ``written_as`` (the column's source field) and its canonical ``field_text``. If given,
        ``transform`` is applied to each text before the shuffle and its result is returned instead.
        """
        header_cols = [SEQ, "op", DB, TABLE, TARGET]
        texts = self._canonical(
            self._texts(F.col("image"), _image_path(), "_fields"), "_fields"
        )
        if transform is not None:
            texts = F.transform(texts, lambda text: transform(text))
        names = F.col("_fields.name").alias("_names")
        decoded_df = deduplicate_by_position(
            self.attach(events).select(*header_cols, names, texts.alias(TEXTS))
        )
        exploded_df = decoded_df.select(
            "*", F.posexplode(TEXTS).alias("field_no", "text")
        )
        source_name = F.col("_names")[F.col("field_no")].alias("written_as")
        return exploded_df.select(
            *header_cols, "field_no", source_name, F.col("text").alias("field_text")
        )

    def _describe(self, field: ColumnDef | None) -> dict[str, object]:
        if field is None:
            return {}
        return {
            "name": field.name,
            "kinds": " ".join(field.type.json_kinds),
            "every_digit": field.type.needs_every_digit,
            "type_no": self._type_numbers[field.type],
            "fixed": field.text if isinstance(field, ConstantColumn) else None,
        }

    @staticmethod
    def _texts(image: Column, path: Column, fields_col: str) -> Column:
        def extract_text(values: Column, field: Column) -> Column:
            name = field["name"]
            raw_text = _extract_scalar_text(
                values[name], path, name, field["kinds"], field["every_digit"]
            )
            return F.coalesce(field["fixed"], raw_text)

        return let(
            json_values.get_json_fields(image),
            lambda values: F.transform(
                fields_col, lambda field: extract_text(values, field)
            ),
        )

    def _canonical(self, texts: Column, fields_col: str) -> Column:
        """Canonicalize ``texts`` with one CASE branch per field type, regardless of table count."""
        field_groups = (
            layout.keys if fields_col == "_keys" else layout.fields
            for layout in self.layouts
        )
        used_types = {
            field.type for group in field_groups for field in group if field is not None
        }
        indexed_types = [
            (dtype, idx)
            for dtype, idx in self._type_numbers.items()
            if dtype in used_types
        ]

        def canonicalize(text: Column, field: Column) -> Column:
            cases = [
                (field["type_no"] == idx, dtype.canonical(text))
                for dtype, idx in indexed_types
            ]
            return case_when(cases).cast("string")

        return F.zip_with(texts, fields_col, canonicalize)


def table_error_reason() -> Column:
    """Return the reason an event cannot be applied regardless of its key value, or null.

    The events must be left-joined to their layouts.
    """
    is_update_or_delete = F.col("op").isin(UPDATE, REMOVE)
    return F.coalesce(
        F.col(REASON),
        F.when(F.col(TARGET).isNull(), "unknown_table"),
        F.when(is_update_or_delete & (F.size("_keys") == 0), "needs_key"),
    )


def build_typed_columns(
    table: TableDef, *, apply_defaults: bool = False
) -> list[Column]:
    """Build the ``stored_columns`` of ``table`` from ``_texts``.

    With ``apply_defaults``, nulls are replaced by the column's constant default, if it has one.
    """

    def convert_field(
        converter: Callable[[Column], Column], idx: int, field: ColumnDef
    ) -> Column:
        value = converter(F.col(TEXTS)[idx])
        if apply_defaults and field.constant_default is not None:
            value = F.coalesce(value, converter(F.lit(field.constant_default)))
        return value

    typed_cols = []
    for idx, (field, name, text_name) in enumerate(stored_columns(table)):
        typed_cols.append(convert_field(field.type.parse, idx, field).alias(name))
        if text_name:
            typed_cols.append(
                convert_field(field.type.canonical, idx, field).alias(text_name)
            )
    return typed_cols
