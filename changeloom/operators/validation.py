"""Validate incoming rows against the target schema before writing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    CharType,
    DataType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from changeloom.functions.columns import (
    any_of,
    quoted_col,
    columns,
    regexp_full_match,
    columns_except,
    require_columns,
)
from changeloom.operators.changelog import REASON, SplitResult


@dataclass(frozen=True)
class ColumnRule:
    """Validation constraints for one target column.

    ``source`` is the input column name, if it differs from ``name``. ``label`` identifies the
    column in the violation codes ``null_<label>``, ``long_<label>`` and ``bad_<label>``. A
    ``forbidden`` column is one where a reader reports its own errors, so it must be null.
    """

    name: str
    data_type: DataType
    required: bool = False
    forbidden: bool = False
    max_length: int | None = None
    source: str | None = None
    label: str | None = None

    @property
    def input_name(self) -> str:
        return self.source or self.name

    def field(self) -> StructField:
        return StructField(self.name, self.data_type, nullable=not self.required)

    def typed(self) -> Column:
        return quoted_col(self.input_name).try_cast(self.data_type)

    def faults(self, input_type: DataType) -> Iterator[tuple[str, Column]]:
        """Yield a (violation code, condition) pair per check. Conditions are never null."""
        value = quoted_col(self.input_name)
        label = self.label or self.name
        if self.required:
            yield f"null_{label}", value.isNull()
        if self.forbidden:
            yield f"bad_{label}", value.isNotNull()
        if self.max_length is not None:
            yield f"long_{label}", value.isNotNull() & (
                F.length(value) > self.max_length
            )
        if input_type != self.data_type:
            yield f"bad_{label}", value.isNotNull() & ~self._converts(input_type)

    def _converts(self, input_type: DataType) -> Column:
        """Return a condition that is true if the value can be cast to the target type.

        Decimal strings must fit the precision and scale as written, since a cast would trim and
        round them.
        """
        if isinstance(self.data_type, DecimalType) and isinstance(
            input_type, StringType
        ):
            integer_digits = self.data_type.precision - self.data_type.scale
            integer_pattern = f"[0-9]{{1,{integer_digits}}}" if integer_digits else "0"
            fraction_pattern = (
                f"(?:[.][0-9]{{1,{self.data_type.scale}}})?"
                if self.data_type.scale
                else ""
            )
            return regexp_full_match(
                quoted_col(self.input_name), f"-?{integer_pattern}{fraction_pattern}"
            )
        return self.typed().isNotNull()


def derive_column_rules(
    schema: StructType, keys: Sequence[str] = ()
) -> list[ColumnRule]:
    """Derive rules from a table's data types, NOT NULL constraints, keys and string lengths."""

    def build_rule(field: StructField) -> ColumnRule:
        required = not field.nullable or field.name in keys
        if isinstance(field.dataType, (CharType, VarcharType)):
            length = field.dataType.length
            return ColumnRule(field.name, StringType(), required, max_length=length)
        return ColumnRule(field.name, field.dataType, required)

    return [build_rule(field) for field in schema]


def _build_violation_checks(
    df: DataFrame, rules: Sequence[ColumnRule]
) -> list[tuple[str, Column]]:
    require_columns(df, [rule.input_name for rule in rules], "input")
    return [
        check
        for rule in rules
        for check in rule.faults(df.schema[rule.input_name].dataType)
    ]


def is_invalid(df: DataFrame, rules: Sequence[ColumnRule]) -> Column:
    """Return a condition that is true for rows violating at least one rule."""
    return any_of(condition for _, condition in _build_violation_checks(df, rules))


def split_rejects(df: DataFrame, rules: Sequence[ColumnRule]) -> SplitResult:
    """Split the input into valid rows, cast to the target types, and rejected rows.

    Rejected rows keep their original values and list all their violation codes. Columns without a
    rule, such as line numbers, pass through to both outputs.
    """
    checks = _build_violation_checks(df, rules)
    has_violation = any_of(condition for _, condition in checks)
    reasons = F.concat_ws(",", *[F.when(condition, code) for code, condition in checks])
    passthrough_cols = columns(columns_except(df, *[rule.input_name for rule in rules]))
    typed_cols = [rule.typed().alias(rule.name) for rule in rules]
    return SplitResult(
        accepted=df.where(~has_violation).select(*typed_cols, *passthrough_cols),
        rejected=df.where(has_violation).withColumn(REASON, reasons),
    )
