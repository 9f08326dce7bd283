"""Helpers for referencing columns whose names come from a catalog or a caller."""

from __future__ import annotations

import operator
import string
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the top-level column with the literal name ``name``."""
    return F.col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    return [quoted_col(name) for name in names]


def as_column(value: str | Column) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return quoted_col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(names: Iterable[str]) -> Column:
    """Check that all of the named columns are non-null."""
    return all_of(quoted_col(name).isNotNull() for name in names)


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(otherwise) if expr is None else expr.otherwise(otherwise)


def exact_cast(value: Column, data_type: str) -> Column:
    """Cast ``value`` to ``data_type``, failing the job if the cast is lossy or invalid."""
    converted = value.try_cast(data_type)
    error_message = F.concat(value.cast("string"), F.lit(f" does not fit {data_type}"))
    return F.when(converted.eqNullSafe(value), converted).otherwise(
        F.raise_error(error_message)
    )


def regexp_full_match(text: Column, pattern: str) -> Column:
    """Check whether the regular expression matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ascii_upper(text: Column) -> Column:
    """Uppercase only ASCII letters, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def columns_except(rows: DataFrame, *excluded: str) -> list[str]:
    return [name for name in rows.columns if name not in excluded]


def require_columns(rows: DataFrame, names: Iterable[str], role: str) -> None:
    """Raise ``ValueError`` at plan time if columns are missing, citing their ``role``."""
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise ValueError(f"unknown {role} column: {', '.join(missing)}")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it repeatedly."""
    return F.transform(F.array(value), func)[0]


def with_columns_once(rows: DataFrame, **expressions: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter that references it. It does not
    inline generator output, so the expressions are wrapped in a single-row generator.
    """
    fields = [expr.alias(name) for name, expr in expressions.items()]
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name as a balanced tree; a long chain takes quadratic time to analyze."""
    if len(dfs) == 1:
        return dfs[0]
    if not dfs:
        raise ValueError("there is nothing to union")
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:]))
