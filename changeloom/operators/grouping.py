"""Per-key aggregations and joins that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from changeloom.functions.columns import (
    quoted_col,
    columns,
    columns_except,
    require_columns,
)

_KEY_HASH = "_key_hash"


def group_by_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by ``keys`` for string or struct aggregates, which use sort-based aggregation.

    Spark's sort compares an eight-byte prefix of the first grouping column before comparing whole
    rows. Keys often share a prefix, so group by the key's hash first unless it is a single integer.
    """
    require_columns(rows, keys, "key")
    group_cols = columns(keys)
    if len(keys) > 1 or not isinstance(rows.schema[keys[0]].dataType, IntegralType):
        group_cols.insert(0, F.xxhash64(*group_cols).alias(_KEY_HASH))
    return rows.groupBy(*group_cols).agg(*aggregates).drop(_KEY_HASH)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column, **more: Column
) -> DataFrame:
    """Return the row with the highest ``order`` for each key, plus any aggregates in ``more``."""
    return _select_one_per_key(rows, keys, F.max_by, order, more)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column, **more: Column
) -> DataFrame:
    """Return the row with the lowest ``order`` for each key, plus any aggregates in ``more``."""
    return _select_one_per_key(rows, keys, F.min_by, order, more)


def _select_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order: Column,
    more: dict[str, Column],
) -> DataFrame:
    """Deduplicate with an aggregate, so each input partition shuffles at most one row per key."""
    selected_row = agg_func(
        F.struct(*columns(columns_except(rows, *keys))), order
    ).alias("_winner")
    aggregated_df = group_by_key(
        rows, keys, selected_row, *[agg.alias(name) for name, agg in more.items()]
    )
    output_cols = [
        quoted_col(name) if name in keys else F.col("_winner")[name].alias(name)
        for name in rows.columns
    ]
    return aggregated_df.select(*output_cols, *more)


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a lookup table with one row per key.

    Adaptive query execution broadcasts the lookup table if it is small, and otherwise splits the
    skewed partitions of ``rows``. Splitting requires both sides to come directly from a shuffle,
    which is not the case after an aggregate on the same keys. Adding a hash of the keys to the
    join keys forces a separate shuffle on each side.
    """
    key_hash = F.xxhash64(
        *[quoted_col(key).cast(rows.schema[key].dataType) for key in keys]
    )
    left = rows.withColumn(_KEY_HASH, key_hash)
    right = lookup_df.withColumn(_KEY_HASH, key_hash)
    return left.join(right, [_KEY_HASH, *keys], how).drop(_KEY_HASH)
