"""Profiling metrics for sizing a sink, computed with bounded-memory sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.columns import quoted_col
from changeloom.operators.changelog import SEQ
from changeloom.plans.routing import DB, TABLE
from changeloom.sources.envelopes import is_log_event

# 2^15 registers estimate a distinct count with a standard error of about 0.6%.
_DISTINCT_SKETCH_BITS = 15
_TRACKED_PER_REPORTED_KEY = 50
_LAG_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
_PERCENTILE_ACCURACY = 2000


def count_changed_keys_per_day(
    changes: DataFrame, keys: list[str], timestamp_col: str
) -> DataFrame:
    """Return the change count (``received``) and approximate distinct key count per ``log_day``."""
    sketch = F.hll_sketch_agg(F.xxhash64(*keys), _DISTINCT_SKETCH_BITS)
    return changes.groupBy(quoted_col(timestamp_col).cast("date").alias("log_day")).agg(
        F.count("*").alias("received"),
        F.hll_sketch_estimate(sketch).alias("approx_keys"),
    )


def find_hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Return every key that accounts for at least ``min_share`` of the rows.

    Keys below the threshold may be included, but never those below half of it. Uses a single pass
    with a frequent-items sketch, whose count error is under 4% of the threshold.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError("the share must be between 0.0001 and 1")
    top_k = math.ceil(2 / min_share)
    max_tracked = F.lit(top_k * _TRACKED_PER_REPORTED_KEY)
    summary = df.where(quoted_col(key).isNotNull()).agg(
        F.call_function(
            "approx_top_k", quoted_col(key), F.lit(top_k), max_tracked
        ).alias("top"),
        F.count("*").alias("total_changes"),
    )
    top_keys = summary.select(
        F.inline("top").alias(key, "approx_changes"), "total_changes"
    )
    return top_keys.where(
        F.col("approx_changes") >= 0.75 * min_share * F.col("total_changes")
    )


def compute_capture_lag(events: DataFrame) -> DataFrame:
    """Return the count, maximum and percentiles of commit-to-capture lag for each table."""
    lag = F.try_subtract("captured_ms", "commit_ms").alias("lag")
    lags = events.where(is_log_event()).select(SEQ, DB, TABLE, lag).distinct()
    percentiles = F.percentile_approx(
        "lag", list(_LAG_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    table_stats = lags.groupBy(DB, TABLE).agg(
        F.count("lag").alias("event_count"),
        F.max("lag").alias("max_lag_ms"),
        *[percentiles[i].alias(name) for i, name in enumerate(_LAG_PERCENTILES)],
    )
    return table_stats.where(F.col("event_count") > 0)
