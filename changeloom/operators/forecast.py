"""Forecast next week's hourly write volume from the preceding weeks.

Spark aggregates the log to one count per hour. A multiplicative model is fitted to those few
hundred counts: day-of-week level times hour-of-day seasonality times weekly trend. Residuals,
such as a weekly batch job, are retained to the extent that they recur and exceed the noise.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.columns import quoted_col
from changeloom.workspace import collect_metadata, create_metadata_df

_DAYS, _HOURS = 7, 24
_HOURS_PER_WEEK = _DAYS * _HOURS

# An hour is an outlier if its deviation from its median exceeds this multiple of the typical one.
_OUTLIER_THRESHOLD = 6

_TREND_SIGNIFICANCE_LEVEL = 0.05


def forecast_hourly_volume(
    df: DataFrame, seq: str, clock: str, start: datetime, training_weeks: int
) -> DataFrame:
    """Forecast the week that follows ``training_weeks`` weeks from ``start``.

    Volume is the count of distinct ``seq`` values per hour of the ``timestamp_ntz`` column
    ``clock``. Returns ``hour_start``, ``predicted_changes`` and, for comparison only,
    ``actual_changes``.
    """
    if training_weeks < 1:
        raise ValueError("the forecast needs at least one week to learn from")
    total_hours = (training_weeks + 1) * _HOURS_PER_WEEK
    training_hours = training_weeks * _HOURS_PER_WEEK
    start_ts = F.lit(start.isoformat()).cast("timestamp_ntz")
    one_hour = F.expr("INTERVAL '1' HOUR")
    in_range_df = df.where(
        (quoted_col(clock) >= start_ts)
        & (quoted_col(clock) < start_ts + one_hour * total_hours)
    )
    hour_no = F.call_function("div", quoted_col(clock) - start_ts, one_hour).alias(
        "hour_no"
    )
    hourly_df = in_range_df.groupBy(hour_no).agg(
        F.count_distinct(quoted_col(seq)).alias("volume")
    )
    volumes = np.zeros(total_hours, dtype=np.int64)
    for record in collect_metadata(hourly_df, "hours", total_hours):
        volumes[record["hour_no"]] = record["volume"]
    predictions = _forecast_next_week(
        volumes[:training_hours].reshape(training_weeks, _DAYS, _HOURS)
    ).ravel()
    forecast_df = create_metadata_df(
        df.sparkSession,
        (
            {
                "hour_no": idx,
                "actual_changes": volumes[idx],
                "predicted_changes": prediction,
            }
            for idx, prediction in enumerate(predictions, start=training_hours)
        ),
        "hour_no int, actual_changes bigint, predicted_changes double",
    )
    hour_start = (start_ts + one_hour * F.col("hour_no")).alias("hour_start")
    return forecast_df.select(hour_start, "actual_changes", "predicted_changes")


def _forecast_next_week(history: np.ndarray) -> np.ndarray:
    """Predict volumes of shape (weekday, hour) from a history of shape (week, weekday, hour)."""
    history = _replace_outliers(history)
    num_weeks = len(history)
    means = history.mean(axis=0)
    if num_weeks == 1 or not means.any():
        return means
    baseline = np.outer(means.sum(axis=1), means.sum(axis=0)) / means.sum()
    # The variance of a count is proportional to its mean; estimate the ratio across weeks.
    dispersion = history.var(axis=0, ddof=1).sum() / means.sum()
    noise_variance = dispersion * np.maximum(baseline, means) / num_weeks
    residual = means - baseline
    global_weight = _shrinkage_factor(
        (residual**2).sum(), dispersion * means.sum() / num_weeks
    )
    residual_weight = np.maximum(
        global_weight, _shrinkage_factor(residual**2, 3 * noise_variance)
    )
    # A few weeks of data cannot distinguish a trend from random drift, so cap the adjustment:
    # a spurious trend may cost no more than this fraction of the plain mean's error.
    max_adjustment = (
        _TREND_SIGNIFICANCE_LEVEL * np.abs(history - means).sum() / history.sum()
    )
    growth = np.clip(
        _estimate_growth_factor(history, dispersion),
        1 - max_adjustment,
        1 + max_adjustment,
    )
    return (baseline + residual_weight * residual) * growth


def _replace_outliers(history: np.ndarray) -> np.ndarray:
    """Replace spikes and outages with the median of the same hour across all weeks."""
    medians = np.median(history, axis=0)
    if len(history) < 3 or not medians.any():
        return history
    deviation = np.abs(history - medians) / np.sqrt(medians + 1)
    typical_deviation = np.median(deviation.max(axis=0)[medians > 0])
    return np.where(
        deviation > _OUTLIER_THRESHOLD * max(typical_deviation, 1), medians, history
    )


def _estimate_growth_factor(history: np.ndarray, dispersion: float) -> float:
    """Estimate next week's ratio to the average week from the median per-weekday trend."""
    num_weeks = len(history)
    daily_totals = history.sum(axis=2).astype(float)
    daily_totals = daily_totals[:, daily_totals.any(axis=0)]
    offsets = np.arange(num_weeks) - (num_weeks - 1) / 2
    relative_deviation = daily_totals / daily_totals.mean(axis=0) - 1
    slope = np.median(offsets @ relative_deviation) / (offsets @ offsets)
    residuals = np.median(relative_deviation - slope * offsets[:, None], axis=1)
    slope_variance = (
        dispersion * num_weeks / daily_totals.sum() + residuals @ residuals
    ) / (offsets @ offsets)
    return max(
        0.0,
        1
        + slope * _shrinkage_factor(slope**2, 9 * slope_variance) * (num_weeks + 1) / 2,
    )


def _shrinkage_factor(
    squared_effect: np.ndarray, noise_variance: np.ndarray
) -> np.ndarray:
    """Return the weight for an effect: 0 within the noise level, approaching 1 far above it."""
    return np.clip(1 - noise_variance / np.maximum(squared_effect, 1e-12), 0, 1)
