"""Tests for partitioning and for estimate accuracy against exact results and holdout data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changeloom.jobs import sizing
from changeloom.operators import profiling
from changeloom.operators.forecast import forecast_hourly_volume
from tests.models.messages import events
from tests.support import make_df, read_ordered_log, stored

START = datetime(2025, 3, 3)
HOUR = timedelta(hours=1)
WEEK = timedelta(weeks=1)


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key = F.expr("CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END")
    (hot_key,) = profiling.find_hot_keys(
        spark.range(500_000).select(key.alias("key")), "key"
    ).collect()
    assert hot_key.key == -1 and abs(hot_key.approx_changes - 5000) <= 200


def has_rank_near(values: list[int], value: int, rank: float, tolerance: float) -> bool:
    count_lt = sum(v < value for v in values)
    count_le = sum(v <= value for v in values)
    return (
        count_lt < count_le
        and count_lt <= rank + tolerance
        and count_le >= rank - tolerance
    )


def test_split_points_partition_load_rows_evenly(spark, data_dir):
    load_rows = stored(data_dir, "product_loads")
    ids = [row.product_id for row in load_rows if row.product_id is not None]
    split_points = sizing.approx_load_split_points(spark, data_dir).collect()
    split_totals = [(row.split_no, row.total_rows) for row in split_points]
    assert split_totals == [(split_no, len(ids)) for split_no in range(1, 8)]
    for row in split_points:
        assert has_rank_near(
            ids, row.split_id, row.split_no * len(ids) / 8, len(ids) / 100 + 1
        )


def test_changed_key_estimates_are_within_five_percent(spark, data_dir):
    keys_by_day = defaultdict(list)
    for row in stored(data_dir, "product_changes"):
        if row.product_id is not None and row.row_kind != "UPDATE_BEFORE":
            keys_by_day[row.logged_at.date()].append(row.product_id)
    estimates = sizing.approx_changed_keys(spark, data_dir).collect()
    assert {row.log_day: row.received for row in estimates} == {
        day: len(keys) for day, keys in keys_by_day.items()
    }
    for row in estimates:
        exact_count = len(set(keys_by_day[row.log_day]))
        assert abs(row.approx_keys - exact_count) <= max(3, exact_count * 0.05)


def test_finds_all_hot_keys_with_counts_within_tolerance(spark, data_dir):
    counts = Counter(row.product_id for row in stored(data_dir, "product_changes"))
    del counts[None]
    total = counts.total()
    hot_keys = sizing.approx_hot_keys(spark, data_dir).collect()
    assert {key for key in counts if counts[key] >= total / 100} <= {
        row[0] for row in hot_keys
    }
    for key, estimate, reported_total in hot_keys:
        assert reported_total == total and counts[key] >= total / 200
        assert abs(estimate - counts[key]) <= math.ceil(total / 200)


def test_lag_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    lags = defaultdict(list)
    for event in events(data_dir):
        if event.op != "r" and None not in (
            event.captured_ms,
            event.source.get("ts_ms"),
        ):
            lags[event.name].append(event.captured_ms - event.source["ts_ms"])
    report = {
        row[:2]: row[2:] for row in sizing.approx_capture_lag(spark, data_dir).collect()
    }
    assert report.keys() == lags.keys()
    for table, (count, max_lag, *percentiles) in report.items():
        assert (count, max_lag) == (len(lags[table]), max(lags[table]))
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            assert has_rank_near(lags[table], value, quantile * count, count / 100 + 1)


def compute_forecast_errors(forecast, volumes: Counter) -> tuple[float, float]:
    """Return the total absolute errors of the forecast and of a same-hour mean baseline from prior weeks."""
    assert [(row.hour_start, row.actual_changes) for row in forecast] == [
        (hour, volumes[hour])
        for hour in (START + 3 * WEEK + i * HOUR for i in range(168))
    ]
    assert all(0 <= row.predicted_changes < math.inf for row in forecast)
    baseline = [
        sum(volumes[row.hour_start - n * WEEK] for n in (1, 2, 3)) / 3
        for row in forecast
    ]
    return (
        sum(abs(row.predicted_changes - row.actual_changes) for row in forecast),
        sum(
            abs(mean - row.actual_changes)
            for mean, row in zip(baseline, forecast, strict=True)
        ),
    )


def test_forecast_beats_baseline_on_holdout_week(spark, data_dir):
    rows = read_ordered_log(data_dir, "product_changes")
    volumes = Counter(
        row.logged_at.replace(minute=0, second=0, microsecond=0) for row in rows
    )
    error, baseline_error = compute_forecast_errors(
        sizing.forecast_change_volume(spark, data_dir).collect(), volumes
    )
    assert error < baseline_error


@pytest.mark.parametrize("one_off_burst", [0, 5000])
def test_forecast_preserves_weekly_spike_without_data_leakage(spark, one_off_burst):
    rates = np.tile(np.where(np.arange(168) == 50, 900, 12), 4)
    counts = np.random.default_rng(0).poisson(rates)
    counts[200] += one_off_burst
    volumes = Counter({START + i * HOUR: int(count) for i, count in enumerate(counts)})
    df = make_df(spark, "seq bigint, at timestamp_ntz", enumerate(volumes.elements()))
    forecast = forecast_hourly_volume(df, "seq", "at", START, 3).collect()
    error, baseline_error = compute_forecast_errors(forecast, volumes)
    assert error <= 1.05 * baseline_error
    train_df = df.where("at < TIMESTAMP_NTZ '2025-03-24 00:00:00'")
    train_only_forecast = forecast_hourly_volume(
        train_df, "seq", "at", START, 3
    ).collect()
    assert [row.predicted_changes for row in train_only_forecast] == [
        row.predicted_changes for row in forecast
    ]


def test_forecast_error_stays_near_baseline_after_trend_reversal(spark):
    counts = np.random.default_rng(0).poisson(np.repeat([60, 90, 120, 90], 168))
    volumes = Counter({START + i * HOUR: int(count) for i, count in enumerate(counts)})
    df = make_df(spark, "seq bigint, at timestamp_ntz", enumerate(volumes.elements()))
    forecast = forecast_hourly_volume(df, "seq", "at", START, 3).collect()
    error, baseline_error = compute_forecast_errors(forecast, volumes)
    assert error <= 1.1 * baseline_error
