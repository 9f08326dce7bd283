"""Check each deterministic job on full tables against its reference SQL or brute-force model."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from changeloom.jobs import (
    capture_sql,
    changelogs_sql,
    loads_sql,
    sizing_sql,
    streams_sql,
    wide_columns_sql,
)
from changeloom.jobs.registry import discover_jobs
from tests.models import capture, cells, conversions
from tests.support import assert_matches_sql, assert_rows_equal

JOBS = discover_jobs()
SQL_MODULES = [
    capture_sql,
    changelogs_sql,
    loads_sql,
    sizing_sql,
    streams_sql,
    wide_columns_sql,
]
REFERENCE_SQL = {
    n: getattr(m, n.upper()) for m in SQL_MODULES for n in JOBS if hasattr(m, n.upper())
}
REFERENCE_MODELS = {
    n: getattr(m, n)
    for m in (capture, cells, conversions)
    for n in JOBS
    if hasattr(m, n)
}


def assert_matches_reference(result_df, name: str, data_dir: str) -> None:
    if name in REFERENCE_SQL:
        assert_matches_sql(result_df, REFERENCE_SQL[name], data_dir)
    else:
        assert_rows_equal(result_df, REFERENCE_MODELS[name](data_dir))


def test_only_approximate_jobs_lack_a_reference():
    assert JOBS.keys() - REFERENCE_SQL.keys() - REFERENCE_MODELS.keys() == {
        "approx_capture_lag",
        "approx_changed_keys",
        "approx_hot_keys",
        "approx_load_split_points",
        "forecast_change_volume",
    }


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), REFERENCE_SQL[name], data_dir)


@pytest.mark.parametrize("name", REFERENCE_MODELS)
def test_job_matches_reference_model(spark, data_dir, name):
    assert_rows_equal(JOBS[name](spark, data_dir), REFERENCE_MODELS[name](data_dir))


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    "name",
    [
        "change_history_intervals",
        "changelog_audit",
        "encode_envelopes",
        "cluster_by_partition",
        "snapshot_chunk_ranges",
        "advance_gtid_set",
        "replay_after_gtid_set",
        "delete_newest_cell_version",
    ],
)
def test_key_slicing_does_not_change_job_result(spark, data_dir, name):
    assert_matches_reference(JOBS[name](spark, data_dir), name, data_dir)


STREAMED_LOGS = {
    "bulk_load_then_catch_up": "product_changes",
    "family_cell_sink": "account_changes",
    "flat_cell_sink": "meter_changes",
    "versioned_cell_sink": "meter_changes",
    "dynamic_cell_sink": "attribute_changes",
    "envelopes_to_cells": "change_envelopes",
}


@pytest.mark.parametrize(("name", "log"), STREAMED_LOGS.items())
def test_streaming_job_resumes_with_out_of_order_and_duplicate_input(
    spark, smallest_tables, tmp_path, name, log
):
    log_dir = tmp_path / "data" / f"{log}.parquet"
    log_dir.mkdir(parents=True)
    for table_path in Path(smallest_tables).glob("*.parquet"):
        if table_path.name != log_dir.name:
            log_dir.with_name(table_path.name).symlink_to(table_path)
    rows = pq.read_table(Path(smallest_tables) / log_dir.name)
    shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
    # The two batches overlap, so a sixth of the log is delivered twice.
    for batch_id, indices in enumerate(
        [shuffled_indices[: len(rows) // 2], shuffled_indices[len(rows) // 3 :]]
    ):
        pq.write_table(rows.take(indices), log_dir / f"{batch_id}.parquet")
        result_df = JOBS[name](spark, str(log_dir.parent), f"{tmp_path}/work")
    assert_matches_reference(result_df, name, smallest_tables)
