"""Tests for the physical plan properties that jobs need to scale to large inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from changeloom.jobs.registry import discover_jobs
from changeloom.operators.grouping import join_lookup
from changeloom.sinks.fan_out import repartition_for_write, write_partitioned
from tests.support import get_executed_plan, settings


@pytest.fixture
def plan_of(spark, smallest_tables):
    return lambda name: get_executed_plan(discover_jobs()[name](spark, smallest_tables))


@pytest.mark.parametrize(
    "name",
    [
        "compact_changes",
        "partial_update_rows",
        "table_as_of",
        "merge_shards_keep_source",
        "cells_to_rows",
    ],
)
def test_aggregations_shuffle_once_after_partial_aggregation(plan_of, name):
    post_shuffle, *pre_shuffle = plan_of(name).split("Exchange hashpartitioning")
    assert (
        len(pre_shuffle) == 1
        and "partial_max" in pre_shuffle[0]
        and "partial_max" not in post_shuffle
    )


@pytest.mark.parametrize(
    "name", ["decode_envelopes", "write_metrics", "schema_drift_report"]
)
def test_each_message_is_parsed_once(spark, plan_of, name):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        assert plan_of(name).count("parseJson(concat([") == 1


@pytest.mark.usefixtures("tiny_slices")
def test_second_scan_of_sliced_keys_does_not_recompute_first_scan(plan_of):
    plan = plan_of("change_history_intervals")
    assert "row_kind" not in plan and plan.count("Exchange hashpartitioning") <= 3


def test_serving_table_batch_is_parsed_once(spark, smallest_tables, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    discover_jobs()["envelopes_to_cells"](spark, smallest_tables)
    assert sum("_parsed" in plan for plan in plans) == 1


@pytest.mark.parametrize(
    "name", ["encode_cell_bytes", "cell_round_trip", "typed_rows_to_json"]
)
def test_conversions_do_not_use_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert "Python" not in plan and "Arrow" not in plan


def test_delete_by_key_prunes_columns_and_pushes_down_filter(spark, plan_of):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of("delete_by_key")
    assert "EqualTo(row_kind,DELETE)" in plan
    assert "struct<row_kind:string,product_id:bigint>" in plan


def test_lookup_join_splits_skewed_partition(spark):
    df = spark.range(60_000, numPartitions=6).withColumn(
        "key", F.expr("if(id % 3 = 0, id, -1)")
    )
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, large_input_conf):
        assert "skew=true" in get_executed_plan(
            join_lookup(df, df.groupBy("key").count(), ["key"])
        )


def test_partitioned_write_avoids_one_file_per_table_per_task(spark, tmp_path):
    df = spark.range(4000, numPartitions=8).withColumn("table_no", F.col("id") % 30)
    assert repartition_for_write(df, ["table_no"], 30) is df
    with settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        written_df = write_partitioned(
            repartition_for_write(df, ["table_no"], 30), f"{tmp_path}/out", ["table_no"]
        )
    assert len(written_df.inputFiles()) == 30 and written_df.count() == 4000
