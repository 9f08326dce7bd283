"""Resolve unversioned deletes, which remove only the highest version present at the time.

That version depends on all earlier mutations of the cell, so the cell has to be replayed. A small
cell is replayed in one piece. A large one is range-partitioned by version into blocks, which are
replayed in parallel. Each delete is assigned to the highest block that may be non-empty according
to counts, and is reassigned to the next lower block if that block turns out to be empty. Extra
deletes can only remove versions from a block, so a delete never has to move back up. Once no
delete is reassigned, the result is identical to a sequential replay.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.operators.block_balance import estimate_delete_blocks
from changeloom.operators.cells import CELL, VERSION
from changeloom.operators.changelog import OP, SEQ, UPSERT, is_upsert, log_order
from changeloom.operators.grouping import join_lookup
from changeloom.operators.ordered import SLICE, WHOLE_KEY, KeySlicer
from changeloom.workspace import IterationCheckpointer, materialize

_BLOCK_KEYS = (*CELL, SLICE)
_STEP_COLUMNS = (*_BLOCK_KEYS, SEQ, OP, VERSION)


def resolve_delete_versions(mutations: DataFrame) -> DataFrame:
    """Fill in the version that each unversioned delete removes, dropping those that match none."""
    has_version = F.col(VERSION).isNotNull()
    versioned_df = mutations.where(has_version)
    deletes = mutations.where(~has_version).select(*CELL, SEQ, OP).distinct()
    slicer = KeySlicer(versioned_df, CELL, [VERSION])
    writes = slicer.assign(versioned_df).select(*_STEP_COLUMNS)
    if slicer.has_hot_copies:
        writes = writes.distinct()
    if slicer.cuts_any_key:
        result_df = _replay_until_converged(writes, deletes, slicer.slice_count)
    else:
        result_df = _replay_blocks(writes, deletes.withColumn(SLICE, F.lit(WHOLE_KEY)))
    return versioned_df.unionByName(
        result_df.where(has_version).drop(SLICE), allowMissingColumns=True
    )


def _replay_until_converged(
    writes: DataFrame, deletes: DataFrame, block_count: int
) -> DataFrame:
    """Replay, then reassign unmatched deletes and replay the affected blocks until convergence."""
    is_sliced = F.col(SLICE) != WHOLE_KEY
    is_unmatched = F.col(VERSION).isNull()
    first_writes = (
        writes.where(is_sliced)
        .groupBy(*_BLOCK_KEYS)
        .agg(F.min(log_order()).alias("opened"))
    )
    blocks = materialize(
        first_writes.groupBy(*CELL).agg(
            F.collect_list(F.struct(SLICE, "opened")).alias("_blocks")
        )
    )
    sliced_deletes, unsliced_deletes = (
        join_lookup(deletes, blocks, CELL, how) for how in ("left_semi", "left_anti")
    )
    mutations = writes.where(is_sliced & is_upsert()).unionByName(
        sliced_deletes, allowMissingColumns=True
    )
    estimated_df = materialize(
        estimate_delete_blocks(materialize(mutations), block_count)
    )
    assigned_deletes = estimated_df.unionByName(
        unsliced_deletes.withColumn(SLICE, F.lit(WHOLE_KEY))
    )
    checkpointer = IterationCheckpointer()
    result_df = checkpointer.store(_replay_blocks(writes, assigned_deletes))
    while not (
        reassigned_df := _move_deletes_to_lower_block(
            result_df.where(is_sliced & is_unmatched), blocks
        )
    ).isEmpty():
        affected_blocks = reassigned_df.select(*_BLOCK_KEYS).distinct()
        matched_df = result_df.where(~is_unmatched)
        assigned_deletes = matched_df.join(
            affected_blocks, list(_BLOCK_KEYS), "left_semi"
        ).unionByName(reassigned_df)
        unaffected_df = matched_df.join(affected_blocks, list(_BLOCK_KEYS), "left_anti")
        result_df = checkpointer.store(
            unaffected_df.unionByName(_replay_blocks(writes, assigned_deletes))
        )
    return result_df


def _move_deletes_to_lower_block(deletes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Reassign each delete to the highest block below its current one that has an earlier write."""
    candidates = F.filter(
        "_blocks",
        lambda block: (block[SLICE] < F.col(SLICE)) & (block["opened"] < log_order()),
    )
    target_block = F.array_max(candidates[SLICE])
    reassigned_df = (
        join_lookup(deletes, blocks, CELL)
        .withColumn(SLICE, target_block)
        .drop("_blocks")
    )
    return reassigned_df.where(F.col(SLICE).isNotNull())


def _replay_blocks(writes: DataFrame, assigned_deletes: DataFrame) -> DataFrame:
    """Return each assigned delete with the version it removes from its block, or null if none."""
    affected_writes = join_lookup(
        writes,
        assigned_deletes.select(*_BLOCK_KEYS).distinct(),
        _BLOCK_KEYS,
        "left_semi",
    )
    mutations = affected_writes.unionByName(
        assigned_deletes.withColumn(VERSION, F.lit(None).cast("long"))
    )

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block = None
        live_versions = set()
        max_heap = []
        for batch in batches:
            deleted_versions = []
            column_values = [
                batch[name].to_pylist() for name in (OP, VERSION, *_BLOCK_KEYS)
            ]
            for op, version, *block in zip(*column_values, strict=True):
                if block != current_block:
                    current_block = block
                    live_versions = set()
                    max_heap = []
                if op == UPSERT:
                    if version not in live_versions:
                        heapq.heappush(max_heap, -version)
                    live_versions.add(version)
                    continue
                if version is None:
                    while max_heap and -max_heap[0] not in live_versions:
                        heapq.heappop(max_heap)
                    version = -heapq.heappop(max_heap) if max_heap else None
                    deleted_versions.append(version)
                live_versions.discard(version)
            delete_batch = batch.filter(batch[VERSION].is_null()).drop_columns(VERSION)
            yield delete_batch.append_column(
                VERSION, pa.array(deleted_versions, pa.int64())
            )

    sorted_df = (
        mutations.select(*_STEP_COLUMNS)
        .repartition(*_BLOCK_KEYS)
        .sortWithinPartitions(*_BLOCK_KEYS, SEQ, OP)
    )
    return sorted_df.mapInArrow(replay_partition, sorted_df.schema.toNullable())
