"""Estimates the version block that each latest-version delete targets in a cell with many versions.

If every put added a version, counting would be exact: a delete targets the highest block whose
puts so far outnumber the deletes assigned to it. An overwriting put, or a delete of a specific
version, leaves a block with fewer versions, so the estimate is an upper bound on the true block.

The cell's log is partitioned into periods. Each period is first simulated from an empty state to
summarize its effect on any starting counts. A prefix scan over these summaries gives the actual
starting counts, and all periods are then simulated again in parallel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeloom.operators.cells import CELL, VERSION
from changeloom.operators.changelog import DELETE, OP, SEQ
from changeloom.operators.ordered import SLICE, KeySlicer

_PERIOD_KEYS = [*CELL, "_period"]


def estimate_delete_blocks(steps: DataFrame, block_count: int) -> DataFrame:
    """Return the deletes in ``steps`` that may match a version, with their estimated ``_slice``.

    ``steps`` is a materialized table of puts (``_slice`` below ``block_count``) and deletes (null
    ``_slice``). The helper functions are nested so that executors do not need to import them.
    """
    periods = KeySlicer(steps, CELL, [SEQ]).assign(
        steps.withColumnRenamed(SLICE, "_block")
    )
    periods = periods.withColumnRenamed(SLICE, "_period")
    period_keys = list(_PERIOD_KEYS)
    delete_keys = [*CELL, SEQ]

    def sort_and_deduplicate(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """Return sorted, deduplicated steps and their levels: 0 for deletes, block + 1 for puts."""
        rows = rows.sort_by("_step")
        levels = rows["_block"].fill_null(-1).to_numpy() + 1
        # Among puts of the same version with no delete between them, only the first can add it.
        dedup_keys = np.column_stack(
            [np.cumsum(levels == 0), levels, rows[VERSION].fill_null(0)]
        )
        first_indices = np.sort(np.unique(dedup_keys, axis=0, return_index=True)[1])
        return rows.take(first_indices), levels[first_indices]

    def simulate_deletes(levels: np.ndarray, start_counts: np.ndarray) -> np.ndarray:
        """Return the level each delete targets, or 0 if none, by bisecting the level range."""
        target_levels = np.zeros(len(levels), np.int64)
        ranges = [(0, len(start_counts), np.arange(len(levels)))]
        while ranges:
            low, high, indices = ranges.pop()
            is_delete = levels[indices] == 0
            middle = (low + high) // 2
            if middle == low:
                target_levels[indices] = low
            elif is_delete.any():
                is_upper = levels[indices] >= middle
                balance = start_counts[middle:high].sum() + np.cumsum(
                    is_upper.astype(int) - is_delete
                )
                shortfall = np.minimum.accumulate(np.minimum(balance, 0))
                is_upper |= is_delete & (np.diff(shortfall, prepend=0) == 0)
                ranges += [
                    (middle, high, indices[is_upper]),
                    (low, middle, indices[~is_upper]),
                ]
        return target_levels[levels == 0]

    def summarize_period(rows: pa.Table) -> pa.Table:
        """Compute puts minus deletes, and remaining puts, as suffix sums over the blocks."""
        rows, levels = sort_and_deduplicate(rows)
        puts = np.bincount(levels, minlength=block_count + 1)
        remaining = puts - np.bincount(
            simulate_deletes(levels, np.zeros_like(puts)), minlength=len(puts)
        )
        net, remaining = (
            np.cumsum(counts[::-1])[-2::-1] for counts in (puts, remaining)
        )
        summary = rows.select(period_keys)[:1].append_column(
            "net", pa.array([net - puts[0]])
        )
        return summary.append_column("left", pa.array([remaining]))

    def assign_blocks(rows: pa.Table, period_starts: pa.Table) -> pa.Table:
        rows, levels = sort_and_deduplicate(rows)
        period_starts = period_starts.sort_by("_block")
        start_counts = np.zeros(block_count + 1, np.int64)
        start_counts[period_starts["_block"].to_numpy() + 1] = -np.diff(
            period_starts["held"].to_numpy(), append=0
        )
        target_levels = simulate_deletes(levels, start_counts)
        deletes = rows.select(delete_keys).filter(levels == 0)
        return deletes.append_column(
            SLICE, pa.array(target_levels - 1, pa.int32())
        ).filter(target_levels > 0)

    step_number = F.row_number().over(Window.partitionBy(*period_keys).orderBy(SEQ, OP))
    by_period = periods.withColumn("_step", step_number).groupBy(*period_keys)
    counts_schema = StructType.fromDDL("net array<long>, left array<long>")
    summaries = by_period.applyInArrow(
        summarize_period, StructType([*periods[period_keys].schema, *counts_schema])
    )
    blocks = steps.groupBy(*CELL).agg(F.collect_set(SLICE).alias("_blocks"))
    period_starts = _compute_starting_counts(summaries.join(blocks, list(CELL)))
    cogrouped = by_period.cogroup(period_starts.groupBy(*period_keys))
    schema = steps.select(*delete_keys, SLICE).schema
    return cogrouped.applyInArrow(assign_blocks, schema).withColumn(OP, F.lit(DELETE))


def _compute_starting_counts(summaries: DataFrame) -> DataFrame:
    """Compute ``held``, the number of versions at or above each block at the start of each period.

    A period maps a count to ``max(count + net, left)``. Unrolling this recurrence gives the
    maximum, over all earlier periods, of that period's ``left`` plus the ``net`` of those since.
    """
    block = F.col("_block")
    rows = summaries.withColumn("_block", F.explode("_blocks")).select(
        *_PERIOD_KEYS,
        block,
        F.col("net")[block].alias("net"),
        F.col("left")[block].alias("left"),
    )
    period_window = Window.partitionBy(*CELL, block).orderBy("_period")
    preceding_window = period_window.rowsBetween(Window.unboundedPreceding, -1)
    running_total = F.col("total")
    start_count = (
        F.max(F.col("left") - running_total).over(preceding_window)
        + running_total
        - F.col("net")
    )
    with_totals = rows.withColumn("total", F.sum("net").over(period_window))
    return with_totals.select(
        *_PERIOD_KEYS, block, F.zeroifnull(start_count).alias("held")
    )
