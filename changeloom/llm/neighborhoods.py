"""Co-locates items that share a hash bucket in tasks of bounded size.

The lowest id in a bucket is its *hub*, and all buckets with the same hub form a *neighborhood*.
Similar items share many buckets but few neighborhoods, so their content is shuffled only a few
times. A large neighborhood is hash-partitioned into *blocks*, and a *tile* is one block or a pair
of blocks. Item pairs exist only within their tile's task and are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions.columns import columns_except
from changeloom.llm.frames import SLICE_BYTES, SLICE_ROWS, row_sizes, slice_bounds
from changeloom.llm.ragged import run_starts
from changeloom.operators.grouping import join_lookup

_TILE_COLUMNS = ["hub", "low_block", "high_block"]


@dataclass(frozen=True)
class BlockSize:
    """Approximate row and byte limits for a block. These do not affect results."""

    rows: int = 512
    bytes: int = 2 << 20

    def share(self, size: Column) -> Column:
        """Return the weight, in block rows, of an item of ``size`` bytes."""
        weight = F.ceil(size / (self.bytes / self.rows))
        return F.greatest(F.lit(1), F.least(weight, F.lit(self.rows // 2)))

    def count(self, total_share: Column) -> Column:
        """Return the block count, over-partitioning mid-size neighborhoods to avoid stragglers."""
        min_blocks = F.least(F.ceil(total_share * 4 / self.rows), F.lit(8))
        return F.greatest(F.ceil(total_share / self.rows), min_blocks).cast("int")


def find_hubs(entries: DataFrame) -> DataFrame:
    """Return ``id`` and its sorted ``hubs`` for each id that shares a bucket with another.

    ``entries`` has one row per id and bucket; all columns other than ``id`` form the bucket key.
    """
    bucket_cols = columns_except(entries, "id")
    id_ranges = entries.groupBy(*bucket_cols).agg(
        F.min("id").alias("hub"), F.max("id").alias("last")
    )
    shared_buckets = id_ranges.where("hub != last").drop("last")
    members = join_lookup(entries, shared_buckets, bucket_cols, "inner")
    return members.groupBy("id").agg(F.sort_array(F.collect_set("hub")).alias("hubs"))


def merge_hubs(hub_lists: DataFrame) -> DataFrame:
    """Return one row per ``id`` with the sorted union of its ``hubs`` in ``hub_lists``."""
    merged = F.array_distinct(F.flatten(F.collect_list("hubs")))
    return hub_lists.groupBy("id").agg(F.sort_array(merged).alias("hubs"))


def build_memberships(items: DataFrame, block: BlockSize) -> DataFrame:
    """Explode ``hubs`` into rows of ``id``, ``size``, ``share``, ``hub`` and number of ``blocks``.

    A neighborhood is skipped if all its members have the same lowest hub and that hub is lower than
    its own, since they are already compared there.
    """
    share = block.share(F.col("size")).alias("share")
    min_hub = F.col("hubs")[0].alias("lowest")
    members = items.select("id", "size", share, min_hub, F.explode("hubs").alias("hub"))
    hubs = members.groupBy("hub").agg(
        block.count(F.sum("share")).alias("blocks"),
        ((F.min("lowest") < F.max("lowest")) | (F.max("lowest") == F.col("hub"))).alias(
            "needed"
        ),
    )
    return join_lookup(
        members.drop("lowest"), hubs.where("needed").drop("needed"), ["hub"], "inner"
    )


def assign_block(num_blocks: Column) -> Column:
    """Return a member's block index, hash-partitioning its neighborhood into ``num_blocks``."""
    return F.pmod(F.xxhash64("hub", "id"), num_blocks).cast("int")


def to_tiles(
    members: DataFrame,
    own_block: Column,
    partners: Column,
    content: DataFrame,
    *extra_cols: str,
) -> DataFrame:
    """Replicate each member's ``content`` and ``extra_cols`` to every tile that pairs its
    ``own_block`` with one of its ``partners``.

    The rows of a tile are contiguous, with those of the lower block (``is_low``) first.
    """
    assigned = members.select(
        "hub", "id", *extra_cols, own_block.alias("own"), partners.alias("partners")
    )
    replicated = join_lookup(assigned, content, ["id"], "inner").withColumn(
        "partner", F.explode("partners")
    )
    tiles = replicated.select(
        "hub",
        F.least("own", "partner").alias("low_block"),
        F.greatest("own", "partner").alias("high_block"),
        (F.col("own") <= F.col("partner")).alias("is_low"),
        *content.columns,
        *extra_cols,
    )
    return tiles.repartition(*_TILE_COLUMNS).sortWithinPartitions(
        *_TILE_COLUMNS, F.desc("is_low"), "id"
    )


@dataclass(frozen=True)
class TileBatch:
    """A batch of complete tiles. Tile ``i`` spans rows ``starts[i]`` to ``ends[i]``; its second
    block, if any, begins at ``middles[i]``."""

    rows: pa.RecordBatch
    starts: np.ndarray
    middles: np.ndarray
    ends: np.ndarray
    has_two_blocks: np.ndarray


def iter_tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TileBatch]:
    """Rebatch a partition of ``to_tiles`` output into bounded slices without splitting a tile."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*pending, batch])
        last_start = _tile_bounds(rows)[-2]
        yield from _slice_tiles(rows[:last_start])
        pending = rows[last_start:].to_batches()
    if pending:
        yield from _slice_tiles(pa.Table.from_batches(pending))


def _tile_bounds(rows: pa.Table) -> np.ndarray:
    is_tile_start = np.any(
        [run_starts(rows[name].to_numpy()) for name in _TILE_COLUMNS], axis=0
    )
    return np.append(np.flatnonzero(is_tile_start), rows.num_rows)


def _slice_tiles(rows: pa.Table) -> Iterator[TileBatch]:
    bounds = _tile_bounds(rows)
    starts, ends = bounds[:-1], bounds[1:]
    middles = starts + np.add.reduceat(
        rows["is_low"].to_numpy(), starts, dtype=np.int64
    )
    has_two_blocks = (rows["low_block"].to_numpy() != rows["high_block"].to_numpy())[
        starts
    ]
    sizes = np.add.reduceat(row_sizes(rows, SLICE_BYTES // SLICE_ROWS), starts)
    for first, last in slice_bounds(sizes, SLICE_BYTES):
        batch = rows[bounds[first] : bounds[last]].combine_chunks().to_batches()[0]
        offsets = [
            indices[first:last] - bounds[first] for indices in (starts, middles, ends)
        ]
        yield TileBatch(batch, *offsets, has_two_blocks[first:last])
