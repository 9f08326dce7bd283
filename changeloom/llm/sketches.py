"""Prune texts that cannot match within a neighborhood, before any text is shuffled.

Each token flips one bit of its text's sketch, so the Hamming distance between two sketches is a
lower bound on the number of unshared tokens. Pruning therefore produces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions.columns import union_all
from changeloom.llm.frames import TempTables, slice_bounds
from changeloom.llm.linking import Similarity
from changeloom.llm.neighborhoods import (
    TileBatch,
    merge_hubs,
    assign_block,
    iter_tile_batches,
)
from changeloom.llm.ragged import RaggedArray
from changeloom.llm.words import compute_parity_bitmaps
from changeloom.operators.grouping import join_lookup

SKETCH = ["sketch_0", "sketch_1", "sketch_2", "sketch_3"]
WIDE_SKETCH = "wide_sketch"

_BITS = 64 * len(SKETCH)
_WIDE_BITS = 2048
_WIDE_FROM_TOKENS = 176
_ROWS_AT_ONCE, _PAIRS_AT_ONCE = 1 << 13, 1 << 15
_MATRIX_FROM_ROWS, _BLOCKS_MET_AT_ONCE = 128, 4
_TILE_COLUMNS = ["hub", "low_block", "high_block"]


def compute_sketches(tokens: RaggedArray) -> np.ndarray:
    """Return a matrix with one row per text and one value per ``SKETCH`` column."""
    return compute_parity_bitmaps(tokens, _BITS).view(np.int64)


def compute_wide_sketches(tokens: RaggedArray) -> pa.Array:
    """Return the ``WIDE_SKETCH`` of each text too long for the narrow sketch; empty otherwise."""
    is_long = tokens.sizes >= _WIDE_FROM_TOKENS
    bitmaps = compute_parity_bitmaps(tokens.take(np.flatnonzero(is_long)), _WIDE_BITS)
    rows = RaggedArray.of_sizes(bitmaps.ravel(), is_long * bitmaps.shape[1])
    return rows.to_arrow(pa.large_binary()).cast(pa.binary())


def prune_hubs(
    items_df: DataFrame, similarity: Similarity, at_once: int, steps: TempTables
) -> DataFrame:
    """Run ``find_candidate_hubs`` on materialized ``items_df``, also pruning large neighborhoods.

    Hubs are processed in chunks of about ``at_once`` total members.
    """
    num_chunks = (items_df.agg(F.sum(F.size("hubs"))).first()[0] or 0) // at_once + 1
    results = []
    for chunk_index in range(num_chunks):
        chunk_hubs = F.expr(
            f"filter(hubs, hub -> pmod(hub, {num_chunks}) = {chunk_index})"
        )
        chunk_df = (
            items_df.withColumn("hubs", chunk_hubs) if num_chunks > 1 else items_df
        )
        with TempTables(items_df.sparkSession) as chunk_tables:
            large_hubs_df = chunk_tables.store(
                _find_large_neighborhoods(_explode_hubs(chunk_df))
            )
            hubs_df = find_candidate_hubs(chunk_df, similarity, large_hubs_df)
            if max_blocks := large_hubs_df.agg(F.max("blocks")).first()[0]:
                hubs_df = chunk_tables.store(hubs_df).select(
                    "id", F.explode("hubs").alias("hub")
                )
                small_hub_members_df = join_lookup(
                    hubs_df, large_hubs_df, ["hub"], "left_anti"
                ).select("id", "hub")
                large_hub_members_df = join_lookup(
                    _explode_hubs(chunk_df), large_hubs_df, ["hub"], "inner"
                )
                candidates_df = _prune_large_neighborhoods(
                    large_hub_members_df, max_blocks, similarity, chunk_tables
                )
                hubs_df = _collect_hubs_by_id(small_hub_members_df.union(candidates_df))
            results.append(steps.store(hubs_df))
    return merge_hubs(union_all(results)) if num_chunks > 1 else results[0]


def find_candidate_hubs(
    items_df: DataFrame, similarity: Similarity, large_hubs_df: DataFrame | None = None
) -> DataFrame:
    """Return each ``id`` with the sorted ``hubs`` where it may have a match, omitting IDs with none.

    ``items_df`` has ``id``, ``hubs``, the ``SKETCH`` columns, an optional ``WIDE_SKETCH``, ``size``
    (token count) and ``longest`` (maximum token count of a match). Neighborhoods too large for one
    task are not pruned. They are listed in ``large_hubs_df``, which is computed if not provided.
    """
    members_df = _explode_hubs(items_df)
    large_hubs_df = (
        _find_large_neighborhoods(members_df)
        if large_hubs_df is None
        else large_hubs_df
    )
    sized_df = join_lookup(members_df, large_hubs_df, ["hub"]).fillna(1, ["blocks"])
    block = assign_block(F.col("blocks"))
    candidates_df = _compare_blocks(
        sized_df.withColumn("kept", F.col("blocks") > 1),
        block,
        F.array(block),
        similarity,
    )
    return _collect_hubs_by_id(candidates_df)


def _sketch_column_names(df: DataFrame) -> list[str]:
    return ["id", "size", "longest", *SKETCH, *({WIDE_SKETCH} & set(df.columns))]


def _explode_hubs(items_df: DataFrame) -> DataFrame:
    return items_df.select(
        *_sketch_column_names(items_df), F.explode("hubs").alias("hub")
    )


def _count_blocks(row_count: Column) -> Column:
    return F.ceil(row_count / _ROWS_AT_ONCE).cast("int")


def _find_large_neighborhoods(members_df: DataFrame) -> DataFrame:
    return (
        members_df.groupBy("hub")
        .agg(_count_blocks(F.count("*")).alias("blocks"))
        .where("blocks > 1")
    )


def _collect_hubs_by_id(members_df: DataFrame) -> DataFrame:
    return members_df.groupBy("id").agg(
        F.sort_array(F.collect_set("hub")).alias("hubs")
    )


def _prune_large_neighborhoods(
    members_df: DataFrame, max_blocks: int, similarity: Similarity, steps: TempTables
) -> DataFrame:
    """Return ``id`` and ``hub`` for members of large neighborhoods that have a candidate match.

    Near-duplicates find a match within their own block. Only unmatched members (``loners``) are
    compared with all other blocks, a few blocks per round, so that space usage does not grow
    quadratically with neighborhood size.
    """
    own_block = assign_block(F.col("blocks"))
    is_matched = F.col("kept")
    matched_df = _compare_blocks(
        members_df.withColumn("kept", F.lit(False)),
        own_block,
        F.array(own_block),
        similarity,
    )
    matched_df = steps.store(matched_df)
    flagged_df = members_df.join(
        matched_df.withColumn("kept", F.lit(True)), ["id", "hub"], "left"
    )
    flagged_df = steps.store(flagged_df.fillna(False, ["kept"]))

    block_counts_df = flagged_df.groupBy("hub").agg(
        _count_blocks(F.count_if(~is_matched)).alias("loners"),
        _count_blocks(F.count_if(is_matched)).alias("others"),
    )
    pending_df = join_lookup(
        flagged_df, steps.store(block_counts_df.where("loners > 0")), ["hub"], "inner"
    )
    num_unmatched_blocks = F.col("loners")
    num_matched_blocks = F.col("others")
    block = F.when(
        is_matched, num_unmatched_blocks + assign_block(num_matched_blocks)
    ).otherwise(assign_block(num_unmatched_blocks))
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_matched, num_unmatched_blocks).otherwise(
            num_unmatched_blocks + num_matched_blocks
        )
        - 1,
    )
    num_rounds = max_blocks // _BLOCKS_MET_AT_ONCE + 1

    def run_round(round_index: int) -> DataFrame:
        round_partners = F.filter(
            partner_blocks,
            lambda partner: (block + partner) % num_rounds == round_index,
        )
        return steps.store(
            _compare_blocks(pending_df, block, round_partners, similarity).distinct()
        )

    return union_all([matched_df, *map(run_round, range(num_rounds))])


def _compare_blocks(
    members_df: DataFrame,
    own_block: Column,
    partner_blocks: Column,
    similarity: Similarity,
) -> DataFrame:
    """Return ``id`` and ``hub`` for members that are already flagged ``kept``, or that have a
    candidate match when ``own_block`` is compared with ``partner_blocks``."""
    exploded_df = members_df.withColumn("own", own_block).withColumn(
        "partner", F.explode(partner_blocks)
    )
    tiles_df = exploded_df.select(
        *_sketch_column_names(members_df),
        "hub",
        "kept",
        F.least("own", "partner").alias("low_block"),
        F.greatest("own", "partner").alias("high_block"),
        (F.col("own") <= F.col("partner")).alias("is_low"),
    )
    sorted_df = tiles_df.repartition(*_TILE_COLUMNS).sortWithinPartitions(
        *_TILE_COLUMNS, F.desc("is_low"), "size"
    )
    return sorted_df.mapInArrow(
        partial(_prune_tiles, similarity=similarity), "id long, hub long"
    )


def _prune_tiles(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for tiles in iter_tile_batches(batches):
        sizes = tiles.rows["size"].to_numpy()
        keep_mask = np.array(tiles.rows["kept"])
        sketch_parts = [tiles.rows[name].to_numpy().view(np.uint64) for name in SKETCH]
        wide_sketches, wide_index = _wide_sketch_matrix(tiles.rows)
        for left, right in _iter_candidate_pairs(
            tiles, sketch_parts, keep_mask, similarity
        ):
            distances = np.zeros(len(left), np.uint16)
            for part in sketch_parts:
                distances += np.bitwise_count(part.take(left) ^ part.take(right))
            max_distances = similarity.most_unshared(sizes[left], sizes[right])
            close_pairs = np.flatnonzero(distances <= max_distances)
            wide_pairs = close_pairs[
                (wide_index[left[close_pairs]] >= 0)
                & (wide_index[right[close_pairs]] >= 0)
            ]
            diff_bits = (
                wide_sketches[wide_index[left[wide_pairs]]]
                ^ wide_sketches[wide_index[right[wide_pairs]]]
            )
            distances[wide_pairs] = np.bitwise_count(diff_bits).sum(axis=1)
            close_pairs = close_pairs[
                distances[close_pairs] <= max_distances[close_pairs]
            ]
            keep_mask[left[close_pairs]] = keep_mask[right[close_pairs]] = True
        yield tiles.rows.select(["id", "hub"]).filter(keep_mask)


def _wide_sketch_matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of the wide sketches and each row's index into it, or -1 if it has none."""
    if WIDE_SKETCH not in batch.schema.names:
        return np.zeros((0, 0), np.uint64), np.full(batch.num_rows, -1)
    wide_sketches = RaggedArray.of_texts(batch[WIDE_SKETCH])
    indices = np.where(
        wide_sketches.sizes > 0, wide_sketches.offsets[:-1] * 8 // _WIDE_BITS, -1
    )
    return wide_sketches.values.view(np.uint64).reshape(-1, _WIDE_BITS // 64), indices


def _iter_candidate_pairs(
    tiles: TileBatch,
    sketch_parts: list[np.ndarray],
    keep_mask: np.ndarray,
    similarity: Similarity,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of row indices with compatible sizes. Large tiles are prefiltered with a much
    faster matrix comparison that drops pairs that are too distant or both already in ``keep_mask``.
    """
    range_starts, range_ends = _partner_ranges(tiles)
    tile_sizes = tiles.ends - tiles.starts
    max_sizes = tiles.rows["longest"].to_numpy()
    is_large = tile_sizes >= _MATRIX_FROM_ROWS
    has_unmatched = np.logical_or.reduceat(~keep_mask, tiles.starts)
    pair_counts = (range_ends - range_starts) * np.repeat(
        has_unmatched & ~is_large, tile_sizes
    )
    for start, end in slice_bounds(pair_counts, _PAIRS_AT_ONCE):
        partners = RaggedArray.ranges(range_starts[start:end], pair_counts[start:end])
        yield partners.owners + start, partners.values

    max_distances = np.minimum(
        similarity.most_unshared(max_sizes, max_sizes), 255
    ).astype(np.uint8)
    for tile in np.flatnonzero(has_unmatched & is_large):
        for start in range(
            tiles.starts[tile], tiles.middles[tile], _MATRIX_FROM_ROWS // 2
        ):
            left_rows = slice(
                start, min(start + _MATRIX_FROM_ROWS // 2, tiles.middles[tile])
            )
            right_rows = slice(range_starts[start], range_ends[left_rows.stop - 1])
            if keep_mask[left_rows].all() and keep_mask[right_rows].all():
                continue
            distances = sum(
                np.bitwise_count(part[left_rows, None] ^ part[right_rows])
                for part in sketch_parts
            )
            is_close = (distances <= max_distances[left_rows, None]) & ~(
                keep_mask[left_rows, None] & keep_mask[right_rows]
            )
            left, right = np.divmod(np.flatnonzero(is_close), max(is_close.shape[1], 1))
            left = left + start
            right = right + right_rows.start
            in_range = (range_starts[left] <= right) & (right < range_ends[left])
            yield left[in_range], right[in_range]


def _partner_ranges(tiles: TileBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the range each row must be compared with: the later rows of its
    own block, or the rows of its tile's second block, restricted to compatible sizes.
    """
    sizes, max_sizes = (tiles.rows[name].to_numpy() for name in ("size", "longest"))
    tile_index = np.repeat(np.arange(len(tiles.starts)), tiles.ends - tiles.starts)
    row_index = np.arange(len(tile_index))
    is_cross_block = tiles.has_two_blocks[tile_index]
    is_high = row_index >= tiles.middles[tile_index]
    own_prefix = (2 * tile_index + is_high) << 40
    partner_prefix = (2 * tile_index + is_cross_block) << 40
    starts = np.where(
        is_cross_block,
        np.searchsorted(own_prefix + max_sizes, partner_prefix + sizes),
        row_index + 1,
    )
    return starts, np.where(
        is_high,
        starts,
        np.searchsorted(own_prefix + sizes, partner_prefix + max_sizes, "right"),
    )
