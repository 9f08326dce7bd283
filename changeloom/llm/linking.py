"""Verifies candidate texts and groups them, skipping pairs that are already connected.

Each block is first compared with itself, which takes linear work and connects most of a large
cluster of near-duplicates. After that, only *non-core* members, those outside their neighborhood's
largest component, are compared with other blocks. The number of blocks grows eightfold per round
until all are covered. The resulting groups match those of an all-pairs comparison.

A text is replicated for every block it is compared with, so shuffle volume is quadratic in
neighborhood size. The shuffle is therefore split into *passes*, each of which uses less space than
the corpus and releases it afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions.columns import union_all
from changeloom.llm.components import (
    LINK_SCHEMA,
    connected_components,
    merge_roots,
    build_star_edges,
)
from changeloom.llm.frames import TempTables, slice_bounds
from changeloom.llm.neighborhoods import (
    BlockSize,
    TileBatch,
    build_memberships,
    assign_block,
    to_tiles,
    iter_tile_batches,
)
from changeloom.llm.ragged import RaggedArray, cumulative_count
from changeloom.llm.words import compute_parity_bitmaps
from changeloom.operators.grouping import join_lookup

_PARITY_BITS = 1024
_PAIRS_AT_ONCE = 1 << 15
# Shuffle budget per pass, in bytes per corpus token. Each replica costs its text plus row overhead.
_TURN_BYTES_PER_TOKEN = 4
_FEWEST_TURN_BYTES = 64 << 20
_ROW_BYTES = 64


class Similarity(Protocol):
    """An exact test of whether two texts match."""

    def tokens(self, texts: pa.Array) -> RaggedArray:
        """Return the hashed tokens used to compare each text."""

    def most_unshared(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of unshared tokens for two matching texts of these sizes."""

    def links(self, tokens: np.ndarray, other_tokens: np.ndarray) -> bool:
        """Return whether the texts with these tokens meet the similarity threshold."""

    def linked(self, tokens: RaggedArray, pairs: np.ndarray) -> np.ndarray:
        """Return the result of ``links`` for each of the ``pairs`` of row indices."""


def similar_groups(
    candidates: DataFrame,
    similarity: Similarity,
    block: BlockSize,
    steps: TempTables,
    corpus_tokens: int = 0,
) -> DataFrame:
    """Return ``id`` and ``component`` for the ``candidates`` (``id``, ``hubs``, ``text``) that are
    connected to a lower id by verified matches. ``corpus_tokens`` only sets the size of a pass.
    """
    items = steps.store(
        candidates.dropDuplicates(["id"]).withColumn("size", F.octet_length("text"))
    )
    members = steps.store(build_memberships(items, block))
    own_block = assign_block(F.col("blocks"))
    texts = items.select("id", "text")
    bytes_per_pass = max(corpus_tokens * _TURN_BYTES_PER_TOKEN, _FEWEST_TURN_BYTES)
    find_edges = partial(
        _link_in_passes,
        texts=texts,
        similarity=similarity,
        at_once=bytes_per_pass,
        steps=steps,
    )
    block_edges = find_edges(
        members.withColumn("component", F.col("id")), own_block, F.array(own_block)
    )
    groups = connected_components(block_edges, steps)

    fanout = 1
    while (pending := members.where(F.col("blocks") > fanout)).count():
        fanout *= 8
        cross_edges = find_edges(
            *_plan_cross_block_comparisons(
                with_component(pending, groups), block, fanout, steps
            )
        )
        groups = connected_components(groups.union(cross_edges), steps)
    return groups


def with_component(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each row's ``component`` from ``groups``, defaulting to the row's own ``id``."""
    return rows.join(groups, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def _link_in_passes(
    members: DataFrame,
    own: Column,
    partners: Column,
    texts: DataFrame,
    similarity: Similarity,
    at_once: int,
    steps: TempTables,
) -> DataFrame:
    """Find edges by comparing the ``own`` block of materialized ``members`` with its ``partners``.
    Each tile belongs to one pass, and a pass shuffles at most roughly ``at_once`` bytes.
    """
    shuffle_bytes = (F.col("size").cast("long") + _ROW_BYTES) * F.size(partners)
    num_passes = (members.agg(F.sum(shuffle_bytes)).first()[0] or 0) // at_once + 1
    find_edges = partial(_link_tiles, similarity=similarity)

    def assign_pass(partner: Column) -> Column:
        return F.pmod(
            F.xxhash64("hub", F.least(own, partner), F.greatest(own, partner)),
            num_passes,
        )

    def run_pass(pass_index: int) -> DataFrame:
        pass_partners = F.filter(
            partners, lambda partner: assign_pass(partner) == pass_index
        )
        tiles = to_tiles(members, own, pass_partners, texts, "component")
        return steps.store(tiles.mapInArrow(find_edges, LINK_SCHEMA))

    return union_all([run_pass(pass_index) for pass_index in range(num_passes)])


def _plan_cross_block_comparisons(
    members: DataFrame, block: BlockSize, fanout: int, steps: TempTables
) -> tuple[DataFrame, Column, Column]:
    """Return the participating members (materialized), their own block and its partners, such that
    every non-core member is compared with ``fanout`` non-core blocks and ``fanout`` core blocks.

    Non-core blocks are numbered first, so the target blocks form a range around the first core one.
    """
    component_sizes = members.groupBy("hub", "component").agg(
        F.sum("share").alias("share")
    )
    hub_stats = component_sizes.groupBy("hub").agg(
        F.max(F.struct("share", "component"))["component"].alias("core"),
        block.count(F.max("share")).alias("core_blocks"),
        block.count(F.sum("share") - F.max("share")).alias("outer_blocks"),
    )
    in_core = F.col("component") == F.col("core")
    num_core = F.col("core_blocks")
    num_outer = F.col("outer_blocks")
    own_block = F.when(in_core, num_outer + assign_block(num_core)).otherwise(
        assign_block(num_outer)
    )
    first = F.greatest(num_outer - fanout, F.lit(0))
    last = num_outer + F.least(num_core, F.lit(fanout)) - 1
    partners = F.sequence(
        F.when(own_block >= first, 0).otherwise(first),
        F.when(in_core, num_outer - 1).otherwise(last),
    )
    active_members = join_lookup(
        members, hub_stats.where(num_outer > 0), ["hub"], "inner"
    ).where(own_block <= last)
    return steps.store(active_members), own_block, partners


def _link_tiles(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield only the edges needed to connect similar rows. The most likely pairs are verified
    first, and the rest only while their rows are still in different components."""
    for tiles in iter_tile_batches(batches):
        tokens = similarity.tokens(tiles.rows["text"])
        nodes, row_to_node = np.unique(tiles.rows["component"], return_inverse=True)
        pairs = _find_candidate_pairs(tiles, tokens, similarity)
        roots, limit = np.arange(len(nodes)), 1
        while len(pairs := pairs[np.not_equal(*roots[row_to_node[pairs]].T)]):
            is_selected = cumulative_count(roots[row_to_node[pairs[:, 0]]]) < limit
            selected = pairs[is_selected]
            pairs = pairs[~is_selected]
            limit = limit * 4
            roots = merge_roots(
                roots, *row_to_node[selected[similarity.linked(tokens, selected)]].T
            )
        yield build_star_edges(nodes, roots)


def _find_candidate_pairs(
    tiles: TileBatch, tokens: RaggedArray, similarity: Similarity
) -> np.ndarray:
    """Return the pairs of rows that may match, most likely first.

    Each token flips one bit of its row's parity bitmap, so the Hamming distance between two bitmaps
    is a lower bound on the number of unshared tokens. The filter has no false negatives.
    """
    parity = compute_parity_bitmaps(tokens, _PARITY_BITS)
    row, sizes = np.arange(len(tokens)), tokens.sizes
    tile = np.repeat(np.arange(len(tiles.starts)), tiles.ends - tiles.starts)
    first_partner = np.where(tiles.has_two_blocks[tile], tiles.middles[tile], row + 1)
    partner_count = np.where(
        row < tiles.middles[tile], tiles.ends[tile] - first_partner, 0
    )
    chunks = []
    for start, end in slice_bounds(partner_count, _PAIRS_AT_ONCE):
        partners = RaggedArray.ranges(
            first_partner[start:end], partner_count[start:end]
        )
        left = partners.owners + start
        right = partners.values
        hamming = np.bitwise_count(parity[left] ^ parity[right]).sum(
            axis=1, dtype=np.int64
        )
        min_unshared = np.maximum(hamming, np.abs(sizes[left] - sizes[right]))
        is_candidate = min_unshared <= similarity.most_unshared(
            sizes[left], sizes[right]
        )
        chunks.append(np.column_stack([left, right, min_unshared])[is_candidate])
    candidates = np.concatenate(chunks)
    return candidates[np.argsort(candidates[:, 2], kind="stable"), :2]
