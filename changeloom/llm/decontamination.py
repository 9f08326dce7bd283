"""Detects benchmark items in documents using size-partitioned MinHash LSH.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that
contains it. Items are therefore partitioned by size, as in LSH Ensemble (Zhu et al., 2016), and
each partition splits documents into windows of its own size. Within a partition, the containment
threshold then gives a known collision probability, which determines the number of minhashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.columns import union_all
from changeloom.llm.frames import (
    map_slices,
    select_by_name,
    sanitize_text,
    store,
    select_texts,
)
from changeloom.llm.ragged import RaggedArray, intersection_size
from changeloom.llm.words import (
    compute_minhashes,
    tokenize_normalized,
    generate_minhash_multipliers,
    build_shingles,
)
from changeloom.operators.grouping import join_lookup


@dataclass(frozen=True)
class Containment:
    """A document contains an item if it has at least ``percent`` of the item's distinct shingles,
    in any position. ``miss_chance`` bounds the false negative probability for such a pair.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_chance: float = 1e-6


class _SizePartition:
    """MinHash index of the items whose shingle count is in ``(window / 2, window]``."""

    def __init__(
        self,
        item_indices: np.ndarray,
        shingle_sets: RaggedArray,
        window: int,
        rule: Containment,
    ):
        self.items = item_indices
        self.sets = shingle_sets
        self._window = window
        # A minhash collides if the item's min shingle is in the document and is its window's min.
        min_size = shingle_sets.sizes.min()
        collision_prob = rule.percent / 100 * min_size / (min_size + window)
        num_hashes = math.ceil(
            math.log(rule.miss_chance) / math.log(1 - collision_prob)
        )
        signatures = compute_minhashes(shingle_sets, num_hashes).T
        self._owners = np.argsort(signatures, axis=1).astype(np.int32)
        self._values = np.take_along_axis(signatures, self._owners, axis=1)
        # A prefilter on the low bits of the minhashes rejects most lookups early.
        self._mask = np.uint32((1 << min(signatures.size.bit_length() + 6, 24)) - 1)
        self._may_hold = np.zeros(self._mask + 1, bool)
        self._may_hold[signatures & self._mask] = True

    def candidates(self, doc_shingles: RaggedArray) -> np.ndarray:
        """Return distinct (document index, ``sets`` index) pairs that collide in any window."""
        windows = RaggedArray.ranges(0, -(-doc_shingles.sizes // self._window))
        doc_indices = windows.owners
        window_starts = (
            doc_shingles.offsets[doc_indices] + windows.values * self._window
        )
        last_positions = doc_shingles.offsets[doc_indices + 1] - 1
        positions = np.minimum(
            window_starts + np.arange(self._window)[:, None], last_positions
        )
        window_shingles = doc_shingles.values.astype(np.uint32)[positions]
        pairs = []
        for table, multiplier in enumerate(
            generate_minhash_multipliers(len(self._values))
        ):
            minhashes = (window_shingles * multiplier).min(axis=0)
            probed = np.flatnonzero(self._may_hold.take(minhashes & self._mask))
            start = self._values[table].searchsorted(minhashes[probed], "left")
            end = self._values[table].searchsorted(minhashes[probed], "right")
            hits = RaggedArray.ranges(start, end - start)
            pairs.append(
                [doc_indices[probed[hits.owners]], self._owners[table, hits.values]]
            )
        return np.unique(np.concatenate(pairs, axis=1), axis=1).T


class _ItemIndex:
    """Index of benchmark items, partitioned by shingle width and then by shingle count."""

    def __init__(self, items: pa.Table, rule: Containment):
        self.ids = items["item_id"].combine_chunks()
        self.partitions: dict[int, list[_SizePartition]] = {}
        word_hashes = tokenize_normalized(items["text"].combine_chunks()).hashes
        widths = np.minimum(word_hashes.sizes, rule.shingle_words)
        for width in np.unique(widths[widths > 0]).tolist():
            item_indices = np.flatnonzero(widths == width)
            shingle_sets = build_shingles(
                word_hashes.take(item_indices), width
            ).as_sets()
            window_sizes = 2 ** np.ceil(np.log2(shingle_sets.sizes)).astype(np.int64)
            rows_by_window = {
                size: np.flatnonzero(window_sizes == size)
                for size in np.unique(window_sizes)
            }
            self.partitions[width] = [
                _SizePartition(
                    item_indices[rows], shingle_sets.take(rows), window, rule
                )
                for window, rows in rows_by_window.items()
            ]


def _search_index(docs: pa.RecordBatch, index: _ItemIndex, rule: Containment) -> dict:
    word_hashes = tokenize_normalized(docs["text"]).hashes
    doc_indices = []
    item_indices = []
    containments = []
    for width, partitions in index.partitions.items():
        doc_shingles = build_shingles(word_hashes, width)
        sorted_shingles = {}
        for partition in partitions:
            for doc_idx, set_idx in partition.candidates(doc_shingles).tolist():
                if doc_idx not in sorted_shingles:
                    sorted_shingles[doc_idx] = np.sort(doc_shingles[doc_idx])
                item_shingles = partition.sets[set_idx]
                overlap = intersection_size(item_shingles, sorted_shingles[doc_idx])
                if 100 * overlap >= rule.percent * len(item_shingles):
                    doc_indices.append(doc_idx)
                    item_indices.append(partition.items[set_idx])
                    containments.append(overlap / len(item_shingles))
    return {
        "doc_id": docs["doc_id"].take(np.array(doc_indices, np.int64)),
        "item_id": index.ids.take(np.array(item_indices, np.int64)),
        "containment": containments,
    }


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: Containment = Containment(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the exact ``containment`` of each item in a document.

    Matching ignores case and punctuation. The ``items`` (``item_id``, ``text``) are indexed and
    sent to the tasks in blocks of about ``block_bytes`` of text. Each block costs one scan of the
    documents and no shuffle.

    An item shorter than a shingle must occur as a whole phrase. Items and documents that are null
    or have no words match nothing, and long ones are not truncated. Null ids are passed through.
    Duplicate items count once, and duplicate documents once per row. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    distinct_items = (
        select_by_name(items, "item_id", "text")
        .select(
            F.col("item_id").cast("long"), sanitize_text(F.col("text")).alias("text")
        )
        .distinct()
    )
    # Add a fixed per-item overhead, since even a short item takes space in the index.
    total_bytes = distinct_items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    num_blocks = total_bytes // block_bytes + 1
    block_matches = []
    for block in range(num_blocks):
        block_items = distinct_items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        search = partial(
            _search_index, index=_ItemIndex(block_items.toArrow(), rule), rule=rule
        )
        schema = "doc_id long, item_id long, containment double"
        block_matches.append(store(map_slices(select_texts(docs), search, schema)))
    return union_all(block_matches)


def add_long_lines(items: DataFrame, min_words: int = 8) -> DataFrame:
    """Return ``items`` plus each of their lines with at least ``min_words`` words, under its id.

    This detects partial items left in documents after line-level deduplication.
    """
    full_items = select_by_name(items, "item_id", "text")
    lines = full_items.select("item_id", F.explode(F.split("text", "\n")).alias("text"))
    return full_items.union(
        lines.where(F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+")) >= min_words)
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: Containment = Containment()
) -> DataFrame:
    """Summarize ``find_contamination`` per row of ``docs``: ``doc_id``, ``contaminated``, the
    sorted ``item_ids`` and their maximum ``containment``, which is 0 for a clean document.

    Rows with the same id, including null, get the same result.
    """
    join_key = F.struct("doc_id").alias("document")
    matches_by_doc = (
        find_contamination(docs, items, rule)
        .groupBy(join_key)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("containment").alias("containment"),
        )
    )
    return join_lookup(
        select_texts(docs).select(join_key), matches_by_doc, ["document"]
    ).select(
        "document.doc_id",
        F.col("containment").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )
