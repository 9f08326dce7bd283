"""Find the few hash keys shared by multiple items among the many that are unique to one.

Shuffling one row per key would cost far more than the key itself. Instead, each task packs its
keys into binary payloads by hash bucket, and only shared keys are expanded into rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from changeloom.llm.frames import group_batches
from changeloom.llm.ragged import RaggedArray, run_starts

_KEYS_PER_RANGE = 250_000
_BYTES_PACKED_AT_ONCE = 4 << 20


def pack_key_matrix(keys: np.ndarray) -> pa.Array:
    """Pack a matrix of 64-bit keys into one binary value per row."""
    rows = RaggedArray(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])
    return rows.to_arrow(pa.large_binary()).cast(pa.binary())


def find_shared_keys(items_df: DataFrame, keys_each: int) -> DataFrame:
    """Return an ``id`` and ``key`` row for each item key that also occurs under another id.

    ``items_df`` is a materialized table of ``id`` and ``keys``, where ``keys`` holds ``keys_each``
    keys packed by ``pack_key_matrix``. Duplicate input items may produce duplicate output rows.
    """
    num_buckets = max(
        items_df.count() * keys_each // _KEYS_PER_RANGE,
        int(items_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    schema = "address long, entries binary"
    packed_df = items_df.select("id", "keys").mapInArrow(
        partial(_pack_by_key_range, ranges=num_buckets), schema
    )
    return packed_df.groupBy("address").applyInArrow(
        _unpack_shared, "id long, key long"
    )


def _distinct_by_key(entries: np.ndarray) -> np.ndarray:
    """Sort and deduplicate (key, id) rows. Only rows with equal keys need the slower lexsort."""
    sorted_entries = entries.take(np.argsort(entries[:, 0]), axis=0)
    tie_indices = np.flatnonzero(_has_equal_neighbor(sorted_entries[:, 0]))
    sorted_entries[tie_indices] = sorted_entries[
        tie_indices[np.lexsort(sorted_entries[tie_indices].T[::-1])]
    ]
    return sorted_entries.compress(
        run_starts(sorted_entries[:, 0]) | run_starts(sorted_entries[:, 1]), axis=0
    )


def _has_equal_neighbor(keys: np.ndarray) -> np.ndarray:
    is_run_start = run_starts(keys)
    return ~(is_run_start & np.roll(is_run_start, -1))


def _pack_by_key_range(
    batches: Iterator[pa.RecordBatch], ranges: int
) -> Iterator[pa.RecordBatch]:
    """Pack (key, id) entries into one binary payload per hash bucket for each group of batches.

    Two ids are enough to detect a shared key within its bucket. Additional entries are distributed
    by id across negative overflow buckets to avoid skew from hot keys, such as one that occurs in
    a third of all items.
    """
    for batch_group in group_batches(
        batches, _BYTES_PACKED_AT_ONCE, lambda batch: batch.nbytes
    ):
        items = pa.concat_batches(batch_group)
        keys = RaggedArray.of_texts(items["keys"])
        ids = np.repeat(items["id"].to_numpy(), keys.sizes // 8)
        entries = _distinct_by_key(np.column_stack([keys.values.view(np.int64), ids]))
        bucket_ids = entries[:, 0] % ranges
        overflow_indices = np.flatnonzero(entries[2:, 0] == entries[:-2, 0]) + 2
        bucket_ids[overflow_indices] = -1 - entries[overflow_indices, 1] % ranges
        sort_order = np.argsort(bucket_ids)
        bucket_starts = np.flatnonzero(run_starts(bucket_ids[sort_order]))
        buckets = RaggedArray(
            entries.take(sort_order, axis=0).ravel(),
            np.append(bucket_starts, len(sort_order)) * 2,
        )
        payloads = buckets.to_arrow(pa.large_binary()).cast(pa.binary())
        yield pa.record_batch(
            {"address": bucket_ids[sort_order[bucket_starts]], "entries": payloads}
        )


def _unpack_shared(parcels: pa.Table) -> pa.Table:
    payloads = RaggedArray.of_texts(parcels["entries"].combine_chunks())
    entries = payloads.values.view(np.int64).reshape(-1, 2)
    if parcels["address"][0].as_py() >= 0:
        entries = _distinct_by_key(entries)
        entries = entries[_has_equal_neighbor(entries[:, 0])]
    return pa.table({"id": entries[:, 1], "key": entries[:, 0]})
