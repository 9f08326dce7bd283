"""Finds the hubs of items that have roughly one key per word.

That many keys take more space than the corpus, and more of them are shared as the corpus grows,
so they are never materialized. Each pass recomputes one portion of the key space and shuffles it
in binary packets (``parcels``): first to a key partition, which finds the hubs, then to an id
partition, which deduplicates each item's hubs. Only then are the hubs attached to rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.columns import union_all
from changeloom.llm.frames import TempTables, group_batches, slice_bounds
from changeloom.llm.neighborhoods import find_hubs
from changeloom.llm.ragged import RaggedArray, run_starts

_NUM_PASSES = 3
_CONTENT_AT_ONCE = 1 << 17
_KEYS_PACKED_AT_ONCE = 500_000
_KEYS_PER_RANGE = 250_000
# A packet holds integer pairs. Pairs for a hot (``frequent``) key carry the key instead of a hub.
_PACKET_SCHEMA = "address long, frequent boolean, pairs binary"
# The shuffle by key only needs the key's quotient, since the partition address is the remainder.
_KEY_ID_DTYPE = np.dtype([("quotient", np.uint32), ("id", np.int64)])


def with_key_hubs(
    items: DataFrame,
    keys_of: Callable[[pa.Array], RaggedArray],
    total_keys: int,
    steps: TempTables,
) -> DataFrame:
    """Return one row per id that has multiple ``copies`` or shares a key with another id,
    replacing ``content`` with its sorted ``hubs`` (the minimum id for each shared key).

    ``items`` is a materialized table with ``id``, ``copies`` and a binary ``content``, from which
    ``keys_of`` computes rows of 64-bit keys, about ``total_keys`` overall. Rows with the same id
    may differ only in ``copies``, which is summed.

    Keys are reduced to 32 bits within a partition. The few that collide are treated as one key, so
    unrelated items may share a hub, but items that share a key always do.
    """
    ranges = max(
        total_keys // _NUM_PASSES // _KEYS_PER_RANGE,
        int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    pass_results = []
    for portion in range(_NUM_PASSES):
        partition_keys = partial(
            _partition_keys, keys_of=keys_of, portion=portion, ranges=ranges
        )
        by_key = (
            items.select("id", "content")
            .mapInArrow(partition_keys, _PACKET_SCHEMA)
            .groupBy("address")
        )
        hub_packets = by_key.applyInArrow(
            lambda parcels: _partition_hubs(parcels, ranges), _PACKET_SCHEMA
        )
        by_id = hub_packets.groupBy("address", "frequent")
        pass_results.append(
            steps.store(by_id.applyInArrow(_deduplicate_packets, _PACKET_SCHEMA))
        )

    all_packets = union_all(pass_results)
    hubs = all_packets.where("NOT frequent")
    frequent = all_packets.where("frequent")
    if frequent.count():
        hubs = hubs.union(_find_hot_key_hubs(frequent, ranges))
    item_metadata = items.drop("content")
    schema = item_metadata.withColumn("hubs", F.lit(None).cast("array<long>")).schema
    by_id = item_metadata.withColumn("address", F.pmod("id", F.lit(ranges))).groupBy(
        "address"
    )
    return by_id.cogroup(hubs.groupBy("address")).applyInArrow(_attach_hubs, schema)


def _find_hot_key_hubs(parcels: DataFrame, ranges: int) -> DataFrame:
    """Resolve hot keys with ``find_hubs``, which spreads each key's ids across many tasks."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_unpack_pairs(pa.table(batch))), names=["id", "key"]
            )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _pack_pairs(batch["id"].to_numpy(), batch["hub"].to_numpy(), ranges)

    hubs = find_hubs(parcels.mapInArrow(unpack_batches, "id long, key long"))
    return hubs.select("id", F.explode("hubs").alias("hub")).mapInArrow(
        pack_batches, _PACKET_SCHEMA
    )


def _iter_keys_for_pass(
    batches: Iterator[pa.RecordBatch],
    keys_of: Callable[[pa.Array], RaggedArray],
    portion: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["id"].to_numpy()
        content = batch["content"]
        for start, end in slice_bounds(
            RaggedArray.of_texts(content).sizes, _CONTENT_AT_ONCE
        ):
            keys = keys_of(content[start:end])
            keys = keys.where((keys.values >> 32) * _NUM_PASSES >> 32 == portion)
            item_ids = np.repeat(ids[start:end], keys.sizes)
            yield pa.record_batch({"key": keys.values.view(np.int64), "id": item_ids})


def _partition_keys(
    batches: Iterator[pa.RecordBatch],
    keys_of: Callable[[pa.Array], RaggedArray],
    portion: int,
    ranges: int,
) -> Iterator[pa.RecordBatch]:
    """Route keys to their partitions. A key is hot if it alone would double its partition's load.
    That partition only gets a marker, and the key's rows are spread by id over negative addresses.
    """
    for batch_group in group_batches(
        _iter_keys_for_pass(batches, keys_of, portion), _KEYS_PACKED_AT_ONCE
    ):
        keys, ids = (
            column.to_numpy() for column in pa.concat_batches(batch_group).columns
        )
        keys = keys % (ranges << 32)
        sorted_keys = np.sort(keys)
        hot_threshold = max(len(keys) // ranges, 16)
        frequent = np.unique(
            sorted_keys[hot_threshold:][
                sorted_keys[hot_threshold:] == sorted_keys[:-hot_threshold]
            ]
        )
        if len(frequent):
            is_hot = frequent.take(frequent.searchsorted(keys), mode="clip") == keys
            yield _pack_pairs(frequent, frequent, ranges, frequent=True)
            yield _pack_pairs(
                ids[is_hot], keys[is_hot], ranges, frequent=True, first_address=-ranges
            )
            keys, ids = keys[~is_hot], ids[~is_hot]
        yield _pack_keys(keys, ids, ranges)


def _partition_hubs(parcels: pa.Table, ranges: int) -> pa.Table:
    if (address := parcels["address"][0].as_py()) < 0:
        return parcels
    is_hot_marker = parcels["frequent"].to_numpy()
    keys, ids = _unpack_keys(parcels.filter(~is_hot_marker), address, ranges)
    frequent = np.isin(keys, np.unique(_unpack_pairs(parcels.filter(is_hot_marker))[0]))
    hot_packets = _pack_pairs(ids[frequent], keys[frequent], ranges, frequent=True)

    keys, ids = keys[~frequent], ids[~frequent]
    order = np.argsort(keys)
    is_first = run_starts(keys[order])
    is_repeated = ~(is_first & np.roll(is_first, -1))
    ids, starts = ids[order[is_repeated]], np.flatnonzero(is_first[is_repeated])
    sizes = np.diff(starts, append=len(ids))
    hubs, max_ids = (
        np.repeat(ufunc.reduceat(ids, starts), sizes)
        for ufunc in (np.minimum, np.maximum)
    )
    is_shared = hubs != max_ids
    return pa.Table.from_batches(
        [hot_packets, _pack_pairs(ids[is_shared], hubs[is_shared], ranges)]
    )


def _deduplicate_packets(parcels: pa.Table) -> pa.Table:
    pairs = pa.array([_unpack_distinct_pairs(parcels).T.tobytes()])
    return parcels[:1].drop_columns("pairs").append_column("pairs", pairs)


def _attach_hubs(items: pa.Table, parcels: pa.Table) -> pa.Table:
    ids, first_indices, inverse = np.unique(
        items["id"], return_index=True, return_inverse=True
    )
    copies = np.bincount(inverse, items["copies"].to_numpy()).astype(np.int64)
    member_ids, hubs = _unpack_distinct_pairs(parcels)
    offsets = np.append(member_ids.searchsorted(ids), len(member_ids))
    rows = (
        items.take(first_indices)
        .drop_columns(["address", "copies"])
        .append_column("copies", [copies])
    )
    rows = rows.append_column("hubs", pa.ListArray.from_arrays(offsets, hubs))
    return rows.filter((copies > 1) | (np.diff(offsets) > 0))


def _unpack_distinct_pairs(parcels: pa.Table) -> np.ndarray:
    """Like ``_unpack_pairs``, but sorted and deduplicated."""
    pairs = _unpack_pairs(parcels)
    pairs = pairs.take(np.lexsort(pairs[::-1]), axis=1)
    return pairs.compress(run_starts(pairs[0]) | run_starts(pairs[1]), axis=1)


def _pack_pairs(
    left: np.ndarray,
    right: np.ndarray,
    ranges: int,
    frequent: bool = False,
    first_address: int = 0,
) -> pa.RecordBatch:
    """Partition pairs by ``left % ranges`` and build one packet per non-empty partition."""
    return _build_packets(
        np.column_stack([left, right]), left % ranges, frequent, first_address
    )


def _pack_keys(keys: np.ndarray, ids: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Like ``_pack_pairs``, but more compact. Requires ``keys`` in ``[0, ranges << 32)``."""
    pairs = np.empty(len(keys), _KEY_ID_DTYPE)
    pairs["quotient"], addresses = np.divmod(keys, ranges)
    pairs["id"] = ids
    return _build_packets(pairs.view(np.uint8).reshape(-1, pairs.itemsize), addresses)


def _build_packets(
    pairs: np.ndarray,
    addresses: np.ndarray,
    frequent: bool = False,
    first_address: int = 0,
) -> pa.RecordBatch:
    """Group the rows of ``pairs`` into one packet per address."""
    addresses = addresses.astype(np.min_scalar_type(addresses.max(initial=0)))
    order = np.argsort(addresses, kind="stable")
    starts = np.flatnonzero(run_starts(addresses[order]))
    offsets = np.append(starts, len(order)) * pairs.shape[1]
    parcels = RaggedArray(pairs.take(order, axis=0).ravel(), offsets)
    return pa.record_batch(
        {
            "address": addresses[order[starts]].astype(np.int64) + first_address,
            "frequent": np.full(len(starts), frequent),
            "pairs": parcels.to_arrow(pa.large_binary()).cast(pa.binary()),
        }
    )


def _unpack_pairs(parcels: pa.Table) -> np.ndarray:
    """Return the left and right values of all pairs as a 2 x N array."""
    payloads = RaggedArray.of_texts(parcels["pairs"].combine_chunks())
    return payloads.values.view(np.int64).reshape(-1, 2).T


def _unpack_keys(
    parcels: pa.Table, address: int, ranges: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the keys and ids that ``_pack_keys`` routed to ``address``."""
    pairs = RaggedArray.of_texts(parcels["pairs"].combine_chunks()).values.view(
        _KEY_ID_DTYPE
    )
    return pairs["quotient"].astype(np.int64) * ranges + address, pairs["id"].copy()
