"""Embedding deduplication: lattice LSH finds candidates and cosine similarity verifies them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.components import connected_components, merge_roots
from changeloom.llm.frames import TempTables, map_slices, select_by_name, store
from changeloom.llm.lattice import LatticeTables
from changeloom.llm.neighborhoods import (
    BlockSize,
    find_hubs,
    build_memberships,
    assign_block,
    to_tiles,
    iter_tile_batches,
)
from changeloom.llm.ragged import RaggedArray, mix64
from changeloom.llm.shared_keys import pack_key_matrix, find_shared_keys
from changeloom.operators.grouping import join_lookup

_SLICE_ROWS = 256


def group_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = None,
    tables: LatticeTables = LatticeTables(),
    block: BlockSize = BlockSize(bytes=8 << 20),
) -> DataFrame:
    """Link ``vectors`` (``vec_id``, ``embedding``) whose double-precision cosine similarity is at
    least ``min_cosine``. If ``within`` is set, only rows with equal values in that column link.

    Returns per row: ``vec_id``, ``n_links`` (the number of directly linked rows), ``component_id``
    (the minimum id in its connected component) and ``kept`` (whether that id is its own).
    Identical vectors are hashed and compared once, and always link. There are no false positives;
    the default tables miss under 0.1% of pairs at exactly 0.98, and fewer at higher similarity.

    A row has no links if its id or ``within`` value is null, or if its vector is null, empty,
    zero, or has a null or non-finite component. Vectors of different lengths never link. Duplicate
    rows count as copies; if different vectors share an id, only one is compared with other
    vectors. Other columns are ignored, and empty input gives an empty result.
    """
    rows = select_by_name(vectors, "vec_id", "embedding", within or "vec_id").toDF(
        "id", "vector", "scope"
    )
    # Keep single-precision vectors as floats until a task computes with them.
    is_float32 = dict(rows.dtypes)["vector"] == "array<float>"
    vector_type = "array<float>" if is_float32 else "array<double>"
    rows = rows.select(
        F.col("id").cast("long"),
        F.col("vector").cast(vector_type),
        (F.col("scope").cast("string") if within else F.lit("")).alias("scope"),
    )
    with TempTables(vectors.sparkSession) as steps:
        schema = f"id long, vector {vector_type}, scope string, digest binary"
        with_digest = steps.store(
            map_slices(rows, _add_digest, schema, max_rows=_SLICE_ROWS)
        )
        distinct_vectors = steps.store(
            with_digest.where("digest IS NOT NULL")
            .groupBy("digest", "scope")
            .agg(F.min("id"), F.count("*"), F.first("vector"))
            .toDF("digest", "scope", "id", "copies", "vector")
        )
        partial_links = steps.store(
            _compare_neighbors(distinct_vectors, min_cosine, tables, block, steps)
        )
        components = connected_components(partial_links.where("id != component"), steps)
        link_counts = partial_links.groupBy("id").agg(F.sum("links").alias("links"))
        results_by_digest = (
            distinct_vectors.join(link_counts, "id", "left")
            .join(components, "id", "left")
            .select(
                "digest",
                "scope",
                (F.zeroifnull("links") + F.col("copies") - 1).alias("links"),
                F.coalesce("component", "id").alias("component"),
            )
        )
        component = F.coalesce("component", "id")
        return store(
            join_lookup(with_digest, results_by_digest, ["digest", "scope"]).select(
                F.col("id").alias("vec_id"),
                F.zeroifnull("links").alias("n_links"),
                component.alias("component_id"),
                component.eqNullSafe(F.col("id")).alias("kept"),
            )
        )


def _add_digest(rows: pa.RecordBatch) -> dict:
    """Add a ``digest`` of each vector, or null if the row is not eligible for linking."""
    has_id_and_scope = np.logical_and(rows["id"].is_valid(), rows["scope"].is_valid())
    digests = [
        (
            xxhash.xxh3_128_digest(vector + 0.0)
            if is_valid
            and vector is not None
            and np.isfinite(vector).all()
            and vector.any()
            else None
        )
        for is_valid, vector in zip(
            has_id_and_scope, rows["vector"].to_numpy(False), strict=True
        )
    ]
    return {name: rows[name] for name in rows.schema.names} | {"digest": digests}


def _compare_neighbors(
    distinct_vectors: DataFrame,
    min_cosine: float,
    tables: LatticeTables,
    block: BlockSize,
    steps: TempTables,
) -> DataFrame:
    """Return rows of ``id``, a partial ``links`` count and a ``component`` it is connected to."""
    distinct_vectors = distinct_vectors.withColumn("length", F.size("vector"))
    salted_vectors = distinct_vectors.select(
        "id", "vector", F.xxhash64("scope", "length").alias("salt")
    )
    compute_keys = partial(_compute_cell_keys, tables=tables)
    cell_keys = steps.store(
        map_slices(
            salted_vectors, compute_keys, "id long, keys binary", max_rows=_SLICE_ROWS
        )
    )
    scopes = distinct_vectors.select("id", "scope", "length")
    hubs = find_hubs(
        steps.store(find_shared_keys(cell_keys, tables.cells_each).join(scopes, "id"))
    )
    candidates = steps.store(
        distinct_vectors.join(hubs, "id")
        .dropDuplicates(["id"])
        .select("id", "hubs", "copies", "vector", (F.col("length") * 8).alias("size"))
    )
    num_blocks = F.col("blocks")
    all_blocks = F.sequence(F.lit(0), num_blocks - 1)
    tiles = to_tiles(
        build_memberships(candidates, block),
        assign_block(num_blocks),
        all_blocks,
        candidates.drop("size"),
    )
    count_links = partial(_count_links, min_cosine=min_cosine)
    return tiles.mapInArrow(count_links, "id long, links long, component long")


def _to_scaled_matrix(vectors: RaggedArray, rows: np.ndarray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so squaring cannot overflow."""
    matrix = vectors.take(rows).values.astype(np.float64).reshape(len(rows), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compute_cell_keys(rows: pa.RecordBatch, tables: LatticeTables) -> dict:
    vectors = RaggedArray.of_lists(rows["vector"])
    cells = np.empty((len(vectors), tables.cells_each), np.uint64)
    for length in np.unique(vectors.sizes):
        row_indices = np.flatnonzero(vectors.sizes == length)
        matrix = _to_scaled_matrix(vectors, row_indices)
        cells[row_indices] = tables.cells_of(
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        )
    salts = rows["salt"].to_numpy().view(np.uint64)
    return {"id": rows["id"], "keys": pack_key_matrix(mix64(cells + salts[:, None]))}


def _count_links(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for tiles in iter_tile_batches(batches):
        vectors = RaggedArray.of_lists(tiles.rows["vector"])
        hubs = RaggedArray.of_lists(tiles.rows["hubs"])
        tile_hubs = tiles.rows["hub"].to_numpy()
        copies = tiles.rows["copies"].to_numpy()
        nodes, row_to_node = np.unique(tiles.rows["id"], return_inverse=True)
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for tile, start in enumerate(tiles.starts):
            left = np.arange(start, tiles.middles[tile])
            right = np.arange(tiles.middles[tile], tiles.ends[tile])
            right = right if tiles.has_two_blocks[tile] else left
            if len(left) and len(right):
                is_link = (_cosine_similarities(vectors, left, right) >= min_cosine) & (
                    left[:, None] < right
                )
                is_link &= ~_share_lower_hub(
                    hubs.take(left), hubs.take(right), tile_hubs[start]
                )
                link_counts[row_to_node[left]] += is_link @ copies[right]
                link_counts[row_to_node[right]] += copies[left] @ is_link
                roots = _merge_linked_components(
                    roots, row_to_node[left], row_to_node[right], is_link
                )
        result = pa.record_batch(
            {"id": nodes, "links": link_counts, "component": nodes[roots]}
        )
        yield result.filter(link_counts > 0)


def _merge_linked_components(
    roots: np.ndarray, rows: np.ndarray, columns: np.ndarray, is_link: np.ndarray
) -> np.ndarray:
    """Merge linked components, using each row's first cross-component link in every iteration."""
    while (cross_links := is_link & (roots[rows, None] != roots[columns])).any():
        has_cross_link = cross_links.any(axis=1)
        roots = merge_roots(
            roots,
            rows[has_cross_link],
            columns[cross_links.argmax(axis=1)[has_cross_link]],
        )
    return roots


def _cosine_similarities(
    vectors: RaggedArray, rows: np.ndarray, other_rows: np.ndarray
) -> np.ndarray:
    left = _to_scaled_matrix(vectors, rows)
    right = _to_scaled_matrix(vectors, other_rows)
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    )


def _share_lower_hub(
    left_hubs: RaggedArray, right_hubs: RaggedArray, hub: int
) -> np.ndarray:
    """Return a mask of the pairs that also share a lower hub, where they are counted instead."""
    common_hubs = np.intersect1d(
        left_hubs.values[left_hubs.values < hub], right_hubs.values
    )

    def build_incidence_matrix(hub_lists: RaggedArray) -> np.ndarray:
        filtered = hub_lists.where(np.isin(hub_lists.values, common_hubs))
        matrix = np.zeros((len(hub_lists), len(common_hubs)), np.float32)
        matrix[filtered.owners, np.searchsorted(common_hubs, filtered.values)] = 1
        return matrix

    return (
        build_incidence_matrix(left_hubs) @ build_incidence_matrix(right_hubs).T > 0
        if len(common_hubs)
        else np.False_
    )
