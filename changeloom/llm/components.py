"""Connected components of a graph whose edges link duplicates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.frames import TempTables, group_batches
from changeloom.operators.grouping import join_lookup

LINK_SCHEMA = "id long, component long"


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply new edges to the union-find ``roots`` and return each node's lowest connected node."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root."""
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"id": nodes[is_non_root], "component": nodes[roots[is_non_root]]}
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    for batch_group in group_batches(batches, at_once):
        endpoints = np.concatenate(pa.Table.from_batches(batch_group).columns)
        nodes, indices = np.unique(endpoints, return_inverse=True)
        yield build_star_edges(
            nodes, merge_roots(np.arange(len(nodes)), *indices.reshape(2, -1))
        )


def connected_components(
    edges: DataFrame, steps: TempTables, edges_per_task: int = 500_000
) -> DataFrame:
    """Label each ``id`` connected to a lower id with the lowest connected id as its ``component``.

    ``edges`` is a materialized table with the same two columns, one per endpoint. In each
    iteration, every task contracts its partition of edges into star graphs, then pointer jumping
    links each node to its grandparent, halving path lengths. A node gets at most one parent per
    partition, regardless of its degree. Iteration stops when only stars remain, which is
    guaranteed if there was a single partition.
    """
    parents = F.col("parents")
    grandparent = F.col("grandparent")
    contract = partial(_contract_edges, at_once=edges_per_task)
    while True:
        num_partitions = edges.count() // edges_per_task + 1
        stars = (
            edges.select("id", "component")
            .coalesce(num_partitions)
            .mapInArrow(contract, LINK_SCHEMA)
        )
        if num_partitions == 1:
            return steps.store(stars)
        nodes = stars.groupBy("id").agg(F.collect_set("component").alias("parents"))
        nodes = nodes.withColumn("component", F.array_min(parents))
        grandparent_lookup = nodes.select("id", "component").toDF(
            "component", "grandparent"
        )
        nodes = steps.store(join_lookup(nodes, grandparent_lookup, ["component"]))
        if not nodes.where((F.size(parents) > 1) | grandparent.isNotNull()).count():
            return nodes.select("id", "component")
        ancestors = F.array_compact(F.array_append(parents, grandparent))
        edges = nodes.select("id", F.explode(ancestors).alias("component"))
