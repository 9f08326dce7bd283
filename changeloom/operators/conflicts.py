"""Groups transactions that modify the same rows and therefore cannot be replayed in parallel."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.operators.changelog import REASON, SEQ
from changeloom.operators.decode import KEY, TARGET, LayoutDecoder
from changeloom.operators.grouping import join_lookup
from changeloom.plans.catalog import Catalog
from changeloom.plans.layouts import Layout
from changeloom.sources.envelopes import is_log_event
from changeloom.workspace import IterationCheckpointer, materialize

# Maximum number of Arrow batches (10,000 edges each by default) that a task buffers at once.
_MAX_BUFFERED_BATCHES = 200


def find_conflict_groups(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Group the transactions on keyed tables that share a row, directly or transitively.

    Returns ``gtid``, its ``first_seq``, ``group_id`` (the lowest ``first_seq`` in the group) and
    ``group_size``. Transactions on the same row are connected to the earliest one rather than
    pairwise, so the edge count grows only linearly for a hot key.
    """
    layouts = [
        Layout(name, name, t.key_columns, ()) for name, t in catalog.items() if t.keys
    ]
    changes = LayoutDecoder(layouts).changes(events.where(is_log_event()))
    valid_changes = changes.where(F.col(REASON).isNull() & F.col("gtid").isNotNull())
    write_sets = materialize(
        valid_changes.groupBy("gtid", TARGET, KEY).agg(F.min(SEQ).alias(SEQ))
    )
    transactions = write_sets.groupBy("gtid").agg(F.min(SEQ).alias("high"))
    row_writes = join_lookup(write_sets, transactions, ["gtid"], "inner")
    first_writers = row_writes.groupBy(TARGET, KEY).agg(F.min("high").alias("low"))
    edges = join_lookup(row_writes, first_writers, [TARGET, KEY], "inner").where(
        "high != low"
    )
    roots = find_connected_components(edges.select("high", "low"))
    sizes = roots.groupBy(F.col("low").alias("group_id")).agg(
        (F.count("*") + 1).alias("size")
    )
    grouped = join_lookup(transactions, roots, ["high"]).select(
        "gtid",
        F.col("high").alias("first_seq"),
        F.coalesce("low", "high").alias("group_id"),
    )
    group_size = F.coalesce("size", F.lit(1)).alias("group_size")
    return join_lookup(grouped, sizes, ["group_id"]).select(
        *grouped.columns, group_size
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return an edge from each non-root node to its component's root, which is the lowest node.

    ``edges`` has the bigint columns ``high`` and ``low``, with ``high > low``. This alternates
    the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which need about log n iterations and never add edges. An iteration either
    merges edges or lowers their endpoints, so an unchanged count and sum indicate convergence.
    """
    high = F.col("high")
    low = F.col("low")
    lowest = F.col("lowest")
    checkpointer = IterationCheckpointer()
    previous_totals = None
    edges = _contract_local_components(checkpointer.store(edges))
    while True:
        edges = checkpointer.store(edges.distinct())
        totals = edges.agg(
            F.count("*"), F.sum(high.cast("decimal(28,0)") + low)
        ).first()
        if totals == previous_totals:
            return edges
        parents = edges.groupBy(high.alias("low")).agg(F.min(low).alias("lowest"))
        large_star_edges = join_lookup(edges, parents, ["low"]).select(
            high, F.coalesce(lowest, low).alias("low")
        )
        min_neighbors = large_star_edges.groupBy(high).agg(F.min(low).alias("lowest"))
        edges = join_lookup(large_star_edges, min_neighbors, ["high"], "inner").select(
            F.when(low == lowest, high).otherwise(low).alias("high"),
            lowest.alias("low"),
        )
        previous_totals = totals


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Contract the components within each range partition into stars, preserving connectivity.

    Transactions mostly conflict with others nearby in the log, so this saves most iterations. The
    helper functions are nested so that executors do not need to import this package.
    """

    def find_roots(endpoints: np.ndarray, node_count: int) -> np.ndarray:
        root = np.arange(node_count)
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return root

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            endpoint_ids = np.concatenate(pa.Table.from_batches(buffered).columns)
            nodes, endpoints = np.unique(endpoint_ids, return_inverse=True)
            roots = nodes[find_roots(endpoints.reshape(2, -1), len(nodes))]
            yield pa.record_batch(
                {"high": nodes[nodes != roots], "low": roots[nodes != roots]}
            )

    return edges.repartitionByRange("high", "low").mapInArrow(
        contract_partition, edges.schema
    )
