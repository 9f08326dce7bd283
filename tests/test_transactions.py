"""Tests for GTID sets, conflict groups and key lineage."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from changeloom.operators.conflicts import find_connected_components
from changeloom.operators.lineage import trace_key_lineage
from changeloom.plans.catalog import ColumnDef
from changeloom.plans.source_types import BIGINT
from changeloom.sources import gtids
from changeloom.sources.envelopes import parse_data_events
from tests.support import (
    assert_rows_equal,
    make_envelope_df,
    make_df,
    make_cdc_message,
    settings,
)

MAX_BIGINT = 2**63 - 1


def test_merges_adjacent_or_overlapping_ranges_and_drops_reversed_ranges(spark):
    applied_df = gtids.gtid_set(
        spark, f"a:1-9:2-3:10:12-14:12-14:30-20:40-{MAX_BIGINT}:{MAX_BIGINT},A:11"
    )
    expected = [
        ("a", 1, 10, 1),
        ("a", 12, 14, 25),
        ("a", 40, MAX_BIGINT, None),
        ("A", 11, 11, None),
    ]
    assert_rows_equal(gtids.merge_ranges(applied_df), expected)


def test_excludes_only_well_formed_gtids_within_applied_ranges(spark):
    covered = ["a:1", "a:009", "a:5"]
    # These malformed GTIDs are synthetic test data.
    malformed = [None, "", ":5", "a:5\n", "a:b:5", "a:" + "0" * 18 + "5"]
    pending = ["a:10", "a:25", "A:5", "b:5", *malformed]
    events_df = make_df(spark, "_seq bigint, gtid string", enumerate(pending + covered))
    applied = gtids.AppliedTransactions(gtids.gtid_set(spark, "a:1-9:2-3:30-20,:1-9"))
    assert_rows_equal(
        applied.exclude(events_df).select("_seq"),
        [(seq,) for seq in range(len(pending))],
    )


def test_range_boundaries_are_exact_for_any_range_length(spark):
    rng = random.Random(9)
    starts = [rng.randrange(2**bits) for bits in range(4, 59) for _ in range(3)]
    ranges = [("a", start, start + rng.randrange(start // 9 + 1)) for start in starts]
    ranges += [("a", -MAX_BIGINT, 0), ("a", 9 * 10**17, MAX_BIGINT)]
    txn_numbers = {
        bound + offset
        for _, *bounds in ranges
        for bound in bounds
        for offset in (-1, 0, 1)
    }
    txn_numbers = [n for n in txn_numbers if 0 <= n < 10**18]
    applied = gtids.AppliedTransactions(make_df(spark, gtids.GTID_SET_SCHEMA, ranges))
    pending_df = applied.exclude(
        make_df(spark, "gtid string", [(f"a:{n}",) for n in txn_numbers])
    )
    expected = [
        (n,)
        for n in txn_numbers
        if not any(start <= n <= end for _, start, end in ranges)
    ]
    assert_rows_equal(pending_df.select("txn_no"), expected)


def test_add_transactions_merges_ranges_across_bitmap_boundaries(spark):
    events_df = make_df(
        spark, "gtid string", [(f"a:{n}",) for n in [0, 2, *range(63, 193), 255]]
    )
    updated_df = gtids.add_transactions(gtids.gtid_set(spark, "a:3-5"), events_df)
    expected = [(0, 0, 1), (2, 5, 57), (63, 192, 62), (255, 255, None)]
    assert_rows_equal(updated_df.drop("server_uuid"), expected)


@pytest.mark.parametrize("shuffled", [False, True])
def test_path_and_star_graphs_each_form_one_component(spark, shuffled):
    nodes = (
        random.Random(4).sample(range(-50, 250), 300) if shuffled else list(range(300))
    )
    path, star = nodes[:200], nodes[200:]
    edges = [*pairwise(path), *[(star[50], leaf) for leaf in star if leaf != star[50]]]
    edges_df = make_df(
        spark, "high bigint, low bigint", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [
        (node, min(component))
        for component in (path, star)
        for node in component
        if node != min(component)
    ]
    # With many small range partitions, no task has enough edges to resolve a component locally.
    many_partitions_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "12",
    }
    with settings(spark, many_partitions_conf):
        assert_rows_equal(find_connected_components(edges_df), expected)
    assert_rows_equal(find_connected_components(edges_df), expected)


def test_connected_components_handles_empty_input(spark):
    assert_rows_equal(
        find_connected_components(make_df(spark, "high bigint, low bigint", [])), []
    )


def test_key_lineage_resolves_chains_to_live_deleted_or_overwritten(spark):
    def make_key_update(old_id: int, new_id: int) -> str:
        return make_cdc_message("u", before={"id": old_id}, after={"id": new_id})

    alternating_updates = [make_key_update(1 + i % 2, 2 - i % 2) for i in range(21)]
    other_messages = [
        make_key_update(2, 2),
        make_key_update(5, 6),
        make_cdc_message("d", before={"id": 6}),
        make_key_update(7, 8),
        make_key_update(9, 8),
    ]
    events_df = parse_data_events(
        make_envelope_df(spark, *alternating_updates, *other_messages)
    )
    lineage_df = trace_key_lineage(events_df, ColumnDef("id", BIGINT))
    expected = [(seq, 2, 22 - seq, "live") for seq in range(1, 22)]
    expected += [(23, 6, 1, "deleted"), (25, 8, 1, "overwritten"), (26, 8, 1, "live")]
    assert_rows_equal(lineage_df.select("_seq", "final_id", "hops", "fate"), expected)
