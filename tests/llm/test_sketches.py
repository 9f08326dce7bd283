from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from changeloom.llm.frames import TempTables
from changeloom.llm.line_dedup import EditSimilarity
from changeloom.llm.sketches import (
    SKETCH,
    WIDE_SKETCH,
    find_candidate_hubs,
    prune_hubs,
    compute_sketches,
    compute_wide_sketches,
)
from tests.llm.corpus import apply_random_edits, random_text
from tests.support import assert_rows_equal


def test_candidate_hubs_drop_unmatched_members_except_in_oversized_hubs(spark):
    lines = [
        random_text(0, 20),
        random_text(0, 25),
        *[random_text(seed, 20) for seed in range(2, 9000)],
    ]
    hubs = [[0]] * 10 + [[10]] * 8990
    tokens = EditSimilarity().tokens(pa.array(lines))
    columns = {"id": range(9000), "hubs": hubs, "size": tokens.sizes}
    columns |= dict(
        zip(SKETCH, compute_sketches(tokens).T, strict=True),
        longest=tokens.sizes * 5 // 4,
    )
    result_df = find_candidate_hubs(
        spark.createDataFrame(pa.table(columns)), EditSimilarity()
    )
    assert_rows_equal(result_df, [(i, hubs[i]) for i in [0, 1, *range(10, 9000)]])


def test_pruning_large_hub_keeps_exactly_the_members_matched_in_any_block(spark):
    rng = random.Random(0)
    matched_lines = [
        random_text(seed, size) for seed in range(300) for size in (20, 25)
    ]
    matched_lines += [
        apply_random_edits(rng, random_text(300, 20), 1) for _ in range(1000)
    ]
    large_hub_lines = matched_lines + [
        random_text(seed, 18 + seed % 9) for seed in range(301, 32_000)
    ]
    long_lines = [
        random_text(0, 800),
        random_text(0, 1000),
        *[random_text(seed, 900) for seed in range(1, 9)],
    ]
    tokens = EditSimilarity().tokens(pa.array(large_hub_lines + long_lines))
    hubs = [[0]] * len(large_hub_lines) + [[1]] * len(long_lines)
    columns = {
        "id": range(len(hubs)),
        "hubs": hubs,
        WIDE_SKETCH: compute_wide_sketches(tokens),
    }
    columns |= dict(zip(SKETCH, compute_sketches(tokens).T, strict=True))
    columns |= {"size": tokens.sizes, "longest": tokens.sizes * 5 // 4}
    with TempTables(spark) as temp_tables:
        items_df = temp_tables.store(spark.createDataFrame(pa.table(columns)))
        result_df = prune_hubs(items_df, EditSimilarity(), 20_000, temp_tables)
        expected_ids = [
            *range(len(matched_lines)),
            len(large_hub_lines),
            len(large_hub_lines) + 1,
        ]
        assert_rows_equal(result_df, [(i, hubs[i]) for i in expected_ids])


def test_repeated_words_do_not_cancel_out():
    lines = [
        f"{random_text(0, 8)} " * 10,
        f"{random_text(0, 8)} " * 11,
        f"{random_text(1, 8)} " * 10,
    ]
    sketches = compute_sketches(EditSimilarity().tokens(pa.array(lines))).view(
        np.uint64
    )
    _, similar_distance, unrelated_distance = np.bitwise_count(
        sketches ^ sketches[0]
    ).sum(axis=1)
    assert similar_distance <= 8 and unrelated_distance > 64
