from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changeloom.llm import jobs
from changeloom.llm.near_dedup import Jaccard, TensoredBands, group_near_duplicates
from changeloom.llm.neighborhoods import (
    BlockSize,
    build_memberships,
    assign_block,
    to_tiles,
)
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    reference_components,
    random_text,
    shingle_set,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, settings, stored


def brute_force(texts: dict[int, str | None], width: int) -> list[tuple]:
    def tokenize(text):
        return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())

    shingle_sets = {
        doc_id: shingle_set(tokenize(text), width) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    root_by_id = reference_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in root_by_id.items()
    ]


def test_job_matches_brute_force(spark, data_dir):
    texts = {row.doc_id: row.text for row in stored(data_dir, "documents")}
    assert_rows_equal(
        jobs.near_duplicate_documents(spark, data_dir), brute_force(texts, 4)
    )


@pytest.mark.parametrize(
    "block", [BlockSize(), BlockSize(rows=6)], ids=["whole", "dealt"]
)
def test_large_sparse_cluster_matches_brute_force_regardless_of_block_size(
    spark, block
):
    rng = random.Random(1)
    texts = [random_text(1, 120), random_text(2, 200)]
    for _ in range(150):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 5)))
    rng.shuffle(texts)
    expected = brute_force(dict(enumerate(texts)), 5)
    assert 5 < sum(is_kept for *_, is_kept in expected) < 100
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert_rows_equal(
            group_near_duplicates(documents(spark, texts), block=block), expected
        )


def test_jaccard_threshold_is_inclusive(spark):
    texts = ["a b c d", "a b c d e", "p q r", "p q r s"]
    result_df = group_near_duplicates(documents(spark, texts), Jaccard(shingle_words=1))
    assert_rows_equal(
        result_df.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_edge_case_rows(spark):
    long_text = random_text(3, 150_000)
    texts = [
        None,
        "",
        " \t\n",
        " ",
        "Two Words",
        "two\x0bwords ",
        "two\xa0words",
        "É",
        "é",
    ]
    texts += [
        "a",
        "a\0",
        long_text,
        long_text + " more",
        "x" * 99_999 + "y",
        "x" * 99_999 + "z",
    ]
    extra_rows = [(None, "two words"), (5, texts[5])]
    result_df = group_near_duplicates(
        with_clashing_columns(documents(spark, texts + extra_rows))
    )
    expected = brute_force(dict(enumerate(texts)), 5)
    assert_rows_equal(result_df, [*expected, (None, 1, None, True), (5, 1, 4, False)])


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_lsh_miss_rate_matches_predicted_probability():
    bands, texts = TensoredBands(), []
    for seed in range(600):
        words = random_text(seed, 100).split()
        texts += [" ".join(words[:75]), " ".join(words[25:])]
    half_keys = bands.half_keys(Jaccard(shingle_words=1).tokens(pa.array(texts)))
    miss_rate = np.mean((half_keys[::2] == half_keys[1::2]).sum(axis=1) < 2)
    assert miss_rate == pytest.approx(bands.miss_chance(0.5), abs=0.07)
    assert bands.miss_chance(0.8) < 1e-4


def test_oversized_neighborhood_is_partitioned_into_bounded_tiles(spark):
    items_df = spark.range(30_000).select(
        "id", F.lit([0]).alias("hubs"), F.lit(100).alias("size")
    )
    block_id = assign_block(F.col("blocks"))
    tiles_df = to_tiles(
        build_memberships(items_df, BlockSize()),
        block_id,
        F.array(block_id),
        items_df.select("id"),
    )
    tile_sizes = [
        row["count"]
        for row in tiles_df.groupBy("low_block", "high_block").count().collect()
    ]
    assert sum(tile_sizes) == 30_000 and max(tile_sizes) < 1.25 * BlockSize().rows
