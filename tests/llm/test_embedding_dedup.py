from __future__ import annotations

import numpy as np
import pytest

from changeloom.llm import jobs
from changeloom.llm.embedding_dedup import group_similar_embeddings
from changeloom.llm.lattice import NEIGHBOR_STEPS, LatticeTables, nearest_e8
from changeloom.llm.neighborhoods import BlockSize
from tests.llm.corpus import reference_components, with_clashing_columns
from tests.support import assert_rows_equal, make_df, stored

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows: list[tuple]) -> list[tuple]:
    valid_rows = [row for row in rows if None not in row and None not in row[1]]
    ids, vectors, labels = map(np.array, zip(*valid_rows, strict=True))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels == labels[:, None])
        & (ids != ids[:, None])
    )
    neighbor_counts = dict(zip(ids, adjacency.sum(axis=1), strict=True))
    root_by_id = reference_components(
        [row[0] for row in rows], ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (vec_id, neighbor_counts.get(vec_id, 0), root, vec_id == root)
        for vec_id, root in root_by_id.items()
    ]


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(scale=3, size=(2000, 8))
    centers = nearest_e8(points)
    assert len(NEIGHBOR_STEPS) == 240
    assert (centers.sum(axis=1) % 2 == 0).all() and (
        np.ptp(centers % 1, axis=1) == 0
    ).all()
    assert ((points - centers) @ NEIGHBOR_STEPS.T <= 1).all()


def test_multi_probe_recall_at_threshold_exceeds_99_9_percent():
    bases = np.linalg.qr(np.random.default_rng(1).normal(size=(3000, 64, 2))).Q
    unit_vectors = bases[..., 0]
    rotated = bases @ [0.98, np.sqrt(1 - 0.98**2)]

    def collision_rate(tables, other_vectors):
        cell_pairs = zip(
            tables.cells_of(unit_vectors), tables.cells_of(other_vectors), strict=True
        )
        return np.mean([not set(left).isdisjoint(right) for left, right in cell_pairs])

    assert collision_rate(LatticeTables(), rotated) > 0.999
    assert collision_rate(LatticeTables(probes=0), rotated) < 0.95
    assert collision_rate(LatticeTables(), bases[..., 1]) == 0


@pytest.mark.parametrize(
    "block", [BlockSize(), BlockSize(rows=16)], ids=["whole", "dealt"]
)
def test_clusters_near_threshold_match_brute_force(spark, block):
    rng = np.random.default_rng(2)
    cluster_ids = np.append(rng.integers(40, size=200), [0] * 100)
    vectors = rng.normal(size=(40, 32))[cluster_ids] + rng.normal(
        scale=0.14, size=(300, 32)
    )
    vectors[rng.integers(300, size=30)] = vectors[299]
    rows = [
        (vec_id, vector.tolist(), vec_id % 2) for vec_id, vector in enumerate(vectors)
    ]
    expected = brute_force(rows)
    assert max(row[1] for row in expected) > 20 and min(row[1] for row in expected) == 0
    assert_rows_equal(
        group_similar_embeddings(
            make_df(spark, SCHEMA, rows), within="label", block=block
        ),
        expected,
    )


def test_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [3.0, 4.0], None), (21, [3.0, 4.0], None), (22, [3.0, 4.0], 2)]
    rows += [(23, [3.0, 4.0, 0.0], 1), (None, [3.0, 4.0], 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [3.0, 4.0], 1),
        (31, [3e200, 4e200], 1),
        *[(32, [3e-200, 4.1e-200], 1)] * 2,
    ]
    result_df = group_similar_embeddings(
        with_clashing_columns(make_df(spark, SCHEMA, rows)), within="label"
    )
    assert_rows_equal(
        result_df,
        [*singletons, (30, 3, 30, True), (31, 3, 30, False), *[(32, 3, 30, False)] * 2],
    )


def test_compares_all_vectors_without_grouping_column(spark):
    vectors_df = make_df(spark, SCHEMA, [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], None)])
    assert_rows_equal(
        group_similar_embeddings(vectors_df), [(1, 1, 1, True), (2, 1, 1, False)]
    )


def test_empty_input(spark):
    assert group_similar_embeddings(make_df(spark, SCHEMA, [])).collect() == []


def test_job_matches_brute_force(spark, data_dir):
    rows = [
        (row.vec_id, row.embedding, row.label) for row in stored(data_dir, "embeddings")
    ]
    assert_rows_equal(jobs.embedding_duplicates(spark, data_dir), brute_force(rows))
