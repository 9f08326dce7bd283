from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changeloom.llm import jobs, line_dedup, linking
from changeloom.llm.line_dedup import (
    EditSimilarity,
    edit_distance,
    remove_repeated_lines,
)
from changeloom.llm.linking import similar_groups
from changeloom.llm.neighborhoods import BlockSize, to_tiles
from changeloom.llm.simhash import SimHash
from changeloom.llm.words import tokenize_normalized
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    apply_random_edits,
    reference_components,
    reference_tokenize,
    random_text,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, stored


def levenshtein(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def replace_random_words(rng: random.Random, words: list[str], count: int) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), count), random_words(rng, count), strict=True)
    )
    return [replacements.get(pos, word) for pos, word in enumerate(words)]


def compute_fingerprints(lines: list[str]) -> np.ndarray:
    return SimHash().blocks_of(tokenize_normalized(pa.array(lines)))


@settings(database=None)
@given(
    st.lists(st.integers(0, 3), max_size=90), st.lists(st.integers(0, 3), max_size=90)
)
def test_edit_distance(left, right):
    assert edit_distance(left, right) == levenshtein(left, right)


def test_lines_match_iff_within_edit_distance_threshold():
    rng = random.Random(1)
    similarity = EditSimilarity()
    for seed in range(500):
        line = random_text(seed, rng.randint(1, 40))
        left, right = similarity.tokens(
            pa.array([line, apply_random_edits(rng, line, seed % 9)])
        ).rows()
        distance = levenshtein(left.tolist(), right.tolist())
        assert similarity.links(left, right) == (
            5 * distance <= max(len(left), len(right))
        )


@pytest.mark.parametrize(
    ("words", "edits", "recall"), [(10, 1, 0.85), (20, 2, 0.95), (60, 3, 0.98)]
)
def test_simhash_blocks_collide_for_edited_but_not_unrelated_lines(
    words, edits, recall
):
    rng = random.Random(0)
    lines = [random_text(seed, words) for seed in range(500)]
    blocks = compute_fingerprints(lines)
    collisions = blocks == compute_fingerprints(
        [apply_random_edits(rng, line, edits) for line in lines]
    )
    assert collisions.any(axis=1).mean() >= recall
    assert all(len(set(column)) == len(lines) for column in blocks.T)


def test_simhash_hamming_distance_grows_with_edit_distance():
    rng, line = random.Random(0), random_text(0, 400)
    blocks = compute_fingerprints(
        [
            line,
            apply_random_edits(rng, line, 8),
            apply_random_edits(rng, line, 80),
            random_text(1, 400),
        ]
    )
    identical, few_edits, many_edits, unrelated = np.bitwise_count(
        blocks ^ blocks[0]
    ).sum(axis=1)
    assert identical == 0 < few_edits < 64 < many_edits < 160 < 220 < unrelated


@pytest.mark.parametrize(
    "block", [BlockSize(), BlockSize(rows=4)], ids=["whole", "dealt"]
)
def test_keeps_one_line_per_connected_component(spark, block):
    rng = random.Random(2)
    lines = [random_text(seed, 25) for seed in range(12)]
    for _ in range(138):
        lines.append(
            apply_random_edits(rng, rng.choice(lines), rng.choice([0, 1, 1, 2, 2, 12]))
        )
    rng.shuffle(lines)
    words = [line.split() for line in lines]
    edges = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if 5 * levenshtein(words[a], words[b]) <= max(len(words[a]), len(words[b]))
    ]
    is_kept = [
        i == root for i, root in reference_components(range(len(lines)), edges).items()
    ]
    doc_ranges = [range(start, start + 5) for start in range(0, len(lines), 5)]
    docs_df = documents(
        spark, ["\n".join(lines[i] for i in line_ids) for line_ids in doc_ranges]
    )
    deduped_texts = [
        "\n".join(lines[i] for i in line_ids if is_kept[i]) for line_ids in doc_ranges
    ]
    removed_lines = [
        [i % 5 for i in line_ids if not is_kept[i]] for line_ids in doc_ranges
    ]
    expected = zip(range(len(doc_ranges)), deduped_texts, removed_lines, strict=True)
    assert_rows_equal(remove_repeated_lines(docs_df, block=block), expected)


def test_removes_near_duplicates_of_varying_length(spark):
    rng, texts, expected = random.Random(3), [], []
    for size, percent, _ in product(
        [5, 7, 30, 100, 400, 1000, 2000], [80, 85, 90, 95], range(3)
    ):
        words = random_words(rng, size)
        near_duplicate = replace_random_words(rng, words, size * (100 - percent) // 100)
        non_duplicate = replace_random_words(rng, words, size // 5 + 1)
        for line, removed_lines in [
            (words, []),
            (near_duplicate, [0]),
            (non_duplicate, []),
        ]:
            expected.append((len(texts), removed_lines))
            texts.append(" ".join(line))
    assert_rows_equal(
        remove_repeated_lines(documents(spark, texts)).drop("text"), expected
    )


def test_lines_sharing_only_a_prefix_are_pruned_before_verification(spark, monkeypatch):
    texts = [f"{random_text(0, 12)} {random_text(seed, 20)}" for seed in range(1, 9001)]
    texts += [f"{text} and more" for text in texts[:20]]
    candidate_counts = []

    def spy_similar_groups(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return similar_groups(candidates_df, *args)

    monkeypatch.setattr(line_dedup, "similar_groups", spy_similar_groups)
    result_df = remove_repeated_lines(documents(spark, texts)).drop("text")
    assert_rows_equal(
        result_df,
        [(doc_id, [0] if doc_id >= 9000 else []) for doc_id in range(len(texts))],
    )
    assert candidate_counts == [40]


def test_all_pairs_comparison_bounds_replicated_bytes_per_pass(spark, monkeypatch):
    rng, bytes_per_pass = random.Random(4), []
    words = [word * 250 for word in random_words(rng, 20)]
    texts = [" ".join(words[:5] + rng.sample(words[5:], 15)) for _ in range(150)]
    texts += [f"{text} more" for text in texts[:30]]

    def spy_to_tiles(*args):
        tiles_df = to_tiles(*args)
        bytes_per_pass.append(
            tiles_df.selectExpr("sum(octet_length(text))").first()[0] or 0
        )
        return tiles_df

    monkeypatch.setattr(linking, "to_tiles", spy_to_tiles)
    result_df = remove_repeated_lines(
        documents(spark, texts), block=BlockSize(rows=6)
    ).drop("text")
    assert_rows_equal(
        result_df,
        [(doc_id, [0] if doc_id >= 150 else []) for doc_id in range(len(texts))],
    )
    assert max(bytes_per_pass) < 80 << 20 < sum(bytes_per_pass)


def test_lines_with_reordered_words_are_not_duplicates(spark):
    line = random_text(0, 20)
    texts = [line, " ".join(reversed(line.split()))]
    assert_rows_equal(
        remove_repeated_lines(documents(spark, texts)),
        [(0, line, []), (1, texts[1], [])],
    )


def test_edge_case_rows(spark):
    long_text = random_text(1, 30_000)
    chinese = "本网站所有内容均受版权法保护未经许可不得转载"
    cases = [
        ((None, "Home page\nno id"), "no id", [0]),
        ((0, None), None, []),
        ((1, ""), "", []),
        ((2, "Home | Page\r\n\n---\nhome  page\n"), "Home | Page\r\n\n---\n", [3]),
        ((3, "\n---\n«HOME» page…"), "\n---", [2]),
        ((4, "home page"), "", [0]),
        ((5, "twice\nhome page"), "twice", [1]),
        ((5, "twice\nhome page"), "twice", [1]),
        ((6, f"{long_text}\n{chinese}"), f"{long_text}\n{chinese}", []),
        ((7, f"first {long_text}\nown\n{chinese[:-1]}发"), "own", [0, 2]),
        ((8, "again\n" * 20_000), "again\n", list(range(1, 20_000))),
    ]
    result_df = remove_repeated_lines(
        with_clashing_columns(documents(spark, [c[0] for c in cases]))
    )
    assert result_df.columns == [*CLASHING_COLUMNS, "doc_id", "text", "removed_lines"]
    assert_rows_equal(
        result_df,
        [
            (*CLASHING_COLUMNS, row[0], text, removed_lines)
            for row, text, removed_lines in cases
        ],
    )


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_job_leaves_no_exact_duplicates_and_removes_only_near_duplicates(
    spark, data_dir
):
    lines_by_doc = {
        row.doc_id: (row.text or "").split("\n")
        for row in stored(data_dir, "documents")
    }
    result_rows = jobs.deduplicated_lines(spark, data_dir).collect()
    assert sorted(row.doc_id for row in result_rows) == sorted(lines_by_doc)
    remaining_lines = [
        tuple(reference_tokenize(line))
        for row in result_rows
        for line in (row.text or "").split("\n")
    ]
    assert len(set(remaining_lines) - {()}) == sum(map(bool, remaining_lines))

    word_sets = [
        set(reference_tokenize(line))
        for lines in lines_by_doc.values()
        for line in lines
    ]
    removed_lines = [
        lines_by_doc[row.doc_id][line_index]
        for row in result_rows
        for line_index in row.removed_lines
    ]
    for words in (
        set(reference_tokenize(line))
        for line in random.Random(0).sample(removed_lines, 100)
    ):
        assert (
            sum(2 * len(words & other_words) >= len(words) for other_words in word_sets)
            > 1
        )
