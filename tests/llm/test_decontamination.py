from __future__ import annotations

import random

import pytest

from changeloom.llm import jobs
from changeloom.llm.decontamination import (
    find_contamination,
    flag_contaminated,
    add_long_lines,
)
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    reference_tokenize,
    random_text,
    shingle_set,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df, stored

ITEMS_SCHEMA = "item_id long, text string"


def brute_force(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    item_shingles = [
        (item_id, shingle_set(reference_tokenize(text), 5)) for item_id, text in items
    ]
    doc_shingles = [
        (doc_id, shingle_set(reference_tokenize(text), 5)) for doc_id, text in docs
    ]
    return [
        (doc_id, item_id, len(item & doc) / len(item))
        for doc_id, doc in doc_shingles
        for item_id, item in item_shingles
        if 5 * len(item & doc) >= 4 * len(item)
    ]


def test_job_matches_brute_force(spark, data_dir):
    docs = [(row.doc_id, row.text) for row in stored(data_dir, "documents")]
    matches = brute_force(
        docs, [(row.item_id, row.text) for row in stored(data_dir, "benchmark")]
    )
    assert matches
    expected = []
    for doc_id, _ in docs:
        overlaps = {
            item_id: overlap
            for matched_doc_id, item_id, overlap in matches
            if matched_doc_id == doc_id
        }
        expected.append(
            (
                doc_id,
                bool(overlaps),
                sorted(overlaps),
                max(overlaps.values(), default=0.0),
            )
        )
    assert_rows_equal(jobs.contaminated_documents(spark, data_dir), expected)


@pytest.mark.parametrize("block_bytes", [8 << 20, 20_000], ids=["one block", "several"])
def test_edited_and_split_items_of_varying_length_match_brute_force(spark, block_bytes):
    rng = random.Random(0)
    items = [
        (i, random_text(i, size))
        for i, size in enumerate([5, 6, 9, 20, 37, 70, 300, 900] * 4)
    ]
    docs = []
    for i in range(200):
        words = apply_random_edits(
            rng, rng.choice(items)[1], rng.choice([0, 0, 1, 2, 10])
        ).split()
        split_at = rng.choice([0, len(words) // 2])
        filler = random_text(100 + i, rng.choice([1, 3000]))
        docs.append(
            (
                i,
                " ".join(
                    [
                        *words[:split_at],
                        filler,
                        *words[split_at:],
                        random_text(-i - 500, i),
                    ]
                ),
            )
        )
    expected = brute_force(docs, items)
    assert 50 < len(expected) < 150 and min(overlap for *_, overlap in expected) < 0.85
    result_df = find_contamination(
        documents(spark, docs),
        make_df(spark, ITEMS_SCHEMA, items),
        block_bytes=block_bytes,
    )
    assert_rows_equal(result_df, expected)


def test_long_item_lines_can_match_independently(spark):
    lines = [random_text(0, 12), random_text(1, 40), "none of the above"]
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, "\n".join(lines)), (2, None)])
    docs_df = documents(spark, [f"{random_text(2, 50)} {lines[0]}", lines[2]])
    assert_rows_equal(find_contamination(docs_df, items_df), [])
    assert_rows_equal(
        find_contamination(docs_df, add_long_lines(items_df)), [(0, 1, 1.0)]
    )


def test_edge_case_rows(spark):
    question = "Which river flows through the old town of Ulm?"
    items = [(1, question)] * 2 + [
        (2, "blue whale"),
        (3, None),
        (4, " ?! "),
        (None, "zebu"),
    ]
    long_text = (
        f"{random_text(1, 200_000)} WHICH river—flows through, the old\ntown of ulm"
    )
    texts = [
        None,
        "",
        long_text,
        "A Blue Whale!",
        "blue or whale",
        (5, question),
        (5, question),
    ]
    docs_df = with_clashing_columns(documents(spark, [*texts, (None, "zebu")]))
    clean = [(doc_id, False, [], 0.0) for doc_id in (0, 1, 4)]
    contaminated = [(2, [1]), (3, [2]), (5, [1]), (5, [1]), (None, [])]
    result_df = flag_contaminated(
        docs_df, with_clashing_columns(make_df(spark, ITEMS_SCHEMA, items))
    )
    assert_rows_equal(
        result_df,
        clean + [(doc_id, True, item_ids, 1.0) for doc_id, item_ids in contaminated],
    )


def test_empty_documents_or_benchmark(spark):
    assert (
        flag_contaminated(
            documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    result_df = flag_contaminated(
        documents(spark, ["a"]), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert_rows_equal(result_df, [(0, False, [], 0.0)])
