from __future__ import annotations

import random

import pytest

import corpus_pipeline
from changeloom.llm import line_dedup
from changeloom.llm.linking import similar_groups
from changeloom.locations import Location
from tests.llm.corpus import CLASHING_COLUMNS, random_text, with_clashing_columns
from tests.llm.test_language_id import generate_text
from tests.llm.test_packing import count_gapless_sequences
from tests.support import assert_rows_equal, make_df, stored

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_removes_its_target_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = [generate_text(rng, "aa" if i % 2 else "cc", 200) for i in range(20)]
    question = generate_text(rng, "aa", 20)
    rewrapped = " ".join(
        word + "\n" * (i % 20 == 19) for i, word in enumerate(texts[5].split())
    )
    injected_texts = {
        21: "12345 !!!",
        23: texts[1],
        25: f"{texts[3]}\n{generate_text(rng, 'aa', 50)}",
        27: rewrapped,
        29: f"{generate_text(rng, 'aa', 300)} {question}",
    }
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 7 else "aa" if doc_id % 2 else "cc",
            "web",
            len(text),
        )
        for doc_id, text in [*enumerate(texts), *injected_texts.items()]
    ]
    benchmark_df = make_df(spark, "item_id long, text string", [(1, question)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    docs_df, remaining_ids = make_df(spark, DOCUMENTS_SCHEMA, rows), {
        row[0] for row in rows
    }
    for (name, stage), dropped_id in zip(
        STAGES.items(), [21, 23, 27, 29], strict=False
    ):
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        input_df, docs_df, remaining_ids = (
            docs_df,
            spark.read.parquet(f"{tmp_path}/{name}"),
            remaining_ids - {dropped_id},
        )
        assert docs_df.schema == input_df.schema
        assert_rows_equal(
            docs_df.select("doc_id"), [(doc_id,) for doc_id in remaining_ids]
        )
    unique_line = injected_texts[25].split("\n")[1]
    clean_rows = [
        (i, text, "aa" if i % 2 else "cc", "web", len(text))
        for i, text in enumerate(texts)
    ]
    assert_rows_equal(
        docs_df, [*clean_rows, (25, unique_line, "aa", "web", len(unique_line))]
    )


def test_long_lines_sharing_only_a_passage_are_pruned_before_verification(
    spark, monkeypatch
):
    texts = [f"{random_text(0, 30)} {random_text(seed, 600)}" for seed in range(1, 51)]
    texts.append(f"{texts[0]} and more")
    rows = [(i, text, "aa", "web", len(text)) for i, text in enumerate(texts)]
    candidate_counts = []

    def spy_similar_groups(candidates, *args):
        candidate_counts.append(candidates.count())
        return similar_groups(candidates, *args)

    monkeypatch.setattr(line_dedup, "similar_groups", spy_similar_groups)
    assert_rows_equal(
        STAGES["line_dedup"](spark, make_df(spark, DOCUMENTS_SCHEMA, rows), ""),
        rows[:-1],
    )
    assert candidate_counts == [2]


@pytest.mark.parametrize("name", STAGES)
def test_handles_edge_case_rows(spark, smallest_tables, name):
    duplicate_row = (3, "kalo mitu", "aa", None, 9)
    long_text = random_text(0, 100_000)
    rows = [
        (1, None, None, None, None),
        (2, "", "aa", "web", 0),
        duplicate_row,
        duplicate_row,
    ]
    rows += [
        (None, "renka", "aa", "web", 5),
        (4, long_text, "aa", "web", len(long_text)),
    ]
    docs_df = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    result_df = STAGES[name](spark, docs_df, smallest_tables)
    if name == "packing":
        assert_rows_equal(
            result_df.where("piece = 0").select("doc_id"), [row[:1] for row in rows]
        )
    else:
        assert_rows_equal(
            result_df,
            [
                (*CLASHING_COLUMNS, *row)
                for row in rows
                if row[1] or name != "language_id"
            ],
        )


@pytest.mark.parametrize("name", STAGES)
def test_handles_empty_input(spark, smallest_tables, name):
    assert (
        STAGES[name](
            spark, make_df(spark, DOCUMENTS_SCHEMA, []), smallest_tables
        ).collect()
        == []
    )


def test_run_retains_only_input_and_latest_stage_output(spark, tmp_path, monkeypatch):
    rows = [(i, random_text(i, 9), "aa", "web", 60) for i in range(9)]
    files = []
    retained_per_stage = []
    make_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def record_retained_files(session, docs_df, data_dir):
        files.append(Location(session, docs_df.inputFiles()[0]))
        retained_per_stage.append([i for i, file in enumerate(files) if file.exists()])
        return docs_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, record_retained_files) for name in STAGES]
    )
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), rows)
    assert retained_per_stage == [[0], [0, 1], [0, 2], [0, 3], [0, 4]]


def test_end_to_end_run_packs_most_documents(spark, data_dir):
    packed_rows = corpus_pipeline.run(spark, data_dir).collect()
    num_docs = len(stored(data_dir, "documents"))
    assert 0.75 * num_docs < len({row.doc_id for row in packed_rows}) < 0.95 * num_docs
    assert (
        count_gapless_sequences(packed_rows, 2048)
        <= sum(row.length for row in packed_rows) / 2048 + 2
    )
