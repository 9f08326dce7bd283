from __future__ import annotations

import random
import zlib
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from changeloom.llm import jobs
from changeloom.llm.language_id import (
    SamplingConfig,
    generate_codewords,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import assert_rows_equal, make_df, stored

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Syllables for synthetic test languages; related languages have some syllables in common.
SYLLABLES = {
    "aa": "ka lo mi tu ren",
    "bb": "ka sch ung ber ei",
    "cc": "eau lo que ré tion",
    "dd": "ción mi ña do que",
    "ee": "да ни ко ра ст",
    "ff": "да ні ко ці ї",
    "gg": "の は に 日 本",
    "hh": "tu ber yy kk ää",
}


def generate_text(rng: random.Random, language: str, num_words: int) -> str:
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def train(spark, languages, **sampling_options):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, lang, 60), lang)
        for doc_id, lang in enumerate(languages * 20)
    ]
    rows += [
        (None, None, "aa"),
        (None, "123", "zz"),
        (None, "kalo", None),
        (None, "kalo", "und"),
    ]
    labelled_df = with_clashing_columns(make_df(spark, LABELLED_SCHEMA, rows))
    return train_language_model(labelled_df, SamplingConfig(**sampling_options))


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, list(SYLLABLES))


def identify(spark, model, texts) -> list:
    return sorted(identify_languages(documents(spark, texts), model).collect())


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    docs = {row.doc_id: row for row in stored(data_dir, "documents")}
    predictions = jobs.document_languages(spark, data_dir).collect()
    assert len(predictions) == len(docs) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    held_out = [
        (row, docs[row.doc_id])
        for row in predictions
        if row.held_out and docs[row.doc_id].text
    ]
    assert (
        np.mean([row.lang_pred == doc.lang for row, doc in held_out if doc.lang]) > 0.98
    )
    assert np.mean([row.ambiguous for row, _ in held_out]) < 0.02


@pytest.mark.parametrize("count", [2, 4, 6, 7, 40])
def test_codewords_differ_in_at_least_a_quarter_of_their_bits(count):
    codewords = generate_codewords(count)
    hamming_distances = (codewords[:, None] != codewords).mean(axis=2) + np.eye(count)
    assert (
        hamming_distances.min() >= 0.25
        and (np.abs(codewords.sum(axis=0)) < count).all()
    )


def test_corrects_bit_errors(spark, model):
    rng = random.Random(1)
    labels = list(SYLLABLES) * 10
    texts = [generate_text(rng, language, 15) for language in labels]
    signs = np.where(np.arange(len(model.biases)) < 3, -1, 1)
    corrupted_model = replace(
        model, weights=model.weights * signs[:, None], biases=model.biases * signs
    )
    assert [row.lang_pred for row in identify(spark, corrupted_model, texts)] == labels
    assert not any(row.ambiguous for row in identify(spark, model, texts))


def test_shared_words_and_unknown_scripts_are_ambiguous(spark, model):
    texts = ["αβγ δεζ ηθι κλμ", "да ко", generate_text(random.Random(2), "ee", 30)]
    unknown, shared, unambiguous = identify(spark, model, texts)
    assert unknown.ambiguous and not unambiguous.ambiguous
    assert shared.lang_pred in ("ee", "ff") and shared.score < 0.9 < unambiguous.score


def test_balanced_language_mixes_are_often_ambiguous_and_skewed_mixes_are_not(
    spark, model
):
    rng = random.Random(4)
    pairs = list(combinations(["aa", "bb", "cc", "dd", "hh"], 2))

    def count_ambiguous(num_primary, num_secondary):
        texts = [
            f"{generate_text(rng, primary, num_primary)} {generate_text(rng, secondary, num_secondary)}"
            for primary, secondary in pairs
        ]
        return sum(row.ambiguous for row in identify(spark, model, texts))

    assert (
        count_ambiguous(500, 500) >= len(pairs) / 2 and count_ambiguous(900, 100) == 0
    )


def test_edge_case_rows(spark, model):
    rng = random.Random(3)
    long_mixed_text = (
        f"{generate_text(rng, 'aa', 10_000)} {generate_text(rng, 'cc', 150_000)}"
    )
    texts = [None, "", "12 + 3 … 😀", long_mixed_text, *[(None, "SCHUNGBER EISCH")] * 2]
    result_df = identify_languages(
        with_clashing_columns(documents(spark, texts)), model
    )
    expected = [
        (0, "und"),
        (1, "und"),
        (2, "und"),
        (3, "cc"),
        (None, "bb"),
        (None, "bb"),
    ]
    assert_rows_equal(result_df.select("doc_id", "lang_pred"), expected)
    assert_rows_equal(
        result_df.where("lang_pred = 'und'").select("score", "ambiguous"),
        [(0.0, True)] * 3,
    )
    assert result_df.where("doc_id IS NULL").distinct().count() == 1
    assert identify(spark, model, []) == []


def test_training_with_zero_one_or_too_many_languages(spark):
    assert identify(spark, train(spark, []), ["kalo"]) == [(0, "und", 0.0, True)]
    assert identify(spark, train(spark, ["aa"]), ["kalo"]) == [(0, "aa", 1.0, False)]
    assert train_language_model(make_df(spark, LABELLED_SCHEMA, [])).languages == []
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(
            make_df(spark, LABELLED_SCHEMA, [(1, "a", lang) for lang in "abc"]),
            SamplingConfig(languages=2),
        )
