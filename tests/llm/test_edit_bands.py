from __future__ import annotations

import random
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pytest

from changeloom.llm.edit_bands import within_edit_distance
from changeloom.llm.line_dedup import EditSimilarity, edit_distance
from changeloom.llm.ragged import RaggedArray
from tests.llm.corpus import apply_random_edits, random_text


@pytest.mark.parametrize("allowed", range(7))
def test_matches_edit_distance_for_all_short_binary_sequences(allowed):
    texts = [words for size in range(1, 7) for words in product([0, 1], repeat=size)]
    pairs = list(combinations_with_replacement(texts, 2))
    shorter, longer = (
        RaggedArray.of_lists(pa.array(side)) for side in zip(*pairs, strict=True)
    )
    result = within_edit_distance(shorter, longer, np.full(len(pairs), allowed))
    assert result.tolist() == [edit_distance(*pair) <= allowed for pair in pairs]


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_batch_verification_matches_pairwise_verification(percent):
    rng = random.Random(percent)
    similarity = EditSimilarity(percent)
    lines = []
    for seed, max_size in enumerate([8, 40, 150, 500] * 100 + [1500] * 3):
        size = rng.randint(max_size // 2, max_size)
        line = random_text(seed, size)
        num_edits = rng.randint(0, size * (100 - percent) // 50 + 1)
        lines += [line, apply_random_edits(rng, line, num_edits) or "word"]
    tokens = similarity.tokens(pa.array(lines))
    pairs = np.arange(len(lines)).reshape(-1, 2)
    expected = [similarity.links(tokens[left], tokens[right]) for left, right in pairs]
    assert any(expected) and not all(expected)
    assert similarity.linked(tokens, pairs).tolist() == expected
