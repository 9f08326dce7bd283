from __future__ import annotations

import random
from itertools import combinations, product

import pyarrow as pa
import pytest

from changeloom.llm.edit_keys import edit_blocking_keys
from changeloom.llm.line_dedup import EditSimilarity, edit_distance
from changeloom.llm.words import tokenize_normalized
from tests.llm.corpus import random_text, random_words


def compute_key_sets(lines: list[str], percent: int = 80) -> list[set[int]]:
    keys = edit_blocking_keys(tokenize_normalized(pa.array(lines)), percent)
    return [set(row.tolist()) for row in keys.rows()]


@pytest.mark.parametrize("percent", [30, 50, 67, 80, 90])
def test_all_similar_lines_from_two_word_vocabulary_share_blocking_key(percent):
    lines = [
        words for size in range(1, 9) for words in product(["a", "longer"], repeat=size)
    ]
    lines += [("a",) * 9, ("a",) * 10]
    keyed_lines = zip(
        lines,
        compute_key_sets([" ".join(words) for words in lines], percent),
        strict=True,
    )
    for (words, keys), (other_words, other_keys) in combinations(keyed_lines, 2):
        max_edits = len(other_words) * (100 - percent) // 100
        assert keys & other_keys or edit_distance(words, other_words) > max_edits


@pytest.mark.parametrize("size", [5, 10, 16, 19, 100, 256, 300, 2000, 4096, 5000])
@pytest.mark.parametrize("step", [1, 3, 5])
@pytest.mark.parametrize("dropped", [False, True])
def test_lines_at_max_edit_distance_share_key_regardless_of_edit_positions(
    size, step, dropped
):
    words = random_words(random.Random(size), size)
    positions = range(0, size // 5 * step, step)
    # The edits are synthetic; the long replacement words come first in the token ordering.
    replacements = {pos: "" if dropped else f"replacement{pos}" for pos in positions}
    lines = [
        " ".join(words),
        " ".join(replacements.get(pos, word) for pos, word in enumerate(words)),
    ]
    assert EditSimilarity().links(*EditSimilarity().tokens(pa.array(lines)).rows())
    assert (
        compute_key_sets(lines[:1])[0]
        & compute_key_sets(["", "another line", lines[1]])[2]
    )


def test_unrelated_lines_and_lines_without_words_share_no_keys():
    keys = compute_key_sets([random_text(seed, 10 + seed) for seed in range(500)])
    assert len(set.union(*keys)) == sum(map(len, keys))
    assert compute_key_sets([""]) == [set()] and compute_key_sets(["---", ""], 30) == [
        set(),
        set(),
    ]
