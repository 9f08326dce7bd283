"""Blocking keys for word-level edit distance: similar texts are guaranteed to share a key."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from changeloom.llm.ragged import RaggedArray, mix64, odd_constants
from changeloom.llm.words import HashedWords

_NGRAM_WORDS = 4
_LENGTH_BUCKET_STARTS = 16 ** np.arange(1, 15)
# N-grams are ranked by text index, then by estimated word frequency, then by hash bits.
_COMMONNESS_BITS, _HASH_BITS = 8, 24
_RARE_WORD_BYTES = 10
_CODE_HASH_BITS = 12


def encode_word_hashes(words: HashedWords) -> pa.Array:
    """Encode each text with two bytes per word: the word's length and the top bits of its hash.

    Equal words get equal codes, so encoding never increases the edit distance between two texts.
    """
    codes = (words.hashes.values >> np.uint64(64 - _CODE_HASH_BITS)).astype(np.uint16)
    codes |= (
        np.minimum(words.lengths, _RARE_WORD_BYTES).astype(np.uint16) << _CODE_HASH_BITS
    )
    return (
        RaggedArray(codes, words.hashes.offsets)
        .to_arrow(pa.large_binary())
        .cast(pa.binary())
    )


def abridged_keys(texts: pa.Array, percent: int) -> RaggedArray:
    """Compute ``edit_blocking_keys`` for texts encoded by ``encode_word_hashes``."""
    packed = RaggedArray.of_texts(texts)
    codes = packed.values.view(np.uint16)
    lengths = (codes >> _CODE_HASH_BITS).view(np.int16)
    return edit_blocking_keys(
        HashedWords(RaggedArray(codes.astype(np.uint64), packed.offsets // 2), lengths),
        percent,
    )


def edit_blocking_keys(words: HashedWords, percent: int) -> RaggedArray:
    """Return one row of blocking keys per text. Distinct texts with an edit similarity of at least
    ``percent`` share a key, regardless of their length or the position of the edits.

    An edit changes at most ``width`` n-grams of ``width`` words, which bounds how many of a text's
    n-grams a match can lack. Each text keeps a prefix one longer than that bound under a global
    ordering, so both keep their first common n-gram (prefix filtering; Chaudhuri et al., 2006).
    N-grams of short words sort last, which only serves to avoid unnecessary comparisons.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"the similarity must be from 1 to 100 percent, not {percent}")
    word_counts = words.hashes.sizes
    max_edit_percent = 100 - percent
    width = min(_NGRAM_WORDS, 100 // max(max_edit_percent, 1))
    ngrams, ranks = _rank_ngrams(words, width)
    # A text with no words, or too short to allow any edit, only matches exact duplicates.
    needs_keys = (word_counts > 0) & ((word_counts + 1) * max_edit_percent >= 100)
    last_prefix_idx = (
        ngrams.offsets[:-1] + width * word_counts * max_edit_percent // 100
    )
    max_ranks = np.full(len(word_counts), -1)
    max_ranks[needs_keys] = np.sort(ranks)[
        np.minimum(last_prefix_idx, ngrams.offsets[1:] - 1)[needs_keys]
    ]
    prefixes = ngrams.where(ranks <= np.repeat(max_ranks, ngrams.sizes))
    return _expand_by_length_bucket(prefixes, word_counts, word_counts * 100 // percent)


def _rank_ngrams(words: HashedWords, width: int) -> tuple[RaggedArray, np.ndarray]:
    """Return the hashes and ranks of all ``width``-word n-grams, padding both ends of each text."""
    padding, word_hashes = width - 1, words.hashes
    offsets = word_hashes.offsets + padding * np.arange(len(word_hashes) + 1)
    is_word = np.ones(offsets[-1] + padding, bool)
    is_word[offsets[:, None] + np.arange(padding)] = False
    padded_hashes = np.zeros(len(is_word), np.uint64)
    # Padding scores as more frequent than any word.
    word_freq_scores = np.full(len(padded_hashes), _RARE_WORD_BYTES + 2, np.uint8)
    padded_hashes[is_word] = word_hashes.values
    word_freq_scores[is_word] = np.maximum(_RARE_WORD_BYTES - words.lengths, 0).astype(
        np.uint8
    )
    ngram_hashes = np.zeros(offsets[-1], np.uint64)
    ngram_freq_scores = np.zeros(offsets[-1], np.uint8)
    for position, multiplier in enumerate(odd_constants(width)):
        ngram_hashes += padded_hashes[position : position + offsets[-1]] * multiplier
        ngram_freq_scores += word_freq_scores[position : position + offsets[-1]]
    ngrams = RaggedArray(mix64(ngram_hashes), offsets)
    ranks = np.repeat(
        np.arange(len(ngrams)) << _COMMONNESS_BITS + _HASH_BITS, ngrams.sizes
    )
    ranks |= ngram_freq_scores.astype(np.uint32) << _HASH_BITS
    ranks |= (ngrams.values >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    return ngrams, ranks


def _expand_by_length_bucket(
    keys: RaggedArray, sizes: np.ndarray, max_match_sizes: np.ndarray
) -> RaggedArray:
    """Salt each text's keys with every length bucket from its own to that of its longest possible
    match, so that a long text is not compared with every short text that shares an n-gram.
    """
    first_bucket, last_bucket = (
        np.searchsorted(_LENGTH_BUCKET_STARTS, size, "right")
        for size in (sizes, max_match_sizes)
    )
    buckets = RaggedArray.ranges(first_bucket, last_bucket - first_bucket + 1)
    replicated_keys = RaggedArray.of_texts(
        keys.to_arrow(pa.large_binary()).take(buckets.owners)
    )
    salted_keys = np.repeat(
        buckets.values.astype(np.uint64), replicated_keys.sizes // 8
    )
    salted_keys += replicated_keys.values.view(np.uint64)
    return RaggedArray(salted_keys, replicated_keys.offsets[buckets.offsets] // 8)
