"""Compute 64-bit hashes of the words and word shingles in a slice of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changeloom.llm.ragged import RaggedArray, mix64, odd_constants

# Scripts that are written without spaces; each of their characters counts as a word.
UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}"

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_class(ascii_members: str) -> bytes:
    """Build a ``match_byte_class`` lookup table for these characters and all non-ASCII bytes."""
    return bytes(code > 127 or chr(code) in ascii_members for code in range(256))


def match_byte_class(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


_ALPHANUMERIC = build_byte_class(string.ascii_letters + string.digits)
_NOT_WHITESPACE = bytes(chr(code) not in string.whitespace for code in range(256))


@dataclass(frozen=True)
class HashedWords:
    """Word ``hashes``, one row per text, and the corresponding word ``lengths`` in bytes."""

    hashes: RaggedArray
    lengths: np.ndarray


def tokenize_whitespace(texts: pa.Array) -> HashedWords:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    return _tokenize(pc.ascii_lower(texts), _NOT_WHITESPACE)


def tokenize_normalized(texts: pa.Array) -> HashedWords:
    """Lowercase and hash each run of letters and digits in any script, ignoring punctuation."""
    split_pattern = rf"([{UNSPACED_SCRIPTS}])|[^\x00-\x7F\pL\pM\pN]"
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts), split_pattern, r" \1 ")
    return _tokenize(spaced, _ALPHANUMERIC)


def _tokenize(texts: pa.Array, word_byte_class: bytes) -> HashedWords:
    text = RaggedArray.of_texts(pc.binary_join_element_wise(texts, "", " "))
    boundaries = np.flatnonzero(
        np.diff(match_byte_class(text.values, word_byte_class), prepend=False)
    )
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    hashes = _hash_spans(text.values, starts, lengths)
    return HashedWords(
        RaggedArray(hashes, np.searchsorted(starts, text.offsets)), lengths
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(uint64_view[offsets] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_blocks = RaggedArray.ranges(1, (lengths[long_spans] - 1) // 8)
    spans = long_spans[tail_blocks.owners]
    block_offsets = tail_blocks.values * 8
    tail_hashes = hash_blocks(
        starts[spans] + block_offsets, lengths[spans] - block_offsets
    )
    hashes[long_spans] += np.add.reduceat(tail_hashes, tail_blocks.offsets[:-1])
    return hashes


def build_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each window of ``width`` words, in order. Shorter texts get one shingle, empty ones none."""
    pad_size = width - 1
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_size), 0)
    window_hashes = np.zeros(max(len(padded) - pad_size, 0), np.uint64)
    for offset, multiplier in enumerate(odd_constants(width)):
        window_hashes += padded[offset : offset + len(window_hashes)] * multiplier
    counts = np.maximum(words.sizes - pad_size, words.sizes > 0)
    positions = RaggedArray.ranges(
        words.offsets[:-1] + pad_size * np.arange(len(words)), counts
    )
    return RaggedArray(mix64(window_hashes[positions.values]), positions.offsets)


def compute_parity_bitmaps(tokens: RaggedArray, num_bits: int) -> np.ndarray:
    """Return one bitmap of ``num_bits`` (a power of two) per text. Each token flips one bit, so
    the Hamming distance between two bitmaps is at most the number of unshared tokens.

    Tokens that collide on a bit flip other bits instead. If they cancelled out, all texts that
    repeat a few words would have similar bitmaps.
    """
    bit_indices = tokens.owners * num_bits + (
        tokens.values.view(np.int64) & num_bits - 1
    )
    counts = np.zeros(len(tokens) * num_bits, np.int32)
    np.add.at(counts, bit_indices, np.int32(1))
    collisions = np.flatnonzero(counts > 1)
    probes = RaggedArray.ranges(1, counts[collisions] - 1)
    base_bits = np.repeat(collisions, probes.sizes)
    probe_bits = (base_bits & -num_bits) + (
        base_bits + probes.values * (2 * base_bits + 1) & num_bits - 1
    )
    flips = (counts > 0).view(np.uint8)
    np.add.at(flips, probe_bits, np.uint8(1))
    return np.packbits(flips & 1).view(np.uint64).reshape(len(tokens), num_bits // 64)


def generate_minhash_multipliers(num_hashes: int) -> np.ndarray:
    """Return one multiplier per MinHash function; each permutes a shingle's low 32 bits."""
    return odd_constants(num_hashes).astype(np.uint32)


def compute_minhashes(sets: RaggedArray, num_hashes: int) -> np.ndarray:
    """Return a MinHash signature of ``num_hashes`` values per set, all zero for an empty set."""
    non_empty = sets.sizes > 0
    values = sets.values.astype(np.uint32)
    starts = sets.offsets[:-1][non_empty]
    permuted = np.empty_like(values)
    signatures = np.zeros((num_hashes, len(sets)), np.uint32)
    for row, multiplier in zip(
        signatures, generate_minhash_multipliers(num_hashes), strict=True
    ):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return signatures.T
