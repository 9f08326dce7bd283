"""SimHash fingerprints for short texts, split into blocks that similar texts tend to share."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from changeloom.llm.ragged import mix64, run_starts
from changeloom.llm.words import HashedWords

# Packed word feature layout, from high to low bits: text and block index, hash, word length.
_HASH_BITS, _LENGTH_BITS = 28, 5


@dataclass(frozen=True)
class SimHash:
    """A fingerprint of ``blocks`` 64-bit blocks, each bit a majority vote over distinct words.

    By the pigeonhole principle, fingerprints whose Hamming distance is less than the number of
    blocks share at least one block. A line has so few words that, if each contributed to every bit,
    changing one word would flip a tenth of the bits. Each word is therefore assigned to one block
    by its hash, so an edit leaves the other blocks unchanged. To avoid matching on a single common
    word, a block also includes words from the following blocks until their total length reaches
    ``quorum_bytes``.
    """

    blocks: int = 12
    quorum_bytes: int = 20

    def blocks_of(self, words: HashedWords) -> np.ndarray:
        """Return one row of fingerprint blocks per text; texts without words get all zeros."""
        hashes = words.hashes.values
        num_texts = len(words.hashes)
        block_ids = ((hashes >> np.uint64(32)) * np.uint64(self.blocks)) >> np.uint64(
            32
        )
        packed = (
            words.hashes.owners * self.blocks + block_ids.view(np.int64)
        ) << _HASH_BITS
        packed |= hashes.view(np.int64) & ((1 << _HASH_BITS) - 1)
        packed = packed << _LENGTH_BITS | np.minimum(
            words.lengths, (1 << _LENGTH_BITS) - 1
        )
        packed.sort()
        features = packed[run_starts(packed)]
        feature_bits = _HASH_BITS + _LENGTH_BITS

        block_bounds = np.searchsorted(
            features, np.arange(num_texts * self.blocks + 1) << feature_bits
        )
        feature_ranges = self._electorates(
            features & ((1 << _LENGTH_BITS) - 1), block_bounds
        )
        feature_hashes = mix64((features & ((1 << feature_bits) - 1)).view(np.uint64))
        return _majority_bits(feature_hashes, feature_ranges).reshape(
            num_texts, self.blocks
        )

    def _electorates(
        self, lengths: np.ndarray, block_bounds: np.ndarray
    ) -> list[np.ndarray]:
        """Return the start and end of each block's feature range, then those of its wraparound
        range, which continues from the text's first feature."""
        prefix_sums = np.concatenate([[0], np.cumsum(lengths)])
        text_bounds = block_bounds[:: self.blocks]
        text_start = np.repeat(text_bounds[:-1], self.blocks)
        text_end = np.repeat(text_bounds[1:], self.blocks)
        start = block_bounds[:-1]
        target_offset = prefix_sums[start] + self.quorum_bytes
        end = np.clip(
            np.searchsorted(prefix_sums, target_offset), block_bounds[1:], text_end
        )
        missing_bytes = np.maximum(target_offset - prefix_sums[end], 0)
        wrap_end = np.minimum(
            np.searchsorted(prefix_sums, prefix_sums[text_start] + missing_bytes), start
        )
        return [start, end, text_start, wrap_end]


def _majority_bits(
    feature_hashes: np.ndarray, feature_ranges: list[np.ndarray]
) -> np.ndarray:
    """Return, for each block, the bits that are set in more than half of its feature hashes.

    Each 64-bit sum packs several counters (SWAR), each just wide enough for the block with the most
    features. The counters are biased so that a majority carries into their most significant bit.
    """
    start, end, wrap_start, wrap_end = feature_ranges
    threshold = ((end - start + wrap_end - wrap_start) // 2).view(np.uint64)
    lane_width = next(
        bits for bits in (8, 16, 32) if threshold.max(initial=0) < (1 << bits - 1) - 1
    )
    lane_mask = np.uint64(sum(1 << shift for shift in range(0, 64, lane_width)))
    bias = (np.uint64((1 << lane_width - 1) - 1) - threshold) * lane_mask
    prefix_sums = np.zeros(len(feature_hashes) + 1, np.uint64)
    majority = np.zeros(len(start), np.uint64)
    for shift in np.arange(lane_width, dtype=np.uint64):
        np.cumsum(feature_hashes >> shift & lane_mask, out=prefix_sums[1:])
        start_sum, end_sum, wrap_start_sum, wrap_end_sum = (
            prefix_sums.take(indices) for indices in feature_ranges
        )
        biased_counts = bias + end_sum - start_sum + wrap_end_sum - wrap_start_sum
        majority |= (biased_counts >> np.uint64(lane_width - 1) & lane_mask) << shift
    return majority
