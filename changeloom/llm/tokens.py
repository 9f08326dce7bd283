"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from changeloom.llm.frames import (
    SLICE_BYTES,
    group_batches,
    row_sizes,
    slice_bounds,
    select_texts,
)
from changeloom.llm.ragged import RaggedArray

# Words are deduplicated across this many bytes of text, so each distinct word is encoded once.
_SHARED_BYTES = 32 << 20

# The tokenizer uses about 100 bytes of memory per token, so limit the input size of each call.
_ENCODED_BYTES = 64 << 10
_WORDS_PER_RUN = 128


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encode texts with a ``tokenizers`` JSON definition, without adding special tokens.

    Byte-level BPE never merges across the space before a word, so each distinct word is encoded
    once and the texts are reassembled from the results. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)

    @staticmethod
    def can_go_by_word(tokenizer_json: str) -> bool:
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["model"].get("dropout")
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or not _is_single_word(token["content"])
                for token in config["added_tokens"]
            )
        )

    def encode(self, slices: list[pa.Array]) -> Iterator[RaggedArray]:
        """Yield one ragged array per slice, with a row of token ids for each text."""
        if not self._by_word:
            yield from map(self._encode_each, slices)
            return
        words, slice_offsets = zip(*map(_split_into_words, slices), strict=True)
        dict_array = (
            pa.chunked_array(words, pa.string()).dictionary_encode().combine_chunks()
        )
        word_tokens = self._encode_words(dict_array.dictionary)
        indices = dict_array.indices.to_numpy()
        for word_offsets in slice_offsets:
            ids = word_tokens.take(indices[: word_offsets[-1]])
            indices = indices[word_offsets[-1] :]
            yield RaggedArray(ids.values, ids.offsets[word_offsets])

    def _encode_each(self, texts: pa.Array) -> RaggedArray:
        values, sizes = [np.empty(0, "<u4")], []
        for start, end in slice_bounds(
            RaggedArray.of_texts(texts).sizes, _ENCODED_BYTES
        ):
            batch = texts[start:end].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            values.append(
                np.fromiter(chain.from_iterable(enc.ids for enc in encodings), "<u4")
            )
            sizes += map(len, encodings)
        return RaggedArray.of_sizes(np.concatenate(values), np.array(sizes))

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode concatenated runs of words, then split the ids per word using token byte lengths."""
        text = RaggedArray.of_texts(words)
        starts = text.offsets[:-1]
        is_run_start = ~_is_word_boundary(text.values, starts)
        is_run_start[::_WORDS_PER_RUN] = True
        runs = RaggedArray(
            text.values, np.append(starts[is_run_start], len(text.values))
        )
        ids = self._encode_each(runs.to_arrow(pa.large_string())).values
        for uncached_id in np.flatnonzero(
            np.bincount(ids[self._token_bytes[ids] == 0])
        ).tolist():
            self._token_bytes[uncached_id] = len(
                self._tokenizer.id_to_token(uncached_id)
            )
        return RaggedArray(
            ids, np.cumsum(self._token_bytes[ids]).searchsorted(text.offsets, "right")
        )


def _is_single_word(content: str) -> bool:
    return content.isascii() and set(content).isdisjoint(" \n.,")


def _is_word_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the pre-tokenizer regex is guaranteed to split.

    These are a space or line feed after non-whitespace, and a period or comma after an ASCII
    letter. In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    """
    current, prev1, prev2, prev3 = (
        data[np.maximum(positions - lag, 0)] for lag in range(4)
    )
    after_space = (prev1 <= ord(" ")) | (prev2 == 0xC2) | (prev3 - np.uint8(0xE1) < 3)
    after_letter = (prev1 | 0x20) - np.uint8(ord("a")) < 26
    return (
        _matches_any_byte(current, b" \n") & ~after_space
        | _matches_any_byte(current, b".,") & after_letter
    )


def _matches_any_byte(data: np.ndarray, wanted: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == byte for byte in wanted])


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, including leading spaces, and the offset of each text's first word."""
    text = RaggedArray.of_texts(texts)
    delimiter_positions = np.flatnonzero(_matches_any_byte(text.values, b" \n.,"))
    is_boundary = np.zeros(len(text.values) + 1, bool)
    is_boundary[delimiter_positions] = _is_word_boundary(
        text.values, delimiter_positions
    )
    is_boundary[text.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = (
        RaggedArray(text.values, boundaries)
        .to_arrow(pa.large_string())
        .cast(pa.string())
    )
    return words, boundaries.searchsorted(text.offsets)


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of at most ``capacity`` ids.

    Only documents that exceed ``capacity`` are split, and every piece but the first is then full.
    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (packed little-endian uint32). ``tokenizer_file`` is read only on the driver.

    A null or empty text produces one piece containing only ``end_id``. Rows are processed
    independently, so null and duplicate document ids pass through. Other columns are ignored, and
    empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    by_word = Encoder.can_go_by_word(tokenizer_json)

    def split_into_pieces(ids: RaggedArray, doc_ids: pa.Array) -> pa.RecordBatch:
        token_counts = ids.sizes + 1
        pieces = RaggedArray.ranges(0, -(-token_counts // capacity))
        ends = (pieces.values + 1) * capacity - (-token_counts % capacity)[
            pieces.owners
        ]
        starts = np.maximum(ends - capacity, 0)
        piece_tokens = RaggedArray.of_sizes(
            np.insert(ids.values, ids.offsets[1:], end_id), ends - starts
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(pieces.owners),
                "piece": pieces.values.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": piece_tokens.to_arrow(pa.large_binary()).cast(pa.binary()),
            }
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch_group in group_batches(
            batches, _SHARED_BYTES, lambda batch: batch.nbytes
        ):
            encoder = encoder or Encoder(tokenizer_json, by_word)
            slices = [
                batch[start:end]
                for batch in batch_group
                for start, end in slice_bounds(row_sizes(batch, 1), SLICE_BYTES)
            ]
            encoded = encoder.encode([rows["text"] for rows in slices])
            yield from map(
                split_into_pieces, encoded, [rows["doc_id"] for rows in slices]
            )
            pa.default_memory_pool().release_unused()

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_texts(docs).mapInArrow(tokenize_partition, schema)
