from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict
from itertools import combinations, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changeloom.llm import jobs
from changeloom.llm.bin_search import SwapSearch, best_fit_decreasing
from changeloom.llm.packing import assemble_sequences, pack_pieces
from changeloom.llm.tokens import Encoder, tokenize_into_pieces, default_tokenizer_file
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df, stored

PIECES_SCHEMA = "doc_id long, piece int, length long"


def reference_token_ids(
    texts: list[str | None], tokenizer_path: str | None = None
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path or default_tokenizer_file())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def count_gapless_sequences(packed_rows: list, capacity: int) -> int:
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_path = Path(default_tokenizer_file()).with_name(name)
    rng = random.Random(0)
    fragments = [
        *"    \n\n\t\r\x1c\x85\xa0  　",
        *"aé's9.,Z—日😀\0",
        "<|endoftext|>",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)]
    tokenizer_json = tokenizer_path.read_text()
    assert Encoder.can_go_by_word(tokenizer_json) == name.startswith("byte")
    batches = [pa.array(texts[:1000]), pa.array([""]), pa.array(texts[1000:])]
    encoded = Encoder(tokenizer_json, Encoder.can_go_by_word(tokenizer_json)).encode(
        batches
    )
    expected = reference_token_ids(
        [*texts[:1000], "", *texts[1000:]], str(tokenizer_path)
    )
    assert [row.tolist() for ids in encoded for row in ids.rows()] == expected


def test_job_splits_documents_correctly_and_packs_near_optimally(spark, data_dir):
    docs, expected = stored(data_dir, "documents"), []
    for row, ids in zip(
        docs, reference_token_ids([row.text for row in docs]), strict=True
    ):
        ids = np.array([*ids, 0], "<u4")
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (row.doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed_df = jobs.packed_pieces(spark, data_dir)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    min_sequences = math.ceil(sum(row[3] for row in expected) / 2048)
    assert count_gapless_sequences(packed_df.collect(), 2048) <= min_sequences + 1


def test_swap_search_uses_fewer_bins_than_best_fit_decreasing():
    rng, sizes = random.Random(0), []
    for _ in range(200):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        sizes += [first, second, 1000 - first - second]
    initial_bins = best_fit_decreasing(sizes, 1000)
    bins = SwapSearch(sizes, 1000, initial_bins).improved()
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert max(sum(sizes[item] for item in items) for items in bins) <= 1000
    assert len(initial_bins) >= 225 and len(bins) <= 210


@pytest.mark.parametrize("seed", range(20))
def test_swap_search_terminates_at_local_optimum(seed):
    sizes = random.Random(seed).choices(range(18, 62), k=60)
    packed = SwapSearch(sizes, 100, best_fit_decreasing(sizes, 100)).improved()
    bins = [[sizes[item] for item in items] for items in packed]
    if len(bins) > max(math.ceil(sum(sizes) / 100), sum(size > 50 for size in sizes)):
        for source_bin, target_bin in permutations(bins, 2):
            for num_outgoing, num_incoming in [(1, 0), (1, 1), (2, 1), (1, 2)]:
                for outgoing in combinations(source_bin, num_outgoing):
                    for delta in (
                        sum(outgoing) - sum(incoming)
                        for incoming in combinations(target_bin, num_incoming)
                    ):
                        assert not (
                            delta > 0
                            and sum(source_bin) < sum(target_bin) + delta <= 100
                        )


def test_edge_case_documents_round_trip_through_packing(spark):
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        random_text(0, 20_000),
        "x" * 5000,
        "same",
        "same",
        "no id",
    ]
    doc_ids = [*range(7), 6, None]
    docs_df = with_clashing_columns(documents(spark, zip(doc_ids, texts, strict=True)))
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, capacity=64, end_id=7), capacity=64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    expected = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.piece):
        tokens = np.frombuffer(sequences[row.sequence_id], "<u4")
        restored[row.doc_id] += tokens[row.offset : row.offset + row.length].tolist()
    for doc_id, tokens in zip(doc_ids, reference_token_ids(texts), strict=True):
        expected[doc_id] += [*tokens, 7]
    assert restored == expected
    boundary_pieces_df = packed_df.where("doc_id IN (2, 3)").select(
        "doc_id", "piece", "start", "length"
    )
    assert_rows_equal(boundary_pieces_df, [(2, 0, 0, 64), (3, 0, 0, 1), (3, 1, 1, 64)])


def test_null_and_empty_texts_yield_only_the_end_token(spark):
    pieces_df = tokenize_into_pieces(documents(spark, [None, ""]))
    assert_rows_equal(pieces_df, [(doc_id, 0, 0, 1, bytes(4)) for doc_id in (0, 1)])


def test_duplicate_rows_are_distributed_across_shards(spark):
    rng = random.Random(0)
    rows = [(1, 0, 30)] * 1000 + [
        (doc_id, 0, rng.randint(1, 70)) for doc_id in range(2000)
    ]
    packed_rows = pack_pieces(
        make_df(spark, PIECES_SCHEMA, rows), capacity=100, shard_pieces=400
    ).collect()
    unsharded_bin_count = len(best_fit_decreasing([row[2] for row in rows], 100))
    assert count_gapless_sequences(packed_rows, 100) <= unsharded_bin_count + 8
    assert np.bincount([row.sequence_id % 8 for row in packed_rows]).max() < 480


def test_edge_case_pieces(spark):
    pieces_df = make_df(
        spark, PIECES_SCHEMA, [(1, 0, None), (2, 0, 0), (3, 0, 11), (None, None, 10)]
    )
    packed_df = pack_pieces(
        with_clashing_columns(pieces_df.withColumn("Offset", F.lit(5))), capacity=10
    )
    unassigned_rows = [
        (*CLASHING_COLUMNS, doc_id, 0, size, None, None)
        for doc_id, size in [(1, None), (2, 0), (3, 11)]
    ]
    assert_rows_equal(
        packed_df, [*unassigned_rows, (*CLASHING_COLUMNS, None, None, 10, 0, 0)]
    )


def test_empty_input(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_into_pieces(documents(spark, [])))
        ).collect()
        == []
    )
