"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for each hash table. Here each document has a few short
*collections* of minhashes, and every pair of collections forms the key of one table (Andoni and
Indyk, 2006), so the number of minhashes grows with the square root of the number of tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.frames import TempTables, map_slices, store, select_texts
from changeloom.llm.linking import similar_groups
from changeloom.llm.neighborhoods import BlockSize, find_hubs
from changeloom.llm.ragged import RaggedArray, intersection_size, mix64, odd_constants
from changeloom.llm.shared_keys import pack_key_matrix, find_shared_keys
from changeloom.llm.words import compute_minhashes, build_shingles, tokenize_whitespace
from changeloom.operators.grouping import join_lookup


@dataclass(frozen=True)
class Jaccard:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def tokens(self, texts: pa.Array) -> RaggedArray:
        return build_shingles(
            tokenize_whitespace(texts).hashes, self.shingle_words
        ).as_sets()

    def most_unshared(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        return (sizes + other_sizes) * (100 - self.percent) // (100 + self.percent)

    def links(self, tokens: np.ndarray, other_tokens: np.ndarray) -> bool:
        overlap = intersection_size(tokens, other_tokens)
        return 100 * overlap >= self.percent * (
            len(tokens) + len(other_tokens) - overlap
        )

    def linked(self, tokens: RaggedArray, pairs: np.ndarray) -> np.ndarray:
        rows = tokens.rows()
        return np.array(
            [self.links(rows[left], rows[right]) for left, right in pairs.tolist()],
            bool,
        )


@dataclass(frozen=True)
class TensoredBands:
    """By default, 96 minhashes give 276 tables with 8-hash keys; standard banding needs 2,208.
    The false negative rate is 1 in 18,000 at similarity 0.8 and 1 in 2 million at 0.85.
    """

    collections: int = 24
    hashes_each: int = 4

    def miss_chance(self, similarity: float) -> float:
        """Return the false negative probability, i.e. that fewer than two collections match."""
        p_match = similarity**self.hashes_each
        return (1 - p_match) ** (self.collections - 1) * (
            1 + p_match * (self.collections - 1)
        )

    def half_keys(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Return one hash per set and collection. Hashes of different collections never match."""
        num_hashes = self.collections * self.hashes_each
        salted = mix64(
            compute_minhashes(shingle_sets, num_hashes) + odd_constants(num_hashes)
        )
        return salted.reshape(
            len(shingle_sets), self.collections, self.hashes_each
        ).sum(axis=2)


def group_near_duplicates(
    docs: DataFrame,
    similarity: Jaccard = Jaccard(),
    bands: TensoredBands = TensoredBands(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) into connected components of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's lowest id) and ``kept``
    (whether the row has that id) for each row. Every match is verified on the full shingle sets.

    Null texts and texts without words match nothing, and long texts are not truncated. A row with
    a null id matches nothing, has no component and is kept. Duplicate rows get the same result;
    different texts with the same id may be treated as one document. Other columns are ignored, and
    empty input produces empty output.
    """
    signature_fn = partial(_compute_signatures, similarity=similarity, bands=bands)
    schema = "doc_id long, n_shingles long, digest binary, keys binary"
    texts = select_texts(docs)
    with TempTables(docs.sparkSession) as temp_tables:
        signatures = temp_tables.store(map_slices(texts, signature_fn, schema))
        is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        distinct_docs = temp_tables.store(
            signatures.where(is_matchable)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys"))
        )
        hubs = find_hubs(
            _build_table_keys(
                temp_tables.store(_find_shared_half_keys(distinct_docs, bands))
            )
        )
        candidates = join_lookup(texts.toDF("id", "text"), hubs, ["id"], "inner")
        total_shingles = signatures.agg(F.sum("n_shingles")).first()[0] or 0
        groups = similar_groups(
            candidates, similarity, block, temp_tables, total_shingles
        )

        digest_components = distinct_docs.join(groups, "id", "left").select(
            "digest", "id", "component"
        )
        component = F.when(is_matchable, F.coalesce("component", "id")).otherwise(
            F.col("doc_id")
        )
        return store(
            join_lookup(signatures, digest_components, ["digest"]).select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def _compute_signatures(
    docs: pa.RecordBatch, similarity: Jaccard, bands: TensoredBands
) -> dict:
    shingle_sets = similarity.tokens(docs["text"])
    return {
        "doc_id": docs["doc_id"],
        "n_shingles": shingle_sets.sizes,
        "digest": [xxhash.xxh3_128_digest(row) for row in shingle_sets.rows()],
        "keys": pack_key_matrix(bands.half_keys(shingle_sets)),
    }


def _find_shared_half_keys(distinct_docs: DataFrame, bands: TensoredBands) -> DataFrame:
    """Return the half keys each id shares with another id. Only these can form a shared key."""
    by_id = find_shared_keys(distinct_docs, bands.collections).groupBy("id")
    return by_id.agg(F.sort_array(F.collect_set("key")).alias("halves")).where(
        "size(halves) > 1"
    )


def _build_table_keys(shared_half_keys: DataFrame) -> DataFrame:
    """Return one row per id and pair of its half keys, hashed into an LSH table key."""
    exploded = shared_half_keys.select(
        "*", F.posexplode("halves").alias("place", "first")
    )
    remaining_halves = F.slice("halves", F.col("place") + 2, F.size("halves"))
    pairs = exploded.select("id", "first", F.explode(remaining_halves).alias("second"))
    return pairs.select("id", F.xxhash64("first", "second").alias("key"))
