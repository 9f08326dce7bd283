"""Removes exact and near-duplicate lines across a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions.columns import let
from changeloom.llm.edit_bands import within_edit_distance
from changeloom.llm.edit_keys import encode_word_hashes, abridged_keys
from changeloom.llm.frames import (
    SLICE_BYTES,
    TempTables,
    with_positional_names,
    get_positional_column,
    map_slices,
    sanitize_text,
    slice_bounds,
    store,
)
from changeloom.llm.key_hubs import with_key_hubs
from changeloom.llm.linking import similar_groups, with_component
from changeloom.llm.neighborhoods import BlockSize
from changeloom.llm.ragged import RaggedArray
from changeloom.llm.sketches import (
    SKETCH,
    WIDE_SKETCH,
    prune_hubs,
    compute_sketches,
    compute_wide_sketches,
)
from changeloom.llm.words import tokenize_normalized
from changeloom.operators.grouping import first_per_key, join_lookup

REMOVED_LINES = "removed_lines"

_LAST_ID = (1 << 63) - 1
_DOCUMENT = ["doc_id", "text_hash"]
_FINGERPRINT = ", ".join(
    [
        "doc_id long, text_hash long, line int, id long, copies long, size long, content binary",
        *[f"{name} long" for name in SKETCH],
        f"{WIDE_SKETCH} binary",
    ]
)
# Filtering one neighborhood member takes about as much space as this many corpus words.
_WORDS_PER_MEMBER = 32
_FEWEST_MEMBERS_AT_ONCE = 1_000_000
# Verification is vectorized when there are enough pairs of similar length and none is too long.
_FEWEST_TOGETHER = 16
_LONGEST_TOGETHER = 255
_WORDS_TOGETHER = 1 << 15


@dataclass(frozen=True)
class EditSimilarity:
    """Matches lines by word-level edit distance (insertions, deletions and substitutions).
    Similarity is one minus the distance divided by the word count of the longer line.
    """

    percent: int = 80

    def tokens(self, texts: pa.Array) -> RaggedArray:
        return tokenize_normalized(texts).hashes

    def most_unshared(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        max_edits = np.maximum(sizes, other_sizes) * (100 - self.percent) // 100
        return 2 * max_edits - np.abs(sizes - other_sizes)

    def links(self, tokens: np.ndarray, other_tokens: np.ndarray) -> bool:
        max_edits = max(len(tokens), len(other_tokens)) * (100 - self.percent) // 100
        if (
            len(tokens) == len(other_tokens)
            and np.count_nonzero(tokens != other_tokens) <= max_edits
        ):
            return True
        if _edit_distance_lower_bound(tokens, other_tokens) > max_edits:
            return False
        return edit_distance(tokens.tolist(), other_tokens.tolist()) <= max_edits

    def linked(self, tokens: RaggedArray, pairs: np.ndarray) -> np.ndarray:
        pairs = np.take_along_axis(pairs, np.argsort(tokens.sizes[pairs]), axis=1)
        sizes = tokens.sizes[pairs[:, 1]]
        is_match = np.zeros(len(pairs), bool)
        for batch in _batch_by_size(sizes):
            if (
                len(batch) >= _FEWEST_TOGETHER
                and sizes[batch].max() <= _LONGEST_TOGETHER
            ):
                max_edits = sizes[batch] * (100 - self.percent) // 100
                is_match[batch] = within_edit_distance(
                    *map(tokens.take, pairs[batch].T), max_edits
                )
            else:
                is_match[batch] = [
                    self.links(tokens[a], tokens[b]) for a, b in pairs[batch]
                ]
        return is_match


def _batch_by_size(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield bounded batches of indices into ``sizes``, bucketed by power of two."""
    order = np.argsort(sizes)
    for bucket in np.split(
        order, np.flatnonzero(np.diff(np.frexp(sizes[order])[1])) + 1
    ):
        for start, end in slice_bounds(sizes[bucket], _WORDS_TOGETHER):
            yield bucket[start:end]


def _edit_distance_lower_bound(words: np.ndarray, other_words: np.ndarray) -> float:
    """Return a cheap lower bound on the edit distance: each edit breaks at most two bigrams."""
    seen = np.zeros(16 << len(other_words).bit_length(), bool)
    bigrams, other_bigrams = (
        (row[:-1] * 3 + row[1:]) & len(seen) - 1 for row in (words, other_words)
    )
    seen[other_bigrams] = True
    return np.count_nonzero(~seen[bigrams]) / 2


def edit_distance(words: list[int], other_words: list[int]) -> int:
    """Compute the Levenshtein distance bit-parallel, one DP column per step (Myers, 1999).

    ``v_pos`` and ``v_neg`` have a bit set for each cell whose vertical delta is +1 or -1.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(words):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    mask = (1 << len(words)) - 1
    v_pos, v_neg = mask, 0
    for word in other_words:
        equal = match_masks.get(word, 0) | v_neg
        diag_zero = ((equal & v_pos) + v_pos ^ v_pos) | equal
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & mask
        v_neg = h_pos & diag_zero & mask
    return len(other_words) + v_pos.bit_count() - v_neg.bit_count()


def remove_repeated_lines(
    docs: DataFrame,
    similarity: EditSimilarity = EditSimilarity(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Deduplicate the lines in ``docs``, keeping one per connected component of similar lines.

    Lines are split on line feeds and compared ignoring case, punctuation and whitespace. Exact
    duplicates are identified by a 64-bit hash. ``similarity`` verifies lines that share one of
    their ``edit_blocking_keys``, which all similar lines do regardless of length.
    Each component keeps its first line in the document with the lowest ``doc_id``. Returns every
    row with all its columns, the deduplicated ``text``, and ``removed_lines``: the zero-based
    numbers of the removed lines.

    Lines without a letter or digit are always kept, as are null and empty texts. A text that loses
    every line becomes empty, and long texts are not truncated. Null ids sort last; different texts
    with the same id are ordered by hash. Rows with the same id and text count as one document and
    get the same result. An existing ``removed_lines`` column is replaced, and all other columns
    pass through. Empty input produces empty output.
    """
    doc_id = get_positional_column(docs, "doc_id").cast("long")
    text = get_positional_column(docs, "text")
    keyed = with_positional_names(docs).withColumns(
        {"doc_id": F.coalesce(doc_id, F.lit(_LAST_ID)), "text_hash": F.xxhash64(text)}
    )
    texts = keyed.select(*_DOCUMENT, sanitize_text(text).alias("text"))
    with TempTables(docs.sparkSession) as temp_tables:
        removals = store(_find_lines_to_remove(texts, similarity, block, temp_tables))

    removed = F.col(REMOVED_LINES)
    deduped_text = F.when(removed.isNull(), text).otherwise(_drop_lines(text, removed))
    return join_lookup(keyed, removals, _DOCUMENT).select(
        *[
            (deduped_text if name == "text" else F.col(f"c{i}")).alias(name)
            for i, name in enumerate(docs.columns)
            if name.lower() != REMOVED_LINES
        ],
        F.coalesce(removed, F.array().cast("array<int>")).alias(REMOVED_LINES),
    )


def _find_lines_to_remove(
    texts: DataFrame, similarity: EditSimilarity, block: BlockSize, steps: TempTables
) -> DataFrame:
    """Return the line numbers to remove for each document that has any."""
    with TempTables(texts.sparkSession) as filter_tables:
        lines = filter_tables.store(map_slices(texts, _fingerprint_lines, _FINGERPRINT))
        items = lines.where("copies > 0").drop(*_DOCUMENT, "line")
        total_words = items.agg(F.sum("size")).first()[0] or 0
        candidate_ids = _find_candidate_ids(
            items, total_words, similarity, filter_tables
        )
        locations = lines.select(*_DOCUMENT, "line", "id")
        candidates = steps.store(join_lookup(locations, candidate_ids, ["id"], "inner"))

    location = F.struct(*_DOCUMENT, "line")
    lines_to_fetch = first_per_key(
        candidates.where("hubs IS NOT NULL"), ["id"], location
    )
    groups = similar_groups(
        _fetch_lines(texts, lines_to_fetch), similarity, block, steps, total_words
    )
    grouped = with_component(candidates.drop("hubs"), groups)
    canonical = grouped.groupBy("component").agg(F.min(location).alias("keeper"))
    duplicates = join_lookup(grouped, canonical, ["component"], "inner").where(
        location != F.col("keeper")
    )
    return duplicates.groupBy(*_DOCUMENT).agg(
        F.sort_array(F.collect_set("line")).alias(REMOVED_LINES)
    )


def _find_candidate_ids(
    items: DataFrame, total_words: int, similarity: EditSimilarity, steps: TempTables
) -> DataFrame:
    """Return each ``id`` with exact duplicates or with ``hubs`` where another sketch is similar."""
    with TempTables(items.sparkSession) as blocking_tables:
        key_fn = partial(abridged_keys, percent=similarity.percent)
        keyed = steps.store(with_key_hubs(items, key_fn, total_words, blocking_tables))
    max_match_length = F.expr(f"size * 100 DIV {similarity.percent}")
    members_per_pass = max(total_words // _WORDS_PER_MEMBER, _FEWEST_MEMBERS_AT_ONCE)
    hubs = prune_hubs(
        keyed.withColumn("longest", max_match_length),
        similarity,
        members_per_pass,
        steps,
    )
    return hubs.join(keyed.where("copies > 1").select("id"), "id", "full")


def _fingerprint_lines(docs: pa.RecordBatch) -> dict:
    """Return one row per line with words. Lines with the same word sequence share an ``id``.
    ``copies`` is the count within this batch on the first occurrence, and 0 on the others.
    """
    doc_lines = pc.split_pattern(docs["text"], "\n")
    batches = []
    lines = doc_lines.flatten()
    # Add a fixed overhead per line for its id and sketch, which even short lines need.
    for start, end in slice_bounds(
        RaggedArray.of_texts(lines).sizes + 128, 2 * SLICE_BYTES
    ):
        words = tokenize_normalized(lines[start:end])
        ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words.hashes.rows()), np.uint64)
        columns = {
            "id": ids.view(np.int64),
            "size": words.hashes.sizes,
            "content": encode_word_hashes(words),
        }
        columns |= zip(SKETCH, compute_sketches(words.hashes).T, strict=True)
        batches.append(
            pa.record_batch(
                columns | {WIDE_SKETCH: compute_wide_sketches(words.hashes)}
            )
        )
    fingerprints = pa.concat_batches(batches)
    has_words = fingerprints["size"].to_numpy() > 0
    line_numbers = RaggedArray.ranges(0, doc_lines.value_lengths().to_numpy()).where(
        has_words
    )
    fingerprints = fingerprints.filter(has_words)
    _, first_indices, counts = np.unique(
        fingerprints["id"], return_index=True, return_counts=True
    )
    copies = np.zeros(len(fingerprints), np.int64)
    copies[first_indices] = counts
    return {
        **{name: docs[name].take(line_numbers.owners) for name in _DOCUMENT},
        "line": line_numbers.values.astype(np.int32),
        "copies": copies,
        **dict(zip(fingerprints.schema.names, fingerprints.columns, strict=True)),
    }


def _fetch_lines(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return ``id``, ``hubs`` and ``text`` of ``wanted`` lines, splitting each document once."""
    requests = wanted.groupBy(*_DOCUMENT).agg(
        F.collect_list(F.struct("id", "hubs", "line")).alias("requests")
    )
    with_text = let(
        F.split("text", "\n"),
        lambda lines: F.transform(
            "requests", lambda req: req.withField("text", lines[req.line])
        ),
    )
    return (
        join_lookup(texts, requests, _DOCUMENT, "inner")
        .select(F.inline(with_text))
        .drop("line")
    )


def _drop_lines(text: Column, removed: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.concat_ws("\n", F.transform(indices, lambda i: lines[i]))

    return let(F.split(text, "\n"), join_remaining)
