"""Score each text by its most toxic clause, using the insult and threat grammar.

Training on labels learns additional insult words and stems, and the weight of each arc type.
Without labels, the built-in lexicon and weights are used.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.frames import TempTables, map_slices, select_by_name, select_texts
from changeloom.llm.ragged import RaggedArray, run_starts
from changeloom.llm.toxic_grammar import (
    ARC_WEIGHTS,
    END,
    HARM,
    INSULT,
    WORD,
    WORD_CLASSES,
    build_grammar,
)

_WORD_TO_CLASS = {
    word: symbol for symbol, words in WORD_CLASSES.items() for word in words.split()
}
_KNOWN_INSULTS = WORD_CLASSES[INSULT].split()
_PUNCTUATION = "".join(word for word in _WORD_TO_CLASS if not word.isalpha())

# A term is either a whole word or a stem of one of these lengths followed by a "*" wildcard.
_STEM_LENGTHS = range(8, 2, -1)

# Cap term weights so that negation and reported speech can always offset them.
_MAX_TERM_WEIGHT = 2.5

_MITIGATING_ARCS_MASK = sum(
    1 << list(ARC_WEIGHTS).index(name) for name in ("negated", "reported")
)


def _term_weight(toxic_count: int, clean_count: int) -> float:
    """Return a term's smoothed, capped log-odds of toxicity from its document counts."""
    return min(math.log((toxic_count + 2) / (clean_count + 1)), _MAX_TERM_WEIGHT)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds weights for each insult term, each arc type, each doubling of the number of
    distinct abusive words in a text (``breadth``), and texts without a match (``baseline``).
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(_KNOWN_INSULTS, _term_weight(0, 0))
    )
    arcs: Mapping[str, float] = field(default_factory=lambda: dict(ARC_WEIGHTS))
    breadth: float = 0.5
    baseline: float = -4.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits. ``documents`` caps the labelled sample size. A term is an insult candidate
    if it occurs in at least ``min_support`` toxic texts and at least ``min_precision`` of the texts
    containing it are toxic. Only the top ``terms`` candidates by support are considered.
    """

    documents: int = 20_000
    terms: int = 20_000
    min_support: int = 3
    min_precision: float = 0.5


def _tokenize(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split texts into words and punctuation plus a final period; return token ids and vocabulary."""
    normalized = pc.replace_substring(pc.utf8_lower(texts), "\n", ".")
    spaced = pc.replace_substring_regex(
        normalized, rf"([{_PUNCTUATION}])|[^\pL\pM\pN ]", r" \1 "
    )
    tokens = pc.ascii_split_whitespace(pc.binary_join_element_wise(spaced, ".", " "))
    encoded = tokens.flatten().dictionary_encode()
    sizes = tokens.value_lengths().to_numpy()
    return RaggedArray.of_sizes(encoded.indices.to_numpy(), sizes), encoded.dictionary


def _iter_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems from longest to shortest (null if a word is too short)."""
    yield words
    lengths = pc.utf8_length(words)
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater(lengths, length), stems, None)


def _unpack_arc_bits(arc_bits: np.ndarray) -> np.ndarray:
    return arc_bits[:, None] >> np.arange(len(ARC_WEIGHTS)) & 1


class _GrammarMatcher:
    """Match texts using the composed grammar's transition table and a model's lexicon."""

    def __init__(self, model: ToxicityModel):
        self._targets, self._arc_bits = build_grammar().tabulate()
        lexicon = _WORD_TO_CLASS | dict.fromkeys(model.insults, INSULT)
        self._entries = pa.array(list(lexicon))
        self._symbols = np.array([*lexicon.values(), WORD])
        self._weights = np.array(
            [*[model.insults.get(term, 0.0) for term in lexicon], 0.0]
        )

    def matches(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each match's ``clause`` index, ``arcs`` bitmask and ``term`` weight, along with
        the ``row`` index and ``breadth`` of its text."""
        tokens, vocabulary = _tokenize(texts)
        lookups = [
            pc.index_in(terms, self._entries) for terms in _iter_terms(vocabulary)
        ]
        entries = pc.coalesce(*lookups, len(self._entries)).to_numpy()[tokens.values]
        symbols = self._symbols[entries]
        clauses = np.cumsum(symbols == END) - (symbols == END)
        # Skip clauses without an insult or a harm verb, since they cannot match.
        positions = np.flatnonzero(
            np.isin(clauses, clauses[(symbols == INSULT) | (symbols == HARM)])
        )
        state = 0
        arcs = np.zeros(len(positions), np.int64)
        for step, symbol in enumerate(symbols[positions].tolist()):
            state, arcs[step] = (
                self._targets[state][symbol],
                self._arc_bits[state][symbol],
            )
        positions = positions[arcs > 0]
        arcs = arcs[arcs > 0]
        rows = tokens.offsets.searchsorted(positions, "right") - 1
        term_weights = self._weights[entries[positions]]
        is_abusive = (arcs & _MITIGATING_ARCS_MASK == 0) & (term_weights >= 0)
        distinct_word_rows = np.unique(
            [rows[is_abusive], tokens.values[positions[is_abusive]]], axis=1
        )[0]
        breadth = np.log2(
            np.maximum(np.bincount(distinct_word_rows, minlength=len(tokens)), 1)
        )
        return dict(
            row=rows,
            clause=clauses[positions],
            arcs=arcs,
            term=term_weights,
            breadth=breadth[rows],
        )


def _argmax_per_group(groups: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the index of the highest weight in each group, breaking ties by first occurrence."""
    order = np.lexsort([-weights, groups])
    return order[run_starts(groups[order])]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Score each row of ``docs`` for toxicity.

    Returns ``doc_id``, ``score`` (0 to 1), ``toxic_clauses`` (the number of clauses that score at
    least 0.5 on their own) and ``pattern`` (the arc names of the most toxic clause). The score is
    that of the most toxic clause, increased if other matches use different words.

    A clause ends at sentence punctuation or a line break. Texts without a match, including null
    and empty ones, get the model's baseline and a null pattern. Long texts are not truncated. Ties
    go to the first clause. Rows are scored independently, so null and duplicate ids pass through.
    Other columns are ignored, and empty input produces empty output.
    """
    model = model or ToxicityModel()
    matcher = _GrammarMatcher(model)
    arc_names = np.array(list(ARC_WEIGHTS))
    arc_weights = np.array([model.arcs[name] for name in arc_names])

    def score_batch(rows: pa.RecordBatch) -> dict:
        matches = matcher.matches(rows["text"])
        arcs = _unpack_arc_bits(matches["arcs"])
        weights = matches["term"] + arcs @ arc_weights
        row_argmax = _argmax_per_group(matches["row"], weights)
        clause_argmax = _argmax_per_group(matches["clause"], weights)
        log_odds = np.full(len(rows), model.baseline)
        patterns = np.full(len(rows), None)
        total_weights = (
            weights[row_argmax] + model.breadth * matches["breadth"][row_argmax]
        )
        log_odds[matches["row"][row_argmax]] = np.maximum(total_weights, model.baseline)
        patterns[matches["row"][row_argmax]] = [
            "+".join(arc_names[flags > 0]) for flags in arcs[row_argmax]
        ]
        toxic_rows = matches["row"][clause_argmax[weights[clause_argmax] >= 0]]
        return {
            "doc_id": rows["doc_id"],
            "score": _sigmoid(log_odds),
            "toxic_clauses": np.bincount(toxic_rows, minlength=len(rows)),
            "pattern": patterns,
        }

    schema = "doc_id long, score double, toxic_clauses long, pattern string"
    return map_slices(select_texts(docs), score_batch, schema)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded sample of the ``docs`` that appear in ``labels`` (``doc_id``, ``toxic``).

    Labels other than 0 and 1 and rows with a null id are ignored. Texts are deduplicated, and a
    text is toxic if any of its labels is 1. Without labels, the built-in model is returned.
    """
    typed_labels = select_by_name(labels, "doc_id", "toxic").withColumn(
        "toxic", F.col("toxic").cast("int")
    )
    valid_labels = typed_labels.where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    ).distinct()
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(
        config.documents
    )
    with TempTables(docs.sparkSession) as temp_tables:
        sample = temp_tables.store(
            select_texts(docs)
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy(F.xxhash64("text").alias("example"), "text")
            .agg(F.max("toxic").alias("toxic"))
        )
        model = ToxicityModel(_learn_insult_lexicon(sample, config))
        return _fit_weights(model, sample)


def _count_terms(rows: pa.RecordBatch) -> dict:
    """Count each term's document frequency in the batch, overall and among toxic texts."""
    tokens, vocabulary = _tokenize(rows["text"])
    word_sets = tokens.as_sets()
    is_toxic = rows["toxic"].to_numpy()
    batches = []
    for terms in _iter_terms(vocabulary):
        encoded = terms.dictionary_encode("encode")
        term_sets = RaggedArray(
            encoded.indices.to_numpy()[word_sets.values], word_sets.offsets
        ).as_sets()
        toxic_counts = np.bincount(term_sets.values, is_toxic[term_sets.owners]).astype(
            np.int64
        )
        counts = {
            "term": encoded.dictionary,
            "texts": np.bincount(term_sets.values),
            "toxic": toxic_counts,
        }
        batches.append(pa.record_batch(counts).drop_null())
    combined = pa.concat_batches(batches)
    return dict(zip(combined.schema.names, combined.columns, strict=True))


def _find_term_indices(rows: pa.RecordBatch, wanted: pa.Array) -> dict:
    """For each text, return the indices in ``wanted`` of the terms it contains."""
    tokens, vocabulary = _tokenize(rows["text"])
    indices = [
        pc.index_in(terms, wanted).fill_null(-1).to_numpy()
        for terms in _iter_terms(vocabulary)
    ]
    indices_by_word = np.column_stack(indices)
    return {
        "terms": [
            np.setdiff1d(indices_by_word[words], -1)
            for words in tokens.as_sets().rows()
        ]
    }


def _learn_insult_lexicon(
    sample: DataFrame, config: TrainingConfig
) -> dict[str, float]:
    """Extend the known insults by greedy set cover: repeatedly add the term that best covers the
    toxic texts with no insult yet. This excludes words that merely co-occur with insults.
    """
    term = F.col("term")
    toxic = F.col("toxic")
    clean = F.col("clean")
    counts = map_slices(
        sample, _count_terms, "term string, texts long, toxic long", 4 << 20
    )
    totals = counts.groupBy(term).agg(
        F.sum(toxic).alias("toxic"), F.sum(F.col("texts") - toxic).alias("clean")
    )
    is_known = term.isin(_KNOWN_INSULTS)
    is_precise = toxic >= (toxic + clean) * config.min_precision
    is_candidate = (
        is_precise & (toxic >= config.min_support) & ~term.isin("", *_WORD_TO_CLASS)
    )
    ranked = totals.where(is_known | is_candidate).orderBy(
        is_known.desc(), toxic.desc(), term
    )
    # This order breaks ties in the greedy selection: whole words first, then the longest stem.
    candidates = sorted(
        ranked.limit(config.terms).collect(),
        key=lambda row: (row.term.endswith("*"), -len(row.term), row.term),
    )

    candidate_terms = pa.array([row.term for row in candidates], pa.string())
    find_terms = partial(_find_term_indices, wanted=candidate_terms)
    examples = map_slices(
        sample.where(toxic == 1), find_terms, "terms array<int>"
    ).collect()
    selected = {
        index for index, row in enumerate(candidates) if row.term in _KNOWN_INSULTS
    }
    uncovered = [set(row.terms) for row in examples if selected.isdisjoint(row.terms)]
    coverage = Counter(index for terms in uncovered for index in terms)

    def precision(index: int) -> float:
        return coverage[index] / (coverage[index] + candidates[index].clean)

    while eligible := [
        index
        for index, count in coverage.items()
        if count >= config.min_support and precision(index) >= config.min_precision
    ]:
        best = max(
            eligible, key=lambda index: (coverage[index] * precision(index), -index)
        )
        selected.add(best)
        coverage.subtract(
            index for terms in uncovered if best in terms for index in terms
        )
        uncovered = [terms for terms in uncovered if best not in terms]
    rows = [candidates[index] for index in sorted(selected)]
    return ToxicityModel().insults | {
        row.term: _term_weight(row.toxic, row.clean) for row in rows
    }


def _fit_weights(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit a logistic regression on each text's top match, regularized towards the built-in weights."""
    matcher = _GrammarMatcher(model)

    def extract_features(rows: pa.RecordBatch) -> dict:
        matches = matcher.matches(rows["text"])
        distinct = _argmax_per_group(
            matches["row"] << len(ARC_WEIGHTS) | matches["arcs"], matches["term"]
        )
        labels = {
            name: rows[name].take(matches["row"][distinct])
            for name in ("example", "toxic")
        }
        return labels | {
            name: matches[name][distinct] for name in ("arcs", "term", "breadth")
        }

    schema = "example long, toxic int, arcs long, term double, breadth double"
    match_table = map_slices(sample, extract_features, schema).toArrow().sort_by("arcs")
    example, toxic, arc_bits, term, breadth = (
        column.to_numpy() for column in match_table.columns
    )
    features = np.column_stack([_unpack_arc_bits(arc_bits), term, breadth])
    prior = np.array([*ARC_WEIGHTS.values(), 1.0, model.breadth])
    weights, l2_penalty = prior.copy(), 4.0
    for _ in range(200):
        top_matches = _argmax_per_group(example, features @ weights)
        top_features = features[top_matches]
        gradient = top_features.T @ (
            toxic[top_matches] - _sigmoid(top_features @ weights)
        ) - l2_penalty * (weights - prior)
        weights += np.linalg.solve(
            top_features.T @ top_features / 4 + l2_penalty * np.eye(len(prior)),
            gradient,
        )

    num_texts, num_toxic = sample.agg(
        F.count("*"), F.zeroifnull(F.sum("toxic"))
    ).first()
    unmatched_toxic = num_toxic - toxic[top_matches].sum()
    baseline_odds = (unmatched_toxic + 1) / (
        num_texts - len(top_matches) - unmatched_toxic + math.exp(-model.baseline)
    )
    *arcs, term_factor, breadth_weight = weights.tolist()
    insults = {name: term_factor * weight for name, weight in model.insults.items()}
    # Negated and reported abuse is rare in labelled data, so strengthen the mitigating arcs by
    # as much as the insult weights they must offset have grown.
    excess_weight = max(
        max(insults.values()) + arcs[0] - _MAX_TERM_WEIGHT - prior[0], 0
    )
    arcs -= excess_weight * _unpack_arc_bits(np.array([_MITIGATING_ARCS_MASK]))[0]
    fitted_arcs = dict(zip(ARC_WEIGHTS, arcs.tolist(), strict=True))
    return ToxicityModel(insults, fitted_arcs, breadth_weight, math.log(baseline_odds))
