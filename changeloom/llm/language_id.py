"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each bit of the code has a binary classifier over hashed byte
n-grams (Dietterich and Bakiri, 1995). A text is assigned the language whose codeword has the lowest
loss, with each classifier weighted by its measured accuracy for that language (loss-weighted
decoding; Escalera, Pujol and Radeva, 2010).
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions.columns import case_when
from changeloom.llm.frames import SLICE_BYTES, sanitize_text, slice_bounds, select_texts
from changeloom.llm.ragged import RaggedArray
from changeloom.llm.words import (
    build_byte_class,
    match_byte_class,
    generate_minhash_multipliers,
)
from changeloom.workspace import collect_metadata

UNDETERMINED = "und"

_ORDERS, _FEATURE_BITS = (2, 3, 4), 16
_NGRAM_BATCH_SIZE = 1 << 18
_EVIDENCE_SATURATION_BYTES = 24
_LETTERS = build_byte_class(string.ascii_letters)

# Train on excerpts from passages of this length so the classifiers also handle short texts.
_PASSAGE_CHARS = 256
_EXCERPTS_PER_STEP = 128
_STEPS_PER_LANGUAGE = 100
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class SamplingConfig:
    """Training sample limits: the approximate number of ``documents``, balanced across languages,
    and the maximum number of ``passages``. Exceeding the ``languages`` limit raises an error.
    """

    documents: int = 4_000
    passages: int = 40_000
    languages: int = 500


@dataclass(frozen=True)
class LanguageModel:
    """A trained ECOC model. ``code`` and ``reliability`` have one row per language and one column
    per bit; ``weights`` and ``biases`` have one row per bit."""

    languages: list[str]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def margins(self, ngrams: RaggedArray) -> np.ndarray:
        """Return each classifier's log-odds per text. Every text must have at least one n-gram."""
        sums = np.zeros((len(self.weights), len(ngrams)))
        for start in range(0, len(ngrams.values), _NGRAM_BATCH_SIZE):
            features = ngrams.values[start : start + _NGRAM_BATCH_SIZE].astype(np.intp)
            bounds = np.clip(ngrams.offsets - start, 0, len(features))
            rows = np.flatnonzero(np.diff(bounds))
            for total, weights in zip(sums, self.weights, strict=True):
                total[rows] += np.add.reduceat(
                    weights.take(features), bounds[rows], dtype=float
                )
        return sums.T * _feature_values(ngrams)[:, None] + self.biases

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted mean logistic loss of each text against each language's codeword."""
        pos_loss = np.logaddexp(0, -margins)
        neg_loss = np.logaddexp(0, margins)
        weight = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        return (
            pos_loss @ (weight * (self.code > 0)).T
            + neg_loss @ (weight * (self.code < 0)).T
        )


def generate_codewords(count: int) -> np.ndarray:
    """Return one +1/-1 codeword per language: an exhaustive code for up to six languages,
    otherwise the one of 100 random codes with the largest minimum Hamming distance."""
    if count <= 6:
        splits = np.arange(1, max(2 ** (count - 1), 2))
        return (splits >> np.arange(count)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(0)
    balanced = np.resize([1, -1], count)[:, None].repeat(
        math.ceil(10 * math.log2(count)), axis=1
    )
    codes = (rng.permuted(balanced, axis=0) for _ in range(100))
    return min(codes, key=lambda code: (code @ code.T)[np.triu_indices(count, 1)].max())


def _extract_ngrams(texts: pa.Array) -> RaggedArray:
    """Return each text's hashed n-grams in order, using lowercase letters and single spaces."""
    pad_width = max(_ORDERS) - 1
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " "
    )
    text = RaggedArray.of_texts(
        pc.binary_join_element_wise(" " * pad_width, lowered, " ", "")
    )
    is_letter = match_byte_class(text.values, _LETTERS)
    keep = is_letter | np.roll(is_letter, 1)
    keep[text.offsets[:-1, None] + np.arange(pad_width)] = True
    letters = RaggedArray(text.values * is_letter, text.offsets).where(keep)

    padded = np.concatenate([np.zeros(pad_width, np.uint8), letters.values])
    windows = np.ndarray(len(letters.values), "<u4", padded, strides=(1,)).copy()
    features = np.empty((len(windows), len(_ORDERS)), np.uint16)
    for i, multiplier in enumerate(generate_minhash_multipliers(len(_ORDERS))):
        features[:, i] = (
            windows >> 32 - 8 * _ORDERS[i]
        ) * multiplier >> 32 - _FEATURE_BITS
    # Zero out the leading n-grams, which would overlap the previous text.
    features[letters.offsets[:-1, None] + np.arange(pad_width)] = 0
    return RaggedArray(features.ravel(), letters.offsets * len(_ORDERS))


def _feature_values(ngrams: RaggedArray) -> np.ndarray:
    """Return each text's feature scale. Evidence grows with the square root of length up to a few
    words. Beyond that, n-grams are averaged to avoid overconfidence on long bilingual texts.
    """
    return (
        np.sqrt(np.minimum(ngrams.sizes, _EVIDENCE_SATURATION_BYTES * len(_ORDERS)))
        / ngrams.sizes
    )


def train_language_model(
    labelled_df: DataFrame, sampling: SamplingConfig = SamplingConfig()
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of a bounded sample, selected by text hash.

    Rows with a null or ``und`` language and texts without letters are ignored, and passages are
    deduplicated. If no training data remains, the model has no languages.
    """
    df = select_texts(labelled_df, "lang").withColumn(
        "lang", F.col("lang").cast("string")
    )
    df = df.where(F.col("lang") != UNDETERMINED)
    counts = collect_metadata(
        df.groupBy("lang").count(), "languages", sampling.languages
    )
    rates = {
        row["lang"]: sampling.documents / len(counts) / row["count"] for row in counts
    }
    rate = case_when(
        ((F.col("lang") == lang, fraction) for lang, fraction in rates.items()), 0.0
    )
    passages = F.regexp_extract_all("text", F.lit(rf"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    sampled = (
        df.where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < rate * (1 << 40))
        .select("lang", F.explode(passages).alias("text"))
        .where(F.col("text").rlike(r"\p{L}"))
        .distinct()
        .orderBy(F.xxhash64("text"), "text", "lang")
        .limit(sampling.passages)
        .toArrow()
    )
    languages, labels = np.unique(sampled["lang"].to_numpy(), return_inverse=True)
    return _fit(languages.tolist(), labels, sampled["text"].combine_chunks())


def _fit(languages: list[str], labels: np.ndarray, passages: pa.Array) -> LanguageModel:
    """Fit one logistic regression per bit with AdaGrad. Each excerpt is scored before the update
    (progressive validation) to estimate the reliability of each bit for each language.
    """
    code = generate_codewords(len(languages))
    num_bits = code.shape[1]
    rng = np.random.default_rng(0)
    weights = np.zeros((num_bits, 1 << _FEATURE_BITS), np.float32)
    biases = np.zeros(num_bits)
    model = LanguageModel(languages, code, np.full(code.shape, 0.5), weights, biases)
    grad_sq_sum = np.full(weights.shape, 1e-2, np.float32)
    by_language = RaggedArray.of_sizes(
        np.argsort(labels, kind="stable"), np.bincount(labels)
    )
    for step in range(_STEPS_PER_LANGUAGE * len(languages)):
        targets = rng.integers(len(languages), size=_EXCERPTS_PER_STEP)
        indices = by_language.offsets[targets] + rng.integers(
            by_language.sizes[targets]
        )
        ngrams = _extract_ngrams(
            _sample_excerpts(passages.take(by_language.values[indices]), rng)
        )
        signed_margins = model.margins(ngrams) * code[targets]
        for language in np.unique(targets):
            accuracy = (signed_margins[targets == language] > 0).mean(axis=0)
            model.reliability[language] += 0.02 * (
                accuracy - model.reliability[language]
            )

        residuals = code[targets] * np.exp(-np.logaddexp(0, signed_margins))
        biases += _LEARNING_RATE * residuals.mean(axis=0) / math.sqrt(step + 1)
        active, inverse = np.unique(ngrams.values.astype(np.intp), return_inverse=True)
        for bit, scaled_residuals in enumerate(residuals.T * _feature_values(ngrams)):
            gradient = np.bincount(inverse, np.repeat(scaled_residuals, ngrams.sizes))
            grad_sq_sum[bit, active] += gradient**2
            weights[bit, active] += (
                _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[bit, active])
            )
    return model


def _sample_excerpts(passages: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Sample a contiguous span of words from each passage, with log-uniform length."""
    excerpts = []
    for passage, (exponent, position) in zip(
        passages, rng.random((len(passages), 2)), strict=True
    ):
        words = passage.as_py().split()
        count = round(len(words) ** exponent)
        start = int(position * (len(words) - count + 1))
        excerpts.append(" ".join(words[start : start + count]))
    return pa.array(excerpts)


def _decode(texts: pa.Array, model: LanguageModel, min_lead: float) -> pa.Array:
    count = len(model.languages)
    best = np.zeros(len(texts), np.int64)
    score = 0.0
    is_confident = False
    if count:
        losses = model.losses(model.margins(_extract_ngrams(texts)))
        best = losses.argmin(axis=1)
        min_loss = losses.min(axis=1)
        odds = np.sort(
            np.exp((min_loss[:, None] - losses) * model.code.shape[1] / count), axis=1
        )
        score = 1 / odds.sum(axis=1)
        lead = score * (1 - odds[:, :-1].max(axis=1, initial=0))
        is_confident = (lead >= min_lead) & (min_loss < math.log(2))
    is_known = np.logical_and(pc.match_substring_regex(texts, r"\pL"), count > 0)
    return pa.StructArray.from_arrays(
        [
            pa.array([*model.languages, UNDETERMINED]).take(
                np.where(is_known, best, count)
            ),
            pa.array(np.where(is_known, score, 0.0)),
            pa.array(~(is_known & is_confident)),
        ],
        ["lang_pred", "score", "ambiguous"],
    )


def predict_language(
    text: Column, model: LanguageModel, min_lead: float = 0.5
) -> Column:
    """Return a struct of ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

    A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_lead``, or if
    the nearest codeword fits no better than chance. Ties go to the language that sorts first. Null
    texts and texts without letters are ``und`` with score 0 and ambiguous, as is every text if the
    model has no languages. Long texts are not truncated.
    """
    decode = partial(_decode, model=model, min_lead=min_lead)

    @F.arrow_udf("struct<lang_pred: string, score: double, ambiguous: boolean>")
    def predict_udf(texts: pa.Array) -> pa.Array:
        bounds = slice_bounds(RaggedArray.of_texts(texts).sizes, SLICE_BYTES // 4)
        return pa.concat_arrays([decode(texts[start:end]) for start, end in bounds])

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return predict_udf.asNondeterministic()(sanitize_text(text))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and the fields of ``predict_language`` for each row of ``docs``.

    Rows are classified independently, so null and duplicate ids pass through. Other columns are
    ignored, and empty input produces empty output.
    """
    prediction = predict_language(F.col("text"), model, min_lead).alias("verdict")
    return select_texts(docs).select("doc_id", prediction).select("doc_id", "verdict.*")
