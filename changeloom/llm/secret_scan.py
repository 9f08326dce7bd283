"""Detect credentials by pattern and by entropy, using only built-in Spark functions."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions.columns import any_of, let, regexp_full_match
from changeloom.llm.frames import select_texts
from changeloom.llm.spans import find_all, sort_spans, redacted

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 8
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
LONG_HEX = r"[0-9a-f]{32,}"

# Kinds detected by pattern alone. The allow-list does not apply to them.
PATTERN_KINDS = ("assign", "access", "hex")

# Entropy sums use fixed-point arithmetic so the sliding window accumulates no rounding error.
_FIXED_POINT_UNIT = 2.0**-32


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule that flags a run of ``alphabet`` characters if any ``window`` of it has at
    least ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def candidate(self) -> str:
        escaped_chars = "".join(
            char if char.isalnum() else "\\" + char for char in self.alphabet
        )
        return f"[{escaped_chars}]{{{self.window},}}"


# Ordered by alphabet size. A random window has about 3.6, 3.8 and 4.25 bits per character.
CHARACTER_CLASSES = (
    CharacterClass("hex_entropy", string.hexdigits, window=32, min_bits=3.2),
    CharacterClass(
        "base36_entropy", string.ascii_uppercase + string.digits, 20, min_bits=3.5
    ),
    CharacterClass(
        "base64_entropy", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Known high-entropy false positives; a candidate is dropped if it contains a match of any pattern.
ALLOW_LIST = (
    # UUIDs
    r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z",
    # Subresource integrity digests
    r"\Asha(?:1|256|384|512)-",
    # Placeholders and sequential characters
    r"(?i)example|placeholder|changeme|dummy|xxxxxx|abcdefgh|01234567|12345678",
    # Paths, slugs and identifiers, where no digit is adjacent to a letter
    r"\A(?!.*(?:[A-Za-z][0-9]|[0-9][A-Za-z]))",
)


def max_window_entropy(value: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over sliding windows of ``value``.

    A window's entropy is ``log2(w) - sum(c * log2(c)) / w`` over its character counts ``c``. Each
    step changes two counts, so the sum is updated incrementally from a lookup table of deltas.
    """
    window = char_class.window
    terms = [
        round(count * math.log2(count or 1) / _FIXED_POINT_UNIT)
        for count in range(window + 2)
    ]
    deltas = F.array(
        *[F.lit(next_term - term).cast("long") for term, next_term in pairwise(terms)]
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def compute_min_total(symbols: Column) -> Column:
        def slide_window(acc: Column, index: Column) -> Column:
            incoming = symbols[index]
            outgoing = F.get(symbols, index - window)
            counts = F.transform(
                acc.counts,
                lambda count, symbol: count
                + (symbol == incoming).cast("int")
                - symbol.eqNullSafe(outgoing).cast("int"),
            )
            decrement = F.coalesce(
                F.get(deltas, F.get(acc.counts, outgoing) - 1), F.lit(0)
            )
            increment = F.when(incoming == outgoing, decrement).otherwise(
                deltas[acc.counts[incoming]]
            )
            total = acc.total + increment - decrement
            return make_state(
                counts, total, F.least(acc.least, F.when(index >= window - 1, total))
            )

        zero_counts = F.array_repeat(F.lit(0), len(char_class.alphabet))
        initial_state = make_state(
            zero_counts, F.lit(0).cast("long"), F.lit(None).cast("long")
        )
        return F.aggregate(
            F.transform(symbols, lambda _, index: index), initial_state, slide_window
        ).least

    alphabet = F.lit(char_class.alphabet)
    symbols = F.transform(
        F.split(value, ""), lambda char: F.position(char, alphabet) - 1
    )
    return math.log2(window) - let(symbols, compute_min_total) * (
        _FIXED_POINT_UNIT / window
    )


def find_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id``, secret ``spans`` and ``redacted`` text for each row of ``docs``.

    Each span has ``kind``, ``start``, ``end`` and, if detected by entropy, its peak entropy in
    ``bits``. Spans are sorted by start, then by kind; spans of different kinds may overlap. Each
    candidate is scored by the first of ``char_classes`` that fully matches it.

    Null text is treated as empty and has no spans, and long text is scanned in full. Rows are
    processed independently, so null and duplicate IDs pass through. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    text = F.col("text")

    def to_spans(
        kind: str, matches: Column, entropy_fn=lambda _: F.lit(None).cast("double")
    ) -> Column:
        return F.transform(
            matches,
            lambda match: F.struct(
                F.lit(kind).alias("kind"),
                match.start.alias("start"),
                match.end.alias("end"),
                entropy_fn(match.value).alias("bits"),
            ),
        )

    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.value, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def find_high_entropy_spans(class_index: int, char_class: CharacterClass) -> Column:
        def is_excluded(value: Column) -> Column:
            earlier_matches = [
                regexp_full_match(value, other.candidate)
                for other in char_classes[:class_index]
            ]
            return any_of([*earlier_matches, *map(value.rlike, allow_list)])

        candidates = F.filter(
            find_all(text, char_class.candidate),
            lambda match: ~is_excluded(match.value),
        )
        scored_spans = to_spans(
            char_class.kind,
            candidates,
            lambda value: max_window_entropy(value, char_class),
        )
        return F.filter(scored_spans, lambda span: span.bits >= char_class.min_bits)

    # A cheap prefilter lets most texts skip the more expensive searches.
    prefilter_class = CharacterClass(
        "any",
        "".join(
            sorted(
                {
                    *string.hexdigits,
                    *"".join(char_class.alphabet for char_class in char_classes),
                }
            )
        ),
        min([32, *[char_class.window for char_class in char_classes]]),
        min_bits=0,
    )
    searches = [
        (
            text.contains(":") | text.contains("="),
            [
                to_spans(
                    "assign",
                    F.filter(find_all(text, ASSIGNMENT_PATTERN), is_long_enough),
                )
            ],
        ),
        (text.contains("AKIA"), [to_spans("access", find_all(text, ACCESS_KEY))]),
        (
            text.rlike(prefilter_class.candidate),
            [to_spans("hex", find_all(text, LONG_HEX))]
            + [
                find_high_entropy_spans(index, char_class)
                for index, char_class in enumerate(char_classes)
            ],
        ),
    ]
    span_arrays = [
        F.when(prefilter, F.concat(*spans)).otherwise(F.array())
        for prefilter, spans in searches
    ]
    kinds = [*PATTERN_KINDS, *[char_class.kind for char_class in char_classes]]
    scanned_df = select_texts(docs).withColumn(
        "spans", sort_spans(F.concat(*span_arrays), kinds)
    )
    return scanned_df.select(
        "doc_id", "spans", redacted(text, F.col("spans")).alias("redacted")
    )
