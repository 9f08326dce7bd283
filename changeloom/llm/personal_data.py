"""Detect personal data (PII) using regex matching, validation and context-based scoring."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from changeloom.llm import checksums
from changeloom.llm.frames import select_texts
from changeloom.llm.spans import redacted

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"

# Words that suggest a number identifies an object rather than a person.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "version release build order invoice serial isbn sku model item tracking ticket sample".split()
)
CONTEXT_WORDS, CONTEXT_CHARS = 5, 80

# Log-odds boost from an adjacent context word; decays linearly to about half with distance.
CONTEXT_WEIGHT = 3.0

_WORD_PATTERN = regex.compile(r"\p{L}+")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    A match of ``pattern`` that passes the ``confirm`` validator has a base score of ``log_odds``,
    boosted by any of the space-separated ``context`` words nearby. If ``certain`` is set, matches
    are reported regardless of score. If ``may_overrun`` is set, a match that fails validation is
    retried with its trailing space-separated parts removed one at a time.
    """

    kind: str
    pattern: str
    confirm: Callable[[str], bool]
    log_odds: float
    context: str
    certain: bool = False
    may_overrun: bool = False

    def confirmed(self, text: str) -> Iterator[tuple[int, int]]:
        for match in regex.finditer(self.pattern, text):
            value = match[0]
            while value and not self.confirm(value):
                value = value.rpartition(" ")[0] if self.may_overrun else ""
            if value:
                yield match.start(), match.start() + len(value)

    def score(self, text: str, start: int, end: int) -> float:
        """Return the probability that the span is personal data, given the surrounding words."""
        words_before = _WORD_PATTERN.findall(
            text[max(start - CONTEXT_CHARS, 0) : start].lower()
        )[::-1]
        words_after = _WORD_PATTERN.findall(text[end : end + CONTEXT_CHARS].lower())
        nearby_words = [
            *enumerate(words_before[:CONTEXT_WORDS]),
            *enumerate(words_after[:CONTEXT_WORDS]),
        ]

        def score_context(keywords) -> float:
            weights = [
                1 - distance / (2 * CONTEXT_WORDS)
                for distance, word in nearby_words
                if word in keywords
            ]
            return CONTEXT_WEIGHT * max(weights, default=0)

        log_odds = (
            self.log_odds
            + score_context(self.context.split())
            - score_context(NEGATIVE_CONTEXT_WORDS)
        )
        return 1 / (1 + math.exp(-log_odds))


_PHONE_CONTEXT_WORDS = (
    "phone tel telephone call mobile cell fax téléphone telefon handy teléfono móvil"
)
_IP_CONTEXT_WORDS = "ip ipv address host client login adresse dirección"

# The lookbehinds only prevent a failed match from being retried within the same run of characters.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        2.0,
        "email mail contact write courriel correo kontakt",
        certain=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        checksums.is_ipv4,
        0.5,
        _IP_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        checksums.is_card_number,
        1.0,
        "card credit debit visa mastercard amex cvv expires carte karte kreditkarte tarjeta",
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        checksums.is_phone_number,
        1.0,
        _PHONE_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        checksums.is_iban,
        3.0,
        "iban account bank transfer konto compte virement cuenta",
        may_overrun=True,
    ),
    Recognizer(
        "us_ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        checksums.is_social_security_number,
        0.3,
        "ssn social security taxpayer",
    ),
    Recognizer(
        "us_routing",
        r"\b[0-9]{9}\b",
        checksums.is_routing_number,
        -1.5,
        "routing aba bank wire",
    ),
    Recognizer(
        "fr_nir",
        r"\b[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}\b",
        checksums.is_french_insurance_number,
        0.5,
        "nir insee sécurité sociale assuré",
    ),
    Recognizer(
        "es_dni",
        r"\b[0-9]{8}-?[A-Z]\b",
        checksums.is_spanish_identity_number,
        0.5,
        "dni nif documento identidad",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?![\w:])",
        checksums.is_ipv6,
        0.5,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(]|[0-9)][ .-]?)\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,8}){1,4}(?![ .-]?[0-9]|\w)",
        checksums.is_phone_number,
        -1.5,
        _PHONE_CONTEXT_WORDS,
    ),
)
HIGH_CONFIDENCE_KINDS = tuple(
    recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    prefilter_pattern: str = "[0-9@]",
) -> DataFrame:
    """Return ``doc_id``, personal data ``spans`` and ``redacted`` text for each row of ``docs``.

    Each span has ``kind``, ``start``, ``end`` and ``score``. Spans are sorted by start, then by
    recognizer order; spans of different kinds may overlap. Only texts matching
    ``prefilter_pattern`` are sent from the JVM to the Python UDF, so the pattern must match
    anything the recognizers accept.

    Null text is treated as empty and has no spans, and long text is scanned in full. Rows are
    processed independently, so null and duplicate IDs pass through. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(SPANS_TYPE))

    def scan_text(text: str) -> list[tuple[str, int, int, float]]:
        spans = [
            (recognizer.kind, start, end, score)
            for recognizer in recognizers
            for start, end in recognizer.confirmed(text)
            if (score := recognizer.score(text, start, end)) >= min_score
            or recognizer.certain
        ]
        return sorted(spans, key=lambda span: span[1])

    @F.arrow_udf(SPANS_TYPE)
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(text.as_py()) if text.is_valid else [] for text in texts],
            arrow_type,
        )

    text = F.col("text")
    scanned_df = select_texts(docs).withColumn(
        "spans", scan_batch(F.when(text.rlike(prefilter_pattern), text))
    )
    return scanned_df.select(
        "doc_id", "spans", redacted(text, F.col("spans")).alias("redacted")
    )
