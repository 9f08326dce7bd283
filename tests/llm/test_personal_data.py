"""All addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from changeloom.llm import jobs
from changeloom.llm.personal_data import HIGH_CONFIDENCE_KINDS, find_personal_data
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import assert_rows_equal, stored


def high_confidence_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value):
        weighted = [
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        ]
        return (
            12 <= len(weighted) <= 19
            and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) < 256,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, texts) -> list:
    return sorted(find_personal_data(documents(spark, texts)).collect())


def test_job_matches_brute_force(spark, data_dir):
    expected = []
    for row in stored(data_dir, "documents"):
        spans = high_confidence_spans(row.text)
        counts = [
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_KINDS
        ]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (row.doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert_rows_equal(jobs.personal_data_spans(spark, data_dir).drop("spans"), expected)


def test_random_fragments_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a", "@b.c", "@", "_", ".", "-", " ", "+1", "(", ")", "😀", "٣", "0", "42"]
    parts += ["4242", "256", ".1", ".007", ".255", "555-0100"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 150))) for _ in range(1500)]
    expected = [high_confidence_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == set(
        HIGH_CONFIDENCE_KINDS
    )
    actual = [
        [s[:3] for s in row.spans if s.kind in HIGH_CONFIDENCE_KINDS]
        for row in scan(spark, texts)
    ]
    assert actual == expected


def test_redacts_only_identifiers_that_pass_validation(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32.": "[IBAN].",
        "GB83 WEST 1234 5698 7654 32.": None,
        "BE68 5390 0754 7034 EUR": "[IBAN] EUR",
        "4111 1111 1111 1111": "[CARD]",
        "4111 1111 1111 1112": None,
        "12345678Z": "[ES_DNI]",
        "12345678A": None,
        "2 55 08 14 168 030 33": "[FR_NIR]",
        "2 55 08 14 168 030 34": None,
        "078-05-1120": "[US_SSN]",
        "666-05-1120": None,
        "routing 123456780": "routing [US_ROUTING]",
        "routing 123456781": None,
        "2001:db8::7334": "[IPV6]",
        "2001:12:30": None,
    }
    assert [row.redacted for row in scan(spark, cases)] == [
        cases[text] or text for text in cases
    ]


def test_context_words_adjust_confidence_score(spark):
    texts = [
        f"{context} 10.2.0.1"
        for context in ("client", "client seen far off at", "at", "version")
    ]
    near_score, far_score, base_score, penalized_score = (
        row.spans[0].score for row in scan(spark, texts)
    )
    assert 1 > near_score > far_score > base_score > 0.5 > penalized_score > 0
    ambiguous_texts = [
        "call (212) 555-0100",
        "(212) 555-0100",
        "123456780",
        "order 078-05-1120",
    ]
    assert [len(row.spans) for row in scan(spark, ambiguous_texts)] == [1, 0, 0, 0]


def test_handles_edge_case_rows(spark):
    long_prefix = f"{'a' * 300_000} {'7' * 300_000} "
    texts = [
        None,
        "",
        "😀 ann@example.org",
        f"{long_prefix}{'0' * 5000}1.2.3.4",
        *[(None, "1.2.3.4")] * 2,
    ]
    result_df = find_personal_data(with_clashing_columns(documents(spark, texts)))
    expected = [
        (0, [], ""),
        (1, [], ""),
        (2, [2], "😀 [EMAIL]"),
        (3, [len(long_prefix)], f"{long_prefix}[IP]"),
    ]
    summary_df = result_df.select("doc_id", F.col("spans.start"), "redacted")
    assert_rows_equal(summary_df, expected + [(None, [0], "[IP]")] * 2)
    assert scan(spark, []) == []
