"""Test PII detection against full-text regex scans. All names and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, read_records
from tests.llm.corpus import frame, with_conflicting_columns
from tillroll.llm.jobs import personal_data_spans
from tillroll.llm.personal_data import SpanFinder, redact_personal_data

span_finder = SpanFinder()


def count_digits(value: str) -> int:
    return len(re.findall("[0-9]", value))


def passes_luhn(value: str) -> bool:
    digits = map(int, reversed(re.findall("[0-9]", value)))
    return (
        sum(map(int, "".join(str(d * (1 + n % 2)) for n, d in enumerate(digits)))) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda card: 13 <= count_digits(card) <= 19 and passes_luhn(card),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= count_digits(value) <= 15),
}
TEXT_FRAGMENTS = [*"@.-+ ()aZ_019é🛒İ٣\n:", "a@b.c", "255.", "256", "1.2.3", "+1 5"]
TEXT_FRAGMENTS += ["4111 1111 ", "1111-1111"]


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_anchor_expansion_matches_full_text_scan(text):
    assert [
        span for span in span_finder(text) if span[0] in REFERENCE_RULES
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("🛒 mailto:a.b+c@mail.example.org.", [("email", "a.b+c@mail.example.org")]),
        ("at 010.0.0.255 or 1.2.3.256.1", [("ip", "010.0.0.255")]),
        ("4111-1111-1111-1111, 4111111111111112", [("card", "4111-1111-1111-1111")]),
        ("+1 (555) 555-0100 4111111111111111", []),
        (
            "ana [AT] example (dot) org!",
            [("masked_email", "ana [AT] example (dot) org")],
        ),
        ("ftp://ana:hunter2@host/x", [("login", "ana:hunter2")]),
        ("[2001:db8::1]:80 at 12:30:45 in std::abc", [("ipv6", "2001:db8::1")]),
        ("from host:2001:db8::1.", [("ipv6", "2001:db8::1")]),
        ("to 12 Made Up Street now", [("address", "12 Made Up Street")]),
        ("na Rua das Flores, 12.", [("address", "Rua das Flores, 12")]),
        ("Tel: 555-0100, hotel 5550100", [("local_phone", "555-0100")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32.",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN: GB83 WEST 1234 5698 7654 32.", []),
        ("Account no. 12345-678, account 7", [("account", "12345-678")]),
        ("SSN is 123-45-6789, ssn 000-45-6789", [("ssn", "123-45-6789")]),
        ("CPF 111.444.777-35, CPF 111.444.777-36", [("cpf", "111.444.777-35")]),
    ],
)
def test_boundaries_and_validation(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in span_finder(text)
    ] == expected


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "+1 ", ":", "a:", "://", "a[at]", "tel "]
)
def test_avoids_quadratic_time_on_repetitive_input(unit):
    start = time.process_time()
    span_finder(unit * 100_000 + "@")
    assert time.process_time() - start < 5


def test_job_counts_and_hashes_spans(spark, any_corpus):
    def build_expected_row(doc: dict) -> tuple:
        spans = reference_spans(doc["text"] or "")
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    documents = read_records(any_corpus, "documents")
    assert_same_rows(
        personal_data_spans(spark, any_corpus), map(build_expected_row, documents)
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    docs = with_conflicting_columns(
        frame(spark, [(1, "é a@1.2.3.4, 5.6.7.8!"), (2, None), (3, "")])
    )
    redacted = redact_personal_data(docs)
    assert redacted.columns == docs.columns
    expected = [(1, "é [EMAIL], [IP]!"), (2, None), (3, "")]
    assert_same_rows(redacted.select("doc_id", "text"), expected)
