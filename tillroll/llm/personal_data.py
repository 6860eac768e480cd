"""Detect and redact personal data (PII) by parsing around anchor matches.

A single Aho-Corasick pass finds all anchors in a text: at-signs, plus signs, digits, URL schemes and
keywords. Parsers run only at those positions, inspecting the neighbouring characters to find the
boundaries of a value and validate it. Runtime is linear in the text length for any input.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillroll.llm.texts import make_text_udf, text_or_empty

Span = tuple[str, int, int]
_SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


class SpanParser(NamedTuple):
    """A detection rule for one kind of personal data.

    Matching scans left from an anchor over any ``lead`` characters, applies ``pattern`` at that
    position and validates the captured ``value`` group.
    """

    kind: str
    anchors: Sequence[str]
    pattern: str
    is_valid: Callable[[str], bool] = bool
    lead: str = ""


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    # Avoid false positives on source code identifiers such as a::b, which are also valid IPv6.
    return len(_extract_digits(value)) >= 3


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _is_cpf(value: str) -> bool:
    digits = _extract_digits(value)
    sums = (sum(d * (n + 1 - i) for i, d in enumerate(digits[:n])) for n in (9, 10))
    return (
        len(set(digits)) > 1 and [total * 10 % 11 % 10 for total in sums] == digits[9:]
    )


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _make_keyword_parser(
    kind: str, keywords: Sequence[str], value: str, is_valid: Callable[[str], bool]
) -> SpanParser:
    """Build a parser for a value preceded by a keyword, as in ``Account no.: 12345678``."""
    prefix = (
        rf"\b(?i:(?:{'|'.join(keywords)})\.?(?: (?:number|no\.?|nr\.?|nº))?(?: is)?)"
    )
    return SpanParser(
        kind, keywords, rf"{prefix}[ \t:#=]{{1,4}}(?P<value>{value})(?!\w)", is_valid
    )


_ALPHANUMERIC = string.ascii_letters + string.digits
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC + "._%+-"
_NON_HEX_PATTERN = "(?![0-9A-Fa-f]*+:)[0-9A-Za-z]++"
_IBAN_PATTERN = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
_ACCOUNT_PATTERN = "[0-9][0-9.-]*[0-9]"
_NAME = "[A-Za-z0-9._%+-]++"
_LABEL = "[A-Za-z0-9-]++"
_MASKED_AT = r" ?[\[({](?i:at)[\])}] ?"
_MASKED_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?)"
_STREET_NAME_PATTERN = r"(?: (?:[A-ZÀ-Þ][^\W\d_]{1,30}|d[aeou]s?|la)){1,5}"

PARSERS = (
    SpanParser(
        "email",
        "@",
        rf"(?P<value>{_NAME}@{_LABEL}(?:\.{_LABEL})+)",
        lead=_EMAIL_LOCAL_CHARS,
    ),
    SpanParser("ip", string.digits, r"(?P<value>[0-9]++(?:\.[0-9]++){3})", _is_ipv4),
    SpanParser("card", string.digits, r"(?P<value>[0-9](?:[ -]?[0-9])++)", _is_card),
    SpanParser(
        "phone",
        "+",
        r"(?P<value>\+[0-9][ ().0-9-]+[0-9])",
        _make_digit_count_validator(9, 15),
    ),
    SpanParser(
        "masked_email",
        ("[at]", "(at)", "{at}", " [at]", " (at)", " {at}"),
        rf"(?P<value>{_NAME}{_MASKED_AT}{_LABEL}(?:{_MASKED_DOT}{_LABEL})+)",
        lead=_EMAIL_LOCAL_CHARS,
    ),
    SpanParser("login", ("://",), r"://(?P<value>[^\s/?#@]++)@"),
    SpanParser(
        "ipv6",
        ":",
        rf"(?:{_NON_HEX_PATTERN}:)?(?P<value>[0-9A-Za-z:]*+)",
        _is_ipv6,
        _ALPHANUMERIC,
    ),
    SpanParser(
        "address",
        (*string.digits, "rua", "avenida", "calle"),
        rf"\b(?P<value>[0-9]{{1,5}}{_STREET_NAME_PATTERN} (?:Street|Avenue|Road|Lane|Drive|Boulevard)"
        rf"|[0-9]{{1,4}},? (?i:rue|avenue){_STREET_NAME_PATTERN}"
        rf"|(?i:rua|avenida|calle){_STREET_NAME_PATTERN},? [0-9]{{1,5}})\b",
    ),
    _make_keyword_parser(
        "local_phone",
        ("telephone", "telefone", "phone", "mobile", "fax", "tel"),
        r"\(?[0-9][ ().0-9-]{5,20}[0-9]",
        _make_digit_count_validator(7, 15),
    ),
    _make_keyword_parser("iban", ("iban",), _IBAN_PATTERN, _is_iban),
    _make_keyword_parser(
        "account",
        ("account", "acct", "conta", "konto"),
        _ACCOUNT_PATTERN,
        _make_digit_count_validator(6, 20),
    ),
    _make_keyword_parser(
        "ssn", ("ssn",), "(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}", bool
    ),
    _make_keyword_parser(
        "cpf", ("cpf",), r"[0-9]{3}\.?[0-9]{3}\.?[0-9]{3}-?[0-9]{2}", _is_cpf
    ),
)


def find_personal_data(
    docs: DataFrame, parsers: Sequence[SpanParser] = PARSERS
) -> DataFrame:
    """Add a ``spans`` column of ``(kind, start, end)``, ordered by parser and then by position.

    Positions are zero-based code point offsets, and ``end`` is exclusive. Each kind uses its
    leftmost non-overlapping matches. A match that fails validation is dropped, and no part of it is
    rescanned. Spans of different kinds may overlap. Null or empty text has no spans.
    """

    def make_detector() -> Callable[[pa.Array], list]:
        find_spans = SpanFinder(parsers)
        return lambda texts: [find_spans(text) for text in texts.to_pylist()]

    spans_udf = make_text_udf(docs.sparkSession, make_detector, _SPANS_TYPE)
    return docs.withColumn("spans", spans_udf(text_or_empty()))


def redact_personal_data(
    docs: DataFrame, parsers: Sequence[SpanParser] = PARSERS
) -> DataFrame:
    """Replace each detected span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share one placeholder. Null text stays null.
    """

    def make_redactor() -> Callable[[pa.Array], list]:
        find_spans = SpanFinder(parsers)
        return lambda texts: [
            _redact_spans(text, find_spans(text)) for text in texts.to_pylist()
        ]

    redacted = make_text_udf(docs.sparkSession, make_redactor, "string")(
        text_or_empty()
    )
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))


class SpanFinder:
    """Find spans using an Aho-Corasick automaton that maps each anchor to its parsers."""

    def __init__(self, parsers: Sequence[SpanParser] = PARSERS) -> None:
        self._parsers = parsers
        self._patterns = [re.compile(parser.pattern) for parser in parsers]
        by_anchor = defaultdict(list)
        for parser_id, parser in enumerate(parsers):
            for anchor in parser.anchors:
                by_anchor[anchor].append(parser_id)
        self._automaton = ahocorasick.Automaton()
        for anchor, parser_ids in by_anchor.items():
            self._automaton.add_word(anchor, (anchor, parser_ids))
        self._automaton.make_automaton()

    def __call__(self, text: str) -> list[Span]:
        spans = []
        last_match_ends = [0] * len(self._parsers)
        # Lowercase only ASCII letters to preserve character offsets.
        for last_pos, (anchor, parser_ids) in self._automaton.iter(
            text.encode().lower().decode()
        ):
            anchor_start = last_pos + 1 - len(anchor)
            if (
                anchor.isdigit()
                and anchor_start
                and text[anchor_start - 1] in string.digits
            ):
                continue
            for parser_id in parser_ids:
                parser, start, min_start = (
                    self._parsers[parser_id],
                    anchor_start,
                    last_match_ends[parser_id],
                )
                while start > min_start and text[start - 1] in parser.lead:
                    start -= 1
                if start >= min_start and (
                    match := self._patterns[parser_id].match(text, start)
                ):
                    last_match_ends[parser_id] = match.end()
                    if parser.is_valid(match["value"]):
                        spans.append((parser_id, *match.span("value")))
        return [
            (self._parsers[parser_id].kind, start, end)
            for parser_id, start, end in sorted(spans)
        ]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
