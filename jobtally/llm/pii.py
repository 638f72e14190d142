"""Detect and mask PII using regex patterns, checksum validation and context-word scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from jobtally.llm.batches import with_scalar_udf
from jobtally.llm.corpus import packed, unpack_row, sanitize_text


class Recognizer(NamedTuple):
    """A detector for one ``kind`` of PII. Valid matches get ``score``, boosted by nearby ``cues``.

    A pattern may mark alternative end positions with an empty group named ``end``.
    """

    kind: str
    pattern: regex.Pattern
    valid: Callable[[str], bool]
    score: float
    cues: frozenset[str]


class Span(NamedTuple):
    """A PII match, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int
    score: float


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _passes_luhn(text: str) -> bool:
    digits = _extract_digits(text)
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _passes_mod_97(text: str) -> bool:
    compact = text.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_routing_number(text: str) -> bool:
    checksum = sum(
        digit * weight for digit, weight in zip(_extract_digits(text), (3, 7, 1) * 3)
    )
    return checksum > 0 and checksum % 10 == 0


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _build_recognizer(
    kind: str, pattern: str, validator: Callable, score: float, cues: str
) -> Recognizer:
    return Recognizer(
        kind, regex.compile(pattern), validator, score, frozenset(cues.split())
    )


# (*SKIP) does not change the matches. It avoids retrying a long failed match at every character.
RECOGNIZERS = (
    _build_recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        0.9,
        "contact courriel correo email mail",
    ),
    _build_recognizer(
        "ip",
        r"[0-9]+(*SKIP)(?:\.[0-9]+){3}",
        _is_ip_address,
        0.7,
        "address client host ip login",
    ),
    _build_recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        _passes_luhn,
        0.8,
        "card carte credit karte tarjeta visa",
    ),
    _build_recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone_number,
        0.7,
        "call fax mobile phone tel",
    ),
    _build_recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}(?P<end>)){2,7}(?: [A-Z0-9]{1,3})?)\b",
        _passes_mod_97,
        0.8,
        "account bank compte cuenta iban konto",
    ),
    _build_recognizer(
        "routing_number", r"\b[0-9]{9}\b", _is_routing_number, 0.3, "aba bank routing"
    ),
    _build_recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _is_social_security_number,
        0.5,
        "security ssn",
    ),
    _build_recognizer(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        _is_phone_number,
        0.3,
        "call fax mobile phone tel",
    ),
)

_NEGATIVE_CUES = frozenset(
    "dummy example invoice isbn order sample serial test version".split()
)
_CUE_BOOST = 0.3
_NEGATIVE_CUE_PENALTY = 0.2
_CONTEXT_CHARS = 40
_WORD = regex.compile(r"\p{L}+")
_DIGIT_OR_AT_SIGN = regex.compile(r"[0-9@]")
_SPAN_SCHEMA = "struct<kind: string, start: int, end: int, score: double>"
_RESULT_SCHEMA = f"struct<masked: string, spans: array<{_SPAN_SCHEMA}>>"


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add ``pii_spans`` to ``docs``, and a ``masked_text`` with each span replaced by ``[KIND]``.

    Spans are ordered by kind, following :data:`RECOGNIZERS`, then by start offset. Spans of the
    same kind never overlap; overlapping spans of different kinds share one mask. At the default
    ``min_score``, a valid email, IP address, card, international phone number or IBAN is reported
    regardless of context, while plain digit sequences require a nearby cue word.

    Rows are processed independently, without a shuffle. Null text has no spans and stays null.
    """
    detected = with_scalar_udf(
        packed(docs, "text"),
        "found",
        _RESULT_SCHEMA,
        partial(_detect_and_mask, min_score),
        sanitize_text(),
    )
    return unpack_row(
        detected,
        pii_spans=col("found.spans"),
        masked_text=coalesce("found.masked", "text"),
    )


def _detect_and_mask(min_score: float, text: str) -> dict:
    candidates = (
        Span(recognizer.kind, start, end, _score_match(recognizer, text, start, end))
        for recognizer in (RECOGNIZERS if _DIGIT_OR_AT_SIGN.search(text) else ())
        for start, end in _find_valid_matches(recognizer, text)
    )
    spans = [span for span in candidates if span.score >= min_score]
    return {"masked": _mask_spans(text, spans) if spans else None, "spans": spans}


def _find_valid_matches(recognizer: Recognizer, text: str) -> Iterator[tuple[int, int]]:
    """Yield each match's longest valid span, since "BIC" or "EUR" can look like an IBAN group."""
    cursor = 0
    while match := recognizer.pattern.search(text, cursor):
        start, cursor = match.span()
        alternative_ends = (
            match.ends("end") if "end" in recognizer.pattern.groupindex else []
        )
        for end in (cursor, *reversed(alternative_ends)):
            if recognizer.valid(text[start:end]):
                yield start, end
                cursor = end
                break


def _score_match(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    before = text[max(0, start - _CONTEXT_CHARS) : start]
    after = text[end : end + _CONTEXT_CHARS]
    words = set(_WORD.findall(f"{before} {after}".lower()))
    delta = _CUE_BOOST * bool(words & recognizer.cues) - _NEGATIVE_CUE_PENALTY * bool(
        words & _NEGATIVE_CUES
    )
    return round(min(1.0, recognizer.score + delta), 2)


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
