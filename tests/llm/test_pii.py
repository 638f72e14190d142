"""Tests for PII detection. All addresses and numbers are synthetic or published examples."""

from __future__ import annotations

import hashlib
import random
import re

from jobtally.llm.pii import find_personal_data
from jobtally.llm.queries import personal_data_spans
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_numbered_documents,
    read_stored_rows,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        13 <= len(luhn_terms) <= 19
        and sum(t - 9 * (t > 9) for t in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts):
    rows_by_id = collect_by_doc_id(
        find_personal_data(make_numbered_documents(spark, texts))
    )
    return [
        [tuple(span.values()) for span in rows_by_id[n]["pii_spans"]]
        for n in range(len(texts))
    ]


def test_core_pii_types_match_reference_rules_in_random_contexts(spark):
    rng = random.Random(6)
    fragments = [
        *"@.-+ (_é😀",
        "a",
        "b.c",
        "1",
        "007",
        "256",
        "1.2",
        "4111111111111111",
        "+44 20 7946",
    ]
    fragments += [" example ", "x@y.org", "10.0.0", "0958"]
    texts = [
        "".join(rng.choices(fragments, k=25)) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    actual = [
        [s[:3] for s in spans if s[0] in REFERENCE_RULES]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_RULES)


def test_validates_checksums_and_adjusts_confidence_for_context_words(spark):
    cases = {
        "4111 1111 1111 1111": [("card", 0, 19, 0.8)],
        "4111 1111 1111 1112": [],
        "Card 4111111111111111": [("card", 5, 21, 1.0)],
        "order 4111111111111111": [("card", 6, 22, 0.6)],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0, 27, 0.8)],
        "GB83 WEST 1234 5698 7654 32": [],
        "routing 123456780": [("routing_number", 8, 17, 0.6)],
        "routing 123456781": [],
        "about 123456780": [],
        "call (202) 555-0143": [("local_phone", 5, 19, 0.6)],
        "(202) 555-0143": [],
        "078-05-1120, not 000-05-1120": [("ssn", 0, 11, 0.5)],
        "serial 078-05-1120": [],
    }
    assert collect_pii_spans(spark, list(cases)) == list(cases.values())


def test_iban_span_end_is_determined_by_checksum(spark):
    first_iban = "BE68 5390 0754 7034"
    second_iban = "AT61 1904 3002 3457 3201"
    cases = {
        f"{first_iban} BIC ABCDBEBB": [("iban", 0, 19, 0.8)],
        f"{second_iban} 1250 EUR": [("iban", 0, 24, 0.8)],
        f"{first_iban} {second_iban}": [("iban", 0, 19, 0.8), ("iban", 20, 44, 0.8)],
        "BE69 5390 0754 7034 BIC": [],
    }
    actual = [
        [s for s in spans if s[0] == "iban"]
        for spans in collect_pii_spans(spark, list(cases))
    ]
    assert actual == list(cases.values())


def test_overlapping_spans_are_merged_when_masking(spark):
    texts = ["😀 me@10.0.0.1 or call +1 (202) 555-0143.", "nothing", None]
    assert_rows_equal(
        find_personal_data(make_numbered_documents(spark, texts)).select("masked_text"),
        [("😀 [EMAIL] or call [PHONE].",), ("nothing",), (None,)],
    )


def test_long_character_runs_are_fully_scanned_in_linear_time(spark):
    texts = ["a" * 500_000 + " a@b.c", "7" * 500_000, "0" * 9_000 + "1.2.3.4"]
    expected = [[("email", 500_001, 500_006, 0.9)], [], [("ip", 0, 9_007, 0.7)]]
    assert collect_pii_spans(spark, texts) == expected


def test_sample_dataset_report_matches_reference_rules(spark, sample_dir):
    rows_by_id = collect_by_doc_id(personal_data_spans(spark, sample_dir))
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        spans, row = plain_spans(text), rows_by_id[doc_id]
        serialized_spans = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["spans"].startswith(serialized_spans)
        assert all(
            row[f"n_{pii_type}"] == [s[0] for s in spans].count(pii_type)
            for pii_type in REFERENCE_RULES
        )
