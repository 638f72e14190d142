"""Tests for parsing timestamps, IDs, amounts, contact details and JSON from untrusted text.

The contact details and malformed messages here are synthetic test data.
"""

from __future__ import annotations

import json
import re
from datetime import date, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtally.functions.text import (
    email_key,
    folded,
    phone_key,
    read_amount,
    read_id,
    web_host,
)
from jobtally.functions.times import loose_time, real_day, strict_time
from jobtally.operators.messages import with_payload
from tests.compare import collect_sorted_rows

TEN_AM = datetime(2024, 3, 1, 10)

PARSER_CASES = {
    strict_time: {
        "2024-03-01 10:00:00": TEN_AM,
        "2024-03-01 10:00:00.5": TEN_AM.replace(microsecond=500_000),
        "2024-03-01 10:00:00.1234": None,
        "2024-03-01T10:00:00": None,
        "2024-03-01 24:00:00": None,
        "2023-02-29 10:00:00": None,
        "2024-03-01 10:00:00\n": None,
    },
    loose_time: {
        "2024-03-01T10:00:00.123456Z": TEN_AM.replace(microsecond=123_456),
        "2024-03-01 10:00:00Z": TEN_AM,
        "2024-03-01T10:00:00+01:00": None,
        "0000-00-00 00:00:00": None,
    },
    real_day: {"2024-02-29": date(2024, 2, 29), "2024-2-29": None, "2024-02-29 ": None},
    read_id: {
        " 0012 ": 12,
        "-7": -7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.0": None,
    },
    read_amount: {" 12.50": 12.5, "-50": -50.0, "1,500": None, "1e3": None, "5.": None},
    email_key: {" Ann@Mail.Example ": "ann@mail.example", "none": None},
    phone_key: {"(555) 010-12": "55501012", "555-010": None, "000-000-0000": None},
    web_host: {
        "HTTP://WWW.A.example:80/x": "a.example",
        "https://": None,
        "ftp://a": None,
    },
}


def make_text_df(spark, texts):
    return spark.createDataFrame(
        pa.table({"msg_value": pa.array(list(texts), pa.string())})
    )


def parse_all(spark, parser, texts):
    return dict(
        collect_sorted_rows(
            make_text_df(spark, texts).select("msg_value", parser("msg_value"))
        )
    )


def single_edits(text, alphabet):
    """Return every prefix and one-character deletion, substitution and insertion of ``text``."""
    splits = [(text[:n], text[n:]) for n in range(len(text) + 1)]
    edits = {head for head, _ in splits} | {head + tail[1:] for head, tail in splits}
    for char in alphabet:
        edits |= {head + char + tail[skip:] for head, tail in splits for skip in (0, 1)}
    return edits


@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parsers_handle_valid_and_invalid_input(spark, reader):
    expected = {**PARSER_CASES[reader], "": None, None: None}
    assert parse_all(spark, reader, expected) == expected


def test_normalization_lowercases_unicode_and_trims_only_spaces(spark):
    expected = {
        text: text.strip(" ").lower() for text in (" İZMİR ", "ΟΔΟΣ", "STRAẞE", "\tÉTÉ")
    }
    assert parse_all(spark, folded, expected) == expected


def test_mutated_timestamp_parsing_matches_python(spark):
    def reference_parse(text):
        if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,3})?", text, re.ASCII):
            try:
                return datetime.fromisoformat(text)
            except ValueError:
                pass
        return None

    texts = single_edits("2024-02-29 23:59:59.12", "0369 TZ+-:.\t١")
    assert parse_all(spark, strict_time, texts) == {
        text: reference_parse(text) for text in texts
    }


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.datetimes(), min_size=30, max_size=60))
def test_iso_timestamps_round_trip(spark, times):
    expected = {ts.isoformat() + "Z": ts for ts in times}
    assert parse_all(spark, loose_time, expected) == expected


def test_mutated_message_decoding_matches_python(spark):
    def reference_decode(text):
        try:
            payload = json.loads(text)
        except ValueError:
            payload = None
        if not isinstance(payload, dict):
            return False, None, None, None
        job_id = payload.get("job_id")
        bid = payload.get("bid")
        group_id = payload.get("group_id")
        return (
            True,
            job_id if type(job_id) is int else None,
            bid if type(bid) in (int, float) else None,
            group_id if type(group_id) is int else None,
        )

    valid_json = [
        '{"job_id":12,"source":"a","bid":1.5,"group_id":3}',
        '{"job_id":"7","x":{"bid":[1,"}"]},"bid":2,"group_id":3}',
        '{"job_id":[1],"bid":"NaN","group_id":{"a":1}}',
    ]
    texts = {
        edit
        for text in valid_json
        for edit in single_edits(text, "{}[],:\"'\\ \n0.e-x")
    }
    decoded_df = with_payload(make_text_df(spark, texts))
    rows = collect_sorted_rows(
        decoded_df.select("msg_value", "well_formed", "job_id", "bid", "group_id")
    )
    assert [
        (text, *actual)
        for text, *actual in rows
        if tuple(actual) != reference_decode(text)
    ] == []
