"""Parse and normalize IDs, monetary amounts, contact details and URLs from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    contains,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)


def read_id(text: Column | str) -> Column:
    """Parse a 64-bit ID, ignoring surrounding spaces and leading zeros; return null if invalid."""
    trimmed = trim(text)
    return when(trimmed.rlike(r"\A[+-]?\d+\z"), trimmed.try_cast("bigint"))


def read_amount(text: Column | str) -> Column:
    """Parse a plain decimal amount; values like ``1,500``, ``1e3`` and ``no limit`` become null."""
    trimmed = trim(text)
    return when(trimmed.rlike(r"\A[+-]?\d+(?:\.\d+)?\z"), trimmed.try_cast("double"))


def parse_flag(text: str) -> Column:
    """Return true for exactly ``1`` and false for anything else, including null."""
    return col(text).eqNullSafe("1")


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def folded(text: Column | str) -> Column:
    """Trim and lowercase ``text`` to normalize user input for comparison."""
    return lower(trim(text))


def email_key(text: Column | str) -> Column:
    """Normalize an email address for matching; placeholders without ``@`` become null."""
    return when(contains(text, lit("@")), folded(text))


def phone_key(text: Column | str) -> Column:
    """Extract a phone number's digits; return null if fewer than seven or all identical."""
    digits = regexp_replace(text, r"\D", "")
    return when((length(digits) >= 7) & ~digits.rlike(r"\A(\d)\1*+\z"), digits)


def web_host(address: Column | str) -> Column:
    """Return the lowercase host of an HTTP(S) URL without a leading ``www.``, otherwise null."""
    host = lower(regexp_extract(address, r"\A(?i:https?)://([^/:?#]*)", 1))
    return null_if_empty(regexp_replace(host, r"\Awww\.", ""))
