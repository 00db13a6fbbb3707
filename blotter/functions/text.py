"""String helpers for recoding values, parsing decimals, and handling block addresses and case numbers."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

# Placeholders the source uses for missing addresses and unassigned case numbers.
PLACEHOLDER_ADDRESSES = ("", "UNKNOWN")
PLACEHOLDER_CASE_NUMBERS = ("", "PENDING")


def recode(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in `replacements`, leaving other values unchanged."""
    matches = [when(text == old, lit(new)) for old, new in replacements.items()]
    return coalesce(*matches, text)


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal string as a double. Return null for anything else, including '1e3' and 'NaN'."""
    return when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so non-ASCII letters are never mapped to ASCII."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_address(address: Column) -> Column:
    """Normalize an address for comparison: uppercase it, collapse repeated spaces and trim."""
    return trim(regexp_replace(upper(address), " {2,}", " "))


def is_known_address(normalized_address: Column) -> Column:
    """Return whether a normalized address is neither null nor a placeholder."""
    return normalized_address.isNotNull() & ~normalized_address.isin(
        *PLACEHOLDER_ADDRESSES
    )


def is_case_number(crime_id: Column) -> Column:
    """Return whether `crime_id` is neither null nor a placeholder shared by unnumbered cases."""
    return crime_id.isNotNull() & ~crime_id.isin(*PLACEHOLDER_CASE_NUMBERS)
