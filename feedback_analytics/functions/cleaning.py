"""Cleaning expressions for raw registration text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedback_analytics.schema import NULL_TOKENS, NUMBER_PATTERN

_TRIM_PATTERN = r"^\s+|\s+$"


def is_null_token(col: Column) -> Column:
    """True when the value is exactly one of the missing-value tokens."""
    return col.isin(*NULL_TOKENS)


def null_tokens_to_null(col: Column) -> Column:
    """Exact null tokens become null; other text is kept unchanged."""
    return F.when(is_null_token(col), F.lit(None).cast("string")).otherwise(col)


def trimmed(col: Column) -> Column:
    return F.regexp_replace(col, _TRIM_PATTERN, "")


def is_plain_number(col: Column) -> Column:
    """True when the trimmed text is a plain decimal number (sign, digits, fraction, exponent)."""
    return trimmed(col).rlike(NUMBER_PATTERN)


def parse_number(col: Column) -> Column:
    """Plain decimal numbers become doubles; null tokens and any other text become null."""
    return F.when(
        ~is_null_token(col) & is_plain_number(col), trimmed(col).try_cast("double")
    )


def is_bad_number(col: Column) -> Column:
    """Present, not a null token, and not a plain number: text that needs fixing at the source."""
    return col.isNotNull() & ~is_null_token(col) & ~is_plain_number(col)


def is_blank(col: Column) -> Column:
    """Non-empty text made only of white space."""
    return (col != "") & col.rlike(r"^\s+$")


def ends_removed(col: Column) -> Column:
    """The text without spaces, tabs and line breaks at both ends."""
    return F.regexp_replace(col, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def match_key(col: Column) -> Column:
    """What two spellings of one name have in common: all but white space at the ends, and case. Accents count."""
    return F.lower(ends_removed(col))


def phone_digits(col: Column) -> Column:
    """The digits of a phone number without a leading +00; null when there is none."""
    digits = F.regexp_replace(F.regexp_replace(col, r"^[ \t\r\n]*\+00", ""), "[^0-9]", "")
    return F.when(digits != "", digits)
