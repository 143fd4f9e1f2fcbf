"""Scalar Column functions for sheet cells."""

from ledgerline.functions.parse import (
    date_notation,
    date_only,
    is_fractional,
    is_number_text,
    money_out_of_range,
    parse_date,
    parse_double,
    parse_money,
    parse_whole,
    to_money,
)
from ledgerline.functions.text import (
    MISSING_TOKENS,
    UNICODE_SPACES,
    is_blank,
    is_missing,
    is_not_blank,
    strip,
    to_text,
)

__all__ = [
    "MISSING_TOKENS",
    "UNICODE_SPACES",
    "date_notation",
    "date_only",
    "is_blank",
    "is_fractional",
    "is_missing",
    "is_not_blank",
    "is_number_text",
    "money_out_of_range",
    "parse_date",
    "parse_double",
    "parse_money",
    "parse_whole",
    "strip",
    "to_money",
    "to_text",
]
