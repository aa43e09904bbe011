"""Text cleaning for profile and geocoder answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a Python str.strip() removes: ASCII tab to carriage return,
# the four information separators U+001C to U+001F, space, U+0085, U+00A0,
# U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
# Java's \s, even in Unicode mode, misses U+001C to U+001F, hence the list.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)

_EDGE_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Surrounding white space is allowed.
_DECIMAL = (
    f"^{WHITESPACE_CLASS}*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
    f"{WHITESPACE_CLASS}*$"
)


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def clean_company(company: Column) -> Column:
    """Strip '@' and spaces from both ends, then white space; empty gives NULL."""
    trimmed = strip_whitespace(F.btrim(company, F.lit("@ ")))
    return F.nullif(trimmed, F.lit(""))


def location_key(location: Column) -> Column:
    """Lookup key of a location: lower-cased, stripped; NULL or '' has no key."""
    return strip_whitespace(F.lower(F.nullif(location, F.lit(""))))


def normalize_country_code(code: Column) -> Column:
    """Upper-case, keep the first two characters; empty or NULL gives NULL."""
    return F.nullif(F.substring(F.upper(code), 1, 2), F.lit(""))


def parse_coordinate(text: Column) -> Column:
    """Decimal text to double; absent, zero, non-finite or unreadable gives NULL."""
    number = F.regexp_extract(text, _DECIMAL, 1)
    value = F.when(number != "", number.try_cast("double"))
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite & (value != F.lit(0.0)), value)
