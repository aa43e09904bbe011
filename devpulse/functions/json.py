"""JSON helpers over event and payload text."""

from __future__ import annotations

import re
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json(text: Column) -> Column:
    """True when the whole of ``text`` is one JSON value.

    The parser stops after the first value of a text, so it reads an array of the text and
    the text's own hash.  With anything after the value the hash is not the second element."""
    digest = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), digest.cast("string"), F.lit("]")))
    return F.coalesce(F.try_variant_get(pair, F.lit("$[1]"), "bigint") == digest, F.lit(False))


def opens_with(text: Column, bracket: str) -> Column:
    """Whether the first character after JSON white space is ``bracket``."""
    return F.coalesce(F.ltrim(text, F.lit(" \t\r\n")).startswith(bracket), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one valid JSON object (False for arrays, scalars, bad text)."""
    return opens_with(text, "{") & is_json(text)


def member_text(json_text: Column, key: str) -> Column:
    """A top-level member of a JSON object as text, NULL when absent or not an object."""
    return F.get_json_object(json_text, f"$['{key}']")


def json_path(parts: Sequence[str | int]) -> str:
    """A JSON path from object keys (str) and 0-based array indexes (int)."""
    path = "$"
    for part in parts:
        if isinstance(part, int):
            path += f"[{part}]"
        else:
            path += "['" + part.replace("'", "\\'") + "']"
    return path


def path_text(json_text: Column, parts: Sequence[str | int]) -> Column:
    """The value at a path as text: strings unquoted, numbers and booleans as
    their JSON text, objects and arrays as JSON text; NULL when missing or null."""
    return F.get_json_object(json_text, json_path(parts))


def as_variant(json_text: Column) -> Column:
    """Parse JSON text into a variant; NULL when the text is not JSON."""
    return F.try_parse_json(json_text)


def variant_member(v: Column, parts: Sequence[str | int]) -> Column:
    """The variant at a path: SQL NULL when absent, a variant null when JSON null."""
    return F.try_variant_get(v, F.lit(json_path(parts)), "variant")


def variant_text(v: Column) -> Column:
    """A variant as text: a string unquoted, anything else as its JSON text."""
    return v.try_cast("string")


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_DECIMAL_DIGITS = 38


def is_scalar_equal(v: Column, value: str) -> Column:
    """True for a string equal to ``value``, a boolean that it spells, and a number of the
    same numeric value, however either is spelled.

    Numbers with an exponent or more than 38 digits are held as doubles, so they are
    compared as such."""
    kind, text = F.schema_of_variant(v), variant_text(v)
    equal = kind.isin("STRING", "BOOLEAN") & (text == F.lit(value))
    if _NUMBER.fullmatch(value):
        number, double = Decimal(value), float(value)
        if not number or abs(number.adjusted()) <= _DECIMAL_DIGITS:
            plain = f"{number:f}" if number else "0"
            plain = plain.rstrip("0").rstrip(".") if "." in plain else plain
            equal = equal | ((kind == "BIGINT") | kind.startswith("DECIMAL")) & (text == F.lit(plain))
        if Decimal(repr(double)) == number:
            equal = equal | (kind == "DOUBLE") & (v.try_cast("double") == F.lit(double))
    return F.coalesce(equal, F.lit(False))


def array_length_at(v: Column, parts: Sequence[str | int]) -> Column:
    """Element count of the array at a path; 0 when absent, null or not an array."""
    items = F.try_variant_get(v, F.lit(json_path(parts)), "array<variant>")
    return F.coalesce(F.array_size(items), F.lit(0))
