"""Scalar Column expressions shared by batch and streaming operators."""

from devpulse.functions.detail import commit_count, event_detail, payload_action
from devpulse.functions.json import is_json_object, json_path, path_text
from devpulse.functions.text import (
    clean_company,
    location_key,
    normalize_country_code,
    parse_coordinate,
    strip_whitespace,
)
from devpulse.functions.time import (
    parse_created_at,
    parse_event_time,
    parse_iso_instant,
    time_bucket,
)

__all__ = [
    "clean_company",
    "commit_count",
    "event_detail",
    "is_json_object",
    "json_path",
    "location_key",
    "normalize_country_code",
    "parse_coordinate",
    "parse_created_at",
    "parse_event_time",
    "parse_iso_instant",
    "path_text",
    "payload_action",
    "strip_whitespace",
    "time_bucket",
]
