"""Declared schemas of the landed inputs, the stored event table and the rollups.

Schemas are fixed at rest and never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEED_PAGES = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

RAW_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

PROFILE_RESPONSES = T.StructType(
    [
        T.StructField("login", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

GEOCODE_RESPONSES = T.StructType(
    [
        T.StructField("query", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# The stored, enriched event table.  Key: (time, event_id).  Partitioned by event_date.
EVENT_COLUMNS = [
    "time",
    "event_id",
    "event_type",
    "actor",
    "repo",
    "detail",
    "location",
    "country",
    "country_code",
    "timezone",
    "lat",
    "lng",
    "company",
    "public_repos",
    "payload",
    "event_date",
]

ACTIVITY_EVENTS = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("actor", T.StringType()),
        T.StructField("repo", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("company", T.StringType()),
        T.StructField("public_repos", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]
)

# Top-level members of a raw event the service reads.  Every member is read as
# text: strings unquoted, numbers as their digits, objects as JSON text, so a
# member of an unexpected type never spoils the others.
EVENT_ENVELOPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("actor", T.StringType()),
        T.StructField("repo", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("_ingested_at", T.StringType()),
    ]
)

PROFILE_BODY = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("public_repos", T.StringType()),
    ]
)

GEOCODE_HIT = T.StructType(
    [
        T.StructField("lat", T.StringType()),
        T.StructField("lon", T.StringType()),
        T.StructField("address", T.StringType()),
    ]
)

GEOCODE_ADDRESS = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
    ]
)

TABLES = {
    "feed_pages": FEED_PAGES,
    "raw_messages": RAW_MESSAGES,
    "profile_responses": PROFILE_RESPONSES,
    "geocode_responses": GEOCODE_RESPONSES,
    "activity_events": ACTIVITY_EVENTS,
}
