"""Jobs that run one stage of the ingest path over the landed tables.

Each takes ``(spark, tables_dir)`` and returns the stage's rows, so every
stage can be inspected (and checked) on its own.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse import functions as fn
from devpulse.functions.json import is_json_object
from devpulse.operators import decode, lookups
from devpulse.operators.feed import dedup_events, filter_missing_id, stamp_ingested_at
from devpulse.session import new_work_dir
from devpulse.sources import tables
from devpulse.sources.feed import scan_event_pages

logger = logging.getLogger(__name__)

# --- raw topic -------------------------------------------------------------


def _side_table(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write set-aside messages below the shared work folder, log their number, and read them back."""
    path = f"{new_work_dir(spark, 'quarantine')}/{name}"
    rows.write.parquet(path)
    written = spark.read.schema(rows.schema).parquet(path)
    logger.info("%d %s messages set aside in %s", written.count(), name, path)
    return written


def decode_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_events(tables.raw_messages(spark, tables_dir))


def quarantine_malformed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the malformed messages to a side table and return it."""
    return _side_table(spark, "malformed", decode.quarantine_malformed(tables.raw_messages(spark, tables_dir)))


def decoded_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events before copies are dropped: callers select few columns with the
    message's position and then call ``distinct``, which keeps payloads out of the shuffle."""
    return decode.decode_events(None, decode.classify_messages(tables.raw_messages(spark, tables_dir), keep_copies=True))


def accepted_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position and actor of every accepted event."""
    judged = decode.judge_messages(tables.raw_messages(spark, tables_dir))
    return judged.where("accepted").select(*decode.MESSAGE_KEY, "actor")


def event_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    detail = fn.event_detail(F.col("type"), F.col("payload")).alias("detail")
    return decoded_copies(spark, tables_dir).select(*decode.MESSAGE_KEY, detail).distinct()


def parse_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    time = fn.parse_event_time(F.col("created_at"), F.col("ingested_at"), F.col("timestamp"))
    return decoded_copies(spark, tables_dir).select(*decode.MESSAGE_KEY, time.alias("time")).distinct()


def flatten_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.flatten_events(decode_events_job(spark, tables_dir))


def enforce_required_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events; the rejected ones go to a side table with the columns they lack."""
    flat = flatten_events_job(spark, tables_dir).checkpoint()  # decoded once for both
    _side_table(spark, "rejected", decode.rejected_events(flat))
    return decode.enforce_required_columns(flat)


# --- lookups ---------------------------------------------------------------


def project_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.project_profiles(tables.profile_responses(spark, tables_dir))


def project_geocodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.project_geocodes(tables.geocode_responses(spark, tables_dir))


def _profile_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses = tables.profile_responses(spark, tables_dir)
    ok = (F.col("status") == 200) & is_json_object(F.col("body"))
    return responses.where(ok)


def clean_company_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = fn.path_text(F.col("body"), ["company"])
    return _profile_bodies(spark, tables_dir).select(
        "seq", raw.alias("raw"), fn.clean_company(raw).alias("company")
    )


def location_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    location = fn.path_text(F.col("body"), ["location"])
    return _profile_bodies(spark, tables_dir).select(
        "seq", location.alias("location"), fn.location_key(location).alias("location_key")
    )


def _first_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    answers = lookups.usable_geocodes(tables.geocode_responses(spark, tables_dir))
    return answers.withColumn("hit", F.get(lookups.geocoder_hits(F.col("body")), 0))


def normalize_country_code_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = fn.path_text(F.col("hit"), ["address", "country_code"])
    return _first_hits(spark, tables_dir).select(
        "seq", raw.alias("raw"), fn.normalize_country_code(raw).alias("country_code")
    )


def parse_coordinate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _first_hits(spark, tables_dir).select(
        "seq",
        fn.parse_coordinate(fn.path_text(F.col("hit"), ["lat"])).alias("lat"),
        fn.parse_coordinate(fn.path_text(F.col("hit"), ["lon"])).alias("lng"),
    )


def build_profile_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.build_profile_lookup(tables.profile_responses(spark, tables_dir))


def build_geocode_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.build_geocode_lookup(tables.geocode_responses(spark, tables_dir))


def enrich_with_geo_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.enrich_with_geo(
        build_profile_lookup_job(spark, tables_dir), build_geocode_lookup_job(spark, tables_dir)
    ).select("login", "location", *lookups.GEO_COLUMNS)


def enrich_with_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    dimension = lookups.profile_dimension(
        build_profile_lookup_job(spark, tables_dir), build_geocode_lookup_job(spark, tables_dir)
    )
    return lookups.enrich_with_profile(accepted_actors(spark, tables_dir), dimension).select(
        "topic", "partition", "offset", "actor", *lookups.ENRICH_COLUMNS
    )


def missing_profile_logins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.missing_profile_logins(
        accepted_actors(spark, tables_dir), tables.profile_responses(spark, tables_dir)
    )


def missing_geocode_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.missing_geocode_keys(
        build_profile_lookup_job(spark, tables_dir), tables.geocode_responses(spark, tables_dir)
    )


def median_seq(responses: DataFrame) -> int:
    """An approximate median of seq (bounded memory, one pass)."""
    return responses.agg(F.percentile_approx("seq", 0.5, 10000).alias("m")).first()["m"]


def extend_profile_lookup_job(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Extend the lookup of answers before ``cutoff`` by the answers from it on."""
    from devpulse.plans.lookup_tables import write_lookup

    responses = tables.profile_responses(spark, tables_dir)
    cutoff = median_seq(responses) if cutoff is None else cutoff
    lookup = lookups.build_profile_lookup(responses.where(F.col("seq") < cutoff))
    resolved = lookups.project_profiles(responses.where(F.col("seq") >= cutoff))
    return write_lookup(spark, lookups.extend_profile_lookup(lookup, resolved), "profile_lookup")


# --- feed ------------------------------------------------------------------


def scan_event_pages_job(spark: SparkSession, tables_dir: str, max_pages: int = 3) -> DataFrame:
    return scan_event_pages(tables.feed_pages(spark, tables_dir), max_pages)


def filter_missing_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_missing_id(scan_event_pages_job(spark, tables_dir))


def stamp_ingested_at_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stamp_ingested_at(scan_event_pages_job(spark, tables_dir))


def dedup_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_events(filter_missing_id_job(spark, tables_dir))


# --- stored table ----------------------------------------------------------


def time_bucket_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = tables.activity_events(spark, tables_dir)
    t = F.col("time")
    return events.select(
        "time",
        "event_id",
        fn.time_bucket(60, t).alias("minute"),
        fn.time_bucket(300, t).alias("bucket_5m"),
        fn.time_bucket(3600, t).alias("hour"),
    )


def payload_path_job(
    spark: SparkSession, tables_dir: str, path: tuple = ("commits", 0, "message")
) -> DataFrame:
    events = tables.activity_events(spark, tables_dir)
    return events.select("time", "event_id", fn.path_text(F.col("payload"), list(path)).alias("value"))


def payload_release_tag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_path_job(spark, tables_dir, ("release", "tag_name"))


# Expected-result SQL (DuckDB) over a view named activity_events.
TIME_BUCKET_SQL = """
SELECT time, event_id,
       to_timestamp((epoch_us(time) // 60000000) * 60) AS minute,
       to_timestamp((epoch_us(time) // 300000000) * 300) AS bucket_5m,
       to_timestamp((epoch_us(time) // 3600000000) * 3600) AS hour
FROM activity_events
"""

PAYLOAD_PATH_SQL = """
SELECT time, event_id, json_extract_string(payload, '$.commits[0].message') AS value
FROM activity_events
"""
