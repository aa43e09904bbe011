"""The two ingest jobs: feed pages to the raw topic, and the raw topic to the event table.

feed_to_topic:  scan pages -> drop events without id -> first arrival per id
                -> stamp ``_ingested_at`` -> publish (key = id, value = JSON)
topic_to_table: decode -> quarantine -> flatten -> required columns -> enrich
                -> insert new (time, event_id) into the day-partitioned table

Both are safe to rerun: a published id is never published again, and an
inserted key is never inserted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.operators import decode, lookups
from devpulse.operators.feed import dedup_events, filter_missing_id, iso_stamp, stamped_json
from devpulse.plans.event_table import append_new_events
from devpulse.session import ensure_session
from devpulse.sources.feed import scan_event_pages
from devpulse.sources.topic import path_exists, publish_events

PUBLISHED_COLUMNS = ["event_id", "poll_id", "page", "pos", "ingested_at", "value"]


def new_feed_events(pages: DataFrame) -> DataFrame:
    """Stamped events of counted pages, once per id at its first arrival."""
    firsts = dedup_events(filter_missing_id(scan_event_pages(pages)))
    return firsts.select(
        "event_id",
        "poll_id",
        "page",
        "pos",
        F.col("fetched_at").alias("ingested_at"),
        stamped_json(F.col("event"), iso_stamp(F.col("fetched_at"))).alias("value"),
    )


def feed_to_topic_ingest(pages: DataFrame, topic_path: str) -> DataFrame:
    """Publish each new feed event once to the topic folder; returns this run's
    messages.  Ids already in the topic are skipped, so a rerun publishes nothing."""
    spark = ensure_session(pages.sparkSession)
    messages = new_feed_events(pages)
    if path_exists(spark, topic_path):
        published = spark.read.parquet(topic_path).select(
            F.col("key").cast("string").alias("event_id")
        )
        messages = messages.join(published, "event_id", "left_anti")
    staged = messages.checkpoint()
    publish_events(staged, topic_path)
    return staged.select(*PUBLISHED_COLUMNS)


def actor_dimension(profile_responses: DataFrame, geocode_responses: DataFrame) -> DataFrame:
    """What landed answers say about each login: the seven enrichment columns."""
    return lookups.profile_dimension(
        lookups.build_profile_lookup(profile_responses),
        lookups.build_geocode_lookup(geocode_responses),
    )


def enriched_batch(raw: DataFrame, dimension: DataFrame, keep_copies: bool = False) -> tuple[DataFrame, DataFrame]:
    """(accepted and enriched rows with their arrival order, quarantined messages).

    ``keep_copies`` saves a shuffle of whole messages where ``raw`` has no copies."""
    classified = decode.classify_messages(raw, keep_copies)
    flat = decode.flatten_events(decode.decode_events(None, classified), keep=["timestamp"])
    accepted = decode.enforce_required_columns(flat)
    quarantined = decode.quarantine(classified, flat, ("timestamp",))
    enriched = lookups.enrich_with_profile(accepted, dimension)
    return enriched, quarantined


def topic_to_table_enrich(
    raw: DataFrame,
    profile_responses: DataFrame,
    geocode_responses: DataFrame,
    table: str,
    quarantine_table: str | None = None,
) -> DataFrame:
    """Decode, quarantine, flatten, check, enrich and insert new events; returns
    the inserted rows."""
    return insert_messages(raw, actor_dimension(profile_responses, geocode_responses), table, quarantine_table)


def insert_messages(
    raw: DataFrame,
    dimension: DataFrame,
    table: str,
    quarantine_table: str | None = None,
    record_path: str | None = None,
) -> DataFrame:
    """``topic_to_table_enrich`` with a ready actor dimension.

    Messages are staged once, so the table insert and the quarantine write read
    the same rows.  With ``record_path`` the inserted rows are also kept there.
    """
    spark = ensure_session(raw.sparkSession)
    staged_raw = decode.distinct_messages(raw).checkpoint()
    enriched, quarantined = enriched_batch(staged_raw, dimension, keep_copies=True)
    inserted = append_new_events(enriched, table, record_path)
    if quarantine_table is not None:
        write_quarantine(quarantined, quarantine_table)
    return inserted


def write_quarantine(quarantined: DataFrame, table: str) -> None:
    """Append quarantined messages to a side table, once per message.

    The table has one partition per day of the messages' timestamps, and only the days of
    ``quarantined`` are read, so a batch costs the same however long the table has grown."""
    spark = quarantined.sparkSession
    rows = quarantined.select(*decode.MESSAGE_KEY, "reason", F.to_date("timestamp").alias("day")).checkpoint()
    if spark.catalog.tableExists(table):
        days = [row.day for row in rows.select("day").distinct().collect()]
        held = spark.table(table).where(F.col("day").isin(days)).select(*decode.MESSAGE_KEY)
        rows = rows.join(held, decode.MESSAGE_KEY, "left_anti")
    rows.write.format("parquet").mode("append").partitionBy("day").saveAsTable(table)


def quarantine_count(spark: SparkSession, table: str) -> int:
    return spark.table(table).count()
