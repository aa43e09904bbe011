"""Feed events before publishing: id filter, first-arrival dedup, ingestion stamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARRIVAL = ["poll_id", "page", "pos"]


def filter_missing_id(events: DataFrame) -> DataFrame:
    """Drop events whose id is absent, null or ''; white space alone is kept."""
    return events.where(F.col("event_id").isNotNull() & (F.col("event_id") != ""))


def dedup_events(events: DataFrame) -> DataFrame:
    """The first arrival (poll_id, page, pos) of each event id; later copies go
    even when their JSON differs.  A partial ``min_by`` per id, no sort."""
    columns = [c for c in events.columns if c != "event_id"]
    first = F.min_by(F.struct(*columns), F.struct(*ARRIVAL)).alias("first")
    return events.groupBy("event_id").agg(first).select(
        *[F.col(f"first.{c}").alias(c) if c != "event_id" else F.col("event_id") for c in events.columns]
    )


def iso_stamp(ts: Column) -> Column:
    """UTC instant as ISO 8601 text with microseconds and +00:00."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def stamped_json(event: Column, stamp: Column) -> Column:
    """The event object with ``_ingested_at`` set to ``stamp``; every other
    top-level member is kept (an earlier stamp is replaced)."""
    members = F.try_variant_get(F.try_parse_json(event), F.lit("$"), "map<string,variant>")
    kept = F.map_filter(members, lambda k, v: k != F.lit("_ingested_at"))
    stamp_value = F.parse_json(F.concat(F.lit('"'), stamp, F.lit('"')))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit("_ingested_at"), stamp_value)))


def stamp_ingested_at(events: DataFrame) -> DataFrame:
    """poll_id, page, pos and value: the event JSON stamped with the page's fetch time."""
    return events.select(
        *ARRIVAL,
        F.coalesce(stamped_json(F.col("event"), iso_stamp(F.col("fetched_at"))), F.col("event")).alias(
            "value"
        ),
    )
