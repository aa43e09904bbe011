"""Fill in what lookups could not say about stored events when they were inserted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.text import location_key
from devpulse.operators.lookups import (
    ENRICH_COLUMNS,
    GEO_COLUMNS,
    build_geocode_lookup,
    build_profile_lookup,
    usable_geocodes,
    usable_profiles,
)
from devpulse.plans.event_table import days_of, read_events, replace_days
from devpulse.session import ensure_session

PROFILE_VALUES = ["location", "company", "public_repos"]


def _all_null(columns: list[str]) -> Column:
    return F.coalesce(*[F.col(c).cast("string") for c in columns]).isNull()


def _filled(rows: DataFrame, lookup: DataFrame, key: Column, columns: list[str]) -> DataFrame:
    """``rows`` in which ``columns``, where all of them are NULL, come from ``lookup``, whose
    first column is the key.

    Rows that need nothing or have no key look for their own event id, marked so that it
    matches no key.  A join sends equal keys to one task, and NULL would be the commonest."""
    found = lookup.select(F.concat(F.lit("="), lookup.columns[0]).alias("_key"), F.struct(*columns).alias("_found"))
    nothing = F.concat(F.lit("-"), F.coalesce("event_id", F.lit("")))
    wanted = rows.withColumn("_wanted", F.coalesce(F.when(_all_null(columns), F.concat(F.lit("="), key)), nothing))
    joined = wanted.join(found, F.col("_wanted") == F.col("_key"), "left")
    values = {c: F.when(F.col("_found").isNotNull(), F.col(f"_found.{c}")).otherwise(F.col(c)) for c in columns}
    return joined.withColumns(values).drop("_key", "_found", "_wanted")


def fill_enrichment(events: DataFrame, profile_responses: DataFrame, geocode_responses: DataFrame) -> DataFrame:
    """``events`` with missing profiles and geography taken from the first usable answers,
    and whether that ``changed`` the row.  Failed answers are passed over; a value that was
    present never changes."""
    profiles = build_profile_lookup(usable_profiles(profile_responses))
    places = build_geocode_lookup(usable_geocodes(geocode_responses))
    before = events.withColumn("_before", F.struct(*ENRICH_COLUMNS))
    known = _filled(before, profiles.select("login", *PROFILE_VALUES), F.col("actor"), PROFILE_VALUES)
    placed = _filled(known, places.select("location_key", *GEO_COLUMNS), location_key(F.col("location")), GEO_COLUMNS)
    return placed.withColumn("changed", ~F.col("_before").eqNullSafe(F.struct(*ENRICH_COLUMNS))).drop("_before")


def backfill_enrichment(
    spark: SparkSession, table: str, profile_responses: DataFrame, geocode_responses: DataFrame
) -> DataFrame:
    """Fill in the stored table and return the rows that changed.  Only their days are
    rewritten; a second run changes nothing."""
    ensure_session(spark)
    filled = fill_enrichment(read_events(spark, table), profile_responses, geocode_responses)
    days = days_of(filled.where("changed"))
    staged = filled.where(F.col("event_date").isin(days)).checkpoint()
    if days:
        replace_days(staged.drop("changed"), table)
    return staged.where("changed").select(
        "time", "event_id", "actor", "location", "company", "public_repos", "country", "country_code", "lat", "lng"
    )
