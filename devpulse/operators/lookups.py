"""Profile and geocode lookups built from landed answers, and the enrichment joins.

Each lookup keeps the first answer per key (smallest ``seq``), even a failure,
so a key is looked up once.  Joins are plain equi-joins: Spark broadcasts a
lookup when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
and sort-merge joins it otherwise; AQE splits a hot actor's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.functions.json import is_json, is_json_object, opens_with
from devpulse.functions.text import (
    clean_company,
    location_key,
    normalize_country_code,
    parse_coordinate,
)

PROFILE_COLUMNS = ["login", "seq", "status", "location", "company", "public_repos"]
GEOCODE_COLUMNS = [
    "location_key",
    "query",
    "seq",
    "status",
    "country",
    "country_code",
    "lat",
    "lng",
]
GEO_COLUMNS = ["country", "country_code", "lat", "lng"]
ENRICH_COLUMNS = ["location", "company", "public_repos", "country", "country_code", "lat", "lng"]


def _first_by_seq(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The row with the smallest seq per key (partial aggregation before the shuffle)."""
    first = F.min_by(F.struct(*columns), F.col("seq")).alias("first")
    return df.groupBy(key).agg(first).select(key, *[F.col(f"first.{c}").alias(c) for c in columns])


def _profile_values(body: Column) -> list[Column]:
    """Location, cleaned company and public_repos of a parsed profile body."""
    return [
        F.nullif(body["location"], F.lit("")).alias("location"),
        clean_company(body["company"]).alias("company"),
        body["public_repos"].try_cast("int").alias("public_repos"),
    ]


def project_profiles(responses: DataFrame) -> DataFrame:
    """Landed profile answers to location, cleaned company and public_repos.

    Only a 200 answer with a JSON object body gives values; anything else
    gives an empty profile.  ``location`` keeps its spelling, '' becomes NULL.
    """
    ok = (F.col("status") == 200) & is_json_object(F.col("body"))
    body = F.from_json(F.col("body"), schemas.PROFILE_BODY)
    return responses.withColumn("b", F.when(ok, body)).select("login", "seq", "status", *_profile_values(F.col("b")))


def usable_profiles(responses: DataFrame) -> DataFrame:
    """The answers that describe a profile."""
    return responses.where((F.col("status") == 200) & is_json_object(F.col("body")))


def build_profile_lookup(responses: DataFrame) -> DataFrame:
    """One row per login (exact text): the first answer by seq, projected."""
    first = _first_by_seq(responses, "login", ["seq", "status", "body"])
    return project_profiles(first).select(*PROFILE_COLUMNS)


def geocoder_hits(body: Column) -> Column:
    """The hits of a geocoder answer as JSON texts; NULL unless the whole body is a JSON array."""
    whole = opens_with(body, "[") & is_json(body)
    return F.from_json(F.when(whole, body), "array<string>")


def usable_geocodes(responses: DataFrame) -> DataFrame:
    """The answers that name at least one place."""
    return responses.where((F.col("status") == 200) & (F.size(geocoder_hits(F.col("body"))) > 0))


def project_geocodes(responses: DataFrame) -> DataFrame:
    """Landed geocoder answers to the first hit's country, code and coordinates."""
    hits = geocoder_hits(F.col("body"))
    first_hit = F.from_json(F.get(hits, 0), schemas.GEOCODE_HIT)
    return (
        responses.withColumn("hit", F.when(F.col("status") == 200, first_hit))
        .withColumn("address", F.from_json(F.col("hit.address"), schemas.GEOCODE_ADDRESS))
        .select(
            "query",
            "seq",
            "status",
            location_key(F.col("query")).alias("location_key"),
            F.col("address.country").alias("country"),
            normalize_country_code(F.col("address.country_code")).alias("country_code"),
            parse_coordinate(F.col("hit.lat")).alias("lat"),
            parse_coordinate(F.col("hit.lon")).alias("lng"),
        )
    )


def build_geocode_lookup(responses: DataFrame) -> DataFrame:
    """One row per location key: the first answer by seq among its spellings."""
    keyed = responses.withColumn("location_key", location_key(F.col("query"))).where(
        F.col("location_key").isNotNull()
    )
    first = _first_by_seq(keyed, "location_key", ["seq", "query", "status", "body"])
    return project_geocodes(first).select(*GEOCODE_COLUMNS)


def enrich_with_geo(profile_lookup: DataFrame, geocode_lookup: DataFrame) -> DataFrame:
    """Add the geography of each profile's location; the spelling is kept."""
    geo = geocode_lookup.select("location_key", *GEO_COLUMNS)
    return (
        profile_lookup.withColumn("location_key", location_key(F.col("location")))
        .join(geo, "location_key", "left")
        .drop("location_key")
    )


def profile_dimension(profile_lookup: DataFrame, geocode_lookup: DataFrame) -> DataFrame:
    """The actor dimension: login plus the seven enrichment columns."""
    return enrich_with_geo(profile_lookup, geocode_lookup).select("login", *ENRICH_COLUMNS)


def enrich_with_profile(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add the seven profile and geo columns by exact login; never drops or
    multiplies events (the dimension is unique on login)."""
    dim = dimension.withColumnRenamed("login", "_login")
    return events.join(dim, events["actor"] == dim["_login"], "left").drop("_login")


def missing_profile_logins(accepted: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct actors never looked up; a recorded failure counts as looked up."""
    actors = accepted.select(F.col("actor").alias("login")).distinct()
    return actors.join(responses.select("login"), "login", "left_anti")


def missing_geocode_keys(profile_lookup: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct location keys of profiles never sent to the geocoder."""
    keys = (
        profile_lookup.select(location_key(F.col("location")).alias("location_key"))
        .where(F.col("location_key").isNotNull())
        .distinct()
    )
    asked = responses.select(location_key(F.col("query")).alias("location_key"))
    return keys.join(asked, "location_key", "left_anti")


def extend_profile_lookup(lookup: DataFrame, resolved: DataFrame) -> DataFrame:
    """Add logins the lookup lacks, each with its first resolved answer.

    ``resolved`` holds projected answers (``project_profiles``); logins already
    in ``lookup`` keep their row, even an empty one.
    """
    first = _first_by_seq(resolved, "login", PROFILE_COLUMNS[1:])
    new = first.join(lookup.select("login"), "login", "left_anti")
    return lookup.select(*PROFILE_COLUMNS).unionByName(new.select(*PROFILE_COLUMNS))


def profile_at_event_time(events: DataFrame, profile_responses: DataFrame, geocode_responses: DataFrame) -> DataFrame:
    """Each event with the profile its actor had then: the latest usable answer not after the
    event.  Events before the first one have NULLs; failed lookups hide nothing.

    Every answer holds from its arrival until the next one, so an event meets exactly one by
    an equi-join on the login.  Nothing is sorted by actor, and a busy actor's events can be
    split over many tasks."""
    of_login = Window.partitionBy("login").orderBy("fetched_at", "seq")
    body = F.from_json(F.col("body"), schemas.PROFILE_BODY)
    answers = (
        usable_profiles(profile_responses)
        .withColumn("until", F.lead("fetched_at").over(of_login))
        .withColumn("b", body)
        .select("login", F.col("seq").alias("profile_seq"), "fetched_at", "until", *_profile_values(F.col("b")))
    )
    places = build_geocode_lookup(usable_geocodes(geocode_responses)).select(F.col("location_key").alias("place"), "country")
    located = answers.join(places, location_key(F.col("location")) == F.col("place"), "left").drop("place")
    holds = (F.col("login") == F.col("actor")) & (F.col("fetched_at") <= F.col("time")) & (F.col("until").isNull() | (F.col("time") < F.col("until")))
    return events.select("time", "event_id", "actor").join(located, holds, "left").select(
        "time", "event_id", "actor", "profile_seq", "location", "company", "public_repos", "country"
    )
