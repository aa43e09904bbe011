"""Where developers live: people near known places, and hubs of people who live close together.

Positions are points on a sphere, kept as three coordinates in space.  Space is cut into
cubes as wide as the search radius, so all neighbours of a point lie in its own cube or
the 26 around it, across the date line and at the poles as anywhere else.  Developers
with the same position are one point with a count, however many live there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.operators.components import connected_components
from devpulse.operators.regions import contributors

EARTH_KM = 6371.0


def _valid(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("lat").between(-90.0, 90.0) & F.col("lng").between(-180.0, 180.0))


def developer_positions(events: DataFrame) -> DataFrame:
    """Per actor: location, lat and lng of their latest row with valid coordinates."""
    latest = F.max_by(F.struct("location", "lat", "lng"), F.struct("time", "event_id")).alias("p")
    return _valid(events).groupBy("actor").agg(latest).select("actor", "p.location", "p.lat", "p.lng")


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance."""
    dlat, dlng = F.radians(lat_b - lat_a) / 2, F.radians(lng_b - lng_a) / 2
    h = F.sin(dlat) * F.sin(dlat) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.sin(dlng) * F.sin(dlng)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(radius_km: float) -> list[Column]:
    """The cube of a row's position.  Its side is the chord of the radius, a little widened
    against rounding."""
    side = max(2 * EARTH_KM * math.sin(min(radius_km / (2 * EARTH_KM), math.pi / 2)) * 1.000001, 0.001)
    lat, lng = F.radians("lat"), F.radians("lng")
    point = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return [F.floor(x * EARTH_KM / side).alias(name) for name, x in zip("xyz", point, strict=True)]


def near_pairs(a: DataFrame, b: DataFrame, radius_km: float) -> DataFrame:
    """Pairs (a, b) at most ``radius_km`` apart.  Both sides have lat, lng and a key named
    ``a`` or ``b``; ``a`` is copied into the 27 cubes around it, so it should be the smaller."""
    steps = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    around = a.select("a", F.col("lat").alias("lat_a"), F.col("lng").alias("lng_a"), *_cube(radius_km))
    for axis in "xyz":
        around = around.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    apart = distance_km(F.col("lat_a"), F.col("lng_a"), F.col("lat"), F.col("lng"))
    return around.join(b.select("b", "lat", "lng", *_cube(radius_km)), ["x", "y", "z"]).where(apart <= radius_km).select("a", "b")


def developers_near_places(events: DataFrame, geocode_lookup: DataFrame, radius_km: float = 50) -> DataFrame:
    """Per place of the geocode lookup that has coordinates: how many developers live within
    ``radius_km`` of it."""
    places = _valid(geocode_lookup).select("location_key", "lat", "lng")
    points = developer_positions(events).groupBy("lat", "lng").agg(F.count(F.lit(1)).alias("people"))
    points = points.withColumn("b", F.struct("lat", "lng", "people"))
    near = near_pairs(places.withColumnRenamed("location_key", "a"), points, radius_km)
    counts = near.groupBy(F.col("a").alias("location_key")).agg(F.sum("b.people").alias("developers"))
    return places.join(counts, "location_key", "left").select(
        "location_key", "lat", "lng", F.coalesce("developers", F.lit(0)).cast("bigint").alias("developers")
    )


def innovation_hubs(events: DataFrame, radius_km: float = 100) -> DataFrame:
    """Groups of developers linked by living within ``radius_km`` of each other, directly or in
    steps: the least login, where that developer lives, the group's size, the repositories its
    members contribute to, and the stars and releases of those.

    A repository counts in every hub that contributes to it."""
    people = developer_positions(events).checkpoint()
    spots = people.select("lat", "lng").distinct().withColumn("spot", F.monotonically_increasing_id()).checkpoint()
    near = near_pairs(spots.withColumnRenamed("spot", "a"), spots.withColumnRenamed("spot", "b"), radius_km)
    joined = connected_components(near.where("a < b"))
    grouped = spots.join(joined, F.col("spot") == F.col("node"), "left").select("lat", "lng", F.coalesce("component", "spot").alias("area"))
    members = people.join(grouped, ["lat", "lng"]).checkpoint()
    first = F.min_by(F.struct("location", "lat", "lng"), "actor").alias("home")
    hubs = members.groupBy("area").agg(F.min("actor").alias("hub"), first, F.count(F.lit(1)).alias("developers"))

    kind = F.col("event_type")
    drawn = events.where("repo != ''").groupBy("repo").agg(
        F.count_if(kind == "WatchEvent").alias("stars"), F.count_if(kind == "ReleaseEvent").alias("releases")
    )
    worked_on = contributors(events).join(members.select("actor", "area"), "actor").select("area", "repo").distinct()
    totals = worked_on.join(drawn, "repo").groupBy("area").agg(
        F.count(F.lit(1)).alias("repos"), F.sum("stars").alias("stars"), F.sum("releases").alias("releases")
    )
    sums = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("repos", "stars", "releases")]
    return hubs.join(totals, "area", "left").select("hub", "home.location", "home.lat", "home.lng", "developers", *sums)


# Expected-result SQL (DuckDB) over the views activity_events and places (the geocode lookup).
POSITIONS_SQL = """
SELECT actor, arg_max({location: location, lat: lat, lng: lng}, (time, event_id)) AS p FROM activity_events
WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 GROUP BY actor
"""
DEVELOPERS_NEAR_PLACES_SQL = f"""
WITH people AS (SELECT actor, p.lat AS y, p.lng AS x FROM ({POSITIONS_SQL}))
SELECT location_key, lat, lng, (SELECT count(*) FROM people WHERE 2 * 6371 * asin(sqrt(least(1,
         sin(radians(y - lat) / 2) ** 2 + cos(radians(lat)) * cos(radians(y)) * sin(radians(x - lng) / 2) ** 2))) <= 50)::BIGINT AS developers
FROM places WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
"""
