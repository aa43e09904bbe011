"""Jobs that write the profile and geocode lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devpulse.operators import lookups
from devpulse.session import ensure_session, new_work_dir
from devpulse.sources import tables


def write_lookup(spark: SparkSession, lookup: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write a lookup as Parquet (a fresh folder when ``path`` is not given)
    and return the table read back."""
    ensure_session(spark)
    path = path or f"{new_work_dir(spark, name)}/{name}"
    lookup.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_profile_lookup_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    lookup = lookups.build_profile_lookup(tables.profile_responses(spark, tables_dir))
    return write_lookup(spark, lookup, "profile_lookup", path)


def build_geocode_lookup_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    lookup = lookups.build_geocode_lookup(tables.geocode_responses(spark, tables_dir))
    return write_lookup(spark, lookup, "geocode_lookup", path)
