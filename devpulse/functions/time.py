"""Event-time parsing and epoch-aligned time buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's created_at form: yyyy-M-dTH:m:sZ, month to second with one or two digits.
_CREATED_AT = (
    "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}Z$"
)
_CREATED_AT_FORMAT = "yyyy-M-d'T'H:m:s'Z'"

# ISO 8601 instant with an explicit offset, as stamped on ingestion.
_ISO_WITH_OFFSET = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]{1,9})?)?"
    "(Z|[+-][0-9]{2}:[0-9]{2})$"
)

BUCKET_SECONDS = {"1 minute": 60, "5 minutes": 300, "1 hour": 3600}


def parse_created_at(created_at: Column) -> Column:
    """The feed's created_at as a UTC instant; NULL unless exactly well formed.

    Needs a UTC session time zone (see ``devpulse.session``).
    """
    well_formed = F.regexp_like(created_at, F.lit(_CREATED_AT))
    return F.when(
        well_formed, F.try_to_timestamp(created_at, F.lit(_CREATED_AT_FORMAT))
    )


def parse_iso_instant(text: Column) -> Column:
    """ISO 8601 text with fraction and offset as an instant; NULL otherwise."""
    return F.when(
        F.regexp_like(text, F.lit(_ISO_WITH_OFFSET)), text.try_cast("timestamp")
    )


def parse_event_time(
    created_at: Column, ingested_at: Column, fallback: Column
) -> Column:
    """Event time: created_at, else the ingestion stamp, else ``fallback``.

    Replays of one message therefore get the same time and the same key.
    """
    return F.coalesce(parse_created_at(created_at), parse_iso_instant(ingested_at), fallback)


def utc_instant(moment: dt.datetime) -> dt.datetime:
    """``moment`` as an aware UTC time, so that its date is the UTC day.

    Spark hands out naive datetimes in the Python process's own time zone, and reads
    them back in the same way.
    """
    return moment.astimezone(dt.timezone.utc)


def time_bucket(seconds: int, t: Column) -> Column:
    """Start of the half-open, epoch-aligned bucket of ``seconds`` holding ``t``."""
    width = seconds * 1_000_000
    micros = F.unix_micros(t)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))
