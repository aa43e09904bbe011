"""Raw topic messages to flat, checked events.

decode -> quarantine undecodable -> flatten -> enforce required columns.
Every message lands in exactly one of: accepted events, quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.functions.detail import event_detail
from devpulse.functions.json import is_json, member_text, opens_with
from devpulse.functions.time import parse_event_time

MESSAGE_KEY = ["topic", "partition", "offset"]
REQUIRED_COLUMNS = ["time", "event_id", "event_type", "actor", "repo"]
DECODED_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "timestamp",
    "id",
    "type",
    "created_at",
    "actor_login",
    "repo_name",
    "payload",
    "ingested_at",
]
FLAT_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "time",
    "event_id",
    "event_type",
    "actor",
    "repo",
    "detail",
    "payload",
]


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); a message landed twice counts once.

    Rows sharing a position are identical copies, so a plain ``distinct`` is
    exact; it plans as a hash aggregate with no buffer, where dropping
    duplicates by key would sort the whole topic to keep the first binary value.
    """
    return raw.distinct()


def undecodable_reason(value: Column) -> Column:
    """Why a message value is not one UTF-8 JSON object, or NULL when it is."""
    text = value.cast("string")
    return (
        F.when(value.isNull(), F.lit("null value"))
        .when(F.length(value) == 0, F.lit("empty value"))
        .when(~F.is_valid_utf8(text), F.lit("invalid utf-8"))
        .when(~is_json(text), F.lit("invalid json"))
        .when(~opens_with(text, "{"), F.lit("not a json object"))
    )


def classify_messages(raw: DataFrame, keep_copies: bool = False) -> DataFrame:
    """Distinct messages with their decode failure reason (NULL for good ones).

    Dropping copies shuffles whole messages.  With ``keep_copies`` they stay, for callers
    that need few columns and drop the copies from those."""
    messages = raw if keep_copies else distinct_messages(raw)
    return messages.withColumn("reason", undecodable_reason(F.col("value")))


def _decode(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    env = F.from_json(F.col("value").cast("string"), schemas.EVENT_ENVELOPE)
    return (
        classified.withColumn("env", F.when(F.col("reason").isNull(), env))
        .select(
            *keep,
            "topic",
            "partition",
            "offset",
            "timestamp",
            F.col("env.id").alias("id"),
            F.col("env.type").alias("type"),
            F.col("env.created_at").alias("created_at"),
            member_text(F.col("env.actor"), "login").alias("actor_login"),
            member_text(F.col("env.repo"), "name").alias("repo_name"),
            F.col("env.payload").alias("payload"),
            F.col("env._ingested_at").alias("ingested_at"),
        )
    )


def decode_events(raw: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """UTF-8 JSON objects to the event envelope; other messages are left out.

    Text is kept exactly; a numeric id reads as its digits; ``payload`` stays
    JSON text (NULL when absent or null).
    """
    if classified is None:
        classified = classify_messages(raw)
    return _decode(classified.where(F.col("reason").isNull()))


def judge_messages(raw: DataFrame) -> DataFrame:
    """One narrow row per message position: its timestamp, whether the message is an acceptable
    event, and the actor if so.  Every message is parsed once."""
    classified = classify_messages(raw, keep_copies=True)
    flat = flatten_events(_decode(classified, ("reason",)), keep=["timestamp", "reason"])
    accepted = F.col("reason").isNull() & _complete()
    return flat.select(*MESSAGE_KEY, "timestamp", accepted.alias("accepted"), F.when(accepted, F.col("actor")).alias("actor")).distinct()


def quarantine_malformed(raw: DataFrame, classified: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages that are not one UTF-8 JSON object, with the reason."""
    if classified is None:
        return quarantine_malformed(None, classify_messages(raw, keep_copies=True), keep).distinct()
    return classified.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, *keep, "reason")


def flatten_events(decoded: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Envelope to the stored columns; a missing payload becomes ``{}``.

    ``time`` falls back to the ingestion stamp, then to the message timestamp,
    so a replayed message always gets the same key.  ``keep`` names decoded
    columns to carry along (such as the message timestamp).
    """
    return decoded.select(
        "topic",
        "partition",
        "offset",
        *keep,
        parse_event_time(F.col("created_at"), F.col("ingested_at"), F.col("timestamp")).alias("time"),
        F.col("id").alias("event_id"),
        F.col("type").alias("event_type"),
        F.col("actor_login").alias("actor"),
        F.col("repo_name").alias("repo"),
        event_detail(F.col("type"), F.col("payload")).alias("detail"),
        F.coalesce(F.col("payload"), F.lit("{}")).alias("payload"),
    )


def _missing_columns() -> Column:
    return F.concat_ws(
        ",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS]
    )


def _complete() -> Column:
    cond = F.lit(True)
    for c in REQUIRED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def enforce_required_columns(flat: DataFrame) -> DataFrame:
    """Rows with time, event_id, event_type, actor and repo present ('' passes)."""
    return flat.where(_complete())


def rejected_events(flat: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The complement of ``enforce_required_columns``, naming the missing columns."""
    return flat.where(~_complete()).select(
        *MESSAGE_KEY, *keep, F.concat(F.lit("missing: "), _missing_columns()).alias("reason")
    )


def quarantine(raw_classified: DataFrame, flat: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All quarantined messages: undecodable ones and rejected events.  ``keep`` names columns
    of both inputs to carry along."""
    return quarantine_malformed(None, raw_classified, keep).unionByName(rejected_events(flat, keep))
