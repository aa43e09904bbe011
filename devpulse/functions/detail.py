"""The stored ``detail`` summary of an event, from its type and payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from devpulse.functions.json import (
    array_length_at,
    as_variant,
    is_json_null,
    path_text,
    variant_member,
    variant_text,
)


def _text_or(payload: Column, v: Column, parts: list[str], absent: Column, null: Column) -> Column:
    """Text of the member at ``parts``, with separate results for an absent key and a JSON null.

    A parsed fraction has lost its spelling, so its text is read from the payload."""
    member = variant_member(v, parts)
    fraction = F.schema_of_variant(member).rlike("^(DECIMAL|DOUBLE|FLOAT)")
    text = F.when(fraction, path_text(payload, parts)).otherwise(variant_text(member))
    return F.when(member.isNull(), absent).when(is_json_null(member), null).otherwise(text)


def event_detail(event_type: Column, payload: Column) -> Column:
    """Summary text by event type; an absent or null payload counts as ``{}``.

    * PushEvent: ``<n> commit(s)``, n the length of ``commits`` (0 if absent,
      null or not an array)
    * PullRequestEvent, IssuesEvent: ``action``; '' if absent, NULL if null
    * CreateEvent: ``<ref_type> '<ref>'``; an absent part is empty, a null part
      reads ``None``
    * WatchEvent: ``action``; 'starred' if absent, NULL if null
    * ReleaseEvent: ``tag <release.tag_name>``; nothing after ``tag `` when the
      release or its tag is absent or the release is null, ``None`` when the
      tag is null
    * any other or a missing type: ''
    """
    whole = F.coalesce(payload, F.lit("{}"))
    v = as_variant(whole)
    empty = F.lit("")
    null_text = F.lit(None).cast("string")
    none = F.lit("None")

    commits = array_length_at(v, ["commits"])

    push = F.concat(commits.cast("string"), F.lit(" commit(s)"))
    create = F.concat(
        _text_or(whole, v, ["ref_type"], empty, none), F.lit(" '"), _text_or(whole, v, ["ref"], empty, none), F.lit("'")
    )
    release = F.concat(F.lit("tag "), _text_or(whole, v, ["release", "tag_name"], empty, none))

    return (
        F.when(event_type == "PushEvent", push)
        .when(event_type.isin("PullRequestEvent", "IssuesEvent"), _text_or(whole, v, ["action"], empty, null_text))
        .when(event_type == "CreateEvent", create)
        .when(event_type == "WatchEvent", _text_or(whole, v, ["action"], F.lit("starred"), null_text))
        .when(event_type == "ReleaseEvent", release)
        .otherwise(empty)
    )


def commit_count(payload: Column) -> Column:
    """Element count of the payload's ``commits`` array (0 when absent or not an array)."""
    return array_length_at(as_variant(payload), ["commits"])


def payload_action(payload: Column) -> Column:
    """The payload's ``action`` as text (NULL when absent or null)."""
    return variant_text(variant_member(as_variant(payload), ["action"]))
