"""Landed pages of the public event feed, one row per event.

A poll fetches pages 1, 2, 3 in turn and stops at the first page that is not
a 200 answer holding a JSON array; later pages of that poll do not count even
when they succeeded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.json import is_json, member_text

PAGE_KEY = ["poll_id", "page"]
EVENT_ROW_COLUMNS = ["poll_id", "page", "pos", "fetched_at", "event_id", "event"]


def counted_pages(pages: DataFrame, max_pages: int = 3) -> DataFrame:
    """Pages that count, with their parsed event arrays.

    Shuffles once, on poll_id: copies of a landed page are dropped within the
    same partitioning, and the per-poll stop page is a window over it.
    """
    items = F.when(is_json(F.col("body")), F.from_json(F.col("body"), "array<string>"))
    distinct = pages.repartition("poll_id").distinct()
    good = (F.col("status") == 200) & F.col("items").isNotNull() & (F.col("page") <= max_pages)
    per_poll = Window.partitionBy("poll_id")
    steps = F.sequence(F.lit(1), F.lit(max_pages + 1))
    good_pages = F.collect_set(F.when(F.col("good"), F.col("page"))).over(per_poll)
    return (
        distinct.withColumn("items", items)
        .withColumn("good", good)
        .withColumn("stop", F.array_min(F.array_except(steps, good_pages)))
        .where(F.col("good") & (F.col("page") < F.col("stop")))
        .drop("good", "stop")
    )


def element_texts(body: Column, items: Column) -> Column:
    """The elements as JSON text: reading them as strings drops the quotes of a string and
    makes null a missing value."""
    values = F.try_variant_get(F.try_parse_json(body), F.lit("$"), "array<variant>")
    plain = F.forall(items, lambda item: F.coalesce(item.startswith("{"), F.lit(False)))
    whole = F.zip_with(
        items, values, lambda item, value: F.when(F.schema_of_variant(value).isin("STRING", "VOID"), F.to_json(value)).otherwise(item)
    )
    return F.when(plain & ~body.rlike(r'[\[,]\s*"\{'), items).otherwise(whole)


def scan_event_pages(pages: DataFrame, max_pages: int = 3) -> DataFrame:
    """One row per element of each counted page: poll_id, page, pos (0-based),
    fetched_at, event_id (text, NULL when absent or null) and event (JSON text).
    Elements are kept whatever their content, repeats included."""
    counted = counted_pages(pages, max_pages)
    return counted.select(
        "poll_id", "page", "fetched_at", F.posexplode(element_texts(F.col("body"), F.col("items"))).alias("pos", "event")
    ).select(
        "poll_id",
        "page",
        F.col("pos").cast("int").alias("pos"),
        "fetched_at",
        member_text(F.col("event"), "id").alias("event_id"),
        "event",
    )
