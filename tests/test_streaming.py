"""Streams over small files written by the test: the final sink equals the batch
answer, and a restart from the checkpoint changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from devpulse.operators import rollups
from devpulse.session import new_work_dir
from devpulse.sources.tables import activity_events, raw_messages
from devpulse.streaming import queries
from devpulse.streaming.sources import folder_stream
from tests.compare import spark_rows


def split_into_files(df, folder, parts, order):
    """Write ``df`` as ``parts`` files in ``order`` (one micro-batch each)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part={i:03d}")


def test_stream_rollups_equal_batch_across_restart(spark, sf01):
    events = activity_events(spark, sf01)
    work = new_work_dir(spark, "test_stream_rollup")
    split_into_files(events, f"{work}/in", 4, ["time"])
    for name, batch in [("event_stats_5m", rollups.event_stats_5m), ("country_stats_5m", rollups.country_stats_5m), ("actor_stats_1h", rollups.actor_stats_1h)]:
        sink, ckpt = f"{work}/{name}/sink", f"{work}/{name}/ckpt"
        stream = folder_stream(spark, f"{work}/in", "activity_events", max_files_per_trigger=1)
        queries.run_to_end(queries.start_stream_rollup(stream, name, sink, ckpt, available_now=True))
        stream = folder_stream(spark, f"{work}/in", "activity_events", max_files_per_trigger=1)
        queries.run_to_end(queries.start_stream_rollup(stream, name, sink, ckpt, available_now=True))
        got = sorted(spark_rows(queries.read_stream_rollup(spark, name, sink)), key=str)
        want = sorted(spark_rows(batch(events).select(*rollups.ROLLUPS[name][2])), key=str)
        assert got == want


def test_archive_and_error_counts_are_exact_across_batches(spark, sf01):
    raw = raw_messages(spark, sf01)
    work = new_work_dir(spark, "test_stream_raw")
    split_into_files(raw, f"{work}/in", 3, ["timestamp", "partition", "offset"])
    stream = folder_stream(spark, f"{work}/in", "raw_messages", max_files_per_trigger=1)
    queries.run_to_end(queries.start_archive_raw_stream(stream, f"{work}/archive", f"{work}/ck1", True))
    archive = spark.read.parquet(f"{work}/archive")
    assert archive.count() == raw.dropDuplicates(["topic", "partition", "offset"]).count()
    stream = folder_stream(spark, f"{work}/in", "raw_messages", max_files_per_trigger=1)
    queries.run_to_end(queries.start_stream_error_counts_1h(stream, f"{work}/counts", f"{work}/ck2", True))
    counts = queries.read_error_counts(spark, f"{work}/counts")
    total = counts.agg(F.sum("messages"), F.sum("accepted"), F.sum("quarantined")).first()
    assert total[0] == archive.count() == total[1] + total[2]


def test_stream_dedup_keeps_every_id(spark, sf01):
    raw = raw_messages(spark, sf01)
    work = new_work_dir(spark, "test_stream_dedup")
    split_into_files(raw, f"{work}/in", 3, ["timestamp", "partition", "offset"])
    stream = folder_stream(spark, f"{work}/in", "raw_messages", max_files_per_trigger=1)
    queries.run_to_end(queries.start_stream_dedup_events(stream, f"{work}/kept", f"{work}/ck", available_now=True))
    kept = spark.read.parquet(f"{work}/kept")
    from devpulse.operators.decode import decode_events

    ids = decode_events(raw).where("id is not null and id != ''").select("id").distinct()
    assert kept.select("event_id").distinct().count() == ids.count()
    assert kept.select("topic", "partition", "offset").distinct().count() == kept.count()


def test_stream_feed_equals_batch_ingest_across_batches(spark, sf01):
    from devpulse.plans.ingest import new_feed_events
    from devpulse.sources.tables import feed_pages
    from devpulse.sources.topic import read_published
    from devpulse.streaming.feed import start_stream_feed_to_topic

    pages = feed_pages(spark, sf01)
    work = new_work_dir(spark, "test_stream_feed")
    split_into_files(pages, f"{work}/in", 3, ["fetched_at", "poll_id", "page"])
    for _ in range(2):
        stream = folder_stream(spark, f"{work}/in", "feed_pages", max_files_per_trigger=1)
        queries.run_to_end(start_stream_feed_to_topic(stream, f"{work}/topic", f"{work}/ck", available_now=True))
    got = read_published(spark, f"{work}/topic")
    want = new_feed_events(pages)
    cols = ["event_id", "poll_id", "page", "pos", "ingested_at"]
    # Whatever else is published repeats an id after the horizon.
    late = got.select(*cols).exceptAll(want.select(*cols)).join(want.select("event_id", F.col("ingested_at").alias("first")), "event_id", "left")
    assert late.where("first IS NULL OR ingested_at <= first + INTERVAL 1 HOUR").count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0
    assert got.select("poll_id", "page", "pos").distinct().count() == got.count()


def test_stream_topic_to_table_equals_batch(spark, sf001):
    import uuid

    from devpulse.plans.event_table import create_store, read_events, write_events_by_day
    from devpulse.plans.ingest import topic_to_table_enrich
    from devpulse.sources import tables

    def copy():
        store = create_store(spark, f"s_{uuid.uuid4().hex[:10]}", new_work_dir(spark, "test_stream_enrich"))
        write_events_by_day(tables.activity_events(spark, sf001), f"{store}.events")
        return store

    profiles, geocodes = tables.profile_responses(spark, sf001), tables.geocode_responses(spark, sf001)
    batch_store = copy()
    want = topic_to_table_enrich(
        tables.raw_messages(spark, sf001), profiles, geocodes, f"{batch_store}.events", f"{batch_store}.q"
    )
    stream_store = copy()
    work = new_work_dir(spark, "test_stream_enrich_in")
    split_into_files(tables.raw_messages(spark, sf001), f"{work}/in", 3, ["timestamp", "partition", "offset"])
    for _ in range(2):
        stream = folder_stream(spark, f"{work}/in", "raw_messages", max_files_per_trigger=1)
        queries.run_to_end(
            queries.start_stream_topic_to_table(
                stream, profiles, geocodes, f"{stream_store}.events", f"{stream_store}.q", f"{work}/ck", True
            )
        )
    landed = tables.activity_events(spark, sf001).select("time", "event_id")
    got = read_events(spark, f"{stream_store}.events").join(landed, ["time", "event_id"], "left_anti")
    cols = ["time", "event_id", "event_type", "actor", "repo", "detail", "country", "event_date"]
    assert sorted(spark_rows(got.select(*cols)), key=str) == sorted(spark_rows(want.select(*cols)), key=str)


def test_a_table_stored_as_a_folder_streams_like_a_single_file(spark, sf01):
    work = new_work_dir(spark, "test_folders")
    raw = raw_messages(spark, sf01)
    raw.repartition(3).write.parquet(f"{work}/tables/raw_messages.parquet")
    counts = {tuple(sorted(map(tuple, queries.stream_error_counts_1h_job(spark, d).collect()))) for d in (sf01, f"{work}/tables")}
    assert len(counts) == 1 and next(iter(counts))


def test_error_counts_survive_a_stop_between_their_two_writes(spark, sf01, monkeypatch):
    work = new_work_dir(spark, "test_stop")
    split_into_files(raw_messages(spark, sf01), f"{work}/in", 1, ["timestamp", "partition", "offset"])
    start = lambda: queries.run_to_end(
        queries.start_stream_error_counts_1h(folder_stream(spark, f"{work}/in", "raw_messages"), f"{work}/sink", f"{work}/ck", True)
    )
    with monkeypatch.context() as stop:
        stop.setattr(queries, "hourly_counts", lambda outcomes: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivision"):
            start()
    start()
    assert queries.read_error_counts(spark, f"{work}/sink").agg(F.sum("messages")).first()[0] == raw_messages(spark, sf01).distinct().count()


def test_a_batch_recounts_only_the_buckets_it_touches(spark):
    """Three batches: one bucket, another bucket, then a late event of the first."""
    from tests.test_pipeline import T0, event_row
    from tests.test_small_answers import stored

    work = new_work_dir(spark, "touched")
    for batch, moments in enumerate([(0, 60), (600,), (30, 90_000)]):
        rows = [event_row(f"{batch}-{s}", T0 + dt.timedelta(seconds=s), actor=f"a{s}") for s in moments]
        stored(spark, rows).coalesce(1).write.mode("append").parquet(f"{work}/in")
        events = folder_stream(spark, f"{work}/in", "activity_events")
        queries.run_to_end(queries.start_stream_rollup(events, "country_stats_5m", f"{work}/sink", f"{work}/ck", True))
    written = spark.read.parquet(f"{work}/sink/totals").groupBy("batch_id").count().collect()
    assert {r.batch_id: r["count"] for r in written} == {0: 1, 1: 1, 2: 2}
    got = queries.read_stream_rollup(spark, "country_stats_5m", f"{work}/sink").orderBy("bucket").collect()
    assert [(r.event_count, r.unique_actors) for r in got] == [(3, 3), (1, 1), (1, 1)]


def test_items_and_sessions_do_not_depend_on_batches(spark, sf01):
    """The table in four files in no order of time, one file per batch, with a restart after each."""
    from devpulse.operators import engagement
    from devpulse.streaming import activity

    work = new_work_dir(spark, "in_batches")
    events = spark.read.parquet(f"{sf01}/activity_events.parquet")
    for part in range(4):
        events.where(F.pmod(F.xxhash64("event_id"), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(f"{work}/in")
        stream = folder_stream(spark, f"{work}/in", "activity_events")
        queries.run_to_end(activity.start_stream_time_to_close(stream, f"{work}/items", f"{work}/ck1", True))
        queries.run_to_end(activity.start_stream_work_sessions(stream, f"{work}/sessions", f"{work}/ck2", available_now=True))
    whole = sorted(spark_rows(activity.stream_time_to_close_job(spark, sf01)), key=str)
    assert whole and sorted(spark_rows(activity.read_time_to_close(spark, f"{work}/items")), key=str) == whole
    sessions = sorted(spark_rows(engagement.work_sessions(events)), key=str)
    assert sorted(spark_rows(activity.read_stream_sessions(spark, f"{work}/sessions")), key=str) == sessions
