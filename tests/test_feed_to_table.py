"""Feed pages all the way into the event table, and stored rows completed later."""

import uuid

import pytest
from pyspark.sql import functions as F

from devpulse.plans import event_table
from devpulse.plans.backfill import backfill_enrichment, fill_enrichment
from devpulse.plans.event_table import compact_old_days, create_store, read_events, write_events_by_day
from devpulse.plans.ingest import actor_dimension, enriched_batch, insert_messages
from devpulse.schemas import GEOCODE_RESPONSES, PROFILE_RESPONSES
from devpulse.session import new_work_dir
from devpulse.sources import tables
from devpulse.sources.topic import read_topic
from devpulse.streaming.queries import feed_to_table_ingest, read_inserted
from tests.test_pipeline import T0, event_row
from tests.test_small_answers import stored as stored_events


def copied_table(spark, folder):
    store = create_store(spark, f"f_{uuid.uuid4().hex[:10]}", new_work_dir(spark, "test_feed_to_table"))
    write_events_by_day(tables.activity_events(spark, folder), f"{store}.events")
    return store


def test_feed_pages_reach_the_table_once_whole_or_poll_by_poll(spark, sf001):
    pages, profiles, geocodes = (f(spark, sf001) for f in (tables.feed_pages, tables.profile_responses, tables.geocode_responses))
    cut = pages.agg(F.percentile_approx("poll_id", 0.5)).first()[0]
    results = []
    for steps in ([pages], [pages.where(F.col("poll_id") <= cut), pages.where(F.col("poll_id") > cut), pages]):
        store, work = copied_table(spark, sf001), new_work_dir(spark, "test_feed_to_table")
        stored = spark.table(f"{store}.events").count()
        for step in steps:
            inserted = feed_to_table_ingest(step, profiles, geocodes, f"{work}/topic", f"{store}.events", f"{store}.q", f"{work}/ck")
        published, rejected = read_topic(spark, f"{work}/topic"), spark.table(f"{store}.q").count()
        assert published.select("topic", "partition", "offset").distinct().count() == published.select("key").distinct().count() == published.count()
        rows = inserted.count()
        assert 0 < rows <= published.count() - rejected
        assert spark.table(f"{store}.events").count() == stored + rows
        results.append(sorted(map(str, inserted.select("time", "event_id", "actor", "country", "detail").collect())))
    assert results[0] == results[1]


def test_inserted_rows_stay_on_record_when_a_batch_stops_before_or_after_the_insert(spark, sf001, monkeypatch):
    raw = tables.raw_messages(spark, sf001)
    dimension = actor_dimension(tables.profile_responses(spark, sf001), tables.geocode_responses(spark, sf001))
    store, record = copied_table(spark, sf001), f"{new_work_dir(spark, 'test_record')}/batch_id=0"
    stored = spark.table(f"{store}.events").count()
    with pytest.raises(Exception):  # the table to insert into goes missing after the record is written
        with monkeypatch.context() as stop:
            stop.setattr("pyspark.sql.DataFrameWriter.insertInto", lambda *_: 1 / 0)
            insert_messages(raw, dimension, f"{store}.events", None, record)
    assert spark.table(f"{store}.events").count() == stored
    for _ in range(2):
        insert_messages(raw, dimension, f"{store}.events", None, record)
    assert 0 < read_inserted(spark, record).count() == spark.table(f"{store}.events").count() - stored


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_fills_gaps_and_changes_nothing_else(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    store = copied_table(spark, folder)
    before = tables.activity_events(spark, folder)
    answers = tables.profile_responses(spark, folder), tables.geocode_responses(spark, folder)
    changed = backfill_enrichment(spark, f"{store}.events", *answers)
    after = read_events(spark, f"{store}.events")
    assert changed.count() > 0 and after.count() == before.count()
    values = ["location", "company", "public_repos", "country", "country_code", "lat", "lng"]
    old = before.select("time", "event_id", *[F.col(c).alias(f"old_{c}") for c in values])
    lost = " OR ".join(f"(old_{c} IS NOT NULL AND NOT old_{c} <=> {c})" for c in values)
    assert changed.join(old, ["time", "event_id"]).where(lost).count() == 0
    rest = [c for c in before.columns if c not in values]
    assert before.select(rest).exceptAll(after.select(rest)).count() == 0
    assert backfill_enrichment(spark, f"{store}.events", *answers).count() == 0


def test_old_days_are_compacted_once(spark, sf001, monkeypatch):
    store = copied_table(spark, sf001)
    as_of = tables.activity_events(spark, sf001).agg(F.max("time")).first()[0]
    want = sorted(map(str, read_events(spark, f"{store}.events").collect()))
    assert sorted(map(str, compact_old_days(spark, f"{store}.events", as_of).collect())) == want
    monkeypatch.setattr(event_table, "_overwrite_days", lambda *_: pytest.fail("rewritten again"))
    assert sorted(map(str, compact_old_days(spark, f"{store}.events", as_of).collect())) == want


def test_backfill_spreads_the_rows_that_need_nothing(spark):
    # Made-up events and answers; every event already has its profile and country.
    whole = {"location": "Here", "company": "c", "public_repos": 1, "country": "Land", "country_code": "LA", "lat": 1.0, "lng": 1.0}
    events = stored_events(spark, [event_row(str(i), T0, actor=f"a{i}") | whole for i in range(400)])
    profiles = spark.createDataFrame([{f.name: None for f in PROFILE_RESPONSES} | {"login": "a1", "seq": 1, "fetched_at": T0, "status": 200, "body": "{}"}], PROFILE_RESPONSES)
    geocodes = spark.createDataFrame([{f.name: None for f in GEOCODE_RESPONSES} | {"query": "Here", "seq": 1, "fetched_at": T0, "status": 200, "body": "[{}]"}], GEOCODE_RESPONSES)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        filled = fill_enrichment(events, profiles, geocodes)
        sizes = [row["count"] for row in filled.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(sizes) == 400 and max(sizes) < 150


def test_messages_without_copies_are_not_shuffled_to_be_judged(spark, sf001, capsys):
    dimension = actor_dimension(tables.profile_responses(spark, sf001), tables.geocode_responses(spark, sf001))
    raw = tables.raw_messages(spark, sf001).distinct().checkpoint()
    _, quarantined = enriched_batch(raw, dimension, keep_copies=True)
    quarantined.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted(quarantined.collect()) == sorted(enriched_batch(raw, dimension)[1].collect())
