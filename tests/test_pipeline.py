"""Invariants of the ingest path and the stored table, on hand-built rows and the test tables."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from devpulse.operators import decode, lookups
from devpulse.operators.feed import dedup_events, filter_missing_id, stamp_ingested_at
from devpulse.plans import dashboards, stages
from devpulse.plans.event_table import (
    append_new_events,
    apply_retention,
    compact_old_days,
    create_store,
    read_events,
    remove_replayed_events,
    write_events_by_day,
)
from devpulse.schemas import ACTIVITY_EVENTS, FEED_PAGES
from devpulse.session import new_work_dir
from devpulse.sources.feed import scan_event_pages

T0 = dt.datetime(2026, 3, 4, 12, 0, 0)


def event_row(event_id, time, actor="user_1", repo="org/repo", event_type="PushEvent", payload="{}"):
    return {
        "time": time,
        "event_id": event_id,
        "event_type": event_type,
        "actor": actor,
        "repo": repo,
        "payload": payload,
    }


def fresh_table(spark, rows):
    store = create_store(spark, f"t_{uuid.uuid4().hex[:10]}", new_work_dir(spark, "test_store"))
    df = spark.createDataFrame(
        [{**{f.name: None for f in ACTIVITY_EVENTS.fields}, **r} for r in rows], ACTIVITY_EVENTS
    )
    table = f"{store}.events"
    write_events_by_day(df, table)
    return table


def test_append_is_first_write_wins_and_idempotent(spark):
    # Made-up events for the test.
    table = fresh_table(spark, [event_row("1", T0)])
    batch = spark.createDataFrame(
        [
            ("1", T0, 0, 5, T0, "{}"),  # already stored
            ("1", T0 + dt.timedelta(seconds=1), 0, 6, T0, "{}"),  # same id, other time: new row
            ("2", T0, 1, 7, T0, '{"n": 1}'),  # first of two copies of one key
            ("2", T0, 2, 3, T0 + dt.timedelta(seconds=5), '{"n": 2}'),
        ],
        "event_id string, time timestamp, partition int, offset long, timestamp timestamp, payload string",
    ).withColumn("event_type", F.lit("PushEvent")).withColumn("actor", F.lit("a")).withColumn("repo", F.lit("r"))
    inserted = append_new_events(batch, table)
    got = sorted((r.event_id, r.time, r.payload) for r in inserted.collect())
    assert got == [("1", T0 + dt.timedelta(seconds=1), "{}"), ("2", T0, '{"n": 1}')]
    assert append_new_events(batch, table).count() == 0
    assert read_events(spark, table).count() == 3


def test_retention_keeps_the_cutoff_day_whole(spark):
    days = [T0 - dt.timedelta(days=d) for d in range(5)]
    table = fresh_table(spark, [event_row(str(i), t) for i, t in enumerate(days)])
    kept = apply_retention(spark, table, T0, dt.timedelta(days=2, hours=6))
    assert sorted(r.event_id for r in kept.collect()) == ["0", "1", "2"]


def test_compaction_keeps_every_row(spark, sf01):
    from devpulse.sources.tables import activity_events

    events = activity_events(spark, sf01)
    store = create_store(spark, f"c_{uuid.uuid4().hex[:10]}", new_work_dir(spark, "test_compact"))
    table = f"{store}.events"
    write_events_by_day(events, table)
    after = compact_old_days(spark, table, dashboards.latest_time(events))
    assert after.exceptAll(events).count() == 0 and events.exceptAll(after).count() == 0


def test_scan_stops_a_poll_at_its_first_failed_page(spark):
    # Made-up feed pages for the test, including a deliberately truncated body.
    def body(ids):
        return json.dumps([{"id": i, "type": "PushEvent"} for i in ids])

    pages = spark.createDataFrame(
        [
            (1, 1, 200, T0, body(["a", "b"])),
            (1, 2, 403, T0, "rate limited"),
            (1, 3, 200, T0, body(["c"])),
            (2, 1, 200, T0, body(["a", None])),
            (2, 1, 200, T0, body(["a", None])),  # the same page landed twice
            (2, 2, 200, T0, "[truncated"),
            (3, 1, 200, T0, body([])),
            (3, 2, 200, T0, body(["d"])),
            (3, 4, 200, T0, body(["e"])),  # page 3 never landed
        ],
        FEED_PAGES,
    )
    scanned = scan_event_pages(pages)
    got = sorted((r.poll_id, r.page, r.pos, r.event_id) for r in scanned.collect())
    assert got == [(1, 1, 0, "a"), (1, 1, 1, "b"), (2, 1, 0, "a"), (2, 1, 1, None), (3, 2, 0, "d")]
    firsts = dedup_events(filter_missing_id(scanned))
    assert sorted((r.event_id, r.poll_id) for r in firsts.collect()) == [("a", 1), ("b", 1), ("d", 3)]
    stamped = {r.pos: json.loads(r.value) for r in stamp_ingested_at(scanned).where("poll_id = 1").collect()}
    assert stamped[0] == {"id": "a", "type": "PushEvent", "_ingested_at": "2026-03-04T12:00:00.000000+00:00"}


def test_every_message_is_accepted_or_quarantined(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        tables_dir = f"{data_dir}/{scale}"
        raw = spark.read.parquet(f"{tables_dir}/raw_messages.parquet")
        classified = decode.classify_messages(raw)
        flat = decode.flatten_events(decode.decode_events(None, classified))
        accepted = decode.enforce_required_columns(flat)
        quarantined = decode.quarantine(classified, flat)
        distinct = raw.dropDuplicates(["topic", "partition", "offset"]).count()
        assert accepted.count() + quarantined.count() == distinct
        assert accepted.join(quarantined, decode.MESSAGE_KEY).count() == 0


def test_enrichment_never_drops_or_multiplies(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        tables_dir = f"{data_dir}/{scale}"
        accepted = stages.enforce_required_columns_job(spark, tables_dir)
        enriched = stages.enrich_with_profile_job(spark, tables_dir)
        assert enriched.count() == accepted.count()
        assert enriched.select(*decode.MESSAGE_KEY).distinct().count() == accepted.count()


def test_profile_lookup_is_first_answer_and_case_sensitive(spark):
    # Made-up profile and geocoder answers for the test.
    responses = spark.createDataFrame(
        [
            ("user_1", 1, 404, T0, '{"message": "Not Found"}'),
            ("user_1", 2, 200, T0, '{"login": "user_1", "location": "Bern", "company": "@acme", "public_repos": 0}'),
            ("User_2", 3, 200, T0, '{"location": " bern ", "company": "@ ", "public_repos": 3}'),
            ("user_3", 4, 200, T0, '{"location": "", "company": null}'),
        ],
        "login string, seq long, status int, fetched_at timestamp, body string",
    )
    lookup = {r.login: r for r in lookups.build_profile_lookup(responses).collect()}
    assert lookup["user_1"].status == 404 and lookup["user_1"].location is None
    assert lookup["User_2"].location == " bern " and lookup["User_2"].company is None
    assert lookup["User_2"].public_repos == 3
    assert lookup["user_3"].location is None
    geo = spark.createDataFrame(
        [("Bern", 10, 200, T0, '[{"lat": "46.9", "lon": "7.4", "address": {"country": "Switzerland", "country_code": "ch"}}, {"lat": "1"}]')],
        "query string, seq long, status int, fetched_at timestamp, body string",
    )
    dim = {r.login: r for r in lookups.profile_dimension(lookups.build_profile_lookup(responses), lookups.build_geocode_lookup(geo)).collect()}
    assert dim["User_2"].country == "Switzerland" and dim["User_2"].country_code == "CH"
    events = spark.createDataFrame([("User_2",), ("user_2",)], "actor string")
    rows = {r.actor: r for r in lookups.enrich_with_profile(events, lookups.profile_dimension(lookups.build_profile_lookup(responses), lookups.build_geocode_lookup(geo))).collect()}
    assert rows["User_2"].lat == 46.9 and rows["user_2"].lat is None


def test_extend_profile_lookup_equals_full_build_for_any_cutoff(spark, data_dir):
    from devpulse.sources.tables import profile_responses

    for scale in ("sf0.01", "odd"):
        responses = profile_responses(spark, f"{data_dir}/{scale}")
        full = lookups.build_profile_lookup(responses)
        seqs = sorted(r.seq for r in responses.select("seq").collect())
        for cutoff in (seqs[0], seqs[len(seqs) // 2], seqs[-1] + 1):
            lookup = lookups.build_profile_lookup(responses.where(F.col("seq") < cutoff))
            resolved = lookups.project_profiles(responses.where(F.col("seq") >= cutoff))
            extended = lookups.extend_profile_lookup(lookup, resolved)
            assert extended.exceptAll(full).count() == 0 and full.exceptAll(extended).count() == 0


def test_ingest_jobs_are_safe_to_rerun(spark, sf001):
    from devpulse.plans.ingest import feed_to_topic_ingest, topic_to_table_enrich
    from devpulse.sources import tables

    store = create_store(spark, f"r_{uuid.uuid4().hex[:10]}", new_work_dir(spark, "test_rerun"))
    table = f"{store}.events"
    write_events_by_day(tables.activity_events(spark, sf001), table)
    args = (
        tables.raw_messages(spark, sf001),
        tables.profile_responses(spark, sf001),
        tables.geocode_responses(spark, sf001),
        table,
        f"{store}.quarantine",
    )
    first = topic_to_table_enrich(*args).count()
    assert first > 0
    assert topic_to_table_enrich(*args).count() == 0
    quarantined = spark.table(f"{store}.quarantine")
    assert quarantined.count() == quarantined.select("topic", "partition", "offset").distinct().count()

    topic = f"{new_work_dir(spark, 'test_rerun_topic')}/raw"
    pages = tables.feed_pages(spark, sf001)
    assert feed_to_topic_ingest(pages, topic).count() > 0
    assert feed_to_topic_ingest(pages, topic).count() == 0


def test_removing_replayed_events_touches_only_their_days(spark):
    rows = [
        event_row("a", T0), event_row("a", T0 + dt.timedelta(days=1)), event_row("a", T0 + dt.timedelta(days=3)),
        event_row("b", T0 + dt.timedelta(days=1)), event_row("c", T0 + dt.timedelta(days=2)),
    ]
    table = fresh_table(spark, rows)
    files = lambda day: set(spark.table(table).where(f"event_date = '{day}'").inputFiles())
    before = files("2026-03-06")
    for _ in range(2):
        kept = remove_replayed_events(spark, table)
        assert sorted((r.event_id, r.event_date.day) for r in kept.collect()) == [("a", 4), ("b", 5), ("c", 6)]
    assert files("2026-03-06") == before


@pytest.mark.parametrize(
    ("text", "valid"),
    [('{"a":1}', True), (' {"a": [1]} ', True), ('{"a":1}x', False), ('{"a":1}{"b":2}', False), ("{'a':1}", False), ('{"a":1} ]', False), ('{"a":1}, {"b":2}', False), ('{"a":1},"b":{}', False)],
)
def test_only_whole_objects_are_decoded(spark, text, valid):
    # Deliberately malformed texts.
    from devpulse.functions.json import is_json_object

    assert spark.createDataFrame([(text,)], "t string").select(is_json_object(F.col("t"))).first()[0] is valid


def test_page_elements_that_are_no_objects_stay_json(spark):
    body = '[null, "abc", 7, {"id": "5", "b": 1, "a": 2}]'
    pages = spark.createDataFrame([(1, 1, 200, T0, body), (2, 1, 200, T0, "[1] junk")], FEED_PAGES)
    assert [r.event for r in sorted(scan_event_pages(pages).collect(), key=lambda r: r.pos)] == ["null", '"abc"', "7", '{"id":"5","b":1,"a":2}']
