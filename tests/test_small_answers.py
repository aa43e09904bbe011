"""Answers worked out by hand on a few rows.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from devpulse.operators import decode, lookups, monitoring, views
from devpulse.plans import stages
from devpulse.plans.event_table import read_events, reprocess_stored_payloads
from devpulse.plans.storage import VIEW_NAMES, register_views
from devpulse.schemas import ACTIVITY_EVENTS
from devpulse.session import new_work_dir
from devpulse.sources.tables import raw_messages
from tests.compare import spark_rows
from tests.test_pipeline import T0, event_row, fresh_table


def stored(spark, rows):
    whole = [{**{f.name: None for f in ACTIVITY_EVENTS.fields}, **r, "event_date": r["time"].date()} for r in rows]
    return spark.createDataFrame(whole, ACTIVITY_EVENTS)


@pytest.mark.parametrize(
    ("value", "found"),
    [
        ("100", {"int", "point", "power", "text"}),
        ("100.0", {"int", "point", "power", "text-point"}),
        ("1e2", {"int", "point", "power"}),
        ("0.5", {"half"}),
        ("5e-1", {"half"}),
        ("0", {"zero"}),
        ("-0.0", {"zero"}),
        ("12345678901234567890.125", {"long"}),
        ("12345678901234567890.126", set()),
        ("true", {"true"}),
        ("True", set()),
        ("null", set()),
        ("{}", set()),
        ("1e999999999", set()),
    ],
)
def test_search_compares_numbers_by_value_and_texts_exactly(spark, value, found):
    values = {
        "int": "100", "point": "100.0", "power": "1e2", "text": '"100"', "text-point": '"100.0"', "half": "0.50", "zero": "0.0",
        "long": "12345678901234567890.125", "true": "true", "null": "null", "object": "{}", "list": "[100]",
    }
    events = stored(spark, [event_row(k, T0, payload=f'{{"a": [{v}]}}') for k, v in values.items()] + [event_row("none", T0, payload="{}")])
    assert {r.event_id for r in views.search_payload(events, ["a", 0], value).collect()} == found


def test_latest_commit_messages(spark):
    payloads = ['{"commits": [{"message": "first\\nline"}, {"message": "b"}]}', '{"commits": []}', '{"commits": [{"message": 7}]}', "{}"]
    rows = [event_row(str(i), T0 + dt.timedelta(minutes=i), payload=p) for i, p in enumerate(payloads)]
    rows.append(event_row("9", T0 + dt.timedelta(hours=1), event_type="WatchEvent"))
    got = views.latest_commit_messages(stored(spark, rows), 4).collect()
    assert [r.commit_msg for r in got] == [None, None, None, "first\nline"]
    assert [r.time.minute for r in got] == [3, 2, 1, 0]


def test_ingestion_lag(spark):
    stamps = ["2026-03-04T12:00:10.000000+00:00", "2026-03-04T15:00:00+02:00", "2026-03-04T14:00:00Z", "noon", None]
    events = spark.createDataFrame([(s,) for s in stamps], "ingested_at string").withColumn("time", F.lit("2026-03-04T12:00:00Z").cast("timestamp"))
    lags = monitoring.lag_rows(events)
    assert list(map(tuple, monitoring.ingest_lag_by_day(lags).collect())) == [(dt.date(2026, 3, 4), 3, 1, 7200.0, 10.0)]
    assert list(map(tuple, monitoring.approx_lag_quantiles(lags).collect())) == [(dt.date(2026, 3, 4), 3, 3600.0, 7200.0, 7200.0)]


def test_keys_without_a_lookup(spark):
    actors = spark.createDataFrame([("a",), ("a",), ("A",), ("b",)], "actor string")
    answers = spark.createDataFrame([("a", 404)], "login string, status int")
    assert sorted(r.login for r in lookups.missing_profile_logins(actors, answers).collect()) == ["A", "b"]
    profiles = spark.createDataFrame([("a", " Bern "), ("b", "Oslo"), ("c", "OSLO"), ("d", None)], "login string, location string")
    asked = spark.createDataFrame([("bern", 503)], "query string, status int")
    assert [r.location_key for r in lookups.missing_geocode_keys(profiles, asked).collect()] == ["oslo"]


def test_redelivered_and_republished_messages(spark):
    rows = [(0, b"k", b"1"), (0, b"k", b"1"), (1, b"k", b"1"), (2, b"k", b"2"), (3, b"", b"x"), (4, None, None)]
    raw = spark.createDataFrame([("t", 0, o, T0, k, v) for o, k, v in rows], "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    assert list(map(tuple, monitoring.redelivery_report(raw).collect())) == [("t", 0, 5, 1, 1, 1)]


def test_registered_views_follow_the_clock(spark):
    now = dt.datetime.now()
    ages = {"new": dt.timedelta(minutes=5), "today": dt.timedelta(hours=5), "old": dt.timedelta(days=3)}
    rows = [event_row(k, now - age, repo=k) | {"country": "Norway"} for k, age in ages.items()]
    events = stored(spark, rows).withColumn("event_date", F.to_date("time"))
    names = register_views(spark, events, prefix="clock_")
    assert names == [f"clock_{n}" for n in VIEW_NAMES]
    assert {r.repo for r in spark.table("clock_v_top_repos_24h").collect()} == {"new", "today"}
    assert spark.sql("SELECT sum(events) FROM clock_v_event_rate_1m").first()[0] == 1
    assert "current_timestamp()" in spark.table("clock_v_top_repos_24h")._jdf.queryExecution().analyzed().toString()
    register_views(spark, events, now - dt.timedelta(days=2, hours=12), prefix="fixed_")
    assert spark.table("fixed_v_top_countries_24h").first().events == 3


def test_details_are_computed_anew(spark):
    rows = [event_row("1", T0, event_type="WatchEvent", payload='{"action": "started"}') | {"detail": "stale"}, event_row("2", T0)]
    table = fresh_table(spark, rows)
    got = {r.event_id: r.detail for r in reprocess_stored_payloads(spark, table).collect()}
    assert set(got) == {"1", "2"} and got["1"] != "stale"
    assert read_events(spark, table).count() == 2
    assert {r.event_id: r.detail for r in reprocess_stored_payloads(spark, table).collect()} == got


def test_narrow_answers_count_a_message_landed_twice_once(spark, sf01):
    raw = raw_messages(spark, sf01)
    work = new_work_dir(spark, "test_copies")
    raw.union(raw.limit(200)).write.parquet(f"{work}/raw_messages.parquet")
    flat = decode.flatten_events(decode.decode_events(raw), keep=["ingested_at"])
    accepted, key = decode.enforce_required_columns(flat), decode.MESSAGE_KEY
    for got, want in [
        (stages.event_detail_job(spark, work), flat.select(*key, "detail")),
        (stages.parse_event_time_job(spark, work), flat.select(*key, "time")),
        (stages.accepted_actors(spark, work), accepted.select(*key, "actor")),
        (decode.quarantine_malformed(spark.read.parquet(f"{work}/raw_messages.parquet")), decode.quarantine_malformed(None, decode.classify_messages(raw))),
    ]:
        assert sorted(spark_rows(got), key=str) == sorted(spark_rows(want), key=str) != []
    plan = stages.event_detail_job(spark, work)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Aggregate") and plan.count("Aggregate") == 1


def test_malformed_geocoder_answers_name_no_place(spark):
    hit = '[{"lat": "1.5", "lon": "2", "address": {"country": "Here", "country_code": "hh"}}]'
    bodies = [hit, f" \n{hit} ", f"{hit} junk", f"{hit}]", f"{hit}, {hit}", hit[1:-1], "[]", "", None, "[1]", hit[:-1]]
    answers = spark.createDataFrame([(f"q{i}", i, 200, T0, b) for i, b in enumerate(bodies)], "query string, seq bigint, status int, fetched_at timestamp, body string")
    found = {r.seq: r.country for r in lookups.project_geocodes(answers).collect()}
    assert len(found) == len(bodies) and {i for i, country in found.items() if country} == {0, 1}
    assert {r.seq for r in lookups.usable_geocodes(answers).collect()} == {0, 1, 9}


def test_detail_keeps_the_text_of_numbers(spark):
    from devpulse.functions import event_detail, path_text

    payloads = ['{"action": 100.0}', '{"action": 7}', '{"action": 1e2}', '{"action": "100.0"}', '{"action": true}']
    rows = spark.createDataFrame([(p,) for p in payloads], "payload string")
    got = rows.select(event_detail(F.lit("IssuesEvent"), F.col("payload")).alias("a"), path_text(F.col("payload"), ["action"]).alias("b")).collect()
    assert [r.a for r in got] == [r.b for r in got] and got[0].a == "100.0"


def test_quarantine_reads_only_the_days_of_a_batch(spark):
    from devpulse.plans.ingest import write_quarantine
    from devpulse.plans.storage import new_store

    table = f"{new_store(spark, 'quarantine')}.messages"
    rows = [("t", 0, i, T0 + dt.timedelta(days=i // 2), "bad") for i in range(6)]
    bad = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, reason string")
    for part in (bad.where("offset < 4"), bad.where("offset > 2"), bad):
        write_quarantine(part, table)
    assert sorted(r.offset for r in spark.table(table).collect()) == list(range(6))
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 3
