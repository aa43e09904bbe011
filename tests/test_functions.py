"""Scalar functions on small hand-built rows, odd cases included.

All inputs here are made up for the tests, malformed JSON and dates included.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from devpulse import functions as fn


def one_column(spark, values, expr, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


DETAIL_CASES = [
    ("PushEvent", '{"commits":[{},{}],"size":9}', "2 commit(s)"),
    ("PushEvent", "{}", "0 commit(s)"),
    ("PushEvent", '{"commits":null}', "0 commit(s)"),
    ("PushEvent", '{"commits":"x"}', "0 commit(s)"),
    ("PullRequestEvent", '{"action":"opened"}', "opened"),
    ("IssuesEvent", "{}", ""),
    ("IssuesEvent", '{"action":null}', None),
    ("CreateEvent", '{"ref_type":"branch","ref":"main"}', "branch 'main'"),
    ("CreateEvent", '{"ref_type":"repository","ref":null}', "repository 'None'"),
    ("CreateEvent", "{}", " ''"),
    ("WatchEvent", '{"action":"started"}', "started"),
    ("WatchEvent", "{}", "starred"),
    ("WatchEvent", '{"action":null}', None),
    ("ReleaseEvent", '{"release":{"tag_name":"v1"}}', "tag v1"),
    ("ReleaseEvent", '{"release":{"tag_name":null}}', "tag None"),
    ("ReleaseEvent", '{"release":null}', "tag "),
    ("ReleaseEvent", "{}", "tag "),
    ("ForkEvent", '{"action":"x"}', ""),
    (None, "{}", ""),
    ("PushEvent", None, "0 commit(s)"),
]


def test_event_detail(spark):
    df = spark.createDataFrame([(t, p) for t, p, _ in DETAIL_CASES], "t string, p string")
    got = [r[0] for r in df.select(fn.event_detail(F.col("t"), F.col("p"))).collect()]
    assert got == [want for _, _, want in DETAIL_CASES]


def test_parse_created_at(spark):
    values = [
        "2024-01-02T03:04:05Z",
        "2024-1-2T3:4:5Z",
        "2024-01-02T03:04:05.1Z",
        "2024-01-02T03:04:05+00:00",
        "2024-02-30T00:00:00Z",
        "2024-01-02T03:04:60Z",
        "",
        "bad",
        None,
    ]
    got = one_column(spark, values, fn.parse_created_at)
    t = dt.datetime(2024, 1, 2, 3, 4, 5)
    assert got == [t, t, None, None, None, None, None, None, None]


def test_parse_event_time_fallbacks(spark):
    rows = [
        ("2024-01-02T03:04:05Z", "2024-01-02T03:04:09.250000+00:00"),
        ("bad", "2024-01-02T03:04:09.250000+00:00"),
        ("bad", "2024-01-02T05:04:09+02:00"),
        (None, "no stamp"),
    ]
    df = spark.createDataFrame(rows, "c string, i string").withColumn(
        "ts", F.lit(dt.datetime(2024, 1, 3, 0, 0, 0))
    )
    got = [r[0] for r in df.select(fn.parse_event_time(F.col("c"), F.col("i"), F.col("ts"))).collect()]
    assert got == [
        dt.datetime(2024, 1, 2, 3, 4, 5),
        dt.datetime(2024, 1, 2, 3, 4, 9, 250000),
        dt.datetime(2024, 1, 2, 3, 4, 9),
        dt.datetime(2024, 1, 3),
    ]


def test_clean_company(spark):
    values = [" @acme@ ", "@a @b", "\t@acme", "@ ", None, "", "Yarrow Labs　"]
    assert one_column(spark, values, fn.clean_company) == ["acme", "a @b", "@acme", None, None, None, "Yarrow Labs"]


def test_location_key(spark):
    values = [" Zürich\n", "", " ", None, "\tBERN ", "\x1cOslo"]
    assert one_column(spark, values, fn.location_key) == ["zürich", None, "", None, "bern", "oslo"]


def test_normalize_country_code(spark):
    assert one_column(spark, ["ch", "usa", "", None, "Us"], fn.normalize_country_code) == ["CH", "US", None, None, "US"]


@pytest.mark.parametrize(
    "text,want",
    [
        ("47.37", 47.37),
        (" -8.5 ", -8.5),
        ("1e3", 1000.0),
        ("0", None),
        ("-0.0", None),
        ("n/a", None),
        ("NaN", None),
        ("Infinity", None),
        ("1e999", None),
        (None, None),
    ],
)
def test_parse_coordinate(spark, text, want):
    assert one_column(spark, [text], fn.parse_coordinate) == [want]


def test_payload_path(spark):
    payloads = ['{"commits":[{"message":"a\\nb"}]}', '{"commits":[]}', '{"commits":[{"message":null}]}', None,
                '{"release":{"tag_name":"v2"}}']
    got = one_column(spark, payloads, lambda c: fn.path_text(c, ["commits", 0, "message"]))
    assert got == ["a\nb", None, None, None, None]
    got = one_column(spark, payloads, lambda c: fn.path_text(c, ["release", "tag_name"]))
    assert got == [None, None, None, None, "v2"]


def test_is_json_object(spark):
    values = ['{"a":1}', "{}", "[]", "42", "null", '"x"', '{"a":', "", None, '{"a":1,"a":2}']
    assert one_column(spark, values, fn.is_json_object) == [True, True, False, False, False, False, False, False, False, True]
