"""Laws of the ingest counters on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from devpulse.plans import analyses
from devpulse.plans.ingest import new_feed_events
from devpulse.sources.tables import feed_pages, raw_messages


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_poll_stats_running_total(spark, data_dir, scale):
    tables_dir = f"{data_dir}/{scale}"
    stats = analyses.poll_stats_job(spark, tables_dir).orderBy("poll_id").collect()
    assert len(stats) == feed_pages(spark, tables_dir).select("poll_id").distinct().count()
    running = 0
    for row in stats:
        running += row.new_events
        assert row.sent_total == running
    assert running == new_feed_events(feed_pages(spark, tables_dir)).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_run_stats_account_for_every_message(spark, data_dir, scale):
    tables_dir = f"{data_dir}/{scale}"
    row = analyses.ingest_run_stats_job(spark, tables_dir).first()
    messages = raw_messages(spark, tables_dir).distinct().count()
    assert row.processed + row.errors == messages


def test_running_total_across_blocks(spark):
    from devpulse.operators.monitoring import running_total

    df = spark.range(0, 5000).select((F.col("id") * 7).alias("k"), (F.col("id") % 3).alias("v"))
    got = running_total(df, "k", "v", "t", block=64).orderBy("k").collect()
    total = 0
    for row in got:
        total += row.v
        assert row.t == total
