"""Days are UTC days wherever the driver runs."""

import os
import subprocess
import sys

import pytest

SCRIPT = """
import sys, tempfile
from pyspark.sql import SparkSession
from devpulse.operators import rollups
from devpulse.plans import dashboards, event_table
from devpulse.sources.tables import activity_events
work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", work + "/checkpoints").config("spark.sql.warehouse.dir", work + "/warehouse").getOrCreate())
events = activity_events(spark, sys.argv[1])
as_of = dashboards.latest_time(events)
event_table.create_store(spark, "zones", work + "/store")
event_table.write_events_by_day(events, "zones.events")
import datetime as dt
print("COUNTS", dashboards.filter_trailing_interval_job(spark, sys.argv[1]).count(),
      rollups.refreshed_buckets("event_stats_5m", events, as_of).count(),
      event_table.apply_retention(spark, "zones.events", as_of, dt.timedelta(days=14)).count())
"""


def counts(zone, tables_dir):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"TZ": zone, "PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    run = subprocess.run([sys.executable, "-c", SCRIPT, tables_dir], env=env, capture_output=True, text=True, timeout=300)
    return [line for line in run.stdout.splitlines() if line.startswith("COUNTS")] or pytest.fail(run.stderr[-2000:])


def test_rows_do_not_depend_on_the_drivers_zone(sf01):
    found = [counts(zone, sf01) for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles")]
    assert found[0] == found[1] == found[2]
