"""Scheduled rollup refresh: whole buckets of the range only, other buckets kept, idempotent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from devpulse.operators import rollups
from devpulse.plans.dashboards import latest_time
from devpulse.plans.storage import refresh_rollup
from devpulse.session import new_work_dir
from devpulse.sources.tables import activity_events
from tests.compare import spark_rows


def test_refresh_ranges_and_idempotence(spark, sf01):
    events = activity_events(spark, sf01)
    as_of = latest_time(events)
    for name, width in [("event_stats_5m", 300), ("country_stats_5m", 300), ("actor_stats_1h", 3600)]:
        path = f"{new_work_dir(spark, 'test_refresh')}/{name}"
        earlier = as_of - dt.timedelta(hours=2)
        first = spark_rows(refresh_rollup(spark, name, events, earlier, path))
        both = spark_rows(refresh_rollup(spark, name, events, as_of, path))
        again = spark_rows(refresh_rollup(spark, name, events, as_of, path))
        assert sorted(both, key=str) == sorted(again, key=str)
        assert set(first) <= set(both)
        full = rollups.ROLLUPS[name][0](events)
        policy = rollups.ROLLUPS[name][1]
        expected = []
        for at in (earlier, as_of):
            lo, hi = rollups.refresh_window(policy, at)
            expected += spark_rows(
                full.where((F.col("bucket") >= F.lit(lo)) & (F.col("bucket") <= F.lit(hi))).select(*rollups.ROLLUPS[name][2])
            )
        assert sorted(set(expected), key=str) == sorted(both, key=str)
        assert all(row[0] % (width * 1_000_000) == 0 for row in both)


def test_repair_brings_every_rollup_in_line_and_leaves_the_rest(spark):
    """Rows made up for the test: one bucket gains an event, one loses its only one, one changes country."""
    from devpulse.operators.rollups import ROLLUPS
    from devpulse.plans.storage import new_store, repair_rollup, store_rollup
    from tests.compare import spark_rows
    from tests.test_pipeline import T0, event_row
    from tests.test_small_answers import stored

    def rows(moments, country):
        return [event_row(str(i), T0 + dt.timedelta(hours=h), actor=f"a{i}") | {"country": country if h == 5 else None} for i, h in enumerate(moments)]

    before, after = stored(spark, rows([0, 0, 5, 30, 60], None)), stored(spark, rows([0, 0, 5, 60, 0], "Here"))
    store = new_store(spark, "repair")
    for name, (rollup, _, columns) in ROLLUPS.items():
        table = f"{store}.{name}"
        store_rollup(before, name, table)
        got = repair_rollup(spark, name, after, table).collect()
        by_hour = {round((r.bucket - T0).total_seconds() / 3600): (r.events_before, r.events_after) for r in got}
        assert {h: by_hour[h] for h in (0, 30)} == {0: (2, 3), 30: (1, 0)} and (5 in by_hour) == ("country" in columns)
        assert sorted(spark_rows(spark.table(table).select(*columns)), key=str) == sorted(spark_rows(rollup(after).select(*columns)), key=str)
        assert repair_rollup(spark, name, after, table).collect() == []
