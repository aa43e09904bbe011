"""Physical plans: day pruning, pushed filters, pruned columns, no Python in the query path."""

from __future__ import annotations

import datetime as dt
import uuid

from devpulse.operators import rollups, views
from devpulse.plans.dashboards import latest_time
from devpulse.plans.event_table import create_store, write_events_by_day
from devpulse.session import new_work_dir
from devpulse.sources.tables import activity_events


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_filter_prunes_days_and_pushes_time(spark, sf01):
    store = create_store(spark, f"p_{uuid.uuid4().hex[:10]}", new_work_dir(spark, "test_plans"))
    table = write_events_by_day(activity_events(spark, sf01), f"{store}.events")
    as_of = latest_time(table)
    plan = plan_of(views.top_countries_24h(table, as_of))
    assert "PartitionFilters: [isnotnull(event_date" in plan
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThan(time" in pushed and "IsNotNull(country)" in pushed
    assert "payload" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_dashboard_plans_run_no_python(spark, sf01):
    events = activity_events(spark, sf01)
    as_of = dt.datetime(2026, 3, 30)
    for df in [
        rollups.event_stats_5m(events),
        rollups.country_stats_5m(events),
        rollups.actor_stats_1h(events),
        views.event_rate_1m(events, as_of),
        views.top_repos_24h(events, as_of),
        views.latest_commit_messages(events),
        views.search_payload(events, ["action"], "opened"),
    ]:
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
