"""Graphs, places, profiles in time and activity shifts against plain readings.  Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from devpulse.operators import engagement, influence, lookups, places, shifts
from devpulse.operators.regions import ATTENTION_TYPES
from devpulse.plans import analyses
from devpulse.session import checkpoint_root
from devpulse.sources import tables
from tests.test_pipeline import T0, event_row
from tests.test_small_answers import stored


def activity(seed, n, actors=30, repos=12, **columns):
    r = random.Random(seed)
    rows = []
    for i in range(n):
        actor = min(r.randrange(actors), r.randrange(actors))
        own = {"event_type": r.choice(["PushEvent", "WatchEvent", "ReleaseEvent", "IssuesEvent"]), "actor": f"a{actor}", "repo": r.choice(["", *[f"o/r{j}" for j in range(repos)]])}
        rows.append(event_row(str(i), T0 + dt.timedelta(minutes=i), **own) | {k: v(r, actor) for k, v in columns.items()})
    return rows


def test_influence_equals_a_long_walk(spark):
    rows = activity(1, 300)
    links = defaultdict(int)
    for row in rows:
        if row["repo"]:
            links["a:" + row["actor"], "r:" + row["repo"]] += 1
    nodes = sorted({x for pair in links for x in pair})
    move = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in links.items():
        move[nodes.index(a), nodes.index(b)] = move[nodes.index(b), nodes.index(a)] = weight
    move /= move.sum(axis=1, keepdims=True)
    share = np.full(len(nodes), 1 / len(nodes))
    for _ in range(400):
        share = 0.15 / len(nodes) + 0.85 * share @ move
    got = {r.repo: (r.influence, r.actors) for r in influence.repo_influence(stored(spark, rows)).collect()}
    assert set(got) == {x[2:] for x in nodes if x.startswith("r:")}
    for repo, (value, actors) in got.items():
        assert math.isclose(value, share[nodes.index("r:" + repo)], rel_tol=1e-9)
        assert actors == sum(1 for _, b in links if b == "r:" + repo)
    assert influence.repo_influence(stored(spark, rows).limit(0)).collect() == []


def test_country_from_collaborators_equals_repeated_averaging(spark):
    rows = activity(2, 250, country=lambda r, actor: f"c{actor % 3}" if actor % 4 == 0 else None)
    rows.append(event_row("alone", T0, actor="alone", repo="o/alone"))
    home = {row["actor"]: row["country"] for row in rows if row.get("country")}
    near = defaultdict(set)
    for row in rows:
        if row["repo"]:
            near["a", row["actor"]].add(("r", row["repo"]))
            near["r", row["repo"]].add(("a", row["actor"]))
    actors = {row["actor"] for row in rows} - set(home)
    scores = {}
    for country in sorted(set(home.values())):
        value = {node: float(home.get(node[1]) == country) if node[0] == "a" else 0.0 for node in near}
        for _ in range(80):
            value = {
                node: value[node] if node[0] == "a" and node[1] in home else sum(value[o] for o in others) / len(others) / 2
                for node, others in near.items()
            }
        scores[country] = value
    got = {r.actor: (r.country, r.score) for r in influence.actor_country_from_collaborators(stored(spark, rows)).collect()}
    assert set(got) == actors and got["alone"] == (None, 0.0)
    for actor in actors - {"alone"}:
        own = {country: value.get(("a", actor), 0.0) for country, value in scores.items()}
        best = max(own.values())
        want = min((c for c, v in own.items() if v >= 0.999999 * best), default=None) if best >= 1e-4 else None
        assert got[actor][0] == want and math.isclose(got[actor][1], own[want] if want else 0.0, rel_tol=1e-8)


def test_scores_of_many_countries_move_in_few_bytes(spark):
    # Each open actor shares a repository with one known actor, and all share one more.
    n = 40
    rows = [event_row(f"{kind}{i}{repo}", T0, actor=f"{kind}{i}", repo=repo) | {"country": f"c{i:02}" if kind == "k" else None} for i in range(n) for kind in "ku" for repo in (f"o/r{i}", "o/all")]

    def checkpointed():
        root = checkpoint_root(spark).removeprefix("file:")
        return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(root) for f in files)

    events = stored(spark, rows)
    before = checkpointed()
    got = {r.actor: r.country for r in influence.actor_country_from_collaborators(events).collect()}
    assert got == {f"u{i}": f"c{i:02}" for i in range(n)}
    assert checkpointed() - before < 600_000


def distance(a, b):
    (y, x), (v, u) = a, b
    h = math.sin(math.radians(v - y) / 2) ** 2 + math.cos(math.radians(y)) * math.cos(math.radians(v)) * math.sin(math.radians(u - x) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


SPOTS = [(0.0, 179.9), (0.0, -179.9), (89.9, 10.0), (89.9, -170.0), (-90.0, 5.0), (52.5, 13.4), (52.4, 13.1), (48.1, 11.6), (91.0, 0.0), (float("nan"), 1.0), (48.1, 11.6)]


@pytest.mark.parametrize("radius", [30, 100, 1000, 30_000])
def test_places_and_hubs_equal_all_distances(spark, radius):
    rows = activity(3, 150, lat=lambda r, actor: SPOTS[actor % 11][0], lng=lambda r, actor: SPOTS[actor % 11][1], location=lambda r, actor: f"l{actor}")
    events = stored(spark, rows)
    home = {row["actor"]: (row["lat"], row["lng"]) for row in rows if abs(row["lat"]) <= 90}
    lookup = spark.createDataFrame([(f"p{i}", *spot) for i, spot in enumerate([*SPOTS, (20.0, 20.0), (None, None)])], "location_key string, lat double, lng double")
    got = {r.location_key: r.developers for r in places.developers_near_places(events, lookup, radius).collect()}
    want = {f"p{i}": sum(distance(spot, h) <= radius for h in home.values()) for i, spot in enumerate([*SPOTS, (20.0, 20.0)]) if abs(spot[0]) <= 90}
    assert got == want

    group = {actor: actor for actor in home}
    for _ in home:
        for a, b in combinations(home, 2):
            if distance(home[a], home[b]) <= radius:
                group[a] = group[b] = min(group[a], group[b])
    expected = set()
    for hub in set(group.values()):
        members = {a for a, g in group.items() if g == hub}
        repos = {r["repo"] for r in rows if r["actor"] in members and r["repo"] and r["event_type"] not in ATTENTION_TYPES}
        counts = [sum(r["repo"] in repos and r["event_type"] == kind for r in rows) for kind in ("WatchEvent", "ReleaseEvent")]
        expected.add((hub, f"l{hub[1:]}", *home[hub], len(members), len(repos), *counts))
    assert {tuple(r) for r in places.innovation_hubs(events, radius).collect()} == expected


def test_profile_at_event_time(spark):
    hour = dt.timedelta(hours=1)
    body = json.dumps({"location": "Berlin", "company": "@one ", "public_repos": 3})
    answers = [
        ("ann", 1, 200, T0, body),
        ("ann", 2, 404, T0 + hour, "{}"),
        ("ann", 4, 200, T0 + 2 * hour, json.dumps({"location": "Paris"})),
        ("ann", 3, 200, T0 + 2 * hour, json.dumps({"location": "Rome"})),
        ("Ann", 5, 200, T0, body),
        ("bob", 6, 200, T0 + hour, "{} trailing"),
    ]
    profiles = spark.createDataFrame(answers, "login string, seq bigint, status int, fetched_at timestamp, body string")
    hits = [("berlin", 1, 200, T0, '[{"address": {"country": "Elsewhere"}}] trailing'), ("Berlin ", 2, 200, T0, '[{"address": {"country": "Germany"}}]')]
    geocodes = spark.createDataFrame(hits, "query string, seq bigint, status int, fetched_at timestamp, body string")
    moments = [-hour, 0 * hour, 1.5 * hour, 2 * hour, 9 * hour]
    rows = [event_row(f"{who}{i}", T0 + m, actor=who) for who in ("ann", "bob") for i, m in enumerate(moments)]
    got = {r.event_id: tuple(r)[3:] for r in lookups.profile_at_event_time(stored(spark, rows), profiles, geocodes).collect()}
    first, last, none = (1, "Berlin", "one", 3, "Germany"), (4, "Paris", None, None, None), (None,) * 5
    assert [got[f"ann{i}"] for i in range(5)] == [none, first, first, last, last]
    assert {got[f"bob{i}"] for i in range(5)} == {none} and len(got) == 10


def test_every_event_gets_the_latest_profile(spark, sf01):
    got = analyses.profile_at_event_time_job(spark, sf01).collect()
    answers = defaultdict(list)
    for r in lookups.usable_profiles(tables.profile_responses(spark, sf01)).collect():
        answers[r.login].append((r.fetched_at, r.seq))
    assert len(got) == tables.activity_events(spark, sf01).count()
    for r in got:
        assert r.profile_seq == max((a for a in answers[r.actor] if a[0] <= r.time), default=(None, None))[1]


def plain_cuts(values, penalty):
    """The cheapest cuts by trying all of them."""
    options = []
    for k in range(len(values) // 7):
        for cuts in combinations(range(7, len(values) - 6), k):
            edges = [0, *cuts, len(values)]
            parts = [values[a:b] for a, b in zip(edges, edges[1:], strict=False)]
            if min(map(len, parts)) >= 7:
                options.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * k, cuts))
    least = min(options)[0]
    return list(min((c for total, c in options if total <= least + 1e-6), key=lambda c: (len(c), c[::-1])))


def test_cuts_equal_trying_all():
    r = np.random.default_rng(5)
    rows = [r.poisson(np.where(np.arange(30) < r.integers(5, 25), 1, r.integers(1, 9))) for _ in range(40)]
    rows += [np.zeros(30), np.ones(30), np.tile([0, 4], 15), np.repeat([0, 9, 0], 10), np.eye(30)[15] * 50]
    values = 2 * np.sqrt(np.array(rows, float))
    for penalty in (0, 1, 10):
        assert shifts.best_cuts(values, penalty) == [plain_cuts(row, penalty) for row in values]


def test_lasting_changes_of_repositories(spark):
    rows = []
    for day in range(40):
        for repo, n in {"o/grows": 1 if day < 20 else 9, "o/burst": 60 if day == 20 else 2, "o/new": 5 * (day >= 30), "": 9 * (day > 20)}.items():
            rows += [event_row(f"{repo}{day}-{i}", T0 + dt.timedelta(days=day, seconds=i), repo=repo) for i in range(n)]
    got = {(r.repo, (r.event_date - T0.date()).days, r.mean_before, r.mean_after) for r in shifts.repo_activity_shifts(stored(spark, rows)).collect()}
    assert got == {("o/grows", 20, 1.0, 9.0), ("o/new", 30, 0.0, 5.0)}
    assert shifts.repo_activity_shifts(stored(spark, rows).where("event_date < '2000-01-01'")).collect() == []
    assert shifts.repo_activity_shifts(stored(spark, rows).where(f"event_date < '{T0.date() + dt.timedelta(days=13)}'"), 0).collect() == []


def test_a_pause_of_exactly_the_gap_starts_a_session(spark):
    minutes = [0, 29, 59, 88, 117.99, 300]
    rows = [event_row(str(i), T0 + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    got = sorted((r.session_start, r.session_end, r.events) for r in engagement.work_sessions(stored(spark, rows)).collect())
    at = [row["time"].replace(tzinfo=None) for row in rows]
    assert [(s, e) for s, e, _ in got] == [(at[0], at[1]), (at[2], at[4]), (at[5], at[5])] and [n for *_, n in got] == [2, 3, 1]
