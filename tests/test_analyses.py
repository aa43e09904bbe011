"""Analyses without expected-result SQL, checked against brute force or held-out accuracy."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from devpulse.operators import graph, language, rhythm
from devpulse.sources.tables import activity_events


def test_components_match_union_find(spark, sf01):
    events = activity_events(spark, sf01)
    edges = graph.actor_repo_edges(events).collect()
    actors = [r.actor for r in events.select("actor").distinct().collect()]
    parent = {a: a for a in actors}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    by_repo = collections.defaultdict(list)
    for e in edges:
        by_repo[e.repo].append(e.actor)
    for members in by_repo.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[ra] = rb
    groups = collections.defaultdict(list)
    for a in actors:
        groups[find(a)].append(a)
    want = {}
    for members in groups.values():
        least = min(members, key=lambda s: s.encode("utf-8"))
        for m in members:
            want[m] = (least, len(members))
    got = {r.actor: (r.component, r.size) for r in graph.developer_components(events).collect()}
    assert got == want


def test_utc_offset_matches_brute_force(spark, sf01):
    events = activity_events(spark, sf01)
    hours = collections.defaultdict(lambda: [0] * 24)
    for r in events.select("actor", F.hour("time").alias("h")).collect():
        hours[r.actor][r.h] += 1
    want = {}
    for actor, counts in hours.items():
        if sum(counts) >= 30:
            sums = [sum(counts[(h + i) % 24] for i in range(6)) for h in range(24)]
            q = sums.index(min(sums))
            off = (-q) % 24
            want[actor] = (q, off - 24 if off >= 12 else off)
    got = {r.actor: (r.quiet_start, r.utc_offset) for r in rhythm.actor_utc_offset_from_rhythm(events).collect()}
    assert got == want


def test_language_model_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    model, langs = language.train_language_model(docs.where(~held_out))
    test = docs.where(held_out).select(F.col("doc_id").cast("string").alias("id"), "text", "lang")
    labels = language.classify_texts(test.select("id", "text"), model, langs, ["id"])
    scored = labels.join(test.select("id", "lang"), "id")
    accuracy = scored.agg(F.avg((F.col("language") == F.col("lang")).cast("double"))).first()[0]
    assert accuracy >= 0.9


def test_rhythm_classifier_labels_every_unknown_actor(spark, sf01):
    events = activity_events(spark, sf01)
    features = rhythm.rhythm_features(events, min_events=1)
    unknown = features.where(F.col("known_country").isNull()).count()
    labelled = rhythm.actor_country_from_rhythm(events).collect()
    assert len(labelled) == unknown > 0
    countries = {r.known_country for r in features.where(F.col("known_country").isNotNull()).collect()}
    assert all(r.predicted_country in countries and 0.0 < r.probability <= 1.0 for r in labelled)


def test_every_message_gets_a_row_and_unjudged_ones_no_language(spark):
    # Messages made up for the test.
    samples = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de")], "text string, lang string")
    texts = spark.createDataFrame([(1, "the dog"), (2, "die Katze"), (3, "2024"), (4, "  "), (5, "the dog")], "id int, text string")
    model, languages = language.train_language_model(samples)
    found = {r.id: (r.language, r.confidence) for r in language.classify_texts(texts, model, languages, ["id"]).collect()}
    assert {i: lang for i, (lang, _) in found.items()} == {1: "en", 2: "de", 3: None, 4: None, 5: "en"}
    assert 0.5 < found[1][1] <= 1 and found[3][1] is None
