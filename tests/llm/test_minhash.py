"""Near duplicates by shared shingles against all pairs.  The texts are made up for the tests."""

import random
from collections import defaultdict

from devpulse.llm import minhash


def plain(rows, words, percent):
    """Set sizes and components by comparing every pair of texts."""

    def shingles(text):
        found = (text or "").encode().lower().split()
        return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets = [shingles(text) for _, text in rows]
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[find(i)] = find(j)
    members = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        members[find(i)].append(doc_id)
    return sorted((doc_id, len(sets[i]), min(members[find(i)])) for i, (doc_id, _) in enumerate(rows))


def made_up_texts(seed):
    """Families of edited copies at all similarities, chains of small steps, and odd rows."""
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = []
    for family in range(12):
        base = r.choices(vocabulary, k=r.choice([3, 12, 40, 150]))
        for _ in range(25):
            copy = [r.choice(vocabulary) if r.random() < family / 100 else w for w in base]
            texts.append(" ".join(copy))
            if family % 3 == 0:
                base = copy
    passage = " ".join(r.choices(vocabulary, k=60))
    texts += [f"{passage} {' '.join(r.choices(vocabulary, k=k))}" for k in range(2, 32)]
    texts += ["", None, " \t\n", "one", "ONE", "One\x0bone", "é É", "É é", texts[0].upper(), texts[0], "a b " * 50_000]
    return list(enumerate(texts))


def test_components_equal_comparing_all_pairs(spark):
    for words, percent in ((2, 80), (5, 80)):
        rows = made_up_texts(words)
        docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'clash' AS digest", "1 AS node")
        got = minhash.near_duplicates(docs, words, percent).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == plain(rows, words, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_crowded_buckets_are_split_into_cells(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_CELL", 2000)
    rows = made_up_texts(3)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = minhash.near_duplicates(docs, 2).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == plain(rows, 2, 80)


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    rows = [(5, "a b c"), (5, "a b c"), (None, "a b c"), (None, "x y z"), (None, "x y z"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [(r.doc_id, r.component_id, r.kept) for r in minhash.near_duplicates(docs, 2).collect()]
    assert sorted(got, key=str) == sorted([(5, 5, True), (5, 5, True), (None, 5, False), (None, None, True), (None, None, True), (7, 7, True)], key=str)
    assert minhash.near_duplicates(docs.limit(0)).collect() == []
