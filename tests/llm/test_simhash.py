"""Fingerprints and groups against a direct reading of their definition."""

import random
import re

import numpy as np
import xxhash

from devpulse.llm.simhash import fingerprint_links, group_links, near_duplicates, text_fingerprint


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Least position reachable through links of four bits or fewer."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if bin(a ^ prints[j]).count("1") <= 4 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_all_pairs(spark):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\x0b", "ONE two", "one TWO", "Été  x", "a b c d"]
    for _ in range(12):
        text = pick.choices(words, k=pick.randint(5, 300))
        texts.append(" ".join(text))
        for _ in range(12):
            text[pick.randrange(len(text))] = pick.choice(words)
            texts.append(" ".join(text))
    texts.append("word " * 100_000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "0L AS print")
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == plain_groups(prints)


def test_index_links_equal_all_pairs(spark):
    pick = random.Random(5)
    prints = {pick.getrandbits(64) for _ in range(300)}
    for centre in list(prints)[:3]:
        for _ in range(250):
            prints.add(centre ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 5))))
    prints = sorted(prints)
    rows = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    links = fingerprint_links(spark.createDataFrame(rows, "print bigint")).collect()
    place = {row[0]: i for i, row in enumerate(rows)}
    assert all(bin(prints[place[a]] ^ prints[place[b]]).count("1") <= 4 for a, b in links)

    def grouped(pairs):
        group = list(range(len(prints)))
        for i, j in pairs:
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
        return group

    expected = plain_groups(prints)
    assert grouped((place[a], place[b]) for a, b in links) == expected
    position = {p: i for i, p in enumerate(prints)}
    assert grouped((position[a], position[b]) for a, b in group_links(np.array(prints, np.uint64), 4)) == expected


def test_repeated_null_and_missing_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (None, "c d e f")], "doc_id bigint, text string")
    found = sorted((r.doc_id or -1, r.component_id or -1) for r in near_duplicates(docs).collect())
    assert found == [(-1, -1), (-1, 5), (5, 5), (5, 5)]
    assert near_duplicates(docs.limit(0)).collect() == []
    assert text_fingerprint("Aİ") == plain_fingerprint("Aİ")
