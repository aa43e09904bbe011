"""Removed bytes against a count of every window."""

import random
from collections import Counter

import pytest

from devpulse.llm import repeats
from devpulse.llm.repeats import remove_repeats


def plain(texts, length=200):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = [i for i in range(len(d) + 1) if (i < len(d) and gone[i]) != (i > 0 and bool(gone[i - 1]))]
        out.append((len(d), list(zip(runs[::2], runs[1::2], strict=True)), bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


def corpus(seed):
    pick = random.Random(seed)
    letters = "abcdefgh é"
    text = lambda n: "".join(pick.choices(letters, k=n))
    passages = [text(n) for n in (150, 199, 200, 201, 260, 420, 900)]
    texts = [None, "", "x" * 199, "x" * 200, "y" * 201, "ab" * 300, text(100)]
    for _ in range(60):
        parts = [text(pick.randint(0, 300))]
        for _ in range(pick.randint(0, 3)):
            passage = pick.choice(passages)
            start = pick.choice([0, 0, pick.randrange(len(passage))])
            parts += [passage[start:], text(pick.randint(0, 90))]
        texts.append("".join(parts))
    for _ in range(20):  # near copies
        base = list(pick.choice(texts[7:]))
        for _ in range(pick.randint(0, 4)):
            if base:
                base[pick.randrange(len(base))] = pick.choice(letters)
        texts.append("".join(base))
    return texts


@pytest.mark.parametrize(("seed", "group"), [(1, 24), (2, 24), (3, 1), (4, 4)])
def test_removed_bytes_equal_a_count_of_all_windows(spark, monkeypatch, seed, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    texts = corpus(seed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "1 AS owner", "2 AS run")
    found = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in remove_repeats(docs).collect()}
    for i, expected in enumerate(plain(texts)):
        assert found[i] == expected, i


def test_long_texts_repeated_rows_and_null_ids(spark):
    pick = random.Random(9)
    long = "".join(pick.choices("abcdefghij", k=1_300_000))
    texts = [long, long[1_048_000:1_049_500], long[:150]]
    rows = [*enumerate(texts), (7, "z" + long[:50] * 3), (7, "z" + long[:50] * 3), (None, "own text " * 5)]
    found = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [tuple(s) for s in found[0].removed] == [(1_048_000, 1_049_500)]
    assert [tuple(s) for s in found[1].removed] == [(0, 1500)]
    assert found[2].removed == [] and found[7].removed == [] and bytes(found[None].kept) == b"own text " * 5
    twice = spark.createDataFrame([(1, long[:500])] * 2, "doc_id bigint, text string")
    assert [bytes(r.kept) for r in remove_repeats(twice).collect()] == [b"", b""]
    assert remove_repeats(twice.limit(0)).collect() == []
