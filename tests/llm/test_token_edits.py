"""Counts after edits against encoding the edited text from scratch."""

import os
import random
import re

import pytest

from devpulse.llm.token_edits import TokenCounter, TokenTree, clean_up, count_tokens

PARTS = ["a", "word", " ", "  ", "\n", "\n\n", "'", "'l", "l", "'re", "1", "42", "!", "...", "é", "\U0001f600", "\t", " x", "s"]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_random_edits_equal_encoding_anew(ranks):
    with open(ranks, "rb") as file:
        counter = TokenCounter(file.read())
    pick = random.Random(6)
    for _ in range(150):
        text = "".join(pick.choices(PARTS, k=pick.choice([0, 3, 40, 900])))
        tree = TokenTree(counter.split(text), counter)
        for _ in range(15):
            start = pick.randint(0, len(text))
            end = min(len(text), start + pick.choice([0, 1, 2, 30, 300]))
            new = "".join(pick.choices(PARTS, k=pick.choice([0, 1, 2, 20, 600])))
            text = text[:start] + new + text[end:]
            tree.replace(start, end, new)
            assert tree.text() == text
            assert tree.total == len(counter.encoding.encode_ordinary(text))


def test_small_edit_encodes_little(ranks):
    with open(ranks, "rb") as file:
        counter = TokenCounter(file.read())
    tree = TokenTree(counter.split("some words here. " * 20_000), counter)
    tree.replace(150_000, 150_004, "other")
    assert tree.encoded < 50


def test_odd_rows(spark, ranks):
    rows = [
        (1, None, None), (2, "", [(0, 5, "new text")]), (3, "two words", []), (3, "two words", [(3, 99, "")]),
        (None, "x", [(0, 0, "y"), (0, 2, None or "z")]), (4, " " * 50_000 + "a", [(10, 20, "b")]),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string, edits array<struct<start:bigint,end:bigint,new:string>>")
    found = count_tokens(docs.selectExpr("*", "1 AS n_tokens"), ranks).collect()
    by_id = sorted(((r.doc_id or 0), r.n_tokens, r.n_edits, r.n_tokens_edited) for r in found if r.doc_id != 4)
    assert by_id == [(0, 1, 2, 1), (1, 0, 0, 0), (2, 0, 1, 2), (3, 2, 0, 2), (3, 2, 1, 1)]
    assert count_tokens(docs.limit(0), ranks).collect() == []


def test_cleaned_texts_count_as_if_encoded_anew(spark, ranks):
    with open(ranks, "rb") as file:
        counter = TokenCounter(file.read())
    pick = random.Random(7)
    rows = [(0, None, None), (1, "", []), (2, "no edits", None), (3, "all hidden", [(0, 10)])]
    expected = {0: (0, 0), 1: (0, 0), 2: (0, 2), 3: (1, len(counter.encoding.encode_ordinary("[secret]")))}
    for i in range(4, 60):
        pieces = ["".join(pick.choices(PARTS, k=pick.choice([0, 5, 400]))) for _ in range(5)]
        places = [sum(map(len, pieces[:n])) for n in range(6)]
        # The second and the fourth piece are hidden.
        masks = [(places[n], places[n + 1]) for n in (1, 3) if pieces[n]]
        tidy = [re.sub(r"\s+", " ", piece) if n % 2 == 0 else "[secret]" * bool(piece) for n, piece in enumerate(pieces)]
        if len(masks) < 2:
            continue
        rows.append((i, "".join(pieces), masks))
        runs = [run for piece in pieces[::2] for run in re.findall(r"\s+", piece) if run != " "]
        expected[i] = (len(runs) + 2, len(counter.encoding.encode_ordinary("".join(tidy))))
    docs = spark.createDataFrame(rows, "doc_id int, text string, edits array<struct<start:bigint,end:bigint>>")
    found = count_tokens(docs, ranks, clean_up).collect()
    assert {r.doc_id: (r.n_edits, r.n_tokens_edited) for r in found} == expected
