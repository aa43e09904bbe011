"""Leaked benchmark items in documents made up for the tests."""

import random

from devpulse.llm.contamination import ItemIndex, edits_within, find_leaks

LETTERS = "etaoinshrdlucm"


def sentence(pick, size):
    text = ""
    while len(text) < size:
        text += "".join(pick.choices(LETTERS, k=pick.randint(2, 9))) + " "
    return text.strip()


def plain_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def edited(pick, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = pick.randrange(len(chars))
        chars[at : at + 1] = pick.choice([[], [pick.choice(LETTERS)], [chars[at], pick.choice(LETTERS)]])
    return "".join(chars)


def test_edit_distance_equals_the_full_table():
    pick = random.Random(1)
    for _ in range(300):
        a, b = ("".join(pick.choices("ab ", k=pick.randint(1, 70))) for _ in range(2))
        assert edits_within(a, b) == plain_edits(a, b)


def test_recall_of_edited_items_and_no_false_finds(spark):
    pick = random.Random(2)
    items = [(i, sentence(pick, pick.randint(80, 400))) for i in range(60)]
    docs, planted = [], set()
    for i in range(400):
        text = sentence(pick, 1500)
        if i % 2:
            item_id, item = pick.choice(items)
            copy = edited(pick, item, int(pick.uniform(0, 0.08) * len(item)))
            text = f"{text[:700]} {copy.upper() if i % 3 else copy}\n {text[700:]}"
            planted.add((i, item_id))
        docs.append((i, text))
    documents = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS leaks")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()}
    assert found <= planted
    assert len(found) >= 0.97 * len(planted)


def test_every_copy_within_the_allowed_edits_is_found():
    pick = random.Random(4)
    for size in (41, 80, 99, 400):
        items = [(i, sentence(pick, size)) for i in range(60)]
        copies = [edited(pick, item, round(pick.uniform(0.08, 0.1) * len(item) - 0.5)) for _, item in items]
        found = ItemIndex(items, 0.1).find(f"{sentence(pick, 700)} {copy} {sentence(pick, 700)}" for copy in copies)
        assert [[i for i, _ in own] for own in found] == [[i] for i, _ in items]


def test_shortened_items_at_the_end_of_texts():
    pick = random.Random(5)
    items = [(i, sentence(pick, 100 + 60 * (i % 5))) for i in range(60)]
    found = ItemIndex(items, 0.1).find(f"{sentence(pick, 700)} {item[:9]}{item[10:-5]}" for _, item in items)
    assert [[i for i, _ in own] for own in found] == [[i] for i, _ in items]


def test_items_without_a_space_before_them():
    pick = random.Random(6)
    signs = [chr(i) for i in range(0x4E00, 0x5200)]
    items = [(i, "".join(pick.choices(signs, k=60))) for i in range(30)] + [(i, sentence(pick, 90)) for i in range(30, 60)]
    before = ["".join(pick.choices(signs, k=301)) if i < 30 else f"{sentence(pick, 300)} <p class='question-text'>" for i, _ in items]
    found = ItemIndex(items, 0.1).find(text + item + text for text, (_, item) in zip(before, items, strict=True))
    assert found == [[(i, 0)] for i, _ in items]


def test_short_items_count_as_whole_words():
    items = [(1, "what is a monad?"), (2, "6 x 7"), (3, "name the capital"), (4, "首都はどこ")]
    texts = ["Q: What is a  monad? A", "6 x 7", "16 x 7, 6 x 77", "rename the capital", "name the capitals, name the capital", "日本の首都はどこですか", "what is a nomad?"]
    assert ItemIndex(items, 0.1).find(texts) == [[(1, 0)], [(2, 0)], [], [], [(3, 0)], [(4, 0)], []]


def test_odd_rows(spark):
    item = sentence(random.Random(3), 100)
    documents = spark.createDataFrame(
        [(1, None), (2, ""), (3, item), (3, item), (None, f"x {item}"), (4, item[:60]), (5, "word " * 400_000 + item)], "doc_id bigint, text string"
    )
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "short"), (None, item)], "item_id bigint, text string")
    found = sorted((r.doc_id or 0, r.item_id or 0, r.edits) for r in find_leaks(documents, benchmark).collect())
    assert found == [(i, j, 0) for i in (0, 3, 3, 5) for j in (0, 1)] or found == sorted(
        (i, j, 0) for i in (0, 3, 3, 5) for j in (0, 1)
    )
    assert find_leaks(documents, benchmark.limit(0)).collect() == []
    assert ItemIndex([], 0.1).find([item]) == [[]]
