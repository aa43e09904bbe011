"""Secret spans against a plain reading of the patterns.  All credentials are made up for the tests."""

import hashlib
import random as chance
import re

from pyspark.sql import functions as F

from devpulse.llm.secrets import WEAK_PARTS, redact_secrets, scan_secrets

KEY = "AKIA" + "Z9" * 9
HEX = "0123456789abcdef" * 2
TEXTS = [
    None,
    "",
    "no secrets in here, 12 tokens",
    f"Password : \"hunter-22x\" and {KEY}\U0001f600 then {HEX}!",
    "token=abc secret=token:abcdef api_key='  x' APIKEY==abcdef+/=",
    "secret=secret=secret=abcdefg token = short passwd:longer1",
    f"é{HEX}{HEX} AKIA123 {KEY}AKIA",
    f"token={HEX}",
    "token=abcdef1 " * 700 + "token=abc " * 300,
]
BASE = [
    ("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    ("access", "AKIA[A-Z0-9]+"),
    ("hex", "[0-9a-f]+"),
]


def plain(text):
    found = []
    for rank, (kind, pattern) in enumerate(BASE):
        for m in re.finditer(pattern, text or "", re.IGNORECASE if kind == "assign" else 0):
            size = len(m[1]) if kind == "assign" else len(m[0])
            if size >= (6, 20, 24)[rank]:
                found.append((m.start(), rank, m.end()))
    return [f"{BASE[rank][0]}:{start}:{end}" for start, rank, end in sorted(found)]


def test_strong_spans_equal_a_plain_reading(spark):
    rows = list(enumerate(TEXTS)) + [(3, TEXTS[3]), (None, TEXTS[3])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("spans", F.lit("clash"))
    got = scan_secrets(docs).collect()
    assert len(got) == len(rows)
    for (doc_id, text), row in zip(rows, sorted(got, key=lambda r: (r.doc_id is None, r.doc_id)), strict=False):
        spans = plain(dict(enumerate(TEXTS))[row.doc_id] if row.doc_id is not None else TEXTS[3])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(k) for s in spans) for k, _ in BASE]
        assert set(spans) <= set(row.spans.split(",")) | {""}


def test_weak_parts_count_only_beside_their_complement(spark):
    random = "Qz7" * 12
    texts = {
        1: f"login: anna, see https://db.example.com/x, id {random}",  # an identifier and a random token
        2: f"https://db.example.com/x and {random}",  # a service address beside a random token
        3: "login: anna, see https://db.example.com/x",
        4: f"login: anna {'.' * 250} {random}",
        5: random,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    kinds = {r.doc_id: [s.split(":")[0] for s in r.spans.split(",") if s] for r in scan_secrets(docs).collect()}
    assert kinds == {1: ["account", "endpoint", "random"], 2: ["endpoint"], 3: [], 4: [], 5: []}


def test_redaction_masks_spans_and_leaves_other_text(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in docs.select("doc_id", redact_secrets(F.col("text")).alias("text")).collect()}
    assert [got[i] for i in (0, 1, 2)] == [None, "", TEXTS[2]]
    assert got[3] == "[secret] and [secret]\U0001f600 then [secret]!".replace("[secret] and", '[secret]" and', 1)
    assert got[8] == "[secret] " * 700 + "token=abc " * 300


def test_empty_table(spark):
    assert scan_secrets(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def linked_by_all_pairs(text, scope=200):
    """All spans by comparing every weak part with every other part."""
    parts = [(int(s), rank, int(e), kind) for kind, s, e in (x.split(":") for x in plain(text)) for rank in [["assign", "access", "hex"].index(kind)]]
    strong = set(parts)
    for rank, (kind, pattern, group, least, _) in enumerate(WEAK_PARTS):
        parts += [(m.start(), 3 + rank, m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    role = {"assign": "secret", "hex": "secret", "random": "secret", "access": "identifier", "account": "identifier", "endpoint": "endpoint"}
    needs = {"account": "secret", "endpoint": "secret", "random": "identifier"}

    def reported(part):
        start, _, end, kind = part
        return part in strong or any(
            role[k] == needs[kind] and ((e <= start and start - e <= scope) or (s >= end and s - end <= scope)) for s, _, e, k in parts
        )

    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(filter(reported, parts)))


def test_links_equal_comparing_all_pairs(spark):
    r = chance.Random(6)
    pieces = ["user=abc&", "login: anna ", "https://db.example.com/?", "password=made-up-1 ", f"{HEX} ", f"{KEY} ", "Qz7" * 12 + " ", "." * 90, " word " * 25, "&user=abc" * 300]
    texts = ["".join(r.choices(pieces, k=r.randrange(1, 40))) for _ in range(150)]
    texts.append(f"https://db.example.com/?{'user=abc&' * 700} password=made-up-1")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in scan_secrets(docs).collect():
        assert row.spans == linked_by_all_pairs(texts[row.doc_id])
