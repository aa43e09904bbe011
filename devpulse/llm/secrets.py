"""Find credentials in whole texts and link the parts that belong together.

Strong parts stand on their own: an assigned value (``password = ...``), an
access key id and a long hexadecimal run.  Weak parts (an account name, a
random-looking token, a service address) are common in clean text.  They are
reported only when a complementary part lies within ``scope`` characters:

* an account name or a service address needs a secret beside it;
* a random-looking token needs an account name or an access key id beside it.

Everything is a column expression over one row, so a document is read once,
nothing is shuffled and a lost task repeats only its own rows.  The interval
join runs over the parts of one text: their starts and ends are sorted together, and
a part is compared with the nearest complement on each side, however many others lie
between them.

Null texts count as empty.  Every input row gives one row, so repeated rows
and null ids are kept as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (kind, pattern, group whose length counts, least length, what the part is).
# The order of the kinds breaks ties between spans that start together.
STRONG_PARTS = [
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        6,
        "secret",
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20, "identifier"),
    ("hex", r"[0-9a-f]{24,}+", 0, 24, "secret"),
]
WEAK_PARTS = [
    (
        "account",
        r"""(?i:username|user|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]++)""",
        1,
        3,
        "identifier",
    ),
    (
        "random",
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]{0,64}[0-9])(?=[a-z0-9+/]{0,64}[A-Z])[A-Za-z0-9+/]{32,}+={0,2}",
        0,
        32,
        "secret",
    ),
    ("endpoint", r"""[a-z]{2,12}://[^\s"'<>]++""", 0, 10, "endpoint"),
]
# Weak kinds and the roles that they need beside them.
NEEDS = [(["account", "endpoint"], ["secret"]), (["random"], ["identifier"])]

_BLOCK = 64
_SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string,role:string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times within ``body``."""
    return F.transform(F.array(value), body)[0]


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0).cast("bigint"), lambda total, x: total + x)


def _running_totals(lengths: Column) -> Column:
    """Inclusive running totals of a non-empty array, by blocks: a sum within the
    block plus the sums of the blocks before, which keeps long arrays cheap."""

    def by_block(blocks: Column) -> Column:
        before = F.transform(blocks, lambda _, i: _total(F.slice(blocks, F.lit(1), i)))
        return _let(
            before,
            lambda offsets: F.transform(
                lengths,
                lambda _, i: F.get(offsets, F.floor(i / _BLOCK).cast("int"))
                + _total(F.slice(lengths, i - i % _BLOCK + 1, i % _BLOCK + 1)),
            ),
        )

    last = F.floor((F.size(lengths) - 1) / _BLOCK).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), last),
        lambda b: _total(F.slice(lengths, b * _BLOCK + 1, F.lit(_BLOCK))),
    )
    return _let(blocks, by_block)


def _find(text: Column, part: tuple[str, str, int, int, str], rank: int) -> Column:
    """Spans of the leftmost non-overlapping matches that are long enough."""
    kind, pattern, group, least, role = part
    regex = F.lit(pattern)

    def spans(matches: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g).cast("bigint"))
        sizes = F.transform(F.regexp_extract_all(text, regex, F.lit(group)), F.length)

        def placed(lengths: Column, gap: Column, size: Column) -> Column:
            steps = F.transform(
                lengths,
                lambda _, i: F.get(gap, i) + F.when(i > 0, F.get(lengths, i - 1)).otherwise(F.lit(0)),
            )
            found = _let(
                steps,
                lambda s: _let(
                    _running_totals(s),
                    lambda starts: F.transform(
                        lengths,
                        lambda n, i: F.struct(
                            F.get(starts, i).alias("start"),
                            F.lit(rank).alias("rank"),
                            (F.get(starts, i) + n).alias("end"),
                            F.when(F.get(size, i) >= least, F.lit(kind)).alias("kind"),
                            F.lit(role).alias("role"),
                        ),
                    ),
                ),
            )
            return F.filter(found, lambda s: s["kind"].isNotNull())

        lengths = F.transform(matches, lambda m: F.length(m).cast("bigint"))
        return _let(lengths, lambda n: _let(gaps, lambda g: _let(sizes, lambda s: placed(n, g, s))))

    return _let(
        F.regexp_extract_all(text, regex, F.lit(0)),
        lambda m: F.when(F.size(m) > 0, spans(m)).otherwise(F.array()).cast(_SPAN),
    )


def _running_max(values: Column) -> Column:
    """Inclusive running maxima of a non-empty array, by blocks like the running totals."""
    last = F.floor((F.size(values) - 1) / _BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.array_max(F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK))))

    def within(before: Column) -> Column:
        return F.transform(
            values,
            lambda _, i: F.greatest(
                F.get(before, F.floor(i / _BLOCK).cast("int")), F.array_max(F.slice(values, i - i % _BLOCK + 1, i % _BLOCK + 1))
            ),
        )

    def by_block(blocks: Column) -> Column:
        return _let(F.transform(blocks, lambda _, i: F.array_max(F.slice(blocks, F.lit(1), i))), within)

    return _let(blocks, by_block)


def _beside(parts: Column, kinds: list[str], roles: list[str], scope: int, after: bool) -> Column:
    """Parts of ``kinds`` whose nearest part of ``roles`` before them (or ``after`` them) lies
    within ``scope`` characters.

    Ends of the one and starts of the other are sorted together, so the nearest end is the
    last one seen.  Looking after a part is the same on negated positions."""
    sign, near, far = (-1, "end", "start") if after else (1, "start", "end")
    none = F.lit(None).cast(_SPAN[len("array<") : -1])

    def edge(position: Column, part: Column) -> Column:
        return F.struct((position * sign).alias("at"), part.isNotNull().alias("asks"), part.alias("part"))

    wanted = F.transform(F.filter(parts, lambda p: p["role"].isin(roles)), lambda p: edge(p[far], none))
    asking = F.transform(F.filter(parts, lambda p: p["kind"].isin(kinds)), lambda p: edge(p[near], p))

    def close(edges: Column) -> Column:
        ends = F.transform(edges, lambda e: F.when(~e["asks"], e["at"]))
        found = _let(
            _running_max(ends),
            lambda nearest: F.transform(edges, lambda e, i: F.when(e["asks"] & (e["at"] - F.get(nearest, i) <= scope), e["part"])),
        )
        return F.filter(found, lambda p: p.isNotNull())

    both = F.array_sort(F.concat(wanted, asking))
    return F.when(F.exists(parts, lambda p: p["role"].isin(roles)) & F.exists(parts, lambda p: p["kind"].isin(kinds)), _let(both, close)).otherwise(
        F.array().cast(_SPAN)
    )


def _linked(strong: Column, weak: Column, scope: int) -> Column:
    """The strong parts, and the weak ones with a complementary part within ``scope`` characters."""

    def joined(parts: Column) -> Column:
        found = [_beside(parts, kinds, roles, scope, after) for kinds, roles in NEEDS for after in (False, True)]
        return F.array_sort(F.array_distinct(F.concat(strong, *found)))

    return F.when(F.size(weak) > 0, _let(F.concat(strong, weak), joined)).otherwise(strong)


def secret_spans(text: Column, scope: int = 200) -> Column:
    """All reported spans of ``text``, sorted by start: structs of start, rank, end
    (exclusive, in characters), kind and role."""
    whole = F.coalesce(text, F.lit(""))
    strong = F.array_sort(F.concat(*[_find(whole, p, i) for i, p in enumerate(STRONG_PARTS)]))
    weak = F.concat(*[_find(whole, p, len(STRONG_PARTS) + i) for i, p in enumerate(WEAK_PARTS)])
    return _let(strong, lambda s: _let(weak, lambda w: _linked(s, w, scope)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(documents: DataFrame, scope: int = 200) -> DataFrame:
    """One row per document: doc_id, a count per strong kind, the digest of the
    strong spans and the list of all spans as ``kind:start:end``."""
    found = documents.select("doc_id", secret_spans(F.col("text"), scope).alias("found"))
    strong = F.filter("found", lambda s: s["rank"] < len(STRONG_PARTS))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind, *_ in STRONG_PARTS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(strong), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans")
    )


def secret_masks(text: Column, scope: int = 200) -> Column:
    """The reported spans of ``text`` as runs (start, end) that do not overlap."""
    masks = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def extend(masks: Column, span: Column) -> Column:
        last = F.get(masks, F.size(masks) - 1)
        own = F.struct(span["start"].alias("start"), span["end"].alias("end"))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        overlaps = (F.size(masks) > 0) & (span["start"] < last["end"])
        return F.when(
            overlaps, F.array_append(F.slice(masks, F.lit(1), F.greatest(F.size(masks) - 1, F.lit(0))), joined)
        ).otherwise(F.array_append(masks, own))

    return F.aggregate(secret_spans(text, scope), masks, extend)


def redact_secrets(text: Column, mask: str = "[secret]", scope: int = 200) -> Column:
    """``text`` with every reported span replaced by ``mask``; overlapping spans
    become one mask.  Null stays null, and a text without secrets is unchanged."""

    def cut(masks: Column) -> Column:
        def before(own: Column, i: Column) -> Column:
            start = F.coalesce(F.get(masks, i - 1)["end"], F.lit(0))
            return F.substring(text, (start + 1).cast("int"), (own["start"] - start).cast("int"))

        last = F.get(masks, F.size(masks) - 1)["end"]
        tail = F.substring(text, (last + 1).cast("int"), F.length(text))
        return F.array_join(F.array_append(F.transform(masks, before), tail), mask)

    return _let(secret_masks(text, scope), lambda masks: F.when(F.size(masks) > 0, cut(masks)).otherwise(text))
