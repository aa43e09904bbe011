"""Near duplicates by the share of word shingles that two texts have in common.

Each text is described by the minima of many universal hash functions over its
shingles.  Two texts agree in one minimum with a chance equal to their similarity, so
texts that agree in a whole band of minima meet in a bucket.  Thirty-two bands of four
minima miss a pair at the similarity of 0.8 about once in twenty million, and more
similar pairs more rarely.

Buckets are searched in two steps, and every link is confirmed on the whole sets:

1. Every text is compared with one text of its buckets, the one whose buckets hold the
   most texts.  That joins large groups of near copies with one comparison each.
2. Buckets that still hold several groups are dealt into cells of bounded size.  A cell
   compares the texts outside the bucket's largest group with all others, and returns a
   spanning forest of the links, never all of them.

Large-star and small-star steps join the links into components.  Texts that are equal
are one node from the start, however many rows hold them.

Shingles are compared as 64-bit hashes.  Null texts and texts without words have an
empty set and are linked with nothing.  Every input row gives one row; null ids get a
component but name one only where no other row of it has an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.operators.components import connected_components

BANDS, BAND_ROWS = 32, 4
_SEEDS = np.random.default_rng(13).integers(0, 1 << 63, (2, BANDS * BAND_ROWS, 1), dtype=np.uint64)
#: Odd multipliers and offsets of the hash functions x -> (a * x + b) >> 32.
_MULTIPLIERS, _OFFSETS = _SEEDS[0] * np.uint64(2) + np.uint64(1), _SEEDS[1]
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 1024
#: Shingles that a cell holds on each side.
_CELL = 1 << 20


def shingle_hashes(text: str | None, words: int, known: dict[bytes, int]) -> np.ndarray:
    """The sorted, distinct hashes of a text's shingles; a text of fewer words is one shingle."""
    # On bytes, lower() and split() know only the ASCII letters and white space.
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.array([known.get(w) or known.setdefault(w, xxhash.xxh64_intdigest(w)) for w in found], np.uint64)
    count = max(1, len(found) - words + 1)
    shingles = np.full(count, min(words, len(found)), np.uint64)
    for i in range(min(words, len(found))):
        shingles = shingles * _ODD + hashes[i : i + count]
    return np.unique(shingles)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of every hash function over the shingles."""
    least = np.full((BANDS * BAND_ROWS, 1), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), _SLICE):
        values = _MULTIPLIERS * (shingles[at : at + _SLICE] >> np.uint64(32)) + _OFFSETS
        least = np.minimum(least, values.min(axis=1, keepdims=True))
    return (least[:, 0] >> np.uint64(32)).astype(np.uint32)


def _described(texts: DataFrame, words: int, column: str, schema: str, describe) -> DataFrame:
    """``texts`` with the column text replaced by what ``describe`` says about its shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            if len(known) > 1 << 20:
                known.clear()
            place = batch.schema.get_field_index("text")
            kept = [batch.column(i) for i in range(batch.num_columns) if i != place]
            names = [name for name in batch.schema.names if name != "text"]
            sets = [shingle_hashes(text.as_py(), words, known) for text in batch.column(place)]
            sizes = pa.array([len(own) for own in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([*kept, sizes, describe(sets)], [*names, "n_shingles", column])

    others = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    return texts.mapInArrow(run, f"{others}, n_shingles bigint, {column} {schema}")


def _similar(shared, size_a, size_b, percent: int):
    return 100 * shared >= percent * (size_a + size_b - shared)


def cell_links(nodes: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], left: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between the ``left`` nodes and all others of other groups."""
    sizes = np.array([len(own) for own in sets])
    _, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles that only one set holds are in no intersection.
    number = np.cumsum(counts > 1) - 1
    owners, places = np.repeat(np.arange(len(sets)), sizes)[counts[places] > 1], number[places[counts[places] > 1]]
    rows = np.flatnonzero(left)
    shared = np.zeros((len(rows), len(sets)), np.float32)
    n_common = int((counts > 1).sum())
    step = min(max(64, (1 << 24) // len(sets)), max(1, n_common))
    order = np.argsort(places, kind="stable")
    owners, places = owners[order], places[order]
    for at in range(0, n_common, step):
        own = slice(*np.searchsorted(places, (at, at + step)))
        holds = np.zeros((len(sets), step), np.float32)
        holds[owners[own], places[own] - at] = 1
        shared += holds[rows] @ holds.T
    linked = _similar(shared.astype(np.int64), sizes[rows, None], sizes, percent) & (groups[rows, None] != groups)
    parent: dict[int, int] = {}

    def find(group: int) -> int:
        while parent.get(group, group) != group:
            group = parent[group]
        return group

    links = []
    for i, j in zip(*(x.tolist() for x in np.nonzero(linked)), strict=True):
        a, b = find(int(groups[rows[i]])), find(int(groups[j]))
        if a != b:
            parent[max(a, b)] = min(a, b)
            links.append((int(nodes[rows[i]]), int(nodes[j])))
    return links


def _remaining_links(buckets: DataFrame, placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between texts of one bucket that are in different groups so far."""
    members = buckets.join(placed, "node")
    per_group = members.groupBy("band", "group").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("digest"))
    largest = F.max(F.struct("n", "group"))["group"]
    mixed = per_group.groupBy("band").agg(
        largest.alias("largest"),
        F.count(F.lit(1)).alias("groups"),
        F.sum("n").alias("n"),
        F.sum("size").alias("size"),
        F.sum("digest").alias("digest"),
        F.max_by("size", F.struct("n", "group")).alias("largest_size"),
    )
    # Near copies meet in many buckets; those with the same members are searched once.
    once = mixed.where(F.col("groups") > 1).groupBy("n", "digest").agg(F.min_by(F.struct("band", "largest", "size", "largest_size"), "band").alias("b"))
    cells = once.select(
        "b.band",
        "b.largest",
        F.ceil((F.col("b.size") - F.col("b.largest_size")) / _CELL).cast("int").alias("lefts"),
        F.ceil(F.col("b.size") / _CELL).cast("int").alias("rights"),
    )
    dealt = members.join(cells, "band").withColumn("small", F.col("group") != F.col("largest"))
    own_left, own_right = (F.pmod(F.xxhash64("node"), F.greatest(F.col(c), F.lit(1))).cast("int") for c in ("lefts", "rights"))

    def side(rows: DataFrame, left: bool) -> DataFrame:
        count, own = ("rights", own_left) if left else ("lefts", own_right)
        other = F.explode(F.sequence(F.lit(0), F.greatest(F.col(count), F.lit(1)) - 1)).alias("other")
        spread = rows.select("band", "node", "group", own.alias("own"), other)
        pair = ("own", "other") if left else ("other", "own")
        return spread.select("band", F.col(pair[0]).alias("i"), F.col(pair[1]).alias("j"), "node", "group", F.lit(left).alias("left"))

    both = side(dealt.where("small"), True).union(side(dealt, False))
    # A text may be on both sides of a cell; it is held once.
    held = both.groupBy("band", "i", "j", "node", "group").agg(F.max("left").alias("left")).join(sets, "node")

    def link(cell: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        if cell.num_rows > 1:
            own = [np.frombuffer(x.as_py(), np.uint64) for x in cell["shingles"]]
            found = cell_links(cell["node"].to_numpy(), cell["group"].to_numpy(), own, cell["left"].to_numpy(), percent)
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.table([ends[:, 0], ends[:, 1]], ["a", "b"])

    return held.groupBy("band", "i", "j").applyInArrow(link, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles (distinct ones), component_id (the least doc_id
    that links reach) and kept (whether the document names its component).

    Texts are linked if their shared shingles are at least ``percent`` percent of all that
    either has."""
    texts = documents.select("doc_id", F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("digest"), "text")

    def all_minima(sets: list[np.ndarray]) -> pa.Array:
        return pa.array([minima(own).tobytes() for own in sets], pa.binary())

    def as_bytes(sets: list[np.ndarray]) -> pa.Array:
        return pa.array([own.tobytes() for own in sets], pa.binary())

    marked = _described(texts, shingle_words, "minima", "binary", all_minima).checkpoint()
    nodes = (
        marked.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("owner"), F.first("n_shingles").alias("n_shingles"), F.first("minima").alias("minima"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    width = 4 * BAND_ROWS
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("minima", i * width + 1, width)) for i in range(BANDS)])
    rows = nodes.select("node", F.explode(bands).alias("band"))
    shared = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = rows.join(shared, "band").checkpoint()

    weights = buckets.groupBy("node").agg(F.sum("n").alias("weight"))
    ranked = buckets.join(weights, "node").select("band", "node", F.struct("weight", "node").alias("rank"))
    hubs = ranked.groupBy("band").agg(F.max("rank").alias("hub"))
    pairs = ranked.join(hubs, "band").groupBy("node").agg(F.max("hub")["node"].alias("hub")).where("node != hub").checkpoint()

    met = nodes.join(weights, "node", "left_semi").select("node", "digest")
    wanted = texts.dropDuplicates(["digest"]).join(met, "digest").select("node", "text")
    sets = _described(wanted, shingle_words, "shingles", "binary", as_bytes).checkpoint()

    @F.udf("bigint", useArrow=True)
    def common(a: bytes, b: bytes) -> int:
        return len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))

    a, b = (sets.select(F.col("node").alias(n), F.col("n_shingles").alias(f"{n}_size"), F.col("shingles").alias(f"{n}_set")) for n in ("node", "hub"))
    compared = pairs.join(b, "hub").join(a, "node").withColumn("shared", common("node_set", "hub_set"))
    links = compared.where(_similar(F.col("shared"), F.col("node_size"), F.col("hub_size"), percent)).select(F.col("node").alias("a"), F.col("hub").alias("b")).checkpoint()

    def grouped(links: DataFrame) -> DataFrame:
        joined = nodes.join(connected_components(links).withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left")
        return joined.select("node", "digest", "owner", "n_shingles", F.coalesce("component", "node").alias("group"))

    placed = grouped(links).select("node", "n_shingles", "group").checkpoint()
    rest = _remaining_links(buckets.select("band", "node"), placed, sets.select("node", "shingles"), percent).checkpoint()
    final = grouped(links.union(rest))
    names = final.groupBy("group").agg(F.min("owner").alias("component_id"))
    named = final.join(names, "group").select("digest", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return marked.join(named, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
