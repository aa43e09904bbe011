"""Near duplicates by 64-bit fingerprints that differ in few bits.

Two fingerprints that differ in at most ``max_bits`` bits agree on at least two of
``max_bits + 2`` blocks of bits.  Each distinct fingerprint therefore appears once
under every pair of blocks; the bits of the pair form a masked pattern that its
whole group shares, and only members of one group are compared.  These patterns are
the upper nodes of the index.  Below them a group is sorted by Gray rank, which
puts fingerprints with long common patterns side by side, and cut into nodes that
record the bits their members agree on.  Two nodes whose agreed bits differ too
often are passed over together.

A group gives a spanning forest of its links, never all of its pairs, and the links
of all groups are joined into components.  Copies share a fingerprint and are
compared once.

Null and empty texts have the fingerprint zero, linked like any other.  Every input
row gives one row; null ids get a component but never name one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.operators.components import connected_components

SEED = 42
_NODE = 64
_CHUNK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The fingerprint of one text as an unsigned number: a bit is set if it is set in
    over half of the hashes of the shingles, repeats included."""
    # On bytes, lower() and split() know only the ASCII letters and white space.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    count = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], ends[:-1] + 1))[:count].tolist()
    stops = ends[min(shingle_words, len(words)) - 1 :].tolist()
    set_bits = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, count, _CHUNK):
        spans = zip(starts[at : at + _CHUNK], stops[at : at + _CHUNK], strict=True)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint as a signed 64-bit column."""

    @F.pandas_udf("bigint")
    def compute(texts: pd.Series) -> pd.Series:
        found = np.array([text_fingerprint(text, shingle_words) for text in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return compute(text)


def block_masks(max_bits: int) -> list[int]:
    """Masks of two blocks each, such that close fingerprints agree under one of them."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(blocks, 2)]


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Positions in the order in which neighbouring codes differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Forest:
    """Union-find over positions."""

    def __init__(self, size: int) -> None:
        self.parent = list(range(size))

    def find(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j


def group_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among distinct fingerprints of one group."""
    prints = prints[np.argsort(gray_rank(prints))]
    nodes = [prints[i : i + _NODE] for i in range(0, len(prints), _NODE)]
    values = np.array([node[0] for node in nodes])
    agreed = np.array([~(np.bitwise_or.reduce(node) ^ np.bitwise_and.reduce(node)) for node in nodes])
    forest, links = _Forest(len(prints)), []
    for a, node in enumerate(nodes):
        apart = np.bitwise_count((values[a:] ^ values[a]) & agreed[a:] & agreed[a])
        for b in (np.flatnonzero(apart <= max_bits) + a).tolist():
            here, there = a * _NODE, b * _NODE
            roots = {forest.find(i) for i in range(here, here + len(node))}
            if len(roots) == 1 and roots == {forest.find(i) for i in range(there, there + len(nodes[b]))}:
                continue
            close = np.bitwise_count(node[:, None] ^ nodes[b][None, :]) <= max_bits
            for i, j in zip(*(x.tolist() for x in np.nonzero(close)), strict=True):
                if forest.join(here + i, there + j):
                    links.append((int(node[i]), int(nodes[b][j])))
    return links


def _sorted_links(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within every run of equal groups: small runs all at once, large ones by nodes."""
    starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
    sizes = np.diff(np.append(starts, len(groups)))
    links: list[tuple[int, int]] = []
    for start, size in zip(starts[sizes > _NODE].tolist(), sizes[sizes > _NODE].tolist(), strict=True):
        links += group_links(prints[start : start + size], max_bits)
    small = np.repeat(sizes <= _NODE, sizes)
    for step in range(1, int(min(sizes.max(), _NODE))):
        pairs = np.flatnonzero((groups[step:] == groups[:-step]) & small[step:])
        close = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + step]) <= max_bits]
        links += zip(prints[close].tolist(), prints[close + step].tolist(), strict=True)
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct values of the column ``print`` that differ
    in at most ``max_bits`` bits."""
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in block_masks(max_bits)]
    members = prints.select(
        "print", F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])).alias("node")
    ).select(F.xxhash64("node").alias("node"), "print")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            found = _sorted_links(table["node"].to_numpy(), table["print"].to_numpy().view(np.uint64), max_bits)
            ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            nodes = batch["node"].to_numpy()
            # All before the last group of the batch is complete.
            last = int(np.searchsorted(nodes, nodes[-1]))
            if last or (held and held[-1]["node"][-1].as_py() != nodes[0]):
                yield linked([*held, batch.slice(0, last)] if last else held)
                held = []
            held.append(batch.slice(last))
        if held:
            yield linked(held)

    return members.repartition("node").sortWithinPartitions("node").mapInArrow(link, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id,
    the least doc_id that links of at most ``max_bits`` differing bits reach."""
    marked = documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")).checkpoint()
    owners = marked.groupBy("print").agg(F.min("doc_id").alias("owner")).checkpoint()
    parts = connected_components(fingerprint_links(owners.select("print"), max_bits))
    placed = owners.join(parts, owners["print"] == parts["node"], "left").select(
        "print", "owner", F.coalesce("component", "print").alias("component")
    )
    least = placed.groupBy("component").agg(F.min("owner").alias("component_id"))
    named = placed.join(least, "component").select("print", "component_id")
    return marked.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
