"""Find benchmark items that leaked into documents, also with small edits.

A document holds an item if some stretch of it is within ``max_edits`` (a share of the
item's length) of the item in edit distance.  Case and white space do not count.

An edit changes at most as many runs of characters as a run is long, so a copy within the
allowed edits keeps a known number of the item's runs, all of them moved by nearly the
same distance.  Every place of every text is looked up in a table of the items' runs, and
the runs in common are counted by item and distance.  Where there are enough of them, the
text is compared with the item by exact edit distance.  No copy is missed, wherever it
starts and ends and whatever script it is in.

Items travel with the tasks in blocks of bounded size; a larger benchmark takes more
passes over the same batch of texts.  Items under ``MIN_CHARS`` characters count only
without edits and as whole words.  Null and empty items are left out, and null texts hold
nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_CHARS = 40
#: The length of a run, if the allowed edits leave runs of that length whole.
_RUN = 8
_TABLE_BITS = 23
_BLOCK_CHARS = 8_000_000
_SLICE = 1 << 20
#: Runs in common that are counted at a time.
_HITS = 1 << 22


def normalised(text: str | None) -> str:
    return " ".join((text or "").lower().split())


#: Two characters of one word.  Some scripts, such as Thai and Chinese, do not part words.
_UNPARTED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WITHIN_WORD = re.compile(rf"[^\W_{_UNPARTED}]{{2}}")


def holds_words(item: str, text: str, begin: int, end: int) -> bool:
    """Whether ``item`` stands between ``begin`` and ``end`` and cuts no word of ``text``."""
    at = text.find(item, begin, end)
    while at >= 0:
        after = at + len(item)
        if not (at and _WITHIN_WORD.match(text, at - 1)) and not _WITHIN_WORD.match(text, after - 1):
            return True
        at = text.find(item, at + 1, end)
    return False


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def _run_places(points: np.ndarray, size: int) -> np.ndarray:
    """The table place of every run of ``size`` characters."""
    mix, runs, length = 0x9E3779B97F4A7C15, points.astype(np.uint64) + np.uint64(1), 1
    while length < size:
        step = min(length, size - length)
        runs = runs[:-step] * np.uint64(mix) + runs[step:]
        mix, length = mix * mix % (1 << 64), length + step
    return (runs * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def edits_within(item: str, text: str) -> int:
    """The least edit distance between ``item`` and any stretch of ``text``, with one
    machine word of any length holding a whole column of the comparison table."""
    full = (1 << len(item)) - 1
    last = 1 << (len(item) - 1)
    equal: dict[str, int] = {}
    for i, char in enumerate(item):
        equal[char] = equal.get(char, 0) | 1 << i
    rises, falls, score = full, 0, len(item)
    best = score
    for char in text:
        same = equal.get(char, 0)
        diagonal = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | ~(diagonal | rises) & full, rises & diagonal
        if up & last:
            score += 1
        elif down & last:
            score -= 1
            best = min(best, score)
        up, down = up << 1 & full, down << 1 & full
        rises, falls = down | ~(diagonal | up) & full, up & diagonal
    return best


class ItemIndex:
    """The runs of the items of one block, and where they stand."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float) -> None:
        self.items = sorted((item for item in items if item[1]), key=lambda item: len(item[1]))
        self.sizes = np.array([len(text) for _, text in self.items], np.int64)
        self.edits = np.where(self.sizes < MIN_CHARS, 0, max_edits * self.sizes).astype(np.int64)
        self.run = max(1, min([_RUN, *(self.sizes // (self.edits + 1))[self.sizes >= MIN_CHARS].tolist()]))
        #: The runs that a copy with all allowed edits still has in common with its item.
        self.least = self.sizes + 1 - self.run * (self.edits + 1)
        self.reach = int((self.sizes + self.edits).max(initial=0))
        #: The first items are shorter than a run.
        self.tiny = int(np.searchsorted(self.sizes, self.run))
        places = [_run_places(_points(text), self.run) for _, text in self.items[self.tiny :]]
        owners = np.repeat(np.arange(self.tiny, len(self.items)), [len(own) for own in places])
        offsets = np.concatenate([np.arange(len(own)) for own in places] or [owners])
        places = np.concatenate(places or [owners])
        order = np.argsort(places, kind="stable")
        self.owners, self.offsets = owners[order], offsets[order]
        self.places, self.firsts, self.counts = np.unique(places[order], return_index=True, return_counts=True)
        self.common = np.zeros(1 << _TABLE_BITS, bool)
        self.common[self.places] = True

    def find(self, texts: Iterable[str | None]) -> list[list[tuple[int, int]]]:
        """For each text the items that it holds, each with its least number of edits."""
        found, held, size = [], [], 0
        for text in map(normalised, texts):
            held.append(text)
            size += len(text)
            if size >= _SLICE:
                found += self._search(held)
                held, size = [], 0
        return found + self._search(held)

    def _search(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """The items of each text; the texts are looked up as one."""
        found = [{i: 0 for i in range(self.tiny) if holds_words(self.items[i][1], text, 0, len(text))} for text in texts]
        points = _points("".join(texts))
        ends = np.cumsum([len(text) for text in texts])
        for start in range(0, len(points) if len(self.places) else 0, _SLICE):
            for number, i, begin, end in self._likely(points, ends, start, min(start + _SLICE, len(points))):
                item, text = self.items[i][1], texts[number]
                if found[number].get(i) == 0:
                    continue
                if len(item) < MIN_CHARS:
                    if holds_words(item, text, begin, end):
                        found[number][i] = 0
                    continue
                edits = edits_within(item, text[begin:end])
                if edits <= self.edits[i]:
                    found[number][i] = min(edits, found[number].get(i, edits))
        return [[(self.items[i][0], edits) for i, edits in sorted(own.items())] for own in found]

    def _likely(self, points: np.ndarray, ends: np.ndarray, start: int, stop: int) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, begin and end of the stretches from ``start`` to ``stop`` that have
        enough runs in common with an item."""
        part = points[start : stop + self.reach]
        if len(part) < self.run:
            return
        places = _run_places(part, self.run)
        hits = np.flatnonzero(self.common[places])
        known = np.searchsorted(self.places, places[hits])
        counts = self.counts[known]
        if counts.sum() > _HITS and stop - start > self.reach:
            middle = (start + stop) // 2
            yield from self._likely(points, ends, start, middle)
            yield from self._likely(points, ends, middle, stop)
            return
        hits += start
        numbers = np.searchsorted(ends, hits, "right")
        hits -= np.concatenate(([0], ends))[numbers]
        runs = np.repeat(self.firsts[known] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        items = self.owners[runs]
        # Edits move runs by at most their number, so a copy's runs lie in two bands at most.
        widths = self.edits + 1
        bands = (np.repeat(hits, counts) - self.offsets[runs] + self.sizes[items]) // widths[items]
        span = len(points) + self.reach + 2
        keys, counts = np.unique((np.repeat(numbers, counts) * len(self.items) + items) * span + bands, return_counts=True)
        pairs = counts.copy()
        pairs[:-1] += np.where(keys[1:] == keys[:-1] + 1, counts[1:], 0)
        keys = keys[pairs >= self.least[keys // span % len(self.items)]]
        numbers, items = np.divmod(keys // span, len(self.items))
        begins = keys % span * widths[items] - self.sizes[items] - self.edits[items]
        stretches = begins + self.sizes[items] + 2 * widths[items] + 3 * self.edits[items]
        last = None
        for number, i, begin, end in zip(numbers.tolist(), items.tolist(), begins.tolist(), stretches.tolist(), strict=True):
            if last and last[:2] == (number, i) and begin <= last[3]:
                last = (*last[:3], end)
                continue
            if last:
                yield last
            last = (number, i, max(0, begin), end)
        if last:
            yield last


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The distinct items in blocks that fit into a task."""
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where(F.col("text").isNotNull()).distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = 1 + size // _BLOCK_CHARS
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == block).collect()
        yield [(row.item_id, normalised(row.text)) for row in rows]


def leaked_items(text: Column, benchmark: DataFrame, max_edits: float = 0.1) -> Column:
    """The benchmark items that ``text`` holds: an array of item_id and edits."""
    context = benchmark.sparkSession.sparkContext

    def finder(items: list[tuple[int, str]]) -> Column:
        shared = context.broadcast(sorted(items, key=lambda item: (item[1], item[0] or 0)))
        indexes: list[ItemIndex] = []

        @F.pandas_udf("array<struct<item_id:bigint,edits:int>>")
        def find(texts: pd.Series) -> pd.Series:
            if not indexes:
                indexes.append(ItemIndex(shared.value, max_edits))
            return pd.Series([[{"item_id": i, "edits": e} for i, e in own] for own in indexes[0].find(texts)], dtype=object)

        return find(text)

    return F.concat(*[finder(items) for items in _blocks(benchmark)])


def find_leaks(documents: DataFrame, benchmark: DataFrame, max_edits: float = 0.1) -> DataFrame:
    """One row per document and item that it holds: doc_id, item_id and edits."""
    found = documents.select("doc_id", leaked_items(F.col("text"), benchmark, max_edits).alias("leaks"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.edits")
