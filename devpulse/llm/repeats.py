"""Remove passages that occur more than once in a corpus, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else,
in the same document or another.  Strings are judged on the input, and matches never
cross documents.

Sorting every suffix of a corpus would move many times its size.  Instead each window of
``length`` bytes is represented by the least-hashed run of ``RUN`` bytes inside it.  Equal
windows pick the same run at the same place, so only suffixes at picked runs can begin a
repeat, about one in seventy.  Neighbouring windows that pick the same run form a segment:

1. Segments whose run occurs once in the corpus hold no repeat.
2. Segments whose whole bytes occur elsewhere are repeats throughout.
3. Of the others, one per distinct content is compared with the rest of its run's group.
   The group's suffixes are sorted by mergesort; a comparison finds the common extension
   of two suffixes by binary search over prefix polynomial hashes, and the bytes found
   equal are verified.  Walking outwards from a suffix in sorted order then gives the
   windows it shares.  Groups above ``GROUP`` contents are never gathered: their windows
   are counted by hash across the cluster, which gives the same answer.

Null texts count as empty.  Every input row gives one row; a repeated row is one more
place where its text occurs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = 64
GROUP = 24
_BASE = 0x5851F42D4C957F2D
_WRAP = (1 << 64) - 1
_PLACE_BITS = 21
_SLICE = 1 << 20
_PIECES = 10_000


@functools.cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


_CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class PrefixHashes:
    """Hashes of any stretch of ``data`` from sums over its prefixes."""

    def __init__(self, data: np.ndarray) -> None:
        # One size for all texts of up to a slice, so that the powers are made once.
        size = max(_SLICE + 4096, len(data) + 1)
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return (self.sums[stops] - self.sums[starts]) * self.inverse[starts]

    def runs(self, length: int) -> np.ndarray:
        """The hash of every run of ``length`` bytes."""
        count = len(self.sums) - length
        return (self.sums[length:] - self.sums[:count]) * self.inverse[:count]


def text_segments(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Segments of a text: first and last window start, hash of the run, hash of the bytes."""
    windows = length - RUN + 1
    found = []
    for begin in range(0, len(data) - length + 1, _SLICE):
        part = data[begin : begin + _SLICE + length - 1]
        hashes = PrefixHashes(part)
        runs = _mix(hashes.runs(RUN))
        # The place in the low bits breaks ties towards the leftmost run.
        ranked = (runs >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(len(runs), dtype=np.uint64)
        least, width = ranked, 1
        while 2 * width <= windows:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < windows:
            rest = windows - width
            least = np.minimum(least[:-rest], least[rest:])
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        last = np.append(first[1:], len(least)) - 1
        at = (least[first] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        shape = ((last - first) * 1024 + (at - first)).astype(np.uint64)
        whole = _mix(_mix(hashes.of(first, last + length)) + shape * np.uint64(0x9E3779B97F4A7C15))
        found.append((first + begin, last + begin, at + begin, runs[at], whole))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _bytes(text: pa.Scalar) -> np.ndarray:
    buffer = text.as_buffer()
    return np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)


def _segments(texts: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, parts = [], []
            for owner, text in zip(batch["owner"].to_pylist(), batch["text"], strict=True):
                parts.append(text_segments(_bytes(text), length))
                owners.append(np.full(len(parts[-1][0]), owner, np.int64))
            if not parts:
                continue
            first, last, at, run, whole = map(np.concatenate, zip(*parts, strict=True))
            columns = [np.concatenate(owners), first, (last - first).astype(np.int16), (at - first).astype(np.int16)]
            columns += [run.view(np.int64), whole.view(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), pa.int16(), pa.int16(), pa.int64(), pa.int64()], strict=True)],
                ["owner", "first", "more", "at", "run", "whole"],
            )

    return texts.mapInArrow(cut, "owner bigint, first int, more smallint, at smallint, run bigint, whole bigint")


class _Suffix:
    """A segment's suffix from its run on, ordered by hash comparison."""

    __slots__ = ("at", "data", "more", "sums")

    def __init__(self, data: bytes, at: int, more: int) -> None:
        self.data, self.at, self.more = data, at, more
        self.sums = PrefixHashes(np.frombuffer(data, np.uint8)).sums.tolist()

    def common(self, other: _Suffix, backwards: bool = False) -> int:
        """How many bytes from the run on (or before it) are equal, by binary search."""
        a, b = self.at, other.at
        low, high = 0, min(a, b) if backwards else min(len(self.data) - a, len(other.data) - b)
        while low < high:
            n = (low + high + 1) // 2
            i, j = (a - n, b - n) if backwards else (a, b)
            x = (self.sums[i + n] - self.sums[i]) * _POWER[max(j - i, 0)]
            y = (other.sums[j + n] - other.sums[j]) * _POWER[max(i - j, 0)]
            if (x - y) & _WRAP == 0:
                low = n
            else:
                high = n - 1
        i, j = (a - low, b - low) if backwards else (a, b)
        if self.data[i : i + low] != other.data[j : j + low]:  # a collision: compare bytes
            pairs = zip(self.data[:a][::-1], other.data[:b][::-1], strict=False) if backwards else zip(self.data[a:], other.data[b:], strict=False)
            low = next((n for n, (x, y) in enumerate(pairs) if x != y), low)
        return low

    def __lt__(self, other: _Suffix) -> bool:
        n = self.common(other)
        return self.data[self.at + n : self.at + n + 1] < other.data[other.at + n : other.at + n + 1]


_POWER = [pow(_BASE, n, 1 << 64) for n in range(4096)]


def shared_windows(group: list[_Suffix], length: int) -> list[tuple[int, int] | None]:
    """For each suffix, the first and last window start (from the start of its segment)
    that another one of the group shares."""
    order = sorted(range(len(group)), key=group.__getitem__)
    ahead = [group[a].common(group[b]) for a, b in zip(order, order[1:], strict=False)]
    found: list[tuple[int, int] | None] = [None] * len(group)
    for place, i in enumerate(order):
        own, low, high = group[i], None, -1
        for steps in (range(place, len(order) - 1), range(place - 1, -1, -1)):
            right = length
            for step in steps:
                right = min(right, ahead[step])
                other = group[order[step + 1 if step >= place else step]]
                left = own.common(other, backwards=True)
                # Shared windows start within ``left`` before the run and end within ``right`` after it.
                start, stop = own.at - left, min(own.at + right - length, own.more)
                if start <= stop:
                    low, high = start if low is None else min(low, start), max(high, stop)
                if low == 0 and high == own.more:
                    break
        if low is not None:
            found[i] = (low, high)
    return found


_COLUMNS = {
    "owner": "bigint", "run": "bigint", "kinds": "bigint", "copies": "bigint",
    "first": "int", "more": "smallint", "at": "smallint", "data": "binary",
}


def _cut_pieces(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of the segments that each text is ``wanted`` for, cut while the text is at hand."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch["wanted"].flatten()
            rows = np.repeat(np.arange(batch.num_rows), batch["wanted"].value_lengths())
            for begin in range(0, len(wanted), _PIECES):
                part, places = wanted.slice(begin, _PIECES), rows[begin : begin + _PIECES]
                fields = dict(zip((field.name for field in part.type), part.flatten(), strict=True))
                data, current = [], -1
                for row, first, more in zip(places.tolist(), fields["first"].to_pylist(), fields["more"].to_pylist(), strict=True):
                    if row != current:
                        current, text = row, batch["text"][row].as_buffer().to_pybytes()
                    data.append(text[first : first + more + length])
                fields |= {"owner": batch["owner"].take(pa.array(places)), "data": pa.array(data, pa.binary())}
                yield pa.RecordBatch.from_pydict({name: fields[name] for name in _COLUMNS})

    return texts.mapInArrow(cut, ", ".join(f"{name} {kind}" for name, kind in _COLUMNS.items()))


def _compare_groups(contents: DataFrame, length: int) -> DataFrame:
    """Shared windows of segments in groups of bounded size."""

    def resolve(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        group = [_Suffix(row["data"], row["at"], row["more"]) for row in rows]
        hits = [
            (row["owner"], row["first"] + hit[0], row["first"] + hit[1] + length)
            for row, hit in zip(rows, shared_windows(group, length), strict=True)
            if hit and row["copies"] == 1
        ]
        columns = zip(*hits, strict=True) if hits else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)], ["owner", "start", "end"])

    def resolve_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            runs = batch["run"].to_numpy()
            edges = [0, *(np.flatnonzero(runs[1:] != runs[:-1]) + 1).tolist(), len(runs)]
            for a, b in zip(edges, edges[1:], strict=False):
                if held and held[0]["run"][0].as_py() != runs[a]:
                    yield from resolve(pa.Table.from_batches(held)).to_batches()
                    held = []
                held.append(batch.slice(a, b - a))
        if held:
            yield from resolve(pa.Table.from_batches(held)).to_batches()

    return contents.repartition("run").sortWithinPartitions("run").mapInArrow(resolve_all, "owner bigint, start int, end int")


def _count_windows(contents: DataFrame, length: int) -> DataFrame:
    """Shared windows of segments in groups of any size, by the hashes of all windows."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, owner, first, copies, data in zip(*(batch[c] for c in ("run", "owner", "first", "copies", "data")), strict=True):
                hashes = _mix(PrefixHashes(_bytes(data)).runs(length)).view(np.int64)
                size = len(hashes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(size, run.as_py())),
                        pa.array(hashes),
                        pa.array(np.full(size, owner.as_py())),
                        pa.array(np.full(size, first.as_py(), np.int32)),
                        pa.array(np.arange(size, dtype=np.int32)),
                        pa.array(np.full(size, min(copies.as_py(), 2), np.int32)),
                    ],
                    ["run", "hash", "owner", "first", "window", "copies"],
                )

    windows = contents.mapInArrow(hashed, "run bigint, hash bigint, owner bigint, first int, window int, copies int")
    repeated = windows.groupBy("run", "hash").agg(F.sum("copies").alias("n")).where("n > 1").select("run", "hash").checkpoint()
    return (
        windows.where("copies = 1")
        .join(repeated, ["run", "hash"], "left_semi")
        .groupBy("owner", "first")
        .agg(F.min("window").alias("low"), F.max("window").alias("high"))
        .selectExpr("owner", "first + low AS start", f"first + high + {length} AS end")
    )


def repeated_spans(texts: DataFrame, length: int = 200) -> DataFrame:
    """Byte spans to remove: owner and spans, for the texts that have any.

    ``texts`` has owner (a number that equal owner and text share) and text."""
    segments = _segments(texts, length)
    # Written first, so that the join reads both sides from exchanges of its own: only then
    # can Spark split the run that a large share of all texts holds.
    runs = segments.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("run").checkpoint()
    known = segments.join(runs, "run", "left_semi").checkpoint()
    contents = known.groupBy("run", "whole").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("owner", "first", "more", "at")).alias("one")
    )
    contents = contents.checkpoint()
    copied = contents.where("copies > 1").select("run", "whole")
    throughout = known.join(copied, ["run", "whole"], "left_semi").selectExpr(
        "owner", "first AS start", f"first + more + {length} AS end"
    )
    # Where all segments of a run are equal there is nothing left to compare.
    groups = contents.groupBy("run").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    wanted = (
        contents.join(groups, "run")
        .groupBy("one.owner")
        .agg(F.collect_list(F.struct("run", "kinds", "copies", "one.first", "one.more", "one.at")).alias("wanted"))
    )
    # Equal rows share an owner, so a text may come more than once.
    compared = _cut_pieces(texts.join(wanted, "owner"), length).dropDuplicates(["owner", "first"]).checkpoint()
    small = _compare_groups(compared.where(F.col("kinds") <= GROUP), length)
    large = _count_windows(compared.where(F.col("kinds") > GROUP), length)
    return (
        throughout.union(small).union(large)
        .groupBy("owner")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Maximal runs of sorted spans that overlap or touch."""
    if not len(spans):
        return spans.reshape(0, 2)
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate(([True], spans[1:, 0] > reach[:-1]))
    return np.stack((spans[new, 0], reach[np.append(np.flatnonzero(new)[1:], len(spans)) - 1]), axis=1)


def remove_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """One row per document: doc_id, n_bytes, the removed runs (start and end in bytes)
    and kept, the bytes that remain."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("owner")
    )
    spans = repeated_spans(texts.select("owner", "text"), length)

    @F.pandas_udf("struct<removed:array<struct<start:int,end:int>>,kept:binary>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        removed, kept = [], []
        for text, own in zip(texts, spans, strict=True):
            data, at, parts = text.encode(), 0, []
            own = [] if own is None else [(s["start"], s["end"]) for s in own]
            runs = merge_spans(np.array(own, np.int64).reshape(-1, 2)).tolist()
            for start, end in runs:
                parts.append(data[at:start])
                at = end
            removed.append([{"start": start, "end": end} for start, end in runs])
            kept.append(b"".join([*parts, data[at:]]))
        return pd.DataFrame({"removed": removed, "kept": kept})

    return (
        texts.join(spans, "owner", "left")
        .select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), cut("text", "spans").alias("cut"))
        .select("doc_id", "n_bytes", "cut.removed", "cut.kept")
    )
