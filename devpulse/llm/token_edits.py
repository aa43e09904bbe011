"""Count the tokens of texts that are edited, without encoding them anew.

A text is split into pre-tokens, which a byte-level vocabulary encodes one by one.  Runs
of pre-tokens are the leaves of a segment tree whose nodes hold the characters and the
tokens below them.  An edit descends to the leaves it touches, splits and encodes only
those and as much of their surroundings as the edit can reach, and updates the sums on
the way back up.

Null texts count as empty, and null edits as none.  Edits are applied in their order,
each to the text that the ones before it left; places past the end mean the end.  Every
input row gives one row.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

#: How the vocabulary's texts are split: contractions, words, numbers, marks, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A pre-token is settled by the text up to two characters past its end.
_REACH = 2
_LEAF = 64
_KEPT = 500_000
#: White space other than one space between words.
_LOOSE = re.compile(r"\s{2,}|[^\S ]")


class TokenCounter:
    """Token counts of pre-tokens, remembered by pre-token."""

    def __init__(self, ranks: bytes) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        pattern = regex.compile(PATTERN)
        self.split, self.match = pattern.findall, pattern.match
        self.known: dict[str, int] = {}

    def sizes(self, parts: list[str]) -> list[int]:
        """The number of tokens of each pre-token."""
        known = self.known
        for part in set(parts).difference(known):
            known[part] = len(self.encoding.encode_ordinary(part))
        found = list(map(known.__getitem__, parts))
        if len(known) > _KEPT:
            known.clear()
        return found


class TokenTree:
    """The pre-tokens of one text under sums of characters and tokens."""

    def __init__(self, parts: list[str], counter: TokenCounter) -> None:
        self.counter = counter
        self.encoded = 0
        self.build([parts[i : i + _LEAF] for i in range(0, len(parts), _LEAF)] or [[]])

    def build(self, leaves: list[list[str]]) -> None:
        self.leaves = leaves
        self.size = 1 << (len(leaves) - 1).bit_length()
        self.chars = [0] * (2 * self.size)
        self.tokens = [0] * (2 * self.size)
        for i in range(len(leaves)):
            self.measure(i)
        for node in range(self.size - 1, 0, -1):
            self.add_up(node)

    def measure(self, leaf: int) -> None:
        parts = self.leaves[leaf]
        self.chars[self.size + leaf] = sum(map(len, parts))
        self.tokens[self.size + leaf] = sum(self.counter.sizes(parts))

    def add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def text(self) -> str:
        return "".join("".join(parts) for parts in self.leaves)

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before that leaf."""
        node, before = 1, 0
        while node < self.size:
            node *= 2
            if place >= before + self.chars[node]:
                before += self.chars[node]
                node += 1
        return min(node - self.size, len(self.leaves) - 1), before

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``."""
        start = max(0, min(start, self.chars[1]))
        end = max(start, min(end, self.chars[1]))
        first, at = self.find(max(0, min(start - _REACH, self.chars[1] - 1)))
        last, _ = self.find(max(0, min(end, self.chars[1] - 1)))
        # Pre-tokens that end before the edit's reach stay as they are.
        kept = 0
        for part in self.leaves[first]:
            if at + len(part) > start - _REACH:
                break
            at += len(part)
            kept += 1
        parts = self.leaves[first][:kept]
        old = self.leaves[first][kept:] + [part for leaf in self.leaves[first + 1 : last + 1] for part in leaf]
        text = "".join(old)
        text = text[: start - at] + new + text[end - at :]
        # Where a pre-token begins, what lies before it no longer matters.  So splitting ends at
        # the first place behind the edit where an old pre-token began as well.
        place, border, passed = 0, at, 0
        while True:
            same = at + place - len(new) + end - start
            while border < same and passed < len(old):
                border += len(old[passed])
                passed += 1
            if border == same >= end:
                break
            part = self.counter.match(text, place)
            if (part is None or part.end() + _REACH > len(text)) and last + 1 < len(self.leaves):
                last += 1  # the text that follows decides where this pre-token ends
                old += self.leaves[last]
                text += "".join(self.leaves[last])
                continue
            parts.append(part.group())
            place = part.end()
        self.encoded += place
        self.put(first, last, parts + old[passed:])

    def put(self, first: int, last: int, parts: list[str]) -> None:
        """Spread ``parts`` over the leaves from ``first`` to ``last``."""
        count = last - first + 1
        share = -(-len(parts) // count)
        if share > 4 * _LEAF:
            leaves = [parts[i : i + _LEAF] for i in range(0, len(parts), _LEAF)]
            self.build(self.leaves[:first] + leaves + self.leaves[last + 1 :])
            return
        nodes = set()
        for i in range(count):
            self.leaves[first + i] = parts[i * share : (i + 1) * share]
            self.measure(first + i)
            nodes.add((self.size + first + i) // 2)
        while nodes and nodes != {0}:
            for node in nodes:
                self.add_up(node)
            nodes = {node // 2 for node in nodes}


Edit = tuple[int, int, str]


def as_given(text: str, edits: list[dict]) -> list[Edit]:
    """The edits as they are listed."""
    return [(edit["start"], edit["end"], edit["new"]) for edit in edits]


def clean_up(text: str, masks: list[dict], mask: str = "[secret]") -> list[Edit]:
    """Edits that put ``mask`` over every one of ``masks`` (places that do not overlap) and
    turn each run of white space between them into one space.

    They go from the end of the text backwards, so that no edit moves the next one.
    """
    edits: list[Edit] = []
    at = 0
    for start, end in sorted((m["start"], m["end"]) for m in masks):
        edits += [(*run.span(), " ") for run in _LOOSE.finditer(text, at, start)]
        edits.append((start, end, mask))
        at = end
    edits += [(*run.span(), " ") for run in _LOOSE.finditer(text, at)]
    return edits[::-1]


@functools.lru_cache(maxsize=1)
def _counter(ranks: bytes) -> TokenCounter:
    return TokenCounter(ranks)


def count_tokens(
    documents: DataFrame, ranks_file: str, plan: Callable[[str, list[dict]], list[Edit]] = as_given
) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_edits, n_tokens_edited (after all edits)
    and n_chars_encoded (characters that the edits made the counter look at again).

    ``documents`` has doc_id, text and edits, an array of structs that ``plan`` turns into
    the edits of a text: of start, end and new for ``as_given``, of start and end for ``clean_up``.
    ``ranks_file`` is a vocabulary of base64 tokens and ranks; it is read here once.
    """
    with open(ranks_file, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(ranks.value)
        names = ["n_tokens", "n_edits", "n_tokens_edited", "n_chars_encoded"]
        for batch in batches:
            rows = []
            for text, listed in zip(batch["text"].to_pylist(), batch["edits"].to_pylist(), strict=True):
                tree = TokenTree(counter.split(text or ""), counter)
                total, edits = tree.total, plan(text or "", listed or [])
                for edit in edits:
                    tree.replace(*edit)
                rows.append((total, len(edits), tree.total, tree.encoded))
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", *names])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", "edits").mapInArrow(
        count, f"doc_id {key}, n_tokens bigint, n_edits bigint, n_tokens_edited bigint, n_chars_encoded bigint"
    )
