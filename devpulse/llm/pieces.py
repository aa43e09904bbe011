"""SentencePiece encoding and decoding for merge-type vocabularies.

Encoding follows the score-ordered agenda: all adjacent pairs of symbols that
form a piece wait in a heap, the best-scored (then leftmost) pair is merged
first, and the merged symbol offers new pairs to its neighbours.  Characters
without a piece fall back to their bytes.

No piece of such a vocabulary continues past the end of a word, which is checked
on loading, so a text is encoded word by word, and a task keeps the answers for
words that it has seen.  Every new word of an Arrow batch is checked against the
sentencepiece library; where the two differ, the library's ids are used and
the difference is counted in ``n_differing``.

Null texts count as empty.  Every input row gives one row.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

#: Ways to split a text into words, the finer first: spaces, other marks, letters; or
#: spaces and all that follows.  A vocabulary takes the first that leaves its pieces whole.
_SPLITS = [
    re.compile(r" +(?:[^\w ]+|[\d_²]+)*[^\W\d_²]*|(?:[^\w ]+|[\d_²]+)+[^\W\d_²]*|[^\W\d_²]+"),
    re.compile(r" +[^ ]*"),
]
_SPACE = "▁"
#: Words kept per Python worker, and the longest that are kept: some 150 MB.
_KEPT_WORDS, _KEPT_LENGTH = 600_000, 40
#: Characters encoded at a time.
_SLICE = 1_000_000


class PieceCodec:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.get_piece_size()
        self.ids: dict[str, int] = {}
        self.byte_ids = [0] * 256
        self.raw: list[bytes] = [b""] * size
        for i in range(size):
            piece = lib.id_to_piece(i)
            if lib.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.raw[i] = bytes([int(piece[1:-1], 16)])
            elif not (lib.is_control(i) or lib.is_unknown(i)):
                text = piece.replace(_SPACE, " ")
                self.ids[text] = i
                self.raw[i] = text.encode()
        fitting = [split for split in _SPLITS if all(map(split.fullmatch, self.ids))]
        if not fitting:
            raise ValueError("the vocabulary has pieces that span words")
        self.split = fitting[0].findall
        scores = sorted({lib.get_score(i) for i in self.ids.values()}, reverse=True)
        places = {score: place for place, score in enumerate(scores)}
        #: The place of each piece by score, the best first; equal scores share a place.
        self.ranks = {piece: places[lib.get_score(i)] for piece, i in self.ids.items()}
        self.end = lib.eos_id()
        self.words: dict[str, tuple[int, ...]] = {}
        self.long_words: list[str] = []

    def merge(self, word: str) -> tuple[int, ...]:
        """The ids of one word by the agenda of adjacent pairs."""
        rank_of, symbols, n = self.ranks.get, list(word), len(word)
        # An entry is the pair's rank and, below it, the place of its left symbol.
        agenda = [(rank << 32) + i for i in range(n - 1) if (rank := rank_of(word[i : i + 2])) is not None]
        heapq.heapify(agenda)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while agenda:
            entry = heapq.heappop(agenda)
            left = entry & 0xFFFFFFFF
            right = after[left]
            # An entry is stale once either of its symbols has changed.
            if right >= n or not symbols[left] or rank_of(pair := symbols[left] + symbols[right]) != entry >> 32:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following < n:
                before[following] = left
                if (rank := rank_of(pair + symbols[following])) is not None:
                    heapq.heappush(agenda, (rank << 32) + left)
            preceding = before[left]
            if preceding >= 0 and (rank := rank_of(symbols[preceding] + pair)) is not None:
                heapq.heappush(agenda, (rank << 32) + preceding)
        ids: list[int] = []
        for symbol in filter(None, symbols):
            if (known := self.ids.get(symbol)) is not None:
                ids.append(known)
            else:
                ids.extend(self.byte_ids[b] for b in symbol.encode())
        return tuple(ids)

    def learn(self, words: Iterable[str]) -> int:
        """Encode the words that are new; how many the library splits otherwise."""
        if len(self.words) > _KEPT_WORDS:
            self.words.clear()
        new = list(set(words).difference(self.words))
        # The library puts a space before every text, so words that do not begin
        # with one are checked behind a line break, which no piece contains.
        texts = [word[1:] if word[0] == " " else f"\n{word}" for word in new]
        differing = 0
        for word, expected in zip(new, self.library.encode(texts, num_threads=1), strict=True):
            ids = self.merge(word)
            if word[0] != " ":
                expected = expected[2:]
            # On its own a lone space is an empty text, which has no ids.
            if list(ids) != expected and word != " ":
                ids, differing = tuple(expected), differing + 1
            self.words[word] = ids
        self.long_words += [word for word in new if len(word) > _KEPT_LENGTH]
        return differing

    def encode(self, texts: list[str]) -> tuple[list[list[int]], int]:
        """The ids of every text with the end id, as the library gives them, and
        the number of new words that the agenda and the library split differently."""
        split = [self.split(" " + text.replace(_SPACE, " ")) if text else [] for text in texts]
        differing, words = self.learn(chain.from_iterable(split)), self.words
        found = []
        for text in split:
            ids = list(chain.from_iterable(map(words.__getitem__, text)))
            ids.append(self.end)
            found.append(ids)
        while self.long_words:
            del words[self.long_words.pop()]
        return found, differing

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; control ids are silent, and the leading space that
        encoding adds is taken off."""
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


@functools.lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _slices(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about a million characters together."""
    part: list[str] = []
    held = 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= _SLICE:
            yield part
            part, held = [], 0
    if part:
        yield part


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """One row per document: doc_id, ids (with the end id), decoded (the text that
    the ids stand for) and n_differing (new words that the library splits otherwise).

    ``model_file`` is read here once; its bytes travel with the tasks, so the
    executors need no such file.
    """
    with open(model_file, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            done = 0
            for texts in _slices([text or "" for text in batch["text"].to_pylist()]):
                ids, differing = codec.encode(texts)
                counts = [differing] + [0] * (len(texts) - 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(done, len(texts)),
                        pa.array(ids, pa.list_(pa.int32())),
                        pa.array(map(codec.decode, ids), pa.string()),
                        pa.array(counts, pa.int64()),
                    ],
                    ["doc_id", "ids", "decoded", "n_differing"],
                )
                done += len(texts)

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {key}, ids array<int>, decoded string, n_differing bigint"
    )
