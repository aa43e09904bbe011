"""Encoding and decoding against the sentencepiece library."""

import os
import random

import pytest
import sentencepiece

from devpulse.llm.pieces import encode_pieces

SYMBOLS = ["a", "b", " ", "  ", "▁", "\n", "\t", "e\u0301", "é", "th", "the", "er", "\U0001f600", "\0", "<s>", "<0x41>", "中", "\u3000", "ﬁ", "²", "2", "_", "."]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(spark, model):
    pick = random.Random(7)
    texts = ["".join(pick.choices(SYMBOLS, k=pick.randint(0, 40))) for _ in range(2000)]
    texts += ["", " ", "word", "x" * 20_000, " " * 5_000, "word word " * 3000]
    rows = [*enumerate(texts), (-1, None), (0, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'clash' AS ids")
    got = encode_pieces(docs, model).collect()
    assert len(got) == len(rows)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    by_id = dict(rows)
    for row in got:
        expected = [*library.encode(by_id[row.doc_id] or ""), library.eos_id()]
        assert row.ids == expected
        assert row.decoded == library.decode(expected)
    assert sum(row.n_differing for row in got) == 0


def test_empty_table(spark, model):
    assert encode_pieces(spark.createDataFrame([], "doc_id bigint, text string"), model).collect() == []
