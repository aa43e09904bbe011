"""Identify the language of whole texts.

The features are TF-IDF weights of hashed character n-grams (one to three
characters).  A sparse multinomial logistic regression learns from them with
follow-the-regularised-leader updates and an elastic-net penalty, and a
temperature fitted on texts that training did not see turns its scores into
calibrated probabilities.

Document frequencies cover every labelled text.  The regression is fitted on a
sample of about ``sample_per_language`` texts of each language, chosen by a hash
of id and text, so the fit takes the same time and memory for any number of rows.
The model has a fixed number of weights per language and travels with the tasks.

Texts that are null or hold no letter get the language ``und`` and score 0; so
does every text when there is nothing to learn from.  Every input row gives one
row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BITS = 15
BUCKETS = 1 << BITS
_SLICE = 1 << 20
_ODD = np.uint32(0x9E3779B1)


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket of character n-grams occurs in the whole text."""
    counts = np.zeros(BUCKETS, np.int64)
    text = f" {text.lower()} "
    for start in range(0, len(text) - 1, _SLICE):
        # Slices share two characters, so that n-grams across their border count.
        points = np.frombuffer(text[start : start + _SLICE + 2].encode("utf-32-le", "replace"), np.uint32)
        grams = points * _ODD
        for n in (1, 2, 3):
            own = grams[:_SLICE] if start + _SLICE < len(text) else grams
            counts += np.bincount((own ^ (own >> np.uint32(15))) * _ODD >> np.uint32(32 - BITS), minlength=BUCKETS)
            if n < 3 and len(grams) > 1:
                grams = (grams[:-1] ^ np.uint32(n)) * np.uint32(31) + points[n : n + len(grams) - 1] * _ODD
            else:
                break
    return counts


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Weights by bucket and language; the last row is the bias."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        return weigh(ngram_counts(text), self.idf)

    def probabilities(self, where: np.ndarray, values: np.ndarray) -> np.ndarray:
        return softmax((values @ self.weights[where] + self.weights[-1]) / self.temperature)


def weigh(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets present and their TF-IDF weights, scaled to length one."""
    where = np.flatnonzero(counts)
    values = (1 + np.log(counts[where])) * idf[where]
    return where, (values / max(np.sqrt(values @ values), 1e-12)).astype(np.float32)


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max())
    return odds / odds.sum()


def fit_regression(
    rows: list[tuple[int, np.ndarray, np.ndarray]],
    n_languages: int,
    passes: int = 4,
    alpha: float = 1.0,
    beta: float = 1.0,
    lasso: float = 0.01,
    ridge: float = 0.01,
) -> np.ndarray:
    """Weights by follow-the-regularised-leader: each step solves for the weights that
    are best against all gradients so far, the L1 and the L2 penalty."""
    z = np.zeros((BUCKETS + 1, n_languages))
    squares = np.zeros_like(z)

    def solve(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - lasso, 0)
        return -shrunk / ((beta + np.sqrt(squares)) / alpha + ridge)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            label, where, values = rows[i]
            where, values = np.append(where, BUCKETS), np.append(values, 1.0)
            old_z, old_squares = z[where], squares[where]
            weights = solve(old_z, old_squares)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = values[:, None] * error
            squares[where] = new_squares = old_squares + gradient**2
            z[where] = old_z + gradient - (np.sqrt(new_squares) - np.sqrt(old_squares)) / alpha * weights
    return solve(z, squares)


def fit_temperature(model: LanguageModel, rows: list[tuple[int, np.ndarray, np.ndarray]]) -> float:
    """The temperature under which the rows' labels are likeliest."""
    if not rows:
        return 1.0
    scores = np.array([values @ model.weights[where] + model.weights[-1] for _, where, values in rows])
    labels = np.array([label for label, *_ in rows])

    def loss(temperature: float) -> float:
        scaled = scores / temperature
        scaled -= scaled.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(scaled).sum(axis=1)) - scaled[np.arange(len(labels)), labels]))

    return float(min(np.geomspace(0.05, 5, 60), key=loss))


def _counted(rows: DataFrame) -> np.ndarray:
    """In how many of the texts each bucket occurs; the last entry is the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found[:-1] += ngram_counts(text.as_py()) > 0
                found[-1] += 1
        if found[-1]:
            yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS + 1), pa.int32()), pa.array(found)], ["bucket", "n"])

    totals = rows.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in totals.collect():
        found[bucket] = n
    return found


def train_language_model(labelled: DataFrame, sample_per_language: int = 800) -> LanguageModel | None:
    """Learn from the columns doc_id, text and lang; None when no text has a language."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {row.lang: row.n for row in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return None
    frequency = _counted(usable)
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1

    # The text counts too, so that rows without an id do not enter the sample all together.
    place = F.pmod(F.xxhash64("doc_id", "text", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, sample_per_language / sizes[name])])
    number = F.create_map(*[F.lit(x) for i, name in enumerate(languages) for x in (name, i)])
    sample = usable.where(place < share[F.col("lang")]).select(number[F.col("lang")].alias("label"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weighed = [weigh(ngram_counts(text.as_py()), idf) for text in batch["text"]]
            columns = [batch["label"], pa.array([w.tobytes() for w, _ in weighed]), pa.array([v.tobytes() for _, v in weighed])]
            yield pa.RecordBatch.from_arrays(columns, ["label", "where", "values"])

    rows = [
        (row.label, np.frombuffer(row["where"], np.int64), np.frombuffer(row["values"], np.float32))
        for row in sample.mapInArrow(describe, "label int, where binary, values binary").collect()
    ]
    rows.sort(key=lambda row: (row[0], row[1].tobytes()[:64], row[2].tobytes()[:64]))
    checks, lessons = rows[::5], [row for i, row in enumerate(rows) if i % 5]
    model = LanguageModel(languages, idf, fit_regression(lessons or rows, len(languages)).astype(np.float32))
    model.temperature = fit_temperature(model, checks)
    return model


def language_predictor(documents: DataFrame, model: LanguageModel | None) -> Callable[[Column], Column]:
    """A function from a text column to a struct of lang and score."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model, found = shared.value, []
        for text in texts:
            if model is None or not has_letter(text):
                found.append((UNDETERMINED, 0.0))
                continue
            chances = model.probabilities(*model.features(text))
            best = int(chances.argmax())
            found.append((model.languages[best], float(chances[best])))
        return pd.DataFrame(found, columns=["lang", "score"])

    return predict


def is_held_out(doc_id: Column) -> Column:
    """The quarter of the documents that training leaves for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(documents: DataFrame, sample_per_language: int = 800) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score, by a model trained
    on the documents that are not held out."""
    model = train_language_model(documents.where(~is_held_out(F.col("doc_id"))), sample_per_language)
    predict = language_predictor(documents, model)
    return documents.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), predict(F.col("text")).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
