"""Natural language of commit messages and comments, as a regional signal.

A character-trigram naive Bayes model is trained with Spark aggregations on
labelled samples (``text``, ``lang``) and applied to every commit message
and comment body of the stored events.  Whole texts are used: every trigram
of every text counts.  Scoring joins the texts' trigrams with the model on
the trigram; only trigrams the model has seen contribute beyond the
per-language smoothing term.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from devpulse.functions.json import as_variant

COMMENT_EVENT_TYPES = ("IssueCommentEvent", "PullRequestReviewCommentEvent", "CommitCommentEvent")


def normalized(text: Column) -> Column:
    """Lower-cased text with runs of white space and digits as one space, padded."""
    squeezed = F.regexp_replace(F.lower(text), "(?U)[\\s\\p{N}_]+", " ")
    return F.concat(F.lit(" "), F.trim(squeezed), F.lit(" "))


def trigram_counts(texts: DataFrame, id_cols: list[str]) -> DataFrame:
    """(ids..., trigram, n) over all character trigrams of each whole text."""
    # A zero-width lookahead match at every position yields all overlapping
    # trigrams in one linear pass over the text.
    grams = F.regexp_extract_all(normalized(F.col("text")), F.lit("(?=(.{3}))"), 1)
    return (
        texts.select(*id_cols, F.explode(grams).alias("trigram"))
        .groupBy(*id_cols, "trigram")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def train_language_model(samples: DataFrame) -> tuple[DataFrame, list[Row]]:
    """What each trigram adds to the log-probability of each language, as one array per
    trigram, and the languages in the arrays' order with their priors.

    Add-one smoothing over the trigram vocabulary of all languages.
    """
    labelled = samples.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Counted once and checkpointed: the vocabulary, totals and model all read it.
    counts = trigram_counts(labelled.select("lang", "text"), ["lang"]).checkpoint()
    vocabulary = counts.select("trigram").distinct().count()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    texts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    languages = totals.join(texts, "lang").orderBy("lang").collect()
    all_texts = sum(row.texts for row in languages)
    languages = [
        Row(lang=row.lang, log_prior=math.log(row.texts / all_texts), log_unseen=-math.log(row.total + vocabulary))
        for row in languages
    ]
    # Seen n times against not at all: log((n + 1) / (total + V)) - log(1 / (total + V)).
    gains = [F.log(F.sum(F.when(F.col("lang") == row.lang, F.col("n")).otherwise(0)) + 1) for row in languages]
    return counts.groupBy("trigram").agg(F.array(*gains).alias("gains")), languages


def classify_texts(texts: DataFrame, model: DataFrame, languages: list[Row], id_cols: list[str]) -> DataFrame:
    """Most likely language per text with its posterior probability; both are NULL for a
    text without letters or too short to judge."""
    grams = F.regexp_extract_all(normalized(F.col("text")), F.lit("(?=(.{3}))"), 1)
    letters = F.when(F.col("text").rlike(r"\p{L}"), grams)
    scored = (
        texts.select(*id_cols, F.explode_outer(letters).alias("trigram"))
        .join(model, "trigram", "left")
        .groupBy(*id_cols)
        .agg(
            F.count("trigram").alias("len"),
            *[F.coalesce(F.sum(F.col("gains")[i]), F.lit(0.0)).alias(f"gain_{i}") for i in range(len(languages))],
        )
    )
    scores = [
        F.struct((F.lit(row.log_prior) + F.col("len") * row.log_unseen + F.col(f"gain_{i}")).alias("score"), F.lit(row.lang).alias("lang"))
        for i, row in enumerate(languages)
    ]
    if not scores:
        return scored.select(*id_cols, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("confidence"))
    judged = scored.select(*id_cols, "len", F.array(*scores).alias("all")).withColumn("best", F.array_max("all"))
    odds = F.aggregate("all", F.lit(0.0), lambda total, s: total + F.exp(s["score"] - F.col("best.score")))
    return judged.select(
        *id_cols,
        F.when(F.col("len") > 0, F.col("best.lang")).alias("language"),
        F.when(F.col("len") > 0, 1 / odds).alias("confidence"),
    )


def event_texts(events: DataFrame) -> DataFrame:
    """Commit messages (kind 'commit', position = commit index) and comment
    bodies (kind 'comment', position 0) of stored events."""
    v = as_variant(F.col("payload"))
    commits = (
        events.where(F.col("event_type") == "PushEvent")
        .select(
            "time",
            "event_id",
            F.posexplode(F.try_variant_get(v, F.lit("$.commits"), "array<variant>")).alias("position", "c"),
        )
        .select(
            "time",
            "event_id",
            F.lit("commit").alias("kind"),
            "position",
            F.try_variant_get(F.col("c"), F.lit("$.message"), "string").alias("text"),
        )
    )
    comments = events.where(F.col("event_type").isin(*COMMENT_EVENT_TYPES)).select(
        "time",
        "event_id",
        F.lit("comment").alias("kind"),
        F.lit(0).alias("position"),
        F.try_variant_get(v, F.lit("$.comment.body"), "string").alias("text"),
    )
    return commits.unionByName(comments).where(F.col("text").isNotNull() & (F.length("text") > 0))


def commit_message_language(events: DataFrame, samples: DataFrame) -> DataFrame:
    """Language of every commit message and comment, learned from ``samples`` (text, lang)."""
    model, languages = train_language_model(samples)
    return classify_texts(event_texts(events), model.checkpoint(), languages, ["time", "event_id", "kind", "position"])
