"""Daily activity rhythm per actor: hour-of-day histograms, the quiet window
that suggests a UTC offset, and a country classifier trained on rhythms."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


HOURS = list(range(24))
QUIET_HOURS = 6
HOUR_COLUMNS = [f"h{h:02d}" for h in HOURS]


def hour_vectors(events: DataFrame, min_events: int = 1) -> DataFrame:
    """Per actor with at least ``min_events`` rows: events and 24 hourly counts
    (columns h00..h23), in one aggregate with partial aggregation."""
    hour = F.hour(F.col("time"))
    counts = [F.count_if(hour == h).alias(c) for h, c in zip(HOURS, HOUR_COLUMNS)]
    return (
        events.groupBy("actor")
        .agg(F.count(F.lit(1)).alias("events"), *counts)
        .where(F.col("events") >= min_events)
    )


def actor_utc_offset_from_rhythm(events: DataFrame, min_events: int = 30) -> DataFrame:
    """Per actor with at least ``min_events`` rows: quiet_start, the first hour
    h whose six cyclic hours h..h+5 hold the fewest events, and utc_offset, the
    integer in [-12, 11] congruent to -quiet_start mod 24 (quiet window read as
    local 00:00-06:00)."""
    vectors = hour_vectors(events, min_events)
    counts = F.array(*[F.col(c) for c in HOUR_COLUMNS])
    windows = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda h: F.aggregate(
            F.sequence(F.lit(0), F.lit(QUIET_HOURS - 1)),
            F.lit(0).cast("bigint"),
            lambda acc, i: acc + F.element_at(counts, F.pmod(h + i, F.lit(24)) + 1),
        ),
    )
    quiet_start = (F.array_position(F.col("w"), F.array_min(F.col("w"))) - 1).cast("int")
    offset = F.pmod(-F.col("quiet_start"), F.lit(24))
    return (
        vectors.withColumn("w", windows)
        .withColumn("quiet_start", quiet_start)
        .select(
            "actor",
            "events",
            "quiet_start",
            F.when(offset >= 12, offset - 24).otherwise(offset).cast("int").alias("utc_offset"),
        )
    )


def known_countries(events: DataFrame) -> DataFrame:
    """Per actor with any known country: the country of their latest such row."""
    return (
        events.where(F.col("country").isNotNull())
        .groupBy("actor")
        .agg(F.max_by("country", F.struct("time", "event_id")).alias("known_country"))
    )


def rhythm_features(events: DataFrame, min_events: int = 5) -> DataFrame:
    """Hourly shares of each actor's events, with the known country (or NULL)."""
    vectors = hour_vectors(events, min_events)
    shares = [(F.col(c) / F.col("events")).alias(c) for c in HOUR_COLUMNS]
    return vectors.select("actor", "events", *shares).join(known_countries(events), "actor", "left")


def fit_rhythm_country_model(training: DataFrame, max_iter: int = 100, reg: float = 0.01):
    """Multinomial logistic regression from hourly shares to country.

    Returns (country labels by index, fitted model).  The label indexer is fit
    on training rows only, so prediction needs no label column.
    """
    indexer = StringIndexer(inputCol="known_country", outputCol="label", handleInvalid="skip").fit(training)
    features = VectorAssembler(inputCols=HOUR_COLUMNS, outputCol="features")
    rows = features.transform(indexer.transform(training))
    model = LogisticRegression(maxIter=max_iter, regParam=reg, family="multinomial").fit(rows)
    return indexer.labels, model


def predict_countries(fitted, actors: DataFrame) -> DataFrame:
    labels, model = fitted
    features = VectorAssembler(inputCols=HOUR_COLUMNS, outputCol="features")
    scored = model.transform(features.transform(actors))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_country", labels=labels)
    return to_name.transform(scored).withColumn(
        "probability", F.array_max(vector_to_array(F.col("probability")))
    )


def actor_country_from_rhythm(events: DataFrame, min_events: int = 5) -> DataFrame:
    """Train on actors with a known country, label the rest.

    Only actors with at least ``min_events`` events teach the model.  Returns one row per
    actor without a known country: actor, events, predicted_country, probability.
    """
    features = rhythm_features(events, 1).checkpoint()
    known = F.col("known_country").isNotNull()
    model = fit_rhythm_country_model(features.where(known & (F.col("events") >= min_events)))
    return predict_countries(model, features.where(~known)).select(
        "actor", "events", "predicted_country", "probability"
    )


def holdout_accuracy(events: DataFrame, test_share: float = 0.3, min_events: int = 5) -> float:
    """Accuracy on actors with a known country held out from training (split by
    a hash of the login, so it is stable across runs)."""
    labelled = rhythm_features(events, min_events).where(F.col("known_country").isNotNull())
    bucket = F.pmod(F.xxhash64("actor"), F.lit(1000)) < int(test_share * 1000)
    train, test = labelled.where(~bucket), labelled.where(bucket)
    model = fit_rhythm_country_model(train)
    scored = predict_countries(model, test)
    row = scored.agg(F.avg((F.col("predicted_country") == F.col("known_country")).cast("double")).alias("a")).first()
    return float(row["a"] or 0.0)
