"""Exactly-once micro-batch sinks.

A ledger is a day-partitioned Parquet folder of rows keyed by their message
position (topic, partition, offset).  Each micro-batch appends only rows whose
key the ledger lacks on the batch's days, so a replayed batch (after a stop
between the write and the checkpoint commit) adds nothing.  The ledger is the
sink's state: it needs no in-memory state store and survives any restart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.sources.topic import path_exists

POSITION = ["topic", "partition", "offset"]


def batch_days(rows: DataFrame, day_col: str) -> list[dt.date]:
    return sorted(r[0] for r in rows.select(day_col).distinct().collect() if r[0] is not None)


def append_new_positions(batch: DataFrame, ledger_path: str, day_col: str = "day") -> DataFrame:
    """Append the batch rows whose position the ledger lacks; returns them."""
    spark = batch.sparkSession
    rows = batch.distinct().checkpoint()
    days = batch_days(rows, day_col)
    if path_exists(spark, ledger_path) and days:
        seen = (
            spark.read.schema(rows.schema)
            .parquet(ledger_path)
            .where(F.col(day_col).isin(days))
            .select(day_col, *POSITION)
        )
        rows = rows.join(seen, [day_col, *POSITION], "left_anti").checkpoint()
    rows.write.mode("append").partitionBy(day_col).parquet(ledger_path)
    return rows


def read_ledger(spark, ledger_path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(ledger_path)
