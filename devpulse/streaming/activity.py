"""Streams over the event table that follow items and sessions.

Both keep what they need per item or session slot, so events may arrive in any order
and a stop and restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devpulse.operators.engagement import SESSION_GAP_SECONDS, session_pieces, sessions_of_pieces
from devpulse.operators.items import item_lifetimes, item_times
from devpulse.session import new_work_dir
from devpulse.streaming.queries import run_to_end
from devpulse.streaming.sources import table_stream


def start_stream_time_to_close(events: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Follow how long issues and pull requests stay open.

    The query's state holds the first opening and the closings of every item; a batch touches
    only the items it has events of.  Their new state is written to a folder of the batch,
    which a replay overwrites; ``read_time_to_close`` gives the last state of each item."""

    def write(batch: DataFrame, batch_id: int) -> None:
        item_lifetimes(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = item_times(events).writeStream.outputMode("update").foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.option("checkpointLocation", checkpoint).start()


def read_time_to_close(spark: SparkSession, path: str) -> DataFrame:
    """The last state of every item, open ones included."""
    item = ["repo", "event_type", "number"]
    state = ["opened_at", "closed_at", "hours_open"]
    last = F.max_by(F.struct(*state), "batch_id").alias("state")
    return spark.read.parquet(path).groupBy(*item).agg(last).select(*item, *[F.col(f"state.{c}").alias(c) for c in state])


def stream_time_to_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the event table to its end and return every item that was opened."""
    work = new_work_dir(spark, "time_to_close")
    events = table_stream(spark, tables_dir, "activity_events")
    run_to_end(start_stream_time_to_close(events, f"{work}/items", f"{work}/checkpoint", True))
    return read_time_to_close(spark, f"{work}/items")


def start_stream_work_sessions(
    events: DataFrame, path: str, checkpoint: str, gap_seconds: int = SESSION_GAP_SECONDS, available_now: bool = False
) -> StreamingQuery:
    """Keep the session pieces of every batch in a folder of its own, which a replay overwrites.
    Pieces add up, so ``read_stream_sessions`` gives the same sessions as the whole table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        session_pieces(batch, gap_seconds).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = events.writeStream.foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.option("checkpointLocation", checkpoint).start()


def read_stream_sessions(spark: SparkSession, path: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    return sessions_of_pieces(spark.read.parquet(path), gap_seconds)
