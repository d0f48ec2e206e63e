"""Replay an archived topic into another one in time order, at a steady rate."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicweave.operators.numbering import number_rows
from topicweave.schemas import POSITION
from topicweave.session import path_exists
from topicweave.streaming.runner import start_stream


def replay_schedule(messages: DataFrame, path: str) -> DataFrame:
    """``seq, key, value``: all messages numbered by time, partition and offset, repeated positions once.

    The schedule is written to ``path`` once. A later call reads it, so a restarted replay goes on with the
    same numbers even if the archive has grown.
    """
    spark = messages.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        once = messages.select("timestamp", *POSITION, "key", "value").dropDuplicates(POSITION)
        number_rows(once, "timestamp", "partition", "offset", "topic").select("seq", "key", "value").write.mode(
            "overwrite").parquet(path)
    return spark.read.schema("seq long, key binary, value binary").parquet(path)


def as_topic_messages(scheduled: DataFrame, topic: str, partitions: int) -> DataFrame:
    """Deal the schedule over the topic's partitions in turn: ``seq`` is ``offset * partitions + partition``."""
    return scheduled.select(
        "key", "value", F.lit(topic).alias("topic"), (F.col("seq") % partitions).cast("int").alias("partition"),
        F.floor(F.col("seq") / partitions).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))


def replay_stream(schedule: DataFrame, send: Callable[[DataFrame, int], None], checkpoint: str, rate: int = 100_000,
                  name: str = "topic_replay_rate") -> StreamingQuery:
    """Every second, hand the next ``rate`` messages of the schedule to ``send(messages, second)``.

    Batch ``k`` of the stream is second ``k``, and the checkpoint keeps count, so a restart goes on with
    the first second not sent completely. No message leaves before its second, counted from the start or
    restart. If sending takes longer than a second, the replay is slower, never in bursts. A ``send`` that
    replaces the rows of a second that it was given before delivers exactly once.
    """
    began: list[float] = []

    def release(_: DataFrame, second: int) -> None:
        began or began.append(time.monotonic() - second)
        time.sleep(max(0.0, began[0] + second - time.monotonic()))
        send(schedule.filter((F.col("seq") >= second * rate) & (F.col("seq") < (second + 1) * rate)), second)

    ticks = schedule.sparkSession.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
    return start_stream(ticks, name=name, checkpoint=checkpoint, trigger={"processingTime": "1 second"}, foreach_batch=release)


def run_until_second(query: StreamingQuery, second: int) -> None:
    """Wait until a replay has sent this second, then stop it; a failure inside the query is raised here."""
    try:
        while not query.awaitTermination(0.2):
            done = query.lastProgress
            if done is not None and done["batchId"] >= second:
                return
    finally:
        query.stop()
