"""Sums per key and time window that are held back until their time has passed, and updated by late rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from topicweave.schemas import POSITION
from topicweave.streaming.batch_table import BATCH, BatchTable, unseen

DAY_US = 86_400_000_000


class HeldWindows:
    """Windows under one folder. A micro-batch adds its own sums, so its work grows with the batch alone.

    ``measure`` turns messages into ``key columns, window_start, event_time`` and the columns to sum. A window
    appears in the result once the latest event time has passed its end by ``delay_seconds``, or when
    :meth:`close` ends a run. From then on every batch that adds to it writes its new sums.
    """

    def __init__(self, spark: SparkSession, path: str, measure: Callable[[DataFrame], DataFrame], schema: StructType,
                 key: str, seconds: int, delay_seconds: int):
        self.measure, self.key, self.schema = measure, key, schema
        self.sums = [f.name for f in schema.fields if f.name not in (key, "window_start")]
        self.wait_us = (seconds + delay_seconds) * 1_000_000
        self.positions = BatchTable(spark, f"{path}/positions", "topic string, partition int, offset long")
        by_day = StructType([*schema.fields, StructField("day", LongType())])
        self.parts, self.shown = (BatchTable(spark, f"{path}/{name}", by_day, by=["day"]) for name in ("parts", "windows"))
        self.clock = BatchTable(spark, f"{path}/clock", "latest long")

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key, "window_start").agg(*[F.sum(c).alias(c) for c in self.sums])

    def take(self, messages: DataFrame, batch_id: int) -> None:
        """Add a batch of messages; positions that came before count once. Use it with ``foreachBatch``."""
        fresh = unseen(messages, batch_id, self.positions).persist()
        try:
            self.positions.write(fresh.select(*POSITION), batch_id)
            measured = self.measure(fresh).persist()
            day = F.floor(F.unix_micros("window_start") / DAY_US).cast("long")
            self.parts.write(self._summed(measured).withColumn("day", day), batch_id)
            before = self.clock.read(before=batch_id).agg(F.max("latest")).first()[0]
            latest = F.max(F.unix_micros("event_time"))  # in microseconds, as Python has no times after the year 9999
            self.clock.write(measured.agg(F.greatest(latest, F.lit(before).cast("long")).alias("latest")), batch_id)
            measured.unpersist()
        finally:
            fresh.unpersist()
        self._show(batch_id, self.clock.read().filter(F.col(BATCH) <= batch_id).agg(F.max("latest")).first()[0], before)

    def _show(self, batch_id: int, now: int | None, before: int | None, last: bool = False) -> None:
        """Write the windows that are due and not shown yet, and those shown ones that this batch has changed.

        Only the days that the batch touches are read, and those whose time has come since the batch before.
        """
        mine = F.col(BATCH) == batch_id
        touched = {r.day for r in self.parts.read().filter(mine).select("day").distinct().collect()}
        low, high = (None if time is None else (time - self.wait_us) // DAY_US for time in (before, now))
        came = lambda day: (low is None or day >= low) and (last or high is not None and day <= high)
        days = [d for d in map(int, self.parts.folders()) if d in touched or came(d)]
        due = F.lit(last) | (F.unix_micros("window_start") <= (0 if now is None else max(now - self.wait_us, -(1 << 63))))
        keys, number = [self.key, "window_start"], 2 * batch_id + last  # what close() writes comes between two batches
        shown = self.shown.read(before=number, within=days).select(*keys).distinct().withColumn("shown", F.lit(True))
        windows = self.parts.read(within=days).filter(F.col(BATCH) <= batch_id).groupBy(*keys, "day").agg(
            F.max(mine).alias("changed"), *[F.sum(c).alias(c) for c in self.sums]).join(shown, keys, "left")
        self.shown.write(windows.filter(F.when(F.col("shown"), F.col("changed")).otherwise(due)), number)

    def close(self) -> None:
        """Show the windows that still wait, because the input has ended for now."""
        last = self.clock.read().agg(F.max(BATCH), F.max("latest")).first()
        if last[0] is not None:
            self._show(last[0], last[1], last[1], last=True)

    def windows(self) -> DataFrame:
        return self.shown.latest(self.key, "window_start").drop("day")
