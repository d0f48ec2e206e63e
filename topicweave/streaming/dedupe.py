"""Streaming removal of producer resends, exact for any order and any batches.

A message is dropped when an earlier one with the same payload lies at most a horizon before it, in the order of
(timestamp, partition, offset). A late message can only add to what is dropped, never take back. So the
messages and the dropped positions are two growing tables, and a batch decides about its own messages and
the stored ones within a horizon of them. Older payloads are never looked at, and the stream holds no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicweave.operators.scans import largest_before
from topicweave.schemas import POSITION
from topicweave.streaming.batch_table import BATCH, BatchTable, unseen

DAY_US = 86_400_000_000
MESSAGE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
ORDER = ["timestamp", "partition", "offset"]


class ResendFilter:
    """The kept messages under one folder; :meth:`take` is for ``foreachBatch``."""

    def __init__(self, spark: SparkSession, path: str, horizon_seconds: int = 3600):
        self.horizon_us = horizon_seconds * 1_000_000
        self.arrived = BatchTable(spark, f"{path}/messages", f"{MESSAGE}, day long", by=["day"])
        self.dropped = BatchTable(spark, f"{path}/dropped", "topic string, partition int, offset long")

    def take(self, batch: DataFrame, batch_id: int) -> None:
        at = F.unix_micros("timestamp")
        self.arrived.write(unseen(batch, batch_id, self.arrived).withColumn("day", F.floor(at / DAY_US).cast("long")), batch_id)
        mine = F.col(BATCH) == batch_id
        reach = F.sequence(*[F.floor((at + k * self.horizon_us) / DAY_US).cast("long") for k in (-1, 1)])
        days = [r[0] for r in self.arrived.read().filter(mine).select(F.explode(reach)).distinct().collect()]
        near = self.arrived.read(within=days).filter(
            (F.col(BATCH) <= batch_id) & (F.octet_length("value") > 0)).withColumn("payload", F.sha2("value", 256))
        touched = near.filter(mine).select("payload").distinct()
        copies = near.select("payload", *POSITION, "timestamp").join(touched, "payload", "left_semi")
        scanned = largest_before(copies, ["payload"], ORDER, F.floor(F.unix_micros("timestamp") / DAY_US), F.col("timestamp"), "previous")
        self.dropped.write(scanned.filter(
            F.unix_micros("timestamp") - F.unix_micros("previous") <= self.horizon_us), batch_id)

    def kept(self) -> DataFrame:
        gone = self.dropped.rows().distinct()
        return self.arrived.rows().drop("day").join(gone, POSITION, "left_anti").select("key", "value", *POSITION, "timestamp")
