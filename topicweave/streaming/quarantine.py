"""Invoice messages in two tables, line items and a quarantine, and the repair of quarantined ones.

Both tables keep the position of every message. A message belongs to the quarantine until it has line items, so
one write moves it over, and no failure can leave it in both tables or in neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicweave.functions.invoice_json import with_invoice, with_reject_reason
from topicweave.functions.json_repair import repaired_json
from topicweave.operators.invoices import numbered_lines
from topicweave.schemas import INVOICE, POSITION
from topicweave.streaming.batch_table import BATCH, BatchTable, unseen
from topicweave.streaming.runner import Trigger, start_stream

LINE = ("topic string, partition int, offset long, line int, InvoiceNumber string, CreatedTime long, StoreID string, "
        "PosID string, CustomerType string, PaymentMethod string, DeliveryType string, City string, State string, "
        "PinCode string, ItemCode string, ItemDescription string, ItemPrice double, ItemQty int, TotalValue double")
REJECTED = "topic string, partition int, offset long, reason string, value binary"
HOPELESS = ("null_payload", "malformed")  # no repair applies to these


class InvoiceTables:
    """The line items and the quarantine under one folder; ``origin`` tells who wrote a row."""

    def __init__(self, spark: SparkSession, path: str):
        self.lines = BatchTable(spark, f"{path}/lines", f"origin string, {LINE}", by=["origin"])
        self.rejected = BatchTable(spark, f"{path}/quarantine", f"origin string, {REJECTED}", by=["origin"])

    def _write(self, judged: DataFrame, origin: str) -> None:
        """Write judged messages of ``batch, topic, partition, offset, value, reason, original`` to the table they belong to."""
        placed = judged.withColumn("origin", F.lit(origin))
        self.lines.write_batches(numbered_lines(with_invoice(placed.filter("reason IS NULL")), "origin", BATCH))
        self.rejected.write_batches(placed.filter("reason IS NOT NULL").withColumn("value", F.col("original")))

    def quarantined(self) -> DataFrame:
        """Messages without line items, with the reason of the last judgement."""
        moved = self.lines.read(within=["repair"]).select(*POSITION).distinct()
        again = self.rejected.read(within=["repair"]).select(*POSITION, F.col("reason").alias("last_reason"))
        return self.rejected.read(within=["stream"]).join(moved, POSITION, "left_anti").join(again, POSITION, "left").select(
            *POSITION, F.coalesce("last_reason", "reason").alias("reason"), "value")

    def messages(self, rejected_only: bool = False) -> DataFrame:
        """Both tables together: line items counted from 1, quarantined messages as line 0.

        ``rejected_only`` leaves out what the stream delivered at once.
        """
        lines = self.lines.read(within=["repair"] if rejected_only else None).drop("origin", BATCH)
        everything = lines.unionByName(self.quarantined().withColumn("line", F.lit(0)), allowMissingColumns=True)
        return everything.select(*lines.columns[:4], "reason", "value", *lines.columns[4:])

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Judge a batch once and write it; positions that earlier batches hold are left out."""
        fresh = unseen(batch.select(*POSITION, "value"), batch_id, self.lines, self.rejected, within=["stream"])
        judged = with_reject_reason(fresh).select(
            "*", F.col("value").alias("original"), F.lit(batch_id).cast("long").alias(BATCH)).persist()
        try:
            self._write(judged, "stream")
        finally:
            judged.unpersist()

    def repair(self) -> None:
        """Mend every message that the stream rejected, judge it again, and deliver those that pass.

        The result follows from the stream's own rows alone and replaces that of the repair before, so running
        it again, also after a failure or with better repairs, delivers nothing twice.
        """
        waiting = self.rejected.read(within=["stream"]).select(BATCH, *POSITION, "reason", F.col("value").alias("original"))
        hopeless = waiting.filter(F.col("reason").isin(*HOPELESS)).withColumn("value", F.col("original"))
        mended = F.coalesce(F.encode(repaired_json(F.col("original"), INVOICE), "UTF-8"), F.col("original"))
        others = waiting.filter(~F.col("reason").isin(*HOPELESS)).drop("reason").withColumn("value", mended)
        judged = with_reject_reason(others).unionByName(hopeless).persist()
        try:
            self._write(judged, "repair")
        finally:
            judged.unpersist()


def invoice_tables_stream(messages: DataFrame, tables: InvoiceTables, checkpoint: str, trigger: Trigger | None = None,
                          name: str = "invoice_quarantine_stream") -> StreamingQuery:
    """Bring every invoice message into exactly one of the two tables."""
    return start_stream(messages.select(*POSITION, "value"), name=name, checkpoint=checkpoint, trigger=trigger,
                        foreach_batch=tables.take)
