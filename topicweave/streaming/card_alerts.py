"""Streaming alerts on loyalty cards that are used in two stores within a short time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicweave.operators.cards import ALERT, PURCHASE, PURCHASE_FIELDS, purchases, store_changes, time_slot
from topicweave.operators.invoices import parsed_invoices
from topicweave.streaming.batch_table import BatchTable
from topicweave.streaming.runner import Trigger, start_stream

SLOTS_PER_FOLDER = 48  # of half an hour: a day
MOST_FOLDERS = 1_000


def card_misuse_stream(messages: DataFrame, alerts: str, history: str, checkpoint: str, gap_ms: int = 1_800_000,
                       trigger: Trigger | None = None, name: str = "card_misuse_alerts") -> StreamingQuery:
    """Append an alert as soon as both of its messages have arrived, however late either of them is.

    Every purchase is kept in the table ``history``, in folders by time. A batch drops the purchases it
    finds there already, and compares the others with each other and with the stored ones of the same time.
    So a repeated message, in this or a later run, adds nothing, and the stream itself needs no state. A batch
    with purchases from more than a thousand folders reads the whole history.
    """
    if gap_ms < 1:
        raise ValueError("gap_ms must be at least 1")
    spark = messages.sparkSession
    found = BatchTable(spark, alerts, ALERT)
    stored = BatchTable(spark, history, PURCHASE + ", folder long", by=["folder"])
    slot = time_slot(F.col("CreatedTime"), gap_ms)

    def folder(slot):
        return F.floor(slot / SLOTS_PER_FOLDER).cast("long")

    def match(batch: DataFrame, batch_id: int) -> None:
        arrived = purchases(batch).withColumn("folder", folder(slot)).persist()
        try:
            near = arrived.select(F.explode(F.array(*[folder(slot + k) for k in (-1, 0, 1)])).alias("folder")).distinct()
            folders = [r.folder for r in near.limit(MOST_FOLDERS + 1).collect()]
            known = stored.read(before=batch_id, within=folders if len(folders) <= MOST_FOLDERS else None)
            stored.write(arrived.join(known, PURCHASE_FIELDS, "left_anti"), batch_id)
        finally:
            arrived.unpersist()
        written = stored.read(within=folders if len(folders) <= MOST_FOLDERS else None)
        new = written.filter(F.col("batch") == batch_id).select(*PURCHASE_FIELDS)
        found.write(store_changes(new, written.filter(F.col("batch") < batch_id), gap_ms), batch_id)

    return start_stream(parsed_invoices(messages, dedupe=False), name=name, checkpoint=checkpoint, trigger=trigger,
                        foreach_batch=match)
