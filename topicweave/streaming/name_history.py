"""A table of every name that each person has had, kept up to date by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicweave.functions.avro import avro_decode
from topicweave.operators.persons import NAME_VERSION, name_history
from topicweave.schemas import PERSON, POSITION
from topicweave.streaming.batch_table import BatchTable
from topicweave.streaming.runner import Trigger, start_stream

SAID = "id int, firstname string, timestamp timestamp, partition int, offset long, part int"
PARTS = 64


def name_history_table(messages: DataFrame, path: str) -> BatchTable:
    """The table that :func:`name_history_stream` writes; ``latest("id")`` gives the history as it stands."""
    return BatchTable(messages.sparkSession, path, NAME_VERSION)


def name_history_stream(messages: DataFrame, history: str, said: str, checkpoint: str, trigger: Trigger | None = None,
                        name: str = "person_name_history") -> StreamingQuery:
    """Work out the history anew for the ids of each batch, and write those ids only.

    Every decoded message is kept in the table ``said``, in folders by id, because a late one can split a run of
    equal names or join two. A batch reads the messages of its own ids from there. Messages that repeat a
    position change nothing, so neither does the same input again.
    """
    spark = messages.sparkSession
    table = name_history_table(messages, history)
    stored = BatchTable(spark, said, SAID, by=["part"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        stored.write(batch.withColumn("part", F.pmod(F.hash("id"), F.lit(PARTS))), batch_id)
        arrived = stored.read().filter(F.col("batch") == batch_id).select("id", "part").distinct()
        parts = [r.part for r in arrived.select("part").distinct().collect()]  # at most PARTS
        known = stored.read(within=parts).filter(F.col("batch") <= batch_id)
        table.write(name_history(known.join(arrived.select("id"), "id", "left_semi")), batch_id)

    persons = avro_decode(messages.select(*POSITION, "timestamp", "value"), PERSON, mode="PERMISSIVE").filter("id IS NOT NULL")
    return start_stream(persons, name=name, checkpoint=checkpoint, trigger=trigger, foreach_batch=merge)
