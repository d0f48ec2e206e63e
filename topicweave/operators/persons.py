"""Person records (nullable id and first name) decoded from bare Avro datums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicweave.functions.avro import avro_decode
from topicweave.operators.scans import largest_before, running_sum
from topicweave.schemas import PERSON, POSITION
from topicweave.sources.topics import dedupe_positions


def person_rows(messages: DataFrame, mode: str = "PERMISSIVE", dedupe: bool = True) -> DataFrame:
    """Position, ``id`` and ``firstname`` per message; null for a null branch or payload."""
    m = messages.select(*POSITION, "timestamp", "value")
    return avro_decode(dedupe_positions(m) if dedupe else m, PERSON, mode=mode).select(*POSITION, "timestamp", "id", "firstname")


def latest_by_id(persons: DataFrame) -> DataFrame:
    """Latest first name per id (largest timestamp, then partition, then offset), the
    number of messages and the number of distinct non-null names."""
    order = F.struct("timestamp", "partition", "offset")
    return (
        persons.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max_by("firstname", order).alias("firstname"),
            F.count(F.lit(1)).alias("updates"),
            F.countDistinct("firstname").alias("names"),
        )
    )


def person_versions(persons: DataFrame) -> DataFrame:
    """Mergeable per-id state from decoded persons: the latest message's name and position,
    the message count and the set of distinct non-null names."""
    order = F.struct("timestamp", "partition", "offset")
    return (
        persons.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max_by(F.struct(F.col("firstname"), order.alias("order")), order).alias("latest"),
            F.count(F.lit(1)).alias("updates"),
            F.collect_set("firstname").alias("name_set"),
        )
    )


def merge_person_versions(state: DataFrame) -> DataFrame:
    """Merge rows of :func:`person_versions` per id (associative; inputs must not share a
    message position). A person's name set is bounded by the names it was ever sent with."""
    return state.groupBy("id").agg(
        F.max_by("latest", F.col("latest.order")).alias("latest"),
        F.sum("updates").alias("updates"),
        F.array_distinct(F.flatten(F.collect_list("name_set"))).alias("name_set"),
    )


def latest_by_id_table(state: DataFrame) -> DataFrame:
    """The report columns from merged per-id state."""
    return state.select(
        "id", F.col("latest.firstname").alias("firstname"), "updates", F.size("name_set").cast("bigint").alias("names")
    )


NAME_VERSION = "id int, version int, firstname string, valid_from timestamp, valid_to timestamp, messages long"


def name_history(persons: DataFrame, block_seconds: int = 86_400) -> DataFrame:
    """Each id's names in the order of its messages, runs of one name together, with the time each was valid.

    Rows repeating a position count once and rows without id are left out. A run's number is the number of
    changes up to it. Both the message before and that number come from scans over stretches of time, so
    an id with very many messages spreads over many tasks.
    """
    order = ["timestamp", "partition", "offset"]
    said = persons.filter("id IS NOT NULL").select("id", "firstname", *order).distinct()
    block = F.floor(F.unix_micros("timestamp") / (block_seconds * 1_000_000))
    place = F.struct(*order, "firstname")
    changes = largest_before(said, ["id"], order, block, place, "previous").withColumn(
        "changed", (F.col("previous").isNull() | ~F.col("firstname").eqNullSafe(F.col("previous.firstname"))).cast("long"))
    numbered = running_sum(changes, ["id"], order, block, F.col("changed"), "version")
    runs = numbered.groupBy("id", "version").agg(
        F.first("firstname").alias("firstname"), F.min("timestamp").alias("valid_from"), F.count("*").alias("messages"))
    following = runs.select("id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return runs.join(following, ["id", "version"], "left").select(
        "id", F.col("version").cast("int").alias("version"), "firstname", "valid_from", "valid_to", "messages")
