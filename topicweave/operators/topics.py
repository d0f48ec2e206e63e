"""Topic-level reports: rendering, landing summary, throughput, sizes, order, backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicweave.functions.text import render_message
from topicweave.functions.timeparse import seconds_between, truncate_utc, utc_date_of_timestamp
from topicweave.operators.scans import largest_before
from topicweave.schemas import POSITION
from topicweave.sources.topics import dedupe_positions


def payload_text(messages: DataFrame) -> DataFrame:
    """``value string``: payload bytes as text, unchanged even when not valid UTF-8."""
    return messages.select(F.col("value").cast("string").alias("value"))


def rendered_messages(messages: DataFrame) -> DataFrame:
    """Position and one text line per message: 'topic:partition:offset: key=K value=V'."""
    return messages.select(
        *POSITION,
        render_message(F.col("topic"), F.col("partition"), F.col("offset"), F.col("key"), F.col("value")).alias("line"),
    )


def landing_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: distinct offsets, offset range and time range."""
    return messages.groupBy("topic", "partition").agg(
        F.countDistinct("offset").alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def throughput_minutes(messages: DataFrame) -> DataFrame:
    """Messages, payload bytes and null payloads per topic partition and UTC minute."""
    m = dedupe_positions(
        messages.select(
            *POSITION,
            truncate_utc(F.col("timestamp"), 60).alias("minute"),
            F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("size"),
            F.col("value").isNull().alias("is_null"),
        )
    )
    return m.groupBy("topic", "partition", "minute").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("size").alias("payload_bytes"),
        F.sum(F.col("is_null").cast("bigint")).alias("null_payloads"),
    )


def size_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Non-null payload count, p50, p95, p99 and largest size per topic."""
    m = dedupe_positions(
        messages.filter(F.col("value").isNotNull()).select(
            *POSITION, F.octet_length("value").cast("bigint").alias("size")
        )
    )
    q = F.percentile_approx("size", [0.5, 0.95, 0.99], accuracy)
    return (
        m.groupBy("topic")
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"), F.max("size").alias("max_bytes"))
        .select("topic", "messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                F.col("q")[2].alias("p99"), "max_bytes")
    )


def time_disorder(messages: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """How far message times step back within each partition, in offset order.

    A message is out of order when its timestamp is earlier than the largest timestamp at a
    lower offset. The running maximum is computed as a parallel prefix scan: offsets are cut
    into blocks, each block's maximum is combined with the maxima of the blocks before it
    (a window over one row per block), and a window inside each block finishes the scan, so
    no task has to hold a whole partition.
    """
    m = (
        messages.select(*POSITION, "timestamp")
        .withColumn("block", F.floor(F.col("offset") / F.lit(block_size)).cast("bigint"))
        .repartition("topic", "partition", "block")
        .dropDuplicates(["topic", "partition", "block", "offset"])
    )
    blocks = m.groupBy("topic", "partition", "block").agg(F.max("timestamp").alias("block_max"))
    wb = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prior = blocks.withColumn("prior_max", F.max("block_max").over(wb)).select(
        "topic", "partition", "block", "prior_max"
    )
    w = Window.partitionBy("topic", "partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    scanned = m.withColumn("in_block_max", F.max("timestamp").over(w)).join(
        prior, ["topic", "partition", "block"], "left"
    )
    earlier_max = F.greatest(F.col("in_block_max"), F.col("prior_max"))
    step = F.when(F.col("timestamp") < earlier_max, seconds_between(earlier_max, F.col("timestamp")))
    return (
        scanned.withColumn("step", step)
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count("step").alias("out_of_order"),
            F.coalesce(F.max("step"), F.lit(0.0)).alias("max_step_back_seconds"),
        )
    )


def partition_bounds(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): smallest offset present and one past the largest."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest_offset"), (F.max("offset") + 1).alias("end_offset")
    )


def reader_positions(commits: DataFrame) -> DataFrame:
    """Latest committed position per (reader, topic, partition): largest commit time, ties to
    the larger offset."""
    return commits.groupBy("reader", "topic", "partition").agg(
        F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias("position")
    )


def backlog(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """End offset, committed position and lag per reader and partition of each topic it reads.

    Every partition of a topic is listed for each reader that committed on the topic at
    least once; commits for partitions absent from the topic tables are ignored.
    """
    bounds = partition_bounds(messages)
    known = commits.join(bounds.select("topic", "partition"), ["topic", "partition"], "left_semi")
    positions = reader_positions(known)
    readers = known.select("reader", "topic").distinct()
    return (
        readers.join(bounds, "topic")
        .join(positions, ["reader", "topic", "partition"], "left")
        .select("reader", "topic", "partition", "end_offset", "position",
                (F.col("end_offset") - F.col("position")).alias("lag"))
    )


def retention_gaps(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Readers whose committed position lies before the oldest retained offset."""
    bounds = partition_bounds(messages)
    positions = reader_positions(commits.join(bounds.select("topic", "partition"), ["topic", "partition"], "left_semi"))
    return (
        positions.join(bounds, ["topic", "partition"])
        .filter(F.col("position") < F.col("earliest_offset"))
        .select("reader", "topic", "partition", "position", "earliest_offset",
                (F.col("earliest_offset") - F.col("position")).alias("lost"))
    )


def reader_rewinds(commits: DataFrame) -> DataFrame:
    """Commits whose position is smaller than the commit just before it."""
    c = commits.select("reader", "topic", "partition", "next_offset", "committed_at").dropDuplicates()
    w = Window.partitionBy("reader", "topic", "partition").orderBy("committed_at", "next_offset")
    return (
        c.withColumn("previous_offset", F.lag("next_offset").over(w))
        .filter(F.col("next_offset") < F.col("previous_offset"))
        .select("reader", "topic", "partition", "committed_at", "previous_offset", "next_offset",
                (F.col("previous_offset") - F.col("next_offset")).alias("rewound"))
    )


def archive_rows(messages: DataFrame) -> DataFrame:
    """Envelope columns plus the UTC ``date`` of the message time, for a partitioned archive."""
    return messages.withColumn("date", utc_date_of_timestamp(F.col("timestamp")))


def payload_dedupe(messages: DataFrame, horizon_seconds: int = 3600, block_seconds: int = 86400) -> DataFrame:
    """Drop a message when the previous message with the same payload, in (timestamp,
    partition, offset) order, is at most ``horizon_seconds`` older. Null and empty payloads
    pass through.

    A payload resent very often must not sort in one task, so message times are cut into
    blocks: the previous copy comes from a window inside the (payload, block) group, and
    for the first copy of a block from the latest copy of the earlier blocks (a window over
    one row per block). The payload is grouped by its 64-bit hash together with the bytes,
    so equal payloads always meet and the shuffle key stays small.
    """
    m = dedupe_positions(messages.select("key", "value", *POSITION, "timestamp"))
    passthrough = m.filter(F.col("value").isNull() | (F.octet_length("value") == 0))
    keyed = m.filter(F.col("value").isNotNull() & (F.octet_length("value") > 0)).withColumn(
        "h", F.xxhash64("value")
    ).withColumn("block", F.floor(F.unix_micros("timestamp") / F.lit(block_seconds * 1_000_000)).cast("bigint"))
    group = ["h", "value"]
    w = Window.partitionBy(*group, "block").orderBy("timestamp", "partition", "offset")
    blocks = keyed.groupBy(*group, "block").agg(F.max("timestamp").alias("block_last"))
    wb = Window.partitionBy(*group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prior = blocks.withColumn("prior_last", F.max("block_last").over(wb)).select(*group, "block", "prior_last")
    prev = F.coalesce(F.lag("timestamp").over(w), F.col("prior_last"))
    kept = (
        keyed.join(prior, [*group, "block"], "left")
        .withColumn("prev", prev)
        .filter(F.col("prev").isNull() | (seconds_between(F.col("timestamp"), F.col("prev")) > F.lit(float(horizon_seconds))))
    )
    return passthrough.unionByName(kept.select(*passthrough.columns)).select("key", "value", *POSITION, "timestamp")


def delivery_delay(messages: DataFrame, commits: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Per reader and partition: its messages, those not read yet, and how long the others waited.

    A reader has read a message from its first commit with a position beyond it, so the commits that raise its
    position split the offsets into stretches, each with one reading time. The positions of all readers
    cut a partition into segments, and one pass over the messages counts and sums each of them. Only these
    sums, not the messages, then meet the readers. Neither a partition nor a log is scanned in one task.
    """
    partition, start = ["topic", "partition"], -(1 << 63)
    reader = ["reader", *partition]
    log = commits.groupBy(*reader, "committed_at").agg(F.max("next_offset").alias("next_offset"))
    day = F.floor(F.unix_micros("committed_at") / 86_400_000_000)
    raised = (
        largest_before(log, reader, ["committed_at"], day, F.col("next_offset"), "reached")
        .filter("reached IS NULL OR next_offset > reached")
        .select(*reader, F.coalesce("reached", F.lit(start)).alias("low"), F.col("next_offset").alias("high"), "committed_at")
    )

    block = F.floor(F.col("offset") / block_size).cast("long")
    rows = messages.select(*POSITION, "timestamp").repartition(*partition, block).distinct()
    cuts = raised.select(*partition, F.col("high").alias("offset")).distinct().withColumn("cut", F.col("offset"))
    placed = largest_before(
        rows.withColumn("cut", F.lit(None).cast("long")).unionByName(cuts, allowMissingColumns=True)
        .withColumn("is_message", F.col("cut").isNull()),  # a cut comes before the message at its offset
        partition, ["offset", "is_message"], block, F.col("cut"), "segment")
    micros = F.unix_micros("timestamp")
    segments = placed.filter("is_message").groupBy(*partition, F.coalesce("segment", F.lit(start)).alias("low")).agg(
        F.count("*").alias("messages"), F.sum(micros.cast("decimal(19,0)")).alias("sent"), F.min(micros).alias("first_sent"))

    stretch = F.struct("low", "high", "committed_at")
    asked = segments.join(raised.select(*reader).distinct(), partition)
    met = largest_before(
        asked.withColumn("of", F.lit(1)).unionByName(
            raised.select(*reader, "low", stretch.alias("stretch"), F.lit(0).alias("of")), allowMissingColumns=True),
        reader, ["low", "of"], F.floor(F.col("low") / block_size).cast("long"), F.col("stretch"), "read").filter("of = 1")
    seen = F.col("low") < F.col("read.high")
    read_at = F.unix_micros("read.committed_at")
    waited = F.when(seen, F.col("messages").cast("decimal(18,0)") * read_at.cast("decimal(19,0)") - F.col("sent"))
    read = F.sum(F.when(seen, F.col("messages")))
    return met.groupBy(*reader).agg(
        F.sum("messages").alias("messages"),
        F.sum(F.when(seen, 0).otherwise(F.col("messages"))).alias("unread"),
        (F.sum(waited).cast("double") / read / 1e6).alias("avg_delay_seconds"),
        (F.max(F.when(seen, read_at - F.col("first_sent"))) / 1e6).alias("max_delay_seconds"))
