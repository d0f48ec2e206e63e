"""Synthetic tables generated as distributed jobs.

Every value is derived from a hash of ``(seed, row id, field)``, so the output does not
depend on how Spark partitions the work, and the same parameters always give the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicweave.functions.avro import with_avro_value
from topicweave.functions.network import long_to_ipv4
from topicweave.functions.timeparse import format_utc_time
from topicweave.operators.flows import prepared_ranges
from topicweave.schemas import NETFLOW

# Values the flow generator draws from: service ports, protocols and the record version.
FLOW_PORTS = [20, 21, 22, 23, 53, 80, 194, 443, 989, 990, 8080]
FLOW_PROTOCOLS = ["tcp", "udp", "icmp"]
FLOW_VERSION = 10

_HOST_BLOCK = 1 << 16


def uniform(seed: int, row_id: Column, field: str, modulus) -> Column:
    """Integer in [0, modulus) from a 64-bit hash of (seed, row id, field)."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), row_id.cast("bigint"), F.lit(field))
    return F.pmod(h, F.lit(modulus).cast("bigint"))


def host_bounds(ranges: DataFrame) -> DataFrame:
    """First and last host address of each distinct range.

    Up to /30 the network and broadcast addresses are left out; a /31 keeps both addresses
    and a /32 its single address.
    """
    r = prepared_ranges(ranges)
    lo = F.when(F.col("len") <= 30, F.col("first_int") + 1).otherwise(F.col("first_int"))
    hi = F.when(F.col("len") <= 30, F.col("last_int") - 1).otherwise(F.col("last_int"))
    return r.withColumn("lo", lo).withColumn("hi", hi).select("range_id", "cidr", "zone", "site", "lo", "hi")


def cidr_hosts(ranges: DataFrame, spread: int | None = None) -> DataFrame:
    """One row per (range, host address). An address in nested ranges appears once per range.

    Ranges are first cut into blocks of 65,536 addresses, the blocks are spread over the
    cluster, and each block is expanded locally, so a /8 never lands as one huge array in
    one task.
    """
    b = host_bounds(ranges)
    blocks = b.select(
        "range_id", "cidr", "zone", "hi",
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.lit(_HOST_BLOCK).cast("bigint"))).alias("block_lo"),
    )
    spread = spread or blocks.sparkSession.sparkContext.defaultParallelism
    hosts = blocks.repartition(spread).select(
        "range_id", "cidr", "zone",
        F.explode(F.sequence(F.col("block_lo"), F.least(F.col("block_lo") + (_HOST_BLOCK - 1), F.col("hi")))).alias(
            "host_int"
        ),
    )
    return hosts.select("range_id", "cidr", "zone", long_to_ipv4(F.col("host_int")).alias("host"), "host_int")


class HostPool:
    """All host entries of the ranges, numbered 0..size-1 in range_id order, without
    materialising them: a pick is resolved to its range by a small bucket table."""

    def __init__(self, ranges: DataFrame, buckets: int = 4096):
        b = host_bounds(ranges).withColumn("n", F.col("hi") - F.col("lo") + 1)
        w = Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        b = b.withColumn("cum_end", F.sum("n").over(w)).withColumn("cum_start", F.col("cum_end") - F.col("n"))
        self.size = int(b.agg(F.sum("n")).first()[0] or 0)
        if self.size <= 0:
            raise ValueError("the address ranges hold no host")
        self.width = max(1, math.ceil(self.size / buckets))
        # one row per (range, bucket it overlaps): at most buckets + 2 x ranges rows
        self.table = b.select(
            "range_id", "lo", "cum_start", "cum_end",
            F.explode(
                F.sequence(
                    F.floor(F.col("cum_start") / self.width).cast("bigint"),
                    F.floor((F.col("cum_end") - 1) / self.width).cast("bigint"),
                )
            ).alias("bucket"),
        )

    def pick(self, df: DataFrame, index: Column, prefix: str) -> DataFrame:
        """Add ``{prefix}range_id`` and ``{prefix}host`` for the pool entry at ``index``."""
        u = f"{prefix}_u"
        t = self.table.select(
            F.col("bucket").alias(f"{prefix}_bucket"),
            F.col("range_id").alias(f"{prefix}range_id"),
            F.col("lo").alias(f"{prefix}_lo"),
            F.col("cum_start").alias(f"{prefix}_cs"),
            F.col("cum_end").alias(f"{prefix}_ce"),
        )
        d = df.withColumn(u, index).withColumn(f"{prefix}_bucket", F.floor(F.col(u) / self.width).cast("bigint"))
        j = d.join(t, f"{prefix}_bucket").filter(
            (F.col(u) >= F.col(f"{prefix}_cs")) & (F.col(u) < F.col(f"{prefix}_ce"))
        )
        host = long_to_ipv4(F.col(f"{prefix}_lo") + F.col(u) - F.col(f"{prefix}_cs"))
        return j.withColumn(f"{prefix}host", host).drop(u, f"{prefix}_bucket", f"{prefix}_lo", f"{prefix}_cs",
                                                        f"{prefix}_ce")


def pick_hosts(spark: SparkSession, ranges: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """n independent picks, each pool entry equally likely (uniform over hosts, not ranges)."""
    pool = HostPool(ranges)
    ids = spark.range(n)
    picked = pool.pick(ids, uniform(seed, F.col("id"), "host", pool.size), "")
    return picked.select("id", F.col("range_id").cast("int").alias("range_id"), "host")


def netflow_records(
    spark: SparkSession,
    ranges: DataFrame,
    n: int = 10,
    cycles: int = 1,
    seed: int = 0,
    writer_id: str = "nfcol-synthetic",
    start: str = "2026-03-02 00:00:00",
) -> DataFrame:
    """``cycles`` repetitions of the same n flow records, with their bare Avro encoding.

    Row (cycle, id) comes from ``spark.range(n * cycles)``: no join is needed to repeat the
    set. ``timestamp_end`` is ``start`` plus ``id`` seconds plus a hashed fraction; start and
    arrival lie one second either side.
    """
    if cycles < 1:
        raise ValueError("cycles must be at least 1; use netflow_stream for an endless feed")
    base = spark.range(n * cycles).select(
        (F.col("id") / F.lit(n)).cast("int").alias("cycle"), F.pmod(F.col("id"), F.lit(n)).alias("id")
    )
    return _flow_fields(base, HostPool(ranges), seed, writer_id, start)


def netflow_stream(
    spark: SparkSession,
    ranges: DataFrame,
    n: int = 10,
    seed: int = 0,
    rows_per_second: int = 1000,
    writer_id: str = "nfcol-synthetic",
    start: str = "2026-03-02 00:00:00",
) -> DataFrame:
    """Endless feed that repeats the same n records: a rate stream with ``id = value mod n``."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    base = rate.select(
        (F.col("value") / F.lit(n)).cast("int").alias("cycle"), F.pmod(F.col("value"), F.lit(n)).alias("id")
    )
    return _flow_fields(base, HostPool(ranges), seed, writer_id, start)


def _flow_fields(base: DataFrame, pool: HostPool, seed: int, writer_id: str, start: str) -> DataFrame:
    rid = F.col("id")
    d = base
    for field in ("peer_ip_src", "ip_src", "ip_dst"):
        d = pool.pick(d, uniform(seed, rid, field, pool.size), f"{field}_").withColumnRenamed(f"{field}_host", field)
        d = d.drop(f"{field}_range_id")
    ports = F.array(*[F.lit(p).cast("bigint") for p in FLOW_PORTS])
    protos = F.array(*[F.lit(p) for p in FLOW_PROTOCOLS])
    micros = rid * F.lit(1_000_000) + uniform(seed, rid, "fraction", 1_000_000)
    d = d.withColumn("_micros", micros).withColumn(
        "_t_end", F.expr(f"timestampadd(MICROSECOND, _micros, cast('{start}' as timestamp_ntz))")
    )
    t_end = F.col("_t_end")
    d = d.select(
        "cycle",
        "id",
        F.lit("purge").alias("event_type"),
        "peer_ip_src",
        "ip_src",
        "ip_dst",
        F.element_at(ports, (uniform(seed, rid, "port_src", len(FLOW_PORTS)) + 1).cast("int")).alias("port_src"),
        F.element_at(ports, (uniform(seed, rid, "port_dst", len(FLOW_PORTS)) + 1).cast("int")).alias("port_dst"),
        uniform(seed, rid, "tcp_flags", 256).alias("tcp_flags"),
        F.element_at(protos, (uniform(seed, rid, "ip_proto", len(FLOW_PROTOCOLS)) + 1).cast("int")).alias("ip_proto"),
        format_utc_time(F.expr("timestampadd(SECOND, -1, _t_end)")).alias("timestamp_start"),
        format_utc_time(t_end).alias("timestamp_end"),
        format_utc_time(F.expr("timestampadd(SECOND, 1, _t_end)")).alias("timestamp_arrival"),
        rid.cast("bigint").alias("export_proto_seqno"),
        F.lit(FLOW_VERSION).cast("bigint").alias("export_proto_version"),
        (uniform(seed, rid, "packets", 100) + 1).alias("packets"),
        F.lit(1).cast("bigint").alias("flows"),
        (uniform(seed, rid, "bytes", 1000) + 1).alias("bytes"),
        F.lit(writer_id).alias("writer_id"),
    )
    return with_avro_value(d, NETFLOW)


def random_letters(spark: SparkSession, n: int, seed: int = 0, length: int = 10) -> DataFrame:
    """n messages of ``length`` random capital letters (``id, value``)."""
    letters = [F.char(F.lit(65) + uniform(seed, F.col("id"), f"c{i}", 26)) for i in range(length)]
    return spark.range(n).select("id", F.concat(*letters).alias("value"))


def next_text_messages(taken: DataFrame, topic: str, n: int | None = None, seed: int = 0, length: int = 10) -> DataFrame:
    """New messages of random letters with the positions that follow those ``taken`` in the topic.

    ``id, topic, partition, offset, value``. Message ``i`` goes to the topic's partition ``i`` modulo their
    number, so each offset follows from the id alone and no partition gets a gap, without counting or
    sorting the messages. Without ``n``, there are as many as the topic has positions. A topic without messages
    gets partition 0 from offset 0. Only one row per partition reaches the driver.
    """
    spark = taken.sparkSession
    positions = taken.filter(F.col("topic") == topic).select("partition", "offset")
    if n is None:
        n = positions.distinct().count()
    ends = positions.groupBy("partition").agg(F.max("offset") + 1).orderBy("partition").collect() or [(0, 0)]
    turns = spark.createDataFrame([(i, *end) for i, end in enumerate(ends)], "turn long, partition int, first long")
    return random_letters(spark, n, seed, length).withColumn("turn", F.col("id") % len(ends)).join(turns, "turn").select(
        "id", F.lit(topic).alias("topic"), "partition",
        (F.col("first") + F.floor(F.col("id") / len(ends)).cast("long")).alias("offset"),
        F.encode("value", "UTF-8").alias("value"))
