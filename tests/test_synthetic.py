"""Synthetic tables: host expansion, uniform picks and generated flow records."""

import ipaddress
import re
from collections import Counter

from pyspark.sql import functions as F

from topicweave.functions.avro import avro_decode
from topicweave.operators import synthetic as ops
from topicweave.schemas import ADDRESS_RANGE, NETFLOW, NETFLOW_FIELDS

RANGES = [
    (1, "10.0.0.0/28", "internal", "a"),
    (2, "10.0.0.8/30", "internal", "b"),
    (3, "10.0.1.0/31", "internal", "c"),
    (4, "10.0.1.7/32", "external", "d"),
    (2, "10.0.0.8/30", "internal", "b"),
]


def python_hosts(cidr):
    net = ipaddress.IPv4Network(cidr)
    if net.prefixlen >= 31:
        return [str(a) for a in net]
    return [str(a) for a in net.hosts()]


def test_cidr_hosts_match_python(spark):
    r = spark.createDataFrame(RANGES, ADDRESS_RANGE)
    got = Counter((x.range_id, x.host) for x in ops.cidr_hosts(r).collect())
    want = Counter((rid, h) for rid, cidr, _, _ in dict.fromkeys(RANGES) for h in python_hosts(cidr))
    assert got == want
    ints = {x.host: x.host_int for x in ops.cidr_hosts(r).collect()}
    assert all(int(ipaddress.IPv4Address(h)) == v for h, v in ints.items())


def test_large_block_is_spread_over_tasks(spark):
    r = spark.createDataFrame([(1, "10.0.0.0/14", "internal", "a")], ADDRESS_RANGE)
    hosts = ops.cidr_hosts(r, spread=8)
    assert hosts.count() == 2**18 - 2
    assert hosts.rdd.getNumPartitions() == 8


def test_picks_are_uniform_over_hosts_and_repeatable(spark):
    r = spark.createDataFrame(RANGES, ADDRESS_RANGE)
    picks = ops.pick_hosts(spark, r, 20000, seed=7)
    again = ops.pick_hosts(spark, r, 20000, seed=7).repartition(3)
    assert sorted(map(tuple, picks.collect())) == sorted(map(tuple, again.collect()))
    pool = [(rid, h) for rid, cidr, _, _ in dict.fromkeys(RANGES) for h in python_hosts(cidr)]
    per_range = Counter(x.range_id for x in picks.collect())
    share = Counter(rid for rid, _ in pool)
    for rid, n in share.items():
        assert abs(per_range[rid] / 20000 - n / len(pool)) < 0.02
    valid = set(pool)
    assert all((x.range_id, x.host) in valid for x in picks.collect())


def test_netflow_records_repeat_per_cycle_and_decode(spark):
    r = spark.createDataFrame(RANGES, ADDRESS_RANGE)
    rows = ops.netflow_records(spark, r, n=6, cycles=3, seed=1, writer_id="w1")
    got = rows.collect()
    assert len(got) == 18
    by_cycle = {}
    for x in got:
        by_cycle.setdefault(x.cycle, {})[x.id] = tuple(x[f] for f in NETFLOW_FIELDS)
    assert by_cycle[0] == by_cycle[1] == by_cycle[2]
    decoded = avro_decode(rows.select("value", *[F.col(f).alias(f"x_{f}") for f in NETFLOW_FIELDS]), NETFLOW)
    for x in decoded.collect():
        assert all(x[f] == x[f"x_{f}"] for f in NETFLOW_FIELDS)
    pattern = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}$")
    for x in got:
        assert x.export_proto_seqno == x.id and x.event_type == "purge" and x.writer_id == "w1"
        assert x.port_src in ops.FLOW_PORTS and x.ip_proto in ops.FLOW_PROTOCOLS
        assert 1 <= x.packets <= 100 and 1 <= x.bytes <= 1000 and 0 <= x.tcp_flags <= 255
        assert all(pattern.match(t) for t in (x.timestamp_start, x.timestamp_end, x.timestamp_arrival))
        assert x.timestamp_start < x.timestamp_end < x.timestamp_arrival


def test_random_letters(spark):
    rows = ops.random_letters(spark, 50, seed=3).collect()
    assert all(re.fullmatch(r"[A-Z]{10}", x.value) for x in rows)
    assert [x.value for x in rows] == [x.value for x in ops.random_letters(spark, 50, seed=3).collect()]
