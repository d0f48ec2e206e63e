"""Word tokens and counts; topic reports; checked against plain Python on built rows and the odd tables."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq

from topicweave.operators import topics as topic_ops
from topicweave.operators import words as ops
from topicweave.plans.common import all_topics, commits
from topicweave.schemas import READER_COMMIT
from topicweave.session import table_path
from topicweave.sources.topics import offset_range

from .helpers import BASE_TIME, envelope_rows

LINES = ["a  b ", "", "a\tb", "x y  x", "Über über", "  "]


def python_tokens(lines):
    return [t for line in lines for t in line.split(" ")]


def test_tokens_keep_empty_and_tabs(spark):
    df = spark.createDataFrame([(v,) for v in LINES], "value string")
    assert Counter(r.word for r in ops.tokens(df).collect()) == Counter(python_tokens(LINES))


def test_word_counts_on_odd_table(spark, odd_dir):
    lines = [r["value"] for r in pq.read_table(table_path(odd_dir, "text_lines")).to_pylist()]
    df = spark.read.parquet(table_path(odd_dir, "text_lines"))
    got = {r.word: r["count"] for r in ops.word_counts(df).collect()}
    assert got == dict(Counter(python_tokens(lines)))


def test_top_words_and_heavy_hitters(spark):
    lines = ["a a a b b c", "c c d", " "]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    assert [(r.rank, r.word, r["count"]) for r in ops.top_words(df, 3).collect()] == [(1, "a", 3), (2, "c", 3), (3, "", 2)]
    heavy = {r.word for r in ops.heavy_hitter_words(df, 0.2).collect()}
    assert heavy == {"a", "c"}
    d = ops.distinct_words(df).first()
    assert d.tokens == 11 and d.distinct_words == 5


def _topics(spark, rows):
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestampType int")


def test_rendered_line(spark):
    msgs = envelope_rows(spark, [b"ping 7", None], topic="myTopic", partition=3, start_offset=1200, keys=[None, b"k"])
    got = [r.line for r in topic_ops.rendered_messages(msgs).orderBy("offset").collect()]
    assert got == ["myTopic:3:1200: key=null value=ping 7", "myTopic:3:1201: key=k value=null"]


def test_payload_text_keeps_invalid_utf8(spark):
    msgs = envelope_rows(spark, [bytes.fromhex("61FF"), b"", None, b" x\n"])
    vals = [r.value for r in topic_ops.payload_text(msgs).selectExpr("cast(value as binary) as value").collect()]
    assert vals == [bytes.fromhex("61FF"), b"", None, b" x\n"]


def test_offset_range_bounds(spark):
    msgs = envelope_rows(spark, [b"m"] * 10, start_offset=0).unionByName(
        envelope_rows(spark, [b"m"] * 5, partition=1, start_offset=0))
    got = sorted((r.partition, r.offset) for r in offset_range(msgs, {("t", 0): 3, ("u", 0): 9}, {("t", 0): 6}).collect())
    assert got == [(0, 3), (0, 4), (0, 5)] + [(1, i) for i in range(5)]


def test_time_disorder_across_blocks(spark):
    secs = [0, 5, 3, 4, 10, 2, 11]
    rows = [(None, b"v", "t", 0, 10 + i, BASE_TIME + dt.timedelta(seconds=s), 0) for i, s in enumerate(secs)]
    msgs = _topics(spark, rows)
    for block in (2, 1 << 20):
        r = topic_ops.time_disorder(msgs, block_size=block).first()
        assert (r.messages, r.out_of_order, r.max_step_back_seconds) == (7, 3, 8.0)


def test_throughput_counts_each_position_once(spark):
    msgs = envelope_rows(spark, [b"abc", None, b"de"], seconds_apart=30)
    got = sorted(tuple(r) for r in topic_ops.throughput_minutes(msgs.unionByName(msgs)).collect())
    assert got == [("t", 0, BASE_TIME.replace(tzinfo=None), 2, 3, 1), ("t", 0, BASE_TIME.replace(tzinfo=None) + dt.timedelta(minutes=1), 1, 2, 0)]


def test_backlog_retention_and_rewinds(spark):
    msgs = envelope_rows(spark, [b"m"] * 10, start_offset=100).unionByName(
        envelope_rows(spark, [b"m"] * 3, partition=1, start_offset=50))

    def t(s):
        return BASE_TIME + dt.timedelta(seconds=s)

    commit_rows = [
        ("r1", "t", 0, 105, t(1)), ("r1", "t", 0, 103, t(2)), ("r1", "t", 0, 108, t(2)),
        ("r1", "t", 0, 108, t(2)), ("r2", "t", 1, 10, t(1)), ("r2", "t", 7, 1, t(1)), ("r3", "u", 0, 5, t(1)),
    ]
    c = spark.createDataFrame(commit_rows, READER_COMMIT)
    backlog = {(r.reader, r.partition): (r.end_offset, r.position, r.lag) for r in topic_ops.backlog(msgs, c).collect()}
    assert backlog == {("r1", 0): (110, 108, 2), ("r1", 1): (53, None, None), ("r2", 0): (110, None, None),
                       ("r2", 1): (53, 10, 43)}
    gaps = {(r.reader, r.partition, r.lost) for r in topic_ops.retention_gaps(msgs, c).collect()}
    assert gaps == {("r2", 1, 40)}
    rewinds = [(r.previous_offset, r.next_offset, r.rewound) for r in topic_ops.reader_rewinds(c).collect()]
    assert rewinds == [(105, 103, 2)]


def test_backlog_on_odd_tables_has_every_partition(spark, odd_dir):
    msgs = all_topics(spark, odd_dir).select("topic", "partition", "offset")
    out = topic_ops.backlog(msgs, commits(spark, odd_dir))
    parts = {(r.topic, r.partition) for r in msgs.select("topic", "partition").distinct().collect()}
    per_reader = {}
    for r in out.collect():
        per_reader.setdefault((r.reader, r.topic), set()).add(r.partition)
        assert r.lag is None or r.lag == r.end_offset - r.position
    for (reader, tp), ps in per_reader.items():
        assert ps == {p for t, p in parts if t == tp}


def test_payload_dedupe_horizon(spark):
    payloads = [b"a", b"b", b"a", b"a", None, None]
    secs = [0, 10, 1800, 7200, 0, 1]
    rows = [(None, p, "t", 0, i, BASE_TIME + dt.timedelta(seconds=s), 0) for i, (p, s) in enumerate(zip(payloads, secs))]
    kept = sorted(r.offset for r in topic_ops.payload_dedupe(_topics(spark, rows), 3600).collect())
    assert kept == [0, 1, 3, 4, 5]


def test_landing_summary(spark):
    msgs = envelope_rows(spark, [b"m"] * 4, start_offset=7)
    r = topic_ops.landing_summary(msgs.unionByName(msgs)).first()
    assert (r.messages, r.first_offset, r.last_offset) == (4, 7, 10)


def test_payload_dedupe_same_across_blocks(spark):
    payloads = [b"a", b"a", b"a", b"b", b"a", b"a"]
    secs = [0, 3000, 6500, 10, 86400 + 100, 86400 + 3000]
    rows = [(None, p, "t", 0, i, BASE_TIME + dt.timedelta(seconds=s), 0) for i, (p, s) in enumerate(zip(payloads, secs))]
    df = _topics(spark, rows)
    for block in (60, 86400, 10**7):
        kept = sorted(r.offset for r in topic_ops.payload_dedupe(df, 3600, block_seconds=block).collect())
        assert kept == [0, 3, 4]
