"""Queries with reference SQL give the same multiset of rows as DuckDB over the same tables."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from topicweave.plans import flow_queries, synthetic_queries, topic_queries, word_queries
from topicweave.plans.reference_sql import REFERENCE_SQL
from topicweave.session import table_path

TABLES = ["invoice_messages", "flow_messages", "person_messages", "plain_messages", "text_lines", "reader_commits",
          "address_ranges"]

QUERIES = {
    "stream_resume_exactly_once": flow_queries.flow_stream_resume,
    "topic_archive_parquet": topic_queries.topic_archive_parquet,
    "word_heavy_hitters_approx": word_queries.word_heavy_hitters_approx,
    "cidr_hosts": synthetic_queries.cidr_hosts,
    "word_tokens": word_queries.word_tokens,
    "word_count": word_queries.word_count,
    "word_count_top_k": word_queries.word_count_top_k,
    "publish_landing_summary": topic_queries.publish_landing_summary,
    "topic_throughput_minutes": topic_queries.topic_throughput_minutes,
    "topic_offset_range": topic_queries.topic_offset_range,
    "topic_backlog": topic_queries.topic_backlog,
    "retention_gap_report": topic_queries.retention_gap_report,
    "reader_rewinds": topic_queries.reader_rewinds,
    "topic_time_disorder": topic_queries.topic_time_disorder,
}


def _norm(v):
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    return folder, con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    df = QUERIES[name](spark, folder)
    expected = _rows(con.execute(REFERENCE_SQL[name]).fetchall())
    got = _rows(df.collect())
    assert got == expected
