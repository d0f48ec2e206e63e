"""Reference SQL (DuckDB dialect) for queries whose result plain SQL states exactly.

Tables are views under their own names. Tests compare each query with its SQL; queries
that decode payloads (JSON, Avro) or estimate (sketches) have no entry here.
"""

from __future__ import annotations

_TOPICS = """
    (select * from invoice_messages union all select * from flow_messages
     union all select * from person_messages union all select * from plain_messages)
"""

_POSITIONS = """
    latest as (
        select reader, topic, "partition",
               arg_max(next_offset, (committed_at, next_offset)) as position
        from reader_commits
        where (topic, "partition") in (select topic, "partition" from bounds)
        group by reader, topic, "partition"
    )
"""

_BOUNDS = f"""
    bounds as (
        select topic, "partition", min("offset") as earliest_offset, max("offset") + 1 as end_offset
        from {_TOPICS} t group by topic, "partition"
    )
"""

WORD_TOKENS = "select unnest(string_split(value, ' ')) as word from text_lines"

WORD_COUNT = f"select word, count(*) as count from ({WORD_TOKENS}) group by word"

WORD_COUNT_TOP_K = f"""
    select cast(row_number() over (order by count desc, word) as integer) as rank, word, count
    from ({WORD_COUNT}) order by count desc, word limit 20
"""

PUBLISH_LANDING_SUMMARY = f"""
    select topic, "partition", count(distinct "offset") as messages, min("offset") as first_offset,
           max("offset") as last_offset, min("timestamp") as first_time, max("timestamp") as last_time
    from {_TOPICS} t group by topic, "partition"
"""

TOPIC_THROUGHPUT_MINUTES = f"""
    select topic, "partition", minute, count(*) as messages,
           sum(coalesce(octet_length(value), 0)) as payload_bytes,
           sum(case when value is null then 1 else 0 end) as null_payloads
    from (select distinct topic, "partition", "offset",
                 to_timestamp(floor(epoch_us("timestamp") / 60000000) * 60) as minute, value
          from {_TOPICS} t) d
    group by topic, "partition", minute
"""

TOPIC_OFFSET_RANGE = f"""
    select distinct key, value, topic, "partition", "offset", "timestamp" from {_TOPICS} t
"""

TOPIC_BACKLOG = f"""
    with {_BOUNDS}, {_POSITIONS},
    readers as (select distinct reader, topic from reader_commits
                where (topic, "partition") in (select topic, "partition" from bounds))
    select r.reader, r.topic, b."partition", b.end_offset, l.position, b.end_offset - l.position as lag
    from readers r join bounds b on r.topic = b.topic
    left join latest l on l.reader = r.reader and l.topic = r.topic and l."partition" = b."partition"
"""

RETENTION_GAP_REPORT = f"""
    with {_BOUNDS}, {_POSITIONS}
    select l.reader, l.topic, l."partition", l.position, b.earliest_offset, b.earliest_offset - l.position as lost
    from latest l join bounds b on l.topic = b.topic and l."partition" = b."partition"
    where l.position < b.earliest_offset
"""

READER_REWINDS = """
    select reader, topic, "partition", committed_at, previous_offset, next_offset,
           previous_offset - next_offset as rewound
    from (select *, lag(next_offset) over (partition by reader, topic, "partition"
                                           order by committed_at, next_offset) as previous_offset
          from (select distinct * from reader_commits))
    where next_offset < previous_offset
"""

TOPIC_TIME_DISORDER = f"""
    select topic, "partition", count(*) as messages,
           count(case when "timestamp" < prior then 1 end) as out_of_order,
           coalesce(max(case when "timestamp" < prior
                             then (epoch_us(prior) - epoch_us("timestamp")) / 1e6 end), 0.0) as max_step_back_seconds
    from (select *, max("timestamp") over (partition by topic, "partition" order by "offset"
                                           rows between unbounded preceding and 1 preceding) as prior
          from (select distinct topic, "partition", "offset", "timestamp" from {_TOPICS} t))
    group by topic, "partition"
"""

WORD_HEAVY_HITTERS_APPROX = f"""
    select word, count from ({WORD_COUNT})
    where count >= 0.001 * (select count(*) from ({WORD_TOKENS}))
"""

CIDR_HOSTS = """
    with r as (select distinct range_id, cidr, zone from address_ranges),
    p as (
        select range_id, cidr, zone, cast(split_part(cidr, '/', 2) as integer) as len,
               cast(split_part(split_part(cidr, '/', 1), '.', 1) as bigint) * 16777216
             + cast(split_part(split_part(cidr, '/', 1), '.', 2) as bigint) * 65536
             + cast(split_part(split_part(cidr, '/', 1), '.', 3) as bigint) * 256
             + cast(split_part(split_part(cidr, '/', 1), '.', 4) as bigint) as ip
        from r
    ),
    b as (select range_id, cidr, zone, len, cast(pow(2, 32 - len) as bigint) as size,
                 (ip // cast(pow(2, 32 - len) as bigint)) * cast(pow(2, 32 - len) as bigint) as net from p),
    h as (select range_id, cidr, zone,
                 case when len <= 30 then net + 1 else net end as lo,
                 case when len <= 30 then net + size - 2 else net + size - 1 end as hi from b),
    x as (select range_id, cidr, zone, unnest(generate_series(lo, hi)) as host_int from h)
    select range_id, cidr, zone,
           concat_ws('.', host_int // 16777216, (host_int // 65536) % 256, (host_int // 256) % 256, host_int % 256) as host,
           host_int
    from x
"""

STREAM_RESUME_EXACTLY_ONCE = """
    select topic, "partition", "offset", value, "timestamp" from flow_messages
"""

TOPIC_ARCHIVE_PARQUET = f"""
    select distinct key, value, topic, "partition", "offset", "timestamp", timestampType,
           date '1970-01-01' + cast(floor(epoch_us("timestamp") / 86400000000) as integer) as date
    from {_TOPICS} t
"""

REFERENCE_SQL: dict[str, str] = {
    "stream_resume_exactly_once": STREAM_RESUME_EXACTLY_ONCE,
    "topic_archive_parquet": TOPIC_ARCHIVE_PARQUET,
    "word_heavy_hitters_approx": WORD_HEAVY_HITTERS_APPROX,
    "cidr_hosts": CIDR_HOSTS,
    "word_tokens": WORD_TOKENS,
    "word_count": WORD_COUNT,
    "word_count_top_k": WORD_COUNT_TOP_K,
    "publish_landing_summary": PUBLISH_LANDING_SUMMARY,
    "topic_throughput_minutes": TOPIC_THROUGHPUT_MINUTES,
    "topic_offset_range": TOPIC_OFFSET_RANGE,
    "topic_backlog": TOPIC_BACKLOG,
    "retention_gap_report": RETENTION_GAP_REPORT,
    "reader_rewinds": READER_REWINDS,
    "topic_time_disorder": TOPIC_TIME_DISORDER,
}
