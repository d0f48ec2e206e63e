"""Helpers shared by the tests: envelope rows built in the test and multiset comparison."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from topicweave.schemas import ENVELOPE

BASE_TIME = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def envelope_rows(spark, payloads, topic="t", partition=0, start_offset=100, seconds_apart=1, keys=None):
    """A topic table built from payload bytes: consecutive offsets, one second apart."""
    rows = []
    for i, p in enumerate(payloads):
        key = keys[i] if keys else None
        rows.append((key, p, topic, partition, start_offset + i, BASE_TIME + dt.timedelta(seconds=i * seconds_apart), 0))
    return spark.createDataFrame(rows, ENVELOPE)


def multiset(rows):
    return Counter(tuple(r) for r in rows)
