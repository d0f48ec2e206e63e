"""Starting, running and stopping streaming queries with one checkpoint per query.

A query's checkpoint and its output folder are created together and never mixed with another
query's: a new checkpoint over an old output folder would make the file sink skip batch ids
already recorded in the folder's manifest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

Trigger = dict  # e.g. {"processingTime": "1 minute"}, {"availableNow": True}, {"continuous": "1 second"}

AVAILABLE_NOW: Trigger = {"availableNow": True}


def start_stream(
    df: DataFrame,
    *,
    name: str,
    checkpoint: str,
    fmt: str | None = None,
    path: str | None = None,
    mode: str = "append",
    trigger: Trigger | None = None,
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start a named streaming query writing to a sink, with its own checkpoint folder.

    Without ``trigger`` the next batch starts as soon as the previous one ends.
    """
    w = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    if options:
        w = w.options(**options)
    if trigger:
        w = w.trigger(**trigger)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if foreach_batch is not None:
        return w.foreachBatch(foreach_batch).start()
    if fmt:
        w = w.format(fmt)
    return w.start(path) if path else w.start()


def run_until_done(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for a query started with an ``availableNow`` (or ``once``) trigger, then stop it
    explicitly; a failure inside the query is raised here."""
    try:
        if timeout_seconds is None:
            query.awaitTermination()
        else:
            query.awaitTermination(timeout_seconds)
    finally:
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {exc}")


def process_available(query: StreamingQuery) -> None:
    """Process everything available to a running query (any trigger), then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
