"""Tokenising text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_spaces(line: Column) -> Column:
    """Tokens of a line split at every single space (U+0020).

    Tokens are not trimmed, case-folded or normalised: repeated, leading and trailing spaces
    give empty tokens, an empty line gives one empty token, and tabs do not split.
    """
    return F.split(line, " ", -1)


def render_message(topic: Column, partition: Column, offset: Column, key: Column, value: Column) -> Column:
    """'topic:partition:offset: key=K value=V' with bytes taken as text and null as 'null'."""
    return F.concat(
        topic,
        F.lit(":"),
        partition.cast("string"),
        F.lit(":"),
        offset.cast("string"),
        F.lit(": key="),
        F.coalesce(key.cast("string"), F.lit("null")),
        F.lit(" value="),
        F.coalesce(value.cast("string"), F.lit("null")),
    )


def as_message_bytes(text: Column) -> Column:
    """Text as UTF-8 message bytes, ready for a Kafka sink or a topic table."""
    return F.encode(text, "UTF-8")
