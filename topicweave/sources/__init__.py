"""Sources: topic tables, Kafka, sockets, rate streams and file streams."""

from topicweave.sources.lines import read_files, read_line_table, read_rate, read_socket_lines, read_text_lines
from topicweave.sources.topics import (
    dedupe_positions,
    kafka_options,
    offset_range,
    read_kafka,
    read_topic_table,
    read_topic_tables,
)

__all__ = [
    "dedupe_positions",
    "kafka_options",
    "offset_range",
    "read_files",
    "read_kafka",
    "read_line_table",
    "read_rate",
    "read_socket_lines",
    "read_text_lines",
    "read_topic_table",
    "read_topic_tables",
]
