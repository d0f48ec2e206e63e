"""Line, rate and file sources.

All produce the same schemas as Spark's built-in sources, so the transforms do not care
which one feeds them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicweave.schemas import TEXT_LINE
from topicweave.session import is_directory


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (``value string``); for demos only, it cannot be replayed."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def read_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files in a folder as a replayable stream (``value string``)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def read_line_table(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """A Parquet table of lines (``value string``) as a batch or a stream."""
    return read_files(spark, path, TEXT_LINE, "parquet", stream=stream).select(F.col("value").cast("string"))


def read_rate(spark: SparkSession, rows_per_second: int = 1, num_partitions: int | None = None,
              micro_batch: bool = False, rows_per_batch: int = 1000) -> DataFrame:
    """Rate source (``timestamp, value``) for load tests; ``micro_batch`` gives repeatable batches."""
    if micro_batch:
        reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch))
    else:
        reader = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second))
    if num_partitions:
        reader = reader.option("numPartitions", str(num_partitions))
    return reader.load()


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    stream: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files of a declared schema as a batch or a file stream.

    A stream needs a folder; a table stored as a single file is streamed from its parent
    folder with a file-name filter.
    """
    if not stream:
        return spark.read.schema(schema).format(fmt).load(path)
    opts = {}
    folder = path
    if not is_directory(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        opts["pathGlobFilter"] = name
    reader = spark.readStream.schema(schema).format(fmt).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
