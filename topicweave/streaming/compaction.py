"""Pack the many small files of a streaming JSON writer into a Parquet table by day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from topicweave.functions.timeparse import utc_date_of_millis
from topicweave.session import hadoop_fs, run_folder
from topicweave.streaming.batch_table import BatchTable
from topicweave.streaming.runner import AVAILABLE_NOW, Trigger, start_stream

MEASURED_ROWS = 100_000
CALENDAR_MS = (-62_135_596_800_000, 253_402_300_799_999)  # the years 1 to 9999


def parquet_bytes_per_row(rows: DataFrame) -> float:
    """The size of a row in Parquet, measured on up to :data:`MEASURED_ROWS` rows."""
    spark, path = rows.sparkSession, run_folder(rows.sparkSession, "measured")
    sample = rows.limit(MEASURED_ROWS)
    sample.write.parquet(path)
    fs, folder = hadoop_fs(spark, path)
    return fs.getContentSummary(folder).getLength() / max(1, spark.read.schema(sample.schema).parquet(path).count())


def compacted_table(spark: SparkSession, path: str, schema: StructType) -> BatchTable:
    return BatchTable(spark, path, StructType([*schema.fields, StructField("created_date", DateType())]), by=["created_date"])


def compact_json_files(spark: SparkSession, folder: str, schema: StructType, table: str, checkpoint: str,
                       created: str = "CreatedTime", file_bytes: int = 128 << 20, trigger: Trigger = AVAILABLE_NOW,
                       name: str = "invoice_lines_compaction") -> StreamingQuery:
    """Add the rows that a streaming file sink has written to ``folder`` since the last run, by UTC day.

    Spark's file source follows the sink's own log, so files of failed batches are not read, and the checkpoint
    knows which files are packed already. Each run writes a day's new rows in files of about ``file_bytes``, and
    in one file if there are fewer. A run that fails leaves the table as it was, and the next one repeats it.
    """
    packed = compacted_table(spark, table, schema)
    source = spark.readStream.schema(schema).option("maxFileAge", "36500d").json(folder)

    def pack(batch: DataFrame, batch_id: int) -> None:
        dated = F.when(F.col(created).between(*CALENDAR_MS), F.col(created))
        rows = batch.withColumn("created_date", utc_date_of_millis(dated)).withColumn(
            "place", F.monotonically_increasing_id()).persist()
        try:
            per_file = max(1, math.ceil(file_bytes / max(1.0, parquet_bytes_per_row(rows.drop("place")))))
            days = rows.groupBy(F.col("created_date").alias("day")).agg(F.ceil(F.count("*") / per_file).alias("files"))
            dealt = rows.join(days, F.col("created_date").eqNullSafe(F.col("day"))).withColumn("file", F.col("place") % F.col("files"))
            # Two of a day's files may meet in one task; the record limit then keeps them apart.
            packed.write(dealt.repartition("created_date", "file"), batch_id, maxRecordsPerFile=math.ceil(per_file * 1.1))
        finally:
            rows.unpersist()

    return start_stream(source, name=name, checkpoint=checkpoint, trigger=trigger, foreach_batch=pack)
