"""Number the rows of a table in a global order without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicweave.session import run_folder

_ROW_BITS = 33  # monotonically_increasing_id keeps the row in the low bits and the partition above


def number_rows(df: DataFrame, *order: Column | str, into: str = "seq") -> DataFrame:
    """``df`` with a column ``into`` that numbers its rows from 0, without gaps, in the given order.

    Spark deals the rows over range partitions and sorts each. They are written to shared storage once,
    so that every later reading sees the same numbers, and a partition's numbers start at the row count
    of those before it. Rows that tie in ``order`` take neighbouring numbers in any order, within
    one partition, so the order should end in a unique column. Any column names are allowed.
    """
    spark = df.sparkSession
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place"))
    path = run_folder(spark, "numbered")
    placed.write.parquet(path)
    written = spark.read.schema(placed.schema).parquet(path)
    counts = written.groupBy(F.shiftright("place", _ROW_BITS).alias("part")).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")  # one row per partition
    starts = counts.select("part", before.alias("first"))
    row_in_part = F.col("place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return written.join(F.broadcast(starts), F.shiftright("place", _ROW_BITS) == F.col("part")).select(
        "row.*", (F.col("first") + row_in_part).alias(into))
