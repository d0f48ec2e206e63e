"""A table that a stream writes batch by batch: plain Parquet, one partition ``batch=<id>`` per micro-batch.

A batch writes only its own rows. When Spark repeats a batch after a failure, its partition is replaced by
the same rows, so nothing is lost or doubled. Later batches may carry new rows for old keys; readers then
take each key's rows of the latest batch (:meth:`BatchTable.latest`) or aggregate over all of them.

Batch ids belong to a checkpoint, so a table and its checkpoint are created and removed together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from topicweave.schemas import POSITION
from topicweave.session import list_children, path_exists

BATCH = "batch"


class BatchTable:
    """``schema`` is a ``StructType`` or its text; ``by`` names partition columns above the batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, by: Sequence[str] = ()):
        self.spark, self.path, self.by = spark, path.rstrip("/"), list(by)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, rows: DataFrame, batch_id: int, **options) -> None:
        """Make ``rows`` the rows of this batch; ``options`` go to Spark's Parquet writer."""
        self.write_batches(rows.select(*self.schema.names, F.lit(batch_id).cast("long").alias(BATCH)), **options)

    def write_batches(self, rows: DataFrame, **options) -> None:
        """Replace every batch that occurs in the column ``batch`` of ``rows``, in its own partition columns."""
        rows.select(*self.schema.names, BATCH).write.mode("overwrite").options(**options).option(
            "partitionOverwriteMode", "dynamic").partitionBy(*self.by, BATCH).parquet(self.path)

    def read(self, before: int | None = None, within: Sequence | None = None) -> DataFrame:
        """All rows with their ``batch``; with ``before`` only those of earlier batches.

        ``within`` lists values of the first partition column; other folders are not even listed.
        """
        schema = StructType([*self.schema.fields, StructField(BATCH, LongType())])
        if within is None:
            paths = [self.path] if path_exists(self.spark, self.path) else []
        else:
            names = {f"{self.by[0]}={v}" for v in within}
            paths = [f"{self.path}/{n}" for n in list_children(self.spark, self.path) if n in names]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths).select(*schema.names)
        return rows if before is None else rows.filter(F.col(BATCH) < before)

    def folders(self) -> list[str]:
        """The values of the first partition column, as text."""
        return [n.partition("=")[2] for n in list_children(self.spark, self.path) if n.startswith(f"{self.by[0]}=")]

    def rows(self) -> DataFrame:
        return self.read().drop(BATCH)

    def latest(self, *keys: str) -> DataFrame:
        """The rows of each key's latest batch; null is a key value like any other."""
        rows = self.read()
        last = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max(BATCH).alias("_last"))
        same = F.col(BATCH) == F.col("_last")
        for k in keys:
            same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
        return rows.join(last, same, "left_semi").drop(BATCH)


def unseen(batch: DataFrame, batch_id: int, *tables: BatchTable, within: Sequence | None = None) -> DataFrame:
    """One row of ``batch`` per message position that no earlier batch in ``tables`` holds.

    An archive may repeat a message, now or much later. The stream needs no state for that: the tables
    themselves know their positions, and only files whose offsets overlap those of the batch are read.
    """
    low, high = batch.agg(F.min("offset"), F.max("offset")).first()
    once = batch.dropDuplicates(POSITION)
    for table in tables:
        known = table.read(before=batch_id, within=within).filter(F.col("offset").between(low, high))
        once = once.join(known.select(*POSITION), POSITION, "left_anti")
    return once
