"""Running values over long ordered groups, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _scanned(df: DataFrame, group: Sequence[str], order: Sequence[str], block: Column, value: Column,
             combine: Callable[[Column], Column], last: int) -> DataFrame:
    """``df`` with ``_inside``, the value over the rows of its stretch up to ``last``, and ``_earlier``, over earlier ones."""
    cut = df.withColumn("_block", block).withColumn("_value", value)
    keys = [*group, "_block"]
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = cut.groupBy(*keys).agg(combine(F.col("_value")).alias("_all"))
    blocks = blocks.select(*keys, combine(F.col("_all")).over(earlier).alias("_earlier"))
    return cut.withColumn("_inside", combine(F.col("_value")).over(inside)).join(blocks, keys).drop("_block", "_value")


def largest_before(df: DataFrame, group: Sequence[str], order: Sequence[str], block: Column, value: Column,
                   into: str) -> DataFrame:
    """Add the largest ``value`` among the rows before each row of its group, null where there is none.

    ``block`` cuts the order into stretches and must never fall along it. Each stretch is scanned on its own;
    what the earlier ones hold comes from a scan over one row per stretch. Rows with a null in
    ``group`` are dropped. Rows that tie in ``order`` stand in any order.
    """
    scanned = _scanned(df, group, order, block, value, F.max, -1)
    return scanned.withColumn(into, F.greatest("_inside", "_earlier")).drop("_inside", "_earlier")


def running_sum(df: DataFrame, group: Sequence[str], order: Sequence[str], block: Column, value: Column,
                into: str) -> DataFrame:
    """Add the sum of ``value`` over each row and those before it in its group, scanned like :func:`largest_before`."""
    scanned = _scanned(df, group, order, block, value, F.sum, 0)
    return scanned.withColumn(into, F.col("_inside") + F.coalesce("_earlier", F.lit(0))).drop("_inside", "_earlier")
