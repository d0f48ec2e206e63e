"""Evaluate expensive expressions once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns whose expressions are computed exactly once per row.

    The optimizer inlines a projected expression into every later reference and into
    filters pushed below it, so a JSON parse read by many fields would run many times.
    Producing the values through a generator (``inline`` of a one-element array) gives
    later operators plain attributes to read instead.
    """
    packed = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select("*", F.inline(F.array(packed)))
