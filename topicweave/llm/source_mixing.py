"""Mix the sources of a corpus to target sizes by entropy balancing.

Among all document rates that give every source its target number of words, entropy balancing
takes those closest to the prior rates (in relative entropy). They have the form
``prior * exp(tilt of the source)``, and the tilts solve a convex dual problem. Newton steps solve
it; each step is one aggregation over the corpus. The rates are then rounded to whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicweave.llm.tables import WORD, read_table, saved

ROUNDING_GROUP = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[int], budget: float, max_copies: int) -> DataFrame:
    """``source, source_size, documents, target`` from rows of ``source, size``.

    Sources in code point order (null last) take the weights in turn and share ``budget`` times
    all words. A target stops at ``max_copies`` times the source's size, and the others share the
    excess by weight. The windows run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    filled = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    # Raising one level for all sources (words per unit of weight) fills the sources in this order.
    levels = (
        per_source.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(max_copies))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("full", F.sum("limit").over(filled) - F.col("limit"))
        .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(filled) + F.col("weight"))
        .withColumn("all_words", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("all_words") * float(budget) - F.col("full")) / F.col("open"))
    )
    level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(everything)["level"]
    return levels.withColumn("level", level).select(
        "source", "source_size", "documents",
        F.least(F.col("limit"), F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))).alias("target"))


def balance(rows: DataFrame, targets: DataFrame, max_rate: float, tolerance: float = 1e-9) -> DataFrame:
    """``source, tilt``: the tilts with which each source meets its target.

    ``rows`` has ``source, size, prior``. A document's rate is ``prior * exp(tilt)``, at most
    ``max_rate``. Newton steps on the logarithm of each source's words run until every target is
    met to ``tolerance``, or until a step no longer brings the worst source closer (its target is
    out of reach). Sources without words keep tilt 0.
    """
    mass = saved(rows.filter("size > 0").groupBy("source", "prior").agg(F.sum("size").alias("size")), "mixing-mass")
    tilts = targets.select("source", "target", F.lit(0.0).alias("tilt"))
    last = float("inf")
    while True:
        rate = F.col("prior") * F.exp("tilt")
        words = (
            mass.alias("m").join(tilts.alias("t"), F.col("m.source").eqNullSafe(F.col("t.source")))
            .groupBy("t.source", "target", "tilt")
            .agg(F.sum(F.col("size") * F.least(rate, F.lit(max_rate))).alias("words"),
                 F.sum(F.when(rate < max_rate, F.col("size") * rate).otherwise(0.0)).alias("slope"))
        )
        step = F.when((F.col("slope") > 0) & (F.col("target") > 0),
                      F.log(F.col("target") / F.col("words")) * F.col("words") / F.col("slope")).otherwise(0.0)
        stepped = saved(words.select(
            "source", "target", "tilt", (F.col("tilt") + step).alias("next"),
            F.when(F.col("target") > 0, F.abs(F.col("words") / F.col("target") - 1)).otherwise(0.0).alias("off"),
        ), "mixing-tilts")
        off = stepped.agg(F.max("off")).first()[0] or 0.0
        if off <= tolerance or off >= last:
            return stepped.select("source", "tilt")
        last = off
        tilts = stepped.select("source", "target", F.col("next").alias("tilt"))


def _copies(max_copies: int):
    """Round rates to copies, largest document first, handing each rounding error to the next."""

    def round_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "tie"], ascending=[False, True], kind="stable")
        carried, out = 0.0, []
        for size, rate in zip(group["size"].tolist(), group["rate"].tolist()):
            wanted = size * rate + carried
            copies = min(max_copies, max(0, round(wanted / size))) if size else min(max_copies, round(rate))
            carried = wanted - copies * size
            out.append(copies)
        return group.assign(copies=out)[["doc_id", "source", "size", "source_size", "target", "rate", "copies"]]

    return round_group


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[int] = (3, 1, 2), budget: float = 1.5, max_copies: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, source, size, source_size, target, rate, copies``.

    ``size`` is the number of words; a null text has none. A null source is a source of its own.
    Repeated rows count as documents of their own. A source's copies come within about one short
    document of its target. Rounding works on groups of some 10,000 documents of a source, dealt by
    a hash of the id, so that a large source spreads over many tasks. A document without words
    adds nothing to any target and keeps its source's rate, rounded.
    """
    sizes = saved(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(doc_id, text).alias("tie"),
    ), "mixing-sizes")
    targets = saved(source_targets(sizes, weights, budget, max_copies), "mixing-targets")
    tilts = balance(sizes.withColumn("prior", F.lit(1.0)), targets, float(max_copies))
    plan = saved(
        targets.alias("a").join(tilts.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")), "left")
        .select("a.*", F.when(F.col("target") > 0, F.exp("tilt")).otherwise(
            F.when(F.col("source_size") > 0, 0.0).otherwise(1.0)).alias("rate")), "mixing-plan")
    rated = (
        sizes.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
        .select("d.*", "source_size", "target", F.least("rate", F.lit(float(max_copies))).alias("rate"),
                F.pmod(F.xxhash64("tie"), F.ceil(F.col("documents") / ROUNDING_GROUP)).alias("part"))
    )
    return rated.groupBy("source", "part").applyInPandas(
        _copies(max_copies),
        "doc_id long, source string, size long, source_size long, target double, rate double, copies int")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: words taken from each, beside its source's size and target."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "rate", "copies")
