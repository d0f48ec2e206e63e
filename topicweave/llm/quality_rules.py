"""Quality rules learned from labelled documents: an ordered list of readable conditions.

Sequential covering grows one conjunction of thresholds at a time that singles out poor documents,
prunes it on rows it was not grown on, removes what it covers and goes on. The list becomes one
Spark ``CASE`` expression over text statistics, so it can be read, reviewed and run as SQL.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicweave.llm.tables import read_table, saved

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\v\f\r"
WINDOW = 8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_upper", "n_marks", "n_distinct", "n_lines"]

# What the rules may test: counts relative to the length of the text.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "chars_per_word": ("word_chars", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "distinct_share": ("n_distinct", "n_words"),
}

Condition = tuple[str, str, float]


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` (a power of two) words that occur twice or more."""
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    code = np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)
    span = 1
    while span < window:  # numbers for runs of 2, 4, 8 words, equal exactly where the runs are equal
        _, code = np.unique(code[:-span] * (len(words) + 1) + code[span:], return_inverse=True)
        span *= 2
    found = np.bincount(code)[code] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:-window][found] += 1
    edges[window:][found] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def text_counts(text: str | None) -> tuple[int, ...]:
    """The statistics named in :data:`COUNTS`."""
    raw = (text or "").encode()
    words = raw.split()
    solid = raw.translate(None, BLANKS)
    lines = [x for x in raw.split(b"\n") if x.strip(BLANKS)]
    return (
        len(words),
        len(solid.decode()),
        len(solid) - len(solid.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(solid) - len(solid.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        solid.count(b"!") + solid.count(b"?"),
        len(set(words)),
        len(lines),
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_counts(x) for x in batch.column(1).to_pylist()]
        columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(len(COUNTS))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *COUNTS])


def text_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the counts of :data:`COUNTS`, one row per row; a null text counts as empty."""
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        _count_batches, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def _holds(values: dict[str, np.ndarray], rule: list[Condition], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for name, sign, limit in rule:
        out &= values[name] > limit if sign == ">" else values[name] <= limit
    return out


def _grow(values: dict[str, np.ndarray], poor: np.ndarray) -> list[Condition]:
    """Add the threshold with the best information gain until only poor rows are covered."""
    rule: list[Condition] = []
    inside = np.ones(len(poor), bool)
    while poor[inside].any() and not poor[inside].all():
        y = poor[inside]
        before = np.log2(y.mean())
        best: tuple[float, Condition] | None = None
        for name, column in values.items():
            x = column[inside]
            order = np.argsort(x, kind="stable")
            xs, below = x[order], np.cumsum(y[order])
            cuts = np.flatnonzero(xs[:-1] < xs[1:])
            if not len(cuts):
                continue
            for sign, hit, size in (("<=", below[cuts], cuts + 1),
                                    (">", below[-1] - below[cuts], len(y) - cuts - 1)):
                gain = hit * (np.log2(np.maximum(hit, 1e-9) / size) - before)
                k = int(np.argmax(gain))
                if gain[k] > 1e-9 and (best is None or gain[k] > best[0]):
                    best = float(gain[k]), (name, sign, float((xs[cuts[k]] + xs[cuts[k] + 1]) / 2))
        if best is None:
            break
        rule.append(best[1])
        inside &= _holds(values, rule[-1:], len(poor))
    return rule


def learn_rules(values: dict[str, np.ndarray], poor: np.ndarray, min_precision: float = 0.95,
                min_covered: int = 3) -> list[list[Condition]]:
    """An ordered list of conjunctions, each of which marks a document as poor.

    Every third row is held back from growing. A rule is cut back to the prefix that separates the
    held-back rows best. Learning ends at the first rule that covers fewer than ``min_covered`` poor
    rows, or whose precision over all remaining rows is below ``min_precision``.
    """
    rules: list[list[Condition]] = []
    left = np.ones(len(poor), bool)
    held = np.arange(len(poor)) % 3 == 2
    while poor[left & ~held].any():
        grow, prune = left & ~held, left & held
        rule = _grow({k: v[grow] for k, v in values.items()}, poor[grow])

        def worth(length: int) -> tuple[float, int]:
            hit = prune & _holds(values, rule[:length], len(poor))
            good, bad = int((hit & poor).sum()), int((hit & ~poor).sum())
            return (good - bad) / max(1, good + bad), -length

        rule = rule[:-max((worth(n) for n in range(1, len(rule) + 1)), default=(0, 0))[1]] if rule else rule
        hit = left & _holds(values, rule, len(poor))
        if not rule or (hit & poor).sum() < min_covered or poor[hit].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def ratio(name: str) -> Column:
    over, under = RATIOS[name]
    return F.when(F.col(under) > 0, F.col(over) / F.col(under)).otherwise(0.0)


def rule_number(rules: list[list[Condition]]) -> Column:
    """The 1-based number of the first rule that holds, null when none does."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for name, sign, limit in rule:
            holds = holds & (ratio(name) > limit if sign == ">" else ratio(name) <= limit)
        found = F.when(holds, F.lit(number)).otherwise(found)
    return found


def base_failed() -> Column:
    """Too short, or mostly repeated: such documents fail whatever the learned rules say."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def fit_rules(counts: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> list[list[Condition]]:
    """Learn from at most ``max_rows`` labelled documents, those whose id hashes lowest.

    ``labels`` has ``doc_id, quality`` (0 poor, 1 good); rows with a null in either are left out,
    and so are documents that fail the base check. Without labelled rows there are no rules.
    """
    rows = (
        counts.filter(~base_failed()).join(labels.select("doc_id", "quality").dropna(), "doc_id")
        .select("doc_id", (F.col("quality") == 0).alias("poor"), *[ratio(n).alias(n) for n in RATIOS])
        .orderBy(F.xxhash64("doc_id"), "doc_id", *RATIOS).limit(max_rows).toPandas()
    )
    return learn_rules({n: rows[n].to_numpy(float) for n in RATIOS}, rows["poor"].to_numpy(bool))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the counts, ``base_failed``, ``rule`` (that rejects it) and ``kept``."""
    counts = saved(text_statistics(docs, doc_id, text), "quality-counts")
    rules = fit_rules(counts, labels)
    return (
        counts.withColumn("base_failed", base_failed()).withColumn("rule", rule_number(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text statistics and the verdict of the learned rules."""
    judged = apply_quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    first = ["doc_id", *COUNTS[:5], "base_failed", "kept"]
    return judged.select(*first, "rule", *COUNTS[5:])
