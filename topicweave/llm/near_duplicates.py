"""Near-duplicate documents by weighted MinHash over bags of five-word shingles.

BagMinHash gives every document a signature whose share of equal entries estimates the weighted
Jaccard similarity of two bags, so a repeated passage counts as often as it occurs. Each shingle
throws random points in time: one Poisson process for copy 1, one for copy 2, one for copies 3 and
4, and so on in doubling layers, so that a heavy shingle costs a few processes, not one per copy. An
entry keeps its earliest point. Documents that share a band of entries are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicweave.llm.tables import WORDS_KEPT, read_table, row_keys, saved, slices
from topicweave.operators.graph import connected_components

SHINGLE = 5
BANDS, BAND_SIZE = 25, 5
ENTRIES = BANDS * BAND_SIZE


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit values (wraps around on purpose)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


class WordHashes(dict):
    """Remembers the 64-bit hashes of words; starts anew at :data:`WORDS_KEPT` to bound its memory."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        found = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return found


def shingle_bag(words: list[bytes], known: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, ascending, and their counts. A shorter text is one shingle."""
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = np.array([known[w] for w in words], np.uint64)
    size = min(SHINGLE, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = _mixed(out + hashes[k:len(out) + k])
    return np.unique(out, return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags; 0 if either is empty."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = int(np.minimum(a[1][i], b[1][j]).sum())
    return both / max(1, int(a[1].sum() + b[1].sum()) - both)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One row of :data:`ENTRIES` earliest times per bag; infinity throughout for an empty bag."""
    times = np.full(len(bags) * ENTRIES, np.inf)
    if not any(len(b[0]) for b in bags):
        return times.reshape(len(bags), ENTRIES)
    item = np.concatenate([b[0] for b in bags])
    count = np.concatenate([b[1] for b in bags])
    owner = np.repeat(np.arange(len(bags)), [len(b[0]) for b in bags])
    layers, low, high = [], 0, 1  # the layer (low, high] of copies
    while len(item):
        layers.append((_mixed(item + np.uint64(high)), owner, count, np.full(len(item), low), np.full(len(item), high)))
        more = count > high
        item, owner, count = item[more], owner[more], count[more]
        low, high = high, 2 * high
    seed, owner, count, low, high = (np.concatenate(x) for x in zip(*layers))
    now, step = np.zeros(len(seed)), 0
    while len(seed):
        step += 1
        draw = _mixed(seed + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64)))
        now = now - np.log(_uniform(draw)) / (ENTRIES * (high - low))
        other = _mixed(draw)
        entry = owner * ENTRIES + (other % np.uint64(ENTRIES)).astype(np.int64)
        copy = low + (high - low) * _uniform(_mixed(other))  # where in the layer the point lies
        held = copy < count
        np.minimum.at(times, entry[held], now[held])
        open_until = times.reshape(len(bags), ENTRIES).max(1)
        on = now < open_until[owner]
        seed, owner, count, low, high, now = (x[on] for x in (seed, owner, count, low, high, now))
    return times.reshape(len(bags), ENTRIES)


def _signature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for part in slices(batches):
        split = [(t or "").encode().split() for t in part.column(3).to_pylist()]
        times = signatures([shingle_bag(w, known) for w in split]).view(np.uint64)
        keys = np.zeros((len(part), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for j in range(BAND_SIZE):
            keys = _mixed(keys + times[:, j::BAND_SIZE])
        yield pa.RecordBatch.from_arrays([
            *part.columns[:3],
            pa.array([blake2b(b" ".join(w), digest_size=16).digest() if w else None for w in split], pa.binary()),
            pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1).view(np.int64)), BANDS).cast(
                pa.list_(pa.int64())),
        ], ["doc_id", "k_id", "k_text", "words", "bands"])


def _similar_pairs(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs ``a, b`` whose texts (``node, text``) are at least ``threshold`` similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for part in slices(batches):
            left, right = ([shingle_bag((t or "").encode().split(), known) for t in part.column(k).to_pylist()]
                           for k in (2, 3))
            near = pa.array([similarity(x, y) >= threshold for x, y in zip(left, right)], pa.bool_())
            yield part.select([0, 1]).filter(near)

    first = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    both = first.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _rarest_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """``node, shingle, size, own, place``: the shingles of each node that a similar node must share one of.

    Two bags as similar as ``threshold`` have at least that share of either bag in common. So if all
    bags leave out their most frequent shingles up to just below that share, similar bags still meet in
    one of the others. ``place`` numbers a node's shingles from the rarest on. Those that occur in one
    node only come first; they meet nothing and are left out as well, and ``own`` is their number. A
    shingle's second copy counts as a shingle of its own, and so on.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shingles, counts = shingle_bag((text or "").encode().split(), known)
                size = int(counts.sum())
                copy = np.arange(size) - np.repeat(np.cumsum(counts) - counts, counts)
                each = _mixed(np.repeat(shingles, counts) + copy.astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(size, node)), pa.array(each), pa.array(
                    np.full(size, size))], ["node", "shingle", "size"])

    spelled = saved(texts.select("node", "text").mapInArrow(spread, "node long, shingle long, size long"), "near-shingles")
    shared = spelled.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    same = Window.partitionBy("node")
    needed = F.col("size") - F.ceil(F.col("size") * threshold - 1e-9) + 1
    return spelled.join(shared, "shingle").withColumn("own", F.col("size") - F.count(F.lit(1)).over(same)).withColumn(
        "place", F.col("own") + F.row_number().over(same.orderBy("n", "shingle"))).filter(F.col("place") <= needed).select(
        "node", "shingle", "size", "own", "place")


def _pairs_apart(rare: DataFrame, joined: DataFrame, threshold: float, everyone: bool) -> DataFrame:
    """Pairs ``a, b`` of nodes in different components that share one of their rarest shingles.

    Around each shingle the nodes outside its largest component are paired with all nodes, or with the
    most typical node of that component only, which is the one with the fewest shingles of its own.
    From the rarest shingle that two bags share on, each must have room for all they need in common.
    """
    placed = rare.join(joined, "node")
    node = F.struct(F.col("own") / F.col("size"), "node", "size", "place", "component")
    groups = placed.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"), F.min(node).alias("typical"))
    homes = groups.groupBy("shingle").agg(
        F.max(F.struct("n", "component", "typical")).alias("home"), F.count(F.lit(1)).alias("components")).filter(
        "components > 1").select("shingle", "home.typical")
    held = placed.select("shingle", node.alias("x")).join(homes, "shingle")
    found = held.filter("x.component <> typical.component").withColumnRenamed("typical", "y")
    if everyone:
        found = found.drop("y").join(held.select("shingle", F.col("x").alias("y")), "shingle")
    common = F.ceil((F.col("x.size") + F.col("y.size")) * (threshold / (1 + threshold)) - 1e-9)
    return found.filter(
        (F.col("x.component") != F.col("y.component")) & (F.col("x.place") + common <= F.col("x.size") + 1)
        & (F.col("y.place") + common <= F.col("y.size") + 1)).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, component_id, kept``.

    Documents are linked when the weighted Jaccard similarity of their five-word shingles is at
    least ``threshold``; ``component_id`` is the smallest id reachable by links and ``kept`` marks
    that document. Texts with the same words are one node from the start. Texts without words, null
    ones included, are linked with nothing and kept, and so are rows without an id (component null).
    Rows that repeat an id are kept or dropped together.

    In each bucket of a band all nodes are first compared with its smallest node. Nodes that are then
    still apart from others in their bucket are compared with those they share a rare shingle with,
    which every similar pair does. So a large group of near copies costs a few comparisons each, and
    documents that only look alike are told apart without any.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), *row_keys(doc_id, text), F.col(text).alias("text"))
    signed = saved(rows.mapInArrow(
        _signature_batches,
        "doc_id long, k_id long, k_text long, words binary, bands array<long>"), "near-signatures")
    labelled = signed.filter("doc_id IS NOT NULL AND words IS NOT NULL")
    nodes = saved(labelled.groupBy("words").agg(
        F.min(F.struct("doc_id", "k_text")).alias("first"), F.first("bands").alias("bands")).select(
        F.col("first.doc_id").alias("node"), F.col("first.k_text").alias("k_text"), "words", "bands"), "near-nodes")
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).filter(
        "pivot < last")
    members = saved(members.join(buckets.select("bucket", "pivot"), "bucket"), "near-buckets")
    needed = members.select("node").distinct().join(nodes.select("node", "k_text"), "node")
    texts = saved(needed.join(
        rows.select(F.col("doc_id").alias("node"), "k_text", "text"), ["node", "k_text"]).dropDuplicates(["node"]).select(
        "node", "text"), "near-texts")
    stars = members.filter("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    links = saved(_similar_pairs(stars, texts, threshold), "near-links")
    joined = saved(connected_components(needed.select("node"), links, checkpoint_input=False), "near-components")

    # Only nodes that are apart from others of their bucket can still have links to add.
    placed = members.join(joined, "node")
    apart = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
    open_ = placed.join(apart.select("bucket"), "bucket").select("node").distinct()
    rare = saved(_rarest_shingles(open_.join(texts, "node"), threshold), "near-rare")

    # First with the most typical node of the largest component around each shingle, then with all.
    for everyone in (False, True):
        pairs = _pairs_apart(rare, joined, threshold, everyone)
        more = saved(_similar_pairs(pairs, texts, threshold), "near-more-links")
        if not more.isEmpty():
            links = saved(links.unionByName(more), "near-links")
            joined = saved(connected_components(needed.select("node"), links, checkpoint_input=False), "near-components")

    classes = saved(nodes.join(joined, "node", "left").select(
        "words", F.coalesce("component", "node").alias("component_id")), "near-classes")
    # a node's class also holds documents with the same words, and the rows that repeat their ids
    return signed.select("doc_id", "words").join(classes, "words", "left").select(
        "doc_id", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and which document of each class is kept."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
