"""Link vectors of high cosine similarity through an inverted index with product quantisation.

Vectors are dealt to the nearest of many centroids. What is left after subtracting the centroid is
cut into parts, and each part is replaced by the nearest entry of a small codebook. A query visits
the lists of its nearest centroids, estimates all similarities there by adding up table entries, and
computes the exact cosine only where the estimate, give or take the vector's quantisation error,
allows a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicweave.llm.tables import read_table, saved
from topicweave.operators.graph import connected_components

PROBES = 32
BLOCK = 4096


def _k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centroids of ``points``; an empty cluster keeps its centroid."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        near = np.concatenate([
            np.argmax(p @ centres.T - (centres ** 2).sum(1) / 2, 1) for p in np.array_split(points, 1 + len(points) // 4096)])
        size = np.bincount(near, minlength=len(centres))
        for d in range(points.shape[1]):
            total = np.bincount(near, points[:, d], len(centres))
            centres[:, d] = np.where(size > 0, total / np.maximum(size, 1), centres[:, d])
    return centres


class VectorIndex:
    """Centroids and codebooks, fitted on a sample of unit vectors."""

    def __init__(self, centres: np.ndarray, books: list[np.ndarray]):
        self.centres, self.books = centres, books

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, parts: int = 8) -> VectorIndex:
        centres = _k_means(sample, lists)
        rest = sample - centres[np.argmax(sample @ centres.T - (centres ** 2).sum(1) / 2, 1)]
        return cls(centres, [_k_means(p, 256) for p in np.array_split(rest, min(parts, sample.shape[1]), 1)])

    def nearest(self, units: np.ndarray) -> np.ndarray:
        """The lists to visit, nearest first; the first is the vector's own."""
        score = units @ self.centres.T - (self.centres ** 2).sum(1) / 2
        n = min(PROBES, len(self.centres))
        top = np.argpartition(-score, n - 1, 1)[:, :n]
        return np.take_along_axis(top, np.argsort(-np.take_along_axis(score, top, 1), 1, kind="stable"), 1)

    def encode(self, units: np.ndarray, cell: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Codes of one list's members, part by part, and the length of what the codes miss."""
        codes, missed = [], np.zeros(len(units))
        for part, book in zip(np.array_split(units - self.centres[cell], len(self.books), 1), self.books):
            codes.append(np.argmax(part @ book.T - (book ** 2).sum(1) / 2, 1))
            missed += ((part - book[codes[-1]]) ** 2).sum(1)
        return codes, np.sqrt(missed)

    def estimate(self, queries: np.ndarray, cell: int, codes: list[np.ndarray]) -> np.ndarray:
        """Similarities of all queries to all members of a list, by table lookup."""
        out = np.repeat((queries @ self.centres[cell])[:, None], len(codes[0]), 1)
        for part, book, code in zip(np.array_split(queries, len(self.books), 1), self.books, codes):
            out += (part @ book.T)[:, code]
        return out


def _units(column: pa.Array) -> np.ndarray:
    """The rows of a list column as vectors of length one, in double precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(1, keepdims=True)  # so that no square over- or underflows
    return rows / np.sqrt((rows ** 2).sum(1, keepdims=True))


def _join_labels(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest item reachable over the pairs ``i, j``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        before = label.copy()
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
        if (label == before).all():
            return label


def links_in_block(index: VectorIndex, cell: int, members: pa.Table, queries: pa.Table, threshold: float) -> pa.Table:
    """``node, links, other``: links found by each query in one list, and links that keep groups joined.

    A member whose own probes leave out the query's list cannot find the link itself, and is
    credited here.
    """
    a, b = _units(queries["vector"]), _units(members["vector"])
    node_a, node_b = queries["node"].to_numpy(), members["node"].to_numpy()
    home, copies_a, copies_b = queries["home"].to_numpy(), queries["copies"].to_numpy(), members["copies"].to_numpy()
    probes = members["probes"].combine_chunks().flatten().to_numpy().reshape(len(members), -1)
    codes, missed = index.encode(b, cell)
    nodes, place = np.unique(np.concatenate((node_a, node_b)), return_inverse=True)
    links, edges = np.zeros(len(nodes), np.int64), []
    for start in range(0, len(a), 512):
        group = a[start:start + 512]
        i, j = np.nonzero(index.estimate(group, cell, codes) + missed >= threshold - 1e-9)
        exact = np.concatenate([np.einsum("ij,ij->i", group[x], b[y]) for x, y in zip(
            np.array_split(i, 1 + len(i) // 100_000), np.array_split(j, 1 + len(j) // 100_000))])
        i += start
        near = (exact >= threshold) & (node_a[i] != node_b[j])
        i, j = i[near], j[near]
        np.add.at(links, place[i], copies_b[j])
        away = home[i] != cell
        x, y = i[away], j[away]
        unseen = ~(probes[y] == home[x][:, None]).any(1)
        np.add.at(links, place[len(a) + y[unseen]], copies_a[x[unseen]])
        label = _join_labels(len(nodes), place[i], place[len(a) + j])
        moved = np.flatnonzero(label != np.arange(len(nodes)))
        edges.append((nodes[moved], nodes[label[moved]]))
    found = np.flatnonzero(links)
    node, other = (np.concatenate([e[k] for e in edges] or [np.empty(0, np.int64)]) for k in (0, 1))
    return pa.table({
        "node": np.concatenate((nodes[found], node)),
        "links": np.concatenate((links[found], np.zeros(len(node), np.int64))),
        "other": np.concatenate((nodes[found], other))})


def _usable(vector: str) -> Column:
    """Neither null nor zero, and all components are numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_similar_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                         threshold: float = 0.9, max_sample: int = 20_000) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``threshold``; ``component_id`` is
    the smallest id reachable by links. Vectors that are null, zero, or hold a null or non-finite
    component link with nothing, and neither do those whose dimension is not the most frequent one.
    Rows without an id are left out of all links (component null, kept).

    Equal vectors are one node that counts with its copies. The index is fitted on at most
    ``max_sample`` nodes, those whose id hashes lowest, with four lists per square root of the node
    count, and at least ten sample vectors per list. Large lists are compared in blocks.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<float>").alias("vector"))
    usable = rows.filter(_usable("vector") & F.col("vec_id").isNotNull())
    size = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    # adding 0.0 turns -0.0 into 0.0, which groups like it
    usable = usable.filter(F.size("vector") == (size[0] if size else 0)).withColumn(
        "vector", F.transform("vector", lambda x: x + F.lit(0.0).cast("float")))
    nodes = saved(usable.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")),
                  "vector-nodes")
    count = nodes.count()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                        F.lit(True).alias("kept"))
    if not count:
        return alone
    sample = nodes.orderBy(F.xxhash64("node")).limit(max_sample).select("vector").toArrow()
    fitted = VectorIndex.fit(_units(sample["vector"]), int(max(1, min(4 * count ** 0.5, len(sample) / 10))))
    shared = spark.sparkContext.broadcast((fitted.centres, fitted.books))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = VectorIndex(*shared.value)
        for batch in batches:
            if len(batch):
                probes = index.nearest(_units(batch.column(0))).astype(np.int32)
                n = probes.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * n),
                                                 pa.array(probes.reshape(-1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1), batch.column(2), pa.array(probes[:, 0].copy()), lists, batch.column(0)],
                    ["node", "copies", "home", "probes", "vector"])

    dealt = saved(nodes.select("vector", "node", "copies").mapInArrow(
        deal, "node long, copies long, home int, probes array<int>, vector array<float>"), "vector-lists")
    asked = dealt.select("*", F.explode("probes").alias("cell"))
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    sizes = saved(asked.groupBy("cell").agg(
        F.count(F.lit(1)).alias("asking"), F.count(F.when(F.col("home") == F.col("cell"), 1)).alias("held")).filter(
        "held > 0").select("cell", blocks("asking").alias("asking"), blocks("held").alias("held")), "vector-blocks")
    block = lambda n, seed: F.pmod(F.xxhash64("node", F.lit(seed)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    key = ["cell", "asking_block", "held_block"]
    columns = [*key, "node", "copies", "home", "probes", "vector"]
    queries = asked.join(sizes, "cell").withColumn("asking_block", block("asking", 1)).withColumn(
        "held_block", every("held")).select(columns)
    members = dealt.withColumn("cell", F.col("home")).join(sizes, "cell").withColumn(
        "held_block", block("held", 2)).withColumn("asking_block", every("asking")).select(columns).toDF(*columns)

    def compare(members: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(members) or not len(queries):
            return pa.table({n: pa.array([], pa.int64()) for n in ("node", "links", "other")})
        return links_in_block(VectorIndex(*shared.value), members["cell"][0].as_py(), members, queries, threshold)

    found = saved(members.groupBy(key).cogroup(queries.groupBy(key)).applyInArrow(
        compare, "node long, links long, other long"), "vector-links")
    components = connected_components(
        nodes.select("node"), found.filter("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    per_node = nodes.join(linked, "node", "left").join(components, "node").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("component").alias("component_id"))
    answered = usable.join(saved(per_node, "vector-classes"), "vector").select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    rest = rows.filter(~_usable("vector") | F.col("vec_id").isNull() | (F.size("vector") != size[0]))
    return answered.unionByName(rest.select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The similar vectors of every embedding: how many, and the group they form."""
    return link_similar_vectors(read_table(spark, data_dir, "embeddings"))
