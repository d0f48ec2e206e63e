"""Sample several different segmentations of each text into SentencePiece tokens, and decode them.

All ways to spell a text with the vocabulary form a lattice. The best ``k`` of all its paths after
adding Gumbel noise to their log probabilities are a sample without replacement. They are found
without visiting the others: the noise of a set of paths has a known maximum, so a best-first search
draws a path from the set with the highest maximum, splits what is left of that set where it leaves
the path, and goes on. The noise depends on the row's key only, so reruns agree.

A byte-pair vocabulary has merge ranks, not probabilities; a piece of rank r weighs 1 / (r + 1).
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicweave.llm.tables import kept_in_worker, read_table, text_groups

SPACE = "▁"
UNIT = re.compile(f"{SPACE}+[^{SPACE}]*")  # no piece reaches over the start of the next word
BASE = np.uint64(0x9E3779B97F4A7C15)
LETTERS_AT_ONCE = 3 << 19


class Vocabulary:
    """The pieces of a SentencePiece model as a prefix tree of hashes, level by level."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        loaded = SentencePieceProcessor(model_proto=model)
        ids = range(loaded.get_piece_size())
        self.byte_ids = np.zeros(256, np.int32)
        self.spelled: list[bytes] = []
        pieces = []
        for i in ids:
            piece = loaded.id_to_piece(i)
            if loaded.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.spelled.append(bytes([int(piece[1:-1], 16)]))
            elif loaded.is_control(i) or loaded.is_unknown(i):
                self.spelled.append(b"")
            else:
                self.spelled.append(piece.replace(SPACE, " ").encode())
                pieces.append((piece, i, -loaded.get_score(i)))
        norm = np.log(sum(1 / (rank + 1) for *_, rank in pieces))
        self.byte_weight = -np.log(len(self.spelled)) - norm
        self.longest = max(len(p) for p, *_ in pieces)
        levels: list[dict[int, tuple[int, float]]] = [{} for _ in range(self.longest)]
        for piece, i, rank in pieces:
            code = 0
            for n, letter in enumerate(piece):
                code = (code * int(BASE) + ord(letter) + 1) % (1 << 64)
                levels[n].setdefault(code, (-1, -np.inf))
            levels[len(piece) - 1][code] = i, -np.log(rank + 1) - norm
        self.levels = []
        for level in levels:
            keys = np.array(sorted(level), np.uint64)
            found = [level[int(k)] for k in keys]
            self.levels.append((keys, np.array([f[0] for f in found], np.int32), np.array([f[1] for f in found])))

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation, without the space that encoding puts first."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")[1:]


def _uniform(*keys: np.ndarray | int) -> np.ndarray:
    """Random numbers between 0 and 1 that follow from the keys alone."""
    x = np.zeros(1, np.uint64)
    for key in keys:
        x = x * BASE + np.asarray(key, np.uint64) + np.uint64(1)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


class Lattice:
    """The lattices of many words side by side. An edge is a piece that may start at a letter.

    The edges of one letter lie next to each other, the longest first, and letters lie in the order of their
    distance to the end of their word, so that the weights of all spellings can be summed from the ends backwards.
    """

    def __init__(self, vocabulary: Vocabulary, units: list[str]):
        joined = "\0".join(units) + "\0"  # the end of a word is a place of its own
        self.letters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        n, sizes = len(self.letters), np.array([len(u) for u in units])
        self.start = np.cumsum(sizes + 1) - sizes - 1
        self.is_end = np.zeros(n, bool)
        self.is_end[self.start + sizes] = True
        at, code = np.flatnonzero(~self.is_end), np.zeros(n - len(units), np.uint64)
        padded = np.append(self.letters, np.zeros(vocabulary.longest, np.uint32)).astype(np.uint64) + np.uint64(1)
        found, widths = [], np.zeros(n, np.int64)
        for length, (keys, ids, weights) in enumerate(vocabulary.levels, 1):
            code = code * BASE + padded[at + length - 1]
            k = np.minimum(np.searchsorted(keys, code), len(keys) - 1)
            hit = keys[k] == code
            at, code, k = at[hit], code[hit], k[hit]
            real = ids[k] >= 0
            if length == 1:  # letters without a piece are spelled in bytes
                missing = ~self.is_end
                missing[at[real]] = False
                missing = np.flatnonzero(missing)
                letters = self.letters[missing]
                spelled = vocabulary.byte_weight * (1 + (letters > 0x7F).astype(int) + (letters > 0x7FF) + (letters > 0xFFFF))
                found.append((missing, length, np.full(len(missing), -1, np.int32), spelled))
                widths[missing] += 1
            found.append((at[real], length, ids[k[real]], weights[k[real]]))
            widths[at[real]] += 1

        rest = np.repeat(self.start + sizes, sizes + 1) - np.arange(n)
        order = np.argsort(rest, kind="stable")
        self.rank = np.empty(n, np.int32)
        self.rank[order] = np.arange(n)
        first = np.concatenate(([0], np.cumsum(widths[order])))
        edges = int(first[-1])
        self.piece, self.place, self.end = np.empty(edges, np.int32), np.empty(edges, np.int32), np.empty(edges, np.int32)
        self.chance = np.empty(edges)
        free = first[self.rank]
        for at, length, ids, weights in reversed(found):
            spot = free[at]
            self.piece[spot], self.place[spot], self.end[spot], self.chance[spot] = ids, at, at + length, weights
            free[at] += 1
        del found, free
        self.left = np.empty(edges)  # the chance of the other edges together, exact also when it is tiny
        total = np.zeros(n)  # log weight of all spellings from here to the word's end
        groups = np.cumsum(np.bincount(rest))
        for low, high in zip(groups[:-1].tolist(), groups[1:].tolist()):
            span = slice(first[low], first[high])
            rows, each = first[low:high] - first[low], np.diff(first[low:high + 1])
            sums = self.chance[span] + total[self.end[span]]
            top = np.maximum.reduceat(sums, rows)
            weight = np.exp(sums - np.repeat(top, each))
            norm = np.add.reduceat(weight, rows)
            total[order[low:high]] = top + np.log(norm)
            chance = weight / np.repeat(norm, each)
            likely = chance > 0.5
            others = np.add.reduceat(np.where(likely, 0, chance), rows)
            self.chance[span], self.left[span] = chance, np.where(likely, np.repeat(others, each), 1 - chance)
        self.first = first
        sums = np.concatenate(([0], np.cumsum(self.chance)))
        widths = np.diff(first)
        self.below = sums[1:] - np.repeat(sums[first[:-1]], widths)
        self.below[first[1:][widths > 0] - 1] = 2  # no random number is higher than the last edge of a letter

    def draw(self, places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Random paths from ``places`` to the ends of their words, one after the other, and their lengths."""
        path, steps = np.arange(len(places)), []
        while True:
            on = ~self.is_end[places]
            path, places = path[on], places[on]
            if not len(path):
                break
            edge, chance = self.first[self.rank[places]], _uniform(keys[path], len(steps))
            higher = np.flatnonzero(self.below[edge] <= chance)
            while len(higher):
                edge[higher] += 1
                higher = higher[self.below[edge[higher]] <= chance[higher]]
            steps.append((path, edge))
            places = self.end[edge]
        lengths = np.bincount(np.concatenate([p for p, _ in steps]), minlength=len(keys)) if steps else np.zeros(len(keys), int)
        out, start = np.empty(lengths.sum(), np.int64), np.cumsum(lengths) - lengths
        for step, (path, edge) in enumerate(steps):
            out[start[path] + step] = edge
        return out, lengths

    def draw_other(self, edge: int, ruled_out: tuple[int, ...], chance: float) -> tuple[int, float]:
        """Another edge from the same place, and the chance of those that are then still left."""
        row = self.rank[self.place[edge]]
        edges = np.setdiff1d(np.arange(self.first[row], self.first[row + 1]), ruled_out)
        sums = np.cumsum(self.chance[edges])
        pick = min(int(np.searchsorted(sums, chance * sums[-1], side="right")), len(edges) - 1)
        return int(edges[pick]), float(np.delete(self.chance[edges], pick).sum())


def sample_paths(lattice: Lattice, texts: list[np.ndarray], seeds: np.ndarray, k: int) -> list[list[tuple]]:
    """For each text, a row of word numbers, up to ``k`` different paths, drawn without replacement.

    Each is ``(edges, log probability, log inclusion probability)``, given the noise of the best path not
    drawn. Fewer come back if there are no more. The texts are searched side by side: each turn draws the next
    path of every text.
    """
    # A set of paths: its maximum, a path that it follows up to a step, what is ruled out there, log chance up to there.
    sets = [[(float(top), None, 0, (), 0.0)] for top in -np.log(-np.log(_uniform(seeds)))]
    found: list[list[tuple]] = [[] for _ in texts]
    for turn in range(k):
        open_ = [d for d, waiting in enumerate(sets) if waiting and len(found[d]) == turn]
        if not open_:
            break
        chosen, places, sizes, heads = [], [], [], []
        for d in open_:
            best = max(range(len(sets[d])), key=lambda i: sets[d][i][0])
            _, path, step, ruled_out, _ = chosen_set = sets[d].pop(best)
            starts, head = lattice.start[texts[d]], None
            if path is not None:
                done = int(np.count_nonzero(lattice.is_end[lattice.end[path[:step]]]))
                head = lattice.draw_other(int(path[step]), ruled_out, float(_uniform(seeds[d], turn, 1)[0]))
                starts = np.concatenate(([lattice.end[head[0]]], starts[done + 1:]))
            chosen.append(chosen_set)
            heads.append(head)
            places.append(starts)
            sizes.append(len(starts))
        sizes = np.array(sizes)
        word = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        seed = seeds[open_]
        edges, lengths = lattice.draw(np.concatenate(places), np.repeat(seed, sizes) * BASE + np.uint64(turn << 40) + word.astype(np.uint64))
        drawn = np.add.reduceat(lengths, np.cumsum(sizes) - sizes)
        cuts = np.cumsum(drawn)[:-1]
        new = [e if h is None else np.concatenate(([h[0]], e)) for h, e in zip(heads, np.split(edges, cuts))]
        counts = np.array([len(e) for e in new])
        begin = np.cumsum(counts) - counts
        flat = np.concatenate(new)
        logs, left = np.log(lattice.chance[flat]), lattice.left[flat]
        for i, head in enumerate(heads):
            if head is not None:
                left[begin[i]] = head[1]
        before = np.cumsum(logs) - logs
        before += np.repeat(np.array([c[4] for c in chosen]) - before[begin], counts)
        place = np.arange(len(flat)) - np.repeat(begin, counts)
        # Gumbel noise of each remaining set's maximum, given that it stays below the maximum of the whole
        with np.errstate(divide="ignore"):
            mass = before + np.log(left)
        top = np.repeat(np.array([c[0] for c in chosen]), counts)
        noise = mass - np.logaddexp(np.minimum(mass - top, 700), np.log(-np.log(_uniform(np.repeat(seed, counts), turn, 2, place))))
        for i, d in enumerate(open_):
            _, path, step, _, so_far = chosen[i]
            whole = new[i] if path is None else np.concatenate((path[:step], new[i]))
            found[d].append((whole, so_far + float(logs[begin[i]:begin[i] + counts[i]].sum())))
        owner = np.repeat(np.arange(len(open_)), counts)
        for _ in range(k - turn):  # more sets than paths still wanted are never needed
            best = np.flatnonzero((noise == np.repeat(np.maximum.reduceat(noise, begin), counts)) & ~np.isneginf(noise))
            best = best[np.diff(owner[best], prepend=-1) > 0]
            for at, i in zip(best.tolist(), owner[best].tolist()):
                _, path, step, ruled_out, _ = chosen[i]
                here = int(place[at])
                also = (*ruled_out, int(flat[at])) if here == 0 and path is not None else (int(flat[at]),)
                sets[open_[i]].append((float(noise[at]), found[open_[i]][-1][0], step + here, also, float(before[at])))
            noise[best] = -np.inf
    return [[(edges, log_p, _inclusion(log_p - max((s[0] for s in waiting), default=-np.inf))) for edges, log_p in paths]
            for paths, waiting in zip(found, sets)]


def _inclusion(gap: float) -> float:
    return 0.0 if gap > 30 else gap if gap < -30 else float(np.log(-np.expm1(-np.exp(gap))))


def sample_segmentations(docs: DataFrame, model_path: str, k: int = 2, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """Up to ``k`` rows per row of ``docs``: ``doc_id, sample, ids, log_prob, log_inclusion``.

    Samples are numbered from 0, in the order drawn. ``log_inclusion`` is the log probability of being among the samples.
    A null or empty text has one segmentation, without ids. Rows with equal id and text get equal samples.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = kept_in_worker(Vocabulary, model.value)
        for batch in batches:
            for start, stop in text_groups(batch.column(1).to_pylist(), LETTERS_AT_ONCE):
                yield _segment(vocabulary, batch.slice(start, stop - start), k)
        pa.default_memory_pool().release_unused()  # the worker lives on and may serve other stages

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.xxhash64(F.col(doc_id)).alias("seed"))
    return rows.mapInArrow(encode, "doc_id long, sample int, ids array<int>, log_prob double, log_inclusion double")


def _segment(vocabulary: Vocabulary, batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    numbers: defaultdict[str, int] = defaultdict(count().__next__)
    texts = [np.fromiter(map(numbers.__getitem__, UNIT.findall(SPACE + t.replace(" ", SPACE))), np.int64)
             if t else np.empty(0, int) for t in batch.column(1).to_pylist()]
    full = [i for i, units in enumerate(texts) if len(units)]
    samples: dict[int, list[tuple]] = {}
    if full:
        lattice = Lattice(vocabulary, list(numbers))
        seeds = batch.column(2).to_numpy().view(np.uint64)[full]
        samples = dict(zip(full, sample_paths(lattice, [texts[i] for i in full], seeds, k)))
    rows, ids = [], []
    for i, doc_id in enumerate(batch.column(0).to_pylist()):
        for n, (edges, log_p, inclusion) in enumerate(samples.get(i, [(np.empty(0, int), 0.0, 0.0)])):
            found = lattice.piece[edges] if len(edges) else np.empty(0, np.int32)
            spelled = np.flatnonzero(found < 0)
            if len(spelled):
                parts = np.split(found, np.stack((spelled, spelled + 1), 1).reshape(-1))
                for j, letter in enumerate(lattice.letters[lattice.place[edges[spelled]]].tolist()):
                    parts[2 * j + 1] = vocabulary.byte_ids[list(chr(letter).encode())]
                found = np.concatenate(parts)
            rows.append((doc_id, n, log_p, inclusion))
            ids.append(found)
    offsets = np.cumsum([0, *[len(i) for i in ids]]).astype(np.int32)
    flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
    columns = list(zip(*rows)) or [[], [], [], []]
    return pa.RecordBatch.from_arrays([
        pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
        pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.int32())),
        pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.float64())],
        ["doc_id", "sample", "ids", "log_prob", "log_inclusion"])


def decode_segmentations(rows: DataFrame, model_path: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """``rows`` with the text that the token ids in column ``ids`` spell; null ids give null."""
    with open(model_path, "rb") as file:
        model = rows.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        vocabulary = kept_in_worker(Vocabulary, model.value)
        return column.map(lambda x: None if x is None else vocabulary.decode(x.tolist())).astype(object)

    return rows.withColumn(into, decode(ids))


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two different sampled segmentations of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_segmentations(read_table(spark, data_dir, "documents"), path)
