"""Remove passages that occur more than once in a corpus, found with suffix arrays.

A passage is a string of fixed length, counted in bytes or in words; a word is then one letter, its
64-bit code. Every such string has one *anchor*: the string of half its length in it with the
smallest hash, the last one if several tie. Equal strings have equal anchors at equal places. So only
strings around anchors that occur twice have to be compared, and each anchor stands for the strings
that chose it. Equal surroundings are repeated as a whole; where they differ, a suffix array of the
group's surroundings tells which of its strings occur twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicweave.llm.tables import read_table, row_keys, saved

PASSAGE = 400
LARGEST_GROUP = 1000
MARK, GAP = b"\xfe", b"\xff"  # stand for the anchor and for the end of a text; not found in UTF-8 or word codes


class Measure(NamedTuple):
    """How long a passage is, in letters of ``width`` bytes: 1 for bytes, 8 for the codes of words."""

    passage: int = PASSAGE
    width: int = 1

    @property
    def anchor(self) -> int:
        return self.passage // 2

    @property
    def side(self) -> int:
        return self.passage - self.anchor


def suffix_array(text: bytes | memoryview) -> list[int]:
    """Start positions of all suffixes of ``text`` in ascending order, by linear grouping.

    First, suffixes are grouped by their longest Lyndon prefix. Groups are visited from the largest
    to the smallest; each member points to the nearest suffix before it in a smaller group, and
    that suffix moves up behind its own group, the further the more members point to it. Then the
    final order is read off from the smallest suffix on, following the same pointers.
    """
    n = len(text) + 1  # with an end mark, smaller than all letters, at position n - 1
    order = [n - 1, *np.argsort(np.asarray(memoryview(text)), kind="stable").tolist()]
    place = [0] * n
    group = [0] * n  # where the suffix's group begins in order
    size = [0] * (n + 1)  # of the group that begins here
    size[0] = 1
    begin, last = 1, -1
    for at in range(1, n):
        suffix = order[at]
        if text[suffix] != last:
            begin, last = at, text[suffix]
        place[suffix], group[suffix] = at, begin
        size[begin] += 1
    smaller = [-1] * n
    top = n - 1
    while top > 0:
        here = group[order[top]]
        pointed: dict[int, int] = {}
        for suffix in sorted(order[here:top + 1]):
            before = suffix - 1
            while before >= 0 and group[before] >= here:
                before = smaller[before]
            smaller[suffix] = before
            if before >= 0:
                pointed[before] = pointed.get(before, 0) + 1
        by_count: dict[int, list[int]] = {}
        for suffix, count in pointed.items():
            by_count.setdefault(count, []).append(suffix)
        for count in sorted(by_count, reverse=True):
            moved = by_count[count]
            for suffix in moved:  # to the end of its group ...
                old = group[suffix]
                size[old] -= 1
                end, at = old + size[old], place[suffix]
                other = order[end]
                order[at], place[other] = other, at
                order[end], place[suffix] = suffix, end
            begins = {old: old + size[old] for old in {group[suffix] for suffix in moved}}
            for suffix in moved:  # ... which becomes the next group
                group[suffix] = new = begins[group[suffix]]
                size[new] += 1
        top = here - 1
    free = list(range(n))  # the next free place of the group that begins here
    result = [-1] * n
    result[0] = n - 1
    done = bytearray(n)
    for at in range(n):
        suffix = result[at] - 1
        while suffix >= 0 and not done[suffix]:
            begin = group[suffix]
            result[free[begin]] = suffix
            free[begin] += 1
            done[suffix] = 1
            suffix = smaller[suffix]
    return result[1:]


def _shared_lengths(texts: list[bytes]) -> list[int]:
    """For each text, the length of the longest prefix that it shares with any other."""
    out = [0] * len(texts)
    order = sorted(range(len(texts)), key=texts.__getitem__)
    for i, j in zip(order, order[1:]):
        n = min(len(texts[i]), len(texts[j]))
        differ = int.from_bytes(texts[i][:n]) ^ int.from_bytes(texts[j][:n])
        same = n - (differ.bit_length() + 7) // 8
        out[i], out[j] = max(out[i], same), max(out[j], same)
    return out


def repeated_strings(sides: list[tuple[bytes, bytes]], measure: Measure) -> list[list[int]]:
    """Which passages around one anchor are found around it at least twice.

    ``sides`` are the texts before and after each occurrence of the anchor. The result gives, for each
    occurrence, how many letters before the anchor its repeated passages begin. What no other
    occurrence shares is cut off first, and the anchor itself, equal in all, becomes one letter.
    """
    width, side = measure.width, measure.side
    before = [n // width for n in _shared_lengths([left[::-1] for left, _ in sides])]
    after = [n // width for n in _shared_lengths([right for _, right in sides])]
    found: list[list[int]] = [[] for _ in sides]
    alike: dict[tuple[bytes, bytes], list[int]] = {}
    for i, (left, right) in enumerate(sides):
        if before[i] + after[i] >= side:
            alike.setdefault((left[len(left) - width * before[i]:], right[:width * after[i]]), []).append(i)
    texts = [left + MARK * width + right for left, right in alike]
    joined = (GAP * width).join(texts)
    size = len(joined) // width
    owner = [k for k, text in enumerate(texts) for _ in range(len(text) // width + 1)]
    begins = [0]
    for text in texts:
        begins.append(begins[-1] + len(text) // width + 1)
    groups, lefts = list(alike.values()), [len(left) // width for left, _ in alike]
    several = len(texts) > 1
    order = suffix_array(memoryview(joined).cast("Q" if width == 8 else "B")) if several else range(size)

    def string(at: int) -> bytes:
        return joined[width * at:width * (at + side + 1)]

    run: list[int] = []
    for at in [*order, size]:
        if at < size and at + side + 1 >= begins[owner[at] + 1]:
            continue  # less than a whole string is left of this text
        if run and (at == size or string(at) != string(run[0])):
            if sum(len(groups[owner[k]]) for k in run) > 1:
                for k in run:
                    for i in groups[owner[k]]:
                        found[i].append(lefts[owner[k]] - k + begins[owner[k]])
            run = []
        run.append(at)
    return found


def spans_of(starts: list[int], passage: int) -> list[tuple[int, int]]:
    """The union of the passages at ``starts``, as (begin, end) pairs."""
    spans: list[tuple[int, int]] = []
    for start in sorted(starts):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], start + passage
        else:
            spans.append((start, start + passage))
    return spans


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every window of ``width`` values, by doubling."""
    out, span = values, 1
    while 2 * span <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


class RollingHash:
    """Hashes of the parts of a sequence; its tables grow with the longest sequence."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self.powers = self.inverse = np.ones(1, np.uint64)

    def of(self, letters: np.ndarray, begins: slice | np.ndarray, ends: slice | np.ndarray) -> np.ndarray:
        """Hashes of ``letters[begin:end]`` for every begin and end."""
        if len(self.powers) <= len(letters):
            self.powers = np.cumprod(np.full(2 * len(letters), self.BASE, np.uint64))
            self.inverse = np.cumprod(np.full(2 * len(letters), pow(self.BASE, -1, 1 << 64), np.uint64))
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * self.powers[:len(letters)], out=sums[1:])
        hashes = (sums[ends] - sums[begins]) * self.inverse[begins]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return hashes ^ hashes >> np.uint64(32)


def word_places(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of ``raw`` begin and end."""
    letters = np.frombuffer(raw, np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = (letters != 32) & ((letters < 9) | (letters > 13))
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def _word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by the codes of its words, below 2**63 so that no code looks like a mark."""
    hashing = RollingHash()
    for batch in batches:
        codes = [(hashing.of(np.frombuffer(raw, np.uint8), *word_places(raw)) >> np.uint64(1)).tobytes() if raw else b""
                 for raw in batch.column("raw").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("k_id"), batch.column("k_text"), pa.array(codes, pa.binary())], ["k_id", "k_text", "raw"])


class AnchorFinder:
    """Finds the anchors of texts with a rolling hash."""

    def __init__(self, measure: Measure) -> None:
        self.measure = measure
        self.hashing = RollingHash()

    def find(self, raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Places and hashes of the anchors, and the first and last passage of each."""
        letters = np.frombuffer(raw, np.uint64 if self.measure.width == 8 else np.uint8)
        if len(letters) < self.measure.passage:
            none = np.empty(0, np.int64)
            return none, none.astype(np.uint64), none, none
        places = len(letters) - self.measure.anchor + 1
        hashes = self.hashing.of(letters, slice(0, places), slice(self.measure.anchor, None))
        # The low 32 bits count down, so that the last of equal (upper halves of) hashes wins.
        last = (1 << 32) - 1
        ranked = hashes >> np.uint64(32) << np.uint64(32) | np.arange(last, last - len(hashes), -1, dtype=np.uint64)
        chosen = last - (_sliding_minimum(ranked, self.measure.side + 1) & np.uint64(last)).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        at = chosen[first]
        return at, hashes[at], first, np.append(first[1:], len(chosen)) - 1


def _anchor_batches(batches: Iterator[pa.RecordBatch], measure: Measure) -> Iterator[pa.RecordBatch]:
    finder, width = AnchorFinder(measure), measure.width
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            found, around = [], []
            for raw in part.column(2).to_pylist():
                at, grams, first, last = finder.find(raw)
                found.append((at, grams.view(np.int64), first, last + measure.passage))
                around += [hashlib.blake2b(raw[width * a:width * b], digest_size=8, salt=b"%d" % (p - a)).digest()
                           for p, a, b in zip(at.tolist(), first.tolist(), (last + measure.passage).tolist())]
            row = np.repeat(np.arange(len(part)), [len(f[0]) for f in found])
            place, gram, a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), pa.array(place), pa.array(gram),
                pa.array(np.frombuffer(b"".join(around), np.int64)), pa.array(a), pa.array(b)],
                ["k_id", "k_text", "place", "gram", "around", "a", "b"])


def _span_batch(spans: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*spans)) or [[], [], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["k_id", "k_text", "a", "b"])


def _grouped_spans(batches: Iterator[pa.RecordBatch], measure: Measure) -> Iterator[pa.RecordBatch]:
    """Compare the surroundings of each anchor; rows come sorted by anchor."""
    names = ["gram", "k_id", "k_text", "place", "before", "after"]
    rows = (r for b in batches for r in zip(*[b.column(n).to_pylist() for n in names]))
    out = []
    for _, members in groupby(rows, lambda r: r[0]):
        group = list(members)
        for r, begins in zip(group, repeated_strings([r[4:] for r in group], measure)):
            out += [(r[1], r[2], a, b) for a, b in spans_of([r[3] - n for n in begins], measure.passage)]
        if len(out) > 10_000:
            yield _span_batch(out)
            out = []
    yield _span_batch(out)


def _strings(batches: Iterator[pa.RecordBatch], measure: Measure) -> Iterator[pa.RecordBatch]:
    """Every passage around the anchors, as a hash with its place."""
    width, size = measure.width, measure.width * (measure.side + 1)
    for batch in batches:
        for gram, k_id, k_text, place, before, after in zip(*[
                batch.column(n).to_pylist() for n in ("gram", "k_id", "k_text", "place", "before", "after")]):
            text, salt = before + MARK * width + after, gram.to_bytes(8, "little", signed=True)
            n = len(text) // width - measure.side
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n, k_id, np.int64)), pa.array(np.full(n, k_text, np.int64)),
                pa.array(np.arange(n) + place - len(before) // width),
                pa.array([hashlib.blake2b(text[i:i + size], digest_size=16, salt=salt).digest() for i in range(0, width * n, width)]),
            ], ["k_id", "k_text", "a", "string"])


def repeated_spans(docs: DataFrame, measure: Measure) -> DataFrame:
    """``k_id, k_text, a, b``: ranges of letters, which may overlap, of all repeated passages.

    ``docs`` has ``k_id, k_text`` and ``raw``, the bytes of the texts. Groups of up to 1,000 different
    surroundings are compared by suffix array within one task. The strings of larger groups are counted
    one by one over the whole cluster, so that a passage found in very many documents overloads no task.
    """
    in_words = measure.width == 8
    # In one step: two would keep two Python workers with their memory for every running task.
    anchors = saved(docs.mapInArrow(
        lambda batches: _anchor_batches(_word_codes(batches) if in_words else batches, measure),
        "k_id long, k_text long, place long, gram long, around long, a long, b long"),
        "passage-anchors")
    # Written first, so that the join shuffles both sides and Spark can split a very frequent anchor.
    twice = saved(anchors.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("gram"),
                  "passage-repeated-anchors")
    shared = saved(anchors.join(twice, "gram"), "passage-shared-anchors")
    kinds = saved(shared.groupBy("gram", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("k_id", "k_text", "place", "a", "b")).alias("first")),
        "passage-kinds")
    whole = shared.join(kinds.filter("n > 1").select("gram", "around"), ["gram", "around"]).select(
        "k_id", "k_text", "a", "b")
    mixed = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    cases = saved(kinds.join(mixed, "gram").select("gram", "kinds", "first.*"), "passage-cases")

    def letters(begin: Column | str, end: str) -> Column:
        begin = F.col(begin) if isinstance(begin, str) else begin
        return F.col("raw").substr((begin * measure.width + 1).cast("int"), ((F.col(end) - begin) * measure.width).cast("int"))

    coded = docs.mapInArrow(_word_codes, docs.schema) if in_words else docs
    sides = saved(coded.join(cases, ["k_id", "k_text"]).select(
        "gram", "kinds", "k_id", "k_text", "place",
        letters("a", "place").alias("before"), letters(F.col("place") + measure.anchor, "b").alias("after")),
        "passage-sides")
    small = sides.filter(F.col("kinds") <= LARGEST_GROUP).repartition("gram").sortWithinPartitions("gram")
    spans = whole.unionByName(small.mapInArrow(
        lambda batches: _grouped_spans(batches, measure), "k_id long, k_text long, a long, b long"))
    large = sides.filter(F.col("kinds") > LARGEST_GROUP)
    if large.isEmpty():
        return spans
    strings = saved(large.mapInArrow(
        lambda batches: _strings(batches, measure), "k_id long, k_text long, a long, string binary"), "passage-strings")
    again = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("string")
    return spans.unionByName(strings.join(again, "string").select(
        "k_id", "k_text", "a", (F.col("a") + measure.passage).alias("b")))


def cut(raw: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """Bytes removed, number of removed runs and what is left of ``raw`` without the spans."""
    runs: list[list[int]] = []
    for a, b in sorted((a, min(b, len(raw))) for a, b in spans):
        if runs and a <= runs[-1][1]:
            runs[-1][1] = max(b, runs[-1][1])
        else:
            runs.append([a, b])
    edges = [0, *[x for run in runs for x in run], len(raw)]
    kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return len(raw) - len(kept), len(runs), kept


def _byte_spans(raw: bytes, spans: list[dict[str, int]] | None, measure: Measure) -> list[tuple[int, int]]:
    """Spans of words reach to the next word, so that the space behind them goes too."""
    if not spans or measure.width == 1:
        return [(s["a"], s["b"]) for s in spans or []]
    begins = [*word_places(raw)[0].tolist(), len(raw)]
    return [(begins[s["a"]], begins[s["b"]]) for s in spans]


def _cut_batches(batches: Iterator[pa.RecordBatch], measure: Measure) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raws = batch.column("raw").to_pylist()
        found = [cut(raw, _byte_spans(raw, spans, measure))
                 for raw, spans in zip(raws, batch.column("spans").to_pylist())]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([len(r) for r in raws], pa.int64()),
            pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()),
            pa.array([f[2] for f in found], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = PASSAGE,
                             in_words: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_bytes, n_removed, n_spans, kept_bytes``.

    Every byte goes that is covered by a string of ``length`` bytes, or words with ``in_words``, which
    also starts anywhere else, in the same or another row; the first occurrence goes too. Strings are
    judged on the input. Words are equal whatever space is between them. A null text is empty. Rows
    that repeat an id and text are copies of each other. ``kept_bytes`` may begin or end inside a
    character where a passage was cut out by bytes.
    """
    measure = Measure(length, 8 if in_words else 1)
    keyed = docs.select(F.col(doc_id).cast("long").alias("doc_id"), *row_keys(doc_id, text),
                        F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("raw"))
    spans = saved(repeated_spans(keyed.select("k_id", "k_text", "raw"), measure).groupBy("k_id", "k_text").agg(
        F.collect_set(F.struct("a", "b")).alias("spans")), "passage-spans")  # bounded by the text's length
    return keyed.join(spans, ["k_id", "k_text"], "left").select("doc_id", "raw", "spans").mapInArrow(
        lambda batches: _cut_batches(batches, measure),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated passages takes from every document, and the text that is left.

    A character that was cut in two is replaced in ``text``; the hash is that of the bytes.
    """
    left = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept_bytes").cast("string")).alias("text"))
