"""A language model for scoring texts: a probabilistic suffix tree over bytes.

The tree keeps a context of up to seven bytes only if what follows it differs clearly from what
follows its next shorter suffix. Each kept context smooths its distribution of next bytes with that
of its suffix. A text is scored by the longest kept suffix before each byte. Texts are lower-cased
(A-Z), every word is followed by a space and every text by an end mark, so the score is the
probability of the sequence of words.

The tree grows with the corpus and is never in one place. Contexts that end in similar bytes form
a branch, and tasks grow whole branches. The texts are packed into parts. Each part sends every
branch its own distinct byte sequences, as one sorted and compressed array, and gets back their
probabilities in the same order, so no sequence is ever a row of its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicweave.llm.tables import read_table, saved, text_groups

DEPTH = 7
TRUNK = 3  # levels of the tree that are grown once, from sequences of up to three bytes
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
END = b"\n"
PART_BYTES = 8 << 20
BRANCH_BYTES = 8 << 20
WORD_GROUPS = 1024
BYTE = np.uint64(8)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LOWER).split()


def sequences(spelled: list[bytes]) -> np.ndarray:
    """Every byte of the texts with the ``DEPTH`` bytes before it, as one number.

    From the highest byte: the three before it from the nearest on, the byte itself, then the others
    from the nearest on. In this order a branch is a range of numbers, and neighbours mostly share
    their probability. A text starts behind end marks.
    """
    raw = np.frombuffer(b"".join(END * DEPTH + s for s in spelled), np.uint8)
    out = np.zeros(max(0, len(raw) - DEPTH), np.uint64)
    for k in (6, 5, 4, 7, 3, 2, 1, 0):
        out <<= BYTE
        out |= raw[k:len(raw) - DEPTH + k]
    inside = np.ones(len(out), bool)
    for start in np.cumsum([len(s) + DEPTH for s in spelled])[:-1]:
        inside[start - DEPTH:start] = False
    return out[inside]


def _grams(numbers: np.ndarray) -> np.ndarray:
    """The same sequences in the order of the text: the byte itself lowest, the farthest one highest."""
    turned = numbers.byteswap()
    low = turned & np.uint64(0xFFFFFFFF)
    return turned ^ low | low << BYTE & np.uint64(0xFFFFFFFF) | low >> np.uint64(24)


def _packed(values: np.ndarray) -> bytes:
    """Compressed, with the first bytes of all values before the second ones, and so on."""
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(data, size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(width, size).T).view(kind).reshape(-1)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = _starts(keys)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`_summed`, for parts whose own keys are distinct and ascend."""
    keys = _distinct_of([own for own, _ in parts])
    counts = np.zeros(len(keys), np.int64)
    for own, n in parts:
        counts[np.searchsorted(keys, own)] += n
    return keys, counts


def _distinct_of(parts: list[np.ndarray]) -> np.ndarray:
    """Distinct values, ascending. Sorting millions of numbers is much faster than hashing them, as np.unique does."""
    values = np.sort(np.concatenate(parts))
    return values[_starts(values)]


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1])))


def grow(grams: np.ndarray, counts: np.ndarray, logs: np.ndarray, levels: range, evidence: float = 10.0) -> np.ndarray:
    """Natural logarithms of the grams' last bytes behind the bytes before them, after more levels of the tree.

    ``counts`` are those in the training texts and may be 0; ``logs`` come from the levels before. A
    context stays if its likelihood gain over its suffix exceeds ``evidence`` and one unit for each
    different next byte. The empty context always stays.
    """
    logs = logs.copy()
    for level in levels if len(grams) else ():
        key = grams & np.uint64((1 << 8 * (level + 1)) - 1)
        order = np.argsort(key)
        key = key[order]
        first = _starts(key)
        count, shorter = np.add.reduceat(counts[order], first).astype(float), logs[order[first]]
        context = _starts(key[first] >> BYTE)
        nexts = np.diff(context, append=len(first))
        kinds, total = np.add.reduceat((count > 0).astype(float), context), np.add.reduceat(count, context)
        share = np.maximum(count, 1) / np.repeat(np.maximum(total, 1), nexts)
        gain = np.add.reduceat(count * (np.log(share) - shorter), context)
        kept = np.repeat(gain > evidence + kinds if level else total > 0, nexts)
        kinds, total = np.repeat(kinds, nexts)[kept], np.repeat(total, nexts)[kept]
        shorter[kept] = np.log((count[kept] + kinds * np.exp(shorter[kept])) / (total + kinds))
        logs[order] = np.repeat(shorter, np.diff(first, append=len(key)))
    return logs


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Neighbouring rows in tables of some ``PART_BYTES`` of text."""
    own, total = [], 0
    for batch in batches:
        size = total + np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64))
        start = 0
        for full in np.flatnonzero(np.diff(size // PART_BYTES, prepend=total // PART_BYTES)).tolist():
            yield pa.Table.from_batches([*own, batch.slice(start, full + 1 - start)])
            own, start = [], full + 1
        own.append(batch.slice(start))
        total = int(size[-1]) if len(size) else total
    if sum(map(len, own)):
        yield pa.Table.from_batches(own)


def _word_groups(words: Iterable[bytes]) -> dict[int, list[bytes]]:
    """Different words by group, in the order given."""
    groups: dict[int, list[bytes]] = {}
    for word in words:
        groups.setdefault(crc32(word) % WORD_GROUPS, []).append(word)
    return groups


PACKED = "part long, texts binary, word_group int, words binary, gram int, n long, seen long, counts binary"


def _pack_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part one row with its spelled ``texts``, one for each group of its ``words`` and each three-byte ``gram``.

    ``n`` counts a gram in the training texts, ``seen`` in all; ``counts`` has those of the words in training texts.
    """
    schema = pa.schema([("part", pa.int64()), ("texts", pa.binary()), ("word_group", pa.int32()), ("words", pa.binary()),
                        ("gram", pa.int32()), ("n", pa.int64()), ("seen", pa.int64()), ("counts", pa.binary())])

    def rows(part: int, **columns: pa.Array) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        columns["part"] = pa.array(np.full(size, part))
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(size, f.type)) for f in schema], schema=schema)

    for i, table in enumerate(_parts(batches)):
        part = (TaskContext.get().partitionId() << 32) + i
        words, spelled, found = Counter(), [], []
        texts, unseen = table["text"].to_pylist(), table["held_out"].to_pylist()
        for text, held_out in zip(texts, unseen):
            own = words_of(text)
            words.update(dict.fromkeys(own, 0) if held_out else own)
            spelled.append(b" ".join([*own, END]))
        for start, stop in text_groups(texts):
            for held_out in (False, True):
                group = [s for s, h in zip(spelled[start:stop], unseen[start:stop]) if h == held_out]
                short = (_grams(sequences(group)) & np.uint64((1 << 8 * TRUNK) - 1)).astype(np.int32)
                grams, seen = np.unique(short, return_counts=True)
                found.append((grams, seen * (not held_out), seen))
        grams, n, seen = map(np.concatenate, zip(*found))
        names, n = _summed(grams, n)
        sink = pa.BufferOutputStream()
        packed = table.drop_columns("text").append_column("spelled", pa.array(spelled, pa.binary())).combine_chunks()
        with pa.ipc.new_stream(sink, packed.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))) as out:
            out.write_table(packed)
        yield rows(part, texts=pa.array([sink.getvalue().to_pybytes()], pa.binary()))
        if groups := _word_groups(words):
            yield rows(part, word_group=pa.array(list(groups), pa.int32()),
                       words=pa.array([compress(b" ".join(g), 1) for g in groups.values()], pa.binary()),
                       counts=pa.array([_packed(np.array([words[w] for w in g])) for g in groups.values()], pa.binary()))
        yield rows(part, gram=pa.array(names), n=pa.array(n), seen=pa.array(_summed(grams, seen)[1]))


def _branch_starts(grams: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The lowest number of every branch but the first; each has some ``BRANCH_BYTES`` sequences.

    A branch never splits the sequences behind the same three bytes.
    """
    context = (grams & 255) << 16 | grams & 0xFF00 | grams >> 16
    order = np.argsort(context)
    return context[order][np.diff(np.cumsum(seen[order]) // BRANCH_BYTES, prepend=0) > 0].astype(np.uint64) << np.uint64(40)


def _distinct(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The sequences of a part, ascending, with their counts in its training texts."""
    spelled, unseen = texts["spelled"].to_pylist(), texts["held_out"].to_pylist()
    found = []
    for start, stop in text_groups(spelled):
        for held_out in (False, True):
            keys, n = np.unique(sequences([s for s, h in zip(spelled[start:stop], unseen[start:stop]) if h == held_out]),
                                return_counts=True)
            found.append((keys, n * (not held_out)))
    return _merged(found)


def word_counts(packed: DataFrame) -> DataFrame:
    """``part, word_group, counts, kinds, tokens``: the counts of each part's words in all training texts, in their order.

    ``kinds`` and ``tokens`` are the numbers of different and of all training words in the group.
    """

    def count(rows: pa.Table) -> pa.Table:
        groups, total = [decompress(w).split() for w in rows["words"].to_pylist()], Counter()
        for words, counts in zip(groups, rows["counts"].to_pylist()):
            for word, n in zip(words, _unpacked(counts, len(words), np.int64).tolist()):
                total[word] += n
        return pa.table({
            "part": rows["part"], "word_group": rows["word_group"],
            "counts": pa.array([_packed(np.array([total[w] for w in words])) for words in groups], pa.binary()),
            "kinds": np.full(len(groups), sum(n > 0 for n in total.values())),
            "tokens": np.full(len(groups), total.total())})

    return packed.filter("words IS NOT NULL").select("part", "word_group", "words", "counts").groupBy(
        "word_group").applyInArrow(
        count, "part long, word_group int, counts binary, kinds long, tokens long")


def sequence_probabilities(packed: DataFrame) -> DataFrame:
    """``part, branch, size, changes, logs``: natural logarithms for the sequences of each part that belong to a branch.

    They are in ascending order of the sequences; ``changes`` has a bit for each, set where ``logs`` goes on.
    They are sent in single precision and summed in double precision. The three shortest levels of the
    tree only need the counts of three-byte sequences and are grown from one small table; the others by branch.
    """
    short = packed.filter("gram IS NOT NULL").groupBy("gram").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")).toArrow()
    grams, n, seen = (short[c].to_numpy().astype(np.int64) for c in ("gram", "n", "seen"))
    order = np.argsort(grams)
    grams, n, seen = grams[order], n[order], seen[order]
    trunk = grow(grams.astype(np.uint64), n, np.full(len(grams), -np.log(256)), range(TRUNK))
    shared = packed.sparkSession.sparkContext.broadcast((_branch_starts(grams, seen), grams.astype(np.uint64), trunk))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = shared.value[0]
        for batch in batches:
            for part, texts in zip(batch["part"].to_pylist(), batch["texts"]):
                keys, counts = _distinct(pa.ipc.open_stream(texts.as_buffer()).read_all())
                cuts = [0, *np.searchsorted(keys, starts).tolist(), len(keys)]
                rows = [(part, branch, stop - start, _packed(keys[start:stop]), _packed(counts[start:stop].astype(np.uint32)))
                        for branch, (start, stop) in enumerate(zip(cuts, cuts[1:])) if stop > start]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)],
                                                 ["part", "branch", "size", "keys", "counts"])

    def answer(rows: pa.Table) -> pa.Table:
        asked = list(zip(rows["size"].to_pylist(), rows["keys"].to_pylist(), rows["counts"].to_pylist()))
        merged, waiting = (np.zeros(0, np.uint64), np.zeros(0, np.int64)), []
        for i, (size, keys, counts) in enumerate(asked, 1):
            waiting.append((_unpacked(keys, size, np.uint64), _unpacked(counts, size, np.uint32).astype(np.int64)))
            if i == len(asked) or sum(len(w[0]) for w in waiting) > max(BRANCH_BYTES // 8, len(merged[0])):
                merged, waiting = _merged([merged, *waiting]), []
        keys, n = merged
        grams, (_, short, trunk) = _grams(keys), shared.value
        known = trunk[np.searchsorted(short, grams & np.uint64((1 << 8 * TRUNK) - 1))]
        logs, answers = grow(grams, n, known, range(TRUNK, DEPTH + 1)), []
        for size, own, _ in asked:
            found = logs[np.searchsorted(keys, _unpacked(own, size, np.uint64))]
            first = _starts(found)
            changes = np.zeros(size, bool)
            changes[first] = True
            answers.append((np.packbits(changes).tobytes(), _packed(found[first].astype(np.float32))))
        changes, logs = zip(*answers)
        return pa.table({"part": rows["part"], "branch": rows["branch"], "size": rows["size"],
                         "changes": pa.array(changes, pa.binary()), "logs": pa.array(logs, pa.binary())})

    return packed.filter("texts IS NOT NULL").select("part", "texts").mapInArrow(
        ask, "part long, branch long, size long, keys binary, counts binary").groupBy("branch").applyInArrow(
        answer, "part long, branch long, size long, changes binary, logs binary")


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: scores by the suffix tree and by single words.

    Learns from all rows but those where ``held_out`` is true. Columns: ``doc_id, held_out, n_tokens,
    n_known, train_tokens, base_score, score``. Tokens are the words and one end mark per text; a
    null text has only that. ``base_score`` uses word frequencies alone, with one added to each.

    Texts are packed into parts of some 8 MB. Each part gets the counts of its own words and the
    probabilities of its own byte sequences only, so no task holds the vocabulary or the tree.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    packed = saved(rows.mapInArrow(_pack_parts, PACKED), "suffix-parts")
    words = saved(word_counts(packed), "suffix-words")
    total = words.select("word_group", "kinds", "tokens").distinct().agg(F.sum("tokens"), F.sum("kinds")).first()
    texts = rows.filter(~F.col("held_out")).count()
    tokens, kinds = (total[0] or 0) + texts, (total[1] or 0) + (texts > 0)
    facts = packed.filter("texts IS NOT NULL").select("part", "texts").unionByName(
        words.select("part", "word_group", "counts"), allowMissingColumns=True).unionByName(
        sequence_probabilities(packed), allowMissingColumns=True)

    def score(facts: pa.Table) -> pa.Table:
        documents = pa.ipc.open_stream(pc.drop_null(facts["texts"])[0].as_buffer()).read_all()
        spelled = documents["spelled"].to_pylist()
        groups, known = _word_groups(dict.fromkeys(chain.from_iterable(map(bytes.split, spelled)))), {}
        own = facts.filter(pc.is_valid(facts["word_group"]))
        for group, counts in zip(own["word_group"].to_pylist(), own["counts"].to_pylist()):
            known.update(zip(groups[group], _unpacked(counts, len(groups[group]), np.int64).tolist()))
        logs = dict(zip(known, np.log10(np.array(list(known.values()), float) + 1).tolist()))
        answers = facts.filter(pc.is_valid(facts["logs"])).sort_by("branch")
        value = []
        for size, changes, own in zip(*(answers[c].to_pylist() for c in ("size", "changes", "logs"))):
            run = np.cumsum(np.unpackbits(np.frombuffer(changes, np.uint8), count=size), dtype=np.int64) - 1
            value.append(_unpacked(own, int(run[-1]) + 1, np.float32).astype(float)[run])
        value = np.concatenate(value) / np.log(10)
        split, asked = [], []
        for i, k in text_groups(spelled):
            wanted = sequences(spelled[i:k])
            order = np.argsort(wanted)
            wanted = wanted[order]
            first = _starts(wanted)
            asked.append((wanted[first], np.diff(first, append=len(wanted)), order.astype(np.int32),
                          np.array([len(s) for s in spelled[i:k]])))
            for words in map(bytes.split, spelled[i:k]):
                found = list(map(logs.__getitem__, words))  # 0 for words that are not in the training texts
                split.append((len(words) + 1, len(words) - found.count(0.0) + (texts > 0), sum(found) + np.log10(texts + 1)))
        keys, scores = _distinct_of([wanted for wanted, *_ in asked]), []
        for wanted, times, order, sizes in asked:
            each = np.empty(len(order))
            each[order] = np.repeat(value[np.searchsorted(keys, wanted)], times)
            scores.append(np.add.reduceat(each, np.cumsum(sizes) - sizes))
        lengths = np.array([s[0] for s in split], np.int64)
        return pa.table({
            "doc_id": documents["doc_id"], "held_out": documents["held_out"], "n_tokens": lengths,
            "n_known": pa.array([s[1] for s in split], pa.int64()),
            "train_tokens": np.full(len(split), tokens, np.int64),
            "base_score": np.array([s[2] for s in split]) - lengths * np.log10(tokens + kinds + 1),
            "score": np.concatenate(scores)})

    return facts.groupBy("part").applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; every seventh, chosen by a checksum of its id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, data_dir, "documents"), held_out)
