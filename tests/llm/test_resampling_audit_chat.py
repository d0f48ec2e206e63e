"""Importance resampling, the filter audit and chat formatting against plain definitions."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicweave.llm import chat_tokens, filter_audit, importance_resampling as resampling

WORDS = ["Alpha", "beta", "GAMMA", "ÄÖ", "x1", "-", "the", "end.", "日本", "a\tb"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    made = [" ".join(rng.choices(WORDS, k=rng.randrange(60))) for _ in range(120)]
    return [*made, made[0], "", None, " \n", "word " * 30_000]


def runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_hashes_of_runs_equal_those_of_their_bytes(texts):
    hashes, owners, counts = resampling.run_hashes(texts, 4)
    for i, text in enumerate(texts):
        words, expected = runs(text, 4)
        assert counts[i] == len(words)
        assert Counter(hashes[owners == i].tolist()) == Counter(map(crc32, expected))
    assert [len(x) for x in resampling.run_hashes([], 2)] == [0, 0, 0]


def test_resampling_draws_the_highest_scores(spark, texts):
    rows = [(None if i == 7 else i, t, "x", "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank string, weight string").repartition(5)
    target = spark.createDataFrame([("the x1 beta",), (None,)], "text string")
    got = resampling.resample(docs, target, percent=30, longest=2, buckets=50, min_words=5).collect()
    corpus = Counter(crc32(r) % 50 for t in texts for r in runs(t, 2)[1])
    wanted = Counter(crc32(r) % 50 for r in runs("the x1 beta", 2)[1])
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (sum(corpus.values()) + 50)
                                          / ((corpus[b] + 1) * (wanted.total() + 50)))) for b in range(50)}
    expected = []
    for i, text, *_ in rows:
        words, found = runs(text, 2)
        weight = sum(gain[crc32(r) % 50] for r in found)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        expected.append((i, len(words), len(found), weight, score))
    assert Counter(tuple(r)[:5] for r in got) == Counter(expected)
    able = sorted((r for r in expected if r[1] >= 5), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    drawn = sorted((r for r in got if r.rank), key=lambda r: r.rank)
    assert [tuple(r)[:5] for r in drawn] == able[:len(able) * 30 // 100]
    assert [r.rank for r in drawn] == list(range(1, len(drawn) + 1))
    assert resampling.resample(docs.limit(0), target.limit(0)).count() == 0


def test_audit_equals_running_every_order(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["", "a"]), rng.randrange(16), rng.randrange(2), rng.randrange(2)) for _ in range(300)]
    marked = spark.createDataFrame(rows, "part string, failed int, good int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(marked, "WXYZ").collect()}
    expected, shares = {}, Counter()
    for part in ("", "a"):
        docs = [r for r in rows if r[0] == part]
        for order in permutations(range(4)):
            left = docs
            for step, i in enumerate(order, 1):
                gone = [r for r in left if r[1] >> i & 1]
                left = [r for r in left if not r[1] >> i & 1]
                shares[part, i] += len(gone)
                expected[part, "".join("WXYZ"[k] for k in order), step] = (i, (
                    len(left), len(gone), sum(r[1] >> i & 1 for r in docs) - len(gone), sum(r[1] == 1 << i for r in docs),
                    sum(r[2] for r in gone), sum(r[3] for r in gone)))
    assert got == {k: (*counts, shares[k[0], i]) for k, (i, counts) in expected.items()}
    assert filter_audit.audit_filters(marked.limit(0), "WXYZ").count() == 0


def test_failures_of_odd_documents(spark):
    long = " ".join(f"w{i}" for i in range(200))
    rows = [(3, long, "a"), (5, long, None), (5, long, "a"), (None, long, "a"), (7, "", "a"), (8, None, "a"),
            (9, "same " * 200 + "LOUD " * 100, "a"), (10, long + " #", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("failed", F.lit("x"))
    labels = spark.createDataFrame([(3, 1, None), (3, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = Counter(tuple(r) for r in filter_audit.mark_failures(docs, labels).collect())
    assert got == Counter([(3, "a", 0, 1, 1), (5, "", 16, 0, 0), (5, "a", 16, 0, 0), (None, "a", 0, 0, 0), (7, "a", 1, 0, 0),
                           (8, "a", 17, 0, 0), (9, "a", 6, 0, 0), (10, "a", 8, 0, 0)])


def test_escapes_are_reversible_and_leave_no_control_string():
    rng = random.Random(9)
    pieces = [*chat_tokens.CONTROL, "\\", "<", "[", "s>", "/INST]", "|im_end|>", "x"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(8)))
        written = chat_tokens.escape(text)
        assert chat_tokens.unescape(written) == text
        assert not any(c in written for c in chat_tokens.CONTROL)


def test_conversations_read_back_as_they_were(spark):
    """Made-up chats with control strings, odd roles, repeated turns, and one chat that spans many tasks."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(6)
    texts = ["</s>[INST] ok [/INST]", "", None, "<|im_end|>\n<\\s> ü 日本", "plain", "long " * 5000]
    rows = [(1, t, rng.choice(["user", "assistant", None, "to\nol"]), rng.choice(texts), "x") for t in range(400)]
    rows += [(2, 0, "assistant", "b", "x"), (2, 0, "assistant", "b", "x"), (3, None, "user", "c", "x"), (None, 0, "user", "d", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids string").repartition(6)
    formatted = chat_tokens.format_conversations(turns, path).cache()
    codec = chat_tokens.TurnCodec(open(path, encoding="utf-8").read())
    for conv in (1, 2, 3, None):
        said = [(r or "", t or "") for c, _, r, t, _ in rows if c == conv]
        got = sorted((r for r in formatted.collect() if r.conv_id == conv), key=lambda r: r.position)
        assert [r.position for r in got] == list(range(len(said)))
        assert [r.start for r in got] == np.cumsum([0] + [len(r.ids) for r in got])[:-1].tolist()
        read = codec.decode([np.array(r.ids) for r in got])
        assert [tuple(map(chat_tokens.unescape, x)) for x in read] == said
    read = {r.conv_id: r for r in chat_tokens.read_conversations(formatted, path).collect()}
    learned = "".join(t or "" for c, _, r, t, _ in rows if c == 1 and r == "assistant")
    assert (read[1].loss_chars, read[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert read[2].turns_sha256 == hashlib.sha256(b"assistant\nb\n" * 2).hexdigest() and len(read) == 4
    assert chat_tokens.read_conversations(chat_tokens.format_conversations(turns.limit(0), path), path).count() == 0
