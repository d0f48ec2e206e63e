"""The parts of the corpus operators that need no Spark, against plain definitions."""

import os
import random
import time
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from topicweave.llm import (
    near_duplicates, quality_classifier, quality_rules, repeated_passages, sampled_segmentation, suffix_tree_model,
    web_archive,
)


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(1)
    for _ in range(500):
        text = bytes(rng.choice(b"abc"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(40)))
        assert repeated_passages.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_words_match_windows():
    rng = random.Random(2)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(40))]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        assert quality_rules.repeated_words(words) == len(inside)


def test_rules_separate_two_groups():
    x = np.concatenate((np.linspace(0, 1, 60), np.linspace(2, 3, 30)))
    rules = quality_rules.learn_rules({"x": x}, x > 1.5)
    assert len(rules) == 1 and rules[0][0][:2] == ("x", ">") and 1 < rules[0][0][2] < 2
    assert quality_rules.learn_rules({"x": np.empty(0)}, np.empty(0, bool)) == []


def test_signatures_estimate_weighted_similarity():
    def bag(counts):
        return np.arange(len(counts), dtype=np.uint64), np.array(counts)

    a, b = bag([1] * 50 + [9] * 10), bag([1] * 50 + [3] * 10)
    x, y = near_duplicates.signatures([a, b])
    assert near_duplicates.similarity(a, b) == pytest.approx(80 / 140)
    assert abs((x == y).mean() - 80 / 140) < 0.2
    assert np.isinf(near_duplicates.signatures([bag([])])).all()


def test_wide_zip_directories(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)  # so that a small file gets 64-bit records
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.writestr("one", b"x" * 50)
        archive.writestr("packed", b"y" * 50, zipfile.ZIP_DEFLATED)
        archive.writestr("two", b"z" * 20)
    with pa.OSFile(str(tmp_path / "a.zip")) as file:
        members = web_archive.zip_members(file)
        assert {n: file.read_at(size, at) for n, (at, size) in members.items()} == {"one": b"x" * 50, "two": b"z" * 20}


def test_segmentations_differ_and_decode_to_the_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        words = sampled_segmentation.Vocabulary(file.read())
    texts = ["two  words\n", "日本 😀", "", None, "x" * 300]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(5), "text": texts, "seed": range(5)})
    rows = sampled_segmentation._segment(words, batch, 3).to_pylist()
    assert all(words.decode(r["ids"]) == (texts[r["doc_id"]] or "") for r in rows)
    assert len({(r["doc_id"], tuple(r["ids"])) for r in rows}) == len(rows)


def test_samples_are_drawn_without_replacement():
    """Every segmentation of a short word turns up, unlikely ones too, each in its own proportion."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        words = sampled_segmentation.Vocabulary(file.read())
    lattice = sampled_segmentation.Lattice(words, ["▁a", "▁the"])

    def spellings(place):
        if lattice.is_end[place]:
            return {(): 1.0}
        row = lattice.rank[place]
        return {(e, *rest): lattice.chance[e] * p for e in range(lattice.first[row], lattice.first[row + 1])
                for rest, p in spellings(lattice.end[e]).items()}

    every = {(*x, *y): p * q for x, p in spellings(0).items() for y, q in spellings(lattice.start[1]).items()}
    assert sum(every.values()) == pytest.approx(1)
    text, seeds = np.array([0, 1]), np.arange(4000, dtype=np.uint64)
    all_drawn = sampled_segmentation.sample_paths(lattice, [text] * 20, seeds[:20], len(every) + 5)
    assert all({tuple(e.tolist()) for e, *_ in drawn} == every.keys() and len(drawn) == len(every) for drawn in all_drawn)
    for drawn in all_drawn:
        assert [p for _, p, _ in drawn] == pytest.approx([np.log(every[tuple(e.tolist())]) for e, *_ in drawn])
    drawn = sampled_segmentation.sample_paths(lattice, [text] * 4000, seeds, 2)
    likely = sorted(every, key=every.get)[-3:]
    for one in likely:
        first = sum(tuple(d[0][0].tolist()) == one for d in drawn) / 4000
        second = sum(tuple(d[1][0].tolist()) == one for d in drawn) / 4000
        after = sum(p * every[one] / (1 - p) for other, p in every.items() if other != one)
        assert abs(first - every[one]) < 0.04 and abs(second - after) < 0.04


def test_segmentations_do_not_depend_on_their_batch():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        words = sampled_segmentation.Vocabulary(file.read())
    texts = ["a few words", "I", "", "more of the words"]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(4), "text": texts, "seed": [5, -6, 7, 8]})
    alone = [r for i in range(4) for r in sampled_segmentation._segment(words, batch.slice(i, 1), 2).to_pylist()]
    together = sampled_segmentation._segment(words, batch, 2).to_pylist()
    assert [(r["doc_id"], r["ids"]) for r in alone] == [(r["doc_id"], r["ids"]) for r in together]
    assert [r["doc_id"] for r in together] == [0, 0, 1, 1, 2, 3, 3]


def test_distinct_sequences_cost_about_as_much_as_sorting():
    values = np.random.default_rng(1).integers(0, 1 << 62, 2_000_000).astype(np.uint64)

    def seconds(work):
        times = []
        for _ in range(3):
            begun = time.thread_time()
            work()
            times.append(time.thread_time() - begun)
        return min(times)

    assert seconds(lambda: suffix_tree_model._distinct_of([values, values])) < 6 * seconds(
        lambda: np.sort(np.concatenate([values, values])))
    keys, counts = suffix_tree_model._merged([(np.array([2, 5], np.uint64), np.array([1, 4])),
                                              (np.array([1, 5], np.uint64), np.array([3, 2]))])
    assert (keys.tolist(), counts.tolist()) == ([1, 2, 5], [3, 1, 6])


@pytest.mark.parametrize("kind", [near_duplicates.WordHashes, quality_classifier._Features])
def test_remembered_words_stay_few(kind):
    known = kind()
    assert max(len(known) for i in range(300_000) if known[b"%d" % i] is not None) <= 250_000
