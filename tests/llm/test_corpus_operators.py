"""The corpus operators on small tables with nulls, empty and repeated rows, and foreign columns."""

import hashlib
import math
import random
from collections import Counter
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from topicweave.llm import (
    near_duplicates, quality_classifier, quality_rules, repeated_passages, similar_vectors, source_mixing,
    suffix_tree_model, web_archive,
)
from topicweave.llm.tables import saved
from topicweave.session import checkpoint_root, run_folder

SCHEMA = "doc_id long, text string, source string, size string, part string, spans string"
LONG = " ".join(f"word{i}" for i in range(150))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [LONG, LONG, LONG + " more", "other " * 3, "", None, None, " ".join(f"new{i}" for i in range(90))]
    rows = [(i, t, None if i == 3 else f"s{i % 2}", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, None, None, None, None, None)], SCHEMA)


def test_near_duplicates(docs):
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {0: (0, True), 1: (0, False), 2: (0, False), None: (None, True),
                   **{i: (i, True) for i in (3, 4, 5, 6, 7)}}


def test_near_duplicates_match_all_pairs(spark):
    """Copies of one text with few to many changed words: some links, and many pairs just below the threshold."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(120)]
    texts = []
    for k in range(150):
        words = base * (2 if k % 30 == 0 else 1)
        for _ in range(k % 9):
            words[rng.randrange(len(words))] = f"w{rng.randrange(400)}"
        texts.append(" ".join(words[:len(words) - k % 4]))
    known = near_duplicates.WordHashes()
    bags = [near_duplicates.shingle_bag(t.encode().split(), known) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if near_duplicates.similarity(bags[a], bags[b]) >= 0.8 and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    assert 3 < len(set(label)) < 140
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(label))


def test_repeated_passages_match_all_windows(docs):
    raws = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen = Counter(b[i:i + 400] for b in raws.values() for i in range(len(b) - 399))
    for row in repeated_passages.remove_repeated_passages(docs).collect():
        raw = raws[row.doc_id]
        gone = {i + k for i in range(len(raw) - 399) if seen[raw[i:i + 400]] > 1 for k in range(400)}
        assert bytes(row.kept_bytes) == bytes(b for i, b in enumerate(raw) if i not in gone)
        assert (row.n_bytes, row.n_removed) == (len(raw), len(gone))


def test_repeated_passages_by_words(spark):
    """Runs of 51 short words are far below 400 bytes; each is cut wherever it stands, runs of 50 stay."""
    rng = random.Random(3)
    run, short = ([rng.choice("abcdefgü") * rng.randrange(1, 4) for _ in range(n)] for n in (51, 50))
    texts = [[f"{k}-{i}" for i in range(60)] for k in range(8)]
    for k in range(4):
        texts[k][10 * k:10 * k] = run[k % 2:] + ["x"] * 3 if k == 3 else run
        texts[k + 4][10 * k:10 * k] = short
    rows = [(k, ("\n" if k % 2 else " ").join(words)) for k, words in enumerate(texts)] + [(8, ""), (9, None)]
    seen = Counter(tuple(w[i:i + 51]) for w in texts for i in range(len(w) - 50))
    got = repeated_passages.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), length=51, in_words=True).collect()
    assert len(got) == 10 and {r.doc_id for r in got if r.n_removed} == {0, 1, 2}
    for row in got:
        words = texts[row.doc_id] if row.doc_id < 8 else []
        gone = {i + k for i in range(len(words) - 50) if seen[tuple(words[i:i + 51])] > 1 for k in range(51)}
        assert bytes(row.kept_bytes).decode().split() == [w for i, w in enumerate(words) if i not in gone]


def test_pipeline_cuts_passages_below_400_bytes(spark):
    run = " ".join("abcdefghij"[i % 10] + str(i) for i in range(51))
    docs = spark.createDataFrame([(1, f"one {run} two", 0), (2, f"three {run} four", 0), (3, run[:-1], 0)],
                                 "doc_id long, text string, n_chars int")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {1: "one two", 2: "three four", 3: run[:-1]}


def test_mix_meets_targets(docs):
    rows = source_mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    assert all(r.copies <= 2 for r in rows)
    assert sum(r.size for r in rows) * 1.5 == pytest.approx(sum({r.source: r.target for r in rows}.values()))


def test_scores_and_statistics_cover_every_row(docs):
    scored = suffix_tree_model.score_texts(docs, F.col("doc_id") == 7).collect()
    assert len(scored) == docs.count() and all(r.score < 0 for r in scored)
    assert {r.n_tokens for r in scored if r.doc_id in (4, 5, 6)} == {1}
    assert quality_rules.text_statistics(docs).filter("n_words = 0").count() == 4


def test_scores_match_a_plain_suffix_tree(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["The", "thé", "then", "other", "hen", "a"]) for _ in range(rng.randrange(60)))
             for _ in range(40)] + [None, "", "zebra Ünknown"]
    depth = suffix_tree_model.DEPTH
    spelled = [b"\n" * depth + b" ".join([*suffix_tree_model.words_of(t), b"\n"]) for t in texts]
    follows = {}
    for raw in spelled[:-1]:  # the last text is held out
        for i in range(depth, len(raw)):
            for k in range(depth + 1):
                follows.setdefault(raw[i - k:i], Counter())[raw[i]] += 1

    @cache
    def probability(context, byte):
        """With the longest context kept of this one's suffixes."""
        seen = follows.get(context)
        if seen is None or not kept(context):
            return probability(context[1:], byte) if context else 1 / 256
        shorter = probability(context[1:], byte) if context else 1 / 256
        return (seen[byte] + len(seen) * shorter) / (seen.total() + len(seen))

    @cache
    def kept(context):
        seen = follows[context]
        return not context or sum(n * math.log(n / seen.total() / probability(context[1:], b))
                                  for b, n in seen.items()) > 10 + len(seen)

    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in suffix_tree_model.score_texts(rows, F.col("doc_id") == len(texts) - 1).collect()}
    assert sum(map(kept, follows)) > 5
    for k, raw in enumerate(spelled):
        assert got[k] == pytest.approx(sum(
            math.log10(probability(raw[i - depth:i], raw[i])) for i in range(depth, len(raw))))


def test_scores_do_not_depend_on_parts_and_store_less_than_the_texts(spark, monkeypatch):
    rng = random.Random(5)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(900)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stored = Path(checkpoint_root(spark))
    before = set(stored.rglob("suffix-*/*/part-*"))
    whole = {r.doc_id: r.score for r in suffix_tree_model.score_texts(rows.coalesce(1), F.col("doc_id") % 7 == 2).collect()}
    assert sum(f.stat().st_size for f in set(stored.rglob("suffix-*/*/part-*")) - before) < sum(map(len, texts))
    monkeypatch.setattr(suffix_tree_model, "BRANCH_BYTES", 50_000)
    dealt = suffix_tree_model.score_texts(rows.repartition(3), F.col("doc_id") % 7 == 2).collect()
    assert {r.doc_id: r.score for r in dealt} == pytest.approx(whole)


def test_passages_in_words_take_one_python_worker_per_task(docs, monkeypatch, capsys):
    steps = []

    def saved_and_explained(df, name):
        df.explain()
        steps.append((name, capsys.readouterr().out.count("MapInArrow")))
        return saved(df, name)

    monkeypatch.setattr(repeated_passages, "saved", saved_and_explained)
    repeated_passages.remove_repeated_passages(docs, length=10, in_words=True)
    assert dict(steps)["passage-anchors"] == 1


def test_grades_without_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = quality_classifier.fit_on_labels(docs, labels)
    assert quality_classifier.grade_texts(docs, model).count() == docs.count()


def test_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]),
            (7, [1.0, 0.0]), (8, [1.0, None]), (9, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors.link_similar_vectors(vectors).collect()}
    assert got == {1: (2, 1), 2: (2, 1), 7: (2, 1), **{i: (0, i) for i in (3, 4, 5, 6, 8, 9)}}
    assert similar_vectors.link_similar_vectors(vectors.limit(0)).count() == 0


def test_archive_round_trip(spark):
    page = "<p>ü</p>" * 200
    rows = [(1, "http://a b", page), (2, None, page), (3, "u", "short"), (4, "u", "short"), (5, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = web_archive.write_archives(web_archive.mark_revisits(pages), run_folder(spark, "archive-test"))
    got = {r.page_id: r for r in web_archive.read_archives(archives).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), **{i: ("response", None) for i in (2, 3, 4, 5)}}
    for i, _, html in rows:
        raw = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert source_mixing.mix_sources(none).count() == 0
    assert suffix_tree_model.score_texts(none, F.lit(False)).count() == 0


def test_grades_count_repeated_ratings_once(spark):
    """Made-up texts: good ones say "fine", poor ones "bad"; one good text and its rating repeat often."""
    texts = [(i, f"{'fine' if i % 2 else 'bad'} text {i}") for i in range(60)]
    marks = [(i, i % 2, 0) for i in range(60)]
    docs = spark.createDataFrame(texts + [texts[1]] * 50 + [(None, None)], "doc_id long, text string")
    once = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    often = spark.createDataFrame(marks + [marks[1]] * 50 + [(None, 1, 0), (3, None, None)], once.schema)
    model = quality_classifier.fit_on_labels(docs, often)
    plain = quality_classifier.fit_on_labels(docs.distinct(), once)
    assert model.weights == pytest.approx(plain.weights)
    graded = quality_classifier.grade_texts(docs, model).filter("doc_id IS NOT NULL").collect()
    assert all((r.p_top >= 0.5) == (r.doc_id % 2 == 1) for r in graded)
