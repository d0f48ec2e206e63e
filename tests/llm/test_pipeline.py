"""Each stage of the corpus pipeline on made-up documents, with columns named like what the stages add."""


import pytest
from pyspark.sql import functions as F

import corpus_pipeline

OWN = ["copy", "copies", "rest", "p_top", "grade_score", "kept", "col"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good texts say "fine", poor ones "bad"; three are near copies, two share a passage of 60 words."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    tail = lambda i: " ".join(f"{'fine' if i % 2 else 'bad'}{k % 7} item{i * k}" for k in range(40))
    texts = {i: tail(i) for i in range(1, 61)}
    passage = " ".join(f"shared{k}" for k in range(60))
    texts |= {101: texts[1] + " more", 103: texts[1] + " words", 105: f"{tail(105)} {passage}", 107: f"{passage} {tail(107)}"}
    rows = [(i, t, "en", "ab"[i % 4 // 2], len(t), *OWN) for i, t in texts.items()] + [(None, None, None, None, None, *OWN)]
    own = ", ".join(f"{c} string" for c in OWN)
    spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {own}").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(1, 61)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return folder


def test_stages_keep_columns_and_do_their_part(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns
        rows = out.collect()
        assert all([r[c] for c in OWN] == OWN for r in rows)
        seen[name], docs = rows, spark.createDataFrame(rows, docs.schema)
    ids = {name: [r.doc_id for r in rows if r.doc_id is not None] for name, rows in seen.items()}
    assert set(ids["quality grades"]) == {*range(1, 61, 2), 101, 103, 105, 107}
    assert set(ids["near duplicates"]) == {*range(1, 61, 2), 105, 107}
    cut = {r.doc_id: r for r in seen["repeated passages"]}
    assert cut.keys() - {None} == {*range(1, 61, 2), 105, 107}
    assert all("shared" not in (r.text or "") and r.n_chars == (r.text and len(r.text)) for r in cut.values())
    words = lambda rows, s: sum(len(r.text.split()) for r in rows if r.source == s and r.text)
    before, after = seen["repeated passages"], seen["source mix"]
    total = words(before, "a") + words(before, "b")
    assert words(after, "a") + words(after, "b") == pytest.approx(1.5 * total, rel=0.1)
    tokens = corpus_pipeline.tokenize(spark, docs.filter(F.col("doc_id") == 105), tables).collect()
    assert {r["sample"] for r in tokens} == {0, 1}
