"""Global numbering against a plain sort."""

import random

from topicweave.operators.numbering import number_rows


def test_numbers_follow_the_order_without_gaps(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, "a", "b"]), i, f"row {i}", rng.random()) for i in range(500)]
    table = spark.createDataFrame(rows, "name string, id long, row string, place double").repartition(7, "id")
    got = sorted(number_rows(table, "name", "id", into="n").collect(), key=lambda r: r.n)
    assert [r.n for r in got] == list(range(500))
    assert [tuple(r)[:4] for r in got] == sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert number_rows(table.limit(0), "id").count() == 0
