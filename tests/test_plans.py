"""Physical plans: Python only where payload bytes are decoded, single parses, hash-based
de-duplication and map-side range lookups."""

from topicweave.plans import flow_queries, invoice_queries, topic_queries, word_queries


def plan_of(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_invoice_word_and_topic_plans(spark, small_dir):
    for fn in (invoice_queries.invoice_headers, invoice_queries.invoice_latest_upsert, word_queries.word_count,
               topic_queries.topic_throughput_minutes, topic_queries.topic_backlog):
        plan = plan_of(fn(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, fn.__name__


def test_python_only_in_the_decoder(spark, small_dir):
    plan = plan_of(flow_queries.flow_top_talkers(spark, small_dir))
    assert "MapInArrow" in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_position_dedupe_is_hash_based(spark, small_dir):
    plan = plan_of(invoice_queries.invoice_headers(spark, small_dir))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_latest_versions_shuffle_once(spark, small_dir):
    plan = plan_of(invoice_queries.invoice_latest_upsert(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1


def test_zone_lookup_needs_no_shuffle_join(spark, small_dir):
    plan = plan_of(flow_queries.flow_zone_matrix(spark, small_dir))
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan and "BroadcastHashJoin" in plan


def test_scan_prunes_columns(spark, small_dir):
    plan = plan_of(word_queries.word_count(spark, small_dir))
    assert "ReadSchema: struct<value:string>" in plan


def test_flatten_parses_each_payload_once(spark, small_dir):
    from topicweave.operators import invoices as ops
    from topicweave.plans.common import topic

    flat = ops.flatten_invoices(ops.parsed_invoices(topic(spark, small_dir, "invoice_messages")))
    plan = plan_of(flat)
    assert plan.count("from_json") == 1 and "Generate" in plan


def test_offset_bounds_and_topic_filter_reach_the_scan(spark, small_dir):
    from pyspark.sql import functions as F

    from topicweave.plans.common import topic
    from topicweave.sources.topics import offset_range

    df = offset_range(topic(spark, small_dir, "plain_messages").filter(F.col("topic") == "order"), {("order", 0): 10}, {("order", 0): 20})
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")][0]
    assert "EqualTo(topic,order)" in pushed and "GreaterThanOrEqual(offset,10)" in pushed and "LessThan(offset,20)" in pushed
