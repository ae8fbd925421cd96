"""Physical plans: no Python on data rows, pruned scans, broadcast
dimensions and a single shuffle of whole posts for scoring."""

from __future__ import annotations

import pytest

from sirenspark.plans import feed, messages, training

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    (training, "score_posts"), (training, "evaluate_city_models"), (training, "term_buckets"),
    (feed, "parse_status_payloads"), (feed, "clean_post_text"), (feed, "top_authors_per_city"),
    (feed, "approx_top_terms"), (messages, "classify_messages_batch"),
    (messages, "latest_message_per_sentence"), (messages, "out_of_order_messages"),
]


@pytest.mark.parametrize("module,name", JOBS)
def test_no_python_evaluation(spark, sf_small, module, name):
    text = plan_text(getattr(module, name)(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES)


def test_scoring_reads_and_shuffles_posts_once_before_expanding_terms(spark, sf_small):
    from sirenspark.operators import naive_bayes

    t = training.trained_models(spark, sf_small)
    pruning = "spark.sql.optimizer.dynamicPartitionPruning.enabled"  # its subqueries repeat the plan's text
    spark.conf.set(pruning, "false")
    try:
        lines = plan_text(naive_bayes.score(t.posts, t.models, training.POST_KEY, carry=["split", "label"])).splitlines()
    finally:
        spark.conf.unset(pruning)
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(file_name" in line]
    expanded = [i for i, line in enumerate(lines) if "Generate inline(tf" in line]
    assert len(shuffles) == len(expanded) == 1
    assert expanded[0] < shuffles[0]     # a plan reads from the bottom up
    assert sum("FileScan" in line and "file_name" in line for line in lines) == 1
    assert not any("SortMergeJoin" in line for line in lines)


def test_run_lookup_prunes_columns_and_broadcasts(spark, sf_small):
    from sirenspark.operators import dims
    from sirenspark.sources import tables as tb

    df = dims.run_topics(tb.read_table(spark, sf_small, tb.CAPTURE_RUNS), tb.read_table(spark, sf_small, tb.CITY_TOPICS))
    text = plan_text(df)
    assert "BroadcastHashJoin" in text
    assert "ReadSchema: struct<run_id:bigint,alias:string>" in text     # keyword, hashtag pruned
