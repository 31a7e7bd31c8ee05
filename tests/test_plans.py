"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import io
import tempfile
from contextlib import redirect_stdout


from kwtopics.operators.inference import infer_topics
from kwtopics.plans import dictionary
from tests.test_inference import docs_frame, model


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_dictionary_scan_reads_only_the_line(spark, small_dir):
    text = plan_text(dictionary.keyword_counts(spark, small_dir))
    assert "ReadSchema: struct<value:string>" in text


def test_broadcast_inference_does_not_shuffle_records(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/docs"
    docs_frame(spark).write.parquet(path)
    out = infer_topics(spark.read.parquet(path), model(spark))
    assert "Exchange" not in plan_text(out)
    joined = infer_topics(spark.read.parquet(path), model(spark), broadcast_limit_bytes=0)
    assert "Exchange" in plan_text(joined)


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_reports_limit_before_the_shuffle(spark, small_dir):
    from kwtopics.plans import models

    for df in (models.topic_top_keywords(spark, small_dir), models.topic_top_terms(spark, small_dir)):
        plan = executed_plan(df)
        assert plan.count("WindowGroupLimit") >= 2  # a partial limit runs in every task
    assert "TakeOrderedAndProject" in executed_plan(dictionary.top_keywords(spark, small_dir))


def test_line_frequency_scans_the_log_once(spark, small_dir):
    text = plan_text(dictionary.keyword_line_frequency(spark, small_dir))
    assert text.count("ReadSchema") == 1


def test_glob_prefix_reaches_the_scan(spark, small_dir):
    assert "StringStartsWith(source_path,bid_data/bid2026-11-0)" in plan_text(dictionary.read_log_lines(spark, small_dir))
