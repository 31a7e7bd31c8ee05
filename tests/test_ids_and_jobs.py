"""Dense ids, sinks, model tables, dictionary and per-day jobs."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kwtopics.operators.ids import assign_dense_ids
from kwtopics.operators.parse import valid_lines
from kwtopics.sources.models import load_model, model_from_tables, save_model, validate_models

SEP = "\u0002"


def test_dense_ids_follow_the_order(spark):
    # Made-up rows: one file holds most of them, and some rows repeat.
    rnd = random.Random(7)
    rows = []
    for f in range(6):
        n = 2000 if f == 0 else 50  # one file holds most rows
        for i in range(n):
            rows.append((f"p/{f}", i, f"v{f}-{i}"))
    rows += rows[:30]  # repeated rows
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "source_path string, line_no bigint, value string").repartition(5)
    got = assign_dense_ids(df, num_partitions=7).select("doc_id", "source_path", "line_no", "value")
    want = df.withColumn(
        "doc_id", F.row_number().over(Window.orderBy("source_path", "line_no")) - 1
    ).select("doc_id", "source_path", "line_no", "value")
    g = sorted(tuple(r) for r in got.collect())
    w = sorted(tuple(r) for r in want.collect())
    assert [r[0] for r in g] == list(range(len(rows)))
    assert g == w


def _tables(spark, k=2, lengths_ok=True):
    meta = spark.createDataFrame(
        [(9, k, 1 << 20, "java_string_hashcode", 3.0, 1.1, 5, 1, None)],
        "model_id bigint, k int, num_features int, hash string, alpha double, beta double, "
        "max_iter int, seed bigint, created_at timestamp",
    )
    w = [(9, 1, [1.0, 2.0]), (9, 5, [0.0, 4.0])]
    if not lengths_ok:
        w.append((9, 6, [1.0]))
    weights = spark.createDataFrame(w, "model_id bigint, term_id int, weights array<double>")
    return meta, weights


def test_model_round_trip_and_checks(spark):
    meta, weights = _tables(spark)
    m = model_from_tables(meta, weights, 9)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    save_model(m, path)
    save_model(m, path)  # replaces the earlier model
    back = load_model(spark, path, k=2)
    assert (back.k, back.alpha, back.num_features) == (2, 3.0, 1 << 20)
    assert sorted((r[0], tuple(r[1])) for r in back.weights.collect()) == [(1, (1.0, 2.0)), (5, (0.0, 4.0))]
    with pytest.raises(ValueError):
        load_model(spark, path, k=3)
    bad_meta, bad_w = _tables(spark, lengths_ok=False)
    with pytest.raises(ValueError):
        model_from_tables(bad_meta, bad_w, 9)
    report = {r["model_id"]: r for r in validate_models(bad_meta, bad_w).collect()}
    assert report[9]["bad_length"] == 1 and report[9]["valid"] is False


def test_dense_ids_split_a_hot_group_of_copies(spark):
    from kwtopics.operators.ids import range_ordered

    # Made-up rows: one position delivered 3000 times among 1000 other lines.
    rows = [("p/hot", 0, "same")] * 3000 + [(f"p/{i % 7}", i, f"v{i}") for i in range(1000)]
    df = spark.createDataFrame(rows, "source_path string, line_no bigint, value string")
    per_part = (
        range_ordered(df, ["source_path", "line_no"], 8)
        .filter("source_path = 'p/hot'").groupBy(F.spark_partition_id()).count().collect()
    )
    assert len(per_part) >= 3 and max(r[1] for r in per_part) < 3000
    # The frame assign_dense_ids writes spreads the copies the same way.
    from kwtopics.operators import ids as ids_module

    seen = []
    real = ids_module.materialize

    def capture(frame, name):
        seen.append(frame)
        return real(frame, name)

    ids_module.materialize = capture
    try:
        got = assign_dense_ids(df, num_partitions=8)
    finally:
        ids_module.materialize = real
    hot_parts = seen[0].filter("source_path = 'p/hot'").groupBy(F.spark_partition_id()).count().collect()
    assert len(hot_parts) >= 3 and max(r[1] for r in hot_parts) < 3000
    assert sorted(r[0] for r in got.select("doc_id").collect()) == list(range(len(rows)))
    hot = sorted(r[0] for r in got.filter("source_path = 'p/hot'").select("doc_id").collect())
    assert hot == list(range(hot[0], hot[0] + 3000))


def test_raw_text_lines_are_numbered_per_file(spark):
    from kwtopics.sources.logs import read_log_text

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {}
    # Made-up landed files; the first is large enough to be split across tasks.
    for name, n in (("a", 30000), ("b", 5), ("c", 1)):
        lines = [f"{name}{SEP}{i}{SEP}" + "x" * (i % 50) for i in range(n)]
        lines[n // 2] = ""  # a blank line keeps its place
        files[name] = lines
        with open(f"{base}/part-{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    prev = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = read_log_text(spark, base).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", prev)
    got = {(r["source_path"].rsplit("-", 1)[-1], r["line_no"]): r["value"] for r in rows}
    want = {(name, i): v for name, lines in files.items() for i, v in enumerate(lines)}
    assert got == want
    assert all(r["received_at"] is not None for r in rows)


def test_jobs_refuse_outputs_over_their_inputs(spark, small_dir):
    from kwtopics.plans import scoring
    from kwtopics.plans.common import incoming_log

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    meta, weights = _tables(spark)
    save_model(model_from_tables(meta, weights, 9), f"{base}/model")
    model = load_model(spark, f"{base}/model")
    with pytest.raises(ValueError):
        scoring.predict_and_enrich_job(spark, incoming_log(spark, small_dir), model, output=f"{base}/model")
    with pytest.raises(ValueError):
        scoring.predict_and_enrich_job(spark, incoming_log(spark, small_dir), model, output=small_dir)


def test_command_line_jobs(spark, small_dir):
    from kwtopics.__main__ import main

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = f"{small_dir}/bid_log.parquet"
    assert main(["train", log, f"{base}/train", f"{base}/model", "4", "2", "2.0", "1.1"]) == 0
    assert main(["predict", f"{small_dir}/bid_log_incoming.parquet", f"{base}/predict", f"{base}/model", "4"]) == 0
    assert main(["dictionary", log, f"{base}/dict"]) == 0
    flags = [r[0].rsplit(SEP, 1)[1] for r in spark.read.text(f"{base}/predict/lines").collect()]
    assert flags and all(len(f.split(",")) == 4 for f in flags)
    assert spark.read.text(f"{base}/dict/dictionary").count() > 0
    with pytest.raises(ValueError):
        main(["predict", f"{small_dir}/bid_log_incoming.parquet", f"{base}/p2", f"{base}/model", "5"])


def test_enrich_by_day_replaces_only_the_days_run(spark, small_dir):
    import os

    from kwtopics.plans import scoring

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/by-day"
    first = sorted(map(tuple, scoring.enrich_by_day(spark, small_dir, output=out).collect()))
    days = sorted({r[0] for r in first})
    assert len(days) >= 2

    def files(day):
        folder = f"{out}/lines/day={day.isoformat()}"
        return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))

    before = {d: files(d) for d in days}
    rerun = days[0]
    again = scoring.enrich_by_day(spark, small_dir, output=out, days=[rerun.isoformat()])
    after = {d: files(d) for d in days}
    assert all(after[d] == before[d] for d in days[1:])  # untouched
    assert after[rerun] != before[rerun]  # rewritten
    assert sorted(map(tuple, again.collect())) == first


def test_rerun_day_without_malformed_lines_empties_its_quarantine(spark, small_dir):
    from kwtopics.plans import scoring

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out, tables = f"{base}/by-day", f"{base}/tables"
    scoring.enrich_by_day(spark, small_dir, output=out)
    day = spark.read.parquet(f"{out}/quarantine").select("day").first()["day"]
    others = spark.read.parquet(f"{out}/quarantine").filter(F.col("day") != day).count()
    for name in ("topic_model", "topic_weights"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    valid_lines(spark.read.parquet(f"{small_dir}/bid_log_incoming.parquet")).drop("field").write.parquet(
        f"{tables}/bid_log_incoming.parquet")
    scoring.enrich_by_day(spark, tables, output=out, days=[day.isoformat()])
    left = spark.read.parquet(f"{out}/quarantine")
    assert left.filter(F.col("day") == day).isEmpty() and left.count() == others


def test_materialize_frees_its_shuffle_files(spark):
    from kwtopics.session import discard, materialize

    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if name.endswith(".data")}
    before = shuffles()
    table = materialize(spark.range(10000).repartition(7, "id"), "brief")
    assert shuffles() <= before
    assert table.count() == 10000
    discard(table)
    discard(table)  # a second time does nothing
