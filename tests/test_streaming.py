"""Streaming jobs equal their batch results and survive a restart."""

from __future__ import annotations

import datetime as dt
import tempfile


from kwtopics.operators import dictionary as D
from kwtopics.plans.common import saved_model
from kwtopics.streaming import jobs as J
from kwtopics.streaming import redelivery as R
from kwtopics.streaming.sinks import latest_rows

SEP = "\u0002"


def _rows(start, n, day=8):
    """Log rows made up for the tests: some short, some late, some without arrival time."""
    out = []
    for i in range(start, start + n):
        kws = ",".join(f"k{(i * j) % 7}" for j in range(1, 1 + i % 4)) if i % 9 else " a, b ,"
        t = dt.datetime(2026, 11, day, i % 24, 5, 0)
        fields = [f"req{i % 13}", t.strftime("%Y-%m-%d %H:%M:%S")] + ["x"] * 16 + [kws, "v3"]
        value = SEP.join(fields) if i % 11 else "short" + SEP + "line"
        received = t + dt.timedelta(hours=(i % 5)) if i % 17 else None
        out.append((f"incoming/bid2026-11-0{day}/{i % 24:02d}/part-0", i, value, received))
    return out


def _land(spark, folder, rows, name):
    spark.createDataFrame(rows, J.LOG_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_keyword_counts_survive_restart(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land, out, ck = f"{base}/landing", f"{base}/out", f"{base}/ck"
    first, second = _rows(0, 120), _rows(120, 90)
    _land(spark, land, first, "a")
    J.run_upserts(J.keyword_counts(J.log_stream(spark, land)), out, ck, "t_kc1")
    # New files land; the restarted query resumes from its checkpoint.
    _land(spark, land, second, "b")
    J.run_upserts(J.keyword_counts(J.log_stream(spark, land)), out, ck, "t_kc2")
    got = {r["keyword"]: r["n"] for r in latest_rows(spark, out, ["keyword"]).collect()}
    batch = spark.createDataFrame(first + second, J.LOG_SCHEMA)
    want = {r["keyword"]: r["n"] for r in D.keyword_counts(D.occurrences(batch)).collect()}
    assert got == want


def test_first_requests_and_lateness(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = _rows(0, 100, day=8) + _rows(100, 100, day=9)
    # The later day lands first: results must not depend on the order files arrive in.
    _land(spark, f"{base}/landing", rows[100:], "b")
    _land(spark, f"{base}/landing", rows[:100], "a")
    lines = J.log_stream(spark, f"{base}/landing")
    J.run_upserts(J.first_requests(lines), f"{base}/dedup", f"{base}/ck1", "t_dd")
    got = {r["request_id"]: r["line_no"] for r in latest_rows(spark, f"{base}/dedup", ["request_id"]).collect()}
    valid = [r for r in rows if len(r[2].split(SEP)) >= 19]
    best = {}
    for r in valid:
        key = (r[3] is None, r[3] or dt.datetime.min, r[0], r[1])
        rid = r[2].split(SEP)[0]
        if rid not in best or key < best[rid][0]:
            best[rid] = (key, r[1])
    assert got == {k: v[1] for k, v in best.items()}

    # A line dated far in the future, made up for the test, must not push out the others.
    future = SEP.join(["req", "2099-01-01 00:00:00", *["x"] * 16, "later", "v3"])
    J.run_batches(J.log_stream(spark, f"{base}/landing"), J.hourly_keyword_counts, f"{base}/hourly", f"{base}/ck2", "t_hr")
    _land(spark, f"{base}/landing", [("p", 0, future, dt.datetime(2026, 11, 10))], "c")
    _land(spark, f"{base}/landing", rows[:40], "d")
    J.run_batches(J.log_stream(spark, f"{base}/landing"), J.hourly_keyword_counts, f"{base}/hourly", f"{base}/ck2", "t_hr2")
    hourly = {(r[0].replace(tzinfo=None), r[1]): r[2] for r in J.hourly_totals(spark, f"{base}/hourly").collect()}
    assert hourly.pop((dt.datetime(2099, 1, 1), "later")) == 1
    assert J.hourly_totals(spark, f"{base}/hourly", closed_only=True).filter("keyword = 'later'").isEmpty()
    valid += [r for r in rows[:40] if len(r[2].split(SEP)) >= 19]
    want = {}
    for r in valid:
        et = dt.datetime.strptime(r[2].split(SEP)[1], "%Y-%m-%d %H:%M:%S")
        start = et.replace(minute=0, second=0)
        if r[3] is None or r[3] > start + dt.timedelta(hours=3):
            continue
        field = r[2].split(SEP)[18]
        toks = field.split(",")
        while toks and toks[-1] == "":
            toks.pop()
        for t in toks if field else [""]:
            want[(start, t)] = want.get((start, t), 0) + 1
    assert hourly == want


def test_quarantine_stream(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = _rows(0, 60)
    _land(spark, f"{base}/landing", rows, "a")
    lines = J.log_stream(spark, f"{base}/landing")
    J.run_files(J.quarantined(lines), f"{base}/q", f"{base}/ck", "t_q")
    got = spark.read.parquet(f"{base}/q").select("line_no", "reason").collect()
    assert sorted(r[0] for r in got) == sorted(r[1] for r in rows if len(r[2].split(SEP)) < 19)
    assert {r[1] for r in got} == {"short"}


def test_enrichment_stream_is_exactly_once_across_restarts(spark):
    from tests.test_inference import model

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land, out, ck = f"{base}/landing", f"{base}/lines", f"{base}/ck"
    first, second = _rows(0, 80), _rows(80, 60, day=9)
    m = model(spark)
    _land(spark, land, first, "a")
    J.run_batches(J.log_stream(spark, land), lambda b: J.enriched(b, m), out, ck, "t_en1")
    J.run_batches(J.log_stream(spark, land), lambda b: J.enriched(b, m), out, ck, "t_en2")  # nothing new: no repeats
    _land(spark, land, second, "b")
    J.run_batches(J.log_stream(spark, land), lambda b: J.enriched(b, m), out, ck, "t_en3")
    got = sorted((r["source_path"], r["line_no"]) for r in spark.read.parquet(out).collect())
    valid = [r for r in first + second if len(r[2].rstrip(SEP).split(SEP)) >= 19]
    assert got == sorted((r[0], r[1]) for r in valid)


def test_request_dedup_survives_restart(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land, out, ck = f"{base}/landing", f"{base}/dedup", f"{base}/ck"
    first, second = _rows(0, 90), _rows(90, 90, day=9)
    _land(spark, land, first, "a")
    J.run_upserts(J.first_requests(J.log_stream(spark, land)), out, ck, "t_dr1")
    _land(spark, land, second, "b")
    J.run_upserts(J.first_requests(J.log_stream(spark, land)), out, ck, "t_dr2")
    got = {r["request_id"]: (r["source_path"], r["line_no"]) for r in latest_rows(spark, out, ["request_id"]).collect()}
    best = {}
    for r in first + second:
        if len(r[2].rstrip(SEP).split(SEP)) < 19:
            continue
        key = (r[3] is None, r[3] or dt.datetime.min, r[0], r[1])
        rid = r[2].split(SEP)[0]
        if rid not in best or key < best[rid][0]:
            best[rid] = (key, (r[0], r[1]))
    assert got == {k: v[1] for k, v in best.items()}


def test_flag_streams_do_not_depend_on_model_size_or_landing_order(spark):
    from tests.test_inference import model

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    m, rows = model(spark), _rows(0, 80) + _rows(80, 60, day=12)
    _land(spark, f"{base}/landing", rows[80:], "late")
    _land(spark, f"{base}/landing", rows[:80], "early")
    got = []
    for limit in (0, 1 << 26):
        lines = J.log_stream(spark, f"{base}/landing")
        J.run_batches(lines, lambda b, n=limit: J.hourly_flag_rates(b, m, n), f"{base}/r{limit}", f"{base}/cr{limit}", f"t_fr{limit}")
        J.run_batches(lines, lambda b, n=limit: J.enriched(b, m, n), f"{base}/e{limit}", f"{base}/ce{limit}", f"t_fe{limit}")
        rates = J.flag_rate_totals(spark, f"{base}/r{limit}", m.k).collect()
        got.append((sorted(map(str, rates)), sorted(r["line"] for r in spark.read.parquet(f"{base}/e{limit}").collect())))
        assert sum(r["lines"] for r in rates) == sum(1 for r in rows if r[3] and len(r[2].split(SEP)) >= 19)
    assert got[0] == got[1]


def test_redelivered_files_replace_their_lines(spark, small_dir):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    models = {1: saved_model(spark, small_dir, 2), 2: saved_model(spark, small_dir, 3)}
    first = [(*r, 1) for r in _rows(0, 100)]  # 24 files, 100 rows
    again = [r for r in first if r[0][-9:-7] in ("03", "05")]
    gone, changed = again[0], again[1]
    # Made up: one file lost a line, one line turned malformed, and all rows came twice.
    again = [(*r[:4], 2) if r != changed else (*r[:2], "short", r[3], 2) for r in again if r != gone] * 2

    def deliver(rows, name):
        spark.createDataFrame(rows, R.DELIVERY_SCHEMA).repartition(3).write.parquet(f"{base}/landing/{name}")
        lines = J.log_stream(spark, f"{base}/landing", schema=R.DELIVERY_SCHEMA)
        R.run_deliveries(lines, models, f"{base}/out", f"{base}/ck", f"t_again_{name}")
        return sorted(map(tuple, R.current_lines(spark, f"{base}/out").collect()))

    def expected(rows, model):
        lines = J.enriched(spark.createDataFrame(rows, R.DELIVERY_SCHEMA).dropDuplicates(["source_path", "line_no"]), model)
        return [(r["source_path"], r["line_no"], model.model_id, r["line"]) for r in lines.collect()]

    assert deliver(first, "a") == sorted(expected(first, models[1]))
    files = {r[0] for r in again}
    want = sorted(expected([r for r in first if r[0] not in files], models[1]) + expected(again, models[2]))
    assert deliver(again, "b") == want and len(files) == 2
    assert deliver([(*r[:4], 3) for r in again], "c") == want
    bad = {(r["source_path"], r["line_no"]) for r in R.current_quarantine(spark, f"{base}/out").collect()}
    assert changed[:2] in bad
    assert bad == {r[:2] for r in [*again, *[r for r in first if r[0] not in files]] if len(r[2].split(SEP)) < 19}
