"""Structured Streaming jobs equal their batch results, across restarts.

Messages, statuses and file lines here are small rows made up for the
tests, plus the whole sf0.001 log for the classifier."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

import tablecompare as tc
from sirenspark import session as ss
from sirenspark.plans import  training
from sirenspark.sources import index_store
from sirenspark.sources import tables as tb
from sirenspark.streaming import classify


def fresh(spark, name):
    return ss.work_path(spark, "tests", f"{name}-{uuid.uuid4().hex[:8]}")


def land_parts(df, ts_col, n, path):
    lo, hi = df.agg(F.min(F.unix_micros(ts_col)), F.max(F.unix_micros(ts_col))).first()
    width = (hi - lo) // n + 1
    for i in range(n):
        part = df.where(F.floor((F.unix_micros(ts_col) - lo) / width) == i)
        part.coalesce(1).write.mode("append").parquet(path)


def test_replayed_batch_leaves_index_unchanged(spark, sf_small):
    trained = training.trained_models(spark, sf_small)
    work = fresh(spark, "replayed")
    log = tb.read_table(spark, sf_small, tb.MESSAGES)
    writer = classify.IndexBatchWriter(trained.model_dir, f"{work}/out")
    writer(log, 0)
    before = sorted(map(tuple, classify.read_index(spark, f"{work}/out").collect()))
    writer(log, 0)                       # the same batch again (a retry)
    writer(log.limit(0), 1)              # an empty batch
    after = sorted(map(tuple, classify.read_index(spark, f"{work}/out").collect()))
    assert before == after


def test_reload_picks_up_a_retrained_city_model(spark, tmp_path):
    # made-up posts: city A first learns 'smoke' as fire, then as crash
    from sirenspark.functions import features as ff
    from sirenspark.operators import naive_bayes
    from sirenspark.sources import model_store

    def fit(label_of_smoke):
        rows = [("t.csv", i, "A", label_of_smoke, "train", ["smoke"]) for i in range(8)] + \
               [("t.csv", 100 + i, "A", "NO", "train", ["calm"]) for i in range(6)]
        df = spark.createDataFrame(rows, "file_name string, line_no bigint, city string, label string, "
                                         "split string, terms array<string>")
        return naive_bayes.fit(ff.with_term_frequencies(df), ["file_name", "line_no"])

    model_dir, out = str(tmp_path / "models"), str(tmp_path / "out")
    model_store.save_models(fit("fire"), model_dir, version=1)
    writer = classify.IndexBatchWriter(model_dir, out, reload=True)

    def batch(offset, ts):
        return spark.createDataFrame(
            [("A4C", 0, offset, ts, 0, b"A", f"{offset};smoke seen {offset};NO".encode())],
            "topic string, partition int, offset bigint, timestamp timestamp, timestampType int, "
            "key binary, value binary")

    import datetime as dt
    writer(batch(1, dt.datetime(2026, 3, 1, 0, 0)), 0)
    model_store.save_models(fit("crash"), model_dir, version=2)
    writer(batch(2, dt.datetime(2026, 3, 1, 0, 1)), 1)
    changes = {r.batch_id: (r.content, r.model_version)
               for r in index_store.changes_after(spark, out).collect()}
    assert changes == {0: ("fire", 1), 1: ("crash", 2)}


def _deliveries(spark, rows):
    """Made-up passing deliveries (status id, second) of one run."""
    import datetime as dt
    import json

    def payload(i):
        return json.dumps({"id": i, "text": f"accident {i}", "lang": "en", "user": {"id": 1, "location": "Boston"}})

    start = dt.datetime(2026, 3, 1, 1, 0)
    return spark.createDataFrame([(23, start + dt.timedelta(seconds=t), payload(i)) for i, t in rows],
                                 "run_id bigint, received_at timestamp, payload string")


def test_each_document_carries_its_own_city_model_version(spark, tmp_path):
    # made-up posts of two cities; only A is trained again
    import datetime as dt

    from sirenspark.functions import features as ff
    from sirenspark.operators import naive_bayes
    from sirenspark.sources import model_store

    def fit(cities):
        rows = [("t.csv", n, c, label, "train", [word]) for c in cities
                for n, (label, word) in enumerate([("fire", "smoke")] * 8 + [("NO", "calm")] * 6)]
        df = spark.createDataFrame(rows, "file_name string, line_no bigint, city string, label string, split string, terms array<string>")
        return naive_bayes.fit(ff.with_term_frequencies(df), ["file_name", "line_no", "city"])

    model_dir, out = str(tmp_path / "models"), str(tmp_path / "out")
    model_store.save_models(fit(["A", "B"]), model_dir, version=1)
    model_store.save_models(fit(["A"]), model_dir, version=2)
    log = spark.createDataFrame(
        [(f"{c}4C", 0, i, dt.datetime(2026, 3, 1), 0, c.encode(), f"{i};smoke in {c};NO".encode()) for i, c in enumerate("AB")],
        "topic string, partition int, offset bigint, timestamp timestamp, timestampType int, key binary, value binary")
    classify.IndexBatchWriter(model_dir, out, reload=True)(log, 0)
    got = {r.location: r.model_version for r in index_store.changes_after(spark, out).collect()}
    assert got == {"A": 2, "B": 1}
