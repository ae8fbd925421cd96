"""Publishing without repeats, messages that never reach the index, and the model in force.

All statuses and messages here are made up for the tests, apart from those of the input tables."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from sirenspark import session as ss
from sirenspark.functions import ids
from sirenspark.operators import provenance
from sirenspark.streaming import classify, unindexed

START = dt.datetime(2024, 5, 1, tzinfo=dt.UTC)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def test_lost_messages_appear_once(spark):
    work = ss.new_work_path(spark, "unindexed-test")
    log = [  # minute, sentence or None for an empty value, minute of the index change
        (0, "kept", 0), (1, "lost", None), (2, "late change", 55), (3, None, None), (4, "changed too late", 90), (5, "changed before", 1),
        (600, "later", 600)]

    def land(rows, first):
        messages = [("t", 0, first + i, at(m), 0, b"Boston", s and f"1;{s};NO".encode()) for i, (m, s, _) in enumerate(rows)]
        schema = "topic string, partition int, offset bigint, timestamp timestamp, timestampType int, key binary, value binary"
        spark.createDataFrame(messages + messages[:2], schema).write.mode("append").parquet(f"{work}/log")
        changes = spark.createDataFrame([(s, at(c)) for _, s, c in rows if c is not None], "sentence string, written_at timestamp")
        (changes.selectExpr("sentence", "named_struct('timestamp', written_at) as written", "0L as batch_id")
         .withColumn("doc_id", ids.content_id("sentence")).drop("sentence")
         .write.mode("append").partitionBy("batch_id").parquet(f"{work}/index/changes"))
        lost = unindexed.lost_messages(classify.message_stream(spark, f"{work}/log"), unindexed.index_changes(spark, f"{work}/index"))
        unindexed.start_unindexed_stream(lost, work, available_now=True).awaitTermination()

    land(log[:3], 0)
    assert unindexed.read_lost(spark, work).count() == 0  # still time for a change
    land(log[3:], 3)
    land([(1200, "last", 1200)], 7)
    got = {(r.offset, r.reason) for r in unindexed.read_lost(spark, work).collect()}
    assert got == {(1, None), (3, "null_value"), (4, None), (5, None)}


def test_model_in_force_equals_lookup(spark):
    saves = [(1, "A", at(0)), (2, "A", at(0)), (3, "A", at(200)), (4, "A", None), (5, "a", at(1)), (6, "B", at(500)), (7, "A", at(201))]
    keys = [b"A", b"B", b"a", b"\xff", None]
    log = [("t", 0, i, at(m), keys[i % 5]) for i, m in enumerate([0, 0, 0, 0, 0, -1, 500, 1, 5, 5, 199, 499, 0, 5, 5, 200, 501, 9, 5, 5, 5000, 5000])]
    df = spark.createDataFrame(log + log[:3], "topic string, partition int, offset bigint, timestamp timestamp, key binary")
    got = provenance.model_in_force(df, spark.createDataFrame(saves, "save_id bigint, city string, saved_at timestamp")).collect()
    assert len(got) == len(log)
    for r in got:
        _, _, _, time, key = log[r.offset]
        city = None if key in (None, b"\xff") else key.decode()
        best = max(((s, i) for i, c, s in saves if s and c == city and s <= time), default=None)
        assert (r.city, r.save_id) == (city, best and best[1])
        assert r.age_seconds == (best and (time - best[0]).total_seconds())
