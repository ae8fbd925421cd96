"""The index store: compaction never changes what a reader sees, and repeats change nothing."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sirenspark.plans import messages
from sirenspark.sources import index_store

T0 = dt.datetime(2026, 3, 1)
DOCUMENT = "doc_id string, location string, content string, written struct<timestamp:timestamp,topic:string,partition:int,offset:bigint>, writes bigint, model_version bigint"


@pytest.fixture
def batches():
    """Made-up batches of documents whose messages arrive out of order, one document at most once a batch."""
    draw = random.Random(2)
    return [[(f"d{i}", draw.choice("AB"), draw.choice(["NO", "fire"]), (T0 + dt.timedelta(minutes=draw.randrange(50)), "t", 0, 100 * b + i), draw.randint(1, 3), None)
             for i in draw.sample(range(12), 6)] for b in range(5)]


OLD = [("d1", "A", "0", 7, T0 - dt.timedelta(days=9)), ("-55", "NYC", None, 2, None)]


def expected(batches):
    out = {d: [loc, c, v, at] for d, loc, c, v, at in OLD}
    order = {}
    for d, loc, c, written, writes, _ in (x for b in batches for x in b):
        row = out.setdefault(d, [None, None, 0, None])
        row[2] += writes
        if d not in order or written > order[d]:
            order[d] = written
            row[0], row[1], row[3] = loc, c, written[0]
    return {d: tuple(r) for d, r in out.items()}


def read(spark, folder):
    return {r.doc_id: (r.location, r.content, r.version, r.indexed_at) for r in index_store.read(spark, folder).collect()}


@pytest.mark.parametrize("compacted", [(), (0, 1, 2, 3, 4), (2,)])
def test_readers_see_every_write_once(spark, tmp_path, batches, compacted):
    folder = str(tmp_path)
    index_store.start_from(spark.createDataFrame(OLD, "doc_id string, location string, content string, version bigint, indexed_at timestamp"), folder)
    assert index_store.compact(spark, folder) is None
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, DOCUMENT)
        index_store.append(df, folder, i)
        if i in compacted:
            before = read(spark, folder)
            assert index_store.compact(spark, folder) == i and read(spark, folder) == before
        index_store.append(df, folder, i)  # the batch is repeated after a restart
        # A batch that broke off: rows without a listed attempt.
        df.select("*", F.col("written.timestamp").alias("indexed_at"), F.lit("lost").alias("attempt"), F.lit(i + 1).cast("bigint").alias("batch_id")) \
            .write.mode("append").partitionBy("batch_id").parquet(f"{folder}/changes")
    assert read(spark, folder) == expected(batches)


def test_reading_after_compaction_skips_older_batches(spark, tmp_path, batches):
    for i, rows in enumerate(batches):
        index_store.append(spark.createDataFrame(rows, DOCUMENT), str(tmp_path), i)
        if i == 3:
            index_store.compact(spark, str(tmp_path))
    files = index_store.read(spark, str(tmp_path)).inputFiles()
    assert [f for f in files if "/changes/batch_id=4/" in f] and "PartitionFilters: [isnotnull(batch_id" in index_store.read(spark, str(tmp_path))._jdf.queryExecution().toString()


@pytest.mark.parametrize("job", [messages.backfill_index_from_files, messages.classify_statuses_end_to_end])
def test_jobs_can_run_again_into_the_same_index(spark, sf_small, tmp_path, job):
    def run():
        return sorted(map(tuple, job(spark, sf_small, str(tmp_path)).collect()), key=str)

    assert run() == run()
    folder = f"{tmp_path}/index" if job is messages.backfill_index_from_files else str(tmp_path)
    assert {r.version for r in index_store.read(spark, folder).collect()} == {1}
