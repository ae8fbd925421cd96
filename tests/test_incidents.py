"""Message preview, incident episodes and alarms against plain Python, and the streams against one batch."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from sirenspark.operators import incidents
from sirenspark.streaming import classify, preview

T0 = dt.datetime(2026, 3, 1)
MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module")
def posts(spark):
    """Made-up classified posts: bursts, gaps of exactly half an hour, repeats, late and unnamed ones."""
    draw, rows, now = random.Random(8), [], T0
    for i in range(900):
        now += draw.choice([0, 1, 1, 2, 5, 29, 30, 31]) * MINUTE * draw.choice([1, 1, 1, 9]) / draw.choice([1, 8])
        content = draw.choice(["NO", "fire", "fire", "Fire", "crash"]) if i % 200 > 60 else "crash"
        late = draw.choice([0, 0, 0, 5, 60, 61]) * MINUTE
        row = (draw.choice("AB"), content, now, None if i % 41 == 0 else now - late, None if i % 37 == 0 else i, draw.choice([1, 1, 2]))
        rows += [row] if i % 11 else [row, (row[0], row[1], row[2] + MINUTE, *row[3:])]  # delivered again
    draw.shuffle(rows)
    return rows, spark.createDataFrame(rows, "city string, content string, received_at timestamp, created_at timestamp, status_id bigint, n bigint").repartition(3)


def test_episodes_equal_one_pass_in_order(posts):
    rows, df = posts
    want = {}
    for city, content, at, _, status, n in sorted(rows, key=lambda r: r[2]):
        if content != "NO":
            own = want.setdefault((city, content), [])
            if not own or at - own[-1][1] >= 30 * MINUTE:
                own.append([at, at, 0, set()])
            own[-1][1] = at
            own[-1][2] += n
            own[-1][3] |= {status} - {None}
    got = {tuple(r) for r in incidents.episodes(df).collect()}
    assert got == {(*k, a, b, n, len(s)) for k, own in want.items() for a, b, n, s in own}


def test_alarms_equal_counting_every_window(posts):
    rows, df = posts
    counted = {(c, k, s, w) for c, k, at, w, s, _ in rows if s is not None and w is not None and at - w <= 60 * MINUTE}
    want = set()
    for city in "AB":
        for i in range(-6, 6 * 24 * 40):
            start = T0 + i * 10 * MINUTE
            inside = {(k, s) for c, k, s, w in counted if c == city and start <= w < start + 60 * MINUTE}
            if len(inside) < 5:
                continue
            before = {(k, s) for c, k, s, w in counted if c == city and start - 24 * 60 * MINUTE <= w < start}
            here, past = Counter(k for k, _ in inside), Counter(k for k, _ in before)
            want |= {(city, k, start, n, len(inside), past[k], len(before)) for k, n in here.items()
                     if k != "NO" and n >= 5 and n * len(before) > 2 * past[k] * len(inside)}
    assert want and {tuple(r) for r in incidents.rate_alarms(df).collect()} == want


def test_preview_is_the_same_for_any_batches(spark, tmp_path):
    draw = random.Random(3)
    rows = [("t" if i % 9 else "other", i % 3, i, T0 + dt.timedelta(seconds=draw.randrange(30), microseconds=draw.choice([0, 0, 999_999])), 0,
             None if i % 13 == 0 else b"k", b"\xff" if i % 17 == 0 else str(i).encode()) for i in range(300)]
    rows += rows[:40]
    draw.shuffle(rows)
    topics = spark.createDataFrame([("t",), ("t",), ("u",)], "topic string")
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    for first in (0, 100, 200):  # each run resumes from the checkpoint
        spark.createDataFrame(rows[first:first + 140], classify.MESSAGE_SCHEMA).repartition(2).write.mode("append").parquet(landing)
        stream = classify.message_stream(spark, landing, max_files_per_trigger=1)
        preview.start_preview_stream(spark, stream, topics, out, available_now=True).awaitTermination()
    want = {}
    for topic, part, offset, at, _, key, value in sorted(set(rows), key=lambda r: (r[3], r[0], r[1], r[2])):
        if topic == "t":
            want.setdefault(at.replace(microsecond=0, second=at.second // 5 * 5), []).append((key and key.decode(), value.decode("utf-8", "replace")))
    got = {(r.batch_start, r.position): (r.key, r.value) for r in preview.read_preview(spark, out).collect()}
    assert got == {(start, i + 1): v for start, own in want.items() for i, v in enumerate(own[:10])}
