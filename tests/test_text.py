"""Text cleaning, tokens and record parsing on small hand-made rows.

The posts below are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sirenspark.functions import features as ff
from sirenspark.functions import text as tx
from sirenspark.operators import records

CLEANING = [
    ("RT @desk: Crash on I-90 https://ex.test/a1", "Crash on I-90", ["crash", "90"]),
    ("see http://ex.test/b2", "see http://ex.test/b2", ["see", "http", "ex", "test", "b2"]),
    ("https://ex.test/a-b?q=1", "-b?q=1", ["b", "q", "1"]),
    ("@pal smoke @crew", "smoke @crew", ["smoke", "crew"]),
    ("@crew\nsmoke", "@crew smoke", ["crew", "smoke"]),
    ("me@host now", "menow", ["menow"]),
    ("@josé fire \U0001F692\U0001F914", "fire \U0001F914", ["fire"]),
    ("No, it isn't a #fire fire", "No, it isn't a #fire fire", ["isn", "fire", "fire"]),
    ("café", "café", ["caf"]),
    ("\t the \xa0", "the", []),
    ("rt @x: keep RT @x:kept", "rt @x: keep RT @x:kept", ["rt", "x", "keep", "rt", "x", "kept"]),
    ("　 smoke ", "smoke", ["smoke"]),
    ("", "", []),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CLEANING)], "i int, t string")
    out = df.select("i", tx.clean_text("t").alias("c"))
    out = out.select("i", "c", ff.remove_stop_words(ff.tokenize("c")).alias("terms"))
    return {r.i: (r.c, list(r.terms)) for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CLEANING)))
def test_clean_and_terms(cleaned, i):
    _, want_clean, want_terms = CLEANING[i]
    got_clean, got_terms = cleaned[i]
    assert got_clean == want_clean
    assert got_terms == want_terms


def test_null_text_stays_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(tx.clean_text("t").alias("c")).first().c is None


def test_strip_emoji_is_idempotent_and_keeps_other_emoji(spark):
    df = spark.createDataFrame([("a \U0001F600\U0001F1FA\U0001F1F8 b ⚠️ \U0001F914",)], "t string")
    once = df.select(tx.strip_emoji("t").alias("t"))
    twice = once.select(tx.strip_emoji("t").alias("t"))
    assert once.first().t == "a  b ⚠️ \U0001F914"
    assert twice.first().t == once.first().t


def test_stop_words_are_sparks_english_list():
    words = ff.english_stop_words()
    assert len(words) == 181
    assert "no" in words and "not" in words


RECORDS = [
    ("1;smoke on 5th;fire", "fire", "smoke on 5th", None),
    ("2;two cars; lane shut;crash", "crash", "two cars", None),
    ("3;;NO", "NO", "", None),
    ("4;hello", "hello", "hello", None),
    ("5;hello;", "", "hello", None),
    ("no separator", None, None, "no_separator"),
    ("", None, None, "no_separator"),
]


def test_parse_training_records(spark):
    lines = spark.createDataFrame(
        [("Boston4C.csv", i + 1, line.encode()) for i, (line, _, _, _) in enumerate(RECORDS)]
        + [("Toronto4C.csv", 1, b"1;x;fire"), ("notes_Boston4C.txt", 1, b"1;x;fire")],
        "file_name string, line_no bigint, line binary")
    topics = spark.createDataFrame([("Boston", "Boston4C", "Boston")], "alias string, topic string, city string")
    got = {(r.file_name, r.line_no): r for r in records.parse_training_records(lines, topics).collect()}
    for i, (_, label, sentence, reason) in enumerate(RECORDS):
        r = got[("Boston4C.csv", i + 1)]
        assert (r.label, r.sentence, r.reason) == (label, sentence, reason)
    assert got[("Toronto4C.csv", 1)].reason == "unknown_topic"
    assert got[("Toronto4C.csv", 1)].label == "fire"
    assert ("notes_Boston4C.txt", 1) not in got


def test_invalid_utf8_becomes_replacement_characters(spark):
    lines = spark.createDataFrame([("Dublin4C.csv", 1, b"1;caf\xe9 fire;fire")],
                                  "file_name string, line_no bigint, line binary")
    topics = spark.createDataFrame([("Dublin", "Dublin4C", "Dublin")], "alias string, topic string, city string")
    r = records.parse_training_records(lines, topics).first()
    assert r.sentence == "caf� fire"


def test_bucket_matches_legacy_hash(spark):
    df = spark.createDataFrame([("fire",), ("shooting",), ("crash",), ("smoke",), ("police",)], "t string")
    got = {r.t: r.b for r in df.select("t", ff.bucket("t").alias("b")).collect()}
    assert got == {"fire": 5191, "shooting": 8824, "crash": 4558, "smoke": 5198, "police": 4714}


def test_term_frequencies_counts_repeats(spark):
    df = spark.createDataFrame([(0, ["fire", "smoke", "fire"]), (1, []), (2, ["fire"] * 3000 + ["smoke"])],
                               "i int, terms array<string>")
    rows = {r.i: [(s.bucket, s.tf) for s in r.tf] for r in ff.with_term_frequencies(df).collect()}
    assert rows[0] == [(5191, 2), (5198, 1)]
    assert rows[1] == []
    assert rows[2] == [(5191, 3000), (5198, 1)]


def test_split_is_stable_and_about_70_30(spark):
    from sirenspark.functions import ids

    df = spark.range(20000).select(F.lit("Boston4C.csv").alias("f"), F.col("id").alias("n"))
    counts = {r.s: r["count"] for r in df.groupBy(ids.split_of("f", "n").alias("s")).count().collect()}
    share = counts["train"] / 20000
    assert 0.68 < share < 0.72
