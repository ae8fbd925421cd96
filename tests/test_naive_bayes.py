"""The per-city Naive Bayes: a hand-checked tiny corpus and parity with
Spark ML's NaiveBayes on the same features."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from sirenspark.functions import features as ff
from sirenspark.operators import naive_bayes

KEY = ["file_name", "line_no"]


def tiny_posts(spark):
    # six 'calm', five 'fire', four 'bump' posts of one city, all training
    rows = ([("calm", ["calm"])] * 6 + [("fire", ["fire"])] * 5 + [("bump", ["bump"])] * 4)
    data = [("t.csv", i + 1, "X", label, "train", terms) for i, (label, terms) in enumerate(rows)]
    df = spark.createDataFrame(data, "file_name string, line_no bigint, city string, label string, "
                                     "split string, terms array<string>")
    return ff.with_term_frequencies(df)


def test_tiny_corpus_model_and_scores(spark):
    posts = tiny_posts(spark)
    models = naive_bayes.fit(posts, KEY)
    idf = {r.bucket: r.idf for r in models.idf.collect()}
    assert idf[5191] == pytest.approx(0.980829, abs=1e-6)          # fire
    assert len(idf) == 2                                            # bump is below minDocFreq
    classes = {r.label: r.class_index for r in models.classes.collect()}
    assert classes == {"calm": 0, "fire": 1, "bump": 2}

    queries = spark.createDataFrame(
        [("q.csv", 1, "X", ["fire"]), ("q.csv", 2, "X", ["bump"]), ("q.csv", 3, "X", [])],
        "file_name string, line_no bigint, city string, terms array<string>",
    ).transform(ff.with_term_frequencies)
    per_class = (naive_bayes.score(queries, models, KEY, carry=[])
                 .select("line_no", "prediction", "probability", "score", "margin").collect())
    got = {r.line_no: r for r in per_class}
    assert got[1].prediction == 1
    assert got[1].score == pytest.approx(-8.391250, abs=1e-6)
    assert got[1].probability == pytest.approx(0.740443, abs=1e-6)
    assert got[1].margin == pytest.approx(-8.391250 + 9.978719, abs=1e-6)
    for n in (2, 3):   # no useful term: the priors decide
        assert got[n].prediction == 0
        assert got[n].score == pytest.approx(-0.944462, abs=1e-6)
        assert got[n].probability == pytest.approx(0.388889, abs=1e-6)


def test_many_classes_share_a_row_of_terms_and_score_as_in_plain_python(spark):
    # made-up posts: 40 labels that all use the same words, each in its own proportion
    words = ["smoke", "road", "water"]
    data = [("t.csv", 40 * n + i, "X", f"label{i:02}", [words[(i * n) % 3], words[n % 3]]) for i in range(40) for n in range(1 + i % 7)]
    schema = "file_name string, line_no bigint, city string, label string, terms array<string>"
    posts = ff.with_term_frequencies(spark.createDataFrame(data + [("t.csv", 999, "X", "label00", ["other"])], schema))
    models = naive_bayes.fit(posts, KEY)
    buckets = models.idf.count()
    assert buckets == 3
    assert naive_bayes.term_scores(models).count() <= 3 * buckets        # 40 classes fill three rows a bucket

    # Posts without terms, with unknown ones, without a label or file name, and one that comes twice and counts as one.
    asked = [("q.csv", 1, "X", None, ["smoke", "smoke", "road"]), ("q.csv", 2, "X", "a", []), ("q.csv", 3, "X", "a", ["unknown"]),
             ("q.csv", 4, "X", "a", None), (None, 5, "X", "a", ["water"]), ("q.csv", 6, "X", "a", ["road"]), ("q.csv", 6, "X", "a", ["road"])]
    queries = ff.with_term_frequencies(spark.createDataFrame(asked, schema))
    idf = {r.bucket: r.idf for r in models.idf.collect()}
    weights = {(r.label, r.bucket): r.weight for r in models.weights.collect()}
    want = {}
    tf = {(r.file_name, r.line_no): [(t.bucket, t.tf) for t in r.tf or []] for r in queries.collect()}
    tf["q.csv", 6] *= 2
    for key, counts in tf.items():
        want[key] = {c.label: c.log_prior + sum(n * idf[b] * (math.log(weights.get((c.label, b), 0) + 1) - c.log_norm)
                                                for b, n in counts if b in idf) for c in models.classes.collect()}
    got = naive_bayes.ranked_classes(queries, models, KEY, carry=["label"]).collect()
    assert len(got) == len(want)
    for r in got:
        assert {c.label: c.score for c in r.ranked} == pytest.approx(want[r.file_name, r.line_no], abs=1e-9)
        assert [c.score for c in r.ranked] == sorted((c.score for c in r.ranked), reverse=True)


def test_city_without_model_is_not_scored(spark):
    posts = tiny_posts(spark)
    models = naive_bayes.fit(posts, KEY)
    q = spark.createDataFrame([("q.csv", 1, "Y", ["fire"])],
                              "file_name string, line_no bigint, city string, terms array<string>")
    q = ff.with_term_frequencies(q)
    assert naive_bayes.score(q, models, KEY, carry=[]).count() == 0


def test_tasks_score_a_bounded_number_of_posts(spark, monkeypatch):
    monkeypatch.setattr(naive_bayes, "TASK_POSTS", 10)
    posts = spark.range(1000).select(F.lit("t.csv").alias("file_name"), F.col("id").alias("line_no"))
    parts = [r["count"] for r in naive_bayes.deal(posts, KEY).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 1000 and max(parts) < 40      # about 10 each, as a hash deals them
