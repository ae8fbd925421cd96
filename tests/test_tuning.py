"""Smoothing other than 1 against Spark ML, and cross-validation against separate fits."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from sirenspark.functions import features as ff
from sirenspark.operators import naive_bayes, tuning
from sirenspark.plans import training

KEY = ["file_name", "line_no"]


@pytest.fixture(scope="module")
def posts(spark):
    """Made-up posts of two cities, one with a label in a single fold, and a city whose posts are all in one fold."""
    draw = random.Random(4)
    words = {"NO": "calm sunny day walk", "fire": "smoke flames burn day", "crash": "car road jam walk"}
    rows = []
    for i in range(240):
        city, label = draw.choice(["A", "B"]), draw.choice(["NO", "NO", "fire", "crash"])
        terms = draw.choices(words[label].split(), k=draw.randint(0, 4)) + draw.choices("abcdefghijklm", k=2)
        rows.append(("f.csv", i, city, label, i % 3, terms))
    rows += [("f.csv", 300, "B", "flood", 1, ["water", "day"]), ("f.csv", 301, "C", "NO", 2, ["calm"]), ("f.csv", 302, "C", "fire", 2, [])]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, city string, label string, fold int, terms array<string>")
    return ff.with_term_frequencies(df).withColumn("split", F.lit("train")).cache()


def test_settings_equal_separate_fits(posts):
    got = {(r.city, r.smoothing, r.min_doc_freq): r for r in tuning.cross_validate(posts, KEY).collect()}
    assert len(got) == 3 * 9
    correct = dict.fromkeys(got, 0)
    for fold in range(3):
        for smoothing in tuning.SMOOTHINGS:
            for least in tuning.MIN_DOC_FREQS:
                models = naive_bayes.fit(posts.where(F.col("fold") != fold), KEY, min_doc_freq=least, smoothing=smoothing)
                scored = naive_bayes.score(posts.where(F.col("fold") == fold), models, KEY, carry=["label"])
                for r in scored.where("label = predicted").groupBy("city").count().collect():
                    correct[r["city"], smoothing, least] += r["count"]
    assert {k: r.n_correct for k, r in got.items()} == correct
    for city in "ABC":
        own = {k: r for k, r in got.items() if k[0] == city}
        best = min(own, key=lambda k: (-own[k].n_correct, k[1:]))
        assert [k for k, r in own.items() if r.chosen] == [best]
        assert all(r.accuracy == pytest.approx(r.n_correct / r.n_posts) for r in own.values())
    assert got["C", 1.0, 1].n_posts == 2 and got["C", 1.0, 1].n_correct == 0


def test_classes_are_compared_row_by_row_in_tasks_of_bounded_size(posts, monkeypatch):
    monkeypatch.setattr(naive_bayes, "TASK_POSTS", 50)
    plan = tuning.cross_validate(posts, KEY)._jdf.queryExecution().optimizedPlan().toString()
    assert "array_max" not in plan
    parts = -(-posts.count() * 9 // 50)     # a post counts once for each setting
    assert re.search(rf"RepartitionByExpression \[file_name.*\], {parts}\b", plan)


def test_tuning_covers_every_training_post(spark, sf_small):
    rows = training.tune_city_models(spark, sf_small).collect()
    n = training.labelled_posts(spark, sf_small).where("split = 'train'").groupBy("city").count().collect()
    assert {(r.city, r.n_posts) for r in rows} == {(r["city"], r["count"]) for r in n} and len(rows) == 9 * len(n)
