"""Models of selected posts against separate fits on those posts."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sirenspark.functions import features as ff
from sirenspark.operators import naive_bayes, resampling
from sirenspark.plans import training

KEY = ["file_name", "line_no"]


@pytest.fixture(scope="module")
def posts(spark):
    """Made-up posts of two cities with repeated texts, a label met once, and a city with one post."""
    draw = random.Random(7)
    words = {"NO": "calm sunny day walk", "fire": "smoke flames burn day", "Fire": "smoke flames day", "crash": "car road jam walk"}
    rows = []
    for i in range(300):
        label = draw.choice(["NO", "NO", "fire", "Fire", "crash"])
        terms = draw.choices(words[label].split(), k=draw.randint(0, 3)) + draw.choices("abcdef", k=1)
        rows.append(("f.csv", i, draw.choice("AB"), label, i * 37 % 100, terms))
    rows += [("f.csv", 300, "B", "flood", 5, ["water", "day"]), ("f.csv", 301, "C", "NO", 95, ["calm"]), ("f.csv", 302, "B", "NO", 80, [])]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, city string, label string, place int, terms array<string>")
    return (ff.with_term_frequencies(df).withColumn("cleaned", F.concat_ws(" ", "terms"))
            .withColumn("split", F.when(F.col("place") < 70, "train").otherwise("test")).cache())


def test_suspects_equal_separate_fits(posts):
    rows = posts.select("line_no", "cleaned").collect()
    fold_of = {r.line_no: int(hashlib.md5(r.cleaned.encode()).hexdigest()[:8], 16) % 5 for r in rows}
    expected = {}
    for fold in range(5):
        inside = F.col("line_no").isin([k for k, f in fold_of.items() if f == fold])
        models = naive_bayes.fit(posts.where(~inside), KEY)
        scored = naive_bayes.ranked_classes(posts.where(inside), models, KEY, carry=["label"])
        for r in scored.collect():
            if r.ranked[0].label != r.label:
                own = [c.score for c in r.ranked if c.label == r.label]
                expected[r.line_no] = r.city, r.label, r.ranked[0].label, r.ranked[0].score - own[0] if own else None
    got = {r.line_no: r for r in resampling.suspect_labels(posts, KEY).collect()}
    assert {k: (r.city, r.label, r.predicted) for k, r in got.items()} == {k: v[:3] for k, v in expected.items()}
    for k, r in got.items():
        assert r.margin == (None if expected[k][3] is None else pytest.approx(expected[k][3], abs=1e-9))
        assert 0 < r.probability <= 1
    assert got[300].margin is None and 301 not in got


def test_curve_equals_separate_fits(posts):
    got = {(r.city, r.size): r for r in resampling.learning_curve(posts, KEY, F.col("place")).collect()}
    assert set(got) == {(c, s) for c in "ABC" for s in resampling.CURVE_SIZES}
    for size in resampling.CURVE_SIZES:
        learning = posts.where(F.col("place") < size)
        scored = naive_bayes.score(posts.where("split = 'test'"), naive_bayes.fit(learning, KEY), KEY, carry=["label"])
        correct = {r["city"]: r["count"] for r in scored.where("label = predicted").groupBy("city").count().collect()}
        trained = {r["city"]: r["count"] for r in learning.groupBy("city").count().collect()}
        for city in "ABC":
            assert (got[city, size].n_correct, got[city, size].n_train) == (correct.get(city, 0), trained.get(city, 0))
    assert got["C", 70].n_test == 1 and got["C", 70].accuracy == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_curve_ends_at_the_live_model(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    ends = {r.city: (r.n_test, r.n_correct) for r in training.learning_curve(spark, data_dir).where("size = 70").collect()}
    live = {r.city: (r.n_posts, r.n_correct) for r in training.evaluate_city_models(spark, data_dir).where("split = 'test'").collect()}
    assert ends == live
    assert training.suspect_labels(spark, data_dir).where("label = predicted").count() == 0
