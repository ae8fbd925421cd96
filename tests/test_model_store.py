"""Saving, loading and replacing city models."""

from __future__ import annotations

from pyspark.sql import functions as F

from sirenspark.functions import features as ff
from sirenspark.operators import naive_bayes
from sirenspark.sources import model_store

KEY = ["file_name", "line_no"]


def posts(spark, rows):
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, city string, label string, "
                                     "split string, terms array<string>")
    return ff.with_term_frequencies(df)


def test_round_trip_and_replacing_one_city(spark, tmp_path):
    model_dir = str(tmp_path / "models")
    first = posts(spark, [("a.csv", i, c, "fire" if i % 2 else "NO", "train", ["fire"] if i % 2 else ["calm"])
                          for c in ("A", "B") for i in range(12)])
    models = naive_bayes.fit(first, KEY)
    v1 = model_store.save_models(models, model_dir, version=1)
    loaded = model_store.load_models(spark, model_dir)
    assert sorted(map(tuple, loaded.classes.select("city", "label", "n_docs").collect())) == \
        sorted(map(tuple, models.classes.select("city", "label", "n_docs").collect()))
    assert loaded.weights.count() == models.weights.count()

    # retrain city A alone with a single label and no informative terms
    retrained = naive_bayes.fit(posts(spark, [("b.csv", i, "A", "crash", "train", []) for i in range(3)]), KEY)
    model_store.save_models(retrained, model_dir, version=v1 + 1)
    now = model_store.load_models(spark, model_dir)
    a = now.classes.where(F.col("city") == "A").collect()
    assert [(r.label, r.n_docs) for r in a] == [("crash", 3)]
    assert now.weights.where(F.col("city") == "A").count() == 0       # old weights are not read
    assert now.idf.where(F.col("city") == "A").count() == 0
    assert now.classes.where(F.col("city") == "B").count() == 2       # B keeps its model
    assert model_store.current_versions(spark, model_dir) == {"A": v1 + 1, "B": v1}
