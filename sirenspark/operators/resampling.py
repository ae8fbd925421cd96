"""Naive Bayes models of many selections of the same posts, for all cities at once.

Counts are additive over posts. They are summed once per city, label, bucket
and part of the posts, and every model follows from the counts of the parts
that it learns from, so that no post is read once per model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenspark import session as ss
from sirenspark.operators import features
from sirenspark.operators import naive_bayes as nb
from sirenspark.operators.naive_bayes import CityModels

FOLDS = 5
CURVE_SIZES = (10, 20, 30, 40, 50, 60, 70)


def model_id(city: Column | str, model: Column) -> Column:
    """What stands in the ``city`` column of the models of ``fit_selections``."""
    return F.struct((F.col(city) if isinstance(city, str) else city).alias("city"), model.cast("int").alias("model"))


def fit_selections(posts: DataFrame, learners: Column, min_doc_freq: int = features.MIN_DOC_FREQ) -> CityModels:
    """Fit several models per city, each on some parts of its posts.

    ``posts`` has city, label, tf and ``part``; ``learners`` is an array, computed
    from ``part``, of the numbers of the models that learn from that part.
    """
    def per_model(sums: DataFrame) -> DataFrame:
        return sums.withColumn("_model", F.explode(learners)).withColumn("city", model_id("city", F.col("_model")))

    counts = ss.materialize(per_model(posts.groupBy("city", "label", "part").agg(F.count("*").alias("n_docs")))
                            .groupBy("city", "label").agg(F.sum("n_docs").alias("n_docs")), "selection-counts")
    terms = (posts.select("city", "label", "part", F.inline("tf")).groupBy("city", "label", "part", "bucket")
             .agg(F.sum("tf").alias("tf"), F.count("*").alias("docs")))
    of_bucket = Window.partitionBy("city", "bucket")  # as many rows as the model has labels
    size = counts.groupBy("city").agg(F.sum("n_docs").alias("n_all"))
    weights = ss.materialize(
        per_model(terms).groupBy("city", "bucket", "label").agg(F.sum("tf").alias("tf"), F.sum("docs").alias("docs"))
        .withColumn("doc_freq", F.sum("docs").over(of_bucket)).where(F.col("doc_freq") >= min_doc_freq)
        .join(size, "city").withColumn("idf", F.log((F.col("n_all") + 1) / (F.col("doc_freq") + 1)))
        .select("city", "label", "bucket", "doc_freq", "idf", (F.col("tf") * F.col("idf")).alias("weight")), "selection-weights")
    idf = weights.groupBy("city", "bucket").agg(F.first("doc_freq").alias("doc_freq"), F.first("idf").alias("idf"))
    weights = weights.where("weight > 0").select("city", "label", "bucket", "weight")
    return CityModels(classes=ss.materialize(nb.class_table(counts, weights), "selection-classes"), idf=idf, weights=weights)


def suspect_labels(posts: DataFrame, key: list[str], folds: int = FOLDS) -> DataFrame:
    """Posts whose label a model that never saw their text contradicts.

    The posts of a city are dealt to ``folds`` by a hash of their cleaned text, so
    that copies of a text never judge each other, and each fold is judged by a
    model of the others. Returns key, city, label, predicted, probability of the
    predicted label and margin: how far its score is above that of the post's own
    label, null if the model never saw that one. Posts of a city whose other folds
    are empty have no judge and give no row.
    """
    text_hash = F.conv(F.substring(F.md5(F.col("cleaned").cast("binary")), 1, 8), 16, 10).cast("bigint")
    dealt = posts.select(*key, "city", "label", "tf", F.pmod(text_hash, F.lit(folds)).cast("int").alias("part"))
    every = F.array(*[F.lit(i) for i in range(folds)])
    models = fit_selections(dealt, F.array_remove(every, F.col("part")))
    judged = nb.ranked_classes(dealt, models, key, carry=["label"], judges=F.array(model_id("city", F.col("part"))))
    best, own = F.col("ranked")[0], F.get(F.filter("ranked", lambda c: c["label"] == F.col("label")), F.lit(0))
    return (judged.where(best["label"] != F.col("label"))
            .select(*key, F.col("city.city").alias("city"), "label", best["label"].alias("predicted"),
                    nb.best_probability().alias("probability"), (best["score"] - own["score"]).alias("margin")))


def learning_curve(posts: DataFrame, key: list[str], place: Column, sizes: tuple[int, ...] = CURVE_SIZES) -> DataFrame:
    """Accuracy on each city's test posts of models that learn from more and more of its posts.

    ``place`` gives every post a fixed place from 0 to 99; the model of a size learns
    from the posts placed below it. Returns city, size, n_train, n_test, n_correct
    and accuracy for each city with test posts. Without training posts all
    predictions count as wrong.
    """
    every = F.array(*[F.lit(s) for s in sizes])
    first_size = F.array_min(F.filter(every, lambda s: s > place))  # null: no model learns from the post
    learning = posts.select("city", "label", "tf", first_size.alias("part")).where("part is not null")
    models = fit_selections(learning, F.filter(every, lambda s: s >= F.col("part")))
    test = posts.where("split = 'test'")
    scored = nb.score(test, models, key, carry=["label"], judges=F.transform(every, lambda s: model_id("city", s)))
    correct = scored.groupBy("city").agg(F.count_if(F.col("label") == F.col("predicted")).alias("n_correct"))
    trained = models.classes.groupBy("city").agg(F.sum("n_docs").alias("n_train"))
    rows = (test.groupBy("city").agg(F.count("*").alias("n_test")).withColumn("size", F.explode(every))
            .withColumn("city", model_id("city", F.col("size"))))
    return (rows.join(trained, "city", "left").join(correct, "city", "left").na.fill(0, ["n_train", "n_correct"])
            .select("city.city", "size", "n_train", "n_test", "n_correct", (F.col("n_correct") / F.col("n_test")).alias("accuracy")))
