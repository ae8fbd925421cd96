"""Cross-validation of the Naive Bayes settings for all cities at once.

Term counts are additive over posts. They are therefore summed once per city,
label, bucket and fold, and the model that a fold is judged by follows from the
counts of the other folds. All settings share these counts: a post's terms are
joined once, and one pass sums the evidence under every setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenspark import session as ss
from sirenspark.functions import features as ff
from sirenspark.operators import naive_bayes as nb

FOLDS = 3
SMOOTHINGS = (0.1, 1.0, 10.0)
MIN_DOC_FREQS = (1, 5, 20)

# The terms are broadcast only up to this many rows, one per bucket and class.
MAX_BROADCAST_ROWS = 2_000_000


def _other_folds(df: DataFrame, folds: int) -> DataFrame:
    """Each row once per fold that it is not in, as ``held``: the fold whose model it belongs to."""
    every = F.array(*[F.lit(i) for i in range(folds)])
    return df.withColumn("held", F.explode(F.array_remove(every, F.col("fold")))).drop("fold")


def fold_classes(posts: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Labels of the model that judges each fold: city, held, label, class_index, n_docs, n_all and n_classes."""
    counts = _other_folds(posts.groupBy("city", "label", "fold").agg(F.count("*").alias("n")), folds)
    model = Window.partitionBy("city", "held")  # as many rows as the city has labels
    return (counts.groupBy("city", "held", "label").agg(F.sum("n").alias("n_docs"))
            .withColumns({"n_all": F.sum("n_docs").over(model), "n_classes": F.count("*").over(model),
                          "class_index": F.row_number().over(model.orderBy(F.desc("n_docs"), "label")) - 1}))


def fold_weights(posts: DataFrame, classes: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Weights of the model that judges each fold: city, held, bucket, label, doc_freq, idf and weight."""
    sums = (posts.select("city", "label", "fold", F.inline("tf")).groupBy("city", "label", "bucket", "fold")
            .agg(F.sum("tf").alias("tf"), F.count("*").alias("docs")))
    sums = (_other_folds(sums, folds).groupBy("city", "held", "bucket", "label")
            .agg(F.sum("tf").alias("tf"), F.sum("docs").alias("docs")))
    size = classes.groupBy("city", "held").agg(F.max("n_all").alias("n_all"))
    of_bucket = Window.partitionBy("city", "held", "bucket")  # as many rows as the city has labels
    idf = F.log((F.col("n_all") + 1) / (F.col("doc_freq") + 1))
    return (sums.withColumn("doc_freq", F.sum("docs").over(of_bucket)).join(size, ["city", "held"])
            .select("city", "held", "bucket", "label", "doc_freq", idf.alias("idf"), (F.col("tf") * idf).alias("weight")))


def _used(min_doc_freq: int, value: Column) -> Column:
    return F.when(F.col("doc_freq") >= min_doc_freq, value).otherwise(0.0)


def cross_validate(posts: DataFrame, key: list[str], smoothings: tuple[float, ...] = SMOOTHINGS,
                   min_doc_freqs: tuple[int, ...] = MIN_DOC_FREQS, folds: int = FOLDS,
                   num_features: int = ff.NUM_FEATURES) -> DataFrame:
    """Correct predictions per city and setting when every fold is judged by a model of the others.

    ``posts`` has ``key``, city, label, tf and ``fold`` (0 to ``folds`` - 1).
    Returns city, smoothing, min_doc_freq, n_posts, n_correct, accuracy and
    chosen, which marks the setting with most correct posts (of equal ones, the
    smaller smoothing, then the smaller frequency). A post counts as wrong if its
    label is unknown to the model or the other folds are empty.
    """
    settings = [(s, m) for s in smoothings for m in min_doc_freqs]
    posts = posts.select(*key, "city", "label", "fold", "tf")
    classes = fold_classes(posts, folds)
    weights = ss.materialize(fold_weights(posts, classes, folds), "fold-weights")

    totals = weights.groupBy("city", "held", "label").agg(*[F.sum(_used(m, F.col("weight"))).alias(f"w{m}") for m in min_doc_freqs])
    priors = [F.log((F.col("n_docs") + s) / (F.col("n_all") + F.col("n_classes") * s)) for s, _ in settings]
    norms = [F.log(F.coalesce(f"w{m}", F.lit(0.0)) + num_features * s) - F.log(F.lit(s)) for s, m in settings]
    classes = ss.materialize(classes.join(totals, ["city", "held", "label"], "left").select(
        "city", "held", "label", "class_index", F.array(*priors).alias("priors"), F.array(*norms).alias("norms")), "fold-classes")

    # One row per bucket and class with what an occurrence adds under each setting, and one with a null class for x itself.
    named = weights.join(classes.select("city", "held", "label", "class_index"), ["city", "held", "label"])
    terms = named.select("city", "held", "bucket", "class_index", *[
        _used(m, F.col("idf") * F.log1p(F.col("weight") / s)).alias(f"v{i}") for i, (s, m) in enumerate(settings)])
    plain = weights.select("city", "held", "bucket", "doc_freq", "idf").distinct().select(
        "city", "held", "bucket", F.lit(None).cast("int").alias("class_index"),
        *[_used(m, F.col("idf")).alias(f"v{i}") for i, (_, m) in enumerate(settings)])
    terms = ss.materialize(terms.union(plain), "fold-terms")
    if terms.count() <= MAX_BROADCAST_ROWS:
        terms = F.broadcast(terms)

    post = [*key, "city", "label", "held"]
    every = [f"v{i}" for i in range(len(settings))]
    n_judged = posts.count() * len(settings)  # a task keeps sums of its posts for every setting
    sums = (nb.deal(posts.withColumnRenamed("fold", "held"), key, n_judged).select(*post, F.inline_outer("tf"))
            .join(terms, ["city", "held", "bucket"], "left").groupBy(*post, "class_index")
            .agg(F.array(*[F.coalesce(F.sum(F.col("tf") * F.col(v)), F.lit(0.0)) for v in every]).alias("sums")))
    per_post = sums.groupBy(*post).agg(
        F.coalesce(F.first(F.when(F.col("class_index").isNull(), F.col("sums")), ignorenulls=True),
                   F.array(*[F.lit(0.0)] * len(settings))).alias("x"),
        F.map_from_entries(F.collect_list(F.when(F.col("class_index").isNotNull(), F.struct("class_index", "sums")))).alias("by_class"))

    # One row per post and class of its model. A post is right if its own class beats those before it and none after it beats that.
    own = classes.select("city", "held", "label", F.col("class_index").alias("own"))
    scored = (per_post.join(own, ["city", "held", "label"], "left")
              .join(classes.drop("label"), ["city", "held"], "left").select(*post, "own", "class_index", *[
                  (F.col("priors")[i] - F.col("norms")[i] * F.col("x")[i]
                   + F.coalesce(F.try_element_at("by_class", "class_index")[i], F.lit(0.0))).alias(f"s{i}") for i in range(len(settings))]))

    def best(i: int, where: Column) -> Column:
        return F.max(F.when(where, F.col(f"s{i}")))

    before, same, after = (F.col("class_index") < F.col("own"), F.col("class_index") == F.col("own"), F.col("class_index") > F.col("own"))
    judged = scored.groupBy(*post).agg(*[
        ((best(i, same) > F.coalesce(best(i, before), F.lit(float("-inf"))))
         & (best(i, same) >= F.coalesce(best(i, after), F.lit(float("-inf"))))).alias(f"right{i}") for i in range(len(settings))])
    counts = judged.groupBy("city").agg(F.count("*").alias("n_posts"), *[F.count_if(f"right{i}").alias(f"n{i}") for i in range(len(settings))])
    rows = counts.select("city", "n_posts", F.inline(F.array(*[
        F.struct(F.lit(float(s)).alias("smoothing"), F.lit(m).alias("min_doc_freq"), F.col(f"n{i}").alias("n_correct"))
        for i, (s, m) in enumerate(settings)])))
    first = Window.partitionBy("city").orderBy(F.desc("n_correct"), "smoothing", "min_doc_freq")  # one row per setting
    return rows.select("city", "smoothing", "min_doc_freq", "n_posts", "n_correct",
                       (F.col("n_correct") / F.col("n_posts")).alias("accuracy"), (F.row_number().over(first) == 1).alias("chosen"))
