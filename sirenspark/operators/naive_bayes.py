"""Multinomial Naive Bayes over hashed TF-IDF features, for all cities at once.

A city's model is three small tables, keyed by city so one Spark job fits
and applies every city's model:

* ``classes(city, label, class_index, n_docs, log_prior, log_norm, smoothing)``
* ``idf(city, bucket, doc_freq, idf)``  (buckets with doc_freq >= 5 only)
* ``weights(city, label, bucket, weight)``  (sparse; a missing row is 0)

With N training posts of a city, n[c] of class c, K classes, F buckets and
smoothing s (1 by default):

    log_prior[c] = ln((n[c] + s) / (N + K * s))
    log_norm[c]  = ln(sum_j w[c, j] + F * s)
    score[d, c]  = log_prior[c] + sum_j x[d, j] * (ln(w[c, j] + s) - log_norm[c])

The best score wins, the lowest class_index on a tie; class_index orders
labels by falling n_docs, then label. These are exactly the values of Spark
ML's ``NaiveBayes`` (multinomial) fitted on the same features.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenspark import session as ss
from sirenspark.functions import features as ff
from sirenspark.operators import features

SMOOTHING = 1.0

CLASS_COLUMNS = ["city", "label", "class_index", "n_docs", "log_prior", "log_norm", "smoothing"]

# Terms are broadcast into scoring joins only up to this many values of 8
# bytes; those of a larger model are joined by a shuffle on (city, bucket),
# which adaptive execution splits if one is hot.
MAX_BROADCAST_VALUES = 8_000_000

# Classes whose values stand side by side in one row of the term table, so that
# a post's term is joined and summed once for all of them.
BLOCK_CLASSES = 16

# The class table (cities x labels) is broadcast up to this many rows; labels
# are free text, so dirty data could in principle make it large.
MAX_BROADCAST_CLASS_ROWS = 200_000

# Posts that one task scores, a post counting once for each model that judges
# it. A task keeps sums for all classes of its posts, some 2 KB a post.
TASK_POSTS = 50_000


@dataclass
class CityModels:
    """The model tables of every city."""

    classes: DataFrame
    idf: DataFrame
    weights: DataFrame
    _class_rows: int | None = None
    _terms: DataFrame | None = None

    def cities(self) -> DataFrame:
        return self.classes.select("city").distinct()

    def terms(self) -> DataFrame:
        """``term_scores`` (computed once), marked for broadcast if it is small."""
        if self._terms is None:
            terms = ss.materialize(term_scores(self), "term-scores")
            self._terms = F.broadcast(terms) if terms.count() * BLOCK_CLASSES <= MAX_BROADCAST_VALUES else terms
        return self._terms

    def class_rows(self) -> int:
        """Row count of the class table (counted once)."""
        if self._class_rows is None:
            self._class_rows = self.classes.count()
        return self._class_rows

    def small_classes(self, *columns: str) -> DataFrame:
        """Columns of the class table, marked for broadcast if it is small."""
        chosen = self.classes.select(*columns)
        return F.broadcast(chosen) if self.class_rows() <= MAX_BROADCAST_CLASS_ROWS else chosen


def fit_classes(train_posts: DataFrame, weights: DataFrame,
                num_features: int = ff.NUM_FEATURES, smoothing: float = SMOOTHING) -> DataFrame:
    """Class table: counts, class_index, log_prior and log_norm per label.

    It has one row per city and label, so its per-city window is tiny."""
    counts = train_posts.groupBy("city", "label").agg(F.count(F.lit(1)).alias("n_docs"))
    return class_table(counts, weights, num_features, smoothing)


def class_table(counts: DataFrame, weights: DataFrame,
                num_features: int = ff.NUM_FEATURES, smoothing: float = SMOOTHING) -> DataFrame:
    """Class table from the number of posts (n_docs) per city and label."""
    per_city = Window.partitionBy("city")
    totals = weights.groupBy("city", "label").agg(F.sum("weight").alias("_wsum"))
    order = Window.partitionBy("city").orderBy(F.col("n_docs").desc(), F.col("label"))
    return (counts
            .join(totals, ["city", "label"], "left")
            .withColumn("_n", F.sum("n_docs").over(per_city))
            .withColumn("_k", F.count(F.lit(1)).over(per_city))
            .withColumn("class_index", (F.row_number().over(order) - 1).cast("int"))
            .withColumn("log_prior", F.log((F.col("n_docs") + smoothing)
                                           / (F.col("_n") + F.col("_k") * smoothing)))
            .withColumn("log_norm", F.log(F.coalesce(F.col("_wsum"), F.lit(0.0))
                                          + num_features * smoothing))
            .withColumn("smoothing", F.lit(float(smoothing)))
            .select(*CLASS_COLUMNS))


def fit_weights(train_posts: DataFrame, idf: DataFrame, key: list[str]) -> DataFrame:
    """w[c, j]: sum of x over the training posts of class c, per bucket.

    The (city, label, bucket) groups are bounded by cities x labels x
    buckets, so map-side partial sums keep the shuffle small and a hot
    label or bucket never lands whole in one task."""
    x = features.tfidf(train_posts.select(*key, "city", "label", "tf"), idf, key + ["label"])
    return (x.groupBy("city", "label", "bucket").agg(F.sum("x").alias("weight"))
            .where(F.col("weight") > 0))


def fit(train_posts: DataFrame, key: list[str], num_features: int = ff.NUM_FEATURES,
        min_doc_freq: int = features.MIN_DOC_FREQ, smoothing: float = SMOOTHING,
        keep: Callable[[str, DataFrame], DataFrame] = lambda name, table: table) -> CityModels:
    """Fit every city's model from featurized training posts (with ``tf``).

    Each table is computed from the one before it. ``keep(name, table)`` may
    write a table and return it read back, so that no step is repeated."""
    idf = keep("idf", features.idf_table(train_posts, min_doc_freq))
    weights = keep("weights", fit_weights(train_posts, idf, key))
    classes = keep("classes", fit_classes(train_posts, weights, num_features, smoothing))
    return CityModels(classes=classes, idf=idf, weights=weights)


def log_theta(models: CityModels) -> DataFrame:
    """Class term weights with smoothed log conditional probabilities:
    log_theta = ln(weight + smoothing) - log_norm, for buckets with weight > 0."""
    return (models.weights
            .join(models.small_classes("city", "label", "log_norm", "smoothing"), ["city", "label"])
            .select("city", "label", "bucket", "weight",
                    (F.log(F.col("weight") + F.col("smoothing")) - F.col("log_norm")).alias("log_theta")))


def term_scores(models: CityModels) -> DataFrame:
    """What one occurrence of a bucket adds to a post: city, bucket, block, idf and v0, v1, ...

    A row holds the values of ``BLOCK_CLASSES`` classes with neighbouring class_index:
    idf * ln(weight / smoothing + 1), how much more the bucket speaks for the class
    than for one without a weight, whose value is null. Block 0 of every bucket
    also has its idf; other blocks have a row only if one of their classes has a weight."""
    idf = models.idf.where(F.col("idf") > 0).select("city", "bucket", "idf")
    classes = models.small_classes("city", "label", "class_index", "smoothing")
    value = F.col("idf") * F.log1p(F.col("weight") / F.col("smoothing"))
    weighted = (models.weights.join(classes, ["city", "label"]).join(idf, ["city", "bucket"])
                .select("city", "bucket", _block(), F.lit(None).cast("double").alias("idf"),
                        _place(), value.alias("value")))
    plain = idf.select("city", "bucket", F.lit(0).alias("block"), "idf", F.lit(None).cast("int").alias("place"),
                       F.lit(None).cast("double").alias("value"))
    return plain.unionByName(weighted).groupBy("city", "bucket", "block").agg(
        F.sum("idf").alias("idf"),
        *[F.sum(F.when(F.col("place") == i, F.col("value"))).alias(f"v{i}") for i in range(BLOCK_CLASSES)])


def _block() -> Column:
    return F.floor(F.col("class_index") / BLOCK_CLASSES).cast("int").alias("block")


def _place() -> Column:
    """Where a class stands in its block."""
    return (F.col("class_index") % BLOCK_CLASSES).alias("place")


def deal(posts: DataFrame, key: list[str], n_posts: int | None = None) -> DataFrame:
    """Shuffle whole posts by ``key`` into parts of about ``TASK_POSTS``, so that
    a task needs the same memory however many posts there are.

    ``n_posts`` saves counting them, and may be too high."""
    n_posts = posts.count() if n_posts is None else n_posts
    return posts.repartition(max(posts.sparkSession.sparkContext.defaultParallelism, -(-n_posts // TASK_POSTS)), *key)


def ranked_classes(posts: DataFrame, models: CityModels, key: list[str], carry: list[str],
                   judges: Column | None = None, n_posts: int | None = None) -> DataFrame:
    """key, carry, city and ``ranked``: every class of the model as (score, order, label), best first.

    ``judges`` is an array of the models (values of their ``city`` column) that
    judge a post, by default its own city's; the result has one row for each.
    Posts without a model are dropped; a post without terms scores its priors.

    The score is computed as log_prior - (log_norm - ln(s)) * sum(x) + sum(x * ln(w / s + 1)),
    where only non-zero weights enter the last sum. Posts are read once and
    shuffled once, whole, by their key; they are copied for their judges and their
    terms are expanded and summed after that, in place, by tasks of bounded size
    (see ``deal``). A term meets one row for every ``BLOCK_CLASSES`` classes, not one
    for each class. The term table is broadcast after a row-count check, else joined
    by a shuffle on (city, bucket).
    """
    post = [*key, *carry, "city"]
    own = F.array("city") if judges is None else judges
    if judges is not None:
        n_posts = posts.agg(F.coalesce(F.sum(F.size(judges)), F.lit(0))).first()[0]
    sums = (deal(posts.select(*key, *carry, "tf", own.alias("_judges")), key, n_posts)
            .select(*key, *carry, "tf", F.explode("_judges").alias("city"))
            .select(*post, F.inline_outer("tf"))
            .join(models.terms(), ["city", "bucket"], "left")
            .groupBy(*post, F.coalesce("block", F.lit(0)).alias("block"))
            .agg(F.sum(F.col("tf") * F.col("idf")).alias("_x"),
                 F.array(*[F.sum(F.col("tf") * F.col(f"v{i}")) for i in range(BLOCK_CLASSES)]).alias("_sums")))
    per_post = sums.groupBy(*post).agg(
        F.coalesce(F.sum("_x"), F.lit(0.0)).alias("_x"),
        F.map_from_entries(F.collect_list(F.struct("block", "_sums"))).alias("_sums"))
    # One row per city, holding its classes.
    classes = models.classes.groupBy("city").agg(
        F.collect_list(F.struct("class_index", _block(), _place(), "label", "log_prior",
                                (F.col("log_norm") - F.log("smoothing")).alias("log_norm"))).alias("_classes"))
    if models.class_rows() <= MAX_BROADCAST_CLASS_ROWS:
        classes = F.broadcast(classes)
    scores = F.transform("_classes", lambda c: F.struct(
        (c["log_prior"] - c["log_norm"] * F.col("_x")
         + F.coalesce(F.try_element_at("_sums", c["block"])[c["place"]], F.lit(0.0))).alias("score"),
        (-c["class_index"]).alias("order"), c["label"].alias("label")))
    return per_post.join(classes, "city").select(*post, F.sort_array(scores, asc=False).alias("ranked"))


def best_probability() -> Column:
    """Softmax of the best class in ``ranked``."""
    best = F.col("ranked")[0]["score"]
    return F.lit(1.0) / F.aggregate("ranked", F.lit(0.0), lambda z, c: z + F.exp(c["score"] - best))


def score(posts: DataFrame, models: CityModels, key: list[str], carry: list[str],
          judges: Column | None = None, n_posts: int | None = None) -> DataFrame:
    """Score every post with its own city's model, or with each of its ``judges``.

    ``posts`` has ``key`` (unique per post), ``city``, ``tf`` and ``carry``
    columns. Returns key, carry, city (of the model), predicted (label), prediction
    (class_index), score (best), probability (softmax of the best) and
    margin (best minus runner-up; null with one class). See ``ranked_classes``.
    """
    ranked = ranked_classes(posts, models, key, carry, judges, n_posts)
    best = F.col("ranked")[0]
    return ranked.select(*key, *carry, "city", best["label"].alias("predicted"), (-best["order"]).alias("prediction"),
                         best["score"].alias("score"), best_probability().alias("probability"),
                         (best["score"] - F.get("ranked", F.lit(1))["score"]).alias("margin"))


def top_terms_per_class(models: CityModels, train_posts: DataFrame, k: int = 10,
                        num_features: int = ff.NUM_FEATURES) -> DataFrame:
    """The ``k`` buckets of highest log_theta per city and label (ties, to 9
    decimals, by lower bucket), with the distinct training terms hashed into
    each."""
    theta = log_theta(models)
    # Sums of the same values in another order differ in the last bits, so
    # values equal to 9 decimals count as a tie (broken by the bucket).
    order = Window.partitionBy("city", "label").orderBy(F.round("log_theta", 9).desc(), F.col("bucket"))
    top = (theta.withColumn("rank", F.row_number().over(order).cast("int"))
           .where(F.col("rank") <= k))
    terms = (train_posts.select("city", F.explode("terms").alias("term")).distinct()
             .withColumn("bucket", ff.bucket("term", num_features)))
    wanted = top.select("city", "bucket").distinct()
    bucket_terms = (terms.join(wanted, ["city", "bucket"], "left_semi")
                    .groupBy("city", "bucket")
                    .agg(F.array_sort(F.collect_list("term")).alias("terms")))
    return (top.join(bucket_terms, ["city", "bucket"], "left")
            .select("city", "label", "rank", "bucket", "log_theta",
                    F.coalesce("terms", F.array().cast("array<string>")).alias("terms")))
