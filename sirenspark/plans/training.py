"""Training jobs: labelled files -> featurized posts -> city models.

``train_city_models`` is the batch job that (re)trains every city's model
from the labelled files and saves it. The other jobs here report on the
posts, features and models. Featurized posts and fitted models are written
once per session and input folder and then reused, because many reports
read them and recomputing the text pipeline per report would repeat the
same scans and regular expressions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenspark import session as ss
from sirenspark.functions import ids
from sirenspark.operators import evaluation, features, naive_bayes, records, resampling, tuning
from sirenspark.operators.naive_bayes import CityModels
from sirenspark.plans import shared
from sirenspark.sources import model_store
from sirenspark.sources import tables as tb

POST_KEY = records.POST_KEY


@dataclass
class Trained:
    posts: DataFrame          # featurized labelled posts, both splits
    models: CityModels        # the current model of every city
    model_dir: str
    version: int


_TRAINED: dict[tuple, Trained] = {}


def _memo_key(spark: SparkSession, data_dir: str) -> tuple:
    return shared.session_key(spark, data_dir)


def default_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Model folder for an input folder, under the shared work folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return ss.work_path(spark, "models", digest)


def labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable labelled posts with split, cleaned text, tokens, terms and tf.

    Written once to the work folder (cutting the lineage back to the raw
    lines) and reused by every later job of the session."""
    def build() -> DataFrame:
        lines = tb.read_table(spark, data_dir, tb.LABELLED_LINES)
        city_topics = tb.read_table(spark, data_dir, tb.CITY_TOPICS)
        return features.featurize(records.training_posts(lines, city_topics))

    return shared.materialized(spark, data_dir, "labelled-posts", build)


def train(spark: SparkSession, data_dir: str, model_dir: str | None = None,
          cities: list[str] | None = None) -> Trained:
    """Fit every city's model (or only ``cities``) on its training posts and
    save it; other cities keep their current model.

    Also saves the rejected lines (with their reason) next to the model."""
    model_dir = model_dir or default_model_dir(spark, data_dir)
    posts = labelled_posts(spark, data_dir)
    train_posts = posts.where(F.col("split") == "train")
    if cities is not None:
        train_posts = train_posts.where(F.col("city").isin(cities))
    version = model_store.new_version()
    fitted = naive_bayes.fit(train_posts, POST_KEY,
                             keep=lambda name, table: model_store.write_table(table, model_dir, name, version))
    model_store.point_to(fitted, model_dir, version)
    lines = tb.read_table(spark, data_dir, tb.LABELLED_LINES)
    city_topics = tb.read_table(spark, data_dir, tb.CITY_TOPICS)
    (records.training_rejects(lines, city_topics)
     .withColumn("version", F.lit(version).cast("bigint"))
     .write.mode("append").partitionBy("version").parquet(f"{model_dir}/rejects"))
    trained = Trained(posts=posts, models=model_store.load_models(spark, model_dir),
                      model_dir=model_dir, version=version)
    _TRAINED[_memo_key(spark, data_dir)] = trained
    return trained


def trained_models(spark: SparkSession, data_dir: str) -> Trained:
    """The session's trained models for ``data_dir``, training if needed."""
    key = _memo_key(spark, data_dir)
    if key not in _TRAINED:
        train(spark, data_dir)
    return _TRAINED[key]


def scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled post (both splits) scored by its city's model.

    Written once per model version: the evaluation reports all read it."""
    t = trained_models(spark, data_dir)
    return shared.materialized(
        spark, data_dir, f"scored-posts-{t.version}",
        lambda: naive_bayes.score(t.posts, t.models, POST_KEY, carry=["split", "label"]))


# ---- jobs, one per report -------------------------------------------------

def train_city_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save every city's model; returns its class table."""
    return train(spark, data_dir).models.classes.drop("smoothing")


def evaluate_city_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and error per city on its training and held-out posts."""
    return evaluation.accuracy_report(scored_posts(spark, data_dir))


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class, probability and margin of every labelled post."""
    return scored_posts(spark, data_dir).select(
        "file_name", "line_no", "city", "split", "label", "predicted",
        "score", "probability", "margin")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(scored_posts(spark, data_dir))


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trained_models(spark, data_dir)
    return evaluation.class_metrics(scored_posts(spark, data_dir), t.models.classes)


def prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.prediction_pairs(scored_posts(spark, data_dir))


def preview_scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.preview(scored_posts(spark, data_dir), 100)


def parse_training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tb.read_table(spark, data_dir, tb.LABELLED_LINES)
    city_topics = tb.read_table(spark, data_dir, tb.CITY_TOPICS)
    return records.parse_training_records(lines, city_topics)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.train_test_split(labelled_posts(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.label_distribution(labelled_posts(spark, data_dir))


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_posts(spark, data_dir).select("file_name", "line_no", "city", "tokens")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_posts(spark, data_dir).select("file_name", "line_no", "city", "terms")


def term_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.term_buckets(labelled_posts(spark, data_dir), POST_KEY + ["city"])


def idf_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return trained_models(spark, data_dir).models.idf


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trained_models(spark, data_dir)
    return (features.tfidf(t.posts, t.models.idf, POST_KEY)
            .where(F.col("x") > 0)
            .select("file_name", "line_no", "city", "bucket", "tf", "x"))


def class_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return naive_bayes.log_theta(trained_models(spark, data_dir).models)


def top_terms_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trained_models(spark, data_dir)
    return naive_bayes.top_terms_per_class(t.models, t.posts.where(F.col("split") == "train"))


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = labelled_posts(spark, data_dir)
    return features.hash_collisions(posts.where(F.col("split") == "train"))


def tune_city_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of every smoothing and minimum document
    frequency per city, with the best one marked for the next retraining."""
    posts = labelled_posts(spark, data_dir).where(F.col("split") == "train")
    fold = F.pmod(F.floor(ids.split_hash(*POST_KEY) / 100), F.lit(tuning.FOLDS)).cast("int")
    return tuning.cross_validate(posts.withColumn("fold", fold), POST_KEY)


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled posts whose label is contradicted by a model trained without
    them, for people to check before the next training."""
    return resampling.suspect_labels(labelled_posts(spark, data_dir), POST_KEY)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of each city's model by its number of training posts,
    to see where labelling more posts pays."""
    return resampling.learning_curve(labelled_posts(spark, data_dir), POST_KEY,
                                     F.pmod(ids.split_hash(*POST_KEY), F.lit(100)))
