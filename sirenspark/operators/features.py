"""Post features: cleaned text, tokens, terms, hashed term counts, TF-IDF.

All per-post work happens inside the row (arrays), so featurizing is a
narrow map with no shuffle. Only the document-frequency count is an
aggregation, and it is pre-aggregated per partition before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenspark.functions import features as ff
from sirenspark.functions import text as tx

MIN_DOC_FREQ = 5


def featurize(posts: DataFrame, sentence_col: str = "sentence",
              num_features: int = ff.NUM_FEATURES) -> DataFrame:
    """Add ``cleaned``, ``tokens``, ``terms`` and ``tf``.

    cleaned: full post cleaning with emoji removal; tokens: lower-case ASCII
    word runs; terms: tokens minus English stop words; tf: bucket counts as
    array<struct<bucket, tf>>.
    """
    return (posts
            .withColumn("cleaned", tx.clean_text(F.col(sentence_col), emoji=True))
            .withColumn("tokens", ff.tokenize("cleaned"))
            .withColumn("terms", ff.remove_stop_words("tokens"))
            .transform(lambda d: ff.with_term_frequencies(d, "terms", "tf", num_features)))


def term_buckets(posts: DataFrame, key: list[str]) -> DataFrame:
    """One row per post and bucket with tf >= 1 (posts without terms give
    none)."""
    return posts.select(*key, F.inline("tf"))


def post_counts(posts: DataFrame) -> DataFrame:
    """Training posts per city (N), including posts with no terms."""
    return posts.groupBy("city").agg(F.count(F.lit(1)).alias("n_posts"))


def idf_table(train_posts: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Per city and bucket: doc_freq and idf = ln((N + 1) / (doc_freq + 1)),
    for buckets in at least ``min_doc_freq`` training posts.

    The (city, bucket) count has at most cities x buckets groups, so the
    partial aggregate before the shuffle is small whatever the data size.
    """
    doc_freq = (train_posts.select("city", F.explode("tf.bucket").alias("bucket"))
                .groupBy("city", "bucket").agg(F.count(F.lit(1)).alias("doc_freq")))
    return (doc_freq.where(F.col("doc_freq") >= min_doc_freq)
            .join(F.broadcast(post_counts(train_posts)), "city")
            .select("city", "bucket", "doc_freq",
                    F.log((F.col("n_posts") + 1) / (F.col("doc_freq") + 1)).alias("idf")))


def tfidf(posts: DataFrame, idf: DataFrame, key: list[str]) -> DataFrame:
    """x = tf * idf per post and bucket, for buckets with an idf row.

    The idf table has at most cities x buckets rows; its size is checked by
    the planner (broadcast under the threshold, shuffle join beyond it).
    """
    return (posts.select(*key, "city", F.inline("tf"))
            .join(idf.select("city", "bucket", "idf"), ["city", "bucket"])
            .withColumn("x", F.col("tf") * F.col("idf"))
            .drop("idf"))


def hash_collisions(train_posts: DataFrame, num_features: int = ff.NUM_FEATURES) -> DataFrame:
    """Per city: distinct training terms, the buckets they fill and the
    buckets shared by two or more terms."""
    terms = (train_posts.select("city", F.explode("terms").alias("term"))
             .distinct()
             .withColumn("bucket", ff.bucket("term", num_features)))
    per_bucket = terms.groupBy("city", "bucket").agg(F.count(F.lit(1)).alias("n"))
    return per_bucket.groupBy("city").agg(
        F.sum("n").cast("bigint").alias("n_terms"),
        F.count(F.lit(1)).alias("n_buckets"),
        F.count_if(F.col("n") >= 2).alias("n_shared_buckets"))
