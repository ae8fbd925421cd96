"""Labelled records: lines to (label, sentence), rejects, posts and splits.

A record line is ``<number>;<text>[;<more>...];<label>``: the label is the
last ';' field and the sentence is field 1, both exactly as written. A ';'
inside the text therefore cuts the sentence short, as in the record format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenspark.functions import ids
from sirenspark.operators import dims
from sirenspark.sources import labelled

POST_KEY = ["file_name", "line_no"]


def label_of(text: Column) -> Column:
    """Last ';' field of a record line."""
    return F.element_at(F.split(text, ";", -1), -1)


def sentence_of(text: Column) -> Column:
    """Field 1 (0-based) of a record line; null if the line has one field."""
    return F.get(F.split(text, ";", -1), 1)


def parse_training_records(lines: DataFrame, city_topics: DataFrame) -> DataFrame:
    """Each line of a '.csv' file as (city, label, sentence, reason).

    reason is 'no_separator' for a line without ';' (label and sentence
    null), else 'unknown_topic' when the file's topic has no city (still
    parsed), else null.
    """
    scanned = labelled.scan_training_lines(lines).drop("valid_utf8")
    with_city = dims.file_city(scanned.drop("topic"), city_topics)
    has_sep = F.col("text").contains(";")
    reason = (F.when(~has_sep, "no_separator")
              .when(F.col("city").isNull(), "unknown_topic"))
    return with_city.select(
        "file_name", "line_no", "city",
        F.when(has_sep, label_of(F.col("text"))).alias("label"),
        F.when(has_sep, sentence_of(F.col("text"))).alias("sentence"),
        reason.alias("reason"))


def training_posts(lines: DataFrame, city_topics: DataFrame) -> DataFrame:
    """Usable posts (known city, parsed) with their train/test split.

    A post is (file_name, line_no); repeated lines are separate posts. The
    split is a seeded hash of that identity."""
    return (parse_training_records(lines, city_topics)
            .where(F.col("reason").isNull())
            .drop("reason")
            .withColumn("split", ids.split_of("file_name", "line_no")))


def train_test_split(posts: DataFrame) -> DataFrame:
    return posts.select("file_name", "line_no", "city", "split")


def label_distribution(posts: DataFrame) -> DataFrame:
    """Posts per city and exact label, over both splits and in training."""
    return posts.groupBy("city", "label").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("split") == "train").alias("n_train"))


def training_rejects(lines: DataFrame, city_topics: DataFrame) -> DataFrame:
    """Lines training skips, with the reason: files that are not '.csv'
    ('not_csv') and lines of ``parse_training_records`` with a reason."""
    not_csv = (lines.where(~F.col("file_name").endswith(".csv"))
               .select(*POST_KEY, F.lit("not_csv").alias("reason")))
    parsed = (parse_training_records(lines, city_topics)
              .where(F.col("reason").isNotNull())
              .select(*POST_KEY, "reason"))
    return not_csv.unionByName(parsed)
