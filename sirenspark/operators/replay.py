"""File replay: labelled file lines as messages to their city topics.

The replayer reads '.csv' files as ISO-8859-1 and sends every line as it is
(empty lines and lines without ';' included) to the topic named by the file,
keyed by the topic's city. Files of unknown topics are rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenspark.functions import ids
from sirenspark.operators import index as ix
from sirenspark.operators import records
from sirenspark.operators.naive_bayes import CityModels
from sirenspark.sources import labelled

REPLAY_COLUMNS = ["file_name", "line_no", "topic", "key", "value"]


def _with_city(lines: DataFrame, city_topics: DataFrame) -> DataFrame:
    dim = F.broadcast(city_topics.select(F.col("topic").alias("_topic"), "city"))
    return (labelled.scan_replay_lines(lines)
            .join(dim, F.col("topic") == F.col("_topic"), "left").drop("_topic"))


def replay_labelled_files(lines: DataFrame, city_topics: DataFrame) -> DataFrame:
    """One message per line of a known topic's '.csv' file: key = city,
    value = the ISO-8859-1 text re-encoded as UTF-8."""
    return (_with_city(lines, city_topics).where(F.col("city").isNotNull())
            .select("file_name", "line_no", "topic",
                    ids.utf8_bytes("city").alias("key"), ids.utf8_bytes("text").alias("value")))


def replay_rejects(lines: DataFrame, city_topics: DataFrame) -> DataFrame:
    """Files the replayer skips: one row per file of an unknown topic."""
    return (_with_city(lines, city_topics).where(F.col("city").isNull())
            .groupBy("file_name", "topic").agg(F.count(F.lit(1)).alias("n_lines"))
            .withColumn("reason", F.lit("unknown_topic")))


def as_message_rows(replayed: DataFrame) -> DataFrame:
    """Replayed lines decoded the way the classifier decodes a message:
    UTF-8 value, city from the key, label and sentence, with a reason."""
    text = ids.utf8_or_null("value")
    return (replayed
            .withColumn("_text", text)
            .withColumn("city", ids.utf8_or_null("key"))
            .withColumn("reason", F.when(F.col("_text").isNull() | (F.col("_text") == ""), "null_value")
                        .when(~F.col("_text").contains(";"), "no_separator")
                        .when(F.col("city").isNull(), "null_key"))
            .withColumn("sentence", F.when(F.col("reason").isNull(), records.sentence_of(F.col("_text"))))
            .drop("_text"))


def backfill_index(replayed: DataFrame, models: CityModels) -> tuple[DataFrame, DataFrame]:
    """Index documents of replayed lines, the last line (by file_name, then
    line_no) deciding each id; and the rejected lines with a reason."""
    rows = as_message_rows(replayed)
    acc = ix.with_doc_id(ix.accepted(rows, models))
    order = F.struct(F.col("file_name"), F.col("line_no"))
    docs = ix.index_documents(acc, models, order, ["file_name", "line_no"])
    rejects = ix.rejected(rows, models).select("file_name", "line_no", "topic", "reason")
    return docs, rejects
