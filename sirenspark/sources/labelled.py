"""Labelled training files, as lines with their file name and line number.

The files are stored as rows ``(file_name, line_no, line)`` with the raw
bytes of each line, so both readings of the same files are expressions on
one scan: training decodes UTF-8 (bad bytes become U+FFFD) and the file
replayer decodes ISO-8859-1 (every byte is one character).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenspark.functions import ids
from sirenspark.operators import ordering


def read_line_files(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Read text files as ``(file_name, line_no, line)`` with the raw bytes.

    The text source splits large files across tasks and keeps each line's
    bytes as they are (no decoding), so both readings (UTF-8 and
    ISO-8859-1) stay possible. Line numbers follow the position in the file:
    block start, then the position within the block's task; the numbering is
    done per (file, block) slice, so a large file is not numbered in one
    task.
    """
    raw = (spark.read.option("pathGlobFilter", pattern).text(path)
           .select(F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_pos"),
                   F.col("value").cast("binary").alias("line")))
    numbered = ordering.number_rows(raw, ["file_name"], ["_block", "_pos"], F.col("_block"), out="line_no")
    return numbered.select("file_name", "line_no", "line")


def csv_lines(lines: DataFrame) -> DataFrame:
    """Lines of '.csv' files (case-sensitive); other files are not read."""
    return lines.where(F.col("file_name").endswith(".csv"))


def scan_training_lines(lines: DataFrame) -> DataFrame:
    """Lines of '.csv' files decoded as UTF-8, with the file's topic.

    ``valid_utf8`` tells whether the bytes were valid; an invalid line still
    gives text, with one U+FFFD per maximal invalid byte sequence.
    """
    return csv_lines(lines).select(
        "file_name", "line_no",
        ids.topic_of_file("file_name").alias("topic"),
        ids.utf8_text("line").alias("text"),
        ids.is_valid_utf8("line").alias("valid_utf8"),
    )


def scan_replay_lines(lines: DataFrame) -> DataFrame:
    """Lines of '.csv' files decoded as ISO-8859-1, as the file replayer
    reads them: the text has one character per byte."""
    return csv_lines(lines).select(
        "file_name", "line_no",
        ids.topic_of_file("file_name").alias("topic"),
        ids.latin1_text("line").alias("text"),
    )


def file_topics(lines: DataFrame, city_topics: DataFrame) -> DataFrame:
    """One row per labelled file: topic, whether it is a '.csv', its city
    (null when the topic is unknown), line, byte and empty-line counts.

    The per-file counts are a partial + final aggregation; the city lookup
    is a broadcast join to the fixed city table after aggregation.
    """
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(F.octet_length("line")), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.count_if(F.octet_length("line") == 0).alias("n_empty"),
    )
    topics = city_topics.select(F.col("topic").alias("_topic"), "city")
    return (per_file
            .withColumn("topic", ids.topic_of_file("file_name"))
            .withColumn("is_csv", F.col("file_name").endswith(".csv"))
            .join(F.broadcast(topics), F.col("topic") == F.col("_topic"), "left")
            .select("file_name", "topic", "is_csv", "city", "n_lines", "n_bytes", "n_empty"))
