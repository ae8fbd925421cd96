"""Readers for the input tables, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the classifier.
CITY_TOPICS = "city_topics"          # alias, topic, city: the routing dimension
PLACES = "places"                    # place lookup result per alias (polygon)
CAPTURE_RUNS = "capture_runs"        # one row per live producer run
STATUSES = "statuses"                # the live feed, one row per delivery
LABELLED_LINES = "labelled_lines"    # lines of the labelled training files
MESSAGES = "messages"                # the message log between producers and classifier
INDEXED_RESULTS = "indexed_results"  # the search index before a run

# The model store's log.
MODEL_SAVES = "model_saves"          # one row per attempt to save a city's model
MODEL_CLASSES = "model_classes"      # training posts per label of each save


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
