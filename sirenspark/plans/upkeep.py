"""Jobs that keep the search index clean and report on the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenspark import session as ss
from sirenspark.operators import evaluation, naive_bayes, provenance, upkeep
from sirenspark.plans import messages, training
from sirenspark.sources import sinks
from sirenspark.sources import tables as tb


def stale_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index documents that no message of the log carries any more."""
    return upkeep.stale_documents(tb.read_table(spark, data_dir, tb.INDEXED_RESULTS),
                                  messages.parse_message_records(spark, data_dir),
                                  tb.read_table(spark, data_dir, tb.MESSAGES))


def repair_index_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the index in one form, and the documents that cannot be mended
    apart from it with their reason and old values."""
    out_dir = out_dir or ss.new_work_path(spark, "repaired-index")
    repaired = ss.materialize(upkeep.repaired_documents(tb.read_table(spark, data_dir, tb.INDEXED_RESULTS),
                                                        tb.read_table(spark, data_dir, tb.CITY_TOPICS)), "repaired")
    sinks.write_table(repaired.where("reason is null").select("doc_id", "location", "content"), f"{out_dir}/index")
    sinks.write_table(repaired.where("reason is not null"), f"{out_dir}/quarantine")
    return repaired.select("doc_id", "location", "content", "reason")


def export_index_changes(spark: SparkSession, data_dir: str, target: str | None = None, fmt: str = "parquet",
                         options: dict[str, str] | None = None) -> DataFrame:
    """Send an index sink only the documents that the message log adds or alters."""
    changes = ss.materialize(upkeep.index_changes(tb.read_table(spark, data_dir, tb.INDEXED_RESULTS),
                                                  messages.classified_log(spark, data_dir)), "index-changes")
    sinks.send_documents(changes, target or ss.new_work_path(spark, "index-export"), fmt, options)
    return changes


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every completed save of a city model with its training counts."""
    return upkeep.model_versions(tb.read_table(spark, data_dir, tb.MODEL_SAVES),
                                 tb.read_table(spark, data_dir, tb.MODEL_CLASSES))


def model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model in force when each logged message was written, to
    trace wrong labels back to a training."""
    return provenance.model_in_force(tb.read_table(spark, data_dir, tb.MESSAGES), tb.read_table(spark, data_dir, tb.MODEL_SAVES))


def cross_city_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of every city's model on every city's held-out posts."""
    trained = training.trained_models(spark, data_dir)
    cities = [F.lit(r.city) for r in trained.models.cities().collect()]  # one row per city
    models = F.array(*cities) if cities else F.array().cast("array<string>")
    posts = trained.posts.where("split = 'test'").withColumn("post_city", F.col("city"))
    scored = naive_bayes.score(posts, trained.models, training.POST_KEY, carry=["post_city", "label"], judges=models)
    return evaluation.cross_city_accuracy(scored)
