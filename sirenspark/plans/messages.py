"""Jobs over the message log, the labelled files as messages, and the index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenspark import session as ss
from sirenspark.operators import index as ix
from sirenspark.operators import records, replay, reports
from sirenspark.plans import feed, training
from sirenspark.sources import index_store, labelled, sinks
from sirenspark.sources import messages as msg
from sirenspark.sources import statuses as st
from sirenspark.sources import tables as tb


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tb.read_table(spark, data_dir, name)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, tb.MESSAGES)


# ---- files ------------------------------------------------------------------

def scan_training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled.scan_training_lines(_t(spark, data_dir, tb.LABELLED_LINES))


def scan_replay_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled.scan_replay_lines(_t(spark, data_dir, tb.LABELLED_LINES))


def file_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled.file_topics(_t(spark, data_dir, tb.LABELLED_LINES), _t(spark, data_dir, tb.CITY_TOPICS))


def replayed(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay.replay_labelled_files(_t(spark, data_dir, tb.LABELLED_LINES),
                                        _t(spark, data_dir, tb.CITY_TOPICS))


def replay_labelled_files(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          fmt: str = "parquet") -> DataFrame:
    """Publish every line of the known topics' files; report rejected files."""
    out_dir = out_dir or ss.new_work_path(spark, "replay")
    rows = ss.materialize(replayed(spark, data_dir), "replayed")
    sinks.publish_messages(rows, f"{out_dir}/messages", fmt=fmt)
    rejects = replay.replay_rejects(_t(spark, data_dir, tb.LABELLED_LINES), _t(spark, data_dir, tb.CITY_TOPICS))
    sinks.write_table(rejects, f"{out_dir}/rejects")
    return rows


def backfill_index_from_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every replayed line and upsert the documents into an index;
    rejected lines are added next to it with their reason."""
    out_dir = out_dir or ss.new_work_path(spark, "backfill")
    models = training.trained_models(spark, data_dir).models
    docs, rejects = replay.backfill_index(replayed(spark, data_dir), models)
    sinks.write_table(rejects, f"{out_dir}/rejects", mode="append")
    return index_store.upsert(docs, f"{out_dir}/index").select(*ix.INDEX_COLUMNS)


# ---- message log ------------------------------------------------------------

def parse_message_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.parse_message_records(_messages(spark, data_dir))


def distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.distinct_messages(_messages(spark, data_dir))


def message_city_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.message_city_routing(_messages(spark, data_dir), _t(spark, data_dir, tb.CITY_TOPICS))


def out_of_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.out_of_order_messages(_messages(spark, data_dir))


def latest_message_per_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    return ix.latest_message_per_sentence(parse_message_records(spark, data_dir))


def duplicate_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return ix.duplicate_sentences(parse_message_records(spark, data_dir))


def classify_messages_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    models = training.trained_models(spark, data_dir).models
    return ix.classify_messages(parse_message_records(spark, data_dir), models)


def classified_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index documents the classifier derives from the whole log."""
    models = training.trained_models(spark, data_dir).models
    return ix.classify_message_log(_messages(spark, data_dir), models)


def merge_results_into_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the log's documents into the existing index and write the
    merged index as a table."""
    out_dir = out_dir or ss.new_work_path(spark, "index")
    docs = classified_log(spark, data_dir).withColumn("indexed_at", F.col("_order.timestamp"))
    merged = ix.merge_into_index(_t(spark, data_dir, tb.INDEXED_RESULTS), docs)
    sinks.write_table(merged, out_dir)
    return spark.read.parquet(out_dir)


def incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ix.incident_counts(merge_results_into_index(spark, data_dir))


def classify_statuses_end_to_end(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Producer rows scored and upserted straight into an index (no broker hop)."""
    out_dir = out_dir or ss.new_work_path(spark, "statuses-index")
    models = training.trained_models(spark, data_dir).models
    rows = feed.ingested(spark, data_dir)
    text = F.col("value").cast("string")
    rows = (rows.withColumn("sentence", records.sentence_of(text))
            .join(ix.model_cities(models), "city", "left_semi"))
    rows = ix.with_doc_id(rows)
    order = F.struct(F.col("received_at"), F.col("status_id"), F.col("number"))
    docs = ix.index_documents(rows, models, order, ["run_id", "number"])
    return index_store.upsert(docs, out_dir).select(*ix.INDEX_COLUMNS)


def rejected_inputs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _t(spark, data_dir, tb.LABELLED_LINES)
    city_topics = _t(spark, data_dir, tb.CITY_TOPICS)
    parsed = parse_message_records(spark, data_dir)
    cities = F.broadcast(city_topics.select("city").distinct())
    message_rejects = (parsed.where(F.col("reason").isNotNull()).select("reason")
                       .unionByName(parsed.where(F.col("reason").isNull())
                                    .join(cities, "city", "left_anti")
                                    .select(F.lit("no_model").alias("reason"))))
    return reports.rejected_inputs_report(
        records.training_rejects(lines, city_topics),
        st.quarantine_bad_payloads(_t(spark, data_dir, tb.STATUSES)),
        message_rejects)


def daily_incident_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each predicted incident class among a city's published live
    posts per UTC day, to watch a model's output drift between retrainings."""
    models = training.trained_models(spark, data_dir).models
    rows = (feed.ingested(spark, data_dir)
            .withColumn("sentence", records.sentence_of(F.col("value").cast("string"))))
    scored = ix.classify(rows, models, ["run_id", "number"], carry=["received_at"])
    return ix.daily_class_share(scored)
