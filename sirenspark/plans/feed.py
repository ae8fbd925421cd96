"""Jobs over the live status feed: parsing, filters and the producer run.

Each job reads the input tables from ``data_dir``. Jobs that publish or
archive write under ``out_dir`` (default: a fresh folder in the session's
shared work folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenspark import session as ss
from sirenspark.functions import text as tx
from sirenspark.operators import dims, ingest, reports, status_filters as sf
from sirenspark.plans import shared
from sirenspark.sources import sinks
from sirenspark.sources import statuses as st
from sirenspark.sources import tables as tb


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tb.read_table(spark, data_dir, name)


def parsed_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.parse_status_payloads(_t(spark, data_dir, tb.STATUSES))


def first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.first_deliveries(parsed_statuses(spark, data_dir))


def full_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.status_full_text(first_deliveries(spark, data_dir))


def parse_status_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_statuses(spark, data_dir)


def quarantine_bad_payloads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bad payloads with their reason, also written to their own table."""
    bad = st.quarantine_bad_payloads(_t(spark, data_dir, tb.STATUSES))
    out_dir = out_dir or ss.new_work_path(spark, "quarantine")
    sinks.write_table(bad, out_dir, mode="append")
    return spark.read.parquet(out_dir)


def distinct_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.distinct_statuses(parsed_statuses(spark, data_dir))


def status_full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_texts(spark, data_dir)


def english_located_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.english_located(first_deliveries(spark, data_dir))


def keyword_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.keyword_statuses(first_deliveries(spark, data_dir), _t(spark, data_dir, tb.CAPTURE_RUNS))


def hashtag_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.hashtag_statuses(first_deliveries(spark, data_dir), _t(spark, data_dir, tb.CAPTURE_RUNS))


def statuses_in_city_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.statuses_in_city_box(first_deliveries(spark, data_dir),
                                   _t(spark, data_dir, tb.CAPTURE_RUNS), _t(spark, data_dir, tb.PLACES))


def _text_step(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    return full_texts(spark, data_dir).select("status_id", fn(F.col("full")).alias("result"))


def strip_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    return _text_step(spark, data_dir, tx.strip_emoji)


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _text_step(spark, data_dir, tx.strip_urls)


def strip_retweet_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _text_step(spark, data_dir, tx.strip_retweet_markers)


def strip_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _text_step(spark, data_dir, tx.strip_mentions)


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    return _text_step(spark, data_dir, tx.normalize_whitespace)


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_texts(spark, data_dir).select(
        "status_id", tx.clean_text(F.col("full"), emoji=True).alias("cleaned"))


def run_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.run_topics(_t(spark, data_dir, tb.CAPTURE_RUNS), _t(spark, data_dir, tb.CITY_TOPICS))


def city_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.city_boxes(_t(spark, data_dir, tb.PLACES))


def top_authors_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.top_authors_per_city(first_deliveries(spark, data_dir),
                                   _t(spark, data_dir, tb.CAPTURE_RUNS), _t(spark, data_dir, tb.CITY_TOPICS))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.approx_distinct_authors(parsed_statuses(spark, data_dir),
                                      _t(spark, data_dir, tb.CAPTURE_RUNS), _t(spark, data_dir, tb.CITY_TOPICS))


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_top_terms(full_texts(spark, data_dir))


def ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer's published rows (internal columns included), written
    once per session: numbering reads the passing deliveries twice (slice
    counts and rows), and several reports read the result."""
    def build() -> DataFrame:
        passing = ss.materialize(ingest.passing_deliveries(
            _t(spark, data_dir, tb.STATUSES), _t(spark, data_dir, tb.CAPTURE_RUNS),
            _t(spark, data_dir, tb.CITY_TOPICS), _t(spark, data_dir, tb.PLACES)), "passing-deliveries")
        return ingest.as_messages(ingest.number_deliveries(passing))

    return shared.materialized(spark, data_dir, "ingested", build)


def ingest_live_statuses(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         fmt: str = "parquet") -> DataFrame:
    """Run the producer over the captured feed: publish each record line to
    its topic, append the lines to a text archive and the raw passing
    statuses to a JSON Lines archive. Returns the published rows."""
    out_dir = out_dir or ss.new_work_path(spark, "ingest")
    rows = ingested(spark, data_dir)
    sinks.publish_messages(rows, f"{out_dir}/messages", fmt=fmt)
    sinks.append_text_archive(rows, "value", f"{out_dir}/records")
    sinks.append_json_lines(rows, "payload", f"{out_dir}/statuses")
    return rows.select(*ingest.MESSAGE_COLUMNS)


def encode_records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.encode_records_json(ingested(spark, data_dir))


def per_run_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.per_run_intake(_t(spark, data_dir, tb.STATUSES), _t(spark, data_dir, tb.CAPTURE_RUNS),
                                 ingested(spark, data_dir))


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.text_length_quantiles(ingested(spark, data_dir))
