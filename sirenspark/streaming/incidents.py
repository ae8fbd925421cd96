"""Watch for incidents while the producer's posts arrive.

Each micro-batch is filtered, cleaned and classified, and its posts are appended
to a log, by day. Episodes and alarms are read from the log, so posts that come
late join or merge the episodes they belong to. As in the producer, every attempt
at a batch is listed once it is complete and readers take one per batch.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sirenspark.operators import incidents, ingest
from sirenspark.operators.naive_bayes import CityModels
from sirenspark.sources import attempts


@dataclass
class IncidentBatchWriter:
    """``foreachBatch`` of the incident watch."""

    models: CityModels
    capture_runs: DataFrame
    city_topics: DataFrame
    places: DataFrame
    output_dir: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        passing = ingest.passing_deliveries(batch, self.capture_runs, self.city_topics, self.places)
        messages = ingest.as_messages(passing.withColumn("number", F.lit(0)), keep=["created_at"])
        # Counted and classified, but read and parsed once.
        messages = messages.select("city", "value", "received_at", "created_at", "status_id").persist()
        try:
            posts = incidents.classified_posts(messages, self.models, messages.count())
            (posts.withColumns({"attempt": F.lit(attempt), "day": F.to_date("received_at")})
             .write.mode("append").partitionBy("day").parquet(f"{self.output_dir}/posts"))
        finally:
            messages.unpersist()
        attempts.list_attempt(batch.sparkSession, self.output_dir, batch_id, attempt)


def start_incident_stream(spark: SparkSession, statuses: DataFrame, models: CityModels, capture_runs: DataFrame,
                          city_topics: DataFrame, places: DataFrame, output_dir: str,
                          trigger: str = "5 seconds", available_now: bool = False) -> StreamingQuery:
    writer = (statuses.writeStream.foreachBatch(IncidentBatchWriter(models, capture_runs, city_topics, places, output_dir))
              .option("checkpointLocation", f"{output_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_posts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Classified posts of all complete batches."""
    rows = spark.read.parquet(f"{output_dir}/posts")
    return rows.join(attempts.complete_attempts(spark, output_dir), "attempt", "left_semi").select(*incidents.POST_COLUMNS)


def read_episodes(spark: SparkSession, output_dir: str) -> DataFrame:
    return incidents.episodes(read_posts(spark, output_dir))


def read_alarms(spark: SparkSession, output_dir: str) -> DataFrame:
    return incidents.rate_alarms(read_posts(spark, output_dir))
