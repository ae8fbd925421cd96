"""The first messages of every five seconds of the log, as they arrive.

Each micro-batch keeps the first few messages of every span it touches. The
first messages of a span are among those, so they can be read from what the
batches kept, whatever came late, twice or in another order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sirenspark.functions import ids
from sirenspark.operators import ordering
from sirenspark.sources import messages as msg

SPAN_SECONDS = 5
FIRST = 10


def first_messages(messages: DataFrame, n: int = FIRST) -> DataFrame:
    """The first ``n`` distinct log records of every span in message order, with batch_start and position.

    A busy span is first cut to its earliest messages in slices."""
    micros = SPAN_SECONDS * 1_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / F.lit(micros)) * F.lit(micros))
    rows = msg.distinct_records(messages).withColumn("batch_start", start)
    return ordering.top_k(rows, ["batch_start"], [F.col(c) for c in msg.MESSAGE_ORDER], n, F.col("offset"), rank_col="position")


@dataclass
class PreviewBatchWriter:
    """``foreachBatch`` of the preview: keep the batch's first messages of the known topics."""

    city_topics: DataFrame
    output_dir: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        known = batch.join(F.broadcast(self.city_topics.select("topic").distinct()), "topic", "left_semi")
        first_messages(known).drop("batch_start", "position").write.mode("append").parquet(f"{self.output_dir}/first")


def start_preview_stream(spark: SparkSession, messages: DataFrame, city_topics: DataFrame, output_dir: str,
                         trigger: str = "5 seconds", available_now: bool = False) -> StreamingQuery:
    writer = (messages.writeStream.foreachBatch(PreviewBatchWriter(city_topics, output_dir))
              .option("checkpointLocation", f"{output_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_preview(spark: SparkSession, output_dir: str) -> DataFrame:
    """batch_start, position, topic, key and value (as text) of the first messages so far."""
    rows = first_messages(spark.read.parquet(f"{output_dir}/first"))
    return rows.select("batch_start", "position", "topic", ids.utf8_text("key").alias("key"), ids.utf8_text("value").alias("value"))
