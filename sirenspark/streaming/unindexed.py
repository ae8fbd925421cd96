"""Find messages that were published but never reached the search index.

The message log is joined with the index's change log while both arrive. A
message is lost if no change of its document follows within a given time. State
covers that time and the allowance for late rows, not the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sirenspark.functions import ids
from sirenspark.sources import attempts
from sirenspark.sources import messages as msg

_LOST = "topic string, partition int, offset bigint, timestamp timestamp, doc_id string, reason string"


def index_changes(spark: SparkSession, index_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Changes of an index folder as a stream: doc_id and the time of the message that was written."""
    reader = spark.readStream.schema("doc_id string, written struct<timestamp:timestamp>, batch_id bigint")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{index_dir}/changes").select("doc_id", F.col("written.timestamp").alias("written_at"))


def lost_messages(messages: DataFrame, changes: DataFrame, within: str = "1 hour", late_by: str = "1 hour") -> DataFrame:
    """Messages without a change of their document up to ``within`` after them.

    A batch of the classifier writes a document once, under the time of its last
    message, so ``within`` must cover the time that a batch spans. Rows may arrive
    ``late_by`` after newer ones. A message is reported when both streams have
    passed its time; ``reason`` says why it could not be used, if that is known.
    """
    sent = (msg.parse_records(messages)
            .select(*msg.RECORD_KEY, "timestamp", F.when(F.col("reason").isNull(), ids.content_id("sentence")).alias("doc_id"), "reason")
            .withWatermark("timestamp", late_by))
    written = changes.select(F.col("doc_id").alias("_doc_id"), "written_at").withWatermark("written_at", late_by)
    follows = ((F.col("doc_id") == F.col("_doc_id")) & (F.col("written_at") >= F.col("timestamp"))
               & (F.col("written_at") <= F.col("timestamp") + F.expr(f"interval {within}")))
    return sent.join(written, follows, "left_outer").where("_doc_id is null").drop("_doc_id", "written_at")


def start_unindexed_stream(lost: DataFrame, output_dir: str, trigger: str = "1 minute", available_now: bool = False) -> StreamingQuery:
    """Append lost messages to ``output_dir``/lost as they are found."""
    writer = (lost.writeStream.outputMode("append").format("parquet").option("path", f"{output_dir}/lost")
              .option("checkpointLocation", f"{output_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_lost(spark: SparkSession, output_dir: str) -> DataFrame:
    """Lost messages so far, each log record once however often it was delivered."""
    return attempts.read_or_empty(spark, f"{output_dir}/lost", _LOST).dropDuplicates(msg.RECORD_KEY)
