"""The classifier as a Structured Streaming job.

The message log is read as a stream (Kafka, or files of the same shape).
Each micro-batch goes through the batch operators in ``foreachBatch``:
decode, route each row to its own city's model, score, and append the
batch's index changes (one row per doc_id, with its message-order key) to
the index store. The index is read back as the last change per doc_id in
message order; ``index_store.compact`` keeps that fast while the stream runs.

Exactly-once without deleting anything: of a batch that is retried after a
crash, readers take one complete attempt. The checkpoint lives inside the
output folder, which ties the output to its checkpoint: a new output folder
always starts a new stream.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sirenspark.operators import index as ix
from sirenspark.operators.naive_bayes import CityModels
from sirenspark.sources import index_store, model_store
from sirenspark.sources import messages as msg

# The message shape of Spark's Kafka source.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

DEFAULT_TRIGGER = "5 seconds"


def message_stream(spark: SparkSession, source: str | None = None, fmt: str = "parquet",
                   options: dict[str, str] | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as a streaming DataFrame.

    ``fmt='kafka'`` subscribes through Spark's Kafka source (``options``
    carry ``kafka.bootstrap.servers`` and ``subscribe``); otherwise files of
    ``fmt`` under ``source`` with the Kafka message schema are read."""
    reader = spark.readStream
    if fmt == "kafka":
        return reader.format("kafka").options(**(options or {})).load()
    reader = reader.schema(MESSAGE_SCHEMA).format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def rejects_path(output_dir: str) -> str:
    return f"{output_dir}/rejects"


def checkpoint_path(output_dir: str) -> str:
    return f"{output_dir}/_checkpoint"


@dataclass
class IndexBatchWriter:
    """The ``foreachBatch`` function of the classifier.

    With ``reload`` false the models are resolved once (the versions current
    when the stream starts); with ``reload`` true each micro-batch reads the
    current model of each city, so a retrained model is picked up by the
    next micro-batch."""

    model_dir: str
    output_dir: str
    reload: bool = False
    _models: CityModels | None = field(default=None, init=False, repr=False)
    _versions: dict | None = field(default=None, init=False, repr=False)

    def models(self, spark: SparkSession) -> CityModels:
        if self.reload or self._models is None:
            self._versions = model_store.current_versions(spark, self.model_dir)
            self._models = model_store.load_models(spark, self.model_dir)
        return self._models

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        models = self.models(spark)
        # Documents and rejects both read the parsed batch.
        parsed = msg.parse_records(batch).persist()
        try:
            self.write(parsed, models, batch_id)
        finally:
            parsed.unpersist()

    def write(self, parsed: DataFrame, models: CityModels, batch_id: int) -> None:
        rows = ix.with_doc_id(ix.accepted(parsed, models))
        docs = ix.index_documents(rows, models, msg.order_key(), msg.RECORD_KEY)
        # one entry per city
        versions = F.create_map(*[F.lit(x) for pair in self._versions.items() for x in pair]) if self._versions else F.lit(None).cast("map<string,bigint>")
        version = F.try_element_at(versions, F.col("location")).cast("bigint")
        index_store.append(docs.select("doc_id", "location", "content", F.col("_order").alias("written"),
                                       F.col("n_rows").alias("writes"), version.alias("model_version")), self.output_dir, batch_id)
        (ix.rejected(parsed, models)
         .select(*msg.RECORD_KEY, "timestamp", "reason", F.lit(batch_id).cast("bigint").alias("batch_id"))
         .write.mode("append").parquet(rejects_path(self.output_dir)))


def start_classify_stream(spark: SparkSession, messages: DataFrame, model_dir: str, output_dir: str,
                          trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                          reload: bool = False, query_name: str | None = None) -> StreamingQuery:
    """Start the classifier over a message stream.

    ``available_now`` processes what is there and stops (a back-fill or a
    test); otherwise micro-batches run every ``trigger``."""
    writer = (messages.writeStream
              .foreachBatch(IndexBatchWriter(model_dir, output_dir, reload=reload))
              .option("checkpointLocation", checkpoint_path(output_dir)))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_index(spark: SparkSession, output_dir: str) -> DataFrame:
    """The index: per doc_id, location and content of its last change in
    message order. Repeated or re-run batches do not change it."""
    return index_store.read(spark, output_dir).select(*ix.INDEX_COLUMNS)


def read_rejects(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rejected messages, once per log record."""
    return (spark.read.parquet(rejects_path(output_dir))
            .dropDuplicates(msg.RECORD_KEY).drop("batch_id"))
