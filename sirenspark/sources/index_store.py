"""The search index as a table that many small batches write.

Layout under an index folder::

    changes/batch_id=N/    per document, what batch N wrote last and how often it wrote
    attempts/batch_id=N/   the attempts at batch N that are complete
    snapshots/<id>/        the whole index after some batch
    pointers/              append-only (snapshot, upto) rows

Readers merge the newest snapshot with the changes of later batches. The last
write of a document in message order counts, whatever the order of the batches.
Compacting writes a new snapshot and then its pointer, so readers switch in one
step, a broken-off compaction leaves no trace, and writers need not stop. Nothing
is overwritten or deleted. An index has one writer at a time, a stream or batch jobs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenspark.sources import attempts

_ORDER = "struct<timestamp:timestamp,topic:string,partition:int,offset:bigint>"
_CHANGE = f"doc_id string, location string, content string, written {_ORDER}, writes bigint, indexed_at timestamp, model_version bigint"
_SNAPSHOT = f"doc_id string, location string, content string, version bigint, indexed_at timestamp, written {_ORDER}"


def _before_all_messages() -> Column:
    return F.struct(F.timestamp_seconds(F.lit(-(1 << 36))).alias("timestamp"), F.lit("").alias("topic"),
                    F.lit(-1).alias("partition"), F.lit(-1).cast("bigint").alias("offset"))


def append(documents: DataFrame, index_dir: str, batch_id: int) -> None:
    """Add a batch's documents: doc_id, location, content, written (message order of the last write), writes and model_version."""
    attempt = uuid.uuid4().hex
    rows = documents.withColumn("written", F.col("written").cast(_ORDER)).withColumn("indexed_at", F.col("written.timestamp"))
    (rows.select("doc_id", "location", "content", "written", "writes", "indexed_at", "model_version",
                 F.lit(attempt).alias("attempt"), F.lit(batch_id).cast("bigint").alias("batch_id"))
     .write.mode("append").partitionBy("batch_id").parquet(f"{index_dir}/changes"))
    attempts.list_attempt(documents.sparkSession, index_dir, batch_id, attempt)


def _point_to(index: DataFrame, index_dir: str, upto: int) -> None:
    spark, name = index.sparkSession, uuid.uuid4().hex
    index.write.parquet(f"{index_dir}/snapshots/{name}")
    (spark.range(1).select(F.lit(name).alias("snapshot"), F.lit(upto).cast("bigint").alias("upto"))
     .write.mode("append").parquet(f"{index_dir}/pointers"))


def start_from(index: DataFrame, index_dir: str) -> None:
    """Begin a new index folder with existing documents (doc_id, location, content, version, indexed_at)."""
    _point_to(index.select("doc_id", "location", "content", "version", "indexed_at", _before_all_messages().alias("written")), index_dir, -1)


def changes_after(spark: SparkSession, index_dir: str, batch_id: int = -1) -> DataFrame:
    """Changes of complete batches above ``batch_id``, whose folders alone are read."""
    rows = attempts.read_or_empty(spark, f"{index_dir}/changes", f"{_CHANGE}, attempt string, batch_id bigint")
    done = attempts.complete_attempts(spark, index_dir, batch_id)
    return rows.where(F.col("batch_id") > batch_id).join(F.broadcast(done), ["batch_id", "attempt"], "left_semi")  # one small row a batch


def _merged(spark: SparkSession, index_dir: str, last_batch: int | None = None) -> DataFrame:
    pointers = attempts.read_or_empty(spark, f"{index_dir}/pointers", "snapshot string, upto bigint")
    newest = pointers.orderBy(F.desc("upto"), "snapshot").first()
    upto = newest["upto"] if newest else -1
    recent = changes_after(spark, index_dir, upto)
    if last_batch is not None:
        recent = recent.where(F.col("batch_id") <= last_batch)
    rows = recent.withColumnRenamed("writes", "version").select("doc_id", "location", "content", "version", "indexed_at", "written")
    if newest:
        rows = rows.unionByName(spark.read.schema(_SNAPSHOT).parquet(f"{index_dir}/snapshots/{newest['snapshot']}"))
    last = F.max_by(F.struct("location", "content", "indexed_at", "written"), F.col("written"))
    return (rows.groupBy("doc_id").agg(last.alias("last"), F.sum("version").alias("version"))
            .select("doc_id", "last.location", "last.content", "version", "last.indexed_at", "last.written"))


def read(spark: SparkSession, index_dir: str) -> DataFrame:
    """The index: doc_id, location, content, version (number of writes) and indexed_at."""
    return _merged(spark, index_dir).drop("written")


def compact(spark: SparkSession, index_dir: str) -> int | None:
    """Replace the changes of all complete batches by one snapshot; returns the last batch it covers, None if there is none."""
    last = attempts.complete_attempts(spark, index_dir).agg(F.max("batch_id")).first()[0]
    if last is not None:
        _point_to(_merged(spark, index_dir, last), index_dir, last)
    return last


def upsert(documents: DataFrame, index_dir: str) -> DataFrame:
    """Write documents (doc_id, location, content) of a batch job into an index, new or not, and return the index.

    Documents that the index holds with the same values are not written again,
    so repeating a job changes nothing."""
    spark = documents.sparkSession
    same = ["doc_id", "location", "content"]
    old = read(spark, index_dir).select(*[F.col(c).alias(f"_{c}") for c in same])
    equal = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same]
    new = documents.select(*same).join(old, equal[0] & equal[1] & equal[2], "left_anti")
    last = attempts.complete_attempts(spark, index_dir).agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    now = F.struct(F.current_timestamp().alias("timestamp"), F.lit("").alias("topic"), F.lit(0).alias("partition"), F.lit(last + 1).cast("bigint").alias("offset"))
    append(new.withColumns({"written": now, "writes": F.lit(1).cast("bigint"), "model_version": F.lit(None).cast("bigint")}), index_dir, last + 1)
    return read(spark, index_dir)
