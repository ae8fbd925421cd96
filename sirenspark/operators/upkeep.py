"""Care of the search index and the model store: what to delete, mend, send
on, and which model versions exist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenspark.operators import index as ix
from sirenspark.operators import ordering

#: Class names, in the order of the numbers that older documents carry instead.
CLASS_NAMES = ("NO", "crash", "fire", "shooting")


def stale_documents(index: DataFrame, parsed: DataFrame, messages: DataFrame) -> DataFrame:
    """Index documents whose id no usable message carries, with their age in
    seconds at the log's latest timestamp (null for an empty log)."""
    alive = ix.with_doc_id(ix.usable(parsed)).select("doc_id").distinct()
    latest = messages.agg(F.max(F.unix_micros("timestamp"))).scalar()
    age = (latest - F.unix_micros("indexed_at")) / F.lit(1_000_000.0)
    return (index.join(alive, "doc_id", "left_anti")
            .select("doc_id", "location", "content", "indexed_at", age.alias("age_seconds")))


def repaired_documents(index: DataFrame, city_topics: DataFrame) -> DataFrame:
    """Index documents with city names as locations and class names as content.

    An alias, topic or city name in any case gives its city if it names only
    one. ``reason`` says why a document cannot be mended: 'unknown_location',
    'unknown_class', or 'legacy_id' for an id that no new message can match."""
    names = (city_topics.select("city", F.explode(F.array("alias", "topic", "city")).alias("_name"))
             .groupBy(F.lower("_name").alias("_name"))
             .agg(F.min("city").alias("_city"), F.count_distinct("city").alias("_n")).where("_n = 1"))
    content = F.when(F.col("content").isin(*CLASS_NAMES), F.col("content"))
    for number, name in enumerate(CLASS_NAMES):
        content = F.when(F.col("content") == str(number), name).otherwise(content)
    current_id = F.coalesce(F.col("doc_id").rlike(r"\A[0-9a-f]{64}\z"), F.lit(False))
    reason = (F.when(F.col("location").isNull(), "unknown_location")
              .when(F.col("content").isNull(), "unknown_class")
              .when(~current_id, "legacy_id"))
    # The city table is a fixed dimension of a few rows a city.
    return (index.join(F.broadcast(names), F.lower("location") == F.col("_name"), "left")
            .select("doc_id", F.col("_city").alias("location"), content.alias("content"),
                    F.col("location").alias("old_location"), F.col("content").alias("old_content"))
            .withColumn("reason", reason))


def index_changes(index: DataFrame, documents: DataFrame) -> DataFrame:
    """New documents, and those whose location or content differs from the index."""
    old = index.select("doc_id", F.col("location").alias("old_location"), F.col("content").alias("old_content"),
                       F.lit(True).alias("_known"))
    same = F.col("location").eqNullSafe(F.col("old_location")) & F.col("content").eqNullSafe(F.col("old_content"))
    return (documents.select(*ix.INDEX_COLUMNS).join(old, "doc_id", "left")
            .where(F.col("_known").isNull() | ~same)
            .select("doc_id", F.when(F.col("_known"), "update").otherwise("create").alias("action"),
                    "location", "content", "old_location", "old_content"))


def model_versions(saves: DataFrame, classes: DataFrame) -> DataFrame:
    """Completed saves, numbered per city by time, with the training posts of each label.

    A save has one class row per label, so its lists stay short."""
    day = F.floor(F.unix_micros("saved_at") / F.lit(86_400_000_000))
    done = ordering.number_rows(saves.where("saved_at is not null"), ["city"], ["saved_at", "save_id"], day, "version")
    trained = (classes.groupBy("save_id")
               .agg(F.sum("n_docs").alias("n_docs"), F.array_sort(F.collect_list(F.struct("label", "n_docs"))).alias("_c")))
    return (done.join(trained, "save_id", "left")
            .select("save_id", "city", F.col("version").cast("bigint").alias("version"), "saved_at",
                    F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"),
                    F.coalesce("_c.label", F.array().cast("array<string>")).alias("labels"),
                    F.coalesce("_c.n_docs", F.array().cast("array<bigint>")).alias("label_docs")))
