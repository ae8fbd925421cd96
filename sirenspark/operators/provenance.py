"""Which saved model was in force when a message was written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenspark.functions import ids
from sirenspark.sources import messages as msg

SLICE_SECONDS = 3600


def model_in_force(messages: DataFrame, saves: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """For each distinct log record, the last model of its city saved no later than the record's timestamp.

    ``saves`` has city, saved_at and save_id; of equal times the larger save_id
    counts, and saves without a time never do. Returns the record's key,
    timestamp and city with save_id, saved_at and age_seconds, which are null
    if the city had no model yet.

    Time is cut into slices. A slice of a city knows its own saves and the last
    one before it, so a record looks at few saves, and no task sorts a city's
    messages. Only slices, not rows, are ordered per city.
    """
    def slice_of(time: Column) -> Column:
        return F.floor(F.unix_micros(time) / F.lit(slice_seconds * 1_000_000))

    records = msg.distinct_records(messages).select(
        *msg.RECORD_KEY, "timestamp", ids.utf8_or_null("key").alias("city"), slice_of(F.col("timestamp")).alias("_slice"))
    saved = (saves.where("saved_at is not null").withColumn("_slice", slice_of(F.col("saved_at")))
             .groupBy("city", "_slice").agg(F.collect_list(F.struct("saved_at", "save_id")).alias("_own")))
    needed = records.where("city is not null").select("city", "_slice").distinct()
    earlier = Window.partitionBy("city").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (needed.join(saved, ["city", "_slice"], "full")
              .withColumn("_before", F.max(F.array_max("_own")).over(earlier)))
    own = F.array_max(F.filter("_own", lambda s: s["saved_at"] <= F.col("timestamp")))
    return (records.join(slices, ["city", "_slice"], "left")
            .withColumn("_model", F.coalesce(own, F.col("_before")))
            .select(*msg.RECORD_KEY, "timestamp", "city", "_model.save_id", "_model.saved_at",
                    ((F.unix_micros("timestamp") - F.unix_micros("_model.saved_at")) / F.lit(1_000_000.0)).alias("age_seconds")))
