"""The message log between the producers and the classifier.

Rows have the shape of Spark's Kafka source (``topic, partition, offset,
timestamp, timestampType, key, value``). The same functions serve a batch
read of the log and each micro-batch of a stream. A record is identified by
``(topic, partition, offset)``; a redelivered copy of it is identical.
Message order is ``(timestamp, topic, partition, offset)``: offsets only
compare within a partition, so the timestamp comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenspark.functions import ids
from sirenspark.operators import ordering

RECORD_KEY = ["topic", "partition", "offset"]
MESSAGE_ORDER = ["timestamp", "topic", "partition", "offset"]

PARSED_COLUMNS = ["topic", "partition", "offset", "timestamp", "city", "label", "sentence", "reason"]


def order_key() -> Column:
    """A struct that sorts messages in message order."""
    return F.struct(*[F.col(c) for c in MESSAGE_ORDER])


def parse_records(messages: DataFrame) -> DataFrame:
    """Decode each message into city, label and sentence, with a reason.

    city is the key as UTF-8 (null if null or invalid). reason is the first
    of 'null_value' (null or empty value), 'bad_utf8', 'no_separator',
    'null_key' that applies, else null. Label and sentence (last field and
    field 1 of the value split on ';') are kept unless the value itself is
    unusable. No cleaning. Rows are not de-duplicated here.
    """
    text = ids.utf8_or_null("value")
    parts = F.split(F.col("_text"), ";", -1)
    reason = (F.when(F.col("value").isNull() | (F.octet_length("value") == 0), "null_value")
              .when(F.col("_text").isNull(), "bad_utf8")
              .when(~F.col("_text").contains(";"), "no_separator")
              .when(F.col("city").isNull(), "null_key"))
    value_ok = F.col("reason").isNull() | (F.col("reason") == "null_key")
    return (messages
            .withColumn("_text", text)
            .withColumn("city", ids.utf8_or_null("key"))
            .withColumn("reason", reason)
            .withColumn("label", F.when(value_ok, F.element_at(parts, -1)))
            .withColumn("sentence", F.when(value_ok, F.get(parts, 1)))
            .drop("_text"))


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies are identical, so any
    one stands for all. A hash aggregate with partial (map-side) merging."""
    return messages.dropDuplicates(RECORD_KEY)


def parse_message_records(messages: DataFrame) -> DataFrame:
    """Distinct log records decoded by ``parse_records``."""
    return parse_records(distinct_records(messages)).select(*PARSED_COLUMNS)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per record with its copy count, and ``resent``: an earlier
    offset of the same topic and partition carries an equal non-null key and
    an equal non-null, non-empty value.

    The resend test groups by (topic, partition, key, value); only the first
    offset of each group is not a resend. Grouping by content spreads a hot
    partition over many groups.
    """
    records = messages.groupBy(*RECORD_KEY).agg(
        F.first("timestamp").alias("timestamp"),
        F.first("key").alias("key"),
        F.first("value").alias("value"),
        F.count(F.lit(1)).alias("n_copies"))
    usable = F.col("key").isNotNull() & F.col("value").isNotNull() & (F.octet_length("value") > 0)
    first_offsets = (records.where(usable)
                     .groupBy("topic", "partition", "key", "value")
                     .agg(F.min("offset").alias("first_offset")))
    return (records
            .join(first_offsets, ["topic", "partition", "key", "value"], "left")
            .select(*RECORD_KEY, "timestamp", "n_copies",
                    F.coalesce(F.col("offset") > F.col("first_offset"), F.lit(False)).alias("resent")))


def message_city_routing(messages: DataFrame, city_topics: DataFrame) -> DataFrame:
    """Check each record's topic against its key through the city table.

    route: 'unknown_topic', 'null_key' (null or invalid UTF-8 key),
    'key_mismatch' (case counts) or 'ok'."""
    topics = city_topics.select(F.col("topic").alias("_topic"), F.col("city").alias("topic_city"))
    route = (F.when(F.col("topic_city").isNull(), "unknown_topic")
             .when(F.col("key_city").isNull(), "null_key")
             .when(F.col("key_city") != F.col("topic_city"), "key_mismatch")
             .otherwise("ok"))
    return (distinct_records(messages)
            .join(F.broadcast(topics), F.col("topic") == F.col("_topic"), "left")
            .withColumn("key_city", ids.utf8_or_null("key"))
            .select(*RECORD_KEY, "topic_city", "key_city", route.alias("route")))


def out_of_order_messages(messages: DataFrame, slice_width: int = 1 << 16) -> DataFrame:
    """Per topic and partition: records, records whose timestamp is older
    than that of some record at a smaller offset, and the largest such delay
    in seconds (0 if none).

    The latest earlier timestamp is a running max in offset order. One log
    partition can hold a large share of the log, so the running max is
    computed in offset slices of ``slice_width`` and carried across slices
    (see ``ordering.max_before``) instead of one window per log partition.
    """
    records = distinct_records(messages).select("topic", "partition", "offset", "timestamp")
    prev = ordering.max_before(records, ["topic", "partition"], "offset", "timestamp",
                               slice_width, "_prev_max")
    delays = prev.withColumn(
        "_delay",
        F.when(F.col("_prev_max") > F.col("timestamp"),
               F.unix_micros(F.col("_prev_max")) - F.unix_micros(F.col("timestamp"))))
    return delays.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("_delay").alias("n_out_of_order"),
        F.coalesce(F.max("_delay") / F.lit(1_000_000.0), F.lit(0.0)).alias("max_delay_seconds"),
    )
