"""Classifying messages and keeping the search index.

The index holds one document per id, where the id is the SHA-256 of the
sentence (text only). Among the accepted messages of an id, the last one in
message order ``(timestamp, topic, partition, offset)`` decides the
document's location (city) and content (class name). "Last wins by order"
is commutative and idempotent, so a replayed, redelivered or out-of-order
message never changes the result, in batch or in any micro-batch split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenspark.functions import ids
from sirenspark.operators import features, naive_bayes
from sirenspark.operators.naive_bayes import CityModels
from sirenspark.sources import messages as msg

INDEX_COLUMNS = ["doc_id", "location", "content"]


def with_doc_id(df: DataFrame, sentence: str = "sentence") -> DataFrame:
    return df.withColumn("doc_id", ids.content_id(F.col(sentence)))


def usable(parsed: DataFrame) -> DataFrame:
    """Messages with no parse reason."""
    return parsed.where(F.col("reason").isNull())


def model_cities(models: CityModels) -> DataFrame:
    """Cities that have a model (one row each; broadcast in joins)."""
    return F.broadcast(models.classes.select("city").distinct())


def accepted(parsed: DataFrame, models: CityModels) -> DataFrame:
    """Usable messages whose city has a model."""
    return usable(parsed).join(model_cities(models), "city", "left_semi")


def rejected(parsed: DataFrame, models: CityModels) -> DataFrame:
    """Messages the classifier cannot use, with the reason; 'no_model' for
    a usable message whose city has no model."""
    no_model = (usable(parsed).join(model_cities(models), "city", "left_anti")
                .withColumn("reason", F.lit("no_model")))
    return parsed.where(F.col("reason").isNotNull()).unionByName(no_model)


def last_per_doc(df: DataFrame, order: Column, fields: list[str]) -> DataFrame:
    """Per doc_id, ``fields`` of the row with the greatest ``order``, and the
    row count. ``max_by`` merges partially, so a sentence repeated by many
    messages never gathers its rows in one task."""
    last = F.max_by(F.struct(*[F.col(c) for c in fields]), order)
    return (df.groupBy("doc_id")
            .agg(last.alias("_last"), F.count(F.lit(1)).alias("n_rows"))
            .select("doc_id", *[F.col("_last")[c].alias(c) for c in fields], "n_rows"))


def classify(rows: DataFrame, models: CityModels, key: list[str], carry: list[str],
             n_rows: int | None = None) -> DataFrame:
    """Clean, featurize and score ``sentence`` with each row's city model.

    ``n_rows`` saves counting the rows, and may be too high."""
    return naive_bayes.score(features.featurize(rows), models, key, carry, n_posts=n_rows)


def latest_message_per_sentence(parsed: DataFrame) -> DataFrame:
    """Per doc_id: the last usable message (city, topic, partition, offset,
    timestamp) and the number of usable distinct messages."""
    u = with_doc_id(usable(parsed))
    out = last_per_doc(u, msg.order_key(), ["city", *msg.MESSAGE_ORDER])
    return out.select("doc_id", "city", "topic", "partition", "offset", "timestamp",
                      F.col("n_rows").alias("n_messages"))


def duplicate_sentences(parsed: DataFrame) -> DataFrame:
    """doc_ids that usable messages of more than one city share.

    Pre-aggregated per (doc_id, city), so the per-id city list holds only
    distinct cities."""
    u = with_doc_id(usable(parsed))
    per_city = u.groupBy("doc_id", "city").agg(F.count(F.lit(1)).alias("n"))
    return (per_city.groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("n_cities"),
                 F.array_sort(F.collect_list("city")).alias("cities"),
                 F.sum("n").cast("bigint").alias("n_messages"))
            .where(F.col("n_cities") > 1))


def classify_messages(parsed: DataFrame, models: CityModels) -> DataFrame:
    """Every accepted distinct message scored by its own city's model."""
    rows = with_doc_id(accepted(parsed, models))
    scored = classify(rows, models, msg.RECORD_KEY, carry=["doc_id"])
    return scored.select("topic", "partition", "offset", "city", "doc_id", "predicted", "probability")


def index_documents(rows: DataFrame, models: CityModels, order: Column,
                    key: list[str]) -> DataFrame:
    """Index documents from accepted rows with ``doc_id``, ``city`` and
    ``sentence``: pick each id's last row by ``order`` first, then score
    only those rows (location and content come from the last row only).

    Returns doc_id, location, content, the order value ``_order`` and the
    id's row count ``n_rows``."""
    last = last_per_doc(rows.withColumn("_order", order), F.col("_order"),
                        [*key, "city", "sentence", "_order"])
    scored = classify(last, models, key, carry=["doc_id", "_order", "n_rows"], n_rows=rows.count())
    return scored.select("doc_id", F.col("city").alias("location"),
                         F.col("predicted").alias("content"), "_order", "n_rows")


def classify_message_log(messages: DataFrame, models: CityModels) -> DataFrame:
    """The index the classifier builds from a whole message log."""
    rows = with_doc_id(accepted(msg.parse_records(messages), models))
    return index_documents(rows, models, msg.order_key(), msg.RECORD_KEY)


def merge_into_index(index: DataFrame, documents: DataFrame) -> DataFrame:
    """Upsert documents (doc_id, location, content, n_rows, indexed_at) into
    an index (doc_id, location, content, version, indexed_at).

    A touched id takes the new location, content and time and adds its
    write count to the version (0 if new); untouched ids keep every value.
    One full outer join on the unique doc_id."""
    d = documents.select("doc_id", F.col("location").alias("_loc"),
                         F.col("content").alias("_content"),
                         F.col("n_rows").alias("_n"), F.col("indexed_at").alias("_at"))
    touched = F.col("_n").isNotNull()
    return (index.join(d, "doc_id", "full_outer")
            .select("doc_id",
                    F.when(touched, F.col("_loc")).otherwise(F.col("location")).alias("location"),
                    F.when(touched, F.col("_content")).otherwise(F.col("content")).alias("content"),
                    F.when(touched, F.coalesce(F.col("version"), F.lit(0)) + F.col("_n"))
                    .otherwise(F.col("version")).cast("bigint").alias("version"),
                    F.when(touched, F.col("_at")).otherwise(F.col("indexed_at")).alias("indexed_at")))


def incident_counts(index: DataFrame) -> DataFrame:
    """Documents per (location, content); a null content is its own group."""
    return index.groupBy("location", "content").agg(F.count(F.lit(1)).alias("n_docs"))


def daily_class_share(scored: DataFrame, ts_col: str = "received_at") -> DataFrame:
    """Per city, UTC day and predicted class: posts and their share of the
    city's posts that day. Counts are a partial + final aggregate; the share
    divides by a per-(city, day) total over at most one row per class."""
    # the UTC day whatever the session time zone
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))
    counts = scored.groupBy("city", day.alias("day"), "predicted").agg(F.count(F.lit(1)).alias("n_posts"))
    per_day = Window.partitionBy("city", "day")
    return counts.withColumn("share", F.col("n_posts") / F.sum("n_posts").over(per_day))
