"""Status-level operators: de-duplication, full text and the producer's filters.

Input is ``parse_status_payloads`` output: one typed row per delivery. A
status id names one status; its deliveries may repeat. Per-status views take
the earliest delivery (by received_at, then the smaller run_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenspark.operators import dims, ordering

# A word for keyword matching: a maximal run of ASCII letters, digits and '_'.
KEYWORD_WORD = "[A-Za-z0-9_]+"

# A hashtag: '#' and a maximal run of Unicode letters, digits and '_'.
HASHTAG_PATTERN = r"#[\p{L}\p{N}_]+"

STATUS_FIELDS = ["run_id", "received_at", "created_at", "lang", "text", "full_text",
                 "user_id", "user_location", "lon", "lat", "hashtags"]


def delivery_order() -> Column:
    return F.struct(F.col("received_at"), F.col("run_id"))


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """One row per status id: the fields of its earliest delivery.

    ``min_by`` merges partially per partition, so a status delivered many
    times never gathers its deliveries in one place."""
    fields = [c for c in parsed.columns if c != "status_id"]
    first = F.min_by(F.struct(*[F.col(c) for c in fields]), delivery_order())
    return (parsed.where(F.col("status_id").isNotNull())
            .groupBy("status_id").agg(first.alias("_f"))
            .select("status_id", *[F.col("_f")[c].alias(c) for c in fields]))


def distinct_statuses(parsed: DataFrame) -> DataFrame:
    """One row per status: run of the earliest delivery, first and last
    delivery time, delivery count and the lag from creation to first
    delivery in seconds."""
    first = F.min_by(F.struct("run_id", "created_at"), delivery_order())
    agg = (parsed.where(F.col("status_id").isNotNull())
           .groupBy("status_id")
           .agg(first.alias("_f"),
                F.min("received_at").alias("first_received_at"),
                F.max("received_at").alias("last_received_at"),
                F.count(F.lit(1)).alias("n_deliveries")))
    lag = (F.unix_micros("first_received_at") - F.unix_micros(F.col("_f.created_at"))) / F.lit(1e6)
    return agg.select("status_id", F.col("_f.run_id").alias("run_id"),
                      "first_received_at", "last_received_at", "n_deliveries",
                      lag.cast("double").alias("lag_seconds"))


def full_text(text: Column | str = "text", extended: Column | str = "full_text") -> Column:
    """The extended text when present, else the short text."""
    t = F.col(text) if isinstance(text, str) else text
    e = F.col(extended) if isinstance(extended, str) else extended
    return F.coalesce(e, t)


def status_full_text(statuses: DataFrame) -> DataFrame:
    """status_id, full and used_extended; statuses without any text drop."""
    return (statuses
            .select("status_id", full_text().alias("full"),
                    F.col("full_text").isNotNull().alias("used_extended"))
            .where(F.col("full").isNotNull()))


def is_english_located() -> Column:
    """lang exactly 'en' and a non-null, non-empty profile location (a
    blank location passes and is not compared with the city)."""
    return F.coalesce((F.col("lang") == "en") & (F.length("user_location") > 0), F.lit(False))


def english_located(statuses: DataFrame) -> DataFrame:
    return statuses.where(is_english_located()).select("status_id", "lang", "user_location")


def has_keyword(text: Column, keyword: Column) -> Column:
    """The keyword is one of the text's ASCII words, ignoring ASCII case;
    false for a null keyword."""
    words = F.regexp_extract_all(text, F.lit(KEYWORD_WORD), 0)
    return F.coalesce(F.exists(words, lambda w: F.lower(w) == F.lower(keyword)), F.lit(False))


def has_hashtag(text: Column, hashtag: Column) -> Column:
    """The text carries the hashtag (compared lower-cased); false for null."""
    tags = F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 0)
    return F.coalesce(F.exists(tags, lambda t: F.lower(t) == F.lower(hashtag)), F.lit(False))


def with_run(statuses: DataFrame, capture_runs: DataFrame, cols: list[str]) -> DataFrame:
    """Add columns of each status's capture run. The run table grows with
    the data, so the planner picks the join by measured size."""
    runs = capture_runs.select(F.col("run_id").alias("_run_id"), *cols)
    return statuses.join(runs, F.col("run_id") == F.col("_run_id")).drop("_run_id")


def keyword_statuses(statuses: DataFrame, capture_runs: DataFrame) -> DataFrame:
    s = with_run(statuses.select("status_id", "run_id", full_text().alias("full")),
                 capture_runs, ["keyword"])
    return (s.where(F.col("full").isNotNull() & has_keyword(F.col("full"), F.col("keyword")))
            .select("status_id", "run_id", "keyword"))


def hashtag_statuses(statuses: DataFrame, capture_runs: DataFrame) -> DataFrame:
    s = with_run(statuses.select("status_id", "run_id", full_text().alias("full")),
                 capture_runs, ["hashtag"])
    return (s.where(F.col("full").isNotNull() & has_hashtag(F.col("full"), F.col("hashtag")))
            .select("status_id", "run_id", "hashtag"))


def statuses_in_city_box(statuses: DataFrame, capture_runs: DataFrame,
                         places: DataFrame) -> DataFrame:
    """Statuses whose point lies in their run alias's box, edges included."""
    boxes = F.broadcast(dims.city_boxes(places).withColumnRenamed("alias", "_box_alias"))
    s = with_run(statuses.select("status_id", "run_id", "lon", "lat"), capture_runs, ["alias"])
    return (s.join(boxes, F.col("alias") == F.col("_box_alias"), "left")
            .where(dims.in_box(F.col("lon"), F.col("lat")))
            .select("status_id", "run_id", "alias", "lon", "lat"))


def statuses_with_city(statuses: DataFrame, capture_runs: DataFrame,
                       city_topics: DataFrame) -> DataFrame:
    """Statuses of runs with a known alias, with that alias's city."""
    runs = dims.run_topics(capture_runs, city_topics).where("known").select(
        F.col("run_id").alias("_run_id"), "city")
    return statuses.join(runs, F.col("run_id") == F.col("_run_id")).drop("_run_id")


def top_authors_per_city(statuses: DataFrame, capture_runs: DataFrame,
                         city_topics: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` accounts with the most distinct statuses per city (ties by
    smaller user_id). Counts are a partial + final aggregation; the ranking
    is a salted top-k, so a city with a huge tail of authors is never sorted
    in one task."""
    s = statuses_with_city(statuses.where(F.col("user_id").isNotNull()), capture_runs, city_topics)
    counts = s.groupBy("city", "user_id").agg(F.count(F.lit(1)).alias("n_statuses"))
    top = ordering.top_k(counts, ["city"], [F.col("n_statuses").desc(), F.col("user_id")], k,
                         salt_of=F.col("user_id"))
    return top.select("city", "rank", "user_id", "n_statuses")


def approx_distinct_authors(parsed: DataFrame, capture_runs: DataFrame,
                            city_topics: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts per city (relative
    standard deviation ``rsd``). Repeated deliveries add the same account
    again, which a distinct-count sketch ignores."""
    s = statuses_with_city(parsed.where(F.col("user_id").isNotNull()), capture_runs, city_topics)
    return s.groupBy("city").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_authors"))
