"""Incidents behind single posts: episodes of posts, and classes that suddenly take a larger share.

Both work on classified posts (city, content, received_at, created_at,
status_id, n), where ``n`` counts equal deliveries. A busy city is never sorted
in one task: posts are first reduced within slices of time, and only what is
left of each slice is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenspark.operators.naive_bayes import CityModels
from sirenspark.operators import index as ix
from sirenspark.operators import records

NO_INCIDENT = "NO"
#: Quiet minutes that end an episode.
QUIET_MINUTES = 30
_HOUR = 3_600_000_000

POST_COLUMNS = ["city", "content", "received_at", "created_at", "status_id", "n"]


def classified_posts(messages: DataFrame, models: CityModels, n_messages: int | None = None) -> DataFrame:
    """Producer messages (with received_at, created_at and status_id) labelled by their city's model; equal ones are counted.

    ``n_messages`` saves counting them."""
    sentence = records.sentence_of(F.col("value").cast("string"))
    rows = ix.with_doc_id(messages.withColumn("sentence", sentence).join(ix.model_cities(models), "city", "left_semi"))
    key = ["received_at", "created_at", "status_id", "doc_id"]
    rows = rows.groupBy("city", *key).agg(F.first("sentence").alias("sentence"), F.count("*").alias("n"))
    return ix.classify(rows, models, key, carry=["n"], n_rows=n_messages).withColumnRenamed("predicted", "content").select(*POST_COLUMNS)


def _apart(time: Column, before: Column) -> Column:
    """Whether a post starts anew after the one before it, if there is one."""
    return F.coalesce(F.unix_micros(time) - F.unix_micros(before) >= QUIET_MINUTES * 60_000_000, F.lit(True))


def episodes(posts: DataFrame) -> DataFrame:
    """Group incident posts of a city and class into episodes without a quiet half hour.

    Returns city, content, started_at, ended_at, n_deliveries and n_statuses
    (distinct status ids). Posts without an incident are left out. Within an hour
    there are at most a few runs of posts, which are then joined across hours."""
    group = ["city", "content"]
    rows = posts.where(F.col("content") != NO_INCIDENT).withColumn("slice", F.floor(F.unix_micros("received_at") / F.lit(_HOUR)))
    inner = Window.partitionBy(*group, "slice").orderBy("received_at")
    runs = (rows.withColumn("new", _apart(F.col("received_at"), F.lag("received_at").over(inner)))
            .withColumn("run", F.sum(F.col("new").cast("int")).over(inner))
            .groupBy(*group, "slice", "run", "status_id")
            .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.sum("n").alias("n")))
    spans = runs.groupBy(*group, "slice", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    across = Window.partitionBy(*group).orderBy("first")
    started = F.max(F.when(F.col("new"), F.col("first"))).over(across)
    named = (spans.withColumn("new", _apart(F.col("first"), F.lag("last").over(across)))
             .select(*group, "slice", "run", started.alias("started_at")))
    of_status = (runs.join(named, [*group, "slice", "run"]).groupBy(*group, "started_at", "status_id")
                 .agg(F.max("last").alias("last"), F.sum("n").alias("n")))
    return of_status.groupBy(*group, "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("n").alias("n_deliveries"), F.count("status_id").alias("n_statuses"))


#: Windows start every so many minutes and last six times as long.
STEP_MINUTES = 10
WINDOW_STEPS = 6
BEFORE_STEPS = 24 * WINDOW_STEPS
#: Posts received later than this after they were written do not count.
MOST_DELAY_SECONDS = 3600
LEAST_POSTS = 5
#: Times its usual share that a class must exceed.
ALARM_FACTOR = 2


def _window_counts(steps: DataFrame, group: list[str], suffix: str) -> DataFrame:
    """Posts in each window with any, and in the day before it, from counts per step of time."""
    reached = steps.withColumn("step", F.explode(F.sequence(F.col("step") - (WINDOW_STEPS - 1), F.col("step"))))
    inside = reached.groupBy(*group, "step").agg(F.sum("n").alias("inside"))
    both = inside.withColumn("n", F.lit(0)).unionByName(steps.withColumn("inside", F.lit(None).cast("bigint")))
    # As many rows as there are steps of time.
    before = F.sum("n").over(Window.partitionBy(*group).orderBy("step").rangeBetween(-BEFORE_STEPS, -1))
    return (both.withColumn("before", F.coalesce(before, F.lit(0))).where("inside is not null")
            .select(*group, "step", F.col("inside").alias(f"n_{suffix}"), F.col("before").alias(f"n_before_{suffix}")))


def rate_alarms(posts: DataFrame) -> DataFrame:
    """Hours in which a class had more than twice its share of the city's posts in the 24 hours before.

    Counts are of distinct status ids by the time they were written. Posts
    without a time or id, or received over an hour late, do not count, so a
    window is final an hour after its end. Returns city, content, window_start,
    n_posts, n_all, n_before and n_all_before."""
    delay = F.unix_micros("received_at") - F.unix_micros("created_at")
    step = F.floor(F.unix_micros("created_at") / F.lit(STEP_MINUTES * 60_000_000))
    counted = (posts.where(F.col("status_id").isNotNull() & (delay <= MOST_DELAY_SECONDS * 1_000_000))
               .select("city", "content", "status_id", step.alias("step")).distinct())
    of_class = counted.groupBy("city", "content", "step").agg(F.count("*").alias("n"))
    of_city = counted.groupBy("city", "step").agg(F.countDistinct("status_id").alias("n"))
    rows = (_window_counts(of_class.where(F.col("content") != NO_INCIDENT), ["city", "content"], "class")
            .join(_window_counts(of_city, ["city"], "city"), ["city", "step"]))
    alarm = (F.col("n_class") >= LEAST_POSTS) & (F.col("n_class") * F.col("n_before_city") > ALARM_FACTOR * F.col("n_before_class") * F.col("n_city"))
    return rows.where(alarm).select(
        "city", "content", F.timestamp_micros(F.col("step") * STEP_MINUTES * 60_000_000).alias("window_start"),
        F.col("n_class").alias("n_posts"), F.col("n_city").alias("n_all"),
        F.col("n_before_class").alias("n_before"), F.col("n_before_city").alias("n_all_before"))
