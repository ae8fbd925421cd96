"""City dimension lookups: run aliases to topics, places to search boxes.

``city_topics`` maps a producer alias to its message topic and its city (the
message key and model name). It and ``places`` are small fixed dimensions,
so they are broadcast into joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenspark.functions import ids


def run_topics(capture_runs: DataFrame, city_topics: DataFrame) -> DataFrame:
    """Each producer run with the topic and city of its alias.

    The alias must match exactly (case and spaces count); unmatched runs keep
    null topic and city with ``known`` false."""
    dim = city_topics.select(F.col("alias").alias("_alias"), "topic", "city")
    return (capture_runs
            .join(F.broadcast(dim), F.col("alias") == F.col("_alias"), "left")
            .select("run_id", "alias", "topic", "city", F.col("_alias").isNotNull().alias("known")))


def city_boxes(places: DataFrame) -> DataFrame:
    """Each alias's search box from its place polygon: corners 0 and 2 of
    the first ring, taken as they are (a ring starting at another corner
    gives west > east or south > north). All four are null when the box is
    null, has no ring, or the ring has fewer than 3 corners."""
    ring = F.get(F.col("bounding_box.coordinates"), 0)
    ok = F.coalesce(F.size(ring) >= 3, F.lit(False))

    def corner(i: int, j: int):
        return F.when(ok, F.get(F.get(ring, i), j))

    return places.select(
        "alias",
        corner(0, 0).alias("west"), corner(0, 1).alias("south"),
        corner(2, 0).alias("east"), corner(2, 1).alias("north"))


def in_box(lon: Column, lat: Column) -> Column:
    """Point inside the box, edges included; false for any null."""
    inside = (lon.isNotNull() & lat.isNotNull()
              & F.col("west").isNotNull() & F.col("south").isNotNull()
              & F.col("east").isNotNull() & F.col("north").isNotNull()
              & (F.col("west") <= lon) & (lon <= F.col("east"))
              & (F.col("south") <= lat) & (lat <= F.col("north")))
    return F.coalesce(inside, F.lit(False))


def topic_city(city_topics: DataFrame) -> DataFrame:
    """(topic, city) pairs of the known topics."""
    return city_topics.select("topic", "city")


def file_city(lines: DataFrame, city_topics: DataFrame) -> DataFrame:
    """Add the file's topic and its city (null when unknown)."""
    dim = city_topics.select(F.col("topic").alias("_topic"), "city")
    return (lines.withColumn("topic", ids.topic_of_file("file_name"))
            .join(F.broadcast(dim), F.col("topic") == F.col("_topic"), "left")
            .drop("_topic"))
