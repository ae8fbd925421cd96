"""Saving and loading city models as versioned Parquet tables.

Layout under a model folder::

    classes/version=V/city=C/   idf/version=V/city=C/   weights/version=V/city=C/
    pointers/                   append-only (city, version, saved_at) rows

Saving appends a new version for the trained cities and then appends their
pointers, so a reader never sees half a model, other cities keep their
current model, and a retrained city's old files are simply no longer
referenced (nothing is deleted or overwritten). Loading reads the latest
pointer per city and prunes the tables to those partitions.
"""

from __future__ import annotations

import time
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenspark.operators.naive_bayes import CLASS_COLUMNS, CityModels

TABLES = ("classes", "idf", "weights")


def new_version() -> int:
    """A version id that increases with wall-clock time (milliseconds)."""
    return int(time.time() * 1000)


def write_table(table: DataFrame, model_dir: str, name: str, version: int) -> DataFrame:
    """Append one model table as ``version`` and return it read back.

    One file per city: a model table has at most labels x buckets rows a city."""
    path = f"{model_dir}/{name}"
    stamped = table.withColumn("version", F.lit(version).cast("bigint"))
    stamped.repartition("city").write.mode("append").partitionBy("version", "city").parquet(path)
    return (table.sparkSession.read.schema(stamped.schema).parquet(path)
            .where(F.col("version") == version).select(*table.columns))


def point_to(models: CityModels, model_dir: str, version: int) -> None:
    """Make ``version`` the current one of the models' cities."""
    (models.cities().withColumn("version", F.lit(version).cast("bigint"))
     .withColumn("saved_at", F.current_timestamp())
     .write.mode("append").parquet(f"{model_dir}/pointers"))


def save_models(models: CityModels, model_dir: str, version: int | None = None) -> int:
    """Append fitted models as ``version`` and point their cities at it."""
    version = version or new_version()
    for name in TABLES:
        write_table(getattr(models, name), model_dir, name, version)
    point_to(models, model_dir, version)
    return version


def current_versions(spark: SparkSession, model_dir: str) -> dict[str, int]:
    """Latest saved version per city (one small row per city)."""
    ptr = spark.read.parquet(f"{model_dir}/pointers")
    rows = ptr.groupBy("city").agg(F.max("version").alias("version")).collect()
    return {r["city"]: r["version"] for r in rows}


def load_table(spark: SparkSession, model_dir: str, name: str,
               versions: dict[str, int]) -> DataFrame:
    """Rows of table ``name`` for the given city versions (partition-pruned)."""
    df = spark.read.option("mergeSchema", name == "classes").parquet(f"{model_dir}/{name}")
    if not versions:
        return df.where(F.lit(False)).drop("version")
    cities_of = defaultdict(list)
    for city, version in versions.items():
        cities_of[version].append(city)
    current = [(F.col("version") == v) & F.col("city").isin(cities) for v, cities in cities_of.items()]
    return df.where(reduce(Column.__or__, current)).drop("version")


def load_models(spark: SparkSession, model_dir: str, cities: list[str] | None = None) -> CityModels:
    """The current model of every city (or of ``cities``)."""
    versions = current_versions(spark, model_dir)
    if cities is not None:
        versions = {c: v for c, v in versions.items() if c in set(cities)}
    t = {name: load_table(spark, model_dir, name, versions) for name in TABLES}
    if "smoothing" not in t["classes"].columns:
        t["classes"] = t["classes"].withColumn("smoothing", F.lit(1.0))
    return CityModels(
        # Models saved without their smoothing were fitted with 1.
        classes=t["classes"].withColumn("smoothing", F.coalesce("smoothing", F.lit(1.0))).select(*CLASS_COLUMNS),
        idf=t["idf"].select("city", "bucket", "doc_freq", "idf"),
        weights=t["weights"].select("city", "label", "bucket", "weight"))
