"""Intermediate tables that several jobs of a session read.

Each is computed once per session and state of the input folder, written
under the shared work folder (cutting its lineage) and read back by later
jobs. When input files are added, replaced or removed, it is computed anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenspark import session as ss

_TABLES: dict[tuple, DataFrame] = {}


def input_state(spark: SparkSession, data_dir: str) -> tuple:
    """Number and fingerprint of the folder's files: their paths, sizes and times, not their content."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(data_dir)
             .select("path", "length", "modificationTime"))
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def session_key(spark: SparkSession, data_dir: str) -> tuple:
    return (spark.sparkContext.applicationId, ss.checkpoint_root(spark), data_dir.rstrip("/"), *input_state(spark, data_dir))


def materialized(spark: SparkSession, data_dir: str, name: str,
                 build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` for ``data_dir``, built and written on first use."""
    key = (*session_key(spark, data_dir), name)
    if key not in _TABLES:
        _TABLES[key] = ss.materialize(build(), name)
    return _TABLES[key]
