"""Show how quality filters interact: what each removes in every order of applying them.

Every document gets a set of failed filters. Counting documents by that set says
how many any coalition of filters removes, and all else follows from those 32
numbers per part of the corpus. A filter's fair share of the removals (its
Shapley value) is the difference that leaving it out makes to the coalition's
Hart-Mas-Colell potential, which is computed from that of smaller coalitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenspark import session as ss

LEAST_WORDS = 100
#: Distinct words in percent of all words below which a text fails.
LEAST_DISTINCT = 80
#: Capital letters A to Z in percent of all characters above which a text fails.
MOST_CAPITALS = 10

FILTERS = "ABCDE"
_WORD_BREAK = r"[\x20\x09-\x0D]+"


def text_failures(text: Column, words: Column) -> Column:
    """Bits of the filters that judge a text by itself: A short, B repetitive, C shouting, D symbols."""
    n = F.size(words)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [n < LEAST_WORDS, 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * n,
             100 * capitals > MOST_CAPITALS * F.length(text), text.rlike(r"[#$%&*|]")]
    return sum((F.when(x, 1 << i).otherwise(0) for i, x in enumerate(fails)), F.lit(0))


def failed_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """part, failed (bits of FILTERS), good and toxic (0 or 1) of every document.

    Filter E fails a text that equals the text of any smaller id. Documents meet
    by a digest of their text in a grouped minimum and then by id, so many copies
    of one text never gather in a task.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", _WORD_BREAK), "")
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"))
    judged = ss.materialize(rows.withColumn("words", words).select(
        "id", "part", F.sha2("text", 256).alias("digest"), text_failures(F.col("text"), F.col("words")).alias("own")), "failures")
    firsts = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    again = F.col("first").isNull() & F.col("id").isNotNull()
    return (judged.join(firsts, ["id", "digest"], "left").join(marks, "id", "left")
            .select("part", (F.col("own") + F.when(again, 1 << 4).otherwise(0)).alias("failed"),
                    F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")))


def removed_by_coalition(counts: np.ndarray) -> np.ndarray:
    """Documents that fail at least one filter of each coalition, from the number per set of failed filters."""
    sets = np.arange(len(counts))
    return ((sets[:, None] & sets) != 0) @ counts


def potentials(removed: np.ndarray) -> np.ndarray:
    """Potential of each coalition of m filters, times m factorial, so that all are whole numbers.

    The potential is the mean, over the coalition's filters, of what the
    coalition removes plus the potential without that filter.
    """
    out = np.zeros_like(removed)
    for s in range(1, len(removed)):
        members = [1 << i for i in range(s.bit_length()) if s >> i & 1]
        out[s] = factorial(len(members) - 1) * removed[s] + sum(out[s ^ m] for m in members)
    return out


def every_order(counts: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> dict[str, list]:
    """Columns of the report for one part, from its documents per set of failed filters."""
    n, whole = int(counts.sum()), len(counts) - 1
    removed, lost_good, lost_toxic = map(removed_by_coalition, (counts, good, toxic))
    potential = potentials(removed)
    out = {k: [] for k in ("filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")}
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            own, after = 1 << i, before | 1 << i
            here = removed[after] - removed[before]
            row = ("".join(FILTERS[j] for j in order), step, n - removed[after], here, removed[own] - here,
                   removed[whole] - removed[whole ^ own], lost_good[after] - lost_good[before], lost_toxic[after] - lost_toxic[before],
                   potential[whole] - len(FILTERS) * potential[whole ^ own])
            for column, value in zip(out.values(), row, strict=True):
                column.append(value)
            before = after
    return out


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            table = np.zeros((3, 1 << len(FILTERS)), np.int64)
            for c in cells:
                table[:, c["failed"]] = c["n"], c["good"], c["toxic"]
            columns = every_order(*table)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(columns["step"]), pa.string()), pa.array(columns.pop("filter_order")),
                 pa.array(columns.pop("step"), pa.int32()), *[pa.array(np.array(c, np.int64)) for c in columns.values()]],
                names=["part", "filter_order", "step", *columns])


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Effect of five filters in all 120 orders, for each part of the corpus.

    ``labels`` is (doc_id, quality, toxic); of repeated ids, any 1 counts.
    Returns per part, filter_order and step the documents kept after the step,
    removed by it, redundant (they fail its filter but were gone before),
    unique_fails (they fail no other filter), good_lost and toxic_lost (labelled
    documents removed here) and shapley (the filter's removals summed over all
    orders). A null text is empty; a null part is the empty string; a document
    without an id repeats no other. An empty table has no parts.
    """
    counts = (failed_filters(docs, labels, id_col, text_col, part_col).groupBy("part", "failed")
              .agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")))
    cells = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))  # at most 32
    return cells.mapInArrow(_report, "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
                                     "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def document_filter_audit(spark, data_dir: str) -> DataFrame:
    """The audit of the documents table by language."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return audit_filters(docs, labels)
