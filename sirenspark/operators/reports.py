"""Operational reports: rejected inputs and frequent terms of live posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenspark.functions import features as ff
from sirenspark.functions import text as tx


def rejected_inputs_report(training_rejects: DataFrame, quarantined: DataFrame,
                           message_rejects: DataFrame) -> DataFrame:
    """Rows each job rejects, counted by source and reason."""
    parts = [
        training_rejects.select(F.lit("labelled_lines").alias("source"), "reason"),
        quarantined.select(F.lit("statuses").alias("source"), "reason"),
        message_rejects.select(F.lit("messages").alias("source"), "reason"),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def live_terms(full_texts: DataFrame) -> DataFrame:
    """Terms of live posts: full text cleaned, tokenized, stop words out."""
    cleaned = tx.clean_text(F.col("full"), emoji=True)
    return full_texts.select(F.explode(ff.remove_stop_words(ff.tokenize(cleaned))).alias("term"))


def approx_top_terms(full_texts: DataFrame, k: int = 20, max_items_tracked: int = 10000) -> DataFrame:
    """The ``k`` most frequent terms with estimated counts, from one pass of
    a mergeable frequent-items sketch (``approx_top_k``) whose memory is set
    by ``max_items_tracked``, not by the data."""
    top = live_terms(full_texts).agg(
        F.expr(f"approx_top_k(term, {int(k)}, {int(max_items_tracked)})").alias("_top"))
    return (top.select(F.posexplode("_top").alias("_pos", "_item"))
            .select((F.col("_pos") + 1).cast("int").alias("rank"),
                    F.col("_item.item").alias("term"),
                    F.col("_item.count").cast("bigint").alias("approx_count")))
