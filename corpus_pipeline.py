"""Prepare the documents table for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what it keeps of ``docs``.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenspark import session as ss
from sirenspark.llm import decontamination, language_id, line_dedup, minhash_groups, mixing


#: What the stages read and write. Other columns pass through them unseen.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _set_aside(docs: DataFrame) -> DataFrame:
    """The documents with all other columns in one, so that no name clashes with those that a stage adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in COLUMNS]
    return docs.select(*COLUMNS, (F.struct(*others) if others else F.lit(None)).alias("others"))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` in their order."""
    return rows.select(*[F.col(c) if c in COLUMNS else F.col("others")[c].alias(c) for c in docs.columns])


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in which no language can be told, and fill in missing languages."""
    model = language_id.fit_language_model(docs, key=F.col("doc_id"))
    if not model.languages:  # no text names its language, so any text with a letter may be in one
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_language(_set_aside(docs), model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return _restored(found.withColumn("lang", F.coalesce("lang", "lang_pred")), docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rewrite texts without the lines that their source repeats."""
    cleaned = line_dedup.drop_site_boilerplate(_set_aside(docs), F.col("source"))
    return _restored(cleaned.withColumn("n_chars", F.length("text").cast("bigint")), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    copies = minhash_groups.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = decontamination.contamination(docs, benchmark).where("contaminated").select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add (or replace) the tokens of each document and the rate at which to use it, and drop those with a rate of 0."""
    labels = mixing.quality_domains(spark.read.parquet(f"{data_dir}/labels.parquet"))
    rates = mixing.mix_to_targets(docs, labels, mixing.TARGETS).where("rate > 0")
    return docs.drop("n_tokens", "rate").join(rates.select("doc_id", "n_tokens", "rate"), "doc_id")


STAGES = [
    ("language", identify_languages),
    ("lines", drop_boilerplate),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_passages),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next begins."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = ss.materialize(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
