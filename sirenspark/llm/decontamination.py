"""Find benchmark passages in training texts with a positional inverted index.

The index lists, for every term that the benchmark uses, the documents and
positions where it stands. A phrase is looked up by its rarest terms: their
positions, each moved back by the term's offset in the phrase, must meet.
What is left is compared with the remaining terms, so matches are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenspark import session as ss

#: Words of a phrase.
WINDOW = 10
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text: runs of ASCII letters and digits and of characters beyond ASCII, A-Z lower-cased."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BREAKS), lambda w: w != "")


@dataclass
class PositionalIndex:
    """``postings``: term, doc, position. ``documents``: doc, n_words."""

    postings: DataFrame
    documents: DataFrame


def build_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> PositionalIndex:
    """Write the postings of ``terms`` (term id, word) and each document's length."""
    words = docs.select(F.col(id_col).alias("doc"), words_of(F.col(text_col)).alias("words"))
    places = words.select("doc", F.posexplode("words").alias("position", "word"))
    postings = places.join(terms, "word").select("term", "doc", "position")
    return PositionalIndex(ss.materialize(postings, "postings"), words.select("doc", F.size("words").cast("bigint").alias("n_words")))


def phrases(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows of items (item, words): phrase id, words; with the items that hold them."""
    last = F.greatest(F.size("words") - window, F.lit(0))
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, window))
    return (items.where(F.size("words") > 0).select("item", F.explode(F.array_distinct(cut)).alias("words"))
            .groupBy("words").agg(F.collect_set("item").alias("items")).withColumn("phrase", F.xxhash64("words")))


def find_phrases(index: PositionalIndex, terms: DataFrame, found: DataFrame) -> DataFrame:
    """Exact occurrences (phrase, doc, start) of ``found`` phrases (phrase, words)."""
    spread = found.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word")).join(terms, "word")
    frequency = index.postings.groupBy("term").agg(F.count("*").alias("n"))
    listed = spread.join(frequency, "term", "left").select("phrase", "length", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term").alias("t"))
    # A phrase has at most its window's length of terms.
    ranked = ss.materialize(listed.groupBy("phrase").agg(F.max("length").alias("length"), F.array_sort(F.collect_list("t")).alias("terms"))
                            .where("terms[0].n > 0"), "phrases")

    def starts(rank: int) -> DataFrame:
        own = ranked.where(F.size("terms") > rank).select("phrase", F.expr(f"terms[{rank}].term").alias("term"), F.expr(f"terms[{rank}].offset").alias("offset"))
        return index.postings.join(own, "term").select("phrase", "doc", (F.col("position") - F.col("offset")).alias("start"))

    first = starts(0).where("start >= 0")
    met = first.join(starts(1), ["phrase", "doc", "start"], "left_semi")
    open_ = ss.materialize(met.union(first.join(ranked.where("length = 1").select("phrase"), "phrase", "left_semi")).distinct(), "candidates")
    expected = (open_.join(ranked, "phrase").select("phrase", "doc", "start", "length", F.explode("terms").alias("t"))
                .select("phrase", "doc", "start", "length", (F.col("start") + F.col("t.offset")).alias("position"), F.col("t.term").alias("term")))
    # Documents with candidates grow with the corpus, so they are merged with the index at every size.
    present = index.postings.join(open_.select("doc").distinct().hint("merge"), "doc", "left_semi")
    return (expected.join(present, ["doc", "position", "term"]).groupBy("phrase", "doc", "start", "length")
            .agg(F.countDistinct("position").alias("n")).where("n = length").select("phrase", "doc", "start", "length"))


def find_near(index: PositionalIndex, terms: DataFrame, left: str, right: str, distance: int) -> DataFrame:
    """Places (doc, left_position, right_position) where two words stand at most ``distance`` words apart.

    Positions are compared within stretches of ``distance`` words and the next
    stretch on either side, so frequent words do not meet all their partners.
    """
    def places(word: str, name: str) -> DataFrame:
        return (index.postings.join(terms.where(F.col("word") == word), "term")
                .select("doc", F.col("position").alias(name), F.floor(F.col("position") / distance).alias("stretch")))

    near = places(right, "right_position").withColumn("stretch", F.explode(F.expr("array(stretch - 1, stretch, stretch + 1)")))
    return (places(left, "left_position").join(near, ["doc", "stretch"])
            .where(F.abs(F.col("left_position") - F.col("right_position")).between(1, distance)).drop("stretch"))


def benchmark_terms(items: DataFrame) -> DataFrame:
    """The distinct words of items (item, words), each with a term id.

    Ids are small numbers, which keeps the postings compact. They are written,
    as another run could number the words differently.
    """
    words = items.select(F.explode("words").alias("word")).distinct()
    return ss.materialize(words.withColumn("term", F.monotonically_increasing_id()), "terms")


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, item_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Report which words of each document belong to a benchmark passage.

    A passage is ``window`` consecutive words of an item, or the whole of a
    shorter item. Returns per document id_col, n_words, n_hit (words inside
    any occurrence), n_items (items with occurrences), item_ids (sorted as
    strings) and contaminated. Ids are unique; a null text has no words.
    """
    items = ss.materialize(benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(item_text_col)).alias("words"))
                           .where("item is not null"), "items")
    terms = benchmark_terms(items)
    index = build_index(docs, terms, id_col, text_col)
    wanted = ss.materialize(phrases(items, window), "windows")
    found = ss.materialize(find_phrases(index, terms, wanted.select("phrase", "words")), "found")

    hits = (found.select("doc", F.explode(F.expr("sequence(start, start + length - 1)")).alias("position")).distinct()
            .groupBy("doc").agg(F.count("*").alias("n_hit")))
    of_items = (found.select("doc", "phrase").distinct().join(wanted.select("phrase", F.explode("items").alias("item")), "phrase")
                .groupBy("doc").agg(F.array_sort(F.collect_set("item")).alias("item_ids")))
    report = hits.join(of_items, "doc")
    return (index.documents.join(report, "doc", "left")
            .select(F.col("doc").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce(F.size("item_ids"), F.lit(0)).cast("bigint").alias("n_items"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def document_contamination(spark, data_dir: str) -> DataFrame:
    """Benchmark passages in the documents table."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return (contamination(docs, benchmark).withColumn("items_sha256", F.sha2(F.array_join("item_ids", ","), 256))
            .select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"))
