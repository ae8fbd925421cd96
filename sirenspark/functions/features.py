"""Token, stop word and hashing expressions of the classifier's features."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of hash buckets of the term-frequency vectors.
NUM_FEATURES = 10000

# Murmur3 seed of the legacy term hash (Spark SQL's hash() uses it).
HASH_SEED = 42

# A token: a maximal run of ASCII word characters of the lower-cased text.
TOKEN_PATTERN = "[a-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(c: Column | str) -> Column:
    """Lower-case, then take every run of [a-z0-9_] in order, repeats kept.

    Non-ASCII letters split tokens ('café' gives 'caf'), exactly like a
    regular-expression tokenizer with Java's ASCII ``\\w+``.
    """
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """Spark ML's default English stop list (181 words).

    Read from ``StopWordsRemover`` so the list equals Spark ML's default; it
    includes 'no' and 'not'.
    """
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def is_stop_word(term: Column | str) -> Column:
    """True for a stop word, ignoring case. The optimizer turns the literal
    list into a hash set lookup (InSet)."""
    return F.lower(_col(term)).isin(list(english_stop_words()))


def remove_stop_words(tokens: Column | str) -> Column:
    """Drop stop words from a token array, keeping order and repeats.

    The membership test is an IN list, which the optimizer turns into a
    hash-set lookup (InSet) instead of a scan of the 181 words per token."""
    return F.filter(_col(tokens), lambda t: ~is_stop_word(t))


def bucket(term: Column | str, num_features: int = NUM_FEATURES) -> Column:
    """Hash bucket of a term: Murmur3 x86 32-bit (seed 42) over its UTF-8
    bytes, made non-negative modulo ``num_features``.

    Spark SQL's ``hash`` is the legacy variant that hashes each trailing
    byte as its own block (as the RDD-based ``HashingTF`` did), which keeps
    bucket numbers stable across model versions.
    """
    return F.pmod(F.hash(_col(term)), F.lit(num_features)).cast("int")


TF_TYPE = "array<struct<bucket:int,tf:bigint>>"


def term_frequencies(terms: Column | str, num_features: int = NUM_FEATURES) -> Column:
    """Per-post bucket counts as ``array<struct<bucket:int, tf:bigint>>``,
    sorted by bucket.

    Counting happens inside the row, so featurizing needs no explode and no
    shuffle: in the sorted bucket ids, a run's length is the distance between
    its start and the next. Each one-element ``transform`` names a list, which
    is then computed once per post; the work after sorting is linear.
    """
    ids = F.array_sort(F.transform(_col(terms), lambda t: bucket(t, num_features)))

    def counts(ids: Column) -> Column:
        n = F.size(ids)
        starts = F.filter(F.sequence(F.lit(0), n), lambda i: (i == n) | (i == 0) | (F.get(ids, i) != F.get(ids, i - 1)))
        return F.transform(F.array(starts), lambda s: F.transform(
            F.slice(s, 1, F.size(s) - 1),
            lambda start, k: F.struct(F.get(ids, start).alias("bucket"), (F.get(s, k + 1) - start).cast("bigint").alias("tf"))))[0]

    return F.transform(F.array(ids), counts)[0].cast(TF_TYPE)


def with_term_frequencies(df: DataFrame, terms: str = "terms", out: str = "tf",
                          num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``out`` = ``term_frequencies(terms)``."""
    return df.withColumn(out, term_frequencies(F.col(terms), num_features))
