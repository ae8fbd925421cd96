"""Choose how often to use each document so that domains reach target weights.

A document can belong to several domains to some degree. A naive Bayes
classifier, fitted on a table of labelled documents, predicts its share in
each domain. Projected gradient steps then fit one nonnegative rate per
document, so that the expected tokens of every domain meet the domain's
target. A rate of 0 leaves a document out, 2 uses it twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenspark import session as ss

#: Word stems are hashed into 2**16 buckets; the classifier has at most as many features.
BUCKETS = 1 << 16
#: Characters of a word that count as its stem.
STEM = 5
#: Chi-square of a bucket's presence across domains from which it counts as a feature.
LEAST_EVIDENCE = 30.0
#: Times a feature must be as frequent in some domain as overall; this leaves out what only marks a language.
LEAST_LIFT = 2.0
#: Share of that domain's documents that must have it; this leaves out what only marks a group of copies.
LEAST_SHARE = 0.01
#: Shares of tokens wanted per domain of the documents table.
TARGETS = {"good": 0.9, "low": 0.1, "toxic": 0.0}
MOST_STEPS = 30
#: Largest difference from a target, as a share of all tokens, that ends the steps.
TOLERANCE = 1e-3
#: The steps also end once one closes less than this part of the largest difference.
LEAST_PROGRESS = 0.03

_BREAKS = r"[\s.,;:!?\"'()]+"


def document_features(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, n_tokens and the distinct buckets of the word stems of every text."""
    words = F.filter(F.split(F.lower(F.coalesce(text_col, F.lit(""))), _BREAKS), lambda w: w != "")
    return (docs.select(F.col(id_col).alias("id"), words.alias("words"))
            .select("id", F.size("words").cast("bigint").alias("n_tokens"),
                    F.array_distinct(F.transform("words", lambda w: F.pmod(F.hash(F.substring(w, 1, STEM)), F.lit(BUCKETS)))).alias("buckets")))


@dataclass
class DomainModel:
    """Log odds per bucket and domain (columns w0, w1, ...), and each domain's starting score."""

    domains: list[str]
    weights: DataFrame
    start: list[float]


def fit_domains(features: DataFrame, labelled: DataFrame, domains: list[str]) -> DomainModel:
    """Bernoulli naive Bayes from all labelled documents (id, domain).

    Buckets whose presence does not differ clearly between domains are left
    out, so that rare words add no noise. Domains without labels keep a small
    prior. Labels of other domains are ignored.
    """
    rows = features.join(labelled.where(F.col("domain").isin(domains)), "id")
    each = [F.count_if(F.col("domain") == d).alias(f"n{j}") for j, d in enumerate(domains)]
    sizes = list(rows.agg(*each).first())
    total = max(1, sum(sizes))
    counts = rows.select("domain", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(*each)

    present = sum((F.col(f"n{j}") for j in range(len(domains))), F.lit(0))
    evidence = F.lit(0.0)
    for j, n in enumerate(sizes):
        expected = present * n / total
        off = F.pow(F.col(f"n{j}") - expected, 2)
        evidence += F.when(expected > 0, off / expected).otherwise(0.0) + F.when(expected < n, off / (n - expected)).otherwise(0.0)
    marks = F.lit(False)
    for j, n in enumerate(sizes):
        marks |= (F.col(f"n{j}") * total >= LEAST_LIFT * n * present) & (F.col(f"n{j}") >= LEAST_SHARE * n) & F.lit(n > 0)
    chance = [(F.col(f"n{j}") + 0.5) / (n + 1) for j, n in enumerate(sizes)]
    weights = ss.materialize(
        counts.where((evidence > LEAST_EVIDENCE) & marks)
        .select("bucket", *[F.log(p / (1 - p)).alias(f"w{j}") for j, p in enumerate(chance)],
                *[F.log(1 - p).alias(f"a{j}") for j, p in enumerate(chance)]), "domain-weights")
    absent = weights.agg(*[F.coalesce(F.sum(f"a{j}"), F.lit(0.0)) for j in range(len(domains))]).first()
    prior = [F.log(F.lit((n + 1) / (total + len(domains)))) for n in sizes]
    start = features.sparkSession.range(1).select(*prior).first()
    return DomainModel(domains, weights, [a + p for a, p in zip(absent, start, strict=True)])


def domain_shares(features: DataFrame, model: DomainModel, labelled: DataFrame) -> DataFrame:
    """id, n_tokens and p0, p1, ...: each document's share in every domain; a labelled document is wholly in its own."""
    k = range(len(model.domains))
    own = F.broadcast(model.weights)  # at most BUCKETS rows
    sums = (features.select("id", F.explode("buckets").alias("bucket")).join(own, "bucket")
            .groupBy("id").agg(*[F.sum(f"w{j}").alias(f"s{j}") for j in k]))
    known = labelled.where(F.col("domain").isin(model.domains)).groupBy("id").agg(F.min("domain").alias("domain"))
    scored = features.select("id", "n_tokens").join(sums, "id", "left").join(known, "id", "left")
    score = [F.coalesce(f"s{j}", F.lit(0.0)) + model.start[j] for j in k]
    top = F.greatest(*score) if len(score) > 1 else score[0]
    scored = scored.select("id", "n_tokens", "domain", *[F.exp(s - top).alias(f"e{j}") for j, s in enumerate(score)])
    total = sum((F.col(f"e{j}") for j in k), F.lit(0.0))
    return scored.select("id", "n_tokens", *[
        F.when(F.col("domain").isNull(), F.col(f"e{j}") / total).when(F.col("domain") == d, 1.0).otherwise(0.0).alias(f"p{j}")
        for j, d in enumerate(model.domains)])


def fit_rates(shares: DataFrame, targets: list[float], *, most_steps: int = MOST_STEPS, tolerance: float = TOLERANCE) -> tuple[Column, float]:
    """An expression over ``shares`` for each document's rate, and the largest difference from a target that is left, as a share of all tokens.

    Minimizes the squared differences between expected and wanted domain
    tokens, each divided by the domain's tokens. Every step is one sum over
    all documents; rates start at 1 and follow from the steps so far, so no
    state is kept. With tokens as the metric, a step of length 1 converges.
    """
    k = range(len(targets))
    mass = shares.agg(*[F.coalesce(F.sum(F.col("n_tokens") * F.col(f"p{j}")), F.lit(0.0)) for j in k]).first()
    budget, whole = sum(mass), sum(targets)
    wanted = [budget * t / whole for t in targets]
    rate, reached, last = F.lit(1.0), list(mass), float("inf")
    for _ in range(most_steps):
        miss = [a - b for a, b in zip(reached, wanted, strict=True)]
        largest = max(map(abs, miss))
        if largest <= tolerance * budget or largest > (1 - LEAST_PROGRESS) * last:
            break
        last = largest
        step = sum((F.col(f"p{j}") * (miss[j] / mass[j]) for j in k if mass[j] > 0), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - step)
        used = shares.withColumn("used", F.col("n_tokens") * rate)
        reached = list(used.agg(*[F.sum(F.col("used") * F.col(f"p{j}")) for j in k]).first())
    return rate, max([abs(a - b) for a, b in zip(reached, wanted, strict=True)], default=0.0) / max(budget, 1.0)


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """A nonnegative rate for every document.

    ``labelled`` is (id, domain); ``targets`` gives each domain's share of the
    tokens, which keep their overall number. Returns id_col, n_tokens, shares
    (domain to share of the document), rate, and on every row ``missed``: by how much
    the domain furthest from its target misses it, as a share of all tokens. It
    exceeds the tolerance if no rates reach the targets, as for a domain that no
    document belongs to. A null text has no tokens and the domains' general shares.
    Ids are unique.
    """
    domains = sorted(targets)
    features = ss.materialize(document_features(docs, id_col, text_col), "features")
    model = fit_domains(features, labelled, domains)
    shares = ss.materialize(domain_shares(features, model, labelled), "shares")
    rate, missed = fit_rates(shares, [targets[d] for d in domains])
    named = F.create_map(*[x for j, d in enumerate(domains) for x in (F.lit(d), F.col(f"p{j}"))])
    return shares.select(F.col("id").alias(id_col), "n_tokens", named.alias("shares"), rate.alias("rate"), F.lit(missed).alias("missed"))


def quality_domains(labels: DataFrame) -> DataFrame:
    """Domain of each row of the labels table: toxic, else good or low by its quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "low")
    return labels.select(F.col("doc_id").alias("id"), domain.alias("domain")).where("domain is not null")


def document_rates(spark, data_dir: str) -> DataFrame:
    """Rates of all documents for mostly good, few low-quality and no toxic tokens."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return mix_to_targets(docs, quality_domains(labels), TARGETS)
