"""Language identification from character n-grams.

A sparse multinomial logistic regression over hashed character pairs and
triples, weighted by term frequency and inverse document frequency. Document
frequencies come from every training text. The weights are fitted on a bounded
sample per language by follow-the-regularized-leader with an elastic-net
penalty, and a temperature fitted on held-back sample texts turns scores into
calibrated probabilities. Every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenspark.llm import textblocks as tb

UNDETERMINED = "und"
FEATURE_BITS = 16
#: Training texts per language that the weights are fitted on, about.
SAMPLE_PER_LANGUAGE = 1500
#: Scale of the length-normalized features, for weights of ordinary size.
SCALE = 20.0

_SIZE = 1 << FEATURE_BITS
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


@dataclass
class LanguageModel:
    """Languages and, per feature bucket, one weight each; the last bucket is empty."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def features(block: tb.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of every character pair and triple of a block.

    Returns one row of buckets for pairs and one for triples, and each text's
    first character. N-grams that would leave their text get bucket ``_SIZE``.
    """
    lead = (block.data & 0xC0) != 0x80
    firsts = np.concatenate([[0], np.cumsum(lead, dtype=np.int64)])[block.offsets]
    text = tb.LOWER[block.data].tobytes().decode("utf-8", "surrogatepass")
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    n = len(code)
    left = np.repeat(firsts[1:], np.diff(firsts)) - np.arange(n)
    step = np.uint32(0x9E3779B1)
    pair, triple = np.full(n, _SIZE, np.int32), np.full(n, _SIZE, np.int32)
    if n > 1:
        h2 = (code[:-1] * step + code[1:]) * np.uint32(0x85EBCA6B)
        pair[:-1] = h2 >> np.uint32(32 - FEATURE_BITS)
        h3 = ((h2[:-1] ^ (h2[:-1] >> np.uint32(15))) + code[2:]) * step
        triple[:-2] = h3 >> np.uint32(32 - FEATURE_BITS)
    pair[left < 2] = _SIZE
    triple[left < 3] = _SIZE
    return pair, triple, firsts


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_SIZE + 1, dtype=np.int64)
    for batch in batches:
        for block in tb.blocks(batch.column(0)):
            pair, triple, firsts = features(block)
            seen = np.zeros(_SIZE + 1, dtype=bool)
            for first, end in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
                seen[:] = False
                seen[pair[first:end]] = True
                seen[triple[first:end]] = True
                total += seen
    found = np.flatnonzero(total[:_SIZE])
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], names=["bucket", "n"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in tb.blocks(batch.column(2)):
            pair, triple, firsts = features(block)
            buckets, shares = [], []
            for first, end in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
                own = np.concatenate([pair[first:end], triple[first:end]])
                own, n = np.unique(own[own < _SIZE], return_counts=True)
                buckets.append(own.astype(np.int32))
                shares.append((n / max(1, n.sum())).astype(np.float32))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(block.first, block.n_rows), batch.column(1).slice(block.first, block.n_rows),
                pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
                names=["label", "held", "buckets", "shares"])


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int, *, alpha: float = 0.5,
             beta: float = 1.0, l1: float = 0.05, l2: float = 0.5, epochs: int = 4,
             seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic weights by follow-the-regularized-leader.

    ``examples`` are (buckets, values, class). ``l1`` leaves weights of weak
    features at exactly 0; ``l2`` shrinks the rest. Returns weights and bias.
    """
    z, n = np.zeros((_SIZE + 1, n_classes)), np.zeros((_SIZE + 1, n_classes))
    order = np.random.default_rng(seed)

    def weights(rows):
        zr, nr = z[rows], n[rows]
        return np.where(np.abs(zr) <= l1, 0.0, (np.sign(zr) * l1 - zr) / ((beta + np.sqrt(nr)) / alpha + l2))

    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            buckets, values, label = examples[i]
            rows = np.append(buckets, _SIZE)  # the last row is the bias
            x = np.append(values, 1.0)
            w = weights(rows)
            error = _softmax(x @ w)
            error[label] -= 1.0
            g = x[:, None] * error
            grown = np.sqrt(n[rows] + g * g) - np.sqrt(n[rows])
            z[rows] += g - grown / alpha * w
            n[rows] += g * g
    w = weights(slice(None))
    return w[:_SIZE], w[_SIZE]


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of scores with the least log loss, from 1/8 to 8."""
    if not len(labels):
        return 1.0
    grid = 2.0 ** np.linspace(-3, 3, 61)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", *, key: Column | None = None,
                       per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on the rows of ``docs`` that have a text and a language.

    ``key`` orders the texts of a language pseudo-randomly for the sample (by
    default the text's hash). The sample holds about ``per_language`` texts a
    language; every fifth is held back for the temperature.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(lang_col).alias("label"), F.col(text_col).alias("text"),
                       F.pmod(F.xxhash64(F.col(text_col) if key is None else key), F.lit(1_000_000)).alias("draw")
                       ).where("label is not null and text is not null")
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((_SIZE + 1, 0)), np.zeros(0), 1.0)
    n_docs = sum(sizes.values())
    df = np.zeros(_SIZE)
    counted = rows.select("text").mapInArrow(_document_frequencies, "bucket int, n bigint")
    for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        df[r["bucket"]] = r["n"]
    idf = np.log((n_docs + 1) / (df + 1)) + 0.1

    share = spark.createDataFrame([(k, min(1_000_000, 1_000_000 * per_language // v + 1)) for k, v in sizes.items()],
                                  "label string, below bigint")
    sample = (rows.join(F.broadcast(share), "label").where("draw < below")
              .select("label", (F.col("draw") % 5 == 0).alias("held"), "text")
              .mapInArrow(_counted, "label string, held boolean, buckets array<int>, shares array<float>")).toArrow()
    examples, back = [], []
    buckets, shares = sample["buckets"].combine_chunks(), sample["shares"].combine_chunks()
    at = buckets.offsets.to_numpy()
    flat, values = buckets.values.to_numpy(), shares.values.to_numpy(zero_copy_only=False)
    order = np.argsort([f"{lang}{a}" for lang, a in zip(sample["label"].to_pylist(), np.diff(at), strict=True)], kind="stable")
    labels, held = sample["label"].to_pylist(), sample["held"].to_pylist()
    for i in order.tolist():
        own = flat[at[i]:at[i + 1]]
        example = own, values[at[i]:at[i + 1]] * idf[own] * SCALE, languages.index(labels[i])
        (back if held[i] else examples).append(example)
    w, bias = fit_ftrl(examples or back, len(languages))
    scores = np.array([x @ w[b] + bias for b, x, _ in back]).reshape(-1, len(languages))
    temperature = fit_temperature(scores, np.array([y for *_, y in back], dtype=int))
    return LanguageModel(languages, np.vstack([w * idf[:, None] * SCALE, np.zeros(len(languages))]).astype(np.float32),
                         bias, temperature)


def _has_letter(block: tb.Block) -> np.ndarray:
    plain = np.concatenate([[0], np.cumsum(_LETTER[block.data])])[block.offsets]
    out = np.diff(plain) > 0
    for i in np.flatnonzero(~out):
        text = block.data[block.offsets[i]:block.offsets[i + 1]].tobytes().decode("utf-8", "replace")
        out[i] = any(c.isalpha() for c in text)
    return out


def score_block(model: LanguageModel, block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """Best language index and calibrated probability of each text; -1 without letters."""
    pair, triple, firsts = features(block)
    scores = np.tile(model.bias, (block.n_rows, 1)).astype(np.float64)
    full = np.flatnonzero(np.diff(firsts) > 0)
    if len(full) and model.languages:
        n = np.maximum(1, 2 * np.diff(firsts)[full] - 3)
        for c in range(len(model.languages)):
            w = np.ascontiguousarray(model.weights[:, c])
            scores[full, c] += np.add.reduceat(w[pair] + w[triple], firsts[full], dtype=np.float64) / n
    if not model.languages:
        return np.full(block.n_rows, -1), np.zeros(block.n_rows)
    p = _softmax(scores / model.temperature)
    best = np.where(_has_letter(block), p.argmax(axis=1), -1)
    return best, np.where(best < 0, 0.0, p.max(axis=1))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", *,
                      out: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language and its probability to every row.

    A text that is null or has no letter gets 'und' and 0. Ties go to the
    language that sorts first. Columns named like the two new ones are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in (out, score)]
    fields = docs.select(*kept).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            best, p = [np.zeros(0, int)], [np.zeros(0)]
            for block in tb.blocks(batch.column(len(kept))):
                b, s = score_block(shared.value, block)
                best.append(b)
                p.append(s)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(p))],
                names=[*kept, out, score])

    schema = fields.add(out, "string").add(score, "double")
    return docs.select(*kept, F.col(text_col).alias("_text")).mapInArrow(run, schema)


def document_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_language_model(docs.where(~held_out), key=F.col("doc_id"))
    return identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
