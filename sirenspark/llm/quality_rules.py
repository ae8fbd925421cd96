"""Document quality rules: repetition counts and n-gram perplexity bands.

Perplexity comes from a character model with modified Kneser-Ney smoothing,
one per language. Every letter stands for itself, in any script; only ASCII case,
digits, white space and rare ASCII marks are levelled. Texts are read as UTF-16
units of 16 bits, so the code of four units fills one long, and a character
beyond the basic plane, such as an emoji, counts as two. Spark counts
the n-grams of all texts and computes their probabilities. As the texts that are
judged are those that were counted, each of their n-grams has one. Tasks hold
the most frequent n-grams; the others of a text are joined. Texts whose
perplexity lies far outside the quartiles of their language are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenspark import session as ss
from sirenspark.llm import textblocks as tb

ORDER = 4
_BITS = 16
#: N-grams whose probabilities every task holds; those of less frequent ones are joined.
MOST_NGRAMS = 1 << 22
#: N-grams that a task counts before it passes them on.
MOST_COUNTED = 1 << 21
COMMON = ""
#: Quartile distances below the lower and above the upper quartile at which a
#: text is rejected. The upper one is the narrowest whole number that keeps 97 %
#: of texts labelled good, as quotes in another language raise their perplexity.
BANDS = (4.0, 4.0)
LEAST_WORDS = 10
#: Percentage of words in repeated windows above which a text is rejected.
MOST_REPEATED = 20
WINDOW = 5
SYMBOLS = b"#*$%&|<>"

_NEWLINE = np.zeros(256, dtype=bool)
_NEWLINE[0x0A] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[list(SYMBOLS)] = True


def _ascii_forms() -> np.ndarray:
    """What each UTF-16 unit counts as: letters A-Z lower-cased, digits, white space and marks that prose rarely has as one each."""
    form = np.arange(1 << _BITS, dtype=np.uint64)
    form[:128] = ord("#")
    form[:128][tb.WHITE[:128]] = 0x20
    form[48:58] = ord("0")
    for c in "abcdefghijklmnopqrstuvwxyz.,;:!?'\"-()/":
        form[[ord(c), ord(c.upper())]] = ord(c)
    return form


_FORMS = _ascii_forms()


def ngram_codes(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """A code for each UTF-16 unit and the three before it, and each text's first unit.

    A text starts as if after spaces.
    """
    texts = [block.data[a:b].tobytes().decode("utf-8", "replace").encode("utf-16-le") for a, b in pairwise(block.offsets.tolist())]
    size = np.array([len(text) // 2 for text in texts], dtype=np.int64)
    firsts = np.concatenate([[0], np.cumsum(size)])
    unit = _FORMS[np.frombuffer(b"".join(texts), dtype="<u2")]
    code = unit.copy()
    for back in range(1, ORDER):
        earlier = np.full_like(unit, 0x20)
        earlier[back:] = unit[:-back]
        for i in range(back):
            earlier[firsts[:-1][size > i] + i] = 0x20
        code |= earlier << np.uint64(_BITS * back)
    return code.view(np.int64), firsts


def _last(units: int) -> Column:
    """The code of an n-gram's last units."""
    return F.col("code").bitwiseAND(F.lit((1 << (_BITS * units)) - 1))


def fit_kneser_ney(counts: DataFrame) -> list[DataFrame]:
    """Modified Kneser-Ney estimates from the counts of full n-grams (model, code, n), for each length from the shortest.

    Each table has model, code, n, p (probability of the last unit after the ones
    before it) and spare (what these leave to units not seen after them, shared
    out by the next shorter n-grams). Shorter n-grams are counted by the number
    of units seen before them. Discounts for counts of 1, 2 and more follow from
    how many n-grams occur one to four times; a length without such n-grams uses
    0.5, 1 and 1.5.
    """
    levels = [counts]
    for units in range(ORDER - 1, 0, -1):
        levels.insert(0, ss.materialize(levels[0].groupBy("model", _last(units).alias("code")).agg(F.count("*").alias("n")), "shorter-ngrams"))
    fitted = []
    for units, grams in enumerate(levels):
        seen = grams.groupBy("model").agg(F.count("*").alias("size"), *[F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5)])
        y = F.try_divide("n1", F.col("n1") + 2 * F.col("n2"))
        cuts = [F.when(F.least("n1", "n2", "n3", "n4") > 0, F.greatest(F.lit(0.05), F.least(
            F.lit(i - 0.05), i - (i + 1) * y * F.try_divide(f"n{i + 1}", f"n{i}")))).otherwise(i / 2) for i in (1, 2, 3)]
        after = Window.partitionBy("model", F.shiftrightunsigned("code", _BITS))  # at most 2**16 rows
        grams = (grams.join(F.broadcast(seen.select("model", "size", F.array(*cuts).alias("cuts"))), "model")
                 .withColumn("cut", F.col("cuts")[F.least("n", F.lit(3)).cast("int") - 1])
                 .withColumn("total", F.sum("n").over(after)).withColumn("spare", F.sum("cut").over(after) / F.col("total")))
        if fitted:
            shorter = fitted[-1].select("model", F.col("code").alias("last"), F.col("p").alias("base"))
            grams = grams.withColumn("last", _last(units)).join(shorter, ["model", "last"])
        else:
            grams = grams.withColumn("base", 1 / F.col("size"))
        fitted.append(grams.select("model", "code", "n", ((F.col("n") - F.col("cut")) / F.col("total") + F.col("spare") * F.col("base")).alias("p"), "spare"))
    return fitted


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merge() -> int:
        for lang, parts in found.items():
            codes, place = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
            found[lang] = [(codes, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64))]
        return sum(len(parts[0][0]) for parts in found.values())

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, [(codes, n)] in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(n)], names=["model", "code", "n"])
        found.clear()

    held = 0
    for batch in batches:
        languages = np.array(batch.column(0).to_pylist(), dtype=object)
        for block in tb.blocks(batch.column(1)):
            code, firsts = ngram_codes(block)
            own = languages[block.first:block.first + block.n_rows]
            for lang in set(own.tolist()):
                part = code[np.repeat(own == lang, np.diff(firsts))]
                if len(part):
                    found.setdefault(lang, []).append(np.unique(part, return_counts=True))
                    held += len(found[lang][-1][0])
            if held > MOST_COUNTED:
                held = merge()
                if held > MOST_COUNTED // 2:
                    yield from counted()
                    held = 0
    merge()
    yield from counted()


def _repeats(hashes: np.ndarray) -> int:
    """Words that lie in a window found twice or more."""
    n = len(hashes) - WINDOW + 1
    if n < 2:
        return 0
    window = hashes[:n]
    for i in range(1, WINDOW):
        window = tb.mix64(window + hashes[i:i + n])
    _, place, count = np.unique(window, return_inverse=True, return_counts=True)
    if len(count) == n:
        return 0
    edge = np.zeros(len(hashes) + 1, dtype=np.int64)
    again = count[place] > 1
    edge[:n] += again
    edge[WINDOW:] -= again
    return int((np.cumsum(edge[:-1]) > 0).sum())


def block_counts(block: tb.Block) -> dict[str, np.ndarray]:
    """Word, symbol, repeated-line and repeated-word counts of each text of a block."""
    def per_text(flags):
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[block.offsets])

    found = tb.words(block)
    hashes = tb.word_hashes(block.data, found)
    lines = tb.words(block, _NEWLINE)
    inked = np.concatenate([[0], np.cumsum(~tb.WHITE[block.data])])
    line_hash = tb.word_hashes(block.data, lines)
    has_word = inked[lines.ends] > inked[lines.starts]
    repeated, duplicate = [], []
    for a, b, c, d in zip(found.rows[:-1].tolist(), found.rows[1:].tolist(), lines.rows[:-1].tolist(), lines.rows[1:].tolist(), strict=True):
        repeated.append(_repeats(hashes[a:b]))
        own = line_hash[c:d][has_word[c:d]]
        duplicate.append(len(own) - len(np.unique(own)))
    return {"n_words": np.diff(found.rows), "word_chars": per_text(((block.data & 0xC0) != 0x80) & ~tb.WHITE[block.data]),
            "n_symbols": per_text(_MARK[block.data]), "n_dup_lines": np.array(duplicate, np.int64),
            "n_repeat_words": np.array(repeated, np.int64)}


def _by_model(ngrams: pa.Table) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Sorted codes of each model with their log probabilities."""
    names = ngrams["model"].combine_chunks().dictionary_encode()
    model, code, logp = names.indices.to_numpy(), ngrams["code"].to_numpy(), ngrams["logp"].to_numpy()
    order = np.lexsort((code, model))
    edges = np.searchsorted(model[order], np.arange(len(names.dictionary) + 1)).tolist()
    return {name: (code[order[a:b]], logp[order[a:b]]) for name, (a, b) in zip(names.dictionary.to_pylist(), pairwise(edges), strict=True)}


def _measure(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column(1).to_pylist(), dtype=object)
            for block in tb.blocks(batch.column(2)):
                code, firsts = ngram_codes(block)
                own = languages[block.first:block.first + block.n_rows]
                logp, rare = np.zeros(len(code)), np.ones(len(code), dtype=bool)
                for lang in set(own.tolist()) & shared.value.keys():
                    known, value = shared.value[lang]
                    part = np.flatnonzero(np.repeat(own == lang, np.diff(firsts)))
                    place = np.minimum(np.searchsorted(known, code[part]), len(known) - 1)
                    hit = known[place] == code[part]
                    logp[part[hit]] = value[place[hit]]
                    rare[part[hit]] = False
                total = np.diff(np.concatenate([[0.0], np.cumsum(logp)])[firsts])
                others = np.concatenate([[0], np.cumsum(rare)])[firsts]
                found = block_counts(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.n_rows), pa.array(own, pa.string()),
                     *[pa.array(x, pa.int64()) for x in found.values()], pa.array(np.diff(firsts)), pa.array(total),
                     pa.ListArray.from_arrays(pa.array(others, pa.int32()), pa.array(code[rare]))],
                    names=["id", "model", *found, "n_units", "logp", "rare"])
    return run


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", *,
                  bands: tuple[float, float] = BANDS, most_ngrams: int = MOST_NGRAMS) -> DataFrame:
    """Counts and verdict for every text.

    Returns id_col, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, perplexity, kept. ``base_failed`` marks texts
    of fewer than 10 words or with over 20 % of words in repeated five-word
    windows. Others are kept unless their log perplexity lies more than
    ``bands[0]`` quartile distances below the lower or ``bands[1]`` above the
    upper quartile of their language's texts. A null text has no words and fails. Every language
    is judged by a model of its own texts, however few; texts without a language by a model of all. One row per input row.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    named = rows.withColumn("model", F.coalesce("lang", F.lit(COMMON)))
    counts = ss.materialize(named.select("model", "text").mapInArrow(_count, "model string, code bigint, n bigint")
                            .groupBy("model", "code").agg(F.sum("n").alias("n")), "ngrams")
    if not counts.where(F.col("model") == COMMON).isEmpty():
        every = counts.groupBy("code").agg(F.sum("n").alias("n")).select(F.lit(COMMON).alias("model"), "code", "n")
        counts = ss.materialize(counts.where(F.col("model") != COMMON).union(every), "ngrams")
    ngrams = ss.materialize(fit_kneser_ney(counts)[-1].select("model", "code", "n", F.log("p").alias("logp")), "ngram-probabilities")

    digits = F.length(F.bin("n"))  # frequent n-grams are told by the binary digits of their counts
    sizes = ngrams.groupBy(digits.alias("digits")).agg(F.count("*").alias("size")).orderBy(F.desc("digits")).collect()
    fitting = [r["digits"] for r, held in zip(sizes, accumulate(r["size"] for r in sizes), strict=True) if held <= most_ngrams]
    frequent = ngrams.where(digits >= min(fitting, default=65)).select("model", "code", "logp").toArrow()
    shared = spark.sparkContext.broadcast(_by_model(frequent))
    id_type = rows.schema["id"].dataType.simpleString()
    measured = ss.materialize(named.select("id", "model", "text").mapInArrow(
        _measure(shared), f"id {id_type}, model string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                          "n_repeat_words bigint, n_units bigint, logp double, rare array<bigint>")
        .withColumn("row", F.monotonically_increasing_id()), "measured")
    shared.destroy()
    others = (measured.select("row", "model", F.explode("rare").alias("code")).join(ngrams.select("model", "code", "logp"), ["model", "code"])
              .groupBy("row").agg(F.sum("logp").alias("rare_logp")))
    total = F.col("logp") + F.coalesce("rare_logp", F.lit(0.0))
    measured = ss.materialize(measured.drop("rare").join(others, "row", "left")
                              .withColumn("log_perplexity", -total / F.greatest("n_units", F.lit(1))), "perplexities")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    q = F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000)
    width = F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(0.01))
    limits = (measured.where(~failed).groupBy("model").agg(q.alias("q"))
              .select("model", (F.col("q")[0] - bands[0] * width).alias("low"), (F.col("q")[1] + bands[1] * width).alias("high")))
    return (measured.join(F.broadcast(limits), "model", "left").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.col("log_perplexity").between(F.col("low"), F.col("high")))
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", F.exp("log_perplexity").alias("perplexity")))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality counts and verdicts of the documents table."""
    return quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
