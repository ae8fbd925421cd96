"""Text operators on small made-up rows: odd input, and results against plain Python."""

from __future__ import annotations

import hashlib
import itertools
import json
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sirenspark.llm import (
    chat_format,
    components,
    decontamination,
    language_id,
    line_dedup,
    lm_scoring,
    minhash_groups,
    mixing,
    pretokens,
    quality_rules,
    token_counts,
    warc,
)

WHITE = r"[^\x20\x09-\x0D]+"
DOCS = "doc_id bigint, text string, lang string, source string, id string, n long"


@pytest.fixture(scope="module")
def rng():
    return random.Random(5)


def prose(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark, rng):
    """Null, empty, blank, repeated and very long texts; null columns; columns that clash with working names."""
    long = prose(rng, 30_000)
    texts = [None, "", " \n\t ", "one", "One", "é 中 🙂", "!!!", long, long + " end", prose(rng, 40), "x\n\nx\nx y", *[prose(rng, 60) for _ in range(20)]]
    rows = [(i, t, None if i % 5 == 0 else "en" if i % 2 else "de", None if i % 7 == 0 else "s", "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9]], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def jaccard_groups(texts, size):
    sets = {}
    for i, t in texts:
        w = re.findall(WHITE, (t or "").lower())
        sets[i] = {tuple(w[j:j + size]) for j in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()
    up = {i: i for i in sets}

    def root(i):
        return i if up[i] == i else root(up[i])

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            x, y = root(a), root(b)
            up[max(x, y)] = min(x, y)
    return {i: (len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize("size, block", [(2, 10**6), (5, 10**6), (2, 2_000)])
def test_near_duplicates_equal_all_pairs(spark, rng, size, block):
    texts = []
    for _ in range(12):  # families of edited copies
        words = prose(rng, 80).split()
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(words)
            for _ in range(rng.randint(0, 10)):
                copy[rng.randrange(80)] = prose(rng, 1)
            texts.append(" ".join(copy))
    texts = list(enumerate([*texts, texts[0], "a b", "a b", "a", None, ""]))
    got = minhash_groups.near_duplicates(spark.createDataFrame(texts, "doc_id bigint, text string"), shingle_words=size, block_shingles=block)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == jaccard_groups(texts, size)


def test_copies_meet_although_earlier_texts_hold_all_their_shingles(spark, rng):
    vocabulary = prose(rng, 25).split()
    texts = [" ".join(rng.choices(vocabulary, k=90)) for _ in range(160)]
    for text in texts[-40:]:
        words = text.split()
        words[rng.randrange(90)] = "new"
        texts.append(" ".join(words))
    texts = list(enumerate(texts))
    got = minhash_groups.near_duplicates(spark.createDataFrame(texts, "doc_id bigint, text string"), shingle_words=2)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == jaccard_groups(texts, 2)


@pytest.mark.parametrize("block", [50_000, 40])
def test_copies_meet_although_earlier_revisions_share_their_shingles(spark, rng, block):
    def revised(text, share):
        return [prose(rng, 1, "xyz") + "x" if rng.random() < share else w for w in text]

    firsts = [prose(rng, 200).split() for _ in range(4)]
    texts = [revised(text, 0.35) for text in firsts for _ in range(150)]
    texts += firsts + [revised(text, 0.03) for text in firsts]
    texts = list(enumerate(map(" ".join, texts)))
    got = minhash_groups.near_duplicates(spark.createDataFrame(texts, "doc_id bigint, text string"), shingle_words=2, block_sketches=block)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == jaccard_groups(texts, 2)


def test_components_reach_through_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(5, i) for i in range(100, 150)] + [(7, 7), (None, 3), (5, 5)]
    got = {r.id: r.component for r in components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 10 for i in range(11, 41)} | {i: 5 for i in range(100, 150)}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    got = minhash_groups.near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    by_id = {r.doc_id: r.component_id for r in got}
    assert (by_id[8], by_id[4], by_id[1]) == (7, 3, 1)
    assert minhash_groups.near_duplicates(no_docs).count() == 0


def test_boilerplate_goes_from_its_site_only(spark, odd_docs, no_docs):
    rows = [(i, f"text {i}\n Read more \n\nbody {i}", "a" if i < 50 else "b" if i < 98 else None) for i in range(100)]
    rows[50:90] = [(i, f"only {i}", "b") for i in range(50, 90)]
    rows += [(200 + i, "the same page\nin full", "c") for i in range(9)]
    got = {r.doc_id: r for r in line_dedup.drop_site_boilerplate(
        spark.createDataFrame(rows, "doc_id bigint, text string, site string"), F.col("site"), most_pages=0.5).collect()}
    assert got[3].text == "text 3\n\nbody 3" and got[3].n_dropped_lines == 1
    assert got[95].n_dropped_lines == got[99].n_dropped_lines == 0  # rare on its site; no site
    small = [(i, f"menu\nsmall {i}", "d") for i in range(4)] + [(9, "alone\nhere", "e")]
    kept = {r.doc_id: r.text for r in line_dedup.drop_site_boilerplate(
        spark.createDataFrame([(*r, "clash", 1) for r in small], "doc_id bigint, text string, site string, host string, page int"), F.col("site")).collect()}
    assert kept == {i: f"small {i}" for i in range(4)} | {9: "alone\nhere"}
    assert got[200].text == "the same page\nin full"  # repeats a page, not boilerplate
    assert line_dedup.drop_site_boilerplate(odd_docs, F.col("source")).count() == odd_docs.count()
    assert line_dedup.drop_site_boilerplate(no_docs, F.col("source")).count() == 0


def test_short_pages_lose_a_long_repeated_passage(spark):
    passage = "All rights reserved. " * 20
    rows = [(i, f"{passage}\nnote {i}", "a") for i in range(20)] + [(20, passage, "a")]
    got = {r.doc_id: (r.text, r.n_dropped_lines) for r in line_dedup.drop_site_boilerplate(
        spark.createDataFrame(rows, "doc_id bigint, text string, site string"), F.col("site")).collect()}
    assert got == {i: (f"note {i}", 1) for i in range(20)} | {20: ("", 1)}


def test_hosts_of_urls(spark):
    urls = spark.createDataFrame([("https://User@A.example.com:80/x?y",), ("nothing",), (None,)], "u string")
    assert [r[0] for r in urls.select(line_dedup.url_host(F.col("u"))).collect()] == ["a.example.com", None, None]


def test_scores_are_exact_for_the_base_and_a_probability(spark, odd_docs, no_docs):
    held = F.col("doc_id") % 3 == 0
    rows, texts = lm_scoring.score_texts(odd_docs, held).collect(), odd_docs.collect()
    tokens = {r.doc_id: [*re.findall(WHITE, re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")), ""] for r in texts}
    counts = Counter(t for r in texts if r.doc_id % 3 for t in tokens[r.doc_id])
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))
        assert r.score < 0
    assert lm_scoring.score_texts(no_docs, held).count() == 0


def test_word_order_and_length_count(spark, rng):
    """Made-up sentences of fixed phrases: their reverse is less likely, and a longer new word less likely than a shorter one."""
    phrases = [prose(rng, 6, "abcdefghijklmnop") for _ in range(30)]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(150)]
    odd = ["q" * n for n in (5, 400, 800, 3_200)]
    rows = [(i, t, False) for i, t in enumerate(texts)] + [(1000, texts[0], True), (1001, " ".join(texts[0].split()[::-1]), True)]
    rows += [(2000 + i, t, True) for i, t in enumerate(odd)]
    got = {r.doc_id: r for r in lm_scoring.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, held boolean"), F.col("held")).collect()}
    assert got[1000].score > 0.5 * got[1001].score and got[1000].score > 0.7 * got[1000].base_score
    assert got[2000].score > got[2001].score > 1.5 * got[2002].score > 4 * got[2003].score
    assert got[1000].n_tokens == got[1001].n_tokens == 121


def test_every_training_token_is_counted_and_teaches_the_word_weights():
    # made-up text, small enough to be a task's only block
    rows = pa.RecordBatch.from_pydict({"id": [1, 2, 3], "held_out": [False, True, False], "text": ["red fox runs home " * 50, "not seen", "red fox runs away"]})
    out = list(lm_scoring._learn_words(iter([pa.RecordBatch.from_pydict({"texts": [lm_scoring._packed(rows)]})])))
    *total, n = np.frombuffer(out[0]["counts"][0].as_buffer(), np.float64)
    assert out[0]["part"][0].as_py() == -1 and n == 201 + 5
    assert not np.allclose(np.array(total) / n, lm_scoring.first_word_weights().reshape(-1))
    plain = np.frombuffer(pa.Codec("zstd").decompress(out[1]["counts"][0].as_buffer(), 128 * lm_scoring._WORD_PART), np.int64)
    assert plain[:16].sum() == n


def test_word_mixer_equals_plain_python():
    """Codes, contexts and mixing of a few tokens, one bit at a time."""
    draw = np.random.default_rng(2)
    tokens = draw.integers(-2**62, 2**62, 12)[draw.integers(0, 5, 12)]
    tokens[[6, 11]] = 0
    firsts = np.array([0, 7, 12])
    counts = draw.poisson(2, (lm_scoring._WORD_GROUPS, 16))
    weights = draw.normal(size=(3, lm_scoring._WORD_GATES)).astype(np.float32)
    code, got = lm_scoring.code_log_probability((lm_scoring.bit_logits(counts).reshape(-1), weights), tokens, firsts, size=5)
    fours = list(lm_scoring.WordBits(tokens, firsts).fours())
    for t, token in enumerate(tokens.tolist()):
        assert code[t] == (token % 2**64) >> 52
        want = 0.0
        for i in range(12):
            groups, value = fours[i // 4]
            known, z = int(value[t]) >> 4 - i % 4, 0.0
            seen = []
            for g in groups:
                both = [sum(int(counts[g[t], v]) for v in range(16) if v >> 3 - i % 4 == known << 1 | b) for b in (0, 1)]
                seen.append(math.log((both[1] + 0.1) / (both[0] + 0.1)))
            gate = 4 * i + 2 * (abs(seen[1]) > 1e-6) + (abs(seen[2]) > 1e-6)
            z = min(12, max(-12, sum(x * float(w[gate]) for x, w in zip(seen, weights, strict=True))))
            want -= math.log1p(math.exp(-z if int(code[t]) >> 11 - i & 1 else z))
        assert got[t] == pytest.approx(want, rel=1e-3)
    assert all(g[0] == g[7] for g in fours[0][0])  # no context reaches into the text before


def test_shares_adapt_and_stay_in_logarithms():
    start, firsts = np.array([0.5, 0.3, 0.2]), np.array([0, 3, 5])
    logp = np.array([[-2.0, -np.inf, -1.0, -3.0, -5.0], [-np.inf, -9000.0, -np.inf, -np.inf, -4.0], [-np.inf, -np.inf, -0.5, -np.inf, -2.0]])
    got, want = lm_scoring.mixed_log_probability(logp, firsts, start), []
    for a, b in ((0, 3), (3, 5)):
        seen = np.zeros(3)
        for j in range(a, b):
            share = (lm_scoring.PATIENCE * start + seen) / (lm_scoring.PATIENCE + j - a)
            top = logp[:, j].max()
            want.append(top + math.log((share * np.exp(logp[:, j] - top)).sum()))
            own = start * np.exp(logp[:, j] - top)
            seen += own / own.sum()
    assert got == pytest.approx(want)


def test_mixer_probabilities_sum_to_at_most_one(rng):
    words = pa.array([a.encode() for n in range(3) for a in map("".join, itertools.product("ab", repeat=n))], pa.binary())
    bits = lm_scoring.Bits(words)
    total = np.zeros(len(bits.byte))
    tables = np.random.default_rng(1).uniform(0, 9, (len(lm_scoring.CONTEXTS), 1 << lm_scoring.TABLE_BITS, 2)).astype(np.float32)
    for slots, bit, _ in bits.planes():
        z = lm_scoring._inputs(tables, slots).mean(axis=0)
        total -= np.log1p(np.exp(np.where(bit == 1, -z, z)))
    assert np.exp(np.add.reduceat(total, bits.firsts)).sum() <= 1


def test_archives_round_trip(spark, tmp_path):
    same, short = "x" * 200, "y" * 99
    rows = [(5, "http://a/1", same), (3, "http://a/2", same), (9, None, same), (1, "u\r\nInjected: 1", short), (2, "u", short), (4, "u", None), (6, "u", "é\r\n\r\n中" * 50)]
    folder = str(tmp_path / "warc")
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("digest", F.lit("clash"))
    archives = warc.write_archives(pages, folder)
    got = {r.page_id: r for r in warc.read_archives(archives, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        5: ("revisit", 3), 3: ("response", None), 9: ("revisit", 3), 1: ("response", None), 2: ("response", None), 4: ("response", None), 6: ("response", None)}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].problem) == (len(data), hashlib.sha256(data).hexdigest(), None)
        assert got[i].record_type == "revisit" or got[i].payload == data
    assert warc.read_archives(warc.write_archives(pages.limit(0), folder), folder).count() == 0


def test_archive_reader_names_damage():
    import io

    def record(i, digest=None):
        return warc.encode_record(i, "u", b"page", digest or hashlib.sha256(b"page").hexdigest(), None, "1970-01-01T00:00:00Z")

    data = record(1) + record(2, "0" * 64) + record(3)[:-20]  # made-up damage: a wrong digest and a cut file
    assert [r.problem for r in warc.read_records(io.BytesIO(data))] == [None, "digest", "truncated"]


def test_quality_counts_equal_plain_python(odd_docs, no_docs):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rows = quality_rules.quality_rules(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        text, w = texts[r.doc_id], re.findall(WHITE, texts[r.doc_id])
        windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        repeated = {j for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if re.search(WHITE, x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w)) and not (r.base_failed and r.kept)
    assert quality_rules.quality_rules(no_docs).count() == 0


def test_perplexity_rejects_noise_only(spark, rng):
    good = [(i, prose(rng, 200), "en") for i in range(80)]
    noise = [(100, "".join(rng.choices("qxzjkvw#0189", k=900)).replace("#", " # "), "en")]
    got = {r.doc_id: r.kept for r in quality_rules.quality_rules(spark.createDataFrame(good + noise, "doc_id bigint, text string, lang string")).collect()}
    assert not got.pop(100) and all(got.values())


def test_texts_well_above_the_usual_perplexity_are_rejected(spark, rng):
    rows = [(i, prose(rng, 200, "aaaaabbcd"), "en") for i in range(300)]
    rows += [(300 + i, prose(rng, 200 - i, "aaaaabbcd") + " " + prose(rng, i, "abcd"), "en") for i in range(80, 200, 5)]
    got = quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()
    logs = np.log([r.perplexity for r in got])
    low, high = np.percentile(logs, [25, 75])
    above = [r.kept for r, x in zip(got, (logs - high) / (high - low), strict=True) if 4.5 < x < 7.5]
    assert above and not any(above)


@pytest.mark.parametrize("most", [1 << 24, 1])
def test_other_languages_leave_verdicts_unchanged(spark, rng, most):
    rows = [(i, prose(rng, 60, "klmnop"), "xx") for i in range(60)] + [(60, prose(rng, 60, "abcdefgh"), "xx")]
    more = [(100 + i, prose(rng, 12), "en") for i in range(6_500)]
    alone, among = ({r.doc_id: (r.kept, round(r.perplexity, 6)) for r in quality_rules.quality_rules(
        spark.createDataFrame(x, "doc_id bigint, text string, lang string"), most_ngrams=most).where("doc_id < 100").collect()} for x in (rows, rows + more))
    assert alone == among and not alone[60][0] and alone[0][0]


def test_one_more_text_does_not_change_the_judge(spark, rng):
    rows = [(i, prose(rng, 200), "en") for i in range(300)] + [(1000 + i, prose(rng, 200, "klmnop"), "xx") for i in range(50)]
    fewer, more = ({r.doc_id: r.perplexity for r in quality_rules.quality_rules(
        spark.createDataFrame(x, "doc_id bigint, text string, lang string")).where("doc_id >= 1000").collect()} for x in (rows[:-1], rows))
    assert all(more[i] == pytest.approx(p, rel=0.1) for i, p in fewer.items())


def test_kneser_ney_probabilities_sum_to_one(spark, rng):
    codes = [rng.randrange(5) << 48 | rng.randrange(5) << 32 | rng.randrange(5) << 16 | rng.randrange(5) for _ in range(900)]
    counts = spark.createDataFrame([("xx", code, n) for code, n in Counter(codes).items()], "model string, code bigint, n bigint")
    levels = [level.collect() for level in quality_rules.fit_kneser_ney(counts)]
    known = [{r.code: r.p for r in level} for level in levels]
    spare = [{r.code >> 16: r.spare for r in level} for level in levels]

    def probability(code, units=4):
        own = code & ((1 << 16 * units) - 1)
        return known[units - 1].get(own) or spare[units - 1].get(own >> 16, 1) * probability(code, units - 1)

    for context in (0, codes[0] >> 16, (40 << 32) | 3):
        assert sum(probability(context << 16 | unit) for unit in range(5)) == pytest.approx(1, abs=1e-6)


def plain_perplexities(texts):
    """Perplexity of each text under a modified Kneser-Ney model of all of them, by its definition."""
    grams = [[tuple(("   " + t)[i:i + 4]) for i in range(len(t))] for t in texts]
    counts = Counter(itertools.chain(*grams))
    levels = [counts]
    for _ in range(3):
        levels.append(Counter(g[1:] for g in levels[-1]))
    p = {(): 1 / len(levels[-1])}
    for level in reversed(levels):
        n = Counter(level.values())
        cut = [0.5, 1.0, 1.5]
        if all(n[i] for i in range(1, 5)):
            y = n[1] / (n[1] + 2 * n[2])
            cut = [min(max(i - (i + 1) * y * n[i + 1] / n[i], 0.05), i - 0.05) for i in (1, 2, 3)]
        total, spare = Counter(), Counter()
        for g, c in level.items():
            total[g[:-1]] += c
            spare[g[:-1]] += cut[min(c, 3) - 1]
        p = {g: (c - cut[min(c, 3) - 1] + spare[g[:-1]] * p[g[1:] if len(g) > 1 else ()]) / total[g[:-1]] for g, c in level.items()}
    return [math.exp(-sum(math.log(p[g]) for g in own) / len(own)) for own in grams]


@pytest.mark.parametrize("most", [1 << 22, 100])
def test_perplexity_tells_all_characters_apart(spark, rng, most):
    scripts = {"ru": "абвгдежзийклмнопрстуфхцчшщъыьэюяАБ", "zh": "的一是不了人我在有他这中大来上国个到说们"}
    texts = {lang: [prose(rng, 60, letters) for _ in range(12)] for lang, letters in scripts.items()}
    rows = [(lang, text) for lang, own in texts.items() for text in own]
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate([*rows, *((None, text) for _, text in rows[::5])])],
                                 "doc_id bigint, text string, lang string")
    got = {r.doc_id: r.perplexity for r in quality_rules.quality_rules(docs, most_ngrams=most).collect()}
    everything = [text for _, text in rows] + [text for _, text in rows[::5]]
    expected = plain_perplexities(texts["ru"]) + plain_perplexities(texts["zh"]) + plain_perplexities(everything)[len(rows):]
    assert [got[i] for i in range(len(expected))] == pytest.approx(expected, rel=1e-9)


def test_conversations_round_trip(spark):
    text = "</s>[INST] ok [/INST] <|im_end|>\n<\\|im_start|>user\n \\ <<SYS>> [\\\\/INST]"  # made up: marks and half-escaped marks
    rows = [(1, 2, "assistant", text), (1, 1, "user", text), (2, 1, None, None), (3, 1, "a\nb\\n", "x"), (3, 1, "a\nb\\n", "x")]
    got = {r.conv_id: r for r in chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()}

    def digest(s):
        return hashlib.sha256(s.encode()).hexdigest()

    assert (got[1].n_turns, got[1].turns_sha256, got[1].loss_sha256) == (2, digest(f"user\n{text}\nassistant\n{text}\n"), digest(text))
    assert (got[2].turns_sha256, got[2].loss_chars) == (digest("\n\n"), 0)
    assert (got[3].n_turns, got[3].turns_sha256) == (2, digest("a\nb\\n\nx\n" * 2))


def test_events_fold_into_final_messages(spark):
    log = [(1, 1, 1, None, "user", "Hi"), (1, 2, 2, "delta", "assistant", "Hel"), (1, 3, 2, "delta", None, "lo"), (1, 4, 3, "delta", "user", "bye"),
           (1, 5, 2, "regenerate", "assistant", None), (1, 6, 2, "delta", None, "Good "), (1, 7, 2, "delta", None, "day"), (2, 1, 1, "delta", "user", "a"), (2, 2, 1, "edit", "user", "b")]  # made up
    events = spark.createDataFrame(log, "conv_id bigint, seq int, message int, kind string, role string, text string")
    got = sorted(map(tuple, chat_format.fold_events(events).collect()))
    assert got == [(1, 1, "user", "Hi"), (1, 2, "assistant", "Good day"), (2, 1, "user", "b")]


def test_token_counts_equal_the_library(spark, odd_docs, no_docs, rng):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    parts = [*map(chr, range(0x200)), "'s", "'LL", "  ", "\u3000", "the", "running", "<|endoftext|>", "é", "中", "🙂", json.dumps("x"), "“so”", "–",
             "ΟΔΟΣ", "Привет", "e\u0301", "한국", "\u1112\u1161", "ⅷ", "\u180e"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 15))) for _ in range(5_000)]
    whole = [len(library.encode(text, add_special_tokens=False)) for text in texts]
    for remembered in (400_000, 5):  # the second forgets its words with every group
        counter = token_counts.TokenCounter(path, remembered)
        got = [n for i in range(0, len(texts), 7) for n in counter.count(texts[i:i + 7])]
        assert [(t, a, b) for t, a, b in zip(texts, got, whole, strict=True) if a != b] == []
    quoted = "“The dog” – the café’s"
    assert not pretokens.left_to_library(quoted, counter.odd, counter.special)
    assert counter.count([quoted]) == [len(library.encode(quoted, add_special_tokens=False))]
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for r in token_counts.count_tokens(odd_docs, path).collect():
        n = len(library.encode(texts[r.doc_id], add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 2048)
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_rates_reach_the_targets(spark, rng, odd_docs, no_docs):
    def text(domain):
        return prose(rng, 60) + (" awful nasty" if domain == "toxic" else " lorem" if domain == "low" else "")

    domains = ["good"] * 200 + ["low"] * 100 + ["toxic"] * 60
    docs = spark.createDataFrame([(i, text(d)) for i, d in enumerate(domains)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, d) for i, d in enumerate(domains) if i % 2], "id bigint, domain string")
    rows = mixing.mix_to_targets(docs, labels, {"good": 0.9, "low": 0.1, "toxic": 0.0}).collect()
    tokens = Counter()
    for r in rows:
        assert r.rate >= 0
        tokens[domains[r.doc_id]] += r.rate * r.n_tokens
    total = sum(tokens.values())
    assert [tokens[d] / total for d in ("good", "low", "toxic")] == pytest.approx([0.9, 0.1, 0.0], abs=0.03)
    assert {r.missed for r in rows} == {rows[0].missed} and rows[0].missed <= mixing.TOLERANCE
    missed = mixing.mix_to_targets(docs, labels, {"good": 0.5, "absent": 0.5}).first().missed
    assert missed == pytest.approx(0.5, abs=0.01)
    assert mixing.mix_to_targets(no_docs, labels, mixing.TARGETS).count() == 0
    assert mixing.mix_to_targets(odd_docs.dropDuplicates(["doc_id"]), labels.limit(0), mixing.TARGETS).count() == 31


def test_languages_are_told_on_held_out_texts(spark, rng, odd_docs, no_docs):
    letters = {"xx": "aeioulmn", "yy": "krstzpoa"}
    rows = [(i, prose(rng, 30, letters[k]), k) for i, k in enumerate(["xx", "yy"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.fit_language_model(docs.where("doc_id < 140"))
    got = language_id.identify_language(docs.where("doc_id >= 140"), model).collect()
    assert np.mean([r.lang_pred == r.lang for r in got]) > 0.95 and all(0 <= r.score <= 1 for r in got)
    odd = {r.doc_id: r.lang_pred for r in language_id.identify_language(odd_docs, model).collect()}
    assert [odd[i] for i in (0, 1, 2, 6)] == ["und"] * 4 and odd[5] != "und"
    empty = language_id.fit_language_model(no_docs)
    assert {r.lang_pred for r in language_id.identify_language(odd_docs, empty).collect()} == {"und"}


def test_texts_stay_when_no_language_is_named(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = {r.doc_id for r in corpus_pipeline.identify_languages(spark, docs, "").collect()}
    assert kept == {r.doc_id for r in docs.collect()} - {0, 1, 2, 6}


def test_benchmark_passages_are_found_exactly(spark, rng, odd_docs, no_docs):
    items = [(i, prose(rng, 25)) for i in range(6)] + [(6, "Tiny item"), (7, None), (8, "solo"), (9, "a a a a a a a a a a a a")]
    texts = [prose(rng, 30) + " " + " ".join(items[i % 6][1].split()[3:3 + 8 + i % 5]) + " " + prose(rng, 5) for i in range(20)]
    texts = [*texts, "say TINY, item!", "solo solo", "a " * 15, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = decontamination.contamination(docs, spark.createDataFrame(items, "item_id int, text string")).collect()

    def words(t):
        return re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").lower())

    windows = [(str(i), w[j:j + 10]) for i, t in items for w in [words(t)] for j in range(max(1, len(w) - 9)) if w]
    for r in got:
        w, hit, found = words(texts[r.doc_id]), set(), set()
        for item, window in windows:
            for j in range(len(w) - len(window) + 1):
                if w[j:j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found.add(item)
        assert (r.n_words, r.n_hit, r.item_ids, r.contaminated) == (len(w), len(hit), sorted(found), bool(hit)), r.doc_id
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    assert decontamination.contamination(no_docs, benchmark).count() == 0
    assert decontamination.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_words_near_each_other(spark):
    docs = spark.createDataFrame([(1, "red x x car"), (2, "red x x x x x car"), (3, "car red")], "doc_id bigint, text string")
    terms = decontamination.benchmark_terms(spark.createDataFrame([(["red", "car"],)], "words array<string>"))
    index = decontamination.build_index(docs, terms)
    assert {r.doc for r in decontamination.find_near(index, terms, "red", "car", 3).collect()} == {1, 3}
