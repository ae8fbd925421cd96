"""Queries without reference SQL, checked against brute-force Python over
the same tables, exact round trips, or the error bounds they promise."""

from __future__ import annotations

import json
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sirenspark.plans import feed, messages, training


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def strict_object(payload):
    try:
        v = json.loads(payload, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def test_parse_and_quarantine_split_every_row(spark, data_dir):
    rows = table(data_dir, "statuses")
    parsed = feed.parse_status_payloads(spark, data_dir).collect()
    bad = feed.quarantine_bad_payloads(spark, data_dir).collect()
    assert len(parsed) + len(bad) == len(rows)
    good = [strict_object(r["payload"]) for r in rows]
    assert len(parsed) == sum(g is not None for g in good)
    want = Counter((g.get("id"), g.get("lang"), g.get("text"), (g.get("user") or {}).get("location"))
                   for g in good if g is not None)
    got = Counter((r.status_id, r.lang, r.text, r.user_location) for r in parsed)
    assert got == want


def test_encode_records_json_round_trips(spark, data_dir):
    rows = {(r.run_id, r.number): r for r in feed.ingested(spark, data_dir).collect()}
    encoded = feed.encode_records_json(spark, data_dir).collect()
    assert len(encoded) == len(rows)
    for r in encoded:
        obj = json.loads(r.json_value)
        assert set(obj) == {"number", "text", "label"}
        assert obj["number"] == r.number and obj["label"] == "NO"
        assert obj["text"] == rows[(r.run_id, r.number)].cleaned


def test_prediction_pairs_equal_sorted_test_pairs(spark, sf_small):
    scored = training.scored_posts(spark, sf_small).where(F.col("split") == "test").collect()
    want = {}
    for r in scored:
        want.setdefault(r.city, []).append((r.label, r.prediction))
    got = training.prediction_pairs(spark, sf_small).collect()
    assert {r.city for r in got} == set(want)
    for r in got:
        pairs = [(p["label"], p["prediction"]) for p in json.loads(r.pairs_json)["news"]]
        assert pairs == sorted(want[r.city])
        assert r.n_pairs == len(pairs)


def test_approx_distinct_authors_within_five_percent(spark, data_dir):
    parsed = feed.parse_status_payloads(spark, data_dir).where(F.col("user_id").isNotNull())
    runs = feed.run_topics(spark, data_dir).where("known").select("run_id", "city")
    exact = {r.city: r.n for r in parsed.join(runs, "run_id").groupBy("city")
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    got = {r.city: r.approx_authors for r in feed.approx_distinct_authors(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for city, n in exact.items():
        assert abs(got[city] - n) <= 0.05 * n


def test_text_length_quantiles_within_rank_bounds(spark, data_dir):
    rows = feed.ingested(spark, data_dir).select("city", F.char_length("cleaned").alias("n")).collect()
    values = {}
    for r in rows:
        values.setdefault(r.city, []).append(r.n)
    got = {r.city: r for r in feed.approx_text_length_quantiles(spark, data_dir).collect()}
    assert got.keys() == values.keys()
    for city, vs in values.items():
        vs.sort()
        n = len(vs)
        g = got[city]
        assert g.n_rows == n
        for q, v in ((0.5, g.p50), (0.9, g.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, "the estimate must be a value of the data"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approx_top_terms_within_error(spark, data_dir):
    from sirenspark.operators import reports

    terms = reports.live_terms(feed.full_texts(spark, data_dir)).collect()
    counts = Counter(r.term for r in terms)
    total = sum(counts.values())
    got = feed.approx_top_terms(spark, data_dir).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.approx_count - counts[r.term]) <= 0.001 * total
    if len(counts) >= 20:
        twentieth = sorted(counts.values(), reverse=True)[19]
        must = {t for t, c in counts.items() if c > twentieth + 0.002 * total}
        assert must <= {r.term for r in got}


def test_scans_keep_every_csv_line(spark, data_dir):
    lines = [r for r in table(data_dir, "labelled_lines") if r["file_name"].endswith(".csv")]
    latin = {(r.file_name, r.line_no): r.text for r in messages.scan_replay_lines(spark, data_dir).collect()}
    utf8 = {(r.file_name, r.line_no): r for r in messages.scan_training_lines(spark, data_dir).collect()}
    assert len(latin) == len(utf8) == len({(r["file_name"], r["line_no"]) for r in lines})
    for r in lines:
        k = (r["file_name"], r["line_no"])
        assert latin[k] == r["line"].decode("latin-1")
        assert utf8[k].text == r["line"].decode("utf-8", "replace")
        valid = True
        try:
            r["line"].decode("utf-8")
        except UnicodeDecodeError:
            valid = False
        assert utf8[k].valid_utf8 == valid


def test_rejected_inputs_report_counts(spark, data_dir):
    got = {(r.source, r.reason): r.n_rows for r in messages.rejected_inputs_report(spark, data_dir).collect()}
    parsed = training.parse_training_records(spark, data_dir)
    want_lines = Counter(r.reason for r in parsed.where(F.col("reason").isNotNull()).collect())
    want_lines["not_csv"] = sum(not r["file_name"].endswith(".csv") for r in table(data_dir, "labelled_lines"))
    for reason, n in want_lines.items():
        if n:
            assert got[("labelled_lines", reason)] == n
    bad = Counter(r.reason for r in feed.quarantine_bad_payloads(spark, data_dir).collect())
    for reason, n in bad.items():
        assert got[("statuses", reason)] == n
    msg = messages.parse_message_records(spark, data_dir).collect()
    cities = {r["city"] for r in table(data_dir, "city_topics")}
    want_msg = Counter(r.reason for r in msg if r.reason) + Counter(
        "no_model" for r in msg if r.reason is None and r.city not in cities)
    for reason, n in want_msg.items():
        assert got[("messages", reason)] == n
    assert all(n >= 1 for n in got.values())


def test_daily_incident_share_equals_per_post_predictions(spark, data_dir):
    from sirenspark.operators import index as ix
    from sirenspark.operators import records as rec

    models = training.trained_models(spark, data_dir).models
    rows = feed.ingested(spark, data_dir).withColumn("sentence", rec.sentence_of(F.col("value").cast("string")))
    per_post = ix.classify(rows, models, ["run_id", "number"], carry=["received_at"]).collect()
    counts = Counter((r.city, r.received_at.date(), r.predicted) for r in per_post)
    totals = Counter()
    for (city, day, _), n in counts.items():
        totals[(city, day)] += n
    got = messages.daily_incident_share(spark, data_dir).collect()
    assert {(r.city, r.day, r.predicted): r.n_posts for r in got} == dict(counts)
    for r in got:
        assert r.share == pytest.approx(r.n_posts / totals[(r.city, r.day)])
