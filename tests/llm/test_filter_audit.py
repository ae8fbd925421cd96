"""Filter audit against applying the filters one after another."""

from __future__ import annotations

import random
import re
from itertools import permutations

from sirenspark.llm import filter_audit


def failures(docs):
    """Failed filters of each row of (doc_id, text, lang), by definition."""
    out = []
    for i, text, _ in docs:
        t = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        out.append({name for name, bad in {
            "A": len(w) < 100, "B": 100 * len(set(w)) < 80 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
            "D": re.search(r"[#$%&*|]", t), "E": i is not None and any(j is not None and j < i and (u or "") == t for j, u, _ in docs)}.items() if bad})
    return out


def test_every_order_equals_applying_the_filters(spark):
    draw = random.Random(3)
    texts = [None, "", " \n", "É" * 9 + "A", "x"]
    for _ in range(60):
        words = [f"w{draw.randrange(draw.choice([60, 5000]))}" for _ in range(draw.choice([20, 99, 100, 300]))]
        words += ["LOUD" * 20] * draw.choice([0, 0, 4]) + ["50%"] * draw.choice([0, 0, 1])
        texts += [" ".join(words)] * draw.choice([1, 1, 3])
    docs = [(i, t, draw.choice(["xx", "yy", "", None])) for i, t in enumerate(texts)]
    docs += [docs[7], (None, texts[7], "xx")]  # a repeated row and one without an id
    labels = [(i, draw.randrange(2), draw.randrange(2)) for i in range(0, len(texts), 2)] + [(1, None, None)]
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit_filters(
        spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id bigint, text string, lang string, failed int, digest string"),
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).collect()}

    failed, marks = failures(docs), {i: (q == 1, t == 1) for i, q, t in labels}
    parts = {p: [(f, marks.get(d[0], (False, False))) for f, d in zip(failed, docs, strict=True) if (d[2] or "") == p] for p in ("xx", "yy", "")}
    assert len(got) == 3 * 600
    for part, rows in parts.items():
        removed_in_all = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                here = [m for f, m in left if name in f]
                left = [x for x in left if name not in x[0]]
                removed_in_all[name] += len(here)
                r = got[part, "".join(order), step]
                assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == (
                    len(left), len(here), sum(name in f for f, _ in rows) - len(here), sum(f == {name} for f, _ in rows),
                    sum(g for g, _ in here), sum(t for _, t in here))
        assert all(r.shapley == removed_in_all[r.filter_order[r.step - 1]] for k, r in got.items() if k[0] == part)


def test_no_documents_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert filter_audit.audit_filters(docs, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0
