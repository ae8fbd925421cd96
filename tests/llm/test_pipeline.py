"""Every stage of the corpus pipeline on odd rows with clashing columns, and the whole run."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """A small made-up corpus: prose, a menu on every page, copies, a leaked benchmark passage, toxic and odd texts."""
    draw, folder = random.Random(6), str(tmp_path_factory.mktemp("corpus"))

    def prose(n, letters="abcdefgh"):
        return " ".join("".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(n))

    leak = prose(30)
    texts = [f"{prose(60)}\nmenu about help" for _ in range(160)]
    texts[20:30] = [texts[10]] * 10
    texts[40] = f"{prose(20)}\n{leak}"
    texts[50:80] = [f"{x}\nawful nasty vile" for x in texts[50:80]]
    texts += [None, "", " \n", "!!! 123", "word " * 20_000]
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 50 == 49 else "s", len(t or ""), "x", 1.5, 7, "y", i) for i, t in enumerate(texts)]
    names = "doc_id bigint, text string, lang string, source string, n_chars bigint, lang_pred string, rate double, n_lines int, host string, n_tokens int"
    spark.createDataFrame(rows, names).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b", leak), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int(not 50 <= i < 80), int(50 <= i < 80)) for i in range(0, 160, 2)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_clean_documents_and_foreign_columns(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    gone = {}
    for name, stage in corpus_pipeline.STAGES:
        kept = {r.doc_id: r for r in stage(spark, docs, data_dir).collect()}
        gone[name] = set(range(165)) - set(kept)
        assert {(r.host, r.lang_pred, r.n_lines) for r in kept.values()} == {("y", "x", 7)}, name
        if name != "mixing":
            assert all((r.rate, r.n_tokens) == (1.5, i) for i, r in kept.items()), name
        if name == "lines":
            assert "menu" not in kept[0].text and "menu" in kept[10].text and kept[160].text is None
    assert gone["language"] == {160, 161, 162, 163} and gone["lines"] == set()
    assert gone["near-duplicates"] == set(range(20, 30)) and gone["benchmark"] == {40}
    assert set(range(50, 80, 2)) <= gone["mixing"] <= set(range(50, 80))  # labelled toxic ones at least, and no others
    assert max(kept[i].rate for i in kept if 50 <= i < 80) < min(kept[i].rate for i in range(50) if i in kept)


def test_the_run_applies_every_stage(spark, data_dir):
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, data_dir).collect()}
    assert not set(kept) & {*range(20, 30), 40, 160, 161, 162, 163} and len(kept) > 90
    assert all(r.rate > 0 for r in kept.values())


def test_empty_tables_pass(spark, data_dir, tmp_path):
    for table in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{data_dir}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
