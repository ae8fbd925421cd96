"""Index changes and cross-city accuracy, checked against the jobs they must agree with."""

from __future__ import annotations

import pytest

from sirenspark.operators import upkeep as operators
from sirenspark.plans import messages, training, upkeep


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_changes_turn_the_old_index_into_the_new_one(spark, folder, request, tmp_path):
    from sirenspark.sources import tables as tb

    data_dir = request.getfixturevalue(folder)
    index = {r.doc_id: (r.location, r.content) for r in tb.read_table(spark, data_dir, tb.INDEXED_RESULTS).collect()}
    target = str(tmp_path / "sink")
    changes = upkeep.export_index_changes(spark, data_dir, target).collect()
    for r in changes:
        assert (r.action == "create") == (r.doc_id not in index)
        assert (r.location, r.content) != index.get(r.doc_id)
    merged = {r.doc_id: (r.location, r.content) for r in messages.merge_results_into_index(spark, data_dir).collect()}
    assert index | {r.doc_id: (r.location, r.content) for r in changes} == merged
    assert spark.read.parquet(target).count() == len(changes)


def test_own_city_accuracy_equals_the_evaluation(spark, sf_small):
    got = {(r.model_city, r.post_city): r for r in upkeep.cross_city_accuracy(spark, sf_small).collect()}
    own = [r for r in training.evaluate_city_models(spark, sf_small).collect() if r.split == "test"]
    assert own
    for r in own:
        same = got[r.city, r.city]
        assert (same.n_posts, same.n_correct, same.accuracy) == (r.n_posts, r.n_correct, r.accuracy)
    cities = {m for m, _ in got}
    assert set(got) == {(m, r.city) for m in cities for r in own}


def test_repairing_repaired_documents_changes_nothing(spark, sf_small):
    from sirenspark.sources import tables as tb

    topics = tb.read_table(spark, sf_small, tb.CITY_TOPICS)
    once = operators.repaired_documents(tb.read_table(spark, sf_small, tb.INDEXED_RESULTS), topics).where("reason is null")
    columns = ["doc_id", "location", "content"]
    twice = operators.repaired_documents(once.select(*columns), topics)
    assert sorted(map(tuple, twice.select(*columns).collect())) == sorted(map(tuple, once.select(*columns).collect()))
    assert twice.where("reason is not null").count() == 0
