"""Payload validity, and jobs that see inputs change within a session."""

from __future__ import annotations

import pytest

from sirenspark.plans import shared
from sirenspark.sources import statuses as st


@pytest.mark.parametrize("payload, valid, status_id, lang", [
    ('{"id":1}', True, 1, None),
    (' \n{"id":1}\t', True, 1, None),
    ('{"id":1} trailing', False, None, None),
    ('{"id":1}{"id":2}', False, None, None),
    ('{"id":1},{"id":2}', False, None, None),
    ('{"id":"abc","lang":"en"}', True, None, "en"),
    ('{"id":1,"user":"x","lang":"en"}', True, 1, "en"),
    ("{'id': 1}", False, None, None),
    ('{"id": None}', False, None, None),
    ('{"id":1', False, None, None),
    ('[{"id":1}]', False, None, None),
    ('"{}"', False, None, None),
    ("{}", True, None, None),
    ('{"id":1}]', False, None, None),
    ('{"id":1}] junk', False, None, None),
    ('{"id":1},"x"] junk', False, None, None),
    ('{"id":1,"coordinates":{"type":"Point","coordinates":[]}}', True, 1, None),
    ('{"id":1,"coordinates":{"type":"Point","coordinates":[5.0]}}', True, 1, None),
    ('{"id":1,"coordinates":null}', True, 1, None),
    ("", False, None, None),
])
def test_a_payload_is_either_parsed_or_set_aside(spark, payload, valid, status_id, lang):
    rows = spark.createDataFrame([(1, None, payload)], "run_id bigint, received_at timestamp, payload string")
    parsed, bad = st.parse_status_payloads(rows).collect(), st.quarantine_bad_payloads(rows).collect()
    assert (len(parsed), len(bad)) == ((1, 0) if valid else (0, 1))
    if valid:
        assert (parsed[0].status_id, parsed[0].lang) == (status_id, lang)


def test_shared_tables_follow_their_inputs(spark, tmp_path):
    folder = str(tmp_path / "in")

    def rows():
        return shared.materialized(spark, folder, "numbers", lambda: spark.read.parquet(f"{folder}/n.parquet")).count()

    spark.range(3).write.parquet(f"{folder}/n.parquet")
    assert rows() == rows() == 3
    spark.range(2).write.mode("append").parquet(f"{folder}/n.parquet")
    assert rows() == 5
