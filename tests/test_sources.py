"""File readers and writers: exact round trips on small files built here.

The lines below are made up for the tests, including bytes that are not
valid UTF-8."""

from __future__ import annotations


from sirenspark.sources import labelled


def test_read_line_files_keeps_bytes_and_numbers(spark, tmp_path):
    files = {
        "Boston4C.csv": [b"1;smoke on 5th;fire", b"", b"2;caf\xe9 crash;crash", b"no separator"],
        "Dublin4C.v2.csv": [b"1;\xc3\xa9t\xc3\xa9;NO"] * 3,
        "notes.txt": [b"skip me"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes(b"\n".join(lines) + b"\n")
    got = labelled.read_line_files(spark, str(tmp_path)).collect()
    want = {(n, i + 1, bytes(b)) for n, ls in files.items() if n.endswith(".csv") for i, b in enumerate(ls)}
    assert {(r.file_name, r.line_no, bytes(r.line)) for r in got} == want


def test_read_line_files_numbers_a_multi_block_file(spark, tmp_path):
    lines = [f"{i};post {i};NO".encode() for i in range(20000)]
    (tmp_path / "NYC4C.csv").write_bytes(b"\n".join(lines) + b"\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = labelled.read_line_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, bytes(r.line)) for r in got) == [(i + 1, b) for i, b in enumerate(lines)]


def test_read_line_files_drops_crlf_terminators(spark, tmp_path):
    (tmp_path / "Boston4C.csv").write_bytes(b"1;a;fire\r\n2;b;NO\r\n")
    got = sorted((r.line_no, bytes(r.line)) for r in labelled.read_line_files(spark, str(tmp_path)).collect())
    assert got == [(1, b"1;a;fire"), (2, b"2;b;NO")]
