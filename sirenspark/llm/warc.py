"""Web archive files: write pages as records and read them back in sequence.

Every record is a gzip member of its own. Tasks write archives to a shared
folder under names that no other attempt uses, and return what they wrote, so
a repeated task leaves no doubt about which files count. The reader inflates a
file piece by piece, frames records by their content length and verifies each
payload's digest; it never holds more than one record.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenspark import session as ss

#: Payloads shorter than this are stored each time they occur.
LEAST_REVISIT_BYTES = 100
#: An archive is closed once it holds this many compressed bytes.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 18

_CRLF = b"\r\n"
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Record:
    headers: dict[str, str]
    payload: bytes = b""
    problem: str | None = field(default=None)


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or a URI."""
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and "://" not in folder else folder)


def record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'page:{page_id}')}>"


def encode_record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as one gzip member. A revisit carries the digest and length of the payload it leaves out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(page_id)),
        ("WARC-Date", date), ("WARC-Target-URI", " ".join(url.split())), ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Page-ID", str(page_id)), ("Payload-Length", str(len(payload)))]
    block = http + payload
    if refers_to is not None:
        headers += [("WARC-Profile", _IDENTICAL), ("WARC-Refers-To", record_id(refers_to)), ("Refers-To-Page-ID", str(refers_to))]
        block = http
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(head.encode() + block + _CRLF * 2) + member.flush()


class _Inflated:
    """The bytes of a file of gzip members, inflated as they are asked for."""

    def __init__(self, source: BinaryIO):
        self.source, self.raw, self.ready, self.member = source, b"", bytearray(), None

    def more(self) -> bool:
        """Inflate a little more of the current member; False at its end or at the end of the file."""
        if self.member is None or self.member.eof:
            return False
        if not self.raw:
            self.raw = self.source.read(READ_BYTES)
            if not self.raw:
                raise EOFError("truncated")
        self.ready += self.member.decompress(self.raw, READ_BYTES)
        self.raw = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
        return True

    def next_member(self) -> bool:
        while self.more():
            self.ready.clear()
        self.raw = self.raw or self.source.read(READ_BYTES)
        self.ready.clear()
        self.member = zlib.decompressobj(31) if self.raw else None
        return self.member is not None

    def until(self, end: bytes) -> bytes:
        seen = 0
        while (at := self.ready.find(end, max(0, seen - len(end)))) < 0:
            seen = len(self.ready)
            if not self.more():
                raise EOFError("no end of header")
        out = bytes(self.ready[:at])
        del self.ready[:at + len(end)]
        return out

    def take(self, n: int) -> bytes:
        while len(self.ready) < n:
            if not self.more():
                raise EOFError("short block")
        out = bytes(self.ready[:n])
        del self.ready[:n]
        return out


def read_records(source: BinaryIO) -> Iterator[Record]:
    """Records of an archive in order.

    ``problem`` names what is wrong with a record: 'digest' if its payload
    does not match, 'framing' if its header or length is broken. After a
    broken gzip member nothing more can be read; it ends with 'truncated'.
    """
    data = _Inflated(source)
    while True:
        headers: dict[str, str] = {}
        try:
            if not data.next_member():
                return
            version, *lines = data.until(_CRLF * 2).decode("utf-8", "replace").split("\r\n")
            headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
            if not version.startswith("WARC/") or not headers.get("content-length", "").isdigit():
                yield Record(headers, problem="framing")
                continue
            block = data.take(int(headers["content-length"]))
            if data.take(4) != _CRLF * 2:
                yield Record(headers, problem="framing")
                continue
        except (EOFError, zlib.error):
            yield Record(headers, problem="truncated")
            return
        payload = block.partition(_CRLF * 2)[2]
        record = Record(headers, payload)
        if headers.get("warc-type") == "response":
            if headers.get("warc-payload-digest") != f"sha256:{hashlib.sha256(payload).hexdigest()}":
                record.problem = "digest"
        yield record


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        out, name, size, n = None, "", 0, 0

        def written():
            return pa.RecordBatch.from_pydict({"archive": [name], "n_records": [n], "n_bytes": [size]})

        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, html, digest, refers_to = (column[row].as_py() for column in batch.columns)
                if out is None:
                    name, size, n = f"pages-{uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                record = encode_record(page_id, url, html.encode("utf-8", "surrogatepass"), digest, refers_to, date)
                out.write(record)
                size, n = size + len(record), n + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield written()
        if out is not None:
            out.close()
            yield written()
    return run


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", *,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page into ``folder`` and return the list of archives.

    Of pages with equal payloads of 100 bytes or more, the one with the
    smallest id is stored as a response and the others as revisits of it. A
    null page counts as empty; rows without an id are left out, as nothing
    could name their records. ``folder`` is shared by all executors.
    """
    rows = (pages.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(url_col, F.lit("")).alias("url"),
                    F.coalesce(html_col, F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256)))
    repeated = ss.materialize(
        rows.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), "repeated-pages")
    stored = rows.join(repeated, "digest", "left").select(
        "id", "url", "html", "digest", F.when(F.col("first") < F.col("id"), F.col("first")).alias("refers_to"))
    return ss.materialize(stored.mapInArrow(_write(folder, date), "archive string, n_records bigint, n_bytes bigint"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read the listed archives, each from start to end in one task.

    Returns a row per record: page_id, url, record_type, payload_digest,
    payload_bytes (both of the full payload, also for revisits), refers_to,
    payload and problem (null if the record is sound).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                            ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("problem", pa.string())])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as source:
                    for record in read_records(source):
                        get = record.headers.get
                        numbers = [int(x) if (x := get(k, "")).lstrip("-").isdigit() else None for k in ("page-id", "payload-length", "refers-to-page-id")]
                        length = len(record.payload) if get("warc-type") == "response" else numbers[1]
                        rows.append({"page_id": numbers[0], "url": get("warc-target-uri"), "record_type": get("warc-type"),
                                     "payload_digest": get("warc-payload-digest", "").removeprefix("sha256:"), "payload_bytes": length,
                                     "refers_to": numbers[2], "payload": record.payload, "problem": record.problem})
                        held += len(record.payload)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    n = max(1, archives.count())
    return archives.select("archive").repartition(n).mapInArrow(
        run, "page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, refers_to bigint, "
             "payload binary, problem string")


def archived_pages(spark, data_dir: str) -> DataFrame:
    """Archive the pages table in the shared work folder and list what the archives hold."""
    folder = ss.new_work_path(spark, "warc")
    archives = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(archives, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")
