"""Token ids of a corpus in compressed files that can be searched in place.

A file holds consecutive documents as a wavelet matrix: one bit-plane per bit of
an id, each sorted stably by the bits above. Counts of set bits make any position,
the number of times an id occurs in a range, and the places where it occurs
available without restoring the whole sequence. Tasks write files under names that no
other attempt uses, and return what they wrote, so a repeated task leaves no
doubt about which files count.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenspark import session as ss
from sirenspark.llm import pretokens
from sirenspark.llm.warc import open_store

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Id that ends every document.
END_ID = 0
#: A file is closed once it holds this many ids.
FILE_TOKENS = 1 << 23
#: Remembered words per Python worker; the memory is emptied when full.
MOST_REMEMBERED = 800_000

_MAGIC = b"WAVETOK1"


class TokenEncoder:
    """Ids of texts as the tokenizer library gives them, for a byte-level tokenizer.

    Texts are cut into words by the tokenizer's own pattern, and the library
    merges each word once. A text with a character of disputed class, or with a
    special token's string, goes through the library whole.
    """

    def __init__(self, path: str, most_remembered: int = MOST_REMEMBERED):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        letters, digits, white, self.odd = pretokens.char_classes()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = re.compile(f" ?[{letters}]+|'(?:[stmd]|re|ve|ll)| ?[{digits}]+| ?[^{white}{letters}{digits}]+|[{white}]+(?![^{white}])|[{white}]+")
        self.memory = pretokens.WordMemory(self._merged, most_remembered)

    def _library(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged(self, words: list[str]) -> list[bytes]:
        """Ids of words. The vocabulary writes a space as \u0120 and ASCII letters as they are, so such words need merging only."""
        plain = [w.isascii() and w.lstrip(" ").isalpha() for w in words]
        others = iter(self._library([w for w, easy in zip(words, plain, strict=True) if not easy]))
        return [array("I", [t.id for t in self.merge(w.replace(" ", "\u0120"))]).tobytes() if easy else next(others)
                for w, easy in zip(words, plain, strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit little-endian numbers."""
        words = [None if pretokens.left_to_library(t, self.odd, self.special) else self.words.findall(t) for t in texts]
        known = self.memory.of(set().union(*filter(None, words)))
        return [self._library([t])[0] if w is None else b"".join(map(known.__getitem__, w)) for t, w in zip(texts, words, strict=True)]


class BitPlane:
    """A sequence of bits with counts of set bits before every 64th."""

    def __init__(self, words: np.ndarray, n: int):
        self.words, self.n = words, n
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        self.zeros = n - int(self.before[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little")
        return cls(np.pad(packed, (0, -len(packed) % 8)).view("<u8"), len(bits))

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8), count=self.n, bitorder="little").view(bool)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Set bits before each place, which may be the end."""
        word = np.append(self.words, np.uint64(0))[at >> 6]
        return self.before[at >> 6] + np.bitwise_count(word & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))

    def select(self, bit: bool, k: np.ndarray) -> np.ndarray:
        """Place of the k-th bit of the given value, counted from 0: the last one with at most k of them before it."""
        low, high = np.zeros(len(k), np.int64), np.full(len(k), self.n, np.int64)
        while (open_ := high - low > 1).any():
            middle = (low + high) >> 1
            seen = self.rank(middle)
            fits = (seen if bit else middle - seen) <= k
            low, high = np.where(open_ & fits, middle, low), np.where(open_ & ~fits, middle, high)
        return low


class WaveletMatrix:
    """A sequence of ids as bit-planes, from the highest bit."""

    def __init__(self, planes: list[BitPlane], n: int):
        self.planes, self.n = planes, n

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, own = [], ids
        for shift in range(max(1, int(ids.max(initial=0)).bit_length()) - 1, -1, -1):
            bits = own & own.dtype.type(1 << shift) != 0
            planes.append(BitPlane.of(bits))
            own = np.concatenate([own[np.flatnonzero(~bits)], own[np.flatnonzero(bits)]])
        return cls(planes, len(ids))

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for shift, plane in enumerate(reversed(self.planes)):
            bits, above = plane.bits(), np.empty_like(out)
            above[np.flatnonzero(~bits)] = out[:plane.zeros]
            above[np.flatnonzero(bits)] = out[plane.zeros:] | out.dtype.type(1 << shift)
            out = above
        return out.astype(np.uint32)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at the given places."""
        at, out = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for plane in self.planes:
            bit, ones = plane.get(at), plane.rank(at)
            out = out << 1 | bit
            at = np.where(bit, plane.zeros + ones, at - ones)
        return out

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id within a range lie below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        span = np.array([start, end], np.int64)
        for shift, plane in zip(range(len(self.planes) - 1, -1, -1), self.planes, strict=True):
            ones = plane.rank(span)
            span = plane.zeros + ones if token >> shift & 1 else span - ones
        return int(span[0]), int(span[1])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs in a range."""
        low, high = self._range(token, start, self.n if end is None else end)
        return high - low

    def find(self, token: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """The places in a range where an id occurs, in order."""
        at = np.arange(*self._range(token, start, self.n if end is None else end), dtype=np.int64)
        for shift, plane in enumerate(reversed(self.planes)):
            one = bool(token >> shift & 1)
            at = plane.select(one, at - plane.zeros if one else at)
        return at


@dataclass
class TokenFile:
    """Documents in order: their ids, the number of tokens of each, and all tokens."""

    documents: np.ndarray
    sizes: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        codec = pa.Codec("zstd")
        parts = [self.documents.astype("<i8"), self.sizes.astype("<i8"), *[p.words for p in self.tokens.planes]]
        packed = [codec.compress(x.tobytes(), asbytes=True) for x in parts]
        head = json.dumps({"documents": len(self.documents), "tokens": self.tokens.n, "parts": [len(x) for x in packed]}).encode()
        return b"".join([_MAGIC, len(head).to_bytes(4, "little"), head, *packed])

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenFile:
        if data[:8] != _MAGIC:
            raise ValueError("not a token file")
        at = 12 + int.from_bytes(data[8:12], "little")
        head, codec = json.loads(data[12:at]), pa.Codec("zstd")
        n_docs, n = head["documents"], head["tokens"]
        sizes = [8 * n_docs, 8 * n_docs] + [(n + 63) // 64 * 8] * (len(head["parts"]) - 2)
        parts = []
        for packed, size in zip(head["parts"], sizes, strict=True):
            parts.append(np.frombuffer(codec.decompress(data[at:at + packed], size, asbytes=True), "<i8" if len(parts) < 2 else "<u8"))
            at += packed
        return cls(parts[0], parts[1], WaveletMatrix([BitPlane(x, n) for x in parts[2:]], n))


_encoders: dict[str, TokenEncoder] = {}


def _encoder(name: str) -> TokenEncoder:
    """This worker's encoder for a tokenizer file that Spark has sent."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if name not in _encoders:
        _encoders[name] = TokenEncoder(SparkFiles.get(name))
    return _encoders[name]


def _write(folder: str, tokenizer: str, file_tokens: int):
    end = END_ID.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        documents, encoded, held, number = [], [], 0, 0

        def written():
            ids = np.concatenate(encoded)
            name = f"tokens-{uuid4().hex}.wt"
            with store.open_output_stream(f"{path}/{name}", compression=None) as out:
                out.write(TokenFile(np.array(documents, np.int64), np.array([len(x) for x in encoded], np.int64), WaveletMatrix.of(ids)).to_bytes())
            return pa.RecordBatch.from_pydict({"file": [name], "first": [documents[0]], "number": [number], "n_tokens": [len(ids)]})

        for batch in batches:
            keys = iter(batch.column(0).to_pylist())
            for texts in pretokens.groups(x.as_py() for x in batch.column(1)):
                for ids in _encoder(tokenizer).encode(texts):
                    documents.append(next(keys))
                    own = np.frombuffer(ids + end, "<u4")
                    encoded.append(own.astype(np.uint16) if own.max() < 1 << 16 else own)
                    held += len(own)
                    if held >= file_tokens:
                        yield written()
                        documents, encoded, held, number = [], [], 0, number + 1
        if documents:
            yield written()
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", *,
                      file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode all texts and write them to ``folder`` in order of their ids.

    Returns the list of files: file, first (document id), number (of the file
    among those of its task) and n_tokens, which together give the files' order.
    Every document ends with the id 0. A null text is empty; rows without an id
    are left out, as nothing could name their tokens. ``folder`` is shared by all
    executors, and ``tokenizer_path`` is readable by the Spark driver.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    ordered = rows.repartitionByRange(size // (4 * file_tokens) + 1, "id").sortWithinPartitions("id")
    return ss.materialize(ordered.mapInArrow(_write(folder, os.path.basename(tokenizer_path), file_tokens),
                                             "file string, first bigint, number bigint, n_tokens bigint"), "token-files")


def file_starts(files: DataFrame) -> DataFrame:
    """file and start, the number of tokens in all files before it. One small row per file is put in order."""
    before = Window.orderBy("first", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Documents of the listed files: doc_id, start (tokens of all documents before it), n_tokens and their ids as 32-bit numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with store.open_input_stream(f"{path}/{name}", compression=None) as source:
                    file = TokenFile.from_bytes(source.read())
                ids = file.tokens.ids()
                ends = np.cumsum(file.sizes)
                for first in range(0, len(ends), 1_000):
                    own = slice(first, first + 1_000)
                    texts = [ids[a:b].tobytes() for a, b in zip((ends - file.sizes)[own].tolist(), ends[own].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.documents[own]), pa.array(start + (ends - file.sizes)[own]), pa.array(file.sizes[own]), pa.array(texts, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])

    n = max(1, files.count())
    return file_starts(files).repartition(n).mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def document_tokens(spark, data_dir: str) -> DataFrame:
    """Write the documents table as token files in the shared work folder and list what they hold."""
    folder = ss.new_work_path(spark, "tokens")
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    files = write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, path)
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
