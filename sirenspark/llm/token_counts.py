"""Token counts of whole texts for a word-level BPE tokenizer file.

Most words of a text are one token or were seen before. The words that the
vocabulary encodes as a single token are found once, by encoding every
vocabulary entry alone; they count one. Every other word is merged by the
tokenizer library the first time a Python worker meets it, and remembered.
Texts with characters that change when normalized, or whose class differs between
Unicode versions, or with a special token's string, go through the library
whole, so each count is the library's own.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenspark.llm import pretokens

TOKENIZER_FILE = "word_bpe_49k.json"
#: Remembered words per worker; the memory is emptied when full.
MOST_REMEMBERED = 400_000


def _keeps_its_form(c: str) -> bool:
    """Whether a character stays one character when lower-cased, and neither changes nor joins others when composed.

    Sigma is left out, as its lower case depends on its place in a word.
    """
    small = c.lower()
    joins = unicodedata.category(c)[0] == "M" or "\u1100" <= c <= "\u11ff"
    return len(small) == 1 and not joins and c != "\u03a3" and unicodedata.normalize("NFC", c + small) == c + small


class TokenCounter:
    """Counts tokens as the library does for ``path``, without special tokens added."""

    def __init__(self, path: str, most_remembered: int = MOST_REMEMBERED):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        letters, digits, white, self.odd = pretokens.char_classes(_keeps_its_form)
        self.words = re.compile(f"[{letters}]+|'(?:[stmd]|re|ve|ll)|[{digits}]|[^{white}{letters}{digits}]+")
        self.memory = pretokens.WordMemory(self._merged, most_remembered, self._single_tokens())

    def _merged(self, words: list[str]) -> list[int]:
        return list(map(len, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)))

    def _single_tokens(self) -> dict[str, int]:
        """Vocabulary words that the tokenizer encodes as one token by themselves."""
        end = "</w>"
        words = [w[:-len(end)] for w in self.tokenizer.get_vocab() if w.endswith(end) and w.isascii() and len(w) > len(end)]
        words = [w for w in words if self.words.findall(w) == [w]]
        return {w: 1 for w, n in zip(words, self._merged(words), strict=True) if n == 1}

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        words = [None if pretokens.left_to_library(t, self.odd, self.special) else self.words.findall(t.lower()) for t in texts]
        known = self.memory.of(set().union(*filter(None, words)))
        return [self._merged([t])[0] if w is None else sum(map(known.__getitem__, w)) for t, w in zip(texts, words, strict=True)]


_counters: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", *,
                 limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds ``limit`` tokens.

    ``tokenizer_path`` is readable by the Spark driver, which sends the file to
    the executors. Returns (id_col, n_bytes, n_tokens, over_limit) per input
    row; a null text counts as empty.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if name not in _counters:
            _counters[name] = TokenCounter(SparkFiles.get(name))
        counter = _counters[name]
        for batch in batches:
            tokens = pa.array([n for group in pretokens.groups(x.as_py() for x in batch.column(1)) for n in counter.count(group)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(batch.column(1)).cast(pa.int64()), tokens, pc.greater(tokens, limit)],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean")


def document_token_counts(spark, data_dir: str) -> DataFrame:
    """Token counts of the documents table; TOKENIZER_DIR names the tokenizer folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
