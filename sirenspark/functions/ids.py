"""Identity expressions: document ids, the train/test split and UTF-8 decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed of the train/test split hash and the share of posts that train.
SPLIT_SEED = 42
TRAIN_PERCENT = 70


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def content_id(sentence: Column | str) -> Column:
    """Index document id of a sentence: lower-case hex SHA-256 of its UTF-8
    bytes. The id depends on the text only, so the same sentence from two
    cities is one document."""
    return F.sha2(_col(sentence), 256)


def split_hash(*identity: Column | str, seed: int = SPLIT_SEED) -> Column:
    """First 8 hex digits of md5('<seed>:' || identity joined by ':'), read
    as an unsigned 32-bit integer."""
    parts = [F.lit(str(seed))] + [_col(c).cast("string") for c in identity]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_of(*identity: Column | str, seed: int = SPLIT_SEED,
             train_percent: int = TRAIN_PERCENT) -> Column:
    """'train' or 'test', about ``train_percent`` to the rest.

    It depends only on the post's identity, so a post keeps its split as
    data is added and on every run."""
    h = split_hash(*identity, seed=seed)
    return F.when(F.pmod(h, F.lit(100)) < train_percent, F.lit("train")).otherwise(F.lit("test"))


def utf8_text(binary: Column | str) -> Column:
    """Decode bytes as UTF-8; each maximal invalid byte sequence becomes one
    U+FFFD. Never fails."""
    return F.make_valid_utf8(_col(binary).cast("string"))


def utf8_or_null(binary: Column | str) -> Column:
    """Decode bytes as UTF-8, null when they are not valid UTF-8."""
    return F.try_validate_utf8(_col(binary).cast("string"))


def is_valid_utf8(binary: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (null for null)."""
    return F.is_valid_utf8(_col(binary).cast("string"))


def latin1_text(binary: Column | str) -> Column:
    """Decode bytes as ISO-8859-1: every byte is one character."""
    return F.decode(_col(binary), "ISO-8859-1")


def utf8_bytes(text: Column | str) -> Column:
    """UTF-8 bytes of a string."""
    return F.encode(_col(text), "UTF-8")


def topic_of_file(file_name: Column | str) -> Column:
    """A labelled file's topic: its name up to the first dot (the whole
    name when it has none)."""
    return F.substring_index(_col(file_name), ".", 1)
