"""The live status feed: strict JSON parsing with a declared schema.

Each ``statuses`` row is one delivery of a status payload. Payloads are read
with ``from_json`` and a declared schema (no inference, no Python), with the
parser's lenient options switched off so that Python-style dicts (single
quotes, ``None``, ``True``), cut-off objects and non-objects are caught as
corrupt records rather than half-read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# The fields of a status that the producer uses. Numbers that identify a
# status or account are 64-bit.
STATUS_SCHEMA = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("location", T.StringType()),
    ])),
    T.StructField("extended_tweet", T.StructType([
        T.StructField("full_text", T.StringType()),
    ])),
    T.StructField("coordinates", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ])),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(T.StructType([
            T.StructField("text", T.StringType()),
        ]))),
    ])),
    T.StructField(CORRUPT, T.StringType()),
])

# Strict RFC 8259 reading: no single quotes, NaN, comments or other leniency.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# Twitter's created_at format, always in UTC: 'Sun Mar 01 13:39:34 +0000 2026'.
CREATED_AT_SHAPE = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}$"
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"

PARSED_COLUMNS = ["run_id", "received_at", "status_id", "created_at", "lang", "text",
                  "full_text", "user_id", "user_location", "lon", "lat", "hashtags"]


def read_payload_files(spark, path: str, run_id: int | None = None) -> DataFrame:
    """Status payloads archived as JSON Lines, one payload per row, with the
    file's modification time as the delivery time. Parse them with
    ``parse_status_payloads``."""
    return (spark.read.text(path)
            .select(F.lit(run_id).cast("bigint").alias("run_id"),
                    F.col("_metadata.file_modification_time").alias("received_at"),
                    F.col("value").alias("payload")))


def parse_payload(payload: Column | str) -> Column:
    """The payload as a struct of STATUS_SCHEMA (null for an empty one)."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(c, STATUS_SCHEMA, JSON_OPTIONS)


def is_json_object(payload: Column | str) -> Column:
    """True when the payload is one strict JSON object, with nothing but white space around it.

    The payload is read as the first of two raw values in an array, which does
    not ask for types. The second is the payload's own digest: a payload that
    closes the array itself never gets to it.
    """
    c = F.col(payload) if isinstance(payload, str) else payload
    digest = F.sha2(c, 256)
    values = F.from_json(F.concat(F.lit("["), c, F.lit(',"'), digest, F.lit('"]')), "array<string>", JSON_OPTIONS)
    return F.coalesce(c.rlike(r"^[ \t\r\n]*\{") & (F.size(values) == 2) & (F.get(values, F.lit(1)) == digest), F.lit(False))


def created_at_utc(text: Column) -> Column:
    """Parse created_at as a UTC instant; null when it does not match."""
    # Spark's parser takes no day-of-week field, so the weekday is checked by
    # the shape pattern and the rest is parsed with the explicit offset.
    return F.when(text.rlike(CREATED_AT_SHAPE),
                  F.try_to_timestamp(F.substring(text, 5, 1 << 16), F.lit(CREATED_AT_FORMAT)))


def with_parsed_payload(statuses: DataFrame) -> DataFrame:
    """Add ``_status`` (parsed struct, null where a field has another type) and ``_ok`` (is a JSON object)."""
    return (statuses
            .withColumn("_status", parse_payload("payload"))
            .withColumn("_ok", is_json_object("payload")))


def typed_status_columns(s: Column) -> list[Column]:
    """The producer's fields of a parsed status, typed and named."""
    return [
        s["id"].alias("status_id"),
        created_at_utc(s["created_at"]).alias("created_at"),
        s["lang"].alias("lang"),
        s["text"].alias("text"),
        s["extended_tweet"]["full_text"].alias("full_text"),
        s["user"]["id"].alias("user_id"),
        s["user"]["location"].alias("user_location"),
        F.get(s["coordinates"]["coordinates"], F.lit(0)).alias("lon"),
        F.get(s["coordinates"]["coordinates"], F.lit(1)).alias("lat"),
        F.coalesce(F.transform(s["entities"]["hashtags"], lambda h: h["text"]),
                   F.array().cast("array<string>")).alias("hashtags"),
    ]


def parse_status_payloads(statuses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed rows of every delivery whose payload is a strict JSON object.

    Repeated deliveries stay repeated. ``keep`` lists extra input columns to
    carry (e.g. ``payload`` for archiving).
    """
    parsed = with_parsed_payload(statuses).where(F.col("_ok"))
    extra = [F.col(c) for c in (keep or [])]
    return parsed.select(F.col("run_id"), F.col("received_at"),
                         *typed_status_columns(F.col("_status")), *extra)


def quarantine_bad_payloads(statuses: DataFrame) -> DataFrame:
    """Deliveries whose payload is not a strict JSON object, with a reason:
    'empty' for an empty or blank payload, else 'malformed'. Together with
    ``parse_status_payloads`` they account for every row exactly once."""
    parsed = with_parsed_payload(statuses).where(~F.col("_ok"))
    blank = F.col("payload").rlike(r"^[\s\p{Z}\x{85}]*$")
    reason = F.when(blank, "empty").otherwise("malformed")
    return parsed.select("run_id", "received_at", "payload", reason.alias("reason"))
