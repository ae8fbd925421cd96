"""Post text cleaning as Spark column expressions.

Each function maps a string column to a string column and stays inside the
JVM (``regexp_replace``), so cleaning runs in whole-stage code generation on
batches and streams alike. Word characters are Unicode letters, digits and
``_`` (not Java's ASCII ``\\w``), and white space is the set that Python's
``str.strip()`` removes, so the results equal the producer's Python cleaning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode word character: letters, digits and underscore.
WORD = r"\p{L}\p{N}_"

# Characters stripped from both ends of a post: C0 separators and controls
# U+0009-U+000D and U+001C-U+001F, NEL U+0085, every space separator (Zs),
# the line separator U+2028 and the paragraph separator U+2029.
SPACE = r"\t-\r\x{1C}-\x{1F}\x{85}\p{Zs}\x{2028}\x{2029}"

# The four emoji blocks removed from live posts: emoticons U+1F600-U+1F64F,
# symbols and pictographs U+1F300-U+1F5FF, transport and map symbols
# U+1F680-U+1F6FF, regional indicator letters U+1F1E0-U+1F1FF.
EMOJI_PATTERN = r"[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}]+"

# An https link: the scheme, then word characters, dots and slashes.
URL_PATTERN = rf"https://[{WORD}./]+"

# A retweet marker: 'RT @name: ' (case-sensitive, colon and one space).
RETWEET_PATTERN = rf"RT @[{WORD}]+: "

# A mention followed by one space; the space goes with it.
MENTION_PATTERN = rf"@[{WORD}]+ "

# Leading or trailing white space.
EDGE_SPACE_PATTERN = rf"^[{SPACE}]+|[{SPACE}]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_emoji(c: Column | str) -> Column:
    """Delete characters of the four emoji blocks; other emoji stay."""
    return F.regexp_replace(_col(c), EMOJI_PATTERN, "")


def strip_urls(c: Column | str) -> Column:
    """Delete https links; a link ends at the first other character."""
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def strip_retweet_markers(c: Column | str) -> Column:
    """Delete every 'RT @name: ' marker, anywhere in the text."""
    return F.regexp_replace(_col(c), RETWEET_PATTERN, "")


def strip_mentions(c: Column | str) -> Column:
    """Delete '@name ' (with its space); a mention at the end stays."""
    return F.regexp_replace(_col(c), MENTION_PATTERN, "")


def normalize_whitespace(c: Column | str) -> Column:
    """Turn each newline into a space and strip both ends; inner runs stay."""
    return F.regexp_replace(F.regexp_replace(_col(c), "\n", " "), EDGE_SPACE_PATTERN, "")


def clean_text(c: Column | str, emoji: bool = True) -> Column:
    """Full post cleaning, in order: emoji, links, retweet markers,
    mentions, white space. Each step sees the previous step's output once,
    so the result need not be a fixed point."""
    out = _col(c)
    if emoji:
        out = strip_emoji(out)
    return normalize_whitespace(strip_mentions(strip_retweet_markers(strip_urls(out))))


def record_line(number: Column | str, text: Column | str, label: str = "NO") -> Column:
    """The record format '<number>;<text>;<label>'.

    ``concat`` (not ``concat_ws``) keeps the field positions: a null part
    gives a null line instead of a line with a field missing.
    """
    return F.concat(_col(number).cast("string"), F.lit(";"), _col(text), F.lit(";" + label))
