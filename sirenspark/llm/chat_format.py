"""Rebuild conversations from their event logs and render them for training.

A log holds, per conversation and in sequence, messages, streamed pieces of
messages, edits and regenerations. Folding them gives the final messages, which
a template with turn marks renders. Strings inside a text that would read as a
mark are escaped, so the output can be parsed back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: What follows '<' or '[' in the template's own marks and in those of common chat models.
CONTROL = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|</?SYS>>|/?INST\]"

#: Event kinds: text added to a message, text that replaces a message, and a
#: message that is written anew. The last two also discard all later messages.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, one more into those that have some."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?=(?:{CONTROL}))", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?=(?:{CONTROL}))", "$1$2")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("\\\\"), F.lit("\\\n")), F.lit("\\n"), F.lit("\n")), F.lit("\\\n"), F.lit("\\"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages from events (conv_id, seq, message, kind, role, text).

    Events apply in order of ``seq``, ties in order of message, kind and text.
    A message's text is what its deltas add up to since its last edit or
    regeneration; that event's own text comes first. An edit or regeneration
    of a message discards the messages after it that were begun before. A null
    kind counts as delta, a null text as empty. The role is the first one given.
    """
    rows = events.select("conv_id", "seq", "message", F.coalesce("kind", F.lit(DELTA)).alias("kind"), "role",
                         F.coalesce("text", F.lit("")).alias("text"))
    later = (Window.partitionBy("conv_id").orderBy(*[F.col(c).desc() for c in ("seq", "message", "kind", "text")])
             .rowsBetween(Window.unboundedPreceding, -1))
    reset = F.min(F.when(F.col("kind").isin(EDIT, REGENERATE), F.col("message"))).over(later)
    alive = rows.withColumn("_reset", reset).where("_reset is null or message < _reset")
    piece = F.struct("seq", "kind", "text", "role")
    return (alive.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(piece)).alias("_p"))
            .select("conv_id", "message", F.expr("get(filter(_p, p -> p.role is not null), 0).role").alias("role"),
                    F.array_join(F.col("_p.text"), "").alias("text")))


def format_conversations(messages: DataFrame, *, learn_role: str = "assistant") -> DataFrame:
    """Render each conversation's messages (conv_id, message, role, text).

    Returns conv_id and ``segments``, a list of (text, loss) that joined give
    the formatted conversation. ``loss`` marks the texts to learn from: those
    of ``learn_role``, without their marks. Turns are ordered by message, then
    role and text; repeated turns are all kept. A null role counts as empty.
    Each turn is escaped in its own row before a conversation is put together.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("message", role.alias("role"), text.alias("raw"), escape(text).alias("text"))
    turns = messages.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def segment(x: Column, loss: Column) -> Column:
        return F.struct(x.alias("text"), loss.alias("loss"))

    marked = F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")), F.lit(False)),
        segment(t["text"], t["role"] == learn_role), segment(F.lit(END + "\n"), F.lit(False))))
    return turns.select("conv_id", F.flatten(marked).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda x: x != "")

    def turn(part: Column) -> Column:
        at = F.locate("\n", part)
        body = F.substring(part, at + 1, F.length(part) - at - len(END) - 1)
        return F.struct(_unescape_role(F.substring(part, F.lit(1), at - 1)).alias("role"), unescape(body).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and read back what the output holds.

    Returns per conversation the number and digest of its turns, the length
    and digest of the text to learn from, and the formatted length. Every row
    is a message of its own, also where rows repeat a turn.
    """
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    events = conversations.select("conv_id", number.alias("seq"), number.alias("message"), F.lit(DELTA).alias("kind"), "role", "text")
    out = format_conversations(fold_events(events)).withColumn("formatted", formatted_text(F.col("segments")))
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = out.withColumn("turns", parse_turns(F.col("formatted"))).withColumn("learnt", learnt)
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
