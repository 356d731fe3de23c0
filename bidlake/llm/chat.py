"""Chat formatting: conversations rebuilt from their event logs and rendered as training text.

A log holds one event per row: ``message`` begins a message with a text,
``delta`` appends to it (a streamed answer), ``edit`` replaces its text and
``regenerate`` discards it and begins anew.  The final text of a message is
what its last ``message``, ``edit`` or ``regenerate`` says, followed by the
deltas after that.  Events are put in order of their sequence number; the
fold works on one message at a time, so a conversation of any length is
spread over tasks until its turns are joined into one text.

A turn is rendered as ``<turn ROLE>TEXT</turn>`` and a line break.  Inside
texts and roles, ``\\``, ``<`` and ``>`` are written ``\\b``, ``\\(`` and
``\\)``, so no text can imitate a marker, and everything reads back exactly.
The loss mask is the text between the markers of an assistant turn.

Null texts and roles are empty; events of an unknown kind count as
messages.  Events with equal sequence numbers are taken by kind, then by
text; repeated events are folded each.  A log without rows gives no
conversations, and columns with other names are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bidlake.llm.texts import read_table

TURN_START, ROLE_END, TURN_END = "<turn ", ">", "</turn>\n"
LEARNED_ROLE = "assistant"


# Characters that texts cannot hold as they are, and what stands for them; the backslash comes first.
ESCAPES = (("\\", "\\b"), ("<", "\\("), (">", "\\)"))


def escape(text: Column) -> Column:
    """``text`` without angle brackets, reversibly."""
    for character, code in ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """What ``escape`` was given; the backslash comes last, since every code begins with one."""
    for character, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(character))
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """The last state of each message, from ``(conv_id, message, seq, kind, role, text)``.

    ``message`` orders the messages of a conversation.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit("message")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"),
                     F.coalesce("role", F.lit("")).alias("role"))
    log = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    starts = F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i))
    last = F.coalesce(F.array_max(starts), F.lit(0))
    return log.select("conv_id", "message", F.element_at("log", 1)["role"].alias("role"),
                      F.array_join(F.slice("log", last + 1, F.size("log"))["text"], "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss)``: each conversation as one text, and its loss mask.

    ``loss`` holds the start and the end, in code points, of every stretch to learn from.
    """
    head = F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END))
    turn = messages.select("conv_id", "message", head.alias("head"), escape(F.col("text")).alias("body"),
                           F.lit(TURN_END).alias("tail"), (F.col("role") == LEARNED_ROLE).alias("learned"))
    size = F.length(F.concat("head", "body", "tail"))
    end = F.sum(size).over(Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, 0))
    body_end = F.col("end") - len(TURN_END)
    placed = turn.withColumn("end", end).select("conv_id", F.struct(
        "message", F.concat("head", "body", "tail").alias("text"), "learned",
        F.struct((body_end - F.length("body")).alias("start"), body_end.alias("end")).alias("span")).alias("turn"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return whole.select("conv_id", F.array_join("turns.text", "").alias("formatted"),
                        F.filter("turns", lambda t: t["learned"])["span"].alias("loss"))


def read_back(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of role and text."""
    blocks = F.filter(F.split(formatted, TURN_END), lambda block: block != "")
    return F.transform(blocks, lambda block: F.struct(
        unescape(F.substring_index(F.substring(block, len(TURN_START) + 1, 2**31 - 1), ROLE_END, 1)).alias("role"),
        unescape(F.substring_index(block, ROLE_END, -1)).alias("text")))


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between its stretches."""
    own = F.transform(loss, lambda span: unescape(F.substr(
        formatted, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int"))))
    return F.array_join(own, "")


def events_of_turns(turns: DataFrame) -> DataFrame:
    """Stored turns ``(conv_id, turn, role, text)`` as a log in which every row is a message of its own.

    Rows with the same turn number stay apart, in order of role and text.
    """
    same = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    return turns.select("conv_id", F.struct("turn", F.row_number().over(same).alias("copy")).alias("message"),
                        F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Stored turns formatted, and what reads back from the result: turns, text under the loss mask, and sizes."""
    made = render(final_messages(events_of_turns(turns)))
    back = made.select("conv_id", read_back(F.col("formatted")).alias("turns"),
                       loss_text(F.col("formatted"), F.col("loss")).alias("learned"), "formatted")
    line = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def read_turns(spark: SparkSession, folder: str) -> DataFrame:
    """The stored turns of every conversation in ``folder``."""
    return read_table(spark, folder, "conversations", "conv_id", "turn", "role", "text")
