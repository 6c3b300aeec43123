"""Chat formatting from event logs.

A log holds what happened in conversations: pieces of a message as they were streamed, edits and
regenerations. Events are gathered per message and folded in order of their sequence number:
an edit or regeneration replaces what stood before, a delta is added to it. The final messages
of a conversation are put in order and rendered to one training text, with a loss mask that
covers what the assistant said.

The template marks turns by control strings. Where a text holds such a string itself, a
backslash parts its first two characters, and reading takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.llm.words import let

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """The text with ``<|`` written as ``<\\|``, and ``<\\`` as ``<\\\\``."""
    return F.regexp_replace(text, r"<([|\\])", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\([|\\])", "<$1")


def escaped_role(role: Column) -> Column:
    """Like ``escaped``, and a line break, which would end the role, as ``<\\n``."""
    return F.replace(escaped(role), F.lit("\n"), F.lit("<\\n"))


def unescaped_role(role: Column) -> Column:
    # A doubled backslash is not followed by n, so the two forms do not meet.
    return unescaped(F.regexp_replace(role, r"<\\n", "\n"))


def messages_of(events: DataFrame) -> DataFrame:
    """``(conv_id, message, role, text)``: final messages of ``(conv_id, message, seq, kind, role, text)``.

    ``kind`` is ``delta``, ``edit`` or ``regenerate``; null counts as ``edit``. Events with equal
    sequence numbers are taken in order of kind and text. The role is that of the first event.
    Null texts and roles are empty.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit("edit")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"),
                     F.coalesce("role", F.lit("")).alias("role"))
    log = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))
    begin = F.array_max(F.transform("log", lambda e, i: F.when(e.kind == "delta", 1).otherwise(i + 1)))
    final = F.array_join(F.transform(F.slice("log", begin, F.size("log")), lambda e: e.text), "")
    return log.select("conv_id", "message", F.get("log", F.lit(0)).role.alias("role"), final.alias("text"))


def formatted(messages: DataFrame) -> DataFrame:
    """``(conv_id, formatted, mask)``: one training text per conversation.

    ``mask`` has an entry for each message in the text: how many characters come before its
    content, how many of the content are learned (none unless the assistant speaks), and how
    many follow up to the next message.
    """
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("message", "role", "text"))).alias("turns"))
    parts = F.transform("turns", lambda t: F.struct(F.concat(F.lit(START), escaped_role(t.role), F.lit("\n")).alias("head"),
                                                    escaped(t.text).alias("body"), (t.role == LEARNED_ROLE).alias("learned")))
    rows = turns.select("conv_id", parts.alias("parts"))
    learned = lambda p: F.when(p.learned, F.length(p.body)).otherwise(0)
    return rows.select(
        "conv_id", F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p.body, F.lit(END))), "").alias("formatted"),
        F.transform("parts", lambda p: F.struct(F.length(p["head"]).alias("skip"), learned(p).alias("learn"),
                                                (F.length(p.body) - learned(p) + len(END)).alias("rest"))).alias("mask"))


def read_back(texts: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)`` from formatted texts.

    Roles and texts are parsed from the training text alone; what is learned is cut out by the
    mask. Both are unescaped before they are digested.
    """
    pieces = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, 1 << 30)

    def turn(piece: Column) -> Column:
        def of(role: Column) -> Column:
            text = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(END))
            return F.concat(unescaped_role(role), F.lit("\n"), unescaped(text), F.lit("\n"))
        return let(F.substring_index(piece, "\n", 1), of)

    cut = F.zip_with("pieces", "mask", lambda p, m: unescaped(F.substring(p, m.skip - len(START) + 1, m.learn)))
    found = texts.select("conv_id", "mask", pieces.alias("pieces"), F.length("formatted").alias("formatted_chars")).select(
        "conv_id", "formatted_chars", F.size("pieces").alias("n_turns"),
        F.array_join(F.transform("pieces", turn), "").alias("turns"), F.array_join(cut, "").alias("loss"))
    return found.select("conv_id", F.col("n_turns").cast("long").alias("n_turns"), F.sha2("turns", 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        F.col("formatted_chars").cast("long").alias("formatted_chars"))


def turn_events(conversations: DataFrame) -> DataFrame:
    """Events of finished turns: each row of ``(conv_id, turn, role, text)`` is one whole message.

    Rows that share a conversation and turn number all stay, in order of role and text.
    """
    same = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    return conversations.select("conv_id", F.struct("turn", F.row_number().over(same).alias("n")).alias("message"),
                                F.lit(0).alias("seq"), F.lit("edit").alias("kind"), "role", "text")
