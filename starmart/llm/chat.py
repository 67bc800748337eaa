"""Chat transcripts for training, rebuilt from event logs with DataFrame operations.

A conversation is a log of events: whole messages, streamed pieces of text, edits and
regenerations. Partitioned by conversation and ordered by sequence number, the log folds into the
messages that finally stood there, which are rendered with a template. Each turn reads::

    [INST] text</s>            a user's
    [/INST] text</s>           the assistant's, under the loss mask
    [ROLE name] text</s>       anybody else's

Where a text holds a control string itself, a backslash after its first character keeps the two
apart; removing one backslash after each ``[`` and ``<`` restores the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</s>"
CONTROL = r"([\[<])(?=\\|/s>|/?INST\]|ROLE )"
ESCAPED = r"([\[<])\\"


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, ESCAPED, "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Folds ``events`` (``conv_id, seq, kind, message, role, text``) into ``conv_id, message,
    role, text``.

    ``kind`` is ``message`` or ``edit`` (the text replaces what the message held), ``delta`` (the
    text is appended) or ``regenerate`` (the message starts anew with the text, and later messages
    written before that are dropped). A message has the role named last for it. Null texts are
    empty; events that tie on ``seq`` are taken in the order of their texts.
    """
    log = Window.partitionBy("conv_id").orderBy("message").rangeBetween(
        Window.unboundedPreceding, -1)
    own = Window.partitionBy("conv_id", "message")
    regenerated = F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).over(log)
    restarted = F.max(F.when(F.col("kind") != "delta", F.col("seq"))).over(own)
    standing = events.withColumn("dropped", regenerated).withColumn("restarted", restarted).where(
        F.coalesce(F.col("seq") > F.col("dropped"), F.lit(True))
        & F.coalesce(F.col("seq") >= F.col("restarted"), F.lit(True)))
    pieces = F.array_sort(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))))
    return standing.groupBy("conv_id", "message").agg(
        F.max(F.struct(F.col("role").isNotNull(), "seq", "role"))["role"].alias("role"),
        F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("text"))


def formatted_chats(messages: DataFrame) -> DataFrame:
    """Renders ``messages`` (``conv_id, message, role, text``) as one row per conversation:
    ``conv_id, formatted`` and ``loss_spans``, the places (``start`` from 0, ``length``) of the
    assistant's escaped texts in ``formatted``. A null role is written as an empty name."""
    role = F.coalesce("role", F.lit(""))
    header = F.when(role == "user", "[INST] ").when(role == "assistant", "[/INST] ").otherwise(
        F.concat(F.lit("[ROLE "), F.url_encode(role), F.lit("] ")))
    turns = messages.select("conv_id", "message", role.alias("role"), header.alias("header"),
                            escape(F.coalesce("text", F.lit(""))).alias("body"))
    turn = F.concat("header", "body", F.lit(END))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length(turn)).over(before), F.lit(0)) + F.length("header")
    masked = F.when(F.col("role") == "assistant", F.struct(
        start.alias("start"), F.length("body").cast("long").alias("length")))
    placed = turns.select("conv_id", "message", turn.alias("turn"), masked.alias("span"))
    ordered = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("message", "turn", "span"))).alias("turns"))
    spans = F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull())
    return ordered.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        spans.alias("loss_spans"))


def parsed_turns(formatted: Column) -> Column:
    """The turns in a formatted conversation as an array of ``role, text``."""
    parts = F.split(formatted, END)
    name = lambda t: F.url_decode(F.regexp_extract(t, r"^\[ROLE ([^\]]*)\]", 1))
    role = lambda t: F.when(t.startswith("[INST] "), "user").when(
        t.startswith("[/INST] "), "assistant").otherwise(name(t))
    text = lambda t: unescape(F.regexp_replace(t, r"^\[[^\]]*\] ", ""))
    return F.transform(F.slice(parts, 1, F.size(parts) - 1),
                       lambda t: F.struct(role(t).alias("role"), text(t).alias("text")))


def message_events(conversations: DataFrame) -> DataFrame:
    """Conversations stored as finished turns (``conv_id, turn, role, text``) as an event log.
    Every row is a message of its own, also where rows repeat or share a turn; those are ordered
    by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        "conv_id", F.row_number().over(order).alias("seq"), F.lit("message").alias("kind"),
        F.row_number().over(order).alias("message"), "role", "text")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats ``conversations`` and reads them back from the output: the number of turns, and
    sizes and digests of all turns and of the text under the loss mask."""
    chats = formatted_chats(final_messages(message_events(conversations)))
    newline = F.lit("\n")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], newline, t["text"], newline)), "")
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(
        F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    read = chats.select("conv_id", "formatted", parsed_turns(F.col("formatted")).alias("turns"),
                        loss.alias("loss"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
