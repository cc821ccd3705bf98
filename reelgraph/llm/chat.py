"""Chat transcripts from event logs, rendered with a reversible template.

A log holds what happened to each message of a conversation: streamed deltas,
edits, regenerations. Folding it gives the final messages; rendering marks every
turn with control strings and escapes those that occur inside a text, so the
messages and the loss mask can be read back from the rendered text alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|start|>", "<|message|>", "<|end|>"
#: Strings that this template or common tokenizers read as commands.
CONTROL = (START, BODY, END, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: Events that append to a message; the others replace what it held before.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of control strings, and before backslashes."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for word in CONTROL:
        text = F.replace(text, F.lit(word), F.lit(word[0] + "\\" + word[1:]))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of each conversation, as ``(conv_id, messages)``.

    ``events``: ``conv_id, message, seq, kind, role, text``. A message's text is
    its last edit or regeneration and the deltas after it, in order of ``seq``;
    its role is the last one given (none: the empty string). Messages are in
    order of ``message``; null texts add nothing; a null ``kind`` is a delta and
    a null ``conv_id`` a conversation of its own. Events equal in ``seq`` follow
    the order of kind, role and text, so repeated rows have a fixed place.
    """
    replaces = F.coalesce(F.col("kind"), F.lit(DELTA)).isin(EDIT, REGENERATE)
    event = F.struct("seq", "kind", "role", "text")
    grouped = (
        events.select("conv_id", "message", event.alias("e"), F.when(replaces, event).alias("replacing"))
        .repartition("conv_id")  # serves both groupings
        .groupBy("conv_id", "message")
        .agg(F.max("replacing").alias("base"), F.array_sort(F.collect_list("e")).alias("log"))
    )
    live = F.when(F.col("base").isNull(), F.col("log")).otherwise(F.filter("log", lambda e: e >= F.col("base")))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    message = F.struct(
        "message",
        F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
    )
    return grouped.select("conv_id", message.alias("m")).groupBy("conv_id").agg(F.array_sort(F.collect_list("m")).alias("messages"))


def render(conversations: DataFrame) -> DataFrame:
    """Add ``formatted``: every turn as start, role, body mark, text and end mark."""
    turn = lambda m: F.concat(F.lit(START), escape(m["role"]), F.lit(BODY), escape(m["text"]), F.lit(END))
    return conversations.withColumn("formatted", F.array_join(F.transform("messages", turn), ""))


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse ``formatted`` into ``turns``: role, text and ``start``/``length`` of the
    escaped text within it, in characters. The text of the assistant's turns is what
    a training loss counts."""
    head, mark, tail = len(START), len(BODY), len(END)
    parts = F.filter(F.split("formatted", r"<\|end\|>"), lambda p: p != "")
    cut = F.transform(parts, lambda p: F.struct(p.alias("p"), F.instr(p, BODY).alias("at")))
    spans = F.transform(
        cut,
        lambda c: F.struct(
            unescape(F.substring(c["p"], F.lit(head + 1), c["at"] - (head + 1))).alias("role"),
            F.substring(c["p"], c["at"] + mark, F.length(c["p"])).alias("raw"),
        ),
    )
    turns = F.transform(spans, lambda s: F.struct(s["role"].alias("role"), unescape(s["raw"]).alias("text"), F.length(s["raw"]).alias("length")))
    return formatted.withColumn("turns", turns)


def format_chats(events: DataFrame) -> DataFrame:
    """Fold, render and read back: ``(conv_id, formatted, turns)``."""
    return read_back(render(fold_events(events)).drop("messages"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests of what was read back from each rendered conversation."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"])
    return chats.withColumn("_loss", F.array_join(loss, "")).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("bigint").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def rows_as_events(conversations: DataFrame) -> DataFrame:
    """A table of finished turns as a log: each row is one delta of its own message.

    Rows that share a turn, repeated ones too, are separate messages, ordered by
    role and then by a hash of their text.
    """
    place = F.struct("turn", "role", F.xxhash64("text").alias("hash"), F.monotonically_increasing_id().alias("row"))
    return conversations.select(
        "conv_id",
        place.alias("message"),
        F.lit(0).alias("seq"),
        F.lit(DELTA).alias("kind"),
        "role",
        "text",
    )
