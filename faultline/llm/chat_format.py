"""Chat transcripts from event logs, as training text with a loss mask.

A log holds what a chat service saw: text that streamed in pieces, edits, and answers generated anew.
Events are folded into the messages that finally stood, and these are rendered in one template. Control
strings of the template inside a message are escaped, so the transcript can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Control strings of the template. A message is "<|role|>", its escaped text, and "</s>"; the user's text
# also stands between "[INST] " and " [/INST]".
CONTROL = r"([\[<])(\\*)(/?INST\]|/?s>|\|)"
ESCAPED = r"([\[<])\\(\\*)(/?INST\]|/?s>|\|)"
END = "</s>"


def escape(text: Column) -> Column:
    """Text without control strings: each gets one backslash after its first character."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of escape."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages from an event log: columns conv_id, turn, role, text.

    `events` has conv_id, turn, seq, kind, role and text. In the order of seq, kind `delta` appends its
    text to the turn's message, while `edit` and `regenerate` put theirs in place of all that came
    before. The last role given to a turn holds. Null text counts as empty, an unknown or null kind as a
    delta. A repeated event (equal in all six columns) counts once. Turns without events don't exist.
    Groups are single turns, however long their conversation.
    """
    columns = ["conv_id", "turn", "seq", "kind", "role", "text"]
    logged = events.select(*columns[:-1], F.coalesce("text", F.lit("")).alias("text")).distinct()
    resets = F.coalesce(F.col("kind").isin("edit", "regenerate"), F.lit(False))
    event = F.struct("seq", F.struct("kind", "role", "text").alias("tie"), resets.alias("resets"), "role", "text")
    turns = logged.groupBy("conv_id", "turn").agg(F.array_sort(F.collect_list(event)).alias("log"))
    last_reset = F.expr("array_max(transform(log, (e, i) -> if(e.resets, i + 1, 1)))")
    standing = F.expr("slice(log, first, size(log))")
    roles = F.expr("filter(log, e -> e.role IS NOT NULL)")
    return turns.withColumn("first", last_reset).select(
        "conv_id",
        "turn",
        F.when(F.size(roles) > 0, F.element_at(roles, -1)["role"]).alias("role"),
        F.array_join(F.transform(standing, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, and spans, an array with one entry per message.

    `messages` has conv_id, turn, role and text. A span tells where the message (head) and its escaped text lie
    in `formatted` (start, and end exclusive, in characters) and whether the text counts for the loss, as only
    the assistant's texts do. Null roles become `unknown`, null texts are empty; messages that share a turn
    stand in the order of role and text. Messages are rendered before those of a conversation meet.
    """
    role = F.coalesce("role", F.lit("unknown"))
    is_user = role == "user"
    head = F.concat(F.lit("<|"), F.url_encode(role), F.lit("|>"), F.when(is_user, "[INST] ").otherwise(""))
    tail = F.concat(F.when(is_user, " [/INST]").otherwise(""), F.lit(END))
    pieces = messages.select("conv_id", "turn", (role == "assistant").alias("loss"), head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"), tail.alias("tail"))
    pieces = pieces.select("conv_id", "turn", "loss", F.length("head").alias("before"), F.length("body").alias("inside"), F.concat("head", "body", "tail").alias("piece"))
    so_far = Window.partitionBy("conv_id").orderBy("turn", "piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.sum(F.length("piece")).over(so_far) - F.length("piece") + F.col("before")
    ordered = F.array_sort(F.collect_list(F.struct("start", "before", "inside", "loss", "piece")))
    whole = pieces.withColumn("start", start).groupBy("conv_id").agg(ordered.alias("pieces"))
    return whole.select(
        "conv_id",
        F.array_join(F.col("pieces.piece"), "").alias("formatted"),
        F.transform("pieces", lambda p: F.struct((p["start"] - p["before"]).alias("head"), p["start"].alias("start"), (p["start"] + p["inside"]).alias("end"), p["loss"].alias("loss"))).alias("spans"),
    )


def read_messages(formatted: Column) -> Column:
    """The messages of a formatted conversation as an array of (role, text)."""
    pieces = F.split(formatted, END)
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda p: F.struct(
            F.url_decode(F.regexp_extract(p, r"^<\|(.*?)\|>", 1)).alias("role"),
            unescape(F.regexp_replace(p, r"^<\|.*?\|>(\[INST\] )?| \[/INST\]$", "")).alias("text"),
        ),
    )


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """What a consumer reads from rendered conversations, as counts and digests.

    Per conversation: conv_id, n_turns, turns_sha256 over role, newline, text, newline of every message,
    loss_chars and loss_sha256 of what the loss mask cuts out of `formatted`, and formatted_chars.
    """
    read = transcripts.withColumn("messages", read_messages(F.col("formatted")))
    # Each cut is made within its message: from the start of a long transcript it would take quadratic time.
    masked = F.filter(F.arrays_zip(F.split("formatted", END).alias("piece"), F.col("spans").alias("span")), lambda m: m["span"]["loss"])
    cut = lambda m: F.substr(m["piece"], (m["span"]["start"] - m["span"]["head"] + 1).cast("int"), (m["span"]["end"] - m["span"]["start"]).cast("int"))
    read = read.withColumn("learned", F.array_join(F.transform(masked, lambda m: unescape(cut(m))), ""))
    turns = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("messages").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
