"""Chat messages with typed content parts, formatted into one training text per conversation.

A message is a list of parts: text, image, audio or document.  Its parts are
visited in order; text goes into the output, every other part becomes a
placeholder, and the list of attachments says what each placeholder stands for
and how many tokens the model will see in its place.

Turns are marked as ``<|turn|>role<|text|>...<|end|>``.  Control strings inside
a text get a backslash after their first bracket (and one that has backslashes
there gets one more), so that none is left and reading takes exactly one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the bracket in control strings of this and other common templates.
_CONTROL = r"(?=\||/?s>|/?INST\])"
PART_TYPE = "struct<type: string, text: string, ref: string, size: double>"
#: Tokens for each unit of ``size``: pixels of an image, seconds of audio, pages of a document.
TOKENS_PER_UNIT = {"image": 1 / 784, "audio": 25.0, "document": 600.0}


def escaped(text: Column) -> Column:
    """``text`` without control strings; ``unescaped`` gives it back."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _CONTROL, "$1$2")


def text_part(text: Column) -> Column:
    """The parts of a message that has only a text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("size"))).cast(f"array<{PART_TYPE}>")


def _shown(parts: Column) -> Column:
    """The parts as one text.  A part of an unknown or null type adds its text, if it has one.

    Adjacent texts are joined before they are escaped, since together they may
    form a control string.
    """
    def step(shown: Column, part: Column) -> Column:
        closed = F.concat(shown["closed"], escaped(shown["open"]), F.lit("<|"), part["type"], F.lit("|>"))
        more = F.concat(shown["open"], F.coalesce(part["text"], F.lit("")))
        media = F.coalesce(part["type"].isin(*TOKENS_PER_UNIT), F.lit(False))
        return F.struct(F.when(media, closed).otherwise(shown["closed"]).alias("closed"), F.when(media, F.lit("")).otherwise(more).alias("open"))

    start = F.struct(F.lit("").alias("closed"), F.lit("").alias("open"))
    return F.aggregate(parts, start, step, lambda shown: F.concat(shown["closed"], escaped(shown["open"])))


def _attachment(part: Column) -> Column:
    """Reference and token count of one part; at least one token."""
    tokens = F.lit(None).cast("double")
    for kind, per_unit in TOKENS_PER_UNIT.items():
        tokens = F.when(part["type"] == kind, F.coalesce(part["size"], F.lit(0.0)) * per_unit).otherwise(tokens)
    return F.struct(part["type"].alias("type"), part["ref"].alias("ref"),
                    F.greatest(F.lit(1), F.ceil(tokens)).cast("long").alias("tokens"))


def formatted(messages: DataFrame) -> DataFrame:
    """One row per conversation from (conv_id, turn, role, parts) rows.

    Columns: conv_id; formatted; loss_spans, the places of assistant texts in it
    (start from 1 and length, in characters); attachments in the order of their
    placeholders; attachment_tokens, what the placeholders expand to.  Null
    roles and texts are empty, and messages without parts keep their turn.
    Repeated and null turn numbers are put in order of role and text, nulls
    first; a null conv_id is one conversation.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>"))
    media = F.filter(parts, lambda p: p["type"].isin(*TOKENS_PER_UNIT))
    turns = messages.select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                            _shown(parts).alias("text"),
                            F.transform(media, _attachment).alias("attachments")).alias("message"))
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("message")).alias("messages"))
    head = lambda m: F.concat(F.lit(TURN), escaped(m["role"]), F.lit(TEXT))
    pieces = F.transform("messages", lambda m: F.concat(head(m), m["text"], F.lit(END)))
    # Each step carries the end of the text so far and the spans found.
    start = F.struct(F.lit(1).cast("long").alias("at"), F.array().cast("array<struct<start: long, length: long>>").alias("spans"))
    step = lambda s, m: F.struct(
        (s["at"] + F.length(head(m)) + F.length(m["text"]) + len(END)).cast("long").alias("at"),
        F.when(m["role"] == "assistant", F.concat(s["spans"], F.array(F.struct(
            (s["at"] + F.length(head(m))).cast("long").alias("start"), F.length(m["text"]).cast("long").alias("length")))))
        .otherwise(s["spans"]).alias("spans"))
    attachments = F.flatten(F.transform("messages", lambda m: m["attachments"]))
    return rows.select(
        "conv_id", F.array_join(pieces, "").alias("formatted"),
        F.aggregate("messages", start, step)["spans"].alias("loss_spans"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def turns_of(formatted: Column) -> Column:
    """Roles and texts read back from a formatted conversation; placeholders stay in the texts."""
    turns = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda t: t != "")
    halves = F.transform(turns, lambda t: F.split(F.substring(t, len(TURN) + 1, 2**31 - 1), r"<\|text\|>", 2))
    return F.transform(halves, lambda h: F.struct(unescaped(h[0]).alias("role"), unescaped(h[1]).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """The unescaped text under the loss mask, nothing between its parts."""
    own = F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"].cast("int"), s["length"].cast("int"))))
    return F.array_join(own, "")


def digests(conversations: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of (conv_id, turn, role, text) rows, as read back from their formatted texts."""
    rows = formatted(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = rows.select("conv_id", "formatted", turns_of(F.col("formatted")).alias("turns"),
                       loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), F.size("attachments").alias("n_attachments"),
                       "attachment_tokens")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "n_attachments", "attachment_tokens")
