"""Format conversations of typed content parts for supervised training.

A turn becomes ``<|turn|>role<|text|>content<|end|>``.  Control strings inside roles and texts
get a backslash behind their first character, and those that already hold some get one more, so
that the original comes back exactly.  Images, audio and documents become placeholders; their
references and the tokens that they expand to are listed beside the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"
PART_TYPE = "struct<type:string,text:string,ref:string,units:int>"
# Tokens that one unit expands to: an image tile, a second of audio, a document page.
UNIT_TOKENS = {"image": 256, "audio": 50, "document": 768}

# The first character of a control string, backslashes, and what follows in it.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def text_part(text: Column) -> Column:
    """A plain text as the only content part of its turn."""
    fields = (F.lit("text").alias("type"), text.alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("units"))
    return F.array(F.struct(*fields)).cast(f"array<{PART_TYPE}>")


def flatten_parts(parts: Column) -> Column:
    """Visit the content parts in order: texts are escaped, attachments leave a placeholder.

    Texts without an attachment between them are escaped as one, since a control string could
    begin in one and end in the next.  Parts of unknown type leave nothing.
    """

    def visit(seen: Column, part: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), part["type"], F.lit("|>"))
        attached = F.struct(F.concat(seen["done"], escape(seen["run"]), placeholder).alias("done"), F.lit("").alias("run"))
        read = F.struct(seen["done"].alias("done"), F.concat(seen["run"], F.coalesce(part["text"], F.lit(""))).alias("run"))
        return F.when(part["type"] == "text", read).when(part["type"].isin(*UNIT_TOKENS), attached).otherwise(seen)

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("run"))
    return F.aggregate(parts, start, visit, lambda seen: F.concat(seen["done"], escape(seen["run"])))


def attachments(parts: Column) -> Column:
    """Type, reference and expanded tokens of the parts that have a placeholder, in its order."""

    def entry(part: Column) -> Column:
        tokens = F.lit(0)
        for kind, each in UNIT_TOKENS.items():
            tokens = F.when(part["type"] == kind, F.coalesce(part["units"], F.lit(1)).cast("bigint") * each).otherwise(tokens)
        return F.struct(part["type"].alias("type"), part["ref"].alias("ref"), tokens.alias("n_tokens"))

    return F.transform(F.filter(parts, lambda p: p["type"].isin(*UNIT_TOKENS)), entry)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation, with its loss mask and attachments.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_TYPE``).
    Returns ``conv_id``, ``formatted``, ``loss_spans`` (the assistant's contents as ranges of
    code points) and ``attachments``.

    Turns are ordered by ``turn``, a missing number first; ties by role, then by content.
    Repeated rows are repeated turns.  A missing role or text counts as empty, missing
    ``parts`` as no content.  Rows without a ``conv_id`` form one conversation.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>"))
    role = F.coalesce("role", F.lit(""))
    shown = turns.select(
        "conv_id",
        F.struct(
            "turn",
            role.alias("role"),
            flatten_parts(parts).alias("content"),
            attachments(parts).alias("attachments"),
        ).alias("shown"),
    )
    framed = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"),
            t["content"].alias("content"),
            (t["role"] == TRAINED_ROLE).alias("trained"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def measure(seen: Column, turn: Column) -> Column:
        begin = seen["at"] + F.length(turn["head"])
        end = begin + F.length(turn["content"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(
            (end + len(END)).alias("at"),
            F.when(turn["trained"], F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"),
        )

    return (
        shown.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("shown")).alias("turns"))
        .withColumn("framed", framed)
        .select(
            "conv_id",
            F.array_join(F.transform("framed", lambda t: F.concat(t["head"], t["content"], F.lit(END))), "").alias("formatted"),
            F.aggregate("framed", start, measure)["spans"].alias("loss_spans"),
            F.flatten("turns.attachments").alias("attachments"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation as they were; placeholders stay as they stand."""
    pieces = F.filter(F.split(formatted, rf"\Q{END}\E"), lambda piece: piece != "")
    return F.transform(
        pieces,
        lambda piece: F.struct(
            unescape(F.substring(F.substring_index(piece, TEXT, 1), len(TURN) + 1, 2**31 - 1)).alias("role"),
            unescape(F.substring_index(piece, TEXT, -1)).alias("text"),
        ),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations and read turns and trained text back from the result.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of every turn, a line
    feed behind each), ``loss_chars`` and ``loss_sha256`` (the text under the loss mask),
    ``formatted_chars`` and the ``formatted`` text.
    """
    formatted = format_conversations(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    trained = F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["end"] - s["start"])))
    return (
        formatted.withColumns({"turns": read_turns(F.col("formatted")), "trained": F.array_join(trained, "")})
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias(
                "turns_sha256"
            ),
            F.length("trained").cast("bigint").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
            "formatted",
        )
    )
