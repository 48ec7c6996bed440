"""Format conversations for training, with typed content parts and a loss mask.

A turn is ``<|im_start|>role<|im_sep|>content<|im_end|>``.  Content is a list of
typed parts.  Text parts become escaped text; image, audio and document parts
become placeholders such as ``<|image|>``, whose attachments are listed in the
same order with the tokens that they expand to.

Escaping puts one backslash between every ``<`` and ``|`` of a text, however
many are there already, so no text can hold a control string, and removing one
restores it exactly.  All of it is built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Tokens that one unit of an attachment takes: an image tile, a second of audio, a page of a document.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 600}
PART = "struct<kind:string,text:string,reference:string,units:double>"


def escape(text: Column) -> Column:
    """The text without any control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_parts(text: Column) -> Column:
    """Plain text as a list with one text part; null is empty text."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("reference"), F.lit(None).cast("double").alias("units")))


def visit(part: Column, unit_tokens: Mapping[str, int] = UNIT_TOKENS) -> Column:
    """What a part leaves in the text, and its attachment (null for a text part).

    A part of a kind that is neither text nor known, null included, stops the
    job: content must not vanish unseen.
    """
    def attachment(kind: str, tokens: int) -> Column:
        taken = F.ceil(F.greatest(F.coalesce(part["units"], F.lit(1.0)), F.lit(0.0)) * tokens).cast("long")
        return F.struct(F.lit(f"<|{kind}|>").alias("content"),
                        F.struct(F.lit(kind).alias("kind"), part["reference"].alias("reference"), taken.alias("tokens")).alias("attachment"))

    visited = F.when(part["kind"] == "text", F.struct(escape(F.coalesce(part["text"], F.lit(""))).alias("content"), F.lit(None)
                                                      .cast("struct<kind:string,reference:string,tokens:bigint>").alias("attachment")))
    for kind, tokens in unit_tokens.items():
        visited = visited.when(part["kind"] == kind, attachment(kind, tokens))
    return visited.otherwise(F.raise_error(F.concat(F.lit("no such kind of content part: "), F.coalesce(part["kind"], F.lit("null")))))


def join_texts(parts: Column) -> Column:
    """The parts with neighbouring text parts made one, so that no control string can be split between two."""
    def add(done: Column, part: Column) -> Column:
        last = F.element_at(done, F.when(F.size(done) > 0, F.lit(-1)).otherwise(F.lit(None).cast("int")))
        joined = F.struct(part["kind"].alias("kind"), F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(part["text"], F.lit(""))).alias("text"),
                          part["reference"].alias("reference"), part["units"].alias("units"))
        return F.when((last["kind"] == "text") & (part["kind"] == "text"), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))) \
            .otherwise(F.concat(done, F.array(part)))

    return F.when(F.size(parts) > 1, F.aggregate(parts, F.array().cast(f"array<{PART}>"), add)).otherwise(parts)


def format_chats(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART``).

    - ``formatted``: the whole conversation.
    - ``segments``: the same text in pieces ``(text, learned)``; ``learned`` is
      the loss mask, true for the content of ``learned_role`` turns alone.
    - ``attachments``: ``(kind, reference, tokens)`` in the order of the placeholders.
    - ``expanded_tokens``: the tokens of all attachments.

    Turns come in order of ``turn`` (null first), equal ones by role and
    content, and repeated rows stay repeated.  A null role is an empty one, and
    null or empty parts are empty content.  One conversation is one row and is
    put together in one task.  Other columns are ignored, and an empty table
    gives an empty result.
    """
    visited = F.transform(join_texts(F.coalesce("parts", F.array().cast(f"array<{PART}>"))), lambda part: visit(part))
    turns = messages.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), visited.alias("parts")).alias("message"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("message")).alias("messages"))

    def pieces(message: Column) -> Column:
        piece = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
        return F.array(piece(F.concat(F.lit(START), escape(message["role"]), F.lit(SEPARATOR)), F.lit(False)),
                       piece(F.array_join(message["parts"]["content"], ""), message["role"] == learned_role),
                       piece(F.lit(END), F.lit(False)))

    attached = F.filter(F.flatten(F.transform("messages", lambda m: m["parts"]["attachment"])), lambda a: a.isNotNull())
    return ordered.select("conv_id", F.flatten(F.transform("messages", pieces)).alias("segments"), attached.alias("attachments")) \
        .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments", "attachments",
                F.aggregate("attachments", F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("expanded_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``, unescaped; placeholders stay."""
    turns = F.split(formatted, r"<\|im_end\|>")
    body = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.substring(t, len(START) + 1, 1 << 30))
    return F.transform(body, lambda t: F.struct(unescape(F.substring_index(t, SEPARATOR, 1)).alias("role"),
                                                unescape(F.substring_index(t, SEPARATOR, -1)).alias("text")))


def digests(chats: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what is read back from formatted conversations: all turns, and the text under the mask."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescape(s["text"])), "")
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
