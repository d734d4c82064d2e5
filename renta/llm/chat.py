"""Conversations as training text whose turns can be read back exactly.

A turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``.  The parser takes every
``<|`` for the start of a control string.  Each turn is written as it is and
parsed again; where the result differs from the source, the turn is written
with a backslash put into every ``<|`` (and one more into what already looks
like that), which the parser takes out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _written(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(SEPARATOR), text, F.lit(END))


def _fields(formatted: Column) -> Column:
    """For each turn, what stands between its control strings: role, text and an empty end; other strings in it give more fields."""
    turns = F.slice(F.split(formatted, r"<\|im_start\|>"), F.lit(2), F.greatest(F.size(F.split(formatted, r"<\|im_start\|>")) - 1, F.lit(0)))
    return F.transform(turns, lambda turn: F.split(turn, r"<\|(?:im_sep\|>|im_end\|>)?"))


def parsed(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    return F.transform(_fields(formatted), lambda f: F.struct(unescaped(f[0]).alias("role"), unescaped(f[1]).alias("text")))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_mask`` per conversation, from rows of conv_id, turn, role and text.

    ``loss_mask`` has one entry per turn: the start (from 1) and length, within
    the turn's text as written, of what is trained on; the length is 0 for
    other roles.  Null roles and texts are empty.  Turns are ordered by turn,
    null first, and ties by role and text, so repeated rows stay repeated turns.
    Rows without a conv_id form one conversation.  Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    plain = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    same = (F.size(_fields(_written(F.col("role"), F.col("text")))) == 1) & (
        _fields(_written(F.col("role"), F.col("text")))[0] == F.array("role", "text", F.lit(""))) & (
        unescaped(F.col("role")) == F.col("role")) & (unescaped(F.col("text")) == F.col("text"))
    safe = plain.select("*", same.alias("same")).select(
        "conv_id", "turn", "role", "text", *[F.when(F.col("same"), F.col(c)).otherwise(escaped(F.col(c))).alias(f"safe_{c}") for c in ("role", "text")])
    trained = F.when(F.col("role") == trained_role, F.char_length("safe_text")).otherwise(0)
    entry = F.struct("turn", "role", "text", _written(F.col("safe_role"), F.col("safe_text")).alias("written"),
                     F.struct(F.lit(1).alias("start"), trained.alias("length")).alias("mask"))
    ordered = safe.groupBy("conv_id").agg(F.sort_array(F.collect_list(entry)).alias("turns"))
    return ordered.select("conv_id", F.array_join("turns.written", "").alias("formatted"), F.col("turns.mask").alias("loss_mask"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, read back from their text and mask.

    Per conversation: turns and the hash of all roles and texts, characters and
    hash of the text trained on, and characters of the formatted text.
    """
    read = formatted.select("conv_id", "formatted", parsed(F.col("formatted")).alias("turns"), F.zip_with(
        _fields(F.col("formatted")), "loss_mask", lambda f, m: unescaped(F.substring(f[1], m["start"], m["length"]))).alias("trained"))
    whole = read.select("*", F.array_join("trained", "").alias("loss"), F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("all"))
    return whole.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2("all", 256).alias("turns_sha256"),
                        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        F.char_length("formatted").cast("long").alias("formatted_chars"))
