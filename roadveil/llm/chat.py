"""Chat conversations as training text, written and read back with Spark expressions only."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"
#: Control strings of common chat templates after their first character, which is ``<`` or ``[``.
CONTROL = r"(\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>)"
TRAINED = "assistant"


def escape(text: Column) -> Column:
    """Add a backslash after the first character of every control string, so that none is left."""
    return F.regexp_replace(text, r"(<|\[)(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Take the added backslashes out again."""
    return F.regexp_replace(text, r"(<|\[)\\(\\*)" + CONTROL, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, segments)`` for each conversation in ``turns (conv_id, turn, role, text)``.

    The texts of the segments make up the training text.  ``loss`` marks what a
    model is trained on: the assistant's texts, without any markup.  Adjacent
    turns of one role share a header and are parted by a mark of their own.

    Turns are sorted by number, then role, then text, nulls first; repeated
    rows stay.  A null text or role counts as empty.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def segments(turn: Column, i: Column) -> Column:
        other = lambda step: F.get("turns", i + step)["role"]
        first, last = ~other(-1).eqNullSafe(turn["role"]), ~other(1).eqNullSafe(turn["role"])
        head = F.when(first, F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n"))).otherwise(NEXT)
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            part(head, F.lit(False)), part(escape(turn["text"]), turn["role"] == TRAINED), part(F.when(last, END + "\n").otherwise(""), F.lit(False))
        )

    return sorted_turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation, as they were before formatting."""

    def block(b: Column) -> Column:
        head = F.substring_index(b, "\n", 1)
        role = F.url_decode(F.substr(head, F.lit(len(START) + 1)))
        body = F.substr(b, F.length(head) + 2)
        return F.transform(F.split(body, re.escape(NEXT)), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.filter(F.split(text, re.escape(END) + "\n"), lambda b: b != "")
    return F.flatten(F.transform(blocks, block))
