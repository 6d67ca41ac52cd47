"""Conversations as training text with a loss mask, written and read back with Spark expressions.

A conversation becomes a row of blocks ``<|turn|>role<|text|>...<|end|>``. Adjacent turns of one role
share a block, with ``<|next|>`` between their texts. Strings that a tokenizer may take for control
tokens get a backslash after their first character wherever they stand in a text, so the markers
above are unambiguous, and removing that backslash gives the text back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
# <|name|>, <s>, </s>, [INST] and [/INST], with any number of backslashes after the first character.
# No such string holds a second "<" or "[", so two of them never overlap.
_TAIL = r"(\|[a-z_]+\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAIL, "$1$2$3")


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _block(turns: Column, loss_role: str) -> Column:
    """The segments of adjacent turns that share a role."""
    role, unmasked = turns[0]["role"], F.lit(False)
    texts = F.flatten(
        F.transform(
            turns,
            lambda t, i: F.array(
                _segment(F.when(i == 0, F.concat(F.lit(TURN), escape(role), F.lit(TEXT))).otherwise(NEXT), unmasked),
                _segment(escape(t["text"]), t["role"] == loss_role),
            ),
        )
    )
    return F.concat(texts, F.array(_segment(F.lit(END), unmasked)))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted text, and its segments with their loss flag.

    ``turns`` has conv_id, turn, role and text. Turns are put in order of turn, then role, then
    text, nulls first, so ties and repeated rows give the same output each time; every row is kept.
    A null role or text is empty. Rows without a conv_id form one conversation. The segments laid end to end are
    the formatted text; ``loss`` marks the texts of ``loss_role`` alone. Other columns are not read.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = turns.select("conv_id", F.struct("turn", empty("role").alias("role"), empty("text").alias("text")).alias("t"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    places = F.sequence(F.lit(0), F.size("turns") - 1)
    opens = F.filter(places, lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    marked = sorted_turns.withColumn("opens", opens)
    until = lambda k: F.coalesce(F.get("opens", k + 1), F.size("turns"))
    blocks = F.transform("opens", lambda i, k: _block(F.slice("turns", i + 1, until(k) - i), loss_role))
    segments = marked.select("conv_id", F.flatten(blocks).alias("segments"))
    return segments.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    literal = lambda marker: marker.replace("|", r"\|")
    blocks = F.filter(F.split(formatted, literal(TURN)), lambda b: b != "")
    named = F.transform(blocks, lambda b: F.split(b, literal(TEXT)))
    return F.flatten(
        F.transform(
            named,
            lambda b: F.transform(
                F.split(F.substring_index(b[1], END, 1), literal(NEXT)),
                lambda t: F.struct(unescape(b[0]).alias("role"), unescape(t).alias("text")),
            ),
        )
    )


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back from the output, and return counts and digests of what was read."""
    out = format_conversations(turns)
    read = out.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), F.length("formatted").cast("bigint").alias("formatted_chars"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    sha = lambda c: F.sha2(c.cast("binary"), 256)
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), sha(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), sha(F.col("learned")).alias("loss_sha256"), "formatted_chars",
    )
