"""Chat formatting: conversations as marked text with a loss mask, readable back without loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>\n"
#: Openings of control strings, of this template and of others that a tokenizer may know:
#: <|...|>, <s>, </s>, <<SYS>>, [INST], [/INST].
_CONTROL = r"(?=\||s>|/s>|<SYS>>|<\\*/SYS>>|/?INST\])"


def escaped(text: Column) -> Column:
    """`text` with a backslash put into every control string. Those with one already get another."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text", learned: str = "assistant") -> DataFrame:
    """(conv_id, pieces): the formatted text of each conversation in pieces (text, loss).

    Turns are sorted by `turn`, then role and text, nulls first. Adjacent turns of one role
    share a header and stay apart by a mark, so each can be read back. Only texts of the
    role `learned` are under the loss mask, without their marks. A null text or role counts
    as empty. `rendered` joins the pieces. A conversation is one row of the result and has
    to fit a task, as any single text has.
    """
    collected = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text")))).alias("turns"))

    def pieces(this: Column, i: Column) -> Column:
        same = lambda j: F.coalesce(F.get("turns", j)["role"] == this["role"], F.lit(False))
        head = F.when(same(i - 1), F.lit(NEXT)).otherwise(F.concat(F.lit(TURN), escaped(this["role"]), F.lit(TEXT)))
        tail = F.when(same(i + 1), F.lit("")).otherwise(F.lit(END))
        part = lambda piece, loss: F.struct(piece.alias("text"), loss.alias("loss"))
        return F.array(part(head, F.lit(False)), part(escaped(this["text"]), this["role"] == learned),
                       part(tail, F.lit(False)))

    return collected.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("pieces"))


def rendered(pieces: Column) -> Column:
    """The formatted conversation as one string."""
    return F.array_join(F.transform(pieces, lambda piece: piece["text"]), "")


def loss_text(pieces: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(pieces, lambda piece: piece["loss"]),
                                    lambda piece: unescaped(piece["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    def of_header(block: Column) -> Column:
        header = F.substring_index(block, TEXT, 1)
        body = F.substring(block, F.length(header) + len(TEXT) + 1,
                           F.length(block) - F.length(header) - len(TEXT) - len(END))
        return F.transform(F.split(body, r"<\|next\|>", -1), lambda text: F.struct(
            unescaped(header).alias("role"), unescaped(text).alias("text")))

    blocks = F.split(formatted, r"<\|turn\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0))), of_header))
