"""Training text from conversation turns, by Spark expressions alone.

A conversation's turns are collected as structs, sorted, and runs of the same
role merged into one block:

    <|im_start|>ROLE
    TEXT<|im_sep|>TEXT<|im_end|>

`<|im_sep|>` stands between the merged turns of a block, so no turn boundary is
lost. Inside roles and texts a backslash is put into every `<|` (and one more
into `<\\|`, and so on), so a text can hold control strings without being taken
for one, and reading back gives exactly the texts that went in.

Null texts and roles count as empty. Turns with the same number follow each
other by role and text; turns without a number come first. Rows without a
conversation id form a conversation of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.sources.tables import table_path

START, SEPARATOR, END, BREAK = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|im_break|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: `formatted`, and `segments` whose texts joined give it.

    A segment's `loss` is true where it is a text of the role `learn`, which is
    what a model is trained to produce.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        before = F.get("turns", i - 1)["role"]
        after = F.get("turns", i + 1)["role"]
        role = F.replace(escape(t["role"]), F.lit("\n"), F.lit(BREAK))
        head = F.when(before.eqNullSafe(t["role"]), F.lit(SEPARATOR)).otherwise(F.concat(F.lit(START), role, F.lit("\n")))
        tail = F.when(after.eqNullSafe(t["role"]), F.lit("")).otherwise(F.lit(END + "\n"))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(head, F.lit(False)), part(escape(t["text"]), t["role"] == learn), part(tail, F.lit(False)))

    segments = grouped.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
    return segments.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)

    def turns(block: Column) -> Column:
        role = unescape(F.replace(F.substring_index(block, "\n", 1), F.lit(BREAK), F.lit("\n")))
        body = F.substring_index(F.substring(block, F.locate("\n", block) + 1, F.lit(2**31 - 1)), END, 1)
        return F.transform(F.split(body, r"<\|im_sep\|>"), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each by what reading the result back gives."""
    text = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = format_conversations(turns).select("conv_id", read_turns(F.col("formatted")).alias("turns"), text.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
