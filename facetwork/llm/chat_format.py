"""Conversations as training text: a reversible chat template with a loss mask.

One conversation becomes one string.  Adjacent turns of one role share a block:

    <|im_start|>role<|im_sep|>text<|im_next|>text<|im_end|>\\n

Control strings inside roles and texts get a backslash after their first
character (`<|` becomes `<\\|`), one more if they already have some, so no text
can pass for a marker and every text can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
# What common chat templates treat as control: <|...|> markers, <s>, </s>, [INST], [/INST].
_CONTROL = r"(\||/?s>|/?INST\])"


def escape_control(text: Column) -> Column:
    """Add one backslash inside every control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2$3")


def unescape_control(text: Column) -> Column:
    """Undo escape_control."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2$3")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_runs) of every conversation in (conv_id, turn, role, text).

    `loss_runs` covers `formatted` from start to end as (chars, loss) runs; the
    runs with loss are the texts of `loss_role`, without markers.  Turns are in
    order of turn, then role and text where turn numbers repeat; turns without
    a number come first.  Null roles and texts count as empty, rows with a null
    conv_id form one conversation, repeated rows stay repeated turns, other
    columns are ignored, and an empty table gives an empty result.  A
    conversation must fit into one string.
    """
    clean = turns.select("conv_id", F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    ordered = clean.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("ts"))
    same = lambda i, step, role: F.coalesce(F.get("ts", i + step)["role"] == role, F.lit(False))
    parts = F.transform("ts", lambda t, i: F.struct(
        F.when(same(i, -1, t["role"]), F.lit(NEXT))
        .otherwise(F.concat(F.lit(START), escape_control(t["role"]), F.lit(SEP))).alias("open"),
        escape_control(t["text"]).alias("text"),
        F.when(same(i, 1, t["role"]), F.lit("")).otherwise(F.lit(END + "\n")).alias("close"),
        (t["role"] == loss_role).alias("loss")))
    run = lambda text, loss: F.struct(F.length(text).alias("chars"), loss.alias("loss"))
    return ordered.select("conv_id", parts.alias("parts")).select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: F.concat(p["open"], p["text"], p["close"])), "").alias("formatted"),
        F.flatten(F.transform("parts", lambda p: F.array(
            run(p["open"], F.lit(False)), run(p["text"], p["loss"]), run(p["close"], F.lit(False))))).alias("loss_runs"))


def parse_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, unescaped."""
    quoted = {m: m.replace("|", r"\|") for m in (SEP, NEXT, END)}
    blocks = F.filter(F.split(formatted, quoted[END] + "\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        halves = F.split(F.substr(block, F.lit(len(START) + 1)), quoted[SEP])
        return F.transform(F.split(halves[1], quoted[NEXT]), lambda text: F.struct(
            unescape_control(halves[0]).alias("role"), unescape_control(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def masked_texts(formatted: Column, loss_runs: Column) -> Column:
    """The unescaped texts under the loss mask, in order."""
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts"))
    read = F.aggregate(loss_runs, start, lambda acc, r: F.struct(
        (acc["at"] + r["chars"]).alias("at"),
        F.when(r["loss"], F.concat(acc["texts"], F.array(F.substr(formatted, acc["at"], r["chars"]))))
        .otherwise(acc["texts"]).alias("texts")))
    return F.transform(read["texts"], unescape_control)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read every formatted conversation back and digest its turns and its text under the loss mask."""
    read = formatted.select("conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"),
                            F.array_join(masked_texts(F.col("formatted"), F.col("loss_runs")), "").alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
