"""Chat formatting: one training example for every assistant turn.

A turn is written ``<|im_start|>role<|im_sep|>text<|im_end|>``. An example holds
all turns before a reply as its context and then the reply, the only part that
counts towards the loss. Control strings inside texts get a backslash after
their first character, and one more if they have some already, so that reading
a text back restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, STOP = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What follows the first character of a control string of common chat templates.
CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2$3")


def training_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id``, ``example``, ``text``, ``loss_start``, ``loss_end``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored, null roles and texts count as empty, and equal turn numbers are put
    in order of role and text. Characters ``loss_start`` to ``loss_end`` (from 0,
    end excluded) of the text are trained on. Turns after the last reply, or a
    conversation without any, make one more example with nothing to train on,
    so that the output holds every turn. An example holds its conversation so
    far, which therefore has to fit a row.
    """
    written = F.concat(F.lit(START), escaped(F.col("role")), F.lit(SEPARATOR), escaped(F.col("text")), F.lit(STOP))
    reply = F.when(F.col("role") == "assistant", F.length(escaped(F.col("text")))).otherwise(-1)
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                                            written.alias("written"), reply.alias("reply")).alias("t"))
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    talks = talks.select("conv_id", F.col("turns.written").alias("written"), F.col("turns.reply").alias("replies"))
    examples = talks.select("conv_id", "written", F.posexplode("replies").alias("example", "reply"))
    examples = examples.where((F.col("reply") >= 0) | (F.col("example") == F.size("written") - 1))
    text = F.array_join(F.slice("written", F.lit(1), F.col("example") + 1), "")
    end = F.when(F.col("reply") >= 0, F.length("text") - len(STOP)).otherwise(0)
    return examples.select("conv_id", "example", "reply", text.alias("text")).select(
        "conv_id", "example", "text", (end - F.greatest("reply", F.lit(0))).alias("loss_start"), end.alias("loss_end"))


def read_back(examples: DataFrame) -> DataFrame:
    """Conversations as their examples hold them.

    Returns ``conv_id``, ``turns`` (role and text, unescaped), ``replies`` (the
    trained-on texts in order, unescaped) and ``formatted_chars`` over all examples.
    """
    loss = unescaped(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))
    talks = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"), F.sum(F.length("text").cast("long")).alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("example", loss.alias("text")))).alias("replies"))
    parts = F.filter(F.split("whole", r"<\|im_end\|>"), lambda part: part != "")
    turns = F.transform(parts, lambda part: F.struct(
        unescaped(F.substring_index(F.substring_index(part, SEPARATOR, 1), START, -1)).alias("role"),
        unescaped(F.substring_index(part, SEPARATOR, -1)).alias("text")))
    return talks.select("conv_id", turns.alias("turns"), F.col("replies.text").alias("replies"), "formatted_chars")


def format_digest(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what the examples hold, one row per conversation."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("replies", "")
    return read_back(training_examples(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
