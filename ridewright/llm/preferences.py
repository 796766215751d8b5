"""Formatting of preference pairs: two conversations that part ways, one preferred to the other.

The turns that both begin with are rendered once, as the prompt. What follows becomes two masked
completions: lists of text segments, of which only what the assistant said is learnt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _turns(side: str) -> Column:
    """One side's turns in order."""
    said = F.when(F.col("side") == side, F.struct("turn", "role", "text"))
    return F.array_sort(F.collect_list(said)).alias(side)


def _segments(turn: Column) -> Column:
    learn = turn["role"] == "assistant"
    return F.array(
        F.struct(F.concat(F.lit(TURN_START), turn["role"], F.lit("\n")).alias("text"), F.lit(False).alias("learn")),
        F.struct(F.concat(turn["text"], F.lit(TURN_END)).alias("text"), learn.alias("learn")),
        F.struct(F.lit("\n").alias("text"), F.lit(False).alias("learn")),
    )


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """(conv_id, prompt_turns, prompt, chosen, rejected) for every conv_id on both sides.

    Both tables have conv_id, turn, role and text. ``chosen`` and ``rejected`` are arrays of (text,
    learn); joined to the prompt, their texts are the whole conversation. Conversations that never
    part have empty completions. A null role or text is empty; turns that repeat a number are ordered
    by role and text; turns without a conv_id belong to no pair. The markers of a turn's start and end
    are broken by a space where a text contains them, so no text can end its own turn.
    """

    def plain(column: str) -> Column:
        return F.replace(F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit("<|im_"), F.lit("< |im_")).alias(column)

    def side(turns: DataFrame, name: str) -> DataFrame:
        return turns.where("conv_id is not null").select("conv_id", F.lit(name).alias("side"), "turn", plain("role"), plain("text"))

    pairs = (
        side(chosen, "chosen")
        .union(side(rejected, "rejected"))
        .groupBy("conv_id")
        .agg(_turns("chosen"), _turns("rejected"))
        .where("size(chosen) > 0 and size(rejected) > 0")
    )
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    parted = F.filter(
        F.sequence(F.lit(0), shorter),
        lambda i: (i == shorter)
        | (F.get("chosen", i)["role"] != F.get("rejected", i)["role"])
        | (F.get("chosen", i)["text"] != F.get("rejected", i)["text"]),
    )
    pairs = pairs.withColumn("prompt_turns", F.get(parted, F.lit(0)))

    def completion(name: str) -> Column:
        rest = F.slice(name, F.col("prompt_turns") + 1, F.size(name))
        return F.flatten(F.transform(rest, _segments)).alias(name)

    shared = F.flatten(F.transform(F.slice("chosen", F.lit(1), F.col("prompt_turns")), _segments))
    prompt = F.array_join(F.transform(shared, lambda segment: segment["text"]), "")
    return pairs.select("conv_id", "prompt_turns", prompt.alias("prompt"), completion("chosen"), completion("rejected"))
