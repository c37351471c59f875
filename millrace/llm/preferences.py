"""Preference pairs for chat models: one prompt, a chosen and a rejected completion.

The turns that both conversations begin with are rendered once, as the prompt. What follows is
rendered for each, in segments that say whether the model learns from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: What stands before a turn's text, around its role, and after it.
OPEN, BREAK, CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"


def turns(side: str) -> Column:
    """The ordered turns of one side of a group."""
    turn = F.struct(F.col("turn").cast("long"), "role", "text")
    return F.array_sort(F.collect_list(F.when(F.col("side") == side, turn)))


def segments(rest: Column) -> Column:
    """Two segments a turn: its head, and its text with the end mark, learned from the assistant."""
    return F.flatten(F.transform(rest, lambda x: F.array(
        F.struct(head(x).alias("text"), F.lit(False).alias("learned")),
        F.struct(F.concat(F.coalesce(x["text"], F.lit("")), F.lit(CLOSE)).alias("text"),
                 x["role"].eqNullSafe("assistant").alias("learned")))))


def head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), F.coalesce(turn["role"], F.lit("")), F.lit(BREAK))


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``shared_turns``, ``prompt``, ``chosen``, ``rejected``.

    Both frames have one row per turn (``conv_id``, ``turn``, ``role``, ``text``) and are matched by
    ``conv_id``. Turns are the same if role and text are, nulls included. A null role or text is
    rendered empty. A side that is missing, or ends with the prompt, has no segments; turns without
    ``conv_id`` belong to no conversation and are left out. Turns with equal numbers stand in the
    order of their role and text.
    """
    columns = ["conv_id", "turn", "role", "text"]
    both = (chosen.select(*columns, F.lit("chosen").alias("side"))
            .unionByName(rejected.select(*columns, F.lit("rejected").alias("side"))).where("conv_id is not null"))
    pairs = both.groupBy("conv_id").agg(turns("chosen").alias("c"), turns("rejected").alias("r"))
    least = F.least(F.size("c"), F.size("r"))
    same = F.zip_with(F.slice("c", F.lit(1), least), F.slice("r", F.lit(1), least),
                      lambda x, y: x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]))
    differs = F.array_position(same, False).cast("int")
    pairs = pairs.withColumn("shared_turns", F.when(differs > 0, differs - 1).otherwise(least))
    rest = lambda name: segments(F.slice(name, F.col("shared_turns") + 1, F.size(name)))
    prompt = F.transform(F.slice("c", F.lit(1), F.col("shared_turns")),
                         lambda x: F.concat(head(x), F.coalesce(x["text"], F.lit("")), F.lit(CLOSE)))
    return pairs.select("conv_id", "shared_turns", F.array_join(prompt, "").alias("prompt"),
                        rest("c").alias("chosen"), rest("r").alias("rejected"))
