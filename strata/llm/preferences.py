"""Formatting preference pairs for training: one shared prompt and two masked completions.

The longest common turn prefix of the chosen and the rejected conversation is rendered once as
the prompt. What follows is rendered per side as segments; only what an assistant says is
marked for training. Everything is a row-local expression: no shuffle and no Python.

Defined results: a NULL conversation has no turns, a NULL role or text is empty; equal
conversations are all prompt, with empty completions; NULL turns are left out; columns other
than the two conversations are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
TURN_START, TURN_END = "<|{}|>\n", "<|end|>\n"


def _clean(turns: Column) -> Column:
    """Turns without NULLs, so that equal turns compare as equal."""
    given = F.filter(F.coalesce(turns, F.array().cast("array<struct<role:string,text:string>>")), lambda t: t.isNotNull())
    return F.transform(given, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"),
                                                 F.coalesce(t["text"], F.lit("")).alias("text")))


def _head(turn: Column) -> Column:
    before, after = TURN_START.split("{}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def render_prompt(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(TURN_END))), "")


def render_completion(turns: Column) -> Column:
    """array<struct<text, trained>>: the header of each turn, then what it says with its end mark."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_head(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(t["text"], F.lit(TURN_END)).alias("text"), (t["role"] == TRAINED_ROLE).alias("trained")))))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` with ``common_turns``, ``prompt``, and both conversations replaced by their masked completions.

    Both columns are array<struct<role, text>>, in order of their turns.
    """
    cleaned = pairs.withColumns({chosen: _clean(F.col(chosen)), rejected: _clean(F.col(rejected))})
    same = F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b))
    first_difference = F.array_position(same, False)
    shared = F.when(first_difference > 0, first_difference - 1).otherwise(F.size(chosen)).cast("int")
    rest = {side: render_completion(F.slice(side, F.col("common_turns") + 1, F.greatest(F.size(side), F.lit(1))))
            for side in (chosen, rejected)}
    return (cleaned.withColumn("common_turns", shared)
            .withColumns({"prompt": render_prompt(F.slice(chosen, 1, F.col("common_turns"))), **rest}))
