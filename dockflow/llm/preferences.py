"""Preference pairs for training: one prompt, two completions.

A chosen and a rejected conversation usually begin alike.  Their longest common prefix of
turns is rendered once as the prompt; what follows in each becomes a completion.  Only the
assistant's words in a completion are to be learned, so each completion comes with the
spans that stay unmasked.  Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "<|{}|>\n{}<|end|>\n"
LEARNED_ROLE = "assistant"


def conversations_of(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation with ``turns``, an array of role and text ordered by turn number.

    Rows repeated exactly count once; rows without a turn number come first; a missing
    role counts as ``user`` and a missing text as empty.
    """
    ordered = F.array_sort(F.collect_set(F.struct(
        F.coalesce("turn", F.lit(-1)).alias("turn"), F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))))
    return turns.groupBy(key).agg(ordered.alias("turns")).withColumn(
        "turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of leading turns that are equal in role and text."""
    differs = F.array_position(F.zip_with(chosen, rejected, lambda a, b: ~a.eqNullSafe(b)), True)
    return F.when(differs == 0, F.size(chosen)).otherwise(differs - 1).cast("int")


def render(turns: Column) -> Column:
    """Turns in the chat template, one after the other."""
    before, between, after = TURN.split("{}")
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(before), t["role"], F.lit(between), t["text"], F.lit(after))), "")


def learned_spans(turns: Column) -> Column:
    """Where the assistant's words and their end mark stand in the rendered turns: code points, end exclusive."""
    before, between, after = TURN.split("{}")
    fixed = len(before) + len(between)
    tail = len(after)
    places = F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
                         lambda held, t: F.struct(
        (held["at"] + fixed + F.length(t["role"]) + F.length(t["text"]) + tail).alias("at"),
        F.when(t["role"] == LEARNED_ROLE, F.concat(held["spans"], F.array(F.struct(
            (held["at"] + fixed + F.length(t["role"])).alias("start"),
            (held["at"] + fixed + F.length(t["role"]) + F.length(t["text"]) + tail - 1).alias("end")))))
        .otherwise(held["spans"]).alias("spans")))
    return places["spans"]


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Replace two conversations by their shared prompt and two masked completions.

    ``chosen`` and ``rejected`` are arrays of turns with ``role`` and ``text``; null counts
    as no turns.  The result has ``prompt``, ``n_prompt_turns``, both completions as text
    and, for each, the spans to learn.  Equal conversations give two empty completions.
    Other columns stay, except those with the name of a new one.
    """
    made = {"prompt", "n_prompt_turns", chosen, rejected, f"{chosen}_spans", f"{rejected}_spans"}
    others = [c for c in pairs.columns if c not in made]
    none = F.array().cast("array<struct<role:string,text:string>>")
    sides = {side: F.coalesce(F.col(side), none) for side in (chosen, rejected)}
    shared = common_turns(sides[chosen], sides[rejected])
    split = pairs.select(*others, shared.alias("n_prompt_turns"), *[c.alias(s) for s, c in sides.items()])
    rest = {side: F.slice(F.col(side), F.col("n_prompt_turns") + 1, F.greatest(F.size(side), F.lit(1))) for side in sides}
    return split.select(
        *others, "n_prompt_turns", render(F.slice(F.col(chosen), F.lit(1), F.col("n_prompt_turns"))).alias("prompt"),
        *[render(turns).alias(side) for side, turns in rest.items()],
        *[learned_spans(turns).alias(f"{side}_spans") for side, turns in rest.items()])
