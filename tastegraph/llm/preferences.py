"""Preference pairs for tuning chat models: one prompt and two completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _conversations(turns: DataFrame, pair_col: str, name: str) -> DataFrame:
    """Each pair's turns in order, repeated rows once."""
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_set(turn))
    return (turns.where(F.col(pair_col).isNotNull() & F.col("turn").isNotNull())
            .groupBy(F.col(pair_col)).agg(ordered.alias(name))
            .withColumn(name, F.transform(name, lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))))


def _render(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn.role, F.lit("|>\n"), turn.text, F.lit("<|end|>\n"))


def _completion(turns: str) -> Column:
    """The rendered turns after the shared ones, each with whether it is
    learned from: only what the assistant says is."""
    rest = F.slice(turns, F.col("shared_turns") + 1, F.size(turns))
    return F.transform(rest, lambda t: F.struct(_render(t).alias("text"), (t.role == "assistant").alias("learn")))


def format_preferences(chosen: DataFrame, rejected: DataFrame, pair_col: str) -> DataFrame:
    """``(pair, shared_turns, prompt, chosen, rejected)`` for each pair that
    has turns on both sides.

    Both tables hold ``turn``, ``role`` and ``text`` of the conversation that
    ``pair_col`` names. The longest run of first turns that both share, by role
    and text, is rendered once as the prompt. Each completion is a list of
    ``(text, learn)``: prompt and completion texts joined give the whole
    rendered conversation, and ``learn`` masks the loss. Equal conversations
    have two empty completions. Rows without pair or turn number are ignored,
    a null role or text counts as empty, turns with the same number are
    ordered by role and text, repeated rows count once, empty tables give an
    empty result, and other columns are ignored.
    """
    both = (_conversations(chosen, pair_col, "__chosen")
            .join(_conversations(rejected, pair_col, "__rejected"), pair_col))
    equal = F.transform(F.arrays_zip("__chosen", "__rejected"),
                        lambda z: z["__chosen"].eqNullSafe(z["__rejected"]))
    first_other = F.array_position(equal, False)
    both = both.withColumn("shared_turns", F.when(first_other == 0, F.size("__chosen"))
                           .otherwise(first_other - 1).cast("int"))
    prompt = F.array_join(F.transform(F.slice("__chosen", 1, F.col("shared_turns")), _render), "")
    return both.select(pair_col, "shared_turns", prompt.alias("prompt"),
                       _completion("__chosen").alias("chosen"), _completion("__rejected").alias("rejected"))
