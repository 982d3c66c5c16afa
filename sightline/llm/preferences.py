"""Chat formatting for preference training: one prompt, two completions, and what to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _conversations(turns: DataFrame, side: str) -> DataFrame:
    """One row per conversation with its distinct turns in order; ties in turn number go by role, then text."""
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias(side))


def _render(turns: Column) -> Column:
    return F.transform(
        turns,
        lambda t: F.struct(
            F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>\n")).alias("text"),
            (t["role"] == "assistant").alias("learn"),
        ),
    )


def _joined(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Format pairs of conversations that share a conv_id: a preferred and a rejected course of one talk.

    Both inputs have one row per turn: conv_id, turn, role, text. The longest prefix of turns equal
    in role and text is rendered once, as `prompt`. What follows on either side is rendered as
    `chosen` and `rejected`, with `chosen_parts` and `rejected_parts` listing the same text turn by
    turn and whether training should learn from it: only assistant turns count.

    Returns conv_id, n_shared_turns, prompt, chosen, rejected, chosen_parts, rejected_parts.
    Conversations missing on one side are left out, and so are equal ones, which prefer nothing. A
    side that ends where the prompt ends has an empty completion. Repeated turn rows count once; a
    null role reads `unknown` and a null text is empty. Other columns are ignored.
    """
    pairs = _conversations(chosen, "a").join(_conversations(rejected, "b"), "conv_id")
    same = F.zip_with(
        F.col("a"), F.col("b"), lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False))
    )
    # The first unequal pair of turns; one more is appended so that there always is one.
    prefix = F.array_position(F.concat(same, F.array(F.lit(False))), False).cast("int") - 1
    rest = lambda side: _render(F.slice(side, F.col("shared") + 1, F.size(side)))
    return (
        pairs.withColumn("shared", prefix)
        .filter((F.col("shared") < F.size("a")) | (F.col("shared") < F.size("b")))
        .select(
            "conv_id",
            F.col("shared").alias("n_shared_turns"),
            _joined(_render(F.slice("a", 1, F.col("shared")))).alias("prompt"),
            rest("a").alias("chosen_parts"),
            rest("b").alias("rejected_parts"),
        )
        .select(
            "conv_id", "n_shared_turns", "prompt", _joined(F.col("chosen_parts")).alias("chosen"),
            _joined(F.col("rejected_parts")).alias("rejected"), "chosen_parts", "rejected_parts",
        )
    )
