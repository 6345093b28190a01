"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both conversations begin with are the prompt and are rendered once.  What
follows in each is its completion, in which only the assistant's turns are trained on.
The result stays turn by turn, so that a conversation of any length is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "<|{role}|>\n{text}<|end|>\n"


def _rendered(side: str, template: str = TURN) -> Column:
    """A turn as text; null where this side has no such turn."""
    before, _, rest = template.partition("{role}")
    between, _, after = rest.partition("{text}")
    role, text = F.coalesce(F.col(f"{side}.role"), F.lit("user")), F.coalesce(F.col(f"{side}.text"), F.lit(""))
    return F.when(F.col(side).isNotNull(), F.concat(F.lit(before), role, F.lit(between), text, F.lit(after)))


def _turns(side: str) -> Column:
    return F.max(F.when(F.col("side") == side, F.struct("role", "text"))).alias(side)


def format_pairs(chosen: DataFrame, rejected: DataFrame, template: str = TURN) -> DataFrame:
    """``conv_id, turn, part, prompt, chosen, rejected, train_chosen, train_rejected``, a row for each turn.

    Both inputs have ``conv_id, turn, role, text``; equal ids make a pair.  ``part`` is
    ``prompt`` for turns of the longest common prefix, whose text is in ``prompt``, and
    ``completion`` for later ones, whose texts are in ``chosen`` and ``rejected``; a side that has
    ended is null.  Turns to train on are marked.  A conversation without a counterpart, or equal
    to it, has nothing to prefer and is left out.  Of several rows for one turn, the greatest
    by role and text counts; a null role is a user's, a null text is empty.  Rows without an id or a turn are ignored.
    """
    columns = ["conv_id", "turn", "role", "text"]
    both = chosen.select(*columns, F.lit("chosen").alias("side")).unionByName(rejected.select(*columns, F.lit("rejected").alias("side")))
    both = both.where("conv_id is not null and turn is not null")
    turns = both.groupBy("conv_id", "turn").agg(_turns("chosen"), _turns("rejected"))
    differs = ~F.col("chosen").eqNullSafe(F.col("rejected"))
    pairs = turns.groupBy("conv_id").agg(F.min(F.when(differs, F.col("turn"))).alias("parting"), F.count("chosen").alias("a"), F.count("rejected").alias("b"))
    rows = turns.join(pairs.where("parting is not null and a > 0 and b > 0").select("conv_id", "parting"), "conv_id")
    shared = F.col("turn") < F.col("parting")
    trained = lambda side: F.coalesce(~shared & (F.col(f"{side}.role") == "assistant"), F.lit(False))
    return rows.select(
        "conv_id", "turn", F.when(shared, "prompt").otherwise("completion").alias("part"), F.when(shared, _rendered("chosen", template)).alias("prompt"),
        F.when(~shared, _rendered("chosen", template)).alias("chosen"), F.when(~shared, _rendered("rejected", template)).alias("rejected"),
        trained("chosen").alias("train_chosen"), trained("rejected").alias("train_rejected"))
