"""Chat logs as training text.

Chat services often log a conversation anew after each turn, so a log holds many
snapshots that merely begin a longer one.  A rolling hash of the turns so far
stands for each beginning; a conversation whose hash is the beginning of another
is dropped by an anti-join, and of equal conversations one stays.  What is left
is rendered with role markers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.tables import stored

START, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text in which no marker can be mistaken for a real one: a space parts the marker's first two signs."""
    return F.replace(F.replace(text, F.lit(START), F.lit("< |im_start|>")), F.lit(END), F.lit("< |im_end|>"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, position, role, text) of conversations that neither begin another nor repeat an earlier one.

    ``turns`` has conv_id, turn, role and text.  Repeated rows count once; turns
    with one number follow each other by role and text; a null turn comes first.
    Null role and text are kept apart from empty ones.  Of equal conversations
    the smallest conv_id stays.  Turns without a conv_id are one conversation.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")).distinct()
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.withColumn("position", F.row_number().over(in_order))
    # each turn is hashed with its position, so the running exclusive-or names the turns so far in their order
    content = [F.col("position"), F.coalesce(F.concat(F.lit("+"), "role"), F.lit("-")), F.coalesce(F.concat(F.lit("+"), "text"), F.lit("-"))]
    so_far = Window.partitionBy("conv_id").orderBy("position")
    rolled = numbered.select("conv_id", "position", F.bit_xor(F.xxhash64(F.lit(1), *content)).over(so_far).alias("one"),
                             F.bit_xor(F.xxhash64(F.lit(2), *content)).over(so_far).alias("two"))
    rolled = stored(rolled.withColumn("last", F.lead("position").over(so_far).isNull()))
    begun = rolled.where("not last").select("position", "one", "two").distinct()
    whole = (rolled.where("last").groupBy("position", "one", "two").agg(F.min("conv_id").alias("conv_id"))
             .join(begun, ["position", "one", "two"], "left_anti").select(F.col("conv_id").alias("kept")))
    return numbered.join(whole, F.col("conv_id").eqNullSafe(F.col("kept")), "left_semi").select("conv_id", "position", "role", "text")


def render_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text) of every maximal conversation, each turn between role markers.

    A null role is rendered as ``user``, a null text as empty.
    """
    turn = F.concat(F.lit(START), _plain(F.coalesce("role", F.lit("user"))), F.lit("\n"), _plain(F.coalesce("text", F.lit(""))), F.lit(END + "\n"))
    return (maximal_conversations(turns).select("conv_id", F.struct("position", turn.alias("turn")).alias("turn"))
            .groupBy("conv_id").agg(F.count("*").alias("n_turns"), F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", "n_turns", F.concat_ws("", "turns.turn").alias("text")))
