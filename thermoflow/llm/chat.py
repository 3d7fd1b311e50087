"""Chat logs to training text: snapshots of growing conversations collapse into the longest ones.

A logger that stores a conversation after every answer leaves many that are the beginning
of a longer one. Each turn gets a hash of all turns up to it; a conversation whose whole
hash is a prefix hash of a longer one is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns are hashed in runs of this many turn numbers, so that one long conversation spreads over tasks.
RUN_TURNS = 1024


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Distinct turns with ``low`` and ``high``: a 128-bit hash of the conversation up to and with the turn."""
    turns = turns.select("conv_id", "turn", "role", "text").distinct().withColumn(
        "_run", F.floor(F.coalesce("turn", F.lit(-1)) / RUN_TURNS))
    content = ["turn", F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))]
    hashed = turns.withColumn("_a", F.xxhash64(F.lit(1), *content)).withColumn("_b", F.xxhash64(F.lit(2), *content))
    runs = hashed.groupBy("conv_id", "_run").agg(F.bit_xor("_a").alias("_ra"), F.bit_xor("_b").alias("_rb"))
    earlier = Window.partitionBy("conv_id").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("conv_id").alias("_conv"), F.col("_run").alias("_at"),
                       *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("_ra", "_rb")))
    so_far = Window.partitionBy("conv_id", "_run").orderBy(F.coalesce("turn", F.lit(-1))).rangeBetween(Window.unboundedPreceding, 0)
    joined = hashed.join(runs, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_run") == F.col("_at")))
    return joined.select("conv_id", "turn", "role", "text", F.bit_xor("_a").over(so_far).bitwiseXOR(F.col("_ra")).alias("low"),
                         F.bit_xor("_b").over(so_far).bitwiseXOR(F.col("_rb")).alias("high"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Turns (``conv_id``, ``turn``, ``role``, ``text``) of conversations that begin no longer one.

    Of equal conversations the one with the smallest id stays. Repeated rows count once.
    Turns without a number come first; rows without a conversation id form one
    conversation, kept only if no other equals it. Other columns are left out.
    """
    hashed = prefix_hashes(turns)
    last = hashed.groupBy("conv_id").agg(F.max_by(F.struct("low", "high"), F.coalesce("turn", F.lit(-1))).alias("_whole"))
    whole = last.select("conv_id", "_whole.low", "_whole.high")
    ends = whole.select(F.col("conv_id").alias("_conv"), F.col("low").alias("_low"), F.col("high").alias("_high"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv"))
    beginnings = hashed.join(ends, same & (F.col("low") == F.col("_low")) & (F.col("high") == F.col("_high")), "left_anti")
    longest = whole.join(beginnings.select("low", "high").distinct(), ["low", "high"], "left_anti")
    kept = longest.groupBy("low", "high").agg(F.min("conv_id").alias("_conv")).select("_conv")
    return hashed.join(kept, same, "left_semi").select("conv_id", "turn", "role", "text")


def format_chats(turns: DataFrame) -> DataFrame:
    """Maximal conversations with each turn in chat markup: ``conv_id``, ``turn``, ``role``, ``formatted``, ``learn``.

    A conversation's text is its ``formatted`` values in turn order. ``learn`` marks the
    assistant's turns, on which a model is trained. A null role counts as ``user``, a null
    text as empty.
    """
    role = F.coalesce("role", F.lit("user"))
    marked = F.concat(F.lit("<|"), role, F.lit("|>\n"), F.trim(F.coalesce("text", F.lit(""))), F.lit("\n<|end|>\n"))
    return maximal_conversations(turns).select("conv_id", "turn", role.alias("role"), marked.alias("formatted"),
                                               (role == "assistant").alias("learn"))
