"""Render logged conversations for training, each only in its fullest form.

A chat service that logs the whole conversation after every answer stores the
same turns many times.  Every prefix of a conversation gets a rolling hash,
the XOR of the hashes of its numbered turns.  A conversation whose full hash is the
hash of a shorter prefix of another one is an earlier snapshot and goes; of
equal conversations the one with the smallest id stays.

Prefix hashes are built in blocks of turns, so a conversation of any length is
spread over tasks, and equal hashes are merged before they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.common import stored

#: Turn numbers in one block of hashing, and in one rendered part unless chosen otherwise.
BLOCK_TURNS = 512


def _block(turn: Column, turns: int | None = None) -> Column:
    return F.floor(F.coalesce(turn, F.lit(0)) / (turns or BLOCK_TURNS))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that are no prefix of a longer one: conv_id, n_turns, n_equal.

    ``n_equal`` counts the logged conversations with exactly these turns.
    Turns count as equal if number, role and text agree, nulls included;
    repeated rows count once.
    """
    marks = [F.xxhash64(F.lit(seed), "turn", F.isnull("role"), "role", F.isnull("text"), "text").alias(f"h{seed}") for seed in (1, 2)]
    rows = stored(turns.select("conv_id", "turn", *marks).distinct(), "chat-turns").withColumn("block", _block(F.col("turn")))
    blocks = rows.groupBy("conv_id", "block").agg(F.count("*").alias("n"), *[F.bit_xor(h).alias(h) for h in ("h1", "h2")])
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    blocks = blocks.select(
        "conv_id", "block",
        F.sum("n").over(whole).alias("n_turns"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n0"),
        *[F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(f"{h}0") for h in ("h1", "h2")],
        *[F.bit_xor(h).over(whole).alias(f"{h}all") for h in ("h1", "h2")],
    )
    blocks = stored(blocks, "chat-blocks")
    # Rows with the same turn number enter a prefix together.
    upto = Window.partitionBy("conv_id", "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, 0)
    prefixes = (
        rows.withColumns({"n": F.count("*").over(upto)} | {h: F.bit_xor(h).over(upto) for h in ("h1", "h2")})
        .alias("r").join(blocks.alias("b"), F.expr("r.conv_id <=> b.conv_id AND r.block = b.block"))
        .where("r.n + n0 < n_turns")
        .select(F.expr("h1 ^ h10").alias("h1"), F.expr("h2 ^ h20").alias("h2"))
        .distinct()
    )
    full = blocks.groupBy("conv_id", "n_turns", F.col("h1all").alias("h1"), F.col("h2all").alias("h2")).agg(F.lit(1).alias("one"))
    full = full.groupBy("h1", "h2", "n_turns").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_equal"))
    return full.join(prefixes, ["h1", "h2"], "left_anti").select("conv_id", "n_turns", "n_equal")


def render_chats(turns: DataFrame, begin: str = "<|im_start|>", end: str = "<|im_end|>", part_turns: int | None = None) -> DataFrame:
    """Each maximal conversation as text with marked turns.

    Returns conv_id, part, n_turns (of the whole conversation), n_equal and
    text.  A part holds the turns numbered from ``part * part_turns`` (512 if not given), so only very
    long conversations have more than one; choose a number above every turn's for
    one row per conversation, each of which must then fit one task.  A null role is written as
    ``unknown``, a null text as empty.  Where a role or text holds a marker,
    its ``|`` are dropped, so no text can open or close a turn.
    """
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "kept")

    def plain(value: Column) -> Column:
        for marker in (begin, end):
            value = F.replace(value, F.lit(marker), F.lit(marker.replace("|", "")))
        return value

    line = F.concat(
        F.lit(begin), plain(F.coalesce("role", F.lit("unknown"))), F.lit("\n"), plain(F.coalesce("text", F.lit(""))), F.lit(end + "\n")
    )
    return (
        turns.select("conv_id", "turn", "role", "text").distinct()
        .join(kept, F.expr("conv_id <=> kept"))
        .groupBy("conv_id", _block(F.col("turn"), part_turns).alias("part"), "n_turns", "n_equal")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "role", line.alias("line")))).alias("lines"))
        .select("conv_id", "part", "n_turns", "n_equal", F.array_join("lines.line", "").alias("text"))
    )
