"""What the text operators share: words, stored intermediate tables, id handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.session import fresh_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder that all executors share, and read back.

    Later steps start from the files, so a lost executor costs no earlier
    step again, and Spark knows the table's true size when it picks a join.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of the marks that `likely_among` sends to every task: 8 MB.
MARKS = 1 << 26


def likely_among(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is in ``keys``, and a few others.

    Put before a join that keeps a small share of wide rows, it saves shuffling
    the rest.  Each key sets one of ``MARKS`` bits, so what is broadcast stays
    within 8 MB; the more keys there are, the more other rows pass.
    """

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(MARKS)) + 1

    marks = keys.select(place(key).alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
    marks = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_marks"))
    placed = df.withColumn("_bucket", F.bitmap_bucket_number(place(column))).withColumn("_bit", F.bitmap_bit_position(place(column)))
    byte = F.conv(F.hex(F.expr("substr(_marks, int(_bit div 8) + 1, 1)")), 16, 10).cast("int")
    marked = F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1
    return placed.join(F.broadcast(marks), "_bucket").where(marked).select(*df.columns)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns named like the given ones, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[f"`{c}`" for c in df.columns if c.lower() not in taken])
