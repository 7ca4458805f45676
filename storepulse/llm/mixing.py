"""Mix sources of documents to target weights, measured in words.

Every document gets a random but repeatable key, a hash of its id and text.
The keys cut each source into ranges; the running sum of the ranges' words is
its prefix sum, so the place where a source's budget ends is found from one
row per range and the documents of a single range.  A source whose budget
exceeds its words is taken whole as often as it fits, then once more up to
the cut.  The document at the cut gives only the words that are missing, so
each source meets its budget exactly.

No step gathers a source in one task: sums are combined before the shuffle,
and only one row per (source, range), or the documents of the range at the
cut, are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.common import stored, without, word_count

#: Ranges per source, as bits of the key.  Even at 10 billion documents a
#: source, one range holds some 600,000 of them.
RANGE_BITS = 14

_WORD_WITH_SPACE = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"


def _position(source: Column, doc_id: Column, text: Column) -> list[Column]:
    key = F.xxhash64(doc_id, text)
    return [source.alias("source"), key.alias("key"), F.shiftright(key, 64 - RANGE_BITS).alias("range")]


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """Words to take from each source.

    ``totals`` holds (source, source_size), one row per source.  Sources in
    code-point order, null last, get the ``weights`` in turn and share
    ``share`` times all words in proportion.  No source gives more than
    ``max_repeats`` times its words; what it can't give goes to the others by
    weight.  Sorted by limit / weight, the sources at their limit come first,
    so running sums find the common level of the rest without a loop.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_ratio = Window.orderBy("ratio", "place")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.col("place") - 1) % len(weights)
    ranked = (
        totals.withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
    )
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    heft = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levelled = ranked.withColumn("level", left / heft).withColumn("full", F.col("ratio") <= F.col("level"))
    common = F.min(F.when(~F.col("full"), F.struct("ratio", "place", "level"))).over(everything)["level"]
    target = F.least("limit", F.coalesce(common * F.col("weight"), F.col("limit")))
    return levelled.select("source", "source_size", target.alias("target"))


def mixing_plan(sized: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """One row per source: its target and where its last, partial epoch ends.

    ``sized`` holds (source, key, range, size).  The result has source,
    source_size, target, epochs (times that every document is taken), cut_key
    (documents with a smaller key are taken once more) and cut_words (words
    still taken from the document at that key).
    """
    ranges = stored(sized.groupBy("source", "range").agg(F.sum("size").alias("range_size")), "mix-ranges")
    totals = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    quota = F.round("target").cast("bigint")
    whole = F.when(F.col("source_size") > 0, F.floor(quota / F.col("source_size"))).otherwise(0).cast("bigint")
    budgets = stored(
        source_targets(totals, weights, share, max_repeats)
        .withColumn("epochs", whole)
        .withColumn("rest", quota - F.col("epochs") * F.col("source_size")),
        "mix-budgets",
    )
    upto = F.sum("range_size").over(Window.partitionBy("source").orderBy("range"))
    cut_ranges = (
        ranges.withColumn("start", upto - F.col("range_size")).alias("r")
        .join(budgets.alias("b"), F.expr("r.source <=> b.source AND r.start <= b.rest AND b.rest < r.start + r.range_size"))
        .select("r.source", "r.range", (F.col("rest") - F.col("start")).alias("rest"))
    )
    # Rows equal in id and text have one key; they share the cut evenly.
    keys = (
        sized.alias("s").join(cut_ranges.alias("c"), F.expr("s.source <=> c.source AND s.range = c.range"))
        .groupBy("s.source", "key", "rest").agg(F.sum("size").alias("key_size"), F.count("*").alias("rows"))
    )
    upto = F.sum("key_size").over(Window.partitionBy("source").orderBy("key"))
    cuts = keys.withColumn("start", upto - F.col("key_size")).where("start <= rest AND rest < start + key_size").select(
        "source", F.col("key").alias("cut_key"), F.floor((F.col("rest") - F.col("start")) / F.col("rows")).alias("cut_words")
    )
    plan = budgets.alias("b").join(cuts.alias("c"), F.expr("b.source <=> c.source"), "left")
    return stored(plan.select("b.source", "source_size", "target", "epochs", "cut_key", "cut_words"), "mix-plan")


def _last_words() -> Column:
    """Words taken in the last, partial epoch."""
    return (
        F.when(F.col("key") < F.col("cut_key"), F.col("size"))
        .when(F.col("key") == F.col("cut_key"), F.col("cut_words"))
        .otherwise(0)
    )


def mixed_sizes(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: float = 2
) -> DataFrame:
    """How many words the mix takes from each document.

    Returns doc_id, source, size, source_size, target and taken, one row per
    input row.  A null or empty text has size 0 and gives 0 words; documents
    without a source form a source of their own, last in order; an empty
    table gives an empty result.
    """
    sized = stored(
        docs.select(F.col("doc_id"), *_position(F.col("source"), F.col("doc_id"), F.col("text")), word_count(F.col("text")).alias("size")),
        "mix-sizes",
    )
    plan = mixing_plan(sized, weights, share, max_repeats)
    taken = F.col("epochs") * F.col("size") + _last_words()
    return sized.alias("s").join(plan.alias("p"), F.expr("s.source <=> p.source")).select(
        "doc_id", "s.source", "size", "source_size", "target", taken.cast("bigint").alias("taken")
    )


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: float = 2
) -> DataFrame:
    """The mixed corpus: every document as often as its source's budget takes it.

    Returns the columns of ``docs`` and ``epoch`` (1 for the first copy), which
    replaces an input column of that name.  The one document per source at
    the cut ends, in its last copy, after the words that fill the budget.
    Documents without words take no budget and come once, if their source is
    used at all.
    """
    sized = stored(
        docs.select(*_position(F.col("source"), F.col("doc_id"), F.col("text")), word_count(F.col("text")).alias("size")),
        "mix-sizes",
    )
    plan = mixing_plan(sized, weights, share, max_repeats)
    rows = without(docs, "epoch").select(F.struct("*").alias("doc"))
    at = F.xxhash64("doc.doc_id", "doc.text")
    part = (at == F.col("cut_key")) & (F.col("cut_words") > 0)
    copies = F.col("epochs") + F.when((at < F.col("cut_key")) | part, 1).otherwise(0)
    empty = F.coalesce(~F.col("doc.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(True))
    copies = F.when(empty, F.when(F.col("target") > 0, 1).otherwise(0)).otherwise(copies)
    repeated = (
        rows.join(plan, F.expr("doc.source <=> source"))
        .withColumn("copies", copies.cast("int"))
        .where("copies > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    )
    head = F.array_join(
        F.slice(F.regexp_extract_all("doc.text", F.lit(_WORD_WITH_SPACE), F.lit(0)), F.lit(1), F.col("cut_words").cast("int")), ""
    )
    cut = (F.xxhash64("doc.doc_id", "doc.text") == F.col("cut_key")) & (F.col("epoch") > F.col("epochs")) & ~empty
    text = F.when(cut, head).otherwise(F.col("doc.text"))
    out = []
    for c in without(docs, "epoch").columns:
        value = F.col(f"doc.`{c}`")
        if c == "text":
            value = text
        elif c == "n_chars":
            value = F.when(cut, F.length(head)).otherwise(value).cast(docs.schema[c].dataType)
        out.append(value.alias(c))
    return repeated.select(*out, "epoch")
