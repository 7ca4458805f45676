"""Passages of a text that repeat their own words periodically, and the text without the repeats.

A run is a stretch of words that equals itself ``period`` words further on, as
long as no neighbouring word continues it.  Runs are found from repeated
suffixes: classes of suffixes that begin alike are united by decreasing common
length, as Kruskal's algorithm unites trees by edge weight, and every class keeps
its positions in order.  Two positions that become neighbours in a class while
their suffixes agree for at least their distance lie in a periodic stretch, whose
smallest period is that distance.

All work on a text is linear in its length times a logarithm, and stays in the
task that reads it.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.common import without

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _next_ranks(ranks: np.ndarray, live: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix ranks by ``2 * width`` words from those by ``width``, and the positions still tied.

    A rank is the number of suffixes that are certainly smaller, so it never
    changes for a suffix without a tie; only ``live`` ones are sorted.
    """
    beyond = live + width
    second = np.where(beyond < len(ranks), ranks[np.minimum(beyond, len(ranks) - 1)], -1)
    order = np.lexsort((second, ranks[live]))
    live, first, second = live[order], ranks[live[order]], second[order]
    new_class = np.append(True, first[1:] != first[:-1])
    new_rank = new_class | np.append(True, second[1:] != second[:-1])
    at = np.arange(len(live))
    class_start = np.maximum.accumulate(np.where(new_class, at, 0))
    rank_start = np.maximum.accumulate(np.where(new_rank, at, 0))
    ranks = ranks.copy()
    ranks[live] = first + rank_start - class_start
    tied = ~new_rank | np.append(~new_rank[1:], False)
    return ranks, np.sort(live[tied])


def common_prefixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours (a, b) in suffix order whose suffixes share ``least`` words or more, and how many they share."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    sizes = np.diff(starts, append=n)
    ranks = np.empty(n, np.int64)
    ranks[order] = np.repeat(starts, sizes)
    live = np.sort(order[np.repeat(sizes > 1, sizes)])
    levels, shared, width = [ranks], live, 1
    while len(live):
        ranks, live = _next_ranks(ranks, live, width)
        levels.append(ranks)
        width *= 2
        if width <= least:
            shared = live
    suffixes = shared[np.argsort(ranks[shared])]
    a, b = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        inside = np.maximum(x, y) < n
        same = inside & (levels[level][np.minimum(x, n - 1)] == levels[level][np.minimum(y, n - 1)])
        common += same.astype(np.int64) << level
    long = common >= least
    return a[long], b[long], common[long]


def _unite(one: list[int], other: list[int]) -> tuple[list[int], list[tuple[int, int]]]:
    """Two ordered position sets as one, and the pairs of neighbours that are new in it."""
    if len(one) < len(other):
        one, other = other, one
    if len(other) > 16:
        small = set(other)
        merged = sorted(one + other)  # two ordered stretches, merged in linear time
        return merged, [(x, y) for x, y in zip(merged, merged[1:]) if (x in small) != (y in small)]
    for x in other:
        insort(one, x)
    pairs = set()
    for x in other:
        at = bisect_left(one, x)
        pairs.update((one[i], one[i + 1]) for i in (at - 1, at) if 0 <= i < len(one) - 1)
    return one, [(x, y) for x, y in pairs if (x in other) != (y in other)]


def find_runs(words: list, min_length: int = 6, min_repeats: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run with ``min_length`` words and ``min_repeats`` periods or more.

    Ordered by start, then period.  ``min_repeats`` is 2 at least.
    """
    if len(words) < min_length:
        return []
    known: dict = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    # A run of length n and period p comes from suffixes that share n - p words.
    least = max(min_repeats - 1, min_length - min_length // min_repeats)
    a, b, common = common_prefixes(codes, least)
    parent: dict[int, int] = {}
    places: dict[int, list[int]] = {}

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    runs = []
    order = np.argsort(-common, kind="stable")
    for x, y, shared in zip(a[order].tolist(), b[order].tolist(), common[order].tolist()):
        x, y = root(x), root(y)
        merged, pairs = _unite(places.pop(x, [x]), places.pop(y, [y]))
        parent[y] = x
        places[x] = merged
        for i, j in pairs:
            period = j - i
            length = period + shared
            if length >= min_length and length >= min_repeats * period and (i == 0 or codes[i - 1] != codes[j - 1]):
                runs.append((i, length, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def collapse_repeats(docs: DataFrame, min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """``docs`` with ``runs``, all runs of each text, and ``collapsed``, the text with each run cut to one period.

    A word is a run of characters other than ASCII white space, and
    ``collapsed`` joins those left by one space.  A null, empty or blank text has
    no runs and an empty ``collapsed``.  Input columns of those two names are
    replaced; rows and all other columns stay as they are.
    """

    def collapse(texts: pa.Array) -> pa.Array:
        found, kept = [], []
        for text in texts:  # one text at a time is held as words
            words = (text.as_py() or "").encode().split()
            runs = find_runs(words, min_length, min_repeats)
            found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
            kept.append(b" ".join(without_repeats(words, runs)).decode())
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
        return pa.StructArray.from_arrays([pa.array(found, kind), pa.array(kept, pa.string())], names=["runs", "collapsed"])

    column = F.arrow_udf(collapse, f"struct<runs: {RUNS}, collapsed: string>")
    rest = without(docs, "runs", "collapsed")
    return rest.withColumn("collapsed", column("text")).select(*[f"`{c}`" for c in rest.columns], "collapsed.runs", "collapsed.collapsed")


def repeat_summary(docs: DataFrame, min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """doc_id, number of runs, the longest run, and digests of all runs and of the collapsed text.

    The longest run is null in all four columns where there is none; among equal
    lengths the earliest counts, then the shorter period.  Digests are SHA-256 in
    lowercase hex and never null.
    """
    found = collapse_repeats(docs.select("doc_id", "text"), min_length, min_repeats)
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short")))
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(line, lambda x: F.concat(x, F.lit("\n"))), "")
    best = found.withColumn("best", F.array_max(ranked))
    return best.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("best.back")).alias("start"),
        "best.length",
        (-F.col("best.short")).alias("period"),
        F.expr("1000 * best.length div -best.short").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
