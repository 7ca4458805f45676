"""Quality rules: robust multivariate outliers among text statistics.

Each text gives a vector of transformed statistics.  For every language and
source, the centre and covariance of the vectors are estimated on the part of
the group with the smallest covariance determinant: starting from medians, each
step keeps the closest half of the group, so that junk short of half can't shape
the estimate, and estimates again.  Texts
too far from their group's centre, by Mahalanobis distance, are rejected.

A step is two aggregates over the statistics (a quantile sketch and sums of
products), combined before the shuffle, so a group of any size is never
gathered.  Only one row per group reaches the matrix inversion.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.common import stored

WINDOW = 8
_BLANKS = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_echoes")

#: Least standard deviation of each entry of the vector, as most texts of a
#: group may agree in it exactly.
FLOORS = {"word_length": 0.08, "symbols": 0.05, "repeats": 0.2, "dup_lines": 0.3, "capitals": 0.08, "echoes": 0.12}
#: Chi-squared quantiles for 6 dimensions: the median, and 0.9999.
_MEDIAN, _FAR = 5.348, 27.856


def _repeat_words(words: list[bytes]) -> int:
    """Words inside windows of 8 words that occur twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolled = codes[:n].copy()
    for k in range(1, WINDOW):
        rolled *= np.uint64(0x9E3779B97F4A7C15)
        rolled += codes[k : n + k]
    ordered = np.sort(rolled)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(rolled, twice)
    covered = np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[k : n + k] |= found
    return int(covered.sum())


def text_stats(text: str) -> tuple[int, ...]:
    """The counts named in ``_STATS``.

    Words are runs without ASCII white space, lines are split at line feeds.
    ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_echoes`` words that equal the word before.
    """
    raw = text.encode()
    words = raw.split()
    lines = [x for x in text.split("\n") if x.strip(_BLANKS)]
    letters = np.frombuffer(raw, np.uint8)
    return (
        len(words),
        len(text) - sum(map(text.count, _BLANKS)),
        sum(map(text.count, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeat_words(words),
        len(lines),
        int(((letters >= 65) & (letters <= 90)).sum()),
        sum(map(bytes.__eq__, words, words[1:])),
    )


def _stats(texts: pa.Array) -> pa.Array:
    rows = np.array([text_stats(t or "") for t in texts.to_pylist()], np.int64).reshape(-1, len(_STATS))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=list(_STATS))


def _vector() -> dict[str, Column]:
    """Rates under a square root, which evens out their spread."""
    chars, words, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("word_chars", "n_words", "n_lines"))
    return {
        "word_length": F.log(chars / words),
        "symbols": F.sqrt(F.col("n_symbols") / chars),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / lines),
        "capitals": F.sqrt(F.col("n_upper") / chars),
        "echoes": F.sqrt(F.col("n_echoes") / words),
    }


_DIMS = list(FLOORS)
_PAIRS = [(i, j) for i in range(len(_DIMS)) for j in range(i, len(_DIMS))]


def _shape(n: pa.Array, sums: pa.Array, products: pa.Array) -> pa.Array:
    """Centre, then the inverse covariance's upper half (off-diagonal entries doubled)."""
    floors = np.diag(np.square(list(FLOORS.values())))
    out = []
    for count, total, product in zip(n.to_pylist(), sums.to_pylist(), products.to_pylist()):
        centre = np.array(total) / count
        cov = np.zeros((len(_DIMS), len(_DIMS)))
        for (i, j), p in zip(_PAIRS, product):
            cov[i, j] = cov[j, i] = p / count - centre[i] * centre[j]
        inverse = np.linalg.inv(cov + floors)
        out.append([*centre, *(inverse[i, j] * (1 + (i != j)) for i, j in _PAIRS)])
    return pa.array(out, pa.list_(pa.float64()))


def _distance(shape: Column) -> Column:
    off = [F.col(d) - shape[i] for i, d in enumerate(_DIMS)]
    total = F.lit(0.0)
    for k, (i, j) in enumerate(_PAIRS):
        total = total + shape[len(_DIMS) + k] * off[i] * off[j]
    return total


def _closest(rows: DataFrame, shapes: DataFrame, share: float) -> DataFrame:
    """``rows`` with the distance to their group's shape and that distance's quantiles."""
    near = rows.alias("r").join(shapes.alias("s"), F.expr("r.lang <=> s.lang AND r.source <=> s.source")).select("r.*", _distance(F.col("shape")).alias("d"))
    limits = near.groupBy("lang", "source").agg(F.percentile_approx("d", [share, 0.5], 1000).alias("q"))
    return near.alias("r").join(limits.alias("s"), F.expr("r.lang <=> s.lang AND r.source <=> s.source")).select("r.*", "q")


def _estimate(rows: DataFrame) -> DataFrame:
    sums = [F.sum(d) for d in _DIMS]
    products = [F.sum(F.col(_DIMS[i]) * F.col(_DIMS[j])) for i, j in _PAIRS]
    grouped = rows.groupBy("lang", "source").agg(F.count("*").alias("n"), F.array(*sums).alias("sums"), F.array(*products).alias("products"))
    return stored(grouped.select("lang", "source", F.arrow_udf(_shape, "array<double>")("n", "sums", "products").alias("shape")), "text-shapes")


def judge_texts(
    docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30, core: float = 0.5, steps: int = 3
) -> DataFrame:
    """Statistics and verdict for every document, one row per input row.

    Returns doc_id, the counts of ``text_stats``, base_failed (under
    ``min_words`` words, or more than ``max_repeat_percent`` percent of them in
    repeated windows), distance (null where base_failed) and kept.  Estimates
    use the texts that pass the base rules; null language and source are
    groups of their own; a null text counts as empty.  ``core`` is the part of
    a group that each of the ``steps`` estimates from.
    """
    stats = docs.select("doc_id", "lang", "source", F.arrow_udf(_stats, ", ".join(f"{s}: bigint" for s in _STATS))("text").alias("stats")).select("doc_id", "lang", "source", "stats.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    stats = stored(stats.withColumns(_vector()).withColumn("base_failed", failed), "text-stats")
    rows = stats.where("NOT base_failed")
    middle = rows.groupBy("lang", "source").agg(*[F.percentile_approx(d, 0.5, 1000).alias(d) for d in _DIMS])
    upright = F.array(*[F.col(d) for d in _DIMS], *[F.lit(1 / FLOORS[_DIMS[i]] ** 2 if i == j else 0.0) for i, j in _PAIRS])
    shapes = stored(middle.select("lang", "source", upright.alias("shape")), "text-shapes")
    for _ in range(steps):
        shapes = _estimate(_closest(rows, shapes, core).where(F.col("d") <= F.col("q")[0]))
    # The spread of the core understates the group's: scale so that half lie within the median.
    scaled = F.col("d") / F.greatest(F.col("q")[1] / _MEDIAN, F.lit(1.0))
    judged = _closest(rows, shapes, core).withColumn("distance", scaled)
    columns = ["doc_id", "lang", "source", *_STATS, "base_failed"]
    return (
        judged.select(*columns, "distance", (F.col("distance") <= _FAR).alias("kept"))
        .unionByName(stats.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))
    )
