"""Text relevance: token matching and BM25 ranking over a token column.

Corpus statistics (document count, mean length and, per keyword token, the
number of documents holding it) come from one aggregate over the whole
collection, evaluated once as a scalar subquery and inlined into every
row's score, so scoring stays a plain projection with no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K1 = 1.2  # term-frequency saturation
B = 0.75  # length normalisation


def match_all(tokens: Column, keyword_tokens: Sequence[str]) -> Column:
    """Every keyword token occurs; a keyword without tokens matches nothing."""
    if not keyword_tokens:
        return F.lit(False)
    cond = F.lit(True)
    for t in keyword_tokens:
        cond = cond & F.array_contains(tokens, F.lit(t))
    return cond


def match_any(tokens: Column, keyword_tokens: Sequence[str]) -> Column:
    """At least one keyword token occurs."""
    if not keyword_tokens:
        return F.lit(False)
    return F.arrays_overlap(tokens, F.array(*[F.lit(t) for t in keyword_tokens]))


def _equals(token: str):
    return lambda x: x == F.lit(token)


def bm25(corpus: DataFrame, tokens: str, keyword_tokens: Sequence[str]) -> Column:
    """BM25 score of each row of ``corpus`` for the keyword, 6 decimals.

    ``sum_t ln(1 + (N - n_t + 0.5) / (n_t + 0.5)) * f (k1 + 1) / (f + k1 (1 - b + b L / avgL))``
    with statistics over the whole ``corpus``.
    """
    if not keyword_tokens:
        return F.lit(0.0)
    tok = F.col(tokens)
    stats = corpus.agg(
        F.struct(
            F.count("*").cast("double").alias("n"),
            F.avg(F.size(tok)).alias("avg_len"),
            *[
                F.sum(F.array_contains(tok, F.lit(t)).cast("long")).cast("double").alias(f"df{i}")
                for i, t in enumerate(keyword_tokens)
            ],
        )
    ).scalar()
    length = F.size(tok).cast("double")
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * length / stats["avg_len"])
    score = F.lit(0.0)
    for i, t in enumerate(keyword_tokens):
        f = F.size(F.filter(tok, _equals(t))).cast("double")
        n_t = stats[f"df{i}"]
        idf = F.log(F.lit(1.0) + (stats["n"] - n_t + 0.5) / (n_t + 0.5))
        score = score + idf * f * F.lit(K1 + 1) / (f + norm)
    return F.round(score, 6)
