"""A text quality classifier on learned subword embeddings.

Words and their character trigrams are hashed to a table of learned vectors.
A document's vector is the mean over its words, and a softmax layer gives the
probability of good quality.  Table and layer are trained by stochastic
gradient descent on a bounded sample of labelled documents.

Since the output depends on the mean vector linearly up to the softmax, a trained table shrinks to
one number per hashed subword.  Scoring a text then adds up one number per word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
#: Labelled documents that training reads at most.
SAMPLE_ROWS = 6000
_MEMORY = 200_000  # words whose value a worker remembers


def subwords(word: bytes) -> list[int]:
    """Buckets of a word and of its character trigrams, ends marked."""
    text = f"<{word.decode()}>"
    return [crc32(word) % BUCKETS, *(crc32(text[i : i + 3].encode(), 7) % BUCKETS for i in range(len(text) - 2))]


#: Stands for a word that repeats the one before it.
_AGAIN = crc32(b"\x00again") % BUCKETS


def document_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their weights, which add up to 1 for a text with words."""
    words = text.encode().split()
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    weights: dict[int, float] = {}
    names, counts = np.unique(np.array(words, object), return_counts=True)
    for word, n in zip(names, counts):
        ids = subwords(word)
        for i in ids:
            weights[i] = weights.get(i, 0.0) + n / len(ids)
    weights[_AGAIN] = weights.get(_AGAIN, 0.0) + sum(a == b for a, b in zip(words, words[1:]))
    total = np.fromiter(weights.values(), np.float32) / len(words)
    return np.fromiter(weights.keys(), np.int32), total


def train(rows: Iterable[tuple[np.ndarray, np.ndarray, int]], dim: int = 8, epochs: int = 12, rate: float = 2.0, seed: int = 1) -> np.ndarray:
    """Value of each bucket for the log-odds of class 1; the last entry is the bias.

    ``rows`` holds (buckets, weights, class).  Without rows all values are 0.
    """
    rows = list(rows)
    random = np.random.default_rng(seed)
    table = random.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    layer, bias = np.zeros((dim, 2), np.float32), np.zeros(2, np.float32)
    if not rows:
        return np.zeros(BUCKETS + 1, np.float32)
    steps, done = epochs * len(rows), 0
    for _ in range(epochs):
        for k in random.permutation(len(rows)):
            ids, weights, label = rows[k]
            pace = rate * (1 - done / steps)
            done += 1
            mean = weights @ table[ids] if len(ids) else np.zeros(dim, np.float32)
            out = mean @ layer + bias
            error = np.exp(out - out.max())
            error /= error.sum()
            error[label] -= 1
            back = layer @ error
            layer -= pace * np.outer(mean, error)
            bias -= 0.05 * pace * error
            if len(ids):
                table[ids] -= pace * np.outer(weights, back)
    return np.append(table @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0]).astype(np.float32)


def _features(texts: pa.Array) -> pa.Array:
    rows = [document_features(t or "") for t in texts.to_pylist()]
    ids = pa.array([r[0] for r in rows], pa.list_(pa.int32()))
    return pa.StructArray.from_arrays([ids, pa.array([r[1] for r in rows], pa.list_(pa.float32()))], names=["ids", "weights"])


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the ids, kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Train on at most ``sample_rows`` labelled documents that aren't held out.

    ``labels`` needs doc_id and quality (0 or 1; other rows are left out).
    The sample is the rows with the smallest hash of their id, so reruns agree.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sample = usable.select("doc_id", "quality").distinct().orderBy(F.xxhash64("doc_id"), "quality").limit(sample_rows)
    features = F.arrow_udf(_features, "struct<ids: array<int>, weights: array<float>>")
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "quality", F.xxhash64("text").alias("of"), features("text").alias("f"))
    # An id may name many documents, so repeats go and the limit holds again before rows reach the driver.
    rows = rows.dropDuplicates(["doc_id", "quality", "of"]).orderBy(F.xxhash64("doc_id"), "quality", "of").limit(sample_rows)
    table = rows.select("doc_id", "quality", "of", "f.*").toArrow().sort_by([(c, "ascending") for c in ("doc_id", "quality", "of")])
    ids, weights, classes = (table[c].to_pylist() if c == "quality" else table[c] for c in ("ids", "weights", "quality"))
    return train((i.values.to_numpy(), w.values.to_numpy(), int(c)) for i, w, c in zip(ids, weights, classes))


def score_texts(texts: list[str | None], values: np.ndarray, known: dict[bytes, float]) -> list[float]:
    """Probability of class 1 for each text; ``known`` remembers words' values."""
    out, again, bias = [], float(values[_AGAIN]), float(values[-1])

    def value(word: bytes) -> float:
        ids = subwords(word)
        known[word] = v = float(values[ids].sum()) / len(ids)
        return v

    for text in texts:
        words = (text or "").encode().split()
        total = 0.0
        if len(known) > _MEMORY:
            known.clear()
        if words:
            get = known.get
            total = sum(v if (v := get(w)) is not None else value(w) for w in words)
            total += again * sum(map(bytes.__eq__, words, words[1:]))
            total /= len(words)
        out.append((1 + math.tanh((total + bias) / 2)) / 2)  # the logistic function, without overflow
    return out


def score(text: Column, values: np.ndarray) -> Column:
    """Probability that a text is of good quality, between 0 and 1."""
    known: dict[bytes, float] = {}

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts.to_pylist(), values, known), pa.float64())

    return scored(text)


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold`` up), one row per input row.

    A null text is scored like an empty one, by the bias alone.  A null
    doc_id is not held out and never trained on.
    """
    values = fit(docs, labels)
    scored = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score(F.col("text"), values).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``.

    Null and empty texts are scored by the bias alone, so all of them stay or all go.
    """
    return docs.where(score(F.col("text"), fit(docs, labels)) >= threshold)
