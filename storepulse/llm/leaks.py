"""Find benchmark passages in documents, copied or paraphrased.

Passages become TF-IDF vectors over hashed words, with document frequencies
counted over all documents.  A randomised singular value decomposition of the
benchmark's vectors, computed as sums over Spark's partitions, gives a latent
space in which words outside the benchmark vanish.  Windows of every document
are compared there by cosine with the passages, long ones cut into pieces of a
window's size, and the candidates are checked word by word: a long enough common
subsequence with the whole passage, and the answer if the benchmark gives one.

Every document is read whole; the benchmark is the query set, matched in blocks of bounded
size.  What travels to the tasks is the latent table, whose size is bounded by the number
of hashed words, and one block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
DIMS = 48
#: Words in a window, and between the starts of windows.
WINDOW, STEP = 40, 20
#: Pieces of benchmark passages matched at a time.
BLOCK = 4000
#: Least cosine of a candidate; least share of the passage in order; least share of the answer.
MIN_COSINE, MIN_COMMON, MIN_ANSWER = 0.6, 0.6, 0.5
_MARKS = b".,;:!?\"'()[]{}<>|*#$%&-_/"
_MEMORY = 200_000


def plain_words(text: str) -> list[bytes]:
    """Words without case or outer punctuation, as they are compared."""
    return [w.strip(_MARKS) for w in text.lower().encode().split()]


def _feature(word: bytes) -> int:
    return crc32(word) % FEATURES


def _counts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique([_feature(w) for w in words], return_counts=True)


def pieces(text: str) -> list[list[bytes]]:
    """A passage's words in even pieces that a window can cover; one piece up to half a window more."""
    words = [w for w in plain_words(text) if w]
    n = max(1, (len(words) + WINDOW // 2) // WINDOW)
    cuts = [len(words) * k // n for k in range(n + 1)]
    return [words[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]


def _document_frequency(docs: DataFrame, wanted: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all documents each wanted feature occurs, and the number of documents."""
    place = {int(f): i for i, f in enumerate(wanted)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows, known = np.zeros(len(place), np.int64), 0, {}
        for batch in batches:
            for text in batch.column(0).to_pylist():
                rows += 1
                words = set((text or "").lower().encode().split())
                if len(known) > _MEMORY:
                    known.clear()
                for w in words.difference(known):
                    known[w] = place.get(_feature(w.strip(_MARKS)), -1)
                found = {known[w] for w in words}
                found.discard(-1)
                seen[list(found)] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(seen[at], rows))], names=["at", "n"])

    counted = docs.select("text").mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out, total = np.zeros(len(place), np.int64), 0
    for at, n in zip(counted["at"].to_pylist(), counted["n"].to_pylist()):
        if at < 0:
            total = n
        else:
            out[at] = n
    return out, total


def latent_space(passages: DataFrame, features: np.ndarray, idf: np.ndarray, dims: int = DIMS, rounds: int = 2) -> np.ndarray:
    """TF-IDF weighted right singular vectors of the passages' pieces, one row per feature.

    Randomised subspace iteration: each round multiplies the basis by the
    pieces' Gram matrix.  Every partition returns its share of the product,
    summed by Spark; only the features x dims result is orthonormalised here.
    """
    dims = min(dims, len(features))
    basis = np.random.default_rng(7).standard_normal((len(features), dims)).astype(np.float32)
    for _ in range(rounds):

        def multiply(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for piece in chain.from_iterable(pieces(t or "") for t in batch.column(0).to_pylist()):
                    ids, n = _counts(piece)
                    at = np.searchsorted(features, ids)
                    weights = (n * idf[at]).astype(np.float32)
                    weights /= np.linalg.norm(weights) or 1
                    total[at] += np.outer(weights, weights @ basis[at])
            at = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(list(total[at]), pa.list_(pa.float32()))], names=["at", "row"])

        parts = passages.select("text").mapInArrow(multiply, "at bigint, row array<float>")
        summed = parts.groupBy("at").agg(F.array(*[F.sum(F.col("row")[d]) for d in range(dims)]).alias("row")).toArrow()
        product = np.zeros_like(basis)
        if summed.num_rows:
            product[summed["at"].to_numpy()] = np.array(summed["row"].to_pylist(), np.float32)
        basis = np.linalg.qr(product)[0].astype(np.float32)
    return basis * idf[:, None]


def common_length(passage: list[bytes], region: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit per word of the passage."""
    at: dict[bytes, int] = {}
    for i, w in enumerate(passage):
        at[w] = at.get(w, 0) | 1 << i
    full = (1 << len(passage)) - 1
    row = full
    for w in region:
        hit = row & at.get(w, 0)
        row = (row + hit | row - hit) & full
    return len(passage) - row.bit_count()


class Matcher:
    """One block of benchmark passages, ready to be found in texts."""

    def __init__(self, items: list[tuple[int, str, str | None]], features: np.ndarray, table: np.ndarray) -> None:
        self.place = {int(f): i + 1 for i, f in enumerate(features)}
        self.table = np.vstack([np.zeros((1, table.shape[1]), np.float32), table])
        self.known: dict[bytes, int] = {}
        self.items = []
        self.owner = []  # the item that each piece is from
        vectors = []
        for item_id, text, answer in items:
            parts = pieces(text)
            if not parts:
                continue
            self.owner += [len(self.items)] * len(parts)
            self.items.append((item_id, sum(parts, []), [w for w in plain_words(answer or "") if w]))
            vectors += [self.table[[self.place[_feature(w)] for w in p]].sum(axis=0) for p in parts]
        vectors = np.array(vectors, np.float32).reshape(-1, table.shape[1])
        self.norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        self.units = (vectors / self.norms[:, None]).T

    def rows(self, words: list[bytes]) -> np.ndarray:
        known = self.known
        if len(known) > _MEMORY:
            known.clear()
        for w in set(words).difference(known):
            known[w] = self.place.get(_feature(w.strip(_MARKS)), 0)
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def find(self, text: str) -> list[dict]:
        """Items found in a text: item_id, cosine, common (share of the passage in order)."""
        raw = text.lower().encode().split()
        if not raw or not self.items:
            return []
        rows = self.rows(raw)
        hits = np.flatnonzero(rows)
        starts = np.arange(0, max(1, len(raw) - WINDOW + STEP), STEP)
        first, last = np.searchsorted(hits, starts), np.searchsorted(hits, starts + WINDOW)
        sums = np.zeros((len(hits) + 1, self.table.shape[1]))
        np.cumsum(self.table[rows[hits]], axis=0, dtype=np.float64, out=sums[1:])
        latent = (sums[last] - sums[first]).astype(np.float32)
        norms = np.linalg.norm(latent, axis=1)
        strong = np.flatnonzero(norms >= 0.4 * self.norms.min())
        found: dict[int, dict] = {}
        checked = set()
        for at in range(0, len(strong), 1024):
            some = strong[at : at + 1024]
            dots = latent[some] @ self.units
            near = (dots >= MIN_COSINE * norms[some, None]) & (dots >= 0.4 * self.norms)
            for w, p in zip(*np.nonzero(near)):
                i = self.owner[p]
                item_id, words, answer = self.items[i]
                margin = len(words)
                # Neighbouring windows over a long passage share one region.
                shared = max(STEP, margin // 2 // STEP * STEP)
                start = int(starts[some[w]]) // shared * shared
                if (i, start) in checked:
                    continue
                checked.add((i, start))
                region = [x.strip(_MARKS) for x in raw[max(0, start - margin) : start + shared - STEP + WINDOW + margin]]
                common = common_length(words, region) / len(words)
                if common < MIN_COMMON or common <= found.get(i, {"common": 0})["common"]:
                    continue
                if not answer or common_length(answer, region) >= MIN_ANSWER * len(answer):
                    found[i] = {"item_id": item_id, "cosine": float(dots[w, p] / norms[some[w]]), "common": common}
        return list(found.values())

    def column(self) -> Callable[[pa.Array], pa.Array]:
        """``find`` over an Arrow array of texts."""
        kind = pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("common", pa.float64())])

        def match(texts: pa.Array) -> pa.Array:
            return pa.array([self.find(t or "") for t in texts.to_pylist()], pa.list_(kind))

        return match


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str, str | None]]]:
    """The benchmark's items, as many at a time as have ``BLOCK`` pieces."""
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        block.append(tuple(row))
        size += max(1, len(pieces(row["text"])))
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def _searches(docs: DataFrame, benchmark: DataFrame) -> Iterator[Callable[..., Column]]:
    """For each block of the benchmark: a function from a text column to the leaks found in it."""
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", "text", answer.alias("answer")).where("text IS NOT NULL")
    words = F.arrow_udf(lambda texts: pa.array([_counts([w for w in plain_words(t) if w])[0] for t in texts.to_pylist()], pa.list_(pa.int64())), "array<bigint>")
    used = items.select(F.explode(words("text")).alias("feature")).distinct()
    features = np.sort(used.toArrow()["feature"].to_numpy())  # FEATURES at most
    if not len(features):
        return
    frequency, total = _document_frequency(docs, features)
    idf = np.log((total + 1) / (frequency + 1)).astype(np.float32) + np.float32(0.01)
    table = latent_space(items, features, idf)
    for block in _blocks(items):
        yield F.arrow_udf(Matcher(block, features, table).column(), "array<struct<item_id: bigint, cosine: double, common: double>>")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, cosine and common for every benchmark passage found in a document.

    ``benchmark`` needs item_id and text, and may have ``answer``; where it gives
    one, a document must hold that too.  ``common`` is the share of the
    passage's words that the document has in order.  Null and empty texts, on
    either side, never match; repeated rows give repeated results.
    """
    found = docs.sparkSession.sql("SELECT 0L AS doc_id, 0L AS item_id, 0D AS cosine, 0D AS common WHERE false")
    for search in _searches(docs, benchmark):
        found = found.unionByName(docs.select("doc_id", F.explode(search("text")).alias("leak")).select("doc_id", "leak.*"))
    return found


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in whose text no benchmark passage is found.

    Each row is judged where it is read, so no text is shuffled.
    """
    clean = docs
    for search in _searches(docs, benchmark):
        clean = clean.where(F.size(search("text")) == 0)
    return clean
