"""The best-matching documents of every query, by bit-sliced signatures and exact scores.

Documents are indexed in blocks of similar length.  Each term of a document sets a
few bits of its signature, a Bloom filter, and sets further ones for each frequency
that it reaches.  A block stores its signatures by bit: one bitmap over the block's
documents for every signature bit.  The bitmaps of a term, combined, mark all
documents that hold it, and a few that don't, so weighted sums of bitmaps never lie
below the true scores.

A search takes the documents with the highest such bounds, scores them, and then
scores every document whose bound reaches the lowest score among them.  All others
are proven to rank lower.  Scores are whole numbers, so results don't depend on how
the table is divided.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.common import stored

#: A term is a run of characters other than ASCII controls, blanks and punctuation; only A-Z are lower-cased.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PLAIN = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))

BITS = 8  # signature bits set by one entry
ROOM = 14  # signature bits for one entry, at least
BLOCK_DOCS = 2048
BLOCK_BITS = 1 << 27
POOL_BYTES = 16 << 20  # of text, dealt into blocks at a time
QUERY_TERMS = 1 << 14  # in one block of queries
TRIED = 4  # documents scored to find the lowest score that matters, for each one wanted

#: Term frequencies with signature bits of their own.
STEPS = [1, 2, 3, 4]
while STEPS[-1] < 1 << 32:
    STEPS.append(STEPS[-1] * 3 // 2)
_STEPS = np.array(STEPS)

INDEX = (
    "doc_ids array<bigint>, sizes array<bigint>, copies array<int>, width bigint, slices binary, "
    "texts array<string>, vocabulary array<string>, frequency array<bigint>"
)


def terms(text: str) -> list[bytes]:
    return text.encode().translate(_PLAIN).split()


def _bits(hashes: np.ndarray, step: np.ndarray | int, width: int) -> np.ndarray:
    """The signature bits of each term hash at one of ``STEPS``: an array with ``BITS`` columns."""
    x = (hashes + np.uint64(0x9E3779B97F4A7C15) * np.asarray(step, np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    stride = x >> np.uint64(33) | np.uint64(1)
    return ((x[:, None] + stride[:, None] * np.arange(BITS, dtype=np.uint64)) & np.uint64(width - 1)).astype(np.int64)


def _blocks(pool: list[tuple[int | None, str]]) -> Iterator[pa.RecordBatch]:
    """Index rows for some documents; the first has the document frequencies of them all."""
    pool.sort(key=lambda r: (r[0] is None, r[0]))
    frequency: Counter[bytes] = Counter()
    known: dict[bytes, int] = {}
    seen: Counter[bytes] = Counter()
    classes: dict[int, list] = {}
    for doc_id, text in pool:
        words = terms(text)
        if not words:
            continue
        counts = Counter(words)
        frequency.update(counts.keys())
        for w in counts:
            if w not in known:
                known[w] = xxhash.xxh3_64_intdigest(w)
        hashes = np.fromiter(map(known.__getitem__, counts), np.uint64, len(counts))
        reached = np.searchsorted(_STEPS, np.fromiter(counts.values(), np.int64, len(counts)), "right")
        width = 1 << max(8, int(ROOM * reached.sum()).bit_length())
        digest = xxhash.xxh3_128_digest(b" ".join(words))
        classes.setdefault(width, []).append((doc_id, len(words), seen[digest], text, hashes, reached))
        seen[digest] += 1
    common = [[w.decode() for w in frequency], list(frequency.values())]
    for width, docs in classes.items():
        at_once = max(1, min(BLOCK_DOCS, BLOCK_BITS // width))
        for start in range(0, len(docs), at_once):
            ids, sizes, copies, texts, hashes, reached = zip(*docs[start : start + at_once])
            entries = np.concatenate(reached)
            first = np.repeat(np.cumsum(entries) - entries, entries)
            step = np.arange(len(first)) - first
            column = np.repeat(np.arange(len(ids)), [r.sum() for r in reached])
            marks = np.zeros((width, len(ids)), bool)
            marks[_bits(np.repeat(np.concatenate(hashes), entries), step, width), column[:, None]] = True
            slices = np.packbits(marks, axis=1).tobytes()
            row = [ids, sizes, copies, width, slices, texts, *common]
            kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.string()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=[c.split()[0] for c in INDEX.split(", ")])
            common = [[], []]


def build_index(docs: DataFrame) -> DataFrame:
    """A stored index over all rows of ``docs`` (doc_id, text) with a term, one row per block of documents."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                pool.append((doc_id.as_py(), text.as_py()))
                size += len(pool[-1][1])
                if size >= POOL_BYTES:
                    yield from _blocks(pool)
                    pool, size = [], 0
        yield from _blocks(pool)

    index = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text").mapInArrow(build, INDEX)
    return stored(index.select(F.monotonically_increasing_id().alias("block"), "*"), "search-index")


class Queries:
    """One block of queries with their term weights, and the corpus sizes that scores need."""

    def __init__(self, items: list[tuple[int, dict[bytes, int]]], docs: int, words: int) -> None:
        self.ids = [i for i, _ in items]
        self.weights = dict(items)
        self.docs, self.words = docs, words
        place = {t: i for i, t in enumerate(dict.fromkeys(t for _, w in items for t in w))}
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, place), np.uint64, len(place))
        self.table = np.zeros((len(items), len(place)))
        for row, (_, weights) in zip(self.table, items):
            row[[place[t] for t in weights]] = list(weights.values())

    def length(self, n: int) -> int:
        """Length norm of a document of ``n`` terms, in percent of the mean."""
        return 100 - 75 + 75 * n * self.docs // self.words

    def score(self, text: str, ids: list[int]) -> list[dict]:
        words = terms(text)
        counts, m = Counter(words), self.length(len(words))
        found = []
        for i in ids:
            shared = ((w, counts[t]) for t, w in self.weights[i].items() if t in counts)
            found.append({"query": i, "score": sum(w * (10**9 * tf // (1000 * tf + 8 * m)) for w, tf in shared)})
        return found

    def bounds(self, sizes: list[int], width: int, slices: bytes) -> np.ndarray:
        """For each query and document of a block: a number that its score doesn't exceed."""
        bitmaps = np.frombuffer(slices, np.uint8).reshape(width, -1)
        m = np.array([self.length(n) for n in sizes])
        total = np.zeros((len(self.ids), len(sizes)))
        live, before, reached = np.arange(len(self.hashes)), 0, np.uint8(255)
        for step, most in enumerate(_STEPS[1:] - 1):
            marks = np.bitwise_and.reduce(bitmaps[_bits(self.hashes[live], step, width)], axis=1) & reached
            some = marks.any(axis=1)
            live, reached = live[some], marks[some]
            if not len(live):
                break
            gain = 10**9 * most // (1000 * most + 8 * m)
            total += self.table[:, live] @ np.unpackbits(reached, axis=1, count=len(sizes)).astype(np.float64) * (gain - before)
            before = gain
        return total


def _highest(index: DataFrame, queries: Queries, k: int, copies: int) -> DataFrame:
    """The ``k`` documents of each task with the highest bounds for each query: query, block, place, bound."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((len(queries.ids), k))
        where = np.zeros((len(queries.ids), k, 2), np.int64)
        for block, bounds in _bounds(batches, queries, copies):
            places = np.zeros((len(queries.ids), bounds.shape[1], 2), np.int64)
            places[:, :, 0], places[:, :, 1] = block, np.arange(bounds.shape[1])
            bounds, places = np.hstack([best, bounds]), np.hstack([where, places])
            top = np.argpartition(-bounds, k - 1, axis=1)[:, :k]
            best, where = np.take_along_axis(bounds, top, 1), np.take_along_axis(places, top[:, :, None], 1)
        yield _places(queries, best, where, best > 0)

    return index.select("block", "sizes", "copies", "width", "slices").mapInArrow(search, "query bigint, block bigint, place bigint, bound double")


def _reaching(index: DataFrame, queries: Queries, k: int, least: np.ndarray) -> DataFrame:
    """All documents whose bound is at least the query's number in ``least``: query, block, place, bound."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, bounds in _bounds(batches, queries, k):
            where = np.zeros((*bounds.shape, 2), np.int64)
            where[:, :, 0], where[:, :, 1] = block, np.arange(bounds.shape[1])
            yield _places(queries, bounds, where, (bounds > 0) & (bounds >= least[:, None]))

    return index.select("block", "sizes", "copies", "width", "slices").mapInArrow(search, "query bigint, block bigint, place bigint, bound double")


def _bounds(batches: Iterator[pa.RecordBatch], queries: Queries, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each block's number and bounds; ``k`` copies with smaller ids prove that a document is not needed."""
    for batch in batches:
        for block, sizes, copies, width, slices in zip(*batch.columns):
            bounds = queries.bounds(sizes.as_py(), width.as_py(), slices.as_buffer())
            bounds[:, copies.values.to_numpy() >= k] = 0
            yield block.as_py(), bounds


def _places(queries: Queries, bounds: np.ndarray, where: np.ndarray, chosen: np.ndarray) -> pa.RecordBatch:
    blocks, places = where[chosen].T
    columns = [np.array(queries.ids, np.int64)[np.nonzero(chosen)[0]], blocks, places, bounds[chosen]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "block", "place", "bound"])


def _ranked(rows: DataFrame, k: int, *order: F.Column) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)


def _scored(index: DataFrame, queries: Queries, places: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of the documents at ``places``, by exact score: query, doc_id, score, rank."""

    def score(texts: pa.Array, ids: pa.Array) -> pa.Array:
        found = [queries.score(t.as_py(), i.as_py()) for t, i in zip(texts, ids)]
        return pa.array(found, pa.list_(pa.struct([("query", pa.int64()), ("score", pa.int64())])))

    wanted = places.groupBy("block", "place").agg(F.collect_list("query").alias("queries"))
    chosen = wanted.join(index.select("block", "doc_ids", "texts"), "block")
    chosen = chosen.select(F.expr("doc_ids[place]").alias("doc_id"), F.expr("texts[place]").alias("text"), "queries")
    scores = F.arrow_udf(score, "array<struct<query: bigint, score: bigint>>")
    found = chosen.select("doc_id", F.inline(scores("text", "queries"))).where("score > 0")
    return _ranked(found, k, F.desc("score"), F.asc_nulls_last("doc_id"))


def _weighted(items: DataFrame, index: DataFrame, docs: int) -> Iterator[list[tuple[int, dict[bytes, int]]]]:
    """The queries with the summed weight of each term that some document has, in blocks of bounded size."""
    used = items.select("query", F.explode("terms").alias("term")).groupBy("query", "term").agg(F.count("*").alias("times"))
    counts = index.select(F.explode(F.arrays_zip("vocabulary", "frequency")).alias("e")).select(F.col("e.vocabulary").alias("term"), "e.frequency")
    counts = counts.join(used.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("frequency").alias("df"))
    rows = used.join(counts, "term").groupBy("query").agg(F.collect_list(F.struct("term", "times", "df")).alias("terms"))
    block, size = [], 0
    for query, found in rows.toLocalIterator():
        weights = {t.encode(): times * math.floor(1000 * math.log((2 * docs + 2) / (2 * df + 1))) for t, times, df in found}
        if block and size + len(weights) > QUERY_TERMS:
            yield block
            block, size = [], 0
        block.append((query, weights))
        size += len(weights)
    if block:
        yield block


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents for every row of ``queries`` (item_id, text).

    A term weighs floor(1000 ln((2N + 2) / (2df + 1))), and counts for its
    frequency in the document, dampened and set against the document's length.
    Documents without a common term are left out, so a query may have fewer than
    ``k``, or none.  Equal scores rank by doc_id, null last.  Null and empty texts
    match nothing on either side; repeated rows rank as rows of their own.
    """
    found = docs.sparkSession.sql("SELECT 0L AS query, 0L AS doc_id, 0L AS score, 0 AS rank WHERE false")
    plain = F.translate("text", UPPER, LOWER)
    items = queries.select(F.monotonically_increasing_id().alias("query"), "item_id", F.regexp_extract_all(plain, F.lit(TERM), 0).alias("terms"))
    items = stored(items, "search-queries")
    index = build_index(docs)
    size = index.select(F.size("sizes").cast("bigint").alias("docs"), F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("words"))
    n_docs, n_words = size.agg(F.sum("docs"), F.sum("words")).first()
    for block in _weighted(items, index, n_docs or 0):
        batch = Queries(block, n_docs, n_words)
        first = _ranked(_highest(index, batch, TRIED * k, k), TRIED * k, F.desc("bound"), F.col("block"), F.col("place"))
        lowest = _scored(index, batch, first, k).groupBy("query").agg(F.count("*"), F.min("score")).collect()  # one row per query of the block
        enough = {query: score for query, n, score in lowest if n == k}
        least = np.array([enough.get(i, 0) for i in batch.ids], np.float64)
        found = found.unionByName(_scored(index, batch, stored(_reaching(index, batch, k, least), "search-places"), k))
    return found.join(items.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
