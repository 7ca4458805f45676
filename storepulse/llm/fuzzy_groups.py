"""Groups of near-duplicate texts by SimHash fingerprints and a Golay code.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's word shingles.  Fingerprints that differ in at most 2 bits are linked.

To find links without comparing all pairs, a fingerprint is cut into three
segments.  With 2 differing bits at most, going round the three there is a
segment without a difference whose next one has at most 1.  The first is
matched exactly, the second through the binary Golay code of length 23: every
word has a codeword within 3 bits, which lies within 4 bits of any word 1 bit
away.  So one side of the join uses the nearest codeword and the other all
codewords within 4 bits, about five each, and no link is lost.

Equal fingerprints are merged first, so a group of exact copies of any size is
one row in the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.common import stored

MAX_BITS = 2
#: First bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
_GENERATOR = 0b110001110101  # of the Golay code, as a polynomial over GF(2)
_CHUNK = 1 << 15


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """SimHash of a text as an unsigned 64-bit number.

    A-Z are lower-cased; a word is a run without ASCII white space.  A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    counts = np.zeros(64, np.int64)
    for start in range(0, n, _CHUNK):
        part = words[start : start + _CHUNK + width - 1]
        shingles = zip(*(part[k:] for k in range(width)))
        hashes = np.fromiter((digest(join(s), 42) for s in shingles), np.dtype("<u8"))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def _remainder(words: np.ndarray) -> np.ndarray:
    """Syndromes: 23-bit words modulo the generator polynomial."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, _GENERATOR << (bit - 11), 0)
    return words


@lru_cache(maxsize=1)
def _errors() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the error patterns of up to 4 bits, lightest first, and their number."""
    patterns = np.array([sum(1 << b for b in bits) for w in range(5) for bits in combinations(range(23), w)])
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for pattern, syndrome in zip(patterns.tolist(), _remainder(patterns).tolist()):
        found[syndrome].append(pattern)
    sizes = np.array([len(f) for f in found])
    table = np.zeros((1 << 11, sizes.max()), np.int64)
    for row, f in zip(table, found):
        row[: len(f)] = f
    return table, sizes


def segment_keys(fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each pair of segments: keys (one column per nearby codeword, the nearest first) and their number.

    A key joins the pair's number, the exact segment and the codeword's 12
    leading bits, which identify it.
    """
    errors, sizes = _errors()
    parts = [(fingerprints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    for pair in range(3):
        exact, fuzzy = parts[pair], parts[(pair + 1) % 3]
        syndromes = _remainder(fuzzy)
        codewords = (fuzzy[:, None] ^ errors[syndromes]) >> 11
        yield ((pair << 22 | exact) << 12)[:, None] | codewords, sizes[syndromes]


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    values = np.array([fingerprint(t or "", shingle_words) for t in texts.to_pylist()], np.uint64)
    return pa.array(values.view(np.int64))


def _keys(fingerprints: pa.Array) -> pa.Array:
    """Nearest keys, and all keys, of each fingerprint."""
    near, every, sizes = [], [], []
    for keys, n in segment_keys(fingerprints.to_numpy().view(np.uint64)):
        near.append(keys[:, 0])
        every.append(np.where(np.arange(keys.shape[1]) < n[:, None], keys, -1))
        sizes.append(n)
    table = np.hstack(every)
    ends = np.concatenate([[0], np.cumsum(sum(sizes))]).astype(np.int32)
    three = np.arange(0, 3 * len(fingerprints) + 1, 3, dtype=np.int32)
    lists = [pa.ListArray.from_arrays(three, np.stack(near, 1).ravel()), pa.ListArray.from_arrays(ends, table[table >= 0])]
    return pa.StructArray.from_arrays(lists, names=["near", "every"])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in 1 or 2 bits; each pair at least once."""
    keys = F.arrow_udf(_keys, "struct<near: array<bigint>, every: array<bigint>>")
    keyed = stored(prints.select("fingerprint", keys("fingerprint").alias("keys")), "simhash-keys")
    left = keyed.select(F.col("fingerprint").alias("a"), F.explode("keys.near").alias("key"))
    right = keyed.select(F.col("fingerprint").alias("b"), F.explode("keys.every").alias("key"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return left.join(right, "key").where((F.col("a") != F.col("b")) & (apart <= MAX_BITS)).select("a", "b")


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node it is connected to.

    Each round takes the smallest label around a node, then that label's own
    label, until nothing changes; labels are stored after every round.
    """
    edges = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("root")), "labels")
    while True:
        around = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("around"))
        stepped = labels.join(around, F.col("node") == F.col("a")).select("node", F.col("root").alias("old"), F.least("root", "around").alias("root"))
        further = labels.select(F.col("node").alias("via"), F.col("root").alias("further"))
        step = stored(stepped.join(further, F.col("root") == F.col("via")).select("node", "old", F.least("root", "further").alias("root")), "labels")
        labels = step.select("node", "root")
        if step.where("root != old").isEmpty():
            return labels


def _rooted_groups(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, fingerprint, component_id and root, the smallest fingerprint of the row's group."""
    hashed = F.arrow_udf(lambda texts: _fingerprints(texts, shingle_words), "bigint")
    prints = stored(docs.select("doc_id", hashed("text").alias("fingerprint")), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    roots = connected(fingerprint_links(distinct)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    rooted = stored(rooted, "simhash-roots")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id", "root")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id", "root")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, fingerprint (bigint) and component_id, one row per input row.

    ``component_id`` is the smallest doc_id that links reach, the document's
    own included; null ids never count, and a group of only null ids has none.
    Texts without words, null included, have fingerprint 0 and are linked like
    any other.
    """
    return _rooted_groups(docs, shingle_words).drop("root")


def one_per_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the smallest doc_id.

    A row without an id stays only if its whole group has none; then one row of the
    group stays.  Where an id repeats, each of its rows is judged by its own text.
    """
    groups = _rooted_groups(docs.select("doc_id", "text"), shingle_words)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("root", F.col("doc_id").alias("kept_id"))
    kept = stored(kept.agg(F.min("fingerprint").alias("kept_print")).drop("root"), "simhash-kept")
    unclear = docs.groupBy(F.col("doc_id").alias("unclear_id")).agg(F.count("*").alias("n")).where("n > 1 OR unclear_id IS NULL")
    unclear = stored(unclear.select("unclear_id"), "simhash-unclear-ids")
    rows = docs.select(F.struct("*").alias("doc"))
    # The kept ids grow with the corpus, so they are merged with the texts at every size, never broadcast.
    by_id = F.expr("doc.doc_id = kept_id")
    if unclear.isEmpty():
        return rows.join(kept.hint("merge"), by_id).select("doc.*")
    clear = kept.join(unclear, F.col("kept_id") == F.col("unclear_id"), "left_anti")
    single = rows.join(clear.hint("merge"), by_id).select("doc.*")
    # An id that doesn't name one row can't decide; the fingerprints of these rows do.
    hashed = F.arrow_udf(lambda texts: _fingerprints(texts, shingle_words), "bigint")
    several = rows.where("doc.doc_id IS NULL").unionByName(
        rows.join(unclear.hint("merge"), F.expr("doc.doc_id = unclear_id"), "left_semi")
    )
    several = several.select("doc", F.col("doc.doc_id").alias("id"), hashed("doc.text").alias("print")).dropDuplicates(["id", "print"])
    return single.unionByName(several.join(kept.hint("merge"), F.expr("id <=> kept_id AND print = kept_print")).select("doc.*"))
