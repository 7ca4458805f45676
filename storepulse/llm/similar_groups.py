"""Groups of texts whose word shingles largely agree, by fast similarity sketches.

A text is the set of its distinct word shingles.  Its sketch has one smallest
hash for each of ``BINS`` places.  In every round each shingle is hashed to one
place, with a value that grows with the round; after as many rounds as there are
places, each remaining round gives all shingles to one place.  So every place is
filled, however small the set, while a large set needs one round or two, and two
sketches agree in a share of places that keeps close to the similarity of the sets.

Sketches are cut into bands.  Texts that share a band are candidates, and groups of
candidates are compared on their full sets: two texts of 85% similarity share no
band once in 700 million times.  Equal sets are one row from the start.  A group of
candidates of any size is compared in blocks, which report only the links that
join something new.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.common import likely_among, stored
from storepulse.llm.fuzzy_groups import connected

BINS = 512
BAND = 8  # places in one band
#: Shingles in one block of a group of candidates.
BLOCK = 1 << 20
_CHUNK = 1 << 15
_CELLS = 1 << 12  # hashes made at a time while small sets fill their sketch
_ODD = np.uint64(0xBF58476D1CE4E5B9)


def shingle_set(text: str, shingle_words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A-Z are lower-cased; a word is a run without ASCII white space.  Fewer
    words than a shingle has are one shingle; no words are an empty set.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    width = min(shingle_words, len(words))
    parts = []
    for start in range(0, len(words) - width + 1, _CHUNK):
        part = words[start : start + _CHUNK + width - 1]
        parts.append(np.fromiter(map(digest, map(join, zip(*(part[k:] for k in range(width))))), np.uint64))
    return np.unique(np.concatenate(parts))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * _ODD
    return x ^ x >> np.uint64(29)


@lru_cache(maxsize=4)
def _seeds(bins: int) -> np.ndarray:
    return np.random.default_rng(12).integers(0, 1 << 63, 2 * bins, np.uint64)


def sketch(shingles: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One value for each of ``bins`` places (a power of two); equal ones mark shared shingles."""
    seeds, empty = _seeds(bins), np.iinfo(np.uint64).max
    used = np.uint64(64 - 2 * bins.bit_length())  # bits of a value below its round
    filled = np.full(bins, empty, np.uint64)
    at_once = max(1, _CELLS // len(shingles))
    for first in range(0, bins, at_once):
        rounds = np.arange(first, min(bins, first + at_once), dtype=np.uint64)[:, None]
        hashes = _mixed(shingles ^ seeds[first : first + len(rounds), None])
        places = (hashes & np.uint64(bins - 1)).view(np.int64)
        hashes >>= np.uint64(64) - used
        hashes |= rounds << used
        np.minimum.at(filled, places.ravel(), hashes.ravel())
        if filled.max() < empty:
            return filled
    rest = np.flatnonzero(filled == empty)
    for first in range(0, len(rest), at_once):
        some = rest[first : first + at_once]
        hashes = _mixed(shingles ^ seeds[bins + some, None]).min(axis=1)
        filled[some] = (bins + some).astype(np.uint64) << used | hashes >> np.uint64(64) - used
    return filled


def band_keys(places: np.ndarray, band: int = BAND) -> np.ndarray:
    """One 64-bit key for each band of a sketch."""
    rows = places.reshape(-1, band)
    keys = np.arange(len(rows), dtype=np.uint64)
    for column in rows.T:
        keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def _described(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Size, digest and band keys of each text's set."""
    sizes, digests, keys = [], [], []
    for text in texts:
        found = shingle_set(text.as_py() or "", shingle_words)
        sizes.append(len(found))
        digests.append(xxhash.xxh3_128_digest(found.tobytes()))
        keys.append(band_keys(sketch(found)).view(np.int64) if len(found) else np.zeros(0, np.int64))
    ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
    flat = pa.ListArray.from_arrays(ends, np.concatenate(keys) if keys else np.zeros(0, np.int64))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), flat], names=["n", "digest", "keys"])


def joining_links(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of sets with intersection * 100 >= union * percent that connect all that are linked.

    With two values in ``side``, only sets of different sides are compared.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(codes.max() + 1, bool)
    top = np.arange(len(sets))  # of each set, a number for all connected ones
    split = np.searchsorted(side, 1) if side[-1] else 0
    links = []
    for i in range(split or len(sets) - 1):
        rest = max(i + 1, split)
        own = codes[starts[i] : starts[i + 1]]
        marked[own] = True
        shared = np.add.reduceat(marked[codes[starts[rest] :]], starts[rest:-1] - starts[rest], dtype=np.int64)
        marked[own] = False
        for j in (rest + np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[rest:] - shared))).tolist():
            if top[i] != top[j]:
                links.append((i, j))
                top[top == top[j]] = top[i]
    return links


def _verified(members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) within groups of candidates (root, node, n, text) that connect all that are similar."""
    blocks = members.groupBy("root").agg(F.expr(f"1 + sum(n) div {BLOCK}").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).alias("own")
    dealt = members.join(blocks, "root").select("root", "node", "text", own, F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
    pairs = dealt.select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), F.col("own"), "node", "text")

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("own")
        side = (rows["own"].to_numpy() != rows["i"].to_numpy()).astype(np.int64)
        nodes = rows["node"].to_numpy()
        links = []
        if len(nodes) > 1 and (side[-1] or rows["i"][0] == rows["j"][0]):
            sets = [shingle_set(t.as_py(), shingle_words) for t in rows["text"]]
            links = joining_links(sets, side, percent)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table([pa.array(nodes[a]), pa.array(nodes[b])], names=["a", "b"])

    return pairs.groupBy("root", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def _smallest_first(near: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same nodes as ``near``, about one for each node.

    A node and all that it is linked with are linked with the smallest of them.  In a
    large group these are the same few nodes for everyone, so nearly all links coincide.
    There is one link for a band at most, so a node's links fit an array.
    """
    around = near.groupBy("a").agg(F.collect_set("b").alias("others")).select(F.array_append("others", F.col("a")).alias("nodes"))
    pairs = around.select(F.explode("nodes").alias("a"), F.array_min("nodes").alias("b"))
    return pairs.where("a != b").distinct()


def similar_text_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, one row per input row.

    Texts are linked if ``percent`` of their distinct shingles together are common
    to both.  ``component_id`` is the smallest doc_id that links reach, the
    document's own included; null ids never count, and a group of only null ids
    has none.  Null, empty and blank texts have no shingles and are linked with
    nothing, so each is its own group.
    """
    described = F.arrow_udf(lambda texts: _described(texts, shingle_words), "struct<n: bigint, digest: binary, keys: array<bigint>>")
    rows = docs.select("doc_id", "text", described("text").alias("set"))
    rows = stored(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", "set.*"), "sketches")
    sets = rows.where("n > 0").groupBy("digest").agg(F.min("row").alias("node"), F.min("doc_id").alias("first"), F.first("keys").alias("keys"))
    sets = stored(sets, "shingle-sets")
    bands = sets.select("node", F.explode("keys").alias("key"))
    leaders = bands.groupBy("key").agg(F.min("node").alias("leader"), F.count("*").alias("members")).where("members > 1")
    near = bands.join(leaders, "key").where("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    candidates = connected(_smallest_first(near))
    texts = likely_among(rows.select("row", "text", "n"), "row", candidates, "node")
    members = candidates.join(texts, F.col("node") == F.col("row")).select("root", "node", "n", "text")
    links = stored(_verified(members, shingle_words, percent), "similar-pairs")
    roots = connected(links)
    rooted = stored(sets.join(roots, "node", "left").select("digest", "first", F.coalesce("root", "node").alias("root")), "similar-roots")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("digest", "component_id")
    found = rows.where("n > 0").join(groups, "digest").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return found.unionByName(rows.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))
