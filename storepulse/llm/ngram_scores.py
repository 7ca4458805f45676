"""Stupid-backoff language model scores, from n-gram counts over the whole corpus.

Documents are dealt into batches.  A batch sends each distinct n-gram once,
with its count, to the table partition that the n-gram's hash names; the
partition adds up the counts of all batches and answers each with the totals.
Joined back to their batch, the totals score its documents.  However common an
n-gram is, a batch sends one entry for it, and the numbers of batches and
partitions grow with the corpus, so no task grows with it.  A batch sends rows
only to partitions that its n-grams name, so the exchange grows with the
n-grams, not with batches times partitions.

Most n-grams occur once, in one batch.  So sorted codes travel as differences, in as
few bytes as the largest one needs, and an answer holds what other batches add to a
count, mostly nothing.  Counts take one bit where they are as usual.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes in one batch, and behind one partition of the count table.
BATCH_BYTES = 16 << 20
#: Bits of an n-gram's code.  Among ten billion n-grams, one in seven million shares its code with another.
CODE_BITS = 56
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Stands for any word, so its count is the corpus length.  The smallest code, so it sorts first.
_ANY = np.zeros(1, np.uint64)


def gram_codes(text: str, order: int) -> list[np.ndarray]:
    """Codes of a text's 1-grams, 2-grams and so on; entry i of each starts at word i."""
    words = text.encode().split()
    first = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    codes = [first]
    for k in range(1, order):
        codes.append(codes[-1][:-1] * _STEP + first[k:])
    return [c >> np.uint64(64 - CODE_BITS) for c in codes]


def all_codes(texts: Iterable[str | None], order: int) -> tuple[np.ndarray, list[int]]:
    """Code 0 for any word, then the codes of each text, order after order; and each text's number of words."""
    grams = [gram_codes(t or "", order) for t in texts]
    return np.concatenate([_ANY, *(c for codes in grams for c in codes)]), [len(codes[0]) for codes in grams]


def run_starts(codes: np.ndarray) -> np.ndarray:
    """Where each distinct code begins among sorted ones."""
    return np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))


def in_places(places: np.ndarray, values: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Values of the sorted distinct codes, one for each code in the order before sorting.

    ``places`` is the order that sorted the codes.  Each value is written to its places at once,
    since looking up each code among millions would take most of the time.
    """
    found = np.empty(len(places), values.dtype)
    found[places] = np.repeat(values, times)
    return found


def pack_codes(codes: np.ndarray) -> bytes:
    """Ascending codes as differences of equal width."""
    steps = np.diff(codes, prepend=np.uint64(0))
    first, steps[0] = steps[0], 0
    width = max(1, (int(steps.max()).bit_length() + 7) // 8)
    return first.tobytes() + steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack_codes(packed: bytes, n: int) -> np.ndarray:
    steps = np.zeros((n, 8), np.uint8)
    width = (len(packed) - 8) // n
    steps[:, :width] = np.frombuffer(packed, np.uint8, offset=8).reshape(n, width)
    codes = steps.view("<u8").ravel()
    codes[0] = np.frombuffer(packed, "<u8", 1)[0]
    return np.cumsum(codes, dtype=np.uint64)


def pack_counts(counts: np.ndarray, usual: int) -> tuple[bytes, np.ndarray]:
    """One bit for each count, one byte more for those other than ``usual``, and those too large for that."""
    other = counts != usual
    rest = counts[other]
    return np.packbits(other).tobytes() + np.minimum(rest, 255).astype(np.uint8).tobytes(), rest[rest >= 255]


def unpack_counts(packed: bytes, large: np.ndarray, n: int, usual: int) -> np.ndarray:
    other = np.unpackbits(np.frombuffer(packed, np.uint8, (n + 7) // 8), count=n).astype(bool)
    rest = np.frombuffer(packed, np.uint8, offset=(n + 7) // 8).astype(np.int64)
    rest[rest == 255] = large
    counts = np.full(n, usual, np.int64)
    counts[other] = rest
    return counts


def score_words(totals: list[np.ndarray], corpus: int, backoff: float, min_count: int) -> float:
    """Sum of the log scores of a text's words, given the corpus counts of its n-grams.

    A word's score is count(n-gram) / count(n-gram without the word) for the
    longest n-gram ending there that the corpus has ``min_count`` times, times
    ``backoff`` for every order given up.
    """
    score = np.log(totals[0] / corpus)
    for k in range(1, len(totals)):
        score[k:] += np.log(backoff)
        seen = totals[k] >= min_count
        score[k:][seen] = np.log(totals[k][seen] / totals[k - 1][: len(seen)][seen])
    return float(score.sum())


def score_documents(docs: DataFrame, order: int = 2, backoff: float = 0.4, min_count: int = 2) -> DataFrame:
    """doc_id, n_words and score, one row per input row.

    ``score`` is the mean natural log of the stupid-backoff scores of the
    text's words, null without words.  N-grams count over all documents, the
    scored one included; those found fewer than ``min_count`` times back off,
    so a text gains nothing from being in the corpus once.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, int(size // BATCH_BYTES).bit_length())
    batch = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << bits)).alias("batch")
    dealt = docs.select(batch, "doc_id", "text")
    packed = [("n", pa.int64()), ("counts", pa.binary()), ("large", pa.list_(pa.int64()))]

    def send(rows: pa.Table) -> pa.Table:
        every, n_words = all_codes(rows["text"].to_pylist(), order)
        every.sort()
        starts = run_starts(every)
        codes, counts = every[starts], np.diff(starts, append=len(every))
        counts[0] += sum(n_words) - 1
        parts, first = np.unique(codes >> np.uint64(CODE_BITS - bits), return_index=True)
        number, sent = rows["batch"][0].as_py(), []
        for part, own, times in zip(parts.tolist(), np.split(codes, first[1:]), np.split(counts, first[1:])):
            small, large = pack_counts(times, 1)
            sent.append({"part": part, "batch": number, "n": len(own), "codes": pack_codes(own), "counts": small, "large": large})
        return pa.Table.from_pylist(sent, pa.schema([("part", pa.int64()), ("batch", pa.int64()), ("codes", pa.binary()), *packed]))

    def add_up(rows: pa.Table) -> pa.Table:
        sent = zip(*(rows[c].to_pylist() for c in ("n", "codes", "counts", "large")))
        codes, counts = zip(*((unpack_codes(c, n), unpack_counts(v, large, n, 1)) for n, c, v, large in sent))
        _, places = np.unique(np.concatenate(codes), return_inverse=True)
        totals = np.bincount(places, weights=np.concatenate(counts)).astype(np.int64)
        answers, at = [], 0
        for part, number, own in zip(rows["part"], rows["batch"], counts):
            small, large = pack_counts(totals[places[at : at + len(own)]] - own, 0)
            answers.append({"part": part.as_py(), "batch": number.as_py(), "n": len(own), "counts": small, "large": large})
            at += len(own)
        return pa.Table.from_pylist(answers, pa.schema([("part", pa.int64()), ("batch", pa.int64()), *packed]))

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        every, n_words = all_codes(rows["text"].to_pylist(), order)
        places = every.argsort()
        times = np.diff(run_starts(every[places]), append=len(every))
        answers = answers.sort_by("part")
        totals = times + np.concatenate([unpack_counts(c, large, n, 0) for n, c, large in zip(*(answers[c].to_pylist() for c in ("n", "counts", "large")))])
        totals[0] += sum(n_words) - 1
        corpus, found, at, scores = int(totals[0]), in_places(places, totals, times), 1, []
        for n in n_words:
            ends = at + np.cumsum([max(0, n - k) for k in range(order)])
            own = np.split(found[at : ends[-1]], ends[:-1] - at)
            scores.append(score_words(own, corpus, backoff, min_count) / n if n else None)
            at = ends[-1]
        return pa.table([rows["doc_id"], pa.array(n_words, pa.int64()), pa.array(scores, pa.float64())], names=["doc_id", "n_words", "score"])

    sent = dealt.groupBy("batch").applyInArrow(send, "part bigint, batch bigint, codes binary, n bigint, counts binary, large array<bigint>")
    answers = sent.groupBy("part").applyInArrow(add_up, "part bigint, batch bigint, n bigint, counts binary, large array<bigint>")
    both = dealt.groupBy("batch").cogroup(answers.groupBy("batch"))
    return both.applyInArrow(score, "doc_id bigint, n_words bigint, score double")
