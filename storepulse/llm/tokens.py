"""Token counts of whole texts, by a public tokenizer's own library.

Texts are encoded in batches of about equal bytes inside Arrow functions, and
only the number of tokens comes back.  The tokenizer file is read where the
query is planned and travels with the function, so workers need no copy of it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters in one call of the tokenizer, and in one piece of a long text.
BATCH_CHARS = 1 << 19
PIECE_CHARS = 1 << 16

#: White space after another character always starts a new token, and no
#: special token holds any, so a text may be cut there.
_SAFE = re.compile(r"(?<=\S)(?=[ \n])")


def pieces(text: str, limit: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` cut at the first safe place after every ``limit`` characters."""
    start = 0
    while len(text) - start > limit and (cut := _SAFE.search(text, start + limit)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=2)
def _counter(kind: str, model: bytes) -> Callable[[list[str]], list[int]]:
    if kind == ".model":
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def count_batch(texts: list[str | None], kind: str, model: bytes) -> list[int]:
    """Tokens of each text, encoding ``BATCH_CHARS`` characters at a time."""
    count, totals = _counter(kind, model), [0] * len(texts)
    # Only the byte-level tokenizers promise that a cut leaves the tokens as they are.
    limit = PIECE_CHARS if kind == ".json" and b'"ByteLevel"' in model else 1 << 62
    batch: list[str] = []
    owners: list[int] = []
    size = 0

    def flush() -> None:
        for i, n in zip(owners, count(batch)):
            totals[i] += n
        batch.clear()
        owners.clear()

    for i, text in enumerate(texts):
        for piece in pieces(text or "", limit):
            if batch and size + len(piece) > BATCH_CHARS:
                flush()
                size = 0
            batch.append(piece)
            owners.append(i)
            size += len(piece)
    if batch:
        flush()
    return totals


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text under a ``.json`` or ``.model`` tokenizer file."""
    kind = os.path.splitext(tokenizer_path)[1]
    with open(tokenizer_path, "rb") as f:
        model = f.read()

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(count_batch(texts.to_pylist(), kind, model), pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit, one row per input row.

    No begin or end tokens are added; special strings inside a text count as
    the tokenizer's library takes them by default.  A null or empty text has
    0 bytes and 0 tokens.
    """
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), token_count(F.col("text"), tokenizer_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
